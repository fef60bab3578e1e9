"""Tests for changing column types."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from sparkmart.errors import IncompatibleTypeError
from sparkmart.functions.conversions import is_safe_cast, can_cast_losslessly
from sparkmart.operators.definitions import Layout, describe
from sparkmart.operators.docs import Docs, get_populated_doc_fields, persist_docs
from sparkmart.operators.publishing import recover
from sparkmart.operators.retype import alter_column_types, append_with_widening
from sparkmart.operators.tables import append, build_table
from sparkmart.operators.views import build_view
from tests.support import (
    SimulatedCrash,
    assert_rows,
    list_data_files,
    interrupted,
    interrupted_after_one_move,
    list_relation_names,
)

MEMO_ROWS = [("ab", 1, 1), (None, 2, 2), ("", 3, None)]


def declared(spark, table):
    return [(column.name, column.type) for column in describe(spark, table).columns]


@pytest.mark.parametrize(
    ("old", "new", "fitting", "misfitting"),
    [
        ("int", "smallint", [-32768, 32767], [32768, -32769]),
        ("decimal(5,2)", "decimal(4,1)", [Decimal("999.90")], [Decimal("1.25")]),
        ("decimal(5,2)", "decimal(6,4)", [Decimal("99.99")], [Decimal("100.00")]),
        ("double", "int", [2.0], [2.7, 1e10, float("nan")]),
        ("bigint", "double", [2**53], [2**53 + 1]),
        ("int", "varchar(2)", [-1, 99], [100]),
        ("string", "varchar(2)", ["", "𝄞𝄞"], ["ab "]),
        ("string", "int", ["007", "-1"], ["", " 1", "1.0", "2147483648"]),
        ("string", "decimal(3,1)", ["12.3"], ["1.25", "123", "1e1"]),
        (
            "string",
            "date",
            ["0001-01-01"],
            ["", "2024-1-1", "2023-02-29", "2024-01-01\n"],
        ),
        ("string", "boolean", ["TRUE"], ["yes", "1"]),
        (
            "timestamp_ntz",
            "date",
            [datetime(2024, 1, 1)],
            [datetime(2024, 1, 1, 0, 0, 1)],
        ),
    ],
)
def test_detects_values_that_cast_losslessly(frame, old, new, fitting, misfitting):
    df = frame(f"v {old}", *[(value,) for value in [None, *fitting, *misfitting]])
    actual = [
        row[0] for row in df.select(can_cast_losslessly(col("v"), old, new)).collect()
    ]
    assert actual == [True] * (1 + len(fitting)) + [False] * len(misfitting)
    assert not is_safe_cast(old, new)


def test_type_change_moves_column_last_and_preserves_data_and_metadata(
    spark, schema, frame
):
    table = f"{schema}.t"
    df = frame("Id int, code string, day string, part int", (1, "a", "2024-02-29", 7))
    build_table(df, table, Layout(partition_by=["part"]), types={"code": "varchar(3)"})
    build_view(spark, f"{schema}.v", f"SELECT * FROM {table}")
    persist_docs(spark, table, Docs("Text", "Label", {"id": Docs("Key", "K")}))
    original_docs = get_populated_doc_fields(describe(spark, table))

    alter_column_types(spark, table, {"day": "DATE", "ID": "BIGINT"})
    assert declared(spark, table) == [
        ("code", "varchar(3)"),
        ("day", "date"),
        ("Id", "bigint"),
        ("part", "int"),
    ]
    assert get_populated_doc_fields(describe(spark, table)) == original_docs
    assert_rows(spark.table(f"{schema}.v"), [(1, "a", date(2024, 2, 29), 7)])
    assert list_relation_names(spark, schema) == ["t", "v"]


def test_type_change_can_keep_column_position(spark, schema, frame):
    build_table(frame("a int, b int", (-1, 2)), f"{schema}.t")
    altered_df = alter_column_types(
        spark, f"{schema}.t", {"a": "string"}, keep_position=True
    )
    assert_rows(altered_df, [("-1", 2)])


def test_incompatible_value_aborts_all_changes_and_violations_stay_readable(
    spark, schema, frame
):
    table = f"{schema}.t"
    build_table(frame("id int, n int", (1, 1), (2, 70000)), table)
    original_state = declared(spark, table), list_data_files(spark, table)
    with pytest.raises(IncompatibleTypeError) as exc_info:
        alter_column_types(
            spark, table, {"id": "bigint", "n": "smallint"}, identify_by=["id"]
        )
    assert (declared(spark, table), list_data_files(spark, table)) == original_state

    alter_column_types(spark, table, {"id": "bigint"})
    assert_rows(exc_info.value.violations, [("n", 2, "70000")])


def test_varchar_length_is_enforced_and_widened_only_when_needed(spark, schema, frame):
    table = f"{schema}.t"
    ddl = "memo string, other string"
    build_table(frame(ddl), table, types={"memo": "varchar(2)"})
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        append(frame(ddl, ("abc", "x")), table)

    rows = [("ab", "1"), ("ab  ", "2"), (None, "3"), ("abc", "4")]
    widened_lengths = [append_with_widening(frame(ddl, row), table) for row in rows]
    assert widened_lengths == [{}, {"memo": 4}, {}, {}]
    assert declared(spark, table) == [("other", "string"), ("memo", "varchar(4)")]
    assert_rows(spark.table(table).select("memo", "other"), rows)


@pytest.fixture
def memos(schema, frame):
    df = frame("memo string, id int, part int", *MEMO_ROWS)
    layout = Layout(["part"], ["id"])
    build_table(df, f"{schema}.t", layout, types={"memo": "varchar(2)"})
    return f"{schema}.t"


def test_varchar_resize_is_validated_and_enforced_without_rewriting_files(
    spark, frame, memos
):
    original_files = list_data_files(spark, memos)
    with pytest.raises(IncompatibleTypeError):
        alter_column_types(spark, memos, {"memo": "varchar(1)"})
    widened_df = alter_column_types(spark, memos, {"memo": "varchar(3)"})
    assert_rows(widened_df, [(key, memo, part) for memo, key, part in MEMO_ROWS])
    assert list_data_files(spark, memos) == original_files
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        append(frame("memo string, id int, part int", ("abcd", 4, 1)), memos)


@pytest.mark.parametrize("error", [SimulatedCrash, OSError])
@pytest.mark.parametrize("step", [*range(6), "move"])
def test_interrupted_varchar_resize_recovers_without_data_loss(
    spark, schema, memos, step, error
):
    fault = (
        interrupted_after_one_move(error)
        if step == "move"
        else interrupted(spark, step, error)
    )
    with fault, pytest.raises(error):
        alter_column_types(spark, memos, {"memo": "varchar(3)"}, keep_position=True)
    recover(spark, memos)
    assert_rows(spark.table(memos), MEMO_ROWS)
    assert list_relation_names(spark, schema) == ["t"]
