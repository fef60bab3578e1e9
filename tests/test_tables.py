"""Tests for creating and replacing tables and views, appending rows, and failure recovery."""

import pytest
from pyspark.errors import AnalysisException

from sparkmart.errors import (
    ColumnMismatchError,
    RelationExistsError,
    RelationNotFoundError,
)
from sparkmart.operators import tables, views
from sparkmart.operators.definitions import Layout, describe
from sparkmart.operators.publishing import recover
from tests.support import (
    SimulatedCrash,
    assert_rows,
    with_failing_column,
    list_data_files,
    interrupted,
    list_relation_names,
    collect_row_counts,
    settings,
)

OLD_ROWS = [(1, "a"), (2, "b"), (3, None)]
NEW_ROWS = [(4, "a"), (5, "c")]
COLUMNS = "id int, part string"
PARTITIONED = Layout(partition_by=["part"])
# A partitioned table swap runs six DDL statements: a create, two renames, two repairs and a drop.
SWAP_STATEMENT_INDICES = range(6)


def test_header_statements_run_before_query(spark, schema):
    header = ["SET spark.test.greeting = hello"]
    query = "SELECT '${spark.test.greeting}' AS Word, CAST(1.5 AS decimal(4,2)) AS n"
    with settings(spark, {"spark.test.greeting": "unset"}):
        table = tables.create_table_as(spark, f"{schema}.t", query, header=header)
    with settings(spark, {"spark.test.greeting": "unset"}):
        view = views.create_view_as(spark, f"{schema}.v", query, header=header)
    for relation in (table, view):
        assert relation.dtypes == [("Word", "string"), ("n", "decimal(4,2)")]
        assert_rows(relation, [("hello", 1.5)])


@pytest.mark.parametrize("first", [tables.create_table_as, views.create_view_as])
@pytest.mark.parametrize("second", [tables.create_table_as, views.create_view_as])
def test_create_fails_when_relation_exists(spark, schema, first, second):
    first(spark, f"{schema}.r", "SELECT 1 AS n")
    with pytest.raises(RelationExistsError):
        second(spark, f"{schema}.R", "SELECT 2 AS n")
    assert_rows(spark.table(f"{schema}.r"), [(1,)])


def test_preserves_nested_types_and_special_characters_in_column_names(spark, schema):
    df = spark.sql(
        "SELECT array(named_struct('a b', 1)) AS `x.y`, map('k', 1.5) AS `stats:a`, X'00' AS `b``c`"
    )
    stored_df = tables.build_table(df, f"{schema}.t")
    assert stored_df.dtypes == df.dtypes
    assert stored_df.collect() == df.collect()


def test_self_referencing_rebuild_keeps_layout_and_drops_stale_partitions(
    spark, schema, frame
):
    target = f"{schema}.t"
    tables.build_table(frame(COLUMNS, *OLD_ROWS), target, Layout(["part"], ["id"], 3))
    for _ in range(2):
        assert_rows(
            tables.build_table(spark.table(target).where("id = 1"), target),
            OLD_ROWS[:1],
        )
    assert describe(spark, target).layout == Layout(("part",), ("id",), 3)
    assert {file.partition("/")[0] for file in list_data_files(spark, target)} == {
        "part=a"
    }
    assert list_relation_names(spark, schema) == ["t"]


def test_failed_query_preserves_existing_table(spark, schema, frame):
    target = f"{schema}.t"
    tables.build_table(frame(COLUMNS, *OLD_ROWS), target, PARTITIONED)
    with pytest.raises(Exception, match="made to fail"):
        tables.build_table(with_failing_column(frame(COLUMNS, *NEW_ROWS), "id"), target)
    assert_rows(spark.table(target), OLD_ROWS)
    assert list_relation_names(spark, schema) == ["t"]


@pytest.mark.parametrize("statement", SWAP_STATEMENT_INDICES)
def test_swap_is_recoverable_after_crash_at_any_statement(
    spark, schema, frame, statement
):
    target = f"{schema}.t"
    tables.build_table(frame(COLUMNS, *OLD_ROWS), target, PARTITIONED)
    with interrupted(spark, statement), pytest.raises(SimulatedCrash):
        tables.build_table(frame(COLUMNS, *NEW_ROWS), target)

    recover(spark, target)
    old_table_was_renamed = statement >= 2
    assert_rows(spark.table(target), NEW_ROWS if old_table_was_renamed else OLD_ROWS)
    assert list_relation_names(spark, schema) == ["t"]


@pytest.mark.parametrize("statement", SWAP_STATEMENT_INDICES)
def test_catalog_error_at_any_statement_leaves_one_complete_table(
    spark, schema, frame, statement
):
    target = f"{schema}.t"
    tables.build_table(frame(COLUMNS, *OLD_ROWS), target, PARTITIONED)
    with interrupted(spark, statement, OSError), pytest.raises(OSError):
        tables.build_table(frame(COLUMNS, *NEW_ROWS), target)

    new_table_was_published = statement >= 4
    assert_rows(spark.table(target), NEW_ROWS if new_table_was_published else OLD_ROWS)
    assert list_relation_names(spark, schema) == ["t"]


def test_staging_tables_have_unique_names_and_are_dropped_on_failure(
    spark, schema, frame
):
    target = f"{schema}.t"
    df = frame(COLUMNS, *OLD_ROWS)
    with pytest.raises(KeyError), tables.staged(df, target) as staged_df, tables.staged(
        df, target
    ):
        assert len(list_relation_names(spark, schema)) == 2
        tables.build_table(staged_df, target)
        assert len(list_relation_names(spark, schema)) == 3
        raise KeyError
    assert list_relation_names(spark, schema) == ["t"]
    assert_rows(spark.table(target), OLD_ROWS)


def test_append_by_position_ignores_column_names_and_keeps_duplicates(
    spark, schema, frame
):
    target = f"{schema}.target"
    source = f"{schema}.source"
    tables.build_table(frame("a int, b int", (1, 2)), target)
    tables.build_table(frame("b int, a int", (1, 2), (3, None)), source)
    tables.insert_into_from(spark, target, source)
    assert_rows(spark.table(target), [(1, 2), (1, 2), (3, None)])
    assert_rows(spark.table(source), [(1, 2), (3, None)])

    views.build_view(spark, f"{schema}.narrow", f"SELECT a FROM {source}")
    with pytest.raises(ColumnMismatchError):
        tables.insert_into_from(spark, target, f"{schema}.narrow")
    with pytest.raises(RelationNotFoundError):
        tables.insert_into_from(spark, f"{schema}.narrow", f"{schema}.narrow")


def test_append_by_name_aligns_columns_and_rejects_mismatches(spark, schema, frame):
    target = f"{schema}.t"
    tables.append(frame("part string, id int", ("a", 1)), target, PARTITIONED)
    tables.append(frame("PART string, ID int", ("b", 2)), target)
    with pytest.raises(ColumnMismatchError):
        tables.append(frame("part string, other int", ("c", 3)), target)
    assert_rows(spark.table(target), OLD_ROWS[:2])


def test_tables_and_views_replace_each_other(spark, schema, frame):
    target = f"{schema}.r"
    tables.build_table(frame(COLUMNS, *OLD_ROWS), target, PARTITIONED)
    assert_rows(views.build_view(spark, target, "SELECT 1 AS n"), [(1,)])
    assert_rows(views.build_view(spark, target, "SELECT 2 AS m, 3 AS n"), [(2, 3)])
    assert describe(spark, target).kind == "view"
    assert_rows(tables.build_table(spark.table(target), target), [(2, 3)])
    assert describe(spark, target).kind == "table"
    assert list_relation_names(spark, schema) == ["r"]


@pytest.mark.parametrize("create", [tables.create_table_as, views.create_view_as])
@pytest.mark.parametrize(
    "query", ["SELECT missing", "SELECT * FROM {0}", "DROP TABLE {0}"]
)
def test_invalid_view_query_preserves_existing_relation(spark, schema, create, query):
    target = f"{schema}.r"
    original_row_counts = collect_row_counts(create(spark, target, "SELECT 1 AS n"))
    with pytest.raises(AnalysisException):
        views.build_view(spark, target, query.format(target))
    assert collect_row_counts(spark.table(target)) == original_row_counts
    assert list_relation_names(spark, schema) == ["r"]


def test_resolves_query_columns_without_executing_query(spark):
    query = "WITH t AS (SELECT raise_error('{ran}') AS A, 1 AS b) SELECT *, t.b FROM t -- end"
    assert [column.name for column in views.query_columns(spark, query)] == [
        "A",
        "b",
        "b",
    ]
