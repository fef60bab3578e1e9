"""Tests for catalog request resolution, checked against hand-written expected rows."""

import pytest

from sparkmart.catalog import requests
from sparkmart.catalog.type_suggestions import train_type_model, suggest_types
from sparkmart.plans.inputs import SCHEMAS
from tests.support import assert_rows

VIEW_DEFINITIONS = {
    "PLAIN": "SELECT a FROM S.T",
    "Headed ": "-- note\ncreate or replace view s.headed as\nselect a as b from s.t",
    "LISTED": 'CREATE VIEW "S"."LISTED" (P, Q) AS SELECT a, b FROM S.T',
    "UNREADABLE": "CREATE RECURSIVE VIEW S.UNREADABLE (N) AS SELECT 1",
    "UNDEFINED": None,
    "BLANK": " /* nothing */ ",
}


@pytest.fixture(scope="module")
def ask(frame):
    """Return a factory for requests of one kind, with IDs from 0 and trailing fields null."""
    return lambda kind, *rows: frame(
        SCHEMAS["relation_requests"],
        *[
            (i, kind, *fields, *[None] * (6 - len(fields)))
            for i, fields in enumerate(rows)
        ],
    )


@pytest.fixture(scope="module")
def tables(frame):
    table_types = {"T": "BASE TABLE", "NICKNAME": "ALIAS"} | dict.fromkeys(
        [*VIEW_DEFINITIONS, "LOST"], "VIEW"
    )
    return frame(
        SCHEMAS["catalog_tables"], *[("DB", "S", *item) for item in table_types.items()]
    )


@pytest.fixture(scope="module")
def columns(frame):
    return frame(
        SCHEMAS["catalog_columns"],
        ("DB", "S", "T", "A ", "BINARY", 100, None, None, 1),
        ("DB", "S", "T", "B", "DECIMAL ", None, 9, 2, 3),
        ("DB", "R", "T", "A", "BINARY", 10, None, None, 1),
        ("DB", "R", "T", "C", "GRAPHIC", None, None, None, 2),
    )


def test_view_recreation_quotes_identifiers_and_never_drops_without_create(
    frame, ask, tables
):
    views = frame(
        SCHEMAS["catalog_views"], *[("S", *item) for item in VIEW_DEFINITIONS.items()]
    )
    renames = ask(
        "rename",
        # Synthetic name that mimics a SQL injection attempt.
        ("s", "plain", None, 'my"view; drop table s.t --'),
        ("s", "headed", "r", "w"),
        ("s", "listed", None, "w"),
        *[
            ("s", name, None, "w")
            for name in ("unreadable", "undefined", "blank", "lost")
        ],
        ("s", "plain", None, "t"),
        ("s", "plain", None, " "),
    )
    expected = [
        (
            'CREATE VIEW "S"."MY""VIEW; DROP TABLE S.T --" AS SELECT a FROM S.T',
            'DROP VIEW "S"."PLAIN"',
        ),
        ('CREATE VIEW "R"."W" AS select a as b from s.t', 'DROP VIEW "S"."Headed"'),
        (
            'CREATE VIEW "S"."W" (P, Q) AS SELECT a, b FROM S.T',
            'DROP VIEW "S"."LISTED"',
        ),
        *[(None, None)] * 4,
    ]
    statements = requests.plan_view_recreations(renames, tables, views)
    assert_rows(statements, [(i, *pair) for i, pair in enumerate(expected)])


def test_type_change_is_safe_only_when_known_to_be_lossless(ask, columns):
    cases = {
        ("s", "a", "BINARY(10)"): "narrows",
        ("s", "a", "binary (100)"): "none",
        ("s", "a", "BINARY"): "narrows",
        ("r", "c", "GRAPHIC(10)"): "narrows",
        ("s", "b", "decimal(10, 3)"): "none",
        ("s", "b", "DECIMAL(9,3)"): "narrows",
        ("s", "b", "BIGINT"): "narrows",
        ("s", "b", "VARCHAR(50)"): "converts",
    }
    retypes = ask(
        "retype", *[(s, "t", None, None, name, new_type) for s, name, new_type in cases]
    )
    risks_df = requests.retype_risks(retypes, columns)
    assert_rows(risks_df.select("request_id", "risk"), enumerate(cases.values()))


def test_suggests_type_from_suffix_seen_once_in_training(frame):
    ddl = "column_name string, data_type string"
    rare = [("NET_AMT", "DECIMAL"), ("DUE_DT", "DATE"), ("BOX_QTY", "INTEGER")]
    model = train_type_model(
        frame(ddl, *rare, *[(f"N{i}_NAME", "VARCHAR") for i in range(50)])
    )
    expected = [
        ("A_AMT", "DECIMAL"),
        ("B_DT", "DATE"),
        ("C_QTY", "INTEGER"),
        ("D_X", "VARCHAR"),
    ]
    assert_rows(suggest_types(frame(ddl, *expected).drop("data_type"), model), expected)


def test_drop_requests_resolve_relation_type_from_catalog(ask, tables):
    drops = ask("drop", (" s", "t "), ("S", "HEADED"), ("S", "NICKNAME"), (None, "T"))
    resolved_df = requests.resolve_drop_requests(drops, tables).select(
        "request_id", "drop_as"
    )
    assert_rows(resolved_df, enumerate(["table", "view", "none", "none"]))


def test_only_views_are_renamed_across_schemas(ask, tables):
    name_pairs = [("t", "plain"), ("plain", "t"), ("x", "y")]
    renames = ask("rename", *[("s", old, "r", new) for old, new in name_pairs])
    expected = [(0, "table", "S", "PLAIN", True), (1, "view", "R", "T", False)]
    missing_source_row = (2, "none", None, None, False)
    assert_rows(
        requests.resolve_rename_requests(renames, tables),
        [*expected, missing_source_row],
    )


def test_describe_numbers_columns_consecutively_with_or_without_schema(ask, columns):
    resolved_df = requests.resolve_describe_requests(
        ask("describe", ("s", "t"), (None, "t")), columns
    )
    expected = [
        (0, 1, "A"),
        (0, 2, "B"),
        (1, 1, "A"),
        (1, 2, "A"),
        (1, 3, "C"),
        (1, 4, "B"),
    ]
    assert_rows(resolved_df.select("request_id", "position", "name"), expected)


def test_type_change_moves_column_to_last_position(ask, columns):
    retypes = ask(
        "retype",
        ("s", "t", None, None, "a", "BLOB"),
        ("s", "t", None, None, "z", "INT"),
    )
    expected = [(0, 1, "B", 3, "DECIMAL"), (0, 2, "A", 1, "BLOB")]
    assert_rows(requests.plan_retyped_layouts(retypes, columns), expected)


def test_append_requests_compare_columns_by_position(ask, columns):
    mismatches_df = requests.find_append_mismatches(
        ask("append", ("s", "t", "r", "t")), columns
    )
    expected = [(1, "narrower"), (2, "no_source"), (3, "no_target")]
    assert_rows(mismatches_df.select("ordinal_position", "problem"), expected)
