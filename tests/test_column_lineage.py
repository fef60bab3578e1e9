"""Tests for column-level lineage across view definitions."""

import re
from collections import defaultdict
from functools import partial
from unittest.mock import patch

import pyarrow.parquet as pq

from sparkmart.catalog import column_lineage
from sparkmart.catalog.column_lineage import find_column_dependents
from sparkmart.catalog.view_columns import (
    outputs_to_listing,
    catalog_listing,
    resolve_outputs,
    resolve_sources,
)
from sparkmart.catalog.view_tokens import parse_view_names
from sparkmart.plans.inputs import input_path, read_input
from sparkmart.plans.view_analysis import view_column_lineage
from sparkmart.workspace import checkpoint
from tests.support import assert_rows

# View name -> (definition, {column that depends on S.T.AMT: distance}). None means the view itself.
VIEWS = {
    "ALIASED": (
        "create view v.aliased as select x.Amt as net from s.t x",
        {None: 1, "NET": 1},
    ),
    "BARE": ("SELECT DISTINCT amt, id FROM S.T", {None: 1, "AMT": 1}),
    "BY_NAME": ('SELECT S.T."AMT" total FROM S.T WHERE id > 0', {None: 1, "TOTAL": 1}),
    "COMPUTED": (
        "SELECT coalesce(sum(t.amt), 0) AS a, extract(YEAR FROM t.id) AS b FROM S.T AS t",
        {None: 1, "A": 1},
    ),
    "STAR": ("SELECT * FROM S.T", {None: 1, "AMT": 1}),
    "OTHER_STAR": (
        "SELECT u.*, count(*) AS n FROM S.U u JOIN S.T t ON t.id = u.id",
        {},
    ),
    "WRAPPED": (
        "SELECT a.amt FROM (SELECT * FROM S.T) a JOIN S.U b ON 1 = 1",
        {None: 1, "AMT": 1},
    ),
    "NESTED": (
        "SELECT q.amt FROM (SELECT amt FROM S.T WHERE id > 0) q",
        {None: 1, "AMT": 1},
    ),
    "CONDITION": ("SELECT u.amt FROM S.U u JOIN S.T t ON t.amt = u.id", {None: 1}),
    "NAMESAKE": ("SELECT u.amt, t.id AS amt FROM S.U u JOIN S.T t ON t.id = u.id", {}),
    "MENTIONED": (
        "SELECT id /* amt */, 'amt' AS text, amt(id) AS f FROM S.T -- amt",
        {},
    ),
    "UNITED": (
        "SELECT id AS n FROM S.U UNION ALL SELECT t.amt FROM S.T t",
        {None: 1, "N": 1},
    ),
    "LISTED": (
        "CREATE VIEW v.listed (a, b) AS SELECT id, (amt + 1) FROM S.T",
        {None: 1, "B": 1},
    ),
    "COMMON": (
        "WITH c AS (SELECT amt FROM S.T) SELECT c.amt AS x FROM c",
        {None: 1, "X": 1},
    ),
    "SECOND": ("SELECT a.net * 2 AS twice FROM V.ALIASED a", {None: 2, "TWICE": 2}),
    "CASCADED": ("SELECT c.amt FROM V.CONDITION c", {None: 2}),
    "CYCLE": (
        "SELECT s.twice FROM V.SECOND s JOIN V.CYCLE c ON c.twice",
        {None: 3, "TWICE": 3},
    ),
    "UNDEFINED": (None, {}),
    "COMMA": ("SELECT T.AMT FROM S.U U, S.T T", {None: 1, "AMT": 1}),
    "ENCLOSED": (
        "CREATE VIEW V.ENCLOSED AS ((SELECT amt FROM S.T))",
        {None: 1, "AMT": 1},
    ),
    "LISTED_STAR": ("CREATE VIEW V.X (P, Q) AS SELECT * FROM S.T", {None: 1, "Q": 1}),
    "STARS": (
        "SELECT id, * FROM V.LISTED_STAR, (SELECT id FROM S.U) u",
        {None: 2, "Q": 2},
    ),
    "RENAMED": ("SELECT z FROM (SELECT amt AS z FROM S.T) q", {None: 1, "Z": 1}),
    "CHAINED": (
        "WITH a (p, q) AS (SELECT * FROM S.T), b AS (SELECT q z, p FROM a) SELECT * FROM b",
        {None: 1, "Z": 1},
    ),
    "UNITED_STAR": (
        "(SELECT 1 a, 2 b FROM S.U) UNION (SELECT * FROM S.T)",
        {None: 1, "B": 1},
    ),
    "SCALAR": (
        "SELECT (SELECT max(amt) FROM S.T) top, amt FROM S.U",
        {None: 1, "TOP": 1},
    ),
    "SHADOWED": (
        "SELECT id FROM S.T WHERE EXISTS (SELECT 1 FROM S.U WHERE amt > 0)",
        {},
    ),
    "CORRELATED": (
        "SELECT 1 a FROM S.T t WHERE EXISTS (SELECT 1 FROM S.U WHERE t.amt)",
        {None: 1},
    ),
    "CONSTANT": ("SELECT 'it''s (, --' amt, id amt FROM S.T", {}),
    "QUOTED": ('SELECT id * amt "a.b, ""c""" FROM "S"."T"', {None: 1, 'A.B, "C"': 1}),
    "UNNAMED": ("SELECT id, id + amt FROM S.T", {None: 1, "2": 1}),
    "DISTINCTION": ("SELECT id IS DISTINCT FROM amt AS d FROM S.T", {None: 1, "D": 1}),
    "DEEP": (
        f"SELECT {'(' * 200}amt{')' * 200} x, amt AS y FROM S.T",
        {None: 1, "X": 1, "Y": 1},
    ),
    "DEEP_QUERIES": (
        "SELECT amt FROM (" * 200 + "S.T" + ") q" * 200,
        {None: 1, "AMT": 1},
    ),
    "DEEP_STARS": ("SELECT * FROM (" * 200 + "S.T" + ") q" * 200, {None: 1, "AMT": 1}),
    "STAR_CYCLE": ("SELECT t.amt, c.* FROM S.T t, V.STAR_CYCLE c", {None: 1, "AMT": 1}),
    "UNTRACED": ("SELECT 1 AS one FROM S.T NATURAL JOIN S.U", {None: 1}),
    "UNCLOSED": ("SELECT (id FROM S.U) FROM S.T WHERE (id > 0", {None: 1}),
}
UNRESOLVED = {"UNTRACED", "UNCLOSED"}


def find_amount_dependents(frame, views, column_names=("ID", "Amt ")):
    columns = [
        ("S", t, name, i) for t in "TU" for i, name in enumerate(column_names, start=1)
    ]
    relation_fields = "table_schema string, table_name string"
    dependents_df = find_column_dependents(
        frame(
            "schema_name string, relation_name string, column_name string",
            ("S", "T", "AMT"),
        ),
        frame(f"{relation_fields}, view_definition string", *views),
        frame(f"{relation_fields}, column_name string, ordinal_position int", *columns),
    )
    return dependents_df.select("view_name", "view_column", "distance", "is_resolved")


def test_traces_column_lineage_across_sql_constructs(frame):
    views = [("v ", name, definition) for name, (definition, _) in VIEWS.items()]
    expected = [
        (name, *dependent, name not in UNRESOLVED)
        for name, (_, dependents) in VIEWS.items()
        for dependent in dependents.items()
    ]
    assert_rows(find_amount_dependents(frame, views), expected)


def test_resolves_only_potentially_affected_views(frame):
    views = [("V", f"OTHER{i}", f"SELECT id FROM S.{'TU'[i % 2]}") for i in range(20)]
    views += [
        ("V", "NAMED", "SELECT id AS amt FROM S.U"),
        ("V", "STARRED", "SELECT * FROM V.NAMED"),
        # AMT resolves to the subquery's own column, through two unaffected views.
        ("V", "SHADOWED", "SELECT id FROM S.T WHERE id IN (SELECT amt FROM V.STARRED)"),
        ("V", "FIRST", "SELECT amt FROM S.T"),
        ("V", "SECOND", "SELECT * FROM V.FIRST"),
    ]
    with patch.object(
        column_lineage, "_flows", wraps=column_lineage._flows
    ) as flows_spy:
        dependents_df = find_amount_dependents(frame, views)
    affected_views = enumerate(["FIRST", "SECOND"], start=1)
    assert_rows(
        dependents_df,
        [(view, name, n, True) for n, view in affected_views for name in (None, "AMT")],
    )
    assert flows_spy.call_args.args[0].select("view").distinct().count() == 3


def test_handles_views_with_thousands_of_joins_or_columns(frame):
    joins = " ".join(f"JOIN S.U t{i} ON t{i}.id = t.id" for i in range(3000))
    select_list = ", ".join(f"id AS c{i}" for i in range(60_000))
    views = [
        ("V", "JOINED", f"SELECT t.amt FROM S.T t {joins}"),
        ("V", "WIDE", f"SELECT {select_list}, amt FROM S.T"),
    ]
    expected = [
        (name, column, 1, True) for _, name, _ in views for column in (None, "AMT")
    ]
    assert_rows(find_amount_dependents(frame, views), expected)


def test_resolved_columns_match_catalog_for_sample_report_views(spark, inputs):
    read_table = partial(read_input, spark, inputs["given"])
    names_df = checkpoint(parse_view_names(read_table("report_views")))
    expected_df = catalog_listing(read_table("report_columns"))
    catalog_df = expected_df.union(catalog_listing(read_table("catalog_columns")))
    actual_df = outputs_to_listing(
        resolve_outputs(names_df, resolve_sources(names_df), catalog_df)
    ).where("source.query = 0")
    resolved_views = {row.source for row in actual_df.collect()}
    assert (
        len(resolved_views)
        == read_table("report_views").where("view_definition IS NOT NULL").count()
    )
    assert_rows(
        actual_df,
        [row for row in expected_df.collect() if row.source in resolved_views],
    )


def normalize_names(*names):
    return tuple(name and name.strip().upper() for name in names)


def build_dependency_graph(views):
    """Build the dependency graph of the sample views, which all alias relations as T0, T1, etc."""
    dependents = defaultdict(set)
    for row in views:
        view = normalize_names(row["table_schema"], row["table_name"])
        definition = (row["view_definition"] or "").upper()
        stripped_sql = re.sub(r"(?s)/\*.*?\*/|--[^\r\n]*|'[^']*'", " ", definition)
        table_refs = re.findall(r"(?:FROM|JOIN)\s+(\w+)\.(\w+)\)? (T\d+)", stripped_sql)
        sources = {alias: (schema, name) for schema, name, alias in table_refs}
        for source in sources.values():
            dependents[(*source, None)].add((*view, None))
        for column_ref in re.finditer(r"\b(T\d+)\.(\w+)(?: AS (\w+))?", stripped_sql):
            column = (*sources[column_ref[1]], column_ref[2])
            dependents[column].add((*view, None))
            if column_ref.start() < re.search(r"\bFROM\b", stripped_sql).start():
                dependents[column].add((*view, column_ref[3] or column_ref[2]))
    return dependents


def test_lineage_matches_reference_bfs_for_sample_requests(spark, inputs):
    views, columns, requests = (
        pq.read_table(input_path(inputs["given"], table)).to_pylist()
        for table in ("catalog_views", "catalog_columns", "relation_requests")
    )
    dependents = build_dependency_graph(views)
    existing_columns = {
        normalize_names(c["table_schema"], c["table_name"], c["column_name"])
        for c in columns
    }
    expected = []
    for request in requests:
        start = normalize_names(
            request["schema_name"], request["relation_name"], request["column_name"]
        )
        if (
            request["request_kind"] == "retype"
            and request["new_type"]
            and start in existing_columns
        ):
            visited, frontier, distance = {start}, {start}, 0
            while (
                frontier := {node for parent in frontier for node in dependents[parent]}
                - visited
            ):
                visited, distance = visited | frontier, distance + 1
                row_prefix = request["request_id"], *start
                expected += [(*row_prefix, *node, distance, True) for node in frontier]
    assert expected
    assert_rows(view_column_lineage(spark, inputs["given"]), expected)


def test_lineage_is_empty_without_views(spark, inputs):
    assert view_column_lineage(spark, inputs["empty"]).isEmpty()
