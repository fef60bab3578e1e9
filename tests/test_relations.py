"""Tests for schema management, name validation, and renaming and dropping relations."""

import pytest

from sparkmart.catalog.listings import column_report
from sparkmart.catalog.live import read_live_catalog
from sparkmart.errors import ConfigurationError, RelationExistsError
from sparkmart.operators import relations
from sparkmart.operators.definitions import Layout, describe
from sparkmart.operators.docs import Docs, get_populated_doc_fields, persist_docs
from sparkmart.operators.tables import build_table, staged
from sparkmart.operators.views import build_view
from tests.support import assert_rows, get_table_path, list_relation_names

ROWS = [(1, "a"), (2, None), (3, "x/y=z")]


@pytest.fixture
def rows(frame):
    return frame("id int, part string", *ROWS)


def test_create_and_drop_schema_are_idempotent(spark, schema, rows):
    build_table(rows, f"{schema}.t")
    build_view(spark, f"{schema}.v", f"SELECT * FROM {schema}.t")
    table_path = get_table_path(spark, f"{schema}.t")
    relations.create_schema(spark, schema.upper())
    assert list_relation_names(spark, schema) == ["t", "v"]

    relations.drop_schema(spark, schema.upper())
    relations.drop_schema(spark, schema)
    assert not relations.schema_exists(spark, schema)
    assert not table_path.exists()


@pytest.mark.parametrize(
    "name", ["bare", "a.b.c.d", "a.b; DROP SCHEMA a", "a.`b`", "a."]
)
def test_rejects_malformed_relation_name(spark, name):
    with pytest.raises(ConfigurationError):
        relations.drop_relation(spark, name)


def test_drop_resolves_relation_type_and_deletes_only_its_own_data(spark, schema, rows):
    build_table(rows, f"{schema}.t", Layout(partition_by=["part"]))
    other_table_df = build_table(rows, f"{schema}.kept")
    build_view(spark, f"{schema}.v", f"SELECT * FROM {schema}.t")
    table_path = get_table_path(spark, f"{schema}.t")

    dropped_types = [
        relations.drop_relation(spark, f"{schema}.{name}") for name in ("T", "t", "V")
    ]
    assert dropped_types == ["table", "none", "view"]
    assert not table_path.exists()
    assert_rows(other_table_df, ROWS)


def test_renamed_table_keeps_partitions_when_old_name_is_reused(spark, schema, rows):
    old_name = f"{schema}.old"
    new_name = f"{schema}.new"
    build_table(rows, old_name, Layout(partition_by=["part"]))
    assert (
        relations.rename_relation(spark, old_name.upper(), "elsewhere.new") == new_name
    )

    build_table(rows.where("id = 1"), old_name, Layout(partition_by=["part"]))
    assert_rows(spark.table(new_name), ROWS)
    relations.drop_relation(spark, new_name)
    assert_rows(spark.table(old_name), ROWS[:1])


def test_cross_schema_view_rename_round_trip_preserves_results_and_docs(
    spark, schema, rows
):
    other = relations.new_schema(spark, "away")
    build_table(rows, f"{schema}.t")
    spark.catalog.setCurrentDatabase(schema)
    try:
        build_view(
            spark,
            f"{schema}.v",
            "SELECT id AS `the id`, part FROM t -- CREATE VIEW x AS",
        )
    finally:
        spark.catalog.setCurrentDatabase("default")
    persist_docs(
        spark, f"{schema}.v", Docs("Text", "Label", {"the id": Docs("Key", "Id")})
    )
    original_docs = get_populated_doc_fields(describe(spark, f"{schema}.v"))

    relations.rename_relation(spark, f"{schema}.v", f"{other}.w")
    assert (list_relation_names(spark, schema), list_relation_names(spark, other)) == (
        ["t"],
        ["w"],
    )
    relations.rename_relation(spark, f"{other}.w", f"{schema}.v")
    assert_rows(spark.table(f"{schema}.v"), ROWS)
    assert get_populated_doc_fields(describe(spark, f"{schema}.v")) == original_docs
    assert spark.catalog.currentDatabase() == "default"


def test_rename_skips_missing_source_and_rejects_existing_target(spark, schema, rows):
    build_table(rows, f"{schema}.t")
    build_view(spark, f"{schema}.v", "SELECT 1 AS one")
    assert relations.rename_relation(spark, f"{schema}.absent", f"{schema}.t") is None
    with pytest.raises(RelationExistsError):
        relations.rename_relation(spark, f"{schema}.v", f"{schema}.T")
    assert list_relation_names(spark, schema) == ["t", "v"]


def test_live_catalog_report_lists_only_published_relations_with_docs(
    spark, schema, rows
):
    build_table(rows, f"{schema}.t", types={"part": "varchar(9)"})
    persist_docs(
        spark, f"{schema}.t", Docs("Long text", "Label", {"id": Docs("The key")})
    )
    rows.createOrReplaceTempView("only_temporary")
    with staged(rows, f"{schema}.t"):
        report = column_report(read_live_catalog(spark, [schema, schema.upper()]))

    columns = [
        "table_name",
        "table_type",
        "table_comment",
        "column_name",
        "column_type",
    ]
    flags = ["stats:column_count:include", "stats:system_table_name:include"]
    assert [
        tuple(row)
        for row in report.select(*columns, "column_comment", *flags).collect()
    ] == [
        ("t", "table", "Label", "id", "int", "The key", 1, 0),
        ("t", "table", "Label", "part", "varchar", None, 1, 0),
    ]


def test_report_is_empty_for_empty_or_missing_schema(spark, schema):
    for schemas in ([schema], ["no_such_schema"], []):
        report = column_report(read_live_catalog(spark, schemas))
        assert (len(report.columns), report.count()) == (27, 0)
