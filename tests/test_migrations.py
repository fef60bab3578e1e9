"""Test multi-step migrations: type changes with dependent views, three-part names, SQL headers."""

import pytest
from pyspark.errors import AnalysisException

from sparkmart.errors import ConfigurationError
from sparkmart.operators.definitions import describe
from sparkmart.operators.docs import Docs
from sparkmart.operators.migrations import (
    BuildTable,
    BuildView,
    Document,
    Rename,
    Retype,
    migrate,
)
from sparkmart.operators.relations import new_schema, list_relations, rename_relation
from sparkmart.session import clone_session
from tests.support import assert_rows, list_relation_names

ITEMS_SQL = "SELECT 1 AS qty, 500 AS price"


@pytest.mark.parametrize("change", ["label", "comment", "column", "move"])
def test_view_preserves_column_mapping_after_base_table_type_change(
    spark, schema, change
):
    view = f"{schema}.v"
    moved_view = f"{new_schema(spark, 'test')}.v"
    changes = {
        "label": Document(view, Docs(short_description="Items")),
        "comment": Document(view, Docs("All items")),
        "column": Document(view, Docs(columns={"price": Docs("In cents")})),
        "move": Rename(view, to=moved_view),
    }
    build_steps = [
        BuildTable(f"{schema}.t", ITEMS_SQL),
        BuildView(view, f"SELECT * FROM {schema}.t -- all"),
    ]
    migrate(
        spark, [*build_steps, Retype(f"{schema}.t", {"qty": "bigint"}), changes[change]]
    )
    row = spark.table(moved_view if change == "move" else view).first()
    assert list(row.asDict().items()) == [("qty", 1), ("price", 500)]


def test_two_and_three_part_names_resolve_to_same_relation(spark, schema):
    qualified = f"Spark_Catalog.{schema}"
    migrate(
        spark,
        [BuildTable(f"{qualified}.T", ITEMS_SQL), BuildView(f"{schema}.v", ITEMS_SQL)],
    )
    assert rename_relation(spark, f"{schema}.v", f"{qualified}.w") == f"{schema}.w"
    assert list_relations(spark, qualified) == [
        f"spark_catalog.{schema}.{name}" for name in "tw"
    ]
    assert describe(spark, f"{qualified}.t") == describe(spark, f"{schema}.t")


def test_invalid_name_aborts_migration_before_any_change(spark, schema):
    with pytest.raises(ConfigurationError):
        migrate(
            spark,
            [BuildTable(f"{schema}.t", ITEMS_SQL), Rename(f"{schema}.t", to="a.b.c.d")],
        )
    assert list_relation_names(spark, schema) == []


@pytest.mark.parametrize("build", [BuildTable, BuildView])
def test_sql_header_runs_before_build_and_failure_leaves_target_unchanged(
    spark, schema, build
):
    session = clone_session(spark)
    target = f"{schema}.model"
    migrate(
        session,
        [BuildTable(f"{schema}.items", ITEMS_SQL), build(target, "SELECT 0 AS qty")],
    )
    migrate(session, [build(target, "SELECT qty FROM items", header=[f"USE {schema}"])])
    with pytest.raises(AnalysisException):
        migrate(
            session, [build(target, "SELECT 2 AS qty", header=["USE no_such_schema"])]
        )
    assert_rows(spark.table(target), [(1,)])
    assert spark.catalog.currentDatabase() == "default"
