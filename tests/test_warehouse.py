"""Tests for the end-to-end warehouse build and its shared working directory."""

from types import SimpleNamespace
from unittest.mock import patch

import pytest

from sparkmart.errors import ConfigurationError
from sparkmart.operators.batches import BatchLog
from sparkmart.operators.history import read_history
from sparkmart.plans import all_jobs, equivalent_sql
from sparkmart.plans.catalog_reports import catalog_export
from sparkmart.plans.models import largest_postings
from sparkmart.plans.warehouse import warehouse_build
from sparkmart.workspace import make_unique_path, shared_folder
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_rows,
    list_data_files,
    list_relation_names,
)


def test_warehouse_build_recovers_from_crash_and_is_idempotent(
    spark, schema, inputs, earlier_input
):
    input_dir = inputs["awkward"]
    sql = equivalent_sql(warehouse_build)
    assert_matches_sql(
        warehouse_build(spark, earlier_input, schema), sql, earlier_input
    )
    with patch.object(BatchLog, "record", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        warehouse_build(spark, input_dir, schema)
    assert_matches_sql(warehouse_build(spark, input_dir, schema), sql, input_dir)

    files_before_rerun = list_data_files(spark, f"{schema}.current_postings")
    assert_matches_sql(warehouse_build(spark, input_dir, schema), sql, input_dir)
    assert list_data_files(spark, f"{schema}.current_postings") == files_before_rerun

    history_sql = equivalent_sql(all_jobs()["snapshot_check"])
    assert_matches_sql(
        read_history(spark, f"{schema}.account_history"), history_sql, input_dir
    )
    statuses = dict(spark.table(f"{schema}.check_results").drop("n_failures").collect())
    assert (statuses["posting_is_unique"], statuses["status_is_known"]) == (
        "pass",
        "fail",
    )
    documented_df = spark.table(f"{schema}.catalog_report").where(
        "column_comment IS NOT NULL"
    )
    assert_rows(
        documented_df.select("table_name", "table_type", "table_comment").distinct(),
        [
            ("monthly_activity", "table", "Monthly activity"),
            ("territory_activity", "view", "Territory activity"),
        ],
    )
    assert not [
        name for name in list_relation_names(spark, schema) if name.startswith("tmp__")
    ]


def test_catalog_export_overwrites_previous_export(spark, schema, inputs):
    assert not catalog_export(spark, inputs["awkward"], f"{schema}.documents").isEmpty()
    assert catalog_export(spark, inputs["empty"], f"{schema}.documents").isEmpty()


def test_empty_preview_preserves_columns(spark, inputs):
    preview = largest_postings(spark, inputs["awkward"], n_rows=0)
    assert (len(preview.columns), preview.count()) == (4, 0)


def test_intermediate_paths_use_configured_checkpoint_dir(spark):
    assert make_unique_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
