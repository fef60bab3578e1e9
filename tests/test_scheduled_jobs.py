"""Tests that repeated job runs against one target produce the same result as a single run."""

import re
from datetime import datetime

import pytest
from pyspark.sql.functions import monotonically_increasing_id

from sparkmart.errors import OutOfOrderBatchError
from sparkmart.operators.batches import BatchLog, iter_pending_batches_in_order
from sparkmart.operators.relations import new_schema
from sparkmart.operators.tables import append
from sparkmart.plans import all_jobs, equivalent_sql
from sparkmart.plans.inputs import SCHEMAS, input_path, read_input
from sparkmart.plans.warehouse import record_accounts
from sparkmart.workspace import make_unique_path
from tests.support import (
    assert_matches_sql,
    assert_rows,
    list_data_files,
    final_plan,
    list_relation_names,
    run_ahead,
)

JOBS = all_jobs()
BATCH_JOBS = [
    "load_timestamp",
    "incremental_append",
    "incremental_lookback",
    "incremental_merge",
    "incremental_delete_insert",
    "incremental_partition_merge",
    "incremental_daily_totals",
    "snapshot_timestamp",
    "snapshot_check",
    "snapshot_with_closures",
]
STREAMED_TABLES = {
    "stream_append": "postings",
    "stream_merge": "postings",
    "stream_checks": "postings",
    "stream_daily_totals": "postings",
    "stream_snapshot": "account_extracts",
}


@pytest.fixture(scope="module")
def batch_runs(request, spark, inputs, earlier_input):
    def check_job(name):
        job = JOBS[name]
        target = f"{new_schema(spark, 'test')}.t"
        input_dir = inputs["awkward"]
        job(spark, earlier_input, target)
        job(spark, input_dir, target)
        files_before_rerun = list_data_files(spark, target)
        assert_matches_sql(
            job(spark, input_dir, target), equivalent_sql(job), input_dir
        )
        assert list_data_files(spark, target) == files_before_rerun

    with run_ahead(request, check_job) as results:
        yield results


@pytest.fixture(scope="module")
def stream_runs(request, spark, inputs):
    def check_job(name):
        job = JOBS[name]
        target = f"{new_schema(spark, 'test')}.t"
        input_dir = inputs["awkward"]
        df = read_input(spark, input_dir, STREAMED_TABLES[name])
        landing_dir = make_unique_path(spark, "inbox")
        for parity in (1, 0):
            df.where(monotonically_increasing_id() % 2 == parity).write.parquet(
                landing_dir, "append"
            )
            result_df = job(spark, input_dir, target, landing_dir)
        assert_matches_sql(result_df, equivalent_sql(job), input_dir)

    with run_ahead(request, check_job) as results:
        yield results


@pytest.mark.parametrize("name", ["snapshot_check", "record_accounts"])
def test_out_of_order_extract_is_rejected_and_stays_pending(
    spark, schema, frame, tmp_path, name
):
    target = f"{schema}.t"

    def load_extracts(*months):
        rows = [(month, datetime(2024, month, 1), *[None] * 5) for month in months]
        extracts = frame(SCHEMAS["account_extracts"], *rows)
        input_dir = tmp_path / str(len(months))
        if name in JOBS:
            extracts.write.parquet(input_path(input_dir, "account_extracts"))
            JOBS[name](spark, str(input_dir), target)
        else:
            record_accounts(extracts, target)

    load_extracts(1, 3)
    with pytest.raises(OutOfOrderBatchError, match="2024-02-01"):
        load_extracts(1, 2, 3, 4)
    assert BatchLog(spark, target).finished() == {
        f"2024-0{m}-01 00:00:00" for m in (1, 3, 4)
    }
    assert_rows(spark.table(target).select("account_id"), [(1,), (3,), (4,)])


def test_pending_extracts_are_read_with_partition_pruning(spark, schema, inputs):
    extracts = read_input(spark, inputs["awkward"], "account_extracts")
    target = f"{schema}.t"
    for batch in iter_pending_batches_in_order(extracts, "extracted_at", target):
        assert re.search(
            r"PartitionFilters: \[[^\]]*staged_delivery", final_plan(batch.rows)
        )
        append(batch.rows, target)
    assert_rows(spark.table(target), extracts.collect())
    assert list_relation_names(spark, schema) == ["t"]
