"""Test every job that has a SQL equivalent against DuckDB on sample, edge-case and empty tables."""

import pytest

from sparkmart.plans import all_jobs, equivalent_sql
from tests.support import assert_matches_sql, run_ahead

JOBS_WITH_SQL = {name: job for name, job in all_jobs().items() if equivalent_sql(job)}


@pytest.fixture(scope="module")
def comparisons(request, spark, inputs):
    def compare(name, tables):
        job = JOBS_WITH_SQL[name]
        input_dir = inputs[tables]
        assert_matches_sql(job(spark, input_dir), equivalent_sql(job), input_dir)

    with run_ahead(request, compare) as futures:
        yield futures


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables", ["given", "awkward", "empty"])
def test_job_matches_equivalent_sql(request, comparisons, name, tables):
    comparisons[request.node.nodeid].result()


@pytest.mark.parametrize(
    "wrong_sql",
    [
        "SELECT 1::BIGINT AS id",
        "SELECT 0::BIGINT AS id FROM range(2)",
        "SELECT 0::INTEGER AS id",
        "SELECT 0::BIGINT AS other",
    ],
)
def test_sql_comparison_detects_mismatch(spark, inputs, wrong_sql):
    with pytest.raises(AssertionError):
        assert_matches_sql(spark.range(1), wrong_sql, inputs["empty"])
