"""Test the error bounds of approximate statistics and the accuracy of type suggestions."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from sparkmart.catalog.type_suggestions import train_type_model, suggest_types
from sparkmart.operators.sketches import find_frequent_values
from sparkmart.plans.catalog_reports import suggest_column_types
from sparkmart.plans.inputs import input_path
from sparkmart.plans.quality import approx_hot_keys, approx_key_profile, approx_lateness
from tests.support import assert_rows


@pytest.fixture(params=["given", "awkward", "empty"])
def folder(request, inputs):
    return inputs[request.param]


@pytest.fixture
def postings(folder):
    return pq.read_table(input_path(folder, "postings")).to_pydict()


def test_column_profile_is_within_error_bounds(spark, folder, postings):
    profile = approx_key_profile(spark, folder).collect()
    assert [row.column_name for row in profile] == list(postings)
    for row in profile:
        values = postings[row.column_name]
        n_distinct = len(set(values) - {None})
        assert (row.n_rows, row.n_nulls) == (len(values), values.count(None))
        assert abs(row.approx_distinct - n_distinct) <= 0.05 * n_distinct


def test_lateness_percentiles_are_within_error_bounds(spark, folder, postings):
    lags = defaultdict(list)
    for batch, booked, updated in zip(
        *map(postings.get, ["batch_no", "booked_at", "updated_at"])
    ):
        if booked and updated:
            lags[batch].append((updated - booked) // timedelta(seconds=1))
    estimates = approx_lateness(spark, folder).collect()
    assert sorted(row[:2] for row in estimates) == [
        (batch, percentile) for batch in sorted(lags) for percentile in (50, 90, 95, 99)
    ]
    for batch, percentile, n_rows, lag in estimates:
        sorted_lags = sorted(lags[batch])
        min_rank = bisect_left(sorted_lags, lag) + 1
        max_rank = bisect_right(sorted_lags, lag)
        tolerance = 0.005 * n_rows + 1
        assert n_rows == len(sorted_lags) and min_rank <= max_rank
        assert min_rank - tolerance <= percentile / 100 * n_rows <= max_rank + tolerance


def test_hot_key_counts_are_within_error_bounds(spark, folder, postings):
    hot_keys = approx_hot_keys(spark, folder).collect()
    for name in ("account_id", "posting_id", "branch_code"):
        exact = Counter(str(value) for value in postings[name] if value is not None)
        estimates = {
            row.key_value: row.approx_rows
            for row in hot_keys
            if row.column_name == name
        }
        assert {
            value for value, n in exact.items() if n >= 0.01 * exact.total()
        } <= set(estimates)
        for value, estimate in estimates.items():
            assert exact[value] >= 0.005 * exact.total()
            assert abs(estimate - exact[value]) <= 0.005 * exact.total()


def test_finds_frequent_value_at_threshold_in_high_cardinality_column(spark):
    row_id = F.col("id")
    value = when(row_id % 100 == 0, -1).when(row_id % 201 == 1, -2).otherwise(row_id)
    df = spark.range(0, 1_000_000, numPartitions=40).select(value.alias("v"))
    assert_rows(find_frequent_values(df, ["v"], 0.01).select("key_value"), [("-1",)])


def test_suggestions_outperform_last_token_baseline_on_holdout_schema(spark, inputs):
    columns = pq.read_table(input_path(inputs["given"], "catalog_columns")).to_pylist()
    type_counts_by_token = defaultdict(Counter)
    type_counts = Counter()

    def get_last_token(name):
        return name.strip().upper().rpartition("_")[2]

    for col in columns:
        if col["table_schema"].strip().upper() != "MART":
            type_counts_by_token[get_last_token(col["column_name"])][
                col["data_type"].strip()
            ] += 1
            type_counts[col["data_type"].strip()] += 1

    def predict_baseline(name):
        return (type_counts_by_token[get_last_token(name)] or type_counts).most_common(
            1
        )[0][0]

    holdout = suggest_column_types(spark, inputs["given"]).collect()
    assert len(holdout) == len(columns) - type_counts.total()
    n_correct = sum(row.suggested_type == row.actual_type for row in holdout)
    assert n_correct > sum(
        predict_baseline(row.column_name) == row.actual_type for row in holdout
    )


def test_suggestions_fall_back_from_last_token_to_suffix_to_most_common_type(frame):
    examples = [(f"{word}_AMT", "decimal ") for word in ("FEE", "TAX", "TIP")]
    examples += [(f"{word}_NO", "INTEGER") for word in ("LOT", "BIN", "ROW", "BOX")]
    training_df = frame("column_name string, data_type string", *examples)
    input_df = frame("column_name string", (" net_amt",), ("NETAMT2",), ("𝄞",), ("",))
    suggestions_df = suggest_types(input_df, train_type_model(training_df))
    assert dict(suggestions_df.collect()) == {
        " net_amt": "DECIMAL",
        "NETAMT2": "DECIMAL",
        "𝄞": "INTEGER",
        "": "INTEGER",
    }
    untrained_df = suggest_types(input_df, train_type_model(training_df.where("false")))
    assert_rows(untrained_df.select("suggested_type"), [(None,)] * 4)
