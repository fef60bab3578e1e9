"""Tests that joins and ordering stay correct and balanced when one key has a third of the rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    repeat,
    spark_partition_id,
    when,
    xxhash64,
)

from sparkmart.operators.definitions import Layout
from sparkmart.operators.joins import join_dimension, join_many_to_many, lookup
from sparkmart.operators.ordering import (
    with_group_row_numbers,
    running,
    sort_with_row_numbers,
)
from sparkmart.session import BROADCAST_BYTES, GROUP_ROWS
from tests.support import assert_rows, final_plan, collect_row_counts, settings

NO_JOIN_OPTIMIZATIONS_CONF = {
    BROADCAST_BYTES: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with key 0 in a third of the rows and a null key in a tenth of the rest."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 10 != 1, col("id") % 1000)
    with settings(spark, NO_JOIN_OPTIMIZATIONS_CONF):
        yield spark.range(0, 30_000, numPartitions=8).withColumn("key", key)


@pytest.fixture
def names(spark):
    return spark.range(900).select(col("id").alias("key"), F.hex("id").alias("name"))


def get_max_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, names, how):
    salted_df = join_dimension(skewed, names, ["key"], how)
    assert collect_row_counts(salted_df) == collect_row_counts(
        skewed.join(names, "key", how).select(*salted_df.columns)
    )


def test_salted_join_distributes_hot_key(skewed, names):
    assert get_max_partition_fraction(skewed.join(names, "key", "left")) > 1 / 3
    assert (
        get_max_partition_fraction(join_dimension(skewed, names, ["key"], "left"))
        < 0.12
    )


def test_salted_join_distributes_duplicate_rows_from_many_partitions(skewed, names):
    duplicates_df = skewed.repartition(64, "id").select("key")
    assert (
        get_max_partition_fraction(
            join_dimension(duplicates_df, names, ["key"], "left")
        )
        < 0.12
    )


def test_dimension_is_broadcast_only_within_size_threshold(spark, skewed, names):
    with settings(spark, {BROADCAST_BYTES: "100000"}):
        assert "Exchange hashpartitioning" not in final_plan(
            join_dimension(skewed, names, ["key"])
        )
        large_dim_df = names.withColumn("name", repeat("name", 100))
        assert "Broadcast" not in final_plan(
            join_dimension(skewed, large_dim_df, ["key"])
        )


def test_lookup_against_aggregate_allows_aqe_skew_join(spark, skewed):
    counts_df = skewed.groupBy("key").count()
    low_skew_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, low_skew_threshold_conf):
        assert "skew=true" not in final_plan(skewed.join(counts_df, "key"))
        assert "skew=true" in final_plan(lookup(skewed, counts_df, ["key"]))


def test_lookup_is_null_safe_only_when_requested(frame):
    df = frame("key int", (1,), (None,))
    lookup_df = frame("key int, n int", (1, 1), (None, 2))
    assert_rows(lookup(df, lookup_df, ["key"], "left"), [(1, 1), (None, None)])
    assert_rows(lookup(df, lookup_df, ["key"], match_nulls=True), [(1, 1), (None, 2)])


def test_many_to_many_join_distributes_key_skewed_on_both_sides(skewed):
    left_df = skewed.where("id < 9000")
    right_df = left_df.withColumnRenamed("id", "other")
    joined_df = join_many_to_many(left_df, right_df, ["key"])
    checksum = [count("*"), bit_xor(xxhash64("key", "id", "other"))]
    assert (
        joined_df.agg(*checksum).first()
        == left_df.join(right_df, "key").agg(*checksum).first()
    )
    assert get_max_partition_fraction(joined_df) < 0.2


def test_row_numbering_splits_large_group_across_partitions(spark, skewed):
    expected, counts = [], {}
    for row in sorted(skewed.collect()):
        counts[row.key] = counts.get(row.key, 0) + 1
        expected.append((*row, counts[row.key]))
    with settings(spark, {GROUP_ROWS: "1000"}):
        numbered_df = with_group_row_numbers(
            skewed, "place", within=["key"], order_by=["id"], largest=10_000
        )
    assert_rows(numbered_df, expected)
    assert get_max_partition_fraction(numbered_df.where("place > 0")) < 0.25


def test_running_max_ignores_nulls(frame, any_size):
    df = frame(
        "key int, n int, v int",
        *[(1, n, v) for n, v in enumerate([None, 5, None, 3, 8])],
    )
    result_df = running(
        df, "high", F.max, col("v"), within=["key"], order_by=["n"], largest=5
    )
    assert_rows(result_df.select("n", "high"), enumerate([None, None, 5, 5, 5]))


def test_global_row_numbering_is_ordered_and_distributed(skewed):
    numbered_df = sort_with_row_numbers(skewed.fillna(-1), ["key", "id"], "row_no")
    rows = numbered_df.collect()
    assert [row.row_no for row in rows] == list(range(1, 30_001))
    assert rows == sorted(rows, key=lambda row: (row.key, row.id))
    assert get_max_partition_fraction(numbered_df) < 0.12


def test_large_partition_is_written_by_multiple_tasks(skewed):
    repartitioned_df = Layout(partition_by=["key"]).arrange(skewed)
    assert collect_row_counts(repartitioned_df) == collect_row_counts(skewed)
    assert get_max_partition_fraction(repartitioned_df) < 0.2
