"""Single-pass approximate aggregations whose memory use is independent of table size.

Each task builds a sketch of its own rows, and only the sketches are shuffled.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from sparkmart.functions.quoting import column

# Sketches are first merged in this many shards, so no task receives one from every scan task.
_NUM_SHARDS = 256
# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14
# Maximum rank error of a percentile, as a fraction of the row count.
_RANK_ERROR = 0.001


def profile_columns(df: DataFrame) -> DataFrame:
    """Return column_name, exact n_rows and n_nulls, and approx_distinct (non-null) per column."""
    indexed_columns = list(enumerate(df.columns))
    hashes = []
    agg_exprs = [count("*").alias("n_rows")]
    for i, name in indexed_columns:
        hashes.append(
            when(column(name).isNotNull(), xxhash64(column(name))).alias(f"hash_{i}")
        )
        agg_exprs.append((count("*") - count(f"hash_{i}")).alias(f"nulls_{i}"))
        agg_exprs.append(
            hll_sketch_agg(f"hash_{i}", _REGISTER_BITS).alias(f"values_{i}")
        )
    profiles = [
        struct(
            lit(name).alias("column_name"),
            zeroifnull(F.sum("n_rows")).alias("n_rows"),
            zeroifnull(F.sum(f"nulls_{i}")).alias("n_nulls"),
            hll_sketch_estimate(hll_union_agg(f"values_{i}")).alias("approx_distinct"),
        )
        for i, name in indexed_columns
    ]
    shard_stats = _with_shard_id(df.select(*hashes)).groupBy("_lane").agg(*agg_exprs)
    return shard_stats.agg(array(*profiles).alias("profiles")).select(
        inline("profiles")
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Return each column's heavy hitters as column_name, key_value (a string) and approx_rows.

    The result includes every value found in at least `share` of a column's non-null rows, and none
    found in less than half that fraction. Counts come from a Misra-Gries sketch, sized to keep the
    error below `share` / 4 of the non-null row count.
    """
    max_tracked = ceil(16 / share)
    top_k = ceil(2 / share)
    values = (
        df.select(*[column(name).cast("string").alias(name) for name in columns])
        .unpivot([], None, "column_name", "key_value")
        .where(col("key_value").isNotNull())
    )
    sketch = call_function(
        "approx_top_k_accumulate", col("key_value"), lit(max_tracked)
    )
    shards = _with_shard_id(values).groupBy("column_name", "_lane")
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(max_tracked)
    )
    top_values = call_function("approx_top_k_estimate", merged_sketch, lit(top_k))
    return (
        shards.agg(sketch.alias("sketch"), count("*").alias("n_rows"))
        .groupBy("column_name")
        .agg(top_values.alias("top"), F.sum("n_rows").alias("n_rows"))
        .select(
            "column_name", "n_rows", inline("top").alias("key_value", "approx_rows")
        )
        .where(col("approx_rows") >= 0.75 * share * col("n_rows"))
        .drop("n_rows")
    )


def estimate_percentiles(
    df: DataFrame, group_by: Sequence[str], value: str, percents: Sequence[int]
) -> DataFrame:
    """Return the approximate percentile and exact non-null count (n_rows) per group and percent."""
    quantiles = [percent / 100 for percent in percents]
    estimates = percentile_approx(value, quantiles, ceil(1 / _RANK_ERROR))
    return (
        df.where(col(value).isNotNull())
        .groupBy(*group_by)
        .agg(count("*").alias("n_rows"), estimates.alias("estimates"))
        .select(*group_by, "n_rows", posexplode("estimates").alias("place", value))
        .select(
            *group_by,
            lit(list(percents))[col("place")].alias("percent"),
            "n_rows",
            value,
        )
    )


def _with_shard_id(df: DataFrame) -> DataFrame:
    return df.withColumn("_lane", pmod(spark_partition_id(), lit(_NUM_SHARDS)))
