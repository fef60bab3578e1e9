"""Upsert rows into a table by key.

A merge rewrites every affected partition. To keep partitions small, a target can be partitioned by
`KEY_BUCKET`, a column that merges populate with a hash of the key. The bucket count is doubled
whenever the buckets grow too large.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    nullif,
    pmod,
    struct,
    to_json,
    when,
)

from sparkmart.errors import KeyViolationError
from sparkmart.functions.names import TABLE
from sparkmart.functions.quoting import quote_relation
from sparkmart.operators.definitions import Definition, Layout
from sparkmart.operators.frames import any_null, latest_per_key
from sparkmart.operators.joins import (
    can_be_broadcast,
    join_dimension,
    split_by_bloom_filter,
)
from sparkmart.operators.publishing import recover
from sparkmart.operators.tables import (
    align_columns,
    build_table,
    replace_partitions,
    replace_table,
)
from sparkmart.session import bucket_bytes, bucket_count
from sparkmart.workspace import cached, checkpoint, estimated_bytes

KEY_BUCKET = "key_bucket"
_KEY_BUCKETS_PROPERTY = "sparkmart.key_buckets"


def read_merged(spark: SparkSession, table: str) -> DataFrame:
    """Read a merge target without its `KEY_BUCKET` column."""
    return spark.table(quote_relation(table)).drop(KEY_BUCKET)


def find_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return null or duplicate keys, with `problem` ('null_key', 'duplicate_key') and `n_rows`."""
    violation_type = when(any_null(key), "null_key").when(
        col("n_rows") > 1, "duplicate_key"
    )
    return (
        df.groupBy(*key)
        .agg(count("*").alias("n_rows"))
        .select(*key, violation_type.alias("problem"), "n_rows")
        .where(col("problem").isNotNull())
    )


def require_unique_keys(df: DataFrame, key: Sequence[str]) -> None:
    """Raise `KeyViolationError` if any key is null or duplicated."""
    violations_df = checkpoint(find_key_violations(df, key))
    if violations_df.count():
        raise KeyViolationError(
            f"the source has null or repeated {list(key)}", violations_df
        )


def require_non_null_keys(df: DataFrame, key: Sequence[str]) -> None:
    """Raise `KeyViolationError` if any key is null."""
    null_keys_df = df.where(any_null(key))
    if not null_keys_df.isEmpty():
        raise KeyViolationError(
            f"the source has null {list(key)}", find_key_violations(null_keys_df, key)
        )


def merge(
    source: DataFrame, target: str, key: Sequence[str], layout: Layout | None = None
) -> None:
    """Upsert `source` into `target`, replacing rows with matching keys and inserting the rest.

    A source with null or duplicate keys is rejected, and a failed merge leaves the target
    unchanged. A merge interrupted while publishing is completed by the next write to the target.

    The first run creates the target with `layout`. By default it is bucketed by key, so later runs
    shuffle only the source, and each bucket is a partition, so they rewrite only the affected
    buckets. An unpartitioned target is rewritten in full.
    """
    with cached(source):
        require_unique_keys(source, key)
        _upsert(source, target, key, layout)


def merge_newest(
    versions: DataFrame,
    target: str,
    key: Sequence[str],
    newer_by: Sequence[str],
    layout: Layout | None = None,
) -> None:
    """Upsert the latest record for each key, ordered by `newer_by` with nulls lowest.

    Multiple versions of a key can arrive in any order, across any number of runs. Rows with a null
    key are ignored. See `merge` for the target's layout.
    """
    latest_df = latest_per_key(versions.where(~any_null(key)), key, newer_by)
    _upsert(latest_df, target, key, layout, newer_by)


def replace_by_key(
    source: DataFrame,
    target: str,
    key: Sequence[str],
    partition_by: Sequence[str] = (KEY_BUCKET,),
) -> None:
    """Delete all target rows whose key is in the source, then insert all source rows.

    Use this for keys with multiple rows, such as an order and its line items. Null keys are
    rejected because later runs could never replace them. The target is published as in `merge`,
    but isn't bucketed because the keys may be heavily skewed. Existing rows are shuffled only if
    they are candidates for replacement.
    """
    require_non_null_keys(source, key)
    definition = recover(source.sparkSession, target)
    if definition is None or definition.kind != TABLE:
        _create_merge_target(source, target, key, Layout(partition_by))
        return
    definition = _rebucket_if_needed(source.sparkSession, target, definition, key)
    target_df = source.sparkSession.table(quote_relation(target))
    arrange = definition.layout.arrange
    incoming_df = _align_to_target(source, definition, key)
    keys_df = source.select(*key).distinct()
    # Even a skewed key contributes only one row per task and partition to this join.
    matched_df = checkpoint(
        _select_keys_and_partitions(target_df, definition, key)
        .distinct()
        .join(keys_df, list(key), "left_semi")
    )
    matched_keys_df = matched_df.select(*key)

    def get_retained_rows(df: DataFrame) -> DataFrame:
        if can_be_broadcast(matched_keys_df):
            return df.join(broadcast(matched_keys_df), list(key), "left_anti")
        unmatched_df, candidates_df = split_by_bloom_filter(df, matched_keys_df, key)
        return unmatched_df.unionByName(
            arrange(join_dimension(candidates_df, matched_keys_df, key, "left_anti"))
        )

    _replace_rows(incoming_df, target, definition, matched_df, get_retained_rows)


def _upsert(
    source: DataFrame,
    target: str,
    key: Sequence[str],
    layout: Layout | None,
    newer_by: Sequence[str] = (),
) -> None:
    spark = source.sparkSession
    definition = recover(spark, target)
    if definition is None or definition.kind != TABLE:
        _create_merge_target(
            source, target, key, layout or Layout([KEY_BUCKET], bucket_by=key)
        )
        return
    definition = _rebucket_if_needed(spark, target, definition, key)
    target_df, incoming_df = spark.table(quote_relation(target)), _align_to_target(
        source, definition, key
    )
    if definition.layout.bucket_by:
        # The source is joined several times, so shuffle it into the target's buckets once up front.
        incoming_df = definition.layout.arrange(incoming_df)
    if newer_by:
        incoming_df = _filter_new_or_updated(incoming_df, target_df, key, newer_by)

    def get_retained_rows(df: DataFrame) -> DataFrame:
        return definition.layout.arrange(df.join(incoming_df, list(key), "left_anti"))

    with cached(incoming_df):
        # The count also materializes the cache; Spark doesn't know its partitioning until then.
        if incoming_df.count():
            matched_df = _select_keys_and_partitions(target_df, definition, key).join(
                incoming_df, list(key), "left_semi"
            )
            _replace_rows(
                incoming_df, target, definition, matched_df, get_retained_rows
            )


def _create_merge_target(
    source: DataFrame, target: str, key: Sequence[str], layout: Layout
) -> None:
    if KEY_BUCKET not in layout.partition_by:
        build_table(source, target, layout)
        return
    num_buckets = layout.buckets or bucket_count(source.sparkSession)
    bucketed_df = _with_key_bucket(source, key, num_buckets)
    layout = replace(layout, buckets=num_buckets)
    build_table(
        bucketed_df,
        target,
        layout,
        properties={_KEY_BUCKETS_PROPERTY: str(num_buckets)},
    )


def _rebucket_if_needed(
    spark: SparkSession, target: str, definition: Definition, key: Sequence[str]
) -> Definition:
    """Rebucket the table if its buckets have grown too large, and return its definition.

    The bucket count at least doubles each time, so the total cost stays below two full rewrites.
    """
    if KEY_BUCKET not in definition.layout.partition_by:
        return definition
    # Spark only checks partition file sizes when there is a partition filter.
    target_df = spark.table(quote_relation(target)).where(col(KEY_BUCKET) >= 0)
    current_buckets = int(definition.properties.get(_KEY_BUCKETS_PROPERTY, 0))
    table_bytes = estimated_bytes(target_df) or 0
    num_buckets = current_buckets or definition.layout.buckets or bucket_count(spark)
    while table_bytes > num_buckets * bucket_bytes(spark):
        num_buckets *= 2
    if num_buckets == current_buckets:
        return definition
    properties = {**definition.properties, _KEY_BUCKETS_PROPERTY: str(num_buckets)}
    new_definition = replace(
        definition,
        layout=replace(definition.layout, buckets=num_buckets),
        properties=properties,
    )
    replace_table(
        _with_key_bucket(read_merged(spark, target), key, num_buckets),
        target,
        definition,
        new_definition,
    )
    return new_definition


def _align_to_target(
    source: DataFrame, definition: Definition, key: Sequence[str]
) -> DataFrame:
    if KEY_BUCKET in definition.layout.partition_by:
        source = _with_key_bucket(
            source, key, int(definition.properties[_KEY_BUCKETS_PROPERTY]), definition
        )
    return align_columns(source, definition)


def _with_key_bucket(
    df: DataFrame,
    key: Sequence[str],
    num_buckets: int,
    definition: Definition | None = None,
) -> DataFrame:
    """Add the `KEY_BUCKET` column.

    Uses Spark's bucketing hash on the target's column types, so each partition holds one bucket.
    """
    key_cols = (
        [col(name).cast(definition.column(name).type) for name in key]
        if definition
        else key
    )
    return df.withColumn(KEY_BUCKET, pmod(F.hash(*key_cols), lit(num_buckets)))


def _select_keys_and_partitions(
    target_df: DataFrame, definition: Definition, key: Sequence[str]
) -> DataFrame:
    """Select only the key and partition columns needed to find the affected partitions."""
    return target_df.select(*dict.fromkeys([*key, *definition.layout.partition_by]))


def _replace_rows(
    incoming_df: DataFrame,
    target: str,
    definition: Definition,
    matched_df: DataFrame,
    get_retained_rows: Callable[[DataFrame], DataFrame],
) -> None:
    """Replace existing rows with the incoming rows by key, and publish the target.

    `matched_df` holds the partition values of the rows being replaced. `get_retained_rows` filters
    existing rows down to those to keep and distributes them for writing.
    """
    target_df = incoming_df.sparkSession.table(quote_relation(target))
    arrange = definition.layout.arrange

    def merge_incoming(existing_df: DataFrame) -> DataFrame:
        return arrange(incoming_df).unionByName(get_retained_rows(existing_df))

    if not definition.can_be_patched:
        replace_table(
            merge_incoming(target_df), target, definition, definition, arranged=True
        )
        return
    partition_cols = definition.layout.partition_by
    partition_json = _partition_as_json(definition)
    affected_df = (
        matched_df.select(*partition_cols)
        .union(incoming_df.select(*partition_cols))
        .distinct()
    )
    affected_partitions = sorted(
        {row[0] for row in affected_df.select(partition_json).collect()}
    )
    merged_df = merge_incoming(
        target_df.where(partition_json.isin(affected_partitions))
    )
    replace_partitions(
        merged_df,
        target,
        definition,
        [json.loads(partition) for partition in affected_partitions],
    )


def _filter_new_or_updated(
    incoming_df: DataFrame,
    target_df: DataFrame,
    key: Sequence[str],
    newer_by: Sequence[str],
) -> DataFrame:
    """Return incoming rows that have a new key or a newer version than the target row."""
    new_version, old_version = (
        struct(*[f"{alias}.{name}" for name in newer_by]) for alias in ("new", "old")
    )
    key_conditions = [col(f"new.{name}") == col(f"old.{name}") for name in key]
    # Avoid an anti join: Spark would push it below the source's bucketing and shuffle the target.
    joined_df = incoming_df.alias("new").join(
        target_df.alias("old"), key_conditions, "left"
    )
    return joined_df.where(
        col(f"old.{key[0]}").isNull() | (new_version > old_version)
    ).select("new.*")


def _partition_as_json(definition: Definition) -> Column:
    """Serialize a row's partition values as JSON, treating empty strings as null like Spark."""
    partition_values = [
        nullif(
            col(name).cast(definition.column(name).type).cast("string"), lit("")
        ).alias(name)
        for name in definition.layout.partition_by
    ]
    return to_json(struct(*partition_values), {"ignoreNullFields": "false"})
