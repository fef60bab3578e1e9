"""Equi-joins that handle skewed join keys.

All joins return the left columns followed by the right non-key columns. Join keys of different
types are coerced as in a regular join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from sparkmart.operators.frames import row_hash
from sparkmart.operators.sketches import find_frequent_values
from sparkmart.session import broadcast_bytes, shuffle_partitions
from sparkmart.workspace import checkpoint, estimated_bytes

_SALT_COLUMN = "_route"
# Keys that account for this fraction of the fact rows are salted across `_NUM_SALTS` tasks.
_HOT_KEY_FRACTION = 0.005
_NUM_SALTS = 256
# Approximate number of rows per side in each tile of a many-to-many join.
_TILE_ROWS = 128
# Memory overhead per broadcast value, in bytes.
_FIELD_OVERHEAD = 16
# Maximum number of 64-bit words in a Bloom filter, and bits set per key within a single word.
_FILTER_WORDS, _FILTER_BITS = 2**20, 3


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join `rows` to a table that was just aggregated by the join key.

    Adaptive query execution (AQE) only splits a skewed key if both sides are shuffled for the join
    itself, but an aggregate's output partitioning is reused instead. Adding the key hash to the
    join condition forces that shuffle. The join is evaluated lazily.
    """
    key_hash = _key_hash(rows, table, on)
    return _join_salted(
        rows.withColumn(_SALT_COLUMN, key_hash),
        table.withColumn(_SALT_COLUMN, key_hash),
        on,
        how,
        [],
        match_nulls,
    )


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    conditions: Sequence[Column] = (),
    fact_keys: DataFrame | None = None,
) -> DataFrame:
    """Join a fact table to a smaller dimension with an inner, left, left_semi or left_anti join.

    The dimension's size is computed eagerly, so it should be stored or checkpointed. A small
    dimension is broadcast to avoid shuffling the facts; otherwise, hot keys in the facts are
    salted. Pass `fact_keys` to detect hot keys from a cheaper source of the key columns than
    `facts`.
    """
    if can_be_broadcast(dimension):
        return _join(facts, broadcast(dimension), on, how, conditions)

    keys_df = facts.select(*on) if fact_keys is None else fact_keys
    key_hash = _key_hash(facts, dimension, keys_df.columns)
    hot_keys_df = find_frequent_values(
        keys_df.select(key_hash.alias("hash")), ["hash"], _HOT_KEY_FRACTION
    )
    is_hot = key_hash.isin([int(row.key_value) for row in hot_keys_df.collect()])
    num_salts = when(is_hot, _NUM_SALTS).otherwise(1)
    salted_df = facts.withColumn(
        _SALT_COLUMN, key_hash.bitwiseXOR(_compute_salt(facts, num_salts))
    )
    replicated_df = dimension.withColumn(_SALT_COLUMN, _explode_salts(num_salts))
    replicated_df = replicated_df.withColumn(
        _SALT_COLUMN, key_hash.bitwiseXOR(col(_SALT_COLUMN))
    )
    return _join_salted(salted_df, replicated_df, on, how, conditions)


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into definite non-matches and possible matches, without shuffling them.

    `keys_df` is reduced to a Bloom filter that can be broadcast regardless of the key count. The
    false positive rate increases with the number of keys.
    """
    key_hash = _key_hash(rows, keys_df, on)
    word_index = pmod(key_hash, lit(_FILTER_WORDS))
    bitmask = lit(0).cast("long")
    for i in range(_FILTER_BITS):
        bit_index = shiftright(key_hash, 32 + 6 * i).bitwiseAND(63).cast("int")
        bitmask = bitmask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )
    bloom_df = checkpoint(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(bitmask).alias("_bits"))
    )
    joined_df = rows.join(broadcast(bloom_df), word_index == col("_word"), "left")
    may_match = coalesce("_bits", lit(0)).bitwiseAND(bitmask) == bitmask
    return tuple(
        joined_df.where(predicate).drop(*bloom_df.columns)
        for predicate in (~may_match, may_match)
    )


def join_many_to_many(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = _TILE_ROWS
) -> DataFrame:
    """Inner join two DataFrames whose keys may be skewed on both sides.

    Such keys produce a large output even from a small input, which AQE can't detect. Their rows
    are split into tiles, and each pair of tiles is joined independently. Both inputs are read
    twice.
    """
    tagged_keys_df = left.select(*on, lit(True).alias("is_left")).unionByName(
        right.select(*on, lit(False).alias("is_left"))
    )
    tile_counts_df = tagged_keys_df.groupBy(*on).agg(
        ceil(count_if("is_left") / tile_rows).alias("_rows"),
        ceil(count_if(~col("is_left")) / tile_rows).alias("_columns"),
    )
    tiled_keys_df = checkpoint(tile_counts_df.where(col("_rows") * col("_columns") > 1))
    if tiled_keys_df.isEmpty():
        return _join(left, right, on, "inner")

    def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        with_counts_df = join_dimension(df, tiled_keys_df, on, "left").fillna(
            1, [salt_col, replica_col]
        )
        salted_df = with_counts_df.withColumn(
            salt_col, _compute_salt(df, col(salt_col))
        )
        return salted_df.withColumn(replica_col, _explode_salts(col(replica_col)))

    join_keys = [*on, "_rows", "_columns"]
    # Set an explicit partition count so Spark doesn't coalesce the tiles.
    num_partitions = shuffle_partitions(left.sparkSession)
    left_tiles_df = assign_tiles(left, "_rows", "_columns").repartition(
        num_partitions, *join_keys
    )
    return _join(
        left_tiles_df, assign_tiles(right, "_columns", "_rows"), join_keys, "inner"
    ).drop(*join_keys[-2:])


def can_be_broadcast(rows: DataFrame) -> bool:
    """Scan `rows` to check whether they fit within `spark.sparkmart.broadcastBytes`."""
    max_bytes = broadcast_bytes(rows.sparkSession)
    row_overhead = _FIELD_OVERHEAD * len(rows.columns)
    # A row count can rule out a large table without decoding any values.
    if (
        estimated_bytes(rows) or 0
    ) > max_bytes and rows.count() * row_overhead > max_bytes:
        return False
    row_bytes = octet_length(struct("*").cast("string")) + row_overhead
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def _key_hash(left: DataFrame, right: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join key using common types, since an int and a bigint hash differently."""

    def cast_to_common_type(name: str) -> Column:
        key_dfs = left.select(name), right.select(name)
        key_types = {df.schema[0].dataType for df in key_dfs}
        if len({dtype.simpleString() for dtype in key_types}) == 1:
            return col(name)
        # Strings are cast to the other side's type; any other pair uses the wider type.
        non_string_types = [
            dtype for dtype in key_types if not isinstance(dtype, StringType)
        ]
        common_type = (
            non_string_types[0]
            if len(non_string_types) == 1
            else key_dfs[0].union(key_dfs[1]).schema[0].dataType
        )
        return col(name).try_cast(common_type)

    return xxhash64(*map(cast_to_common_type, on))


def _compute_salt(rows: DataFrame, num_salts: Column) -> Column:
    """Compute a salt in [0, `num_salts`) from the row's values and input partition ID.

    The partition ID spreads out exact duplicates. Unlike a random salt, this is stable across
    task retries.
    """
    return pmod(xxhash64(spark_partition_id(), row_hash(rows)), num_salts)


def _explode_salts(num_salts: Column) -> Column:
    return explode(sequence(lit(0), num_salts - 1))


def _join_salted(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    conditions: Sequence[Column],
    match_nulls: bool = False,
) -> DataFrame:
    return _join(left, right, [_SALT_COLUMN, *on], how, conditions, match_nulls).drop(
        _SALT_COLUMN
    )


def _join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    conditions: Sequence[Column] = (),
    match_nulls: bool = False,
) -> DataFrame:
    right_aliases = {name: f"_right_{name}" for name in on}
    key_pairs = [(col(name), col(alias)) for name, alias in right_aliases.items()]
    key_conditions = [a.eqNullSafe(b) if match_nulls else a == b for a, b in key_pairs]
    joined_df = left.join(
        right.withColumnsRenamed(right_aliases), [*key_conditions, *conditions], how
    )
    return joined_df.drop(*right_aliases.values())
