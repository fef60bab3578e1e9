"""DataFrame helpers shared across operators."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, max_by, struct, xxhash64

from sparkmart.functions.quoting import column, identifier


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def columns_except(df: DataFrame, *excluded: str) -> list[str]:
    """Return the column names not in `excluded` (case-insensitive)."""
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in df.columns if name.lower() not in excluded_lower]


def row_hash(df: DataFrame) -> Column:
    """Return a 64-bit hash of all values in a row."""
    # Spark cannot hash maps, so cast them. It also skips nulls, so hash their positions too.
    values = [
        column(name).cast("string") if "map<" in dtype else column(name)
        for name, dtype in df.dtypes
    ]
    return xxhash64(*values, *[value.isNull() for value in values])


def any_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true when any of the columns is null."""
    return reduce(lambda a, b: a | b, (col(name).isNull() for name in columns))


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to `order_by`, with nulls ranked lowest.

    Uses an aggregate rather than a window to handle skew: with partial aggregation, a hot key
    contributes only one row per task to the shuffle.
    """
    return _select_one_per_key(df, key, lambda row: max_by(row, struct(*order_by)))


def deduplicate_by_id(df: DataFrame, row_id: str) -> DataFrame:
    """Return one row per ID, assuming rows that share an ID are exact duplicates.

    Unlike `distinct`, this leaves the rows partitioned for a join on the ID.
    """
    return _select_one_per_key(df, [row_id], first)


def filter_to_batch_range(
    target_df: DataFrame, batch_df: DataFrame, column_name: str
) -> DataFrame:
    """Filter the target to rows within the batch's min/max range for a column.

    For an ID that increases over time, this lets the scan skip most historical data.
    """
    min_value, max_value = batch_df.agg(F.min(column_name), F.max(column_name)).first()
    return target_df.where(col(column_name).between(min_value, max_value))


def _select_one_per_key(
    df: DataFrame, key: Sequence[str], agg_func: Callable[[Column], Column]
) -> DataFrame:
    """Select one row per key using `agg_func`.

    Aggregating whole rows as structs is much cheaper than one aggregate per column.
    """
    selected_row = agg_func(struct(*map(identifier, columns_except(df, *key)))).alias(
        "_chosen"
    )
    deduplicated_df = df.groupBy(*key).agg(selected_row).select(*key, "_chosen.*")
    return deduplicated_df.select(*map(identifier, df.columns))
