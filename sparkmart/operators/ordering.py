"""Row numbers and running aggregates that avoid sorting a large group in a single task."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc_nulls_last,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from sparkmart.session import max_group_rows, shuffle_partitions
from sparkmart.workspace import checkpoint, create_local_dataframe

_SLICE = "_slice"
_VALUE = "_value"
_CARRIED = "_carried"
# `monotonically_increasing_id` stores the row index within each partition in its lower 33 bits.
_ROW_IN_PARTITION = 2**33 - 1


def sort_with_row_numbers(
    rows: DataFrame, order_by: Sequence[str], name: str
) -> DataFrame:
    """Return the rows in global sort order, with 1-based row numbers.

    Each range partition is numbered locally, then offset by the row counts of the preceding
    partitions. Only one value per partition is collected and broadcast.
    """
    local_index = monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION)
    sorted_df = checkpoint(
        rows.orderBy(*order_by).withColumns(
            {_SLICE: spark_partition_id(), name: local_index}
        )
    )
    partition_sizes = dict(sorted(sorted_df.groupBy(_SLICE).count().collect()))
    offsets = list(
        zip(partition_sizes, accumulate(partition_sizes.values(), initial=1))
    )
    offsets_df = create_local_dataframe(
        rows.sparkSession, offsets, f"{_SLICE} int, _start bigint"
    )
    joined_df = sorted_df.join(broadcast(offsets_df), _SLICE)
    return joined_df.select((col(name) + col("_start")).alias(name), *rows.columns)


def get_max_group_size(rows: DataFrame, within: Sequence[str]) -> int:
    """Return the number of rows in the largest group."""
    return rows.groupBy(*within).count().agg(F.max("count")).first()[0] or 0


def with_group_row_numbers(
    rows: DataFrame,
    name: str,
    *,
    within: Sequence[str],
    order_by: Sequence[Column | str],
    largest: int,
) -> DataFrame:
    """Add a 1-based row number within each group. See `running` for the arguments."""
    counted_df = running(
        rows, name, F.sum, lit(1), within=within, order_by=order_by, largest=largest
    )
    return counted_df.withColumn(name, zeroifnull(name) + 1)


def running(
    rows: DataFrame,
    name: str,
    agg_func: Callable[[Column], Column],
    value: Column,
    *,
    within: Sequence[str],
    order_by: Sequence[Column | str],
    largest: int,
) -> DataFrame:
    """Add a running sum, minimum or maximum of `value` per group, excluding the current row.

    `order_by` must have no ties, and `largest` is an upper bound on the group size. Up to
    `spark.sparkmart.groupRows`, this uses a regular window. Above that, the rows are range
    partitioned, and each partition is seeded with a row holding the preceding ones' aggregate.
    """

    def aggregate_preceding(
        expr: Column, group_cols: Sequence[str], sort_cols: Sequence[Column | str]
    ) -> Column:
        window = Window.partitionBy(*group_cols).orderBy(*sort_cols)
        return agg_func(expr).over(window.rowsBetween(Window.unboundedPreceding, -1))

    if largest <= max_group_rows(rows.sparkSession):
        return rows.withColumn(name, aggregate_preceding(value, within, order_by))

    partitioned_df = rows.repartitionByRange(
        shuffle_partitions(rows.sparkSession), *within, *order_by
    )
    # Range boundaries are sampled, so checkpoint to keep them consistent across both reads.
    checkpointed_df = checkpoint(
        partitioned_df.withColumns({_SLICE: spark_partition_id(), _VALUE: value})
    )
    seed_df = (
        checkpointed_df.groupBy(*within, _SLICE)
        .agg(agg_func(col(_VALUE)).alias(_VALUE))
        .withColumns(
            {
                _VALUE: aggregate_preceding(col(_VALUE), within, [_SLICE]),
                _CARRIED: lit(True),
            }
        )
        .where(col(_VALUE).isNotNull())
    )
    seed_first_order = [desc_nulls_last(_CARRIED), *order_by]
    return (
        checkpointed_df.unionByName(seed_df, allowMissingColumns=True)
        .withColumn(
            name, aggregate_preceding(col(_VALUE), [*within, _SLICE], seed_first_order)
        )
        .where(col(_CARRIED).isNull())
        .drop(_SLICE, _VALUE, _CARRIED)
    )
