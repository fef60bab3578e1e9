"""Incremental loads based on an increasing cursor column, and an audit of the rows they skip."""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_format, lit, when
from pyspark.sql.types import TimestampType

from sparkmart.functions.names import TABLE
from sparkmart.functions.quoting import quote_relation
from sparkmart.operators.batches import Batch, build_completion_properties
from sparkmart.operators.definitions import Definition, Layout
from sparkmart.operators.frames import filter_to_batch_range, deduplicate_by_id
from sparkmart.operators.joins import join_dimension
from sparkmart.operators.merges import require_non_null_keys
from sparkmart.operators.properties import (
    escape_property_text,
    set_properties,
    unescaped,
)
from sparkmart.operators.publishing import recover
from sparkmart.operators.tables import align_columns, build_table, ensure_table, insert
from sparkmart.workspace import checkpoint

# Stores an append's starting watermark until the append is known to be complete.
_APPEND_WATERMARK_PROPERTY = "sparkmart.appending_from"


class HighMark(NamedTuple):
    """A table's high watermark, stored as a string to avoid time zone conversion."""

    greatest: str | None
    has_rows: bool

    @classmethod
    def of(cls, stored: DataFrame, cursor: Column | str) -> "HighMark":
        max_cursor = F.max(cursor)
        if stored.select(cursor).schema[0].dataType == TimestampType():
            # Include the UTC offset, or timestamps in the repeated DST hour would be ambiguous.
            max_cursor = date_format(max_cursor, "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX")
        return cls(*stored.agg(max_cursor.cast("string"), count("*") > 0).first())

    def rows_beyond(self, rows: DataFrame, cursor: str) -> DataFrame:
        """Return rows whose cursor exceeds the watermark, or all rows if the table was empty."""
        if self.greatest is None:
            return rows.where(col(cursor).isNotNull()) if self.has_rows else rows
        # Unlike a subquery, a literal filter is pushed down to every type of source.
        return rows.where(
            col(cursor) > lit(self.greatest).cast(rows.schema[cursor].dataType)
        )


def append_new(
    source: DataFrame,
    target: str,
    cursor: str,
    *,
    full_refresh: bool = False,
    layout: Layout | None = None,
    holds: Sequence[Batch] = (),
) -> None:
    """Append source rows whose cursor is strictly greater than the target's high watermark.

    The first run or a full refresh builds the target from all source rows, using the source
    schema. An empty target also receives all rows, and a target with only null cursors receives
    all rows with a non-null cursor. Building the table marks exactly the source batches listed in
    `holds` as complete.

    An interrupted append may leave a partial write that includes the latest rows. The next run
    therefore resumes from the same watermark and inserts only the missing rows.
    """
    spark = source.sparkSession
    definition = recover(spark, target)
    if full_refresh or definition is None or definition.kind != TABLE:
        build_table(
            source, target, layout, properties=build_completion_properties(holds)
        )
        return
    target_df = spark.table(quote_relation(target))
    source = align_columns(source, definition)
    cursor = definition.column(cursor).name
    with _pin_watermark(spark, target, definition, col(cursor)) as watermark:
        new_rows = watermark.rows_beyond(source, cursor)
        if definition.properties.get(_APPEND_WATERMARK_PROPERTY):
            new_rows = new_rows.exceptAll(watermark.rows_beyond(target_df, cursor))
        insert(definition.layout.arrange(new_rows), target, definition)


def append_deduplicated(source: DataFrame, target: str, row_id: str) -> None:
    """Deduplicate the source by `row_id` and append the rows not already in the target.

    Rows sharing an ID must be exact duplicates. Null IDs are rejected because later runs could
    not match them.
    """
    require_non_null_keys(source, [row_id])
    definition = ensure_table(source, target)
    target_df = source.sparkSession.table(quote_relation(target))
    existing_ids = filter_to_batch_range(target_df, source, row_id).select(row_id)
    new_rows = deduplicate_by_id(source, row_id).join(existing_ids, row_id, "left_anti")
    insert(definition.layout.arrange(new_rows), target, definition)


def append_with_lookback(
    source: DataFrame, target: str, cursor: str, *, lookback: timedelta, row_id: str
) -> None:
    """Append like `append_new`, but also include rows that arrive less than `lookback` late.

    Every run rereads the lookback window, so rows are deduplicated by `row_id`.
    """
    spark = source.sparkSession
    definition = ensure_table(source, target)
    with _pin_watermark(
        spark, target, definition, col(cursor) - lit(lookback)
    ) as watermark:
        append_deduplicated(watermark.rows_beyond(source, cursor), target, row_id)


def find_skipped_rows(source: DataFrame, batch_column: str, cursor: str) -> DataFrame:
    """Return the rows that `append_new` skips when run once per batch.

    Adds `high_mark` (the maximum cursor of all previous batches) and `reason` ('null_cursor',
    'tie' or 'late').
    """
    # An unpartitioned window is safe here: it processes only one row per batch.
    preceding_window = Window.orderBy(batch_column).rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks = (
        source.groupBy(batch_column)
        .agg(F.max(cursor).alias("newest"))
        .select(
            batch_column,
            F.max("newest").over(preceding_window).alias("high_mark"),
            count("*").over(preceding_window).alias("n_earlier"),
        )
        .where(col("n_earlier") > 0)
        .drop("n_earlier")
    )
    reason = (
        when(col(cursor).isNull(), "null_cursor")
        .when(col(cursor) == col("high_mark"), "tie")
        .when(col(cursor) < col("high_mark"), "late")
    )
    joined_df = join_dimension(source, checkpoint(watermarks), [batch_column])
    return joined_df.withColumn("reason", reason).where(col("reason").isNotNull())


@contextmanager
def _pin_watermark(
    spark: SparkSession, target: str, stored: Definition, reached: Column
) -> Iterator[HighMark]:
    """Yield the watermark to append from. Retries reuse it until a `with` block succeeds."""
    if pending_watermark := stored.properties.get(_APPEND_WATERMARK_PROPERTY):
        watermark = HighMark(*json.loads(unescaped(pending_watermark)))
    else:
        watermark = HighMark.of(spark.table(quote_relation(target)), reached)
        set_properties(
            spark,
            target,
            {_APPEND_WATERMARK_PROPERTY: escape_property_text(json.dumps(watermark))},
        )
    yield watermark
    set_properties(spark, target, {_APPEND_WATERMARK_PROPERTY: ""})
