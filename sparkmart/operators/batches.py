"""Split a feed into batches and load each batch exactly once.

Only batch labels are collected to the driver, since the number of batches grows with time rather
than data volume. A batch must be complete by the time it is first seen.
"""

import json
import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from sparkmart.errors import OutOfOrderBatchError
from sparkmart.operators.definitions import Layout
from sparkmart.operators.properties import (
    escape_property_text,
    set_properties,
    unescaped,
)
from sparkmart.operators.publishing import recover
from sparkmart.operators.tables import ensure_table, overwrite_partition, staged
from sparkmart.workspace import create_local_dataframe

log = logging.getLogger(__name__)

_COMPLETED_PROPERTY_PREFIX = "sparkmart.finished."
_STAGED_BATCH_COLUMN = "staged_delivery"


class Batch(NamedTuple):
    """One batch of a feed. The label is a string, so time zone conversion can't change it."""

    label: str | None
    rows: DataFrame


def split_into_batches(feed: DataFrame, batch_column: str) -> list[Batch]:
    """Return the feed's batches in ascending order of `batch_column`.

    An empty feed produces one empty placeholder batch, so that a load still creates its tables.
    """
    column = col(batch_column)
    labels_df = (
        feed.select(column)
        .distinct()
        .select(column.isNotNull(), column, column.cast("string"))
    )
    labels = [label for _, _, label in sorted(labels_df.collect())] or [None]
    return [
        Batch(label, select_batches(feed, batch_column, [label])) for label in labels
    ]


def select_batches(
    feed: DataFrame, batch_column: str, labels: Sequence[str | None]
) -> DataFrame:
    """Filter the feed to the given batches, using a predicate that is pushed down to the scan."""
    column = col(batch_column)
    data_type = feed.schema[batch_column].dataType
    predicate = column.isin(
        [lit(label).cast(data_type) for label in labels if label is not None]
    )
    return feed.where(predicate | column.isNull() if None in labels else predicate)


def build_completion_properties(batches: Sequence[Batch]) -> dict[str, str]:
    """Build table properties that mark batches completed, skipping an empty feed's placeholder."""
    labels = [label for label, df in batches if label is not None or not df.isEmpty()]
    now = datetime.now(timezone.utc).isoformat(timespec="seconds")
    return {
        escape_property_text(_COMPLETED_PROPERTY_PREFIX + json.dumps(label)): now
        for label in labels
    }


@dataclass(frozen=True)
class BatchLog:
    """Persistent log of which batches have been loaded into a target table, and when.

    Each batch is stored as a table property on the target. The log therefore survives merges, type
    changes and renames, while a dropped or replaced table is reloaded from scratch.
    """

    spark: SparkSession
    target: str

    def finished(self) -> set[str | None]:
        """Return the labels of completed batches."""
        metadata = recover(self.spark, self.target)
        keys = map(unescaped, metadata.properties) if metadata else ()
        return {
            json.loads(k.removeprefix(_COMPLETED_PROPERTY_PREFIX))
            for k in keys
            if k.startswith(_COMPLETED_PROPERTY_PREFIX)
        }

    def pending(self, batches: Sequence[Batch]) -> list[Batch]:
        """Return the batches that aren't yet marked as completed."""
        completed = self.finished()
        return [batch for batch in batches if batch.label not in completed]

    def record(self, batches: Sequence[Batch]) -> None:
        """Mark batches as completed."""
        set_properties(self.spark, self.target, build_completion_properties(batches))
        log.info(
            "%s has taken in deliveries %s",
            self.target,
            [label for label, _ in batches],
        )

    @contextmanager
    def in_order(self, feed: DataFrame, batch_column: str) -> Iterator[list[Batch]]:
        """Yield the feed's pending batches that are newer than all completed ones.

        Late batches raise `OutOfOrderBatchError` after the `with` block ends, so they are neither
        mistaken for loaded nor block newer batches. Loading them requires rebuilding the target.
        """
        pending = self.pending(split_into_batches(feed, batch_column))
        completed = self.finished()
        statuses = [(label, True) for label in completed] + [
            (label, False) for label, _ in pending
        ]
        late_labels = set()
        if completed and pending:
            status_df = create_local_dataframe(
                self.spark, statuses, "label string, is_finished boolean"
            )
            typed_label = col("label").cast(feed.schema[batch_column].dataType)
            watermark = status_df.where("is_finished").agg(F.max(typed_label)).scalar()
            late_labels = {
                row.label for row in status_df.where(typed_label < watermark).collect()
            } - completed
        yield [batch for batch in pending if batch.label not in late_labels]
        if late_labels:
            raise OutOfOrderBatchError(
                f"{self.target} is past {sorted(late_labels)}; drop and reload it"
            )

    def each_pending(self, batches: Sequence[Batch]) -> Iterator[Batch]:
        """Yield pending batches, marking each as completed when the caller advances the iterator.

        A batch whose load fails or is interrupted is therefore retried on the next run.
        """
        for batch in self.pending(batches):
            yield batch
            self.record([batch])


def iter_pending_batches(
    feed: DataFrame, batch_column: str, target: str
) -> Iterator[Batch]:
    """Iterate over the batches not yet loaded into `target`. See `BatchLog.each_pending`."""
    return BatchLog(feed.sparkSession, target).each_pending(
        split_into_batches(feed, batch_column)
    )


def iter_pending_batches_in_order(
    feed: DataFrame, batch_column: str, target: str
) -> Iterator[Batch]:
    """Like `iter_pending_batches`, for targets that need in-order loads. See `BatchLog.in_order`.

    Pending batches are first staged with one partition per batch. Their rows are thus read from the
    feed in a single scan, even if filters on `batch_column` can't prune any data.
    """
    batch_log = BatchLog(feed.sparkSession, target)
    with batch_log.in_order(feed, batch_column) as pending:
        if not pending:
            return
        pending_df = select_batches(
            feed, batch_column, [batch.label for batch in pending]
        )
        pending_df = pending_df.withColumn(
            _STAGED_BATCH_COLUMN, col(batch_column).cast("string")
        )
        with staged(pending_df, target, [_STAGED_BATCH_COLUMN]) as staged_df:
            for label, _ in pending:
                batch_df = staged_df.where(
                    col(_STAGED_BATCH_COLUMN).eqNullSafe(label)
                ).drop(_STAGED_BATCH_COLUMN)
                yield (batch := Batch(label, batch_df))
                batch_log.record([batch])


def write_batch(batch: Batch, target: str, batch_column: str) -> None:
    """Write a batch to its own partition, overwriting any data from an earlier attempt."""
    metadata = ensure_table(batch.rows, target, Layout(partition_by=[batch_column]))
    overwrite_partition(batch.rows, target, metadata, {batch_column: batch.label})


def load_batches(
    spark: SparkSession, batches: Sequence[Batch], target: str, batch_column: str
) -> list[str | None]:
    """Load pending batches into `target` and return their labels.

    A batch is marked as completed only after it is written, and writes are idempotent, so a job
    interrupted at any point can safely be restarted.
    """
    loaded_labels = []
    for batch in BatchLog(spark, target).each_pending(batches):
        write_batch(batch, target, batch_column)
        loaded_labels.append(batch.label)
    return loaded_labels
