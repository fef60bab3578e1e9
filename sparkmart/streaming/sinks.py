"""Streaming sinks that keep a table up to date despite out-of-order and duplicate deliveries.

Late rows must never be dropped, so a watermark could never evict Spark's streaming state.
These sinks look rows up in stored tables instead, which supports pruning and needs no in-memory
state between batches. Each sink is idempotent: replaying a batch produces the same table.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from sparkmart.operators.backlog import BackloggedTable
from sparkmart.operators.cursors import append_deduplicated
from sparkmart.operators.frames import any_null
from sparkmart.operators.history import merge_versions
from sparkmart.operators.totals import update_feed_totals
from sparkmart.streaming.feeds import Sink
from sparkmart.workspace import run_concurrently


def make_deduplicating_sink(target: str, row_id: str) -> Sink:
    """Return a sink that deduplicates on `row_id`, no matter how late a duplicate arrives."""
    return lambda batch_df, _batch_id: append_deduplicated(batch_df, target, row_id)


def make_upsert_sink(target: BackloggedTable, *, row_id: str, quarantine: str) -> Sink:
    """Return a sink that upserts the latest row for each key.

    Rows with a null key are deduplicated and written to `quarantine`.
    """
    quarantine_sink = make_deduplicating_sink(quarantine, row_id)

    def sink(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda: replace(target, spark=batch_df.sparkSession).add(batch_df),
            lambda: quarantine_sink(batch_df.where(any_null(target.key)), batch_id),
        )

    return sink


def make_history_sink(
    target: str, key: Sequence[str], *, extracted_at: str, updated_at: str
) -> Sink:
    """Return a sink that maintains the version history of each key; see `merge_versions`."""
    return lambda batch_df, _batch_id: merge_versions(
        batch_df, target, key, extracted_at=extracted_at, updated_at=updated_at
    )


def make_totals_sink(
    target: str,
    summarize: Callable[[DataFrame], DataFrame],
    *,
    row_id: str,
    columns: Sequence[str],
    group_by: Sequence[str],
    maxima: Sequence[str] = (),
) -> Sink:
    """Return a sink that maintains aggregates of the feed's `columns`; see `update_feed_totals`."""
    return lambda batch_df, batch_id: update_feed_totals(
        batch_df.select(row_id, *columns),
        batch_id,
        target,
        row_id=row_id,
        summarize=summarize,
        group_by=group_by,
        maxima=maxima,
    )
