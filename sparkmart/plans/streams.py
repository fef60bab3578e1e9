"""Streaming jobs that incrementally update tables from the ledger's file feeds.

Given an `inbox` and a `target`, a job processes the files that arrived since its last run, then
stops. Without an inbox it replays the entire stored feed. Do not mix the two modes on one target.
"""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from sparkmart.functions.quoting import quote_schema, split_name
from sparkmart.operators.backlog import BackloggedTable
from sparkmart.operators.batches import split_into_batches, select_batches
from sparkmart.operators.checks import (
    AcceptedValues,
    NotNull,
    Relationship,
    flag_violations,
)
from sparkmart.operators.history import read_history
from sparkmart.plans import ledger
from sparkmart.plans.inputs import read_input
from sparkmart.plans.targets import resolve_target_table
from sparkmart.streaming import sinks
from sparkmart.streaming.feeds import FileFeed, Sink

__all__ = [
    "stream_append",
    "stream_merge",
    "stream_snapshot",
    "stream_checks",
    "stream_daily_totals",
]

_REPLAY_CHUNKS = 3


def stream_append(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Append each journal entry exactly once, even with duplicate or late deliveries."""
    target = resolve_target_table(spark, target, "stream.entries")
    sink = sinks.make_deduplicating_sink(target, "journal_seq")
    _run_stream(read_input(spark, folder, "postings"), "batch_no", inbox, sink, target)
    return spark.table(target)


def stream_merge(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Upsert the latest version of each posting, and quarantine entries without a posting key.

    Quarantined entries go to `<target>__quarantine`. Small micro-batches are buffered in a backlog,
    which is merged once it is large enough, and at the end of the run.
    """
    target = resolve_target_table(spark, target, "stream.postings")
    table = BackloggedTable(spark, target, ledger.POSTING_KEY, ledger.POSTING_VERSION)
    sink = sinks.make_upsert_sink(
        table, row_id="journal_seq", quarantine=f"{target}__quarantine"
    )
    postings = read_input(spark, folder, "postings")
    _run_stream(postings, "batch_no", inbox, sink, target)
    table.catch_up()
    return table.read().select(*postings.columns)


def stream_snapshot(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Maintain SCD Type 2 account history, placing late-arriving versions in the correct order."""
    target = resolve_target_table(spark, target, "stream.account_history")
    sink = sinks.make_history_sink(
        target, ledger.ACCOUNT_KEY, extracted_at="extracted_at", updated_at="updated_at"
    )
    _run_stream(
        read_input(spark, folder, "account_extracts"),
        "extracted_at",
        inbox,
        sink,
        target,
    )
    return read_history(spark, target).drop("extracted_at")


def stream_checks(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Maintain per-batch counts of duplicates, null or unknown accounts, and invalid statuses."""

    def count_failures(entries: DataFrame) -> DataFrame:
        accounts = read_input(entries.sparkSession, folder, "account_extracts")
        rules = {
            "n_null": NotNull(["account_id"]),
            "n_unaccepted": AcceptedValues("status", ledger.STATUSES),
            "n_orphans": Relationship("account_id", accounts, "account_id"),
        }
        n_copies = col("copies")
        batches = flag_violations(entries, rules).groupBy("batch_no")
        return batches.agg(
            F.sum(n_copies).alias("n_rows"),
            F.sum(n_copies - col("is_new").cast("int")).alias("n_repeats"),
            *[F.sum(n_copies * col(name).cast("int")).alias(name) for name in rules],
        )

    target = resolve_target_table(spark, target, "stream.check_counts")
    sink = sinks.make_totals_sink(
        target,
        count_failures,
        row_id="journal_seq",
        columns=["batch_no", "account_id", "status"],
        group_by=["batch_no"],
    )
    _run_stream(read_input(spark, folder, "postings"), "batch_no", inbox, sink, target)
    count_columns = ["n_rows", "n_null", "n_repeats", "n_unaccepted", "n_orphans"]
    return spark.table(target).select("batch_no", *count_columns)


def stream_daily_totals(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Maintain journal entry count, total amount and latest update time per day and territory."""

    def aggregate_daily_activity(entries: DataFrame) -> DataFrame:
        branches = read_input(entries.sparkSession, folder, "branches")
        return (
            entries.where(col("is_new") & col("updated_at").isNotNull())
            .groupBy(col("updated_at").cast("date").alias("updated_on"), "branch_code")
            .agg(
                count("*").alias("n_entries"),
                F.sum("amount").alias("total_amount"),
                F.max("updated_at").alias("newest"),
            )
            .join(branches, "branch_code", "left")
            .groupBy("updated_on", "territory")
            .agg(
                F.sum("n_entries").alias("n_entries"),
                F.sum("total_amount").cast("decimal(25,2)").alias("total_amount"),
                F.max("newest").alias("newest"),
            )
        )

    target = resolve_target_table(spark, target, "stream.daily_activity")
    sink = sinks.make_totals_sink(
        target,
        aggregate_daily_activity,
        row_id="journal_seq",
        columns=["updated_at", "branch_code", "amount"],
        group_by=["updated_on", "territory"],
        maxima=["newest"],
    )
    _run_stream(read_input(spark, folder, "postings"), "batch_no", inbox, sink, target)
    return spark.table(target)


def _run_stream(
    source_df: DataFrame, batch_column: str, inbox: str | None, sink: Sink, target: str
) -> None:
    """Run the stream. Its checkpoint shares the target schema's location and lifetime."""
    spark = source_df.sparkSession
    schema, name = split_name(target)
    base_dir = (
        f"{spark.catalog.getDatabase(quote_schema(schema)).locationUri}/_streams/{name}"
    )
    feed = FileFeed(
        spark, inbox or f"{base_dir}/inbox", source_df.schema, f"{base_dir}/progress"
    )
    if inbox:
        feed.drain(sink)
    else:
        _replay_feed(source_df, batch_column, feed, sink)
    # The stream writes from a separate session, so this one's cached file listing may be stale.
    spark.catalog.refreshTable(target)


def _replay_feed(
    source_df: DataFrame, batch_column: str, feed: FileFeed, sink: Sink
) -> None:
    """Replay a stored feed in a few chunks.

    The stream stops after each chunk and resumes from its checkpoint, as it would between
    scheduled runs.
    """
    labels = [batch.label for batch in split_into_batches(source_df, batch_column)]
    boundaries = {len(labels) * i // _REPLAY_CHUNKS for i in range(_REPLAY_CHUNKS + 1)}
    for start, end in pairwise(sorted(boundaries)):
        feed.deliver(select_batches(source_df, batch_column, labels[start:end]))
        feed.drain(sink)
