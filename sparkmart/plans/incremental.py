"""Incremental load jobs that update a table from the ledger feed, one run per batch.

Jobs that accept a `target` can be scheduled: they skip batches already loaded into that table.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    current_timestamp,
    dense_rank,
    length,
    lit,
    zeroifnull,
)

from sparkmart.errors import KeyViolationError
from sparkmart.functions.conversions import parse_type
from sparkmart.operators.batches import (
    split_into_batches,
    load_batches,
    iter_pending_batches,
    select_batches,
    write_batch,
)
from sparkmart.operators.cursors import (
    append_new,
    append_with_lookback,
    find_skipped_rows,
)
from sparkmart.operators.definitions import describe
from sparkmart.operators.frames import latest_per_key, union_all
from sparkmart.operators.merges import merge, read_merged, replace_by_key
from sparkmart.operators.relations import new_schema
from sparkmart.operators.retype import append_with_widening
from sparkmart.operators.tables import ensure_table
from sparkmart.operators.totals import update_current_totals
from sparkmart.plans import ledger
from sparkmart.plans.inputs import read_input
from sparkmart.plans.targets import resolve_target_table
from sparkmart.workspace import create_local_dataframe

__all__ = [
    "load_timestamp",
    "incremental_append",
    "incremental_full_refresh",
    "incremental_restart",
    "incremental_missed_rows",
    "incremental_lookback",
    "incremental_merge",
    "merge_key_violations",
    "incremental_delete_insert",
    "incremental_partition_merge",
    "incremental_daily_totals",
    "incremental_widen_columns",
]


def load_timestamp(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load each batch with a load timestamp and summarize the timestamps per batch.

    Spark evaluates the current timestamp once per query, so all rows in a run share the same
    value, even if a task is retried.
    """
    target = resolve_target_table(spark, target, "ledger.entries")
    postings = read_input(spark, folder, "postings").withColumn(
        "loaded_at", current_timestamp()
    )
    load_batches(spark, split_into_batches(postings, "batch_no"), target, "batch_no")
    # This unpartitioned window runs over one row per batch, not the full table.
    load_rank = dense_rank().over(Window.orderBy(F.min("loaded_at")))
    by_batch = spark.table(target).groupBy("batch_no")
    return by_batch.agg(
        count("*").alias("n_rows"),
        count_distinct("loaded_at").alias("n_stamps"),
        load_rank.alias("load_rank"),
    )


def incremental_append(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Append the rows in each batch whose `updated_at` exceeds the target's high-water mark.

    A full refresh instead rebuilds the table from all batches, including late-arriving rows.
    """
    target = resolve_target_table(spark, target, "ledger.entries")
    postings = read_input(spark, folder, "postings")
    if full_refresh:
        batches = split_into_batches(postings, "batch_no")
        append_new(postings, target, "updated_at", full_refresh=True, holds=batches)
    else:
        for batch in iter_pending_batches(postings, "batch_no", target):
            append_new(batch.rows, target, "updated_at")
    return spark.table(target)


def incremental_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Add missing columns to an incremental table with a full refresh, then resume appending.

    The refresh covers all batches except the last, so it also recovers their late-arriving rows.
    """
    target = f"{new_schema(spark, 'ledger')}.entries"
    postings = read_input(spark, folder, "postings")
    batches = split_into_batches(postings, "batch_no")
    refresh_df = select_batches(
        postings, "batch_no", [batch.label for batch in batches[:-1]]
    )
    append_new(
        batches[0].rows.select("journal_seq", "updated_at"), target, "updated_at"
    )
    append_new(refresh_df, target, "updated_at", full_refresh=True, holds=batches[:-1])
    append_new(postings, target, "updated_at")
    return spark.table(target)


def incremental_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a load that fails after writing the second batch but before recording it.

    Restarts the load, then replays the first batch. Returns the table, which contains each source
    row exactly once. Commit semantics vary across catalogs and file systems, so this recovery test
    is worth running on a new cluster.
    """
    target = f"{new_schema(spark, 'drill')}.entries"
    postings = read_input(spark, folder, "postings")
    batches = split_into_batches(postings, "batch_no")
    *completed_batches, interrupted_batch = batches[:2]
    load_batches(spark, completed_batches, target, "batch_no")
    write_batch(interrupted_batch, target, "batch_no")

    load_batches(spark, batches, target, "batch_no")
    load_batches(spark, batches[:1], target, "batch_no")
    return spark.table(target).select(*postings.columns)


def incremental_missed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """List the journal entries that `incremental_append` skips, with the reason for each."""
    required_cols = ["journal_seq", "batch_no", "posting_id", "updated_at"]
    entries = read_input(spark, folder, "postings").select(*required_cols)
    return find_skipped_rows(entries, "batch_no", "updated_at").distinct()


def incremental_lookback(
    spark: SparkSession, folder: str, target: str | None = None, lookback_days: int = 14
) -> DataFrame:
    """Append like `incremental_append`, with a lookback window to capture late-arriving entries.

    Each journal entry is stored once. Use `approx_lateness` to size the lookback window.
    """
    target = resolve_target_table(spark, target, "ledger.entries")
    lookback = timedelta(days=lookback_days)
    for _, df in iter_pending_batches(
        read_input(spark, folder, "postings"), "batch_no", target
    ):
        append_with_lookback(
            df, target, "updated_at", lookback=lookback, row_id="journal_seq"
        )
    return spark.table(target)


def incremental_merge(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Upsert one row per posting, with rows from later batches overwriting existing rows."""
    target = resolve_target_table(spark, target, "ledger.postings")
    postings = read_input(spark, folder, "postings")
    for batch in iter_pending_batches(postings, "batch_no", target):
        valid_df = batch.rows.dropna(subset=ledger.POSTING_KEY)
        source_df = latest_per_key(valid_df, ledger.POSTING_KEY, ledger.POSTING_VERSION)
        merge(source_df, target, ledger.POSTING_KEY)
    return spark.table(target).select(*postings.columns)


def merge_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Attempt to merge each raw batch and report the merge key violations."""
    target = f"{new_schema(spark, 'ledger')}.postings"
    postings = read_input(spark, folder, "postings")
    report_schema = "batch_no int, posting_id bigint, problem string, n_rows bigint"
    violation_dfs = [create_local_dataframe(spark, [], report_schema)]
    for batch in split_into_batches(postings, "batch_no"):
        try:
            merge(batch.rows, target, ledger.POSTING_KEY)
        except KeyViolationError as exc:
            violation_dfs.append(
                exc.violations.withColumn("batch_no", lit(int(batch.label)))
            )
    return union_all(violation_dfs)


def incremental_delete_insert(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Delete and insert by posting, keeping all its rows from the latest batch that contains it.

    Unlike a merge, this accepts batches with duplicate posting keys.
    """
    target = resolve_target_table(spark, target, "ledger.postings")
    postings = read_input(spark, folder, "postings")
    for batch in iter_pending_batches(postings, "batch_no", target):
        valid_df = batch.rows.dropna(subset=ledger.POSTING_KEY)
        replace_by_key(valid_df, target, ledger.POSTING_KEY)
    return spark.table(target).select(*postings.columns)


def incremental_partition_merge(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Upsert each posting's latest version, rewriting only the affected monthly partitions."""
    target = resolve_target_table(spark, target, "ledger.postings")
    for batch in iter_pending_batches(
        read_input(spark, folder, "postings"), "batch_no", target
    ):
        ledger.merge_current_postings(batch.rows, target)
    return read_merged(spark, target)


def incremental_daily_totals(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Incrementally update posted totals by day and branch, applying corrections as they arrive."""
    target = resolve_target_table(spark, target, "ledger.daily_totals")
    booked_on = col("booked_at").cast("date").alias("booked_on")
    columns = [
        "posting_id",
        *ledger.POSTING_VERSION,
        "status",
        booked_on,
        "branch_code",
        "amount",
    ]
    for batch in iter_pending_batches(
        read_input(spark, folder, "postings"), "batch_no", target
    ):
        update_current_totals(
            batch.rows.where(col("posting_id").isNotNull()).select(*columns),
            target,
            key=ledger.POSTING_KEY,
            newer_by=ledger.POSTING_VERSION,
            counted=ledger.is_posted(),
            group_by=["booked_on", "branch_code"],
            sums={"total_amount": "amount"},
        )
    n_postings = col("n_rows").alias("n_postings")
    return spark.table(target).select(
        "booked_on", "branch_code", n_postings, "total_amount"
    )


def incremental_widen_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Append batches to a table, widening its `memo` column from varchar(40) as needed.

    Returns the declared column length and table statistics after each batch.
    """
    target = f"{new_schema(spark, 'ledger')}.entries"
    postings = read_input(spark, folder, "postings")
    ensure_table(postings, target, types={"memo": "varchar(40)"})
    metrics = [count("*"), zeroifnull(F.sum(length("memo"))), F.max("updated_at")]
    results = []
    for batch in split_into_batches(postings, "batch_no"):
        widened = "memo" in append_with_widening(batch.rows, target)
        max_len = parse_type(describe(spark, target).column("memo").type).length
        results.append(
            (batch.label, max_len, widened, *spark.table(target).agg(*metrics).first())
        )
    report_schema = """
        batch_no int, memo_bound int, widened boolean, n_rows bigint, memo_chars bigint,
        newest timestamp_ntz
    """
    return create_local_dataframe(spark, results, report_schema).where(
        col("n_rows") > 0
    )
