"""The ledger warehouse: current postings, account history, a monthly mart, checks and a catalog."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from sparkmart.catalog.listings import column_report
from sparkmart.catalog.live import read_live_catalog
from sparkmart.operators.batches import BatchLog, split_into_batches, select_batches
from sparkmart.operators.checks import (
    AcceptedValues,
    Check,
    NotNull,
    Relationship,
    Unique,
    run_checks,
)
from sparkmart.operators.docs import Docs, persist_docs
from sparkmart.operators.history import VALID_TO, read_history, snapshot_by_columns
from sparkmart.operators.merges import read_merged
from sparkmart.operators.tables import build_table
from sparkmart.operators.views import build_view
from sparkmart.plans import ledger
from sparkmart.plans.inputs import read_input
from sparkmart.plans.targets import resolve_target_schema
from sparkmart.workspace import run_concurrently

__all__ = ["warehouse_build"]

_MEASURE_DOCS = {
    "n_postings": Docs("Number of postings whose current status is POSTED", "Postings"),
    "total_amount": Docs(
        "Sum of their signed amounts; null if none has an amount", "Amount"
    ),
}
MART_DOCS = Docs(
    "Posted activity per territory, customer segment and month of booking",
    "Monthly activity",
    {
        "territory": Docs(
            "Territory of the posting's branch; null if unknown", "Territory"
        ),
        "segment": Docs("Segment that the account has now; null if unknown", "Segment"),
        "booked_month": Docs("First day of the month of booking", "Month"),
        "n_accounts": Docs("Number of different accounts posted to", "Accounts"),
        **_MEASURE_DOCS,
    },
)
VIEW_DOCS = Docs(
    "Posted activity per territory and month", "Territory activity", _MEASURE_DOCS
)


def warehouse_build(
    spark: SparkSession, folder: str, schema: str | None = None
) -> DataFrame:
    """Incrementally update the warehouse in `schema` (a new one by default) and return its mart.

    Every step resumes from persisted state, so the job can run on a schedule as batches arrive
    in `folder`, and is safe to rerun after an interruption.
    """
    schema = resolve_target_schema(spark, schema, "warehouse")
    read = partial(read_input, spark, folder)
    branches, postings, history = run_concurrently(
        spark,
        partial(build_table, read("branches"), f"{schema}.branches"),
        partial(merge_new_batches, read("postings"), f"{schema}.current_postings"),
        partial(record_accounts, read("account_extracts"), f"{schema}.account_history"),
    )
    accounts = history.where(col(VALID_TO).isNull())

    mart, _ = run_concurrently(
        spark,
        partial(publish_mart, monthly_activity(postings, accounts, branches), schema),
        partial(
            run_checks, spark, build_source_checks(postings, accounts, branches), schema
        ),
    )
    build_table(
        column_report(read_live_catalog(spark, [schema])), f"{schema}.catalog_report"
    )
    return mart


def merge_new_batches(feed: DataFrame, target: str) -> DataFrame:
    """Upsert all pending batches in a single merge, and return the target table.

    The latest version is kept, so merging a batch again after an interruption is idempotent.
    """
    batch_log = BatchLog(feed.sparkSession, target)
    if pending := batch_log.pending(split_into_batches(feed, "batch_no")):
        labels = [batch.label for batch in pending]
        ledger.merge_current_postings(select_batches(feed, "batch_no", labels), target)
        batch_log.record(pending)
    return read_merged(feed.sparkSession, target)


def record_accounts(extracts: DataFrame, target: str) -> DataFrame:
    """Apply all pending extracts to the account history in one snapshot, and return the history.

    The source's `updated_at` timestamps aren't trusted. Out-of-order extracts are rejected.
    """
    batch_log = BatchLog(extracts.sparkSession, target)
    with batch_log.in_order(extracts, "extracted_at") as pending:
        if pending:
            new_rows = select_batches(
                extracts, "extracted_at", [batch.label for batch in pending]
            )
            snapshot_by_columns(
                new_rows.drop("updated_at"),
                target,
                ledger.ACCOUNT_KEY,
                extracted_at="extracted_at",
                checked=ledger.ACCOUNT_TERMS,
            )
            batch_log.record(pending)
    return read_history(extracts.sparkSession, target)


def monthly_activity(
    postings: DataFrame, accounts: DataFrame, branches: DataFrame
) -> DataFrame:
    """Compute the monthly mart, pre-aggregating postings per account to avoid join skew."""
    posted = postings.where(ledger.is_posted())
    return (
        ledger.aggregate_totals(posted, "account_id", "branch_code", "booked_month")
        .join(accounts.select("account_id", "segment"), "account_id", "left")
        .join(branches.select("branch_code", "territory"), "branch_code", "left")
        .groupBy("territory", "segment", "booked_month")
        .agg(
            F.sum("n_rows").alias("n_postings"),
            count_distinct("account_id").alias("n_accounts"),
            F.sum("total_amount").cast("decimal(25,2)").alias("total_amount"),
        )
    )


def publish_mart(activity: DataFrame, schema: str) -> DataFrame:
    """Build the mart table and its territory view, persist their docs, and return the mart."""
    spark = activity.sparkSession
    mart = f"{schema}.monthly_activity"
    view = f"{schema}.territory_activity"
    build_table(activity, mart)
    persist_docs(spark, mart, MART_DOCS)
    build_view(
        spark,
        view,
        f"""
        SELECT territory, booked_month, sum(n_postings) AS n_postings,
               sum(total_amount) AS total_amount
        FROM {mart}
        GROUP BY territory, booked_month
        """,
    )
    persist_docs(spark, view, VIEW_DOCS)
    return spark.table(mart)


def build_source_checks(
    postings: DataFrame, accounts: DataFrame, branches: DataFrame
) -> list[Check]:
    """Return the data quality checks for the mart's source tables."""
    return [
        Check("posting_has_account", postings, NotNull(["account_id"])),
        Check("posting_is_unique", postings, Unique(ledger.POSTING_KEY)),
        Check("account_has_one_open_version", accounts, Unique(ledger.ACCOUNT_KEY)),
        Check("status_is_known", postings, AcceptedValues("status", ledger.STATUSES)),
        Check(
            "account_is_known",
            postings,
            Relationship("account_id", accounts, "account_id"),
        ),
        Check(
            "branch_is_known",
            postings,
            Relationship("branch_code", branches, "branch_code"),
        ),
    ]
