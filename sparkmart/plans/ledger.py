"""Business rules shared by the ledger jobs.

`postings` is a journal of posting versions. journal_seq identifies an entry, and rows that share
it are duplicates. posting_id identifies the posting and is reused by corrections.
`account_extracts` contains full account snapshots, where rows with the same account and extract
are duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trunc

from sparkmart.operators.definitions import Layout
from sparkmart.operators.merges import KEY_BUCKET, merge_newest

POSTING_KEY = ["posting_id"]
POSTING_VERSION = ["updated_at", "journal_seq"]
ACCOUNT_KEY = ["account_id"]
ACCOUNT_TERMS = ["segment", "branch_code", "credit_limit"]

STATUSES = ["POSTED", "PENDING", "REVERSED"]
SEGMENTS = ["RETAIL", "TRADE", "CORPORATE", "PUBLIC", "INTERNAL"]


def is_posted() -> Column:
    """Return a predicate matching POSTED rows, which count toward ledger totals."""
    return col("status") == "POSTED"


def with_booked_month(postings: DataFrame) -> DataFrame:
    """Add `booked_month`, the booking date truncated to the first day of the month."""
    return postings.withColumn(
        "booked_month", trunc(col("booked_at").cast("date"), "month")
    )


def merge_current_postings(postings: DataFrame, target: str) -> None:
    """Upsert the latest version of each posting into a table partitioned by booking month."""
    layout = Layout(partition_by=["booked_month", KEY_BUCKET], bucket_by=POSTING_KEY)
    merge_newest(
        with_booked_month(postings), target, POSTING_KEY, POSTING_VERSION, layout
    )


def aggregate_totals(postings: DataFrame, *group_by: Column | str) -> DataFrame:
    """Compute `n_rows` and `total_amount` for each group."""
    return postings.groupBy(*group_by).agg(
        count("*").alias("n_rows"), F.sum("amount").alias("total_amount")
    )


def get_first_batch(postings: DataFrame) -> DataFrame:
    """Return the postings with the lowest batch number."""
    return postings.where(col("batch_no") == postings.agg(F.min("batch_no")).scalar())


def split_earliest_extract(extracts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split account rows into the earliest extract and all later extracts."""
    is_earliest = col("extracted_at") == extracts.agg(F.min("extracted_at")).scalar()
    return extracts.where(is_earliest), extracts.where(~is_earliest)
