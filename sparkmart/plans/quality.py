"""Data quality checks for the ledger feeds, and profiling jobs to help choose those checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit

from sparkmart.operators.checks import (
    FAILED_CHECKS,
    AcceptedValues,
    Check,
    NotNull,
    Relationship,
    Unique,
    validate_and_publish,
    run_checks,
)
from sparkmart.operators.sketches import (
    find_frequent_values,
    estimate_percentiles,
    profile_columns,
)
from sparkmart.plans.inputs import read_input
from sparkmart.plans.ledger import SEGMENTS, STATUSES
from sparkmart.plans.targets import resolve_target_schema, resolve_target_table

__all__ = [
    "check_not_null",
    "check_unique",
    "check_accepted_values",
    "check_relationships",
    "check_suite",
    "checked_publish",
    "approx_key_profile",
    "approx_lateness",
    "approx_hot_keys",
]

KNOWN_STATUS = AcceptedValues("status", STATUSES)
ONE_ROW_PER_VERSION = Unique(["posting_id", "updated_at"])


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return the postings with a null `account_id`."""
    return NotNull(["account_id"]).violations(read_input(spark, folder, "postings"))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate posting versions and their counts."""
    return ONE_ROW_PER_VERSION.violations(read_input(spark, folder, "postings"))


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return invalid status values and their counts."""
    return KNOWN_STATUS.violations(read_input(spark, folder, "postings"))


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Return orphaned postings, whose `account_id` is not in any account extract."""
    return _build_known_account_rule(spark, folder).violations(
        read_input(spark, folder, "postings")
    )


def check_suite(
    spark: SparkSession, folder: str, schema: str | None = None
) -> DataFrame:
    """Run the checks defined for the raw feeds, store the failures, and return the summary."""
    postings = read_input(spark, folder, "postings")
    extracts = read_input(spark, folder, "account_extracts")
    branches = read_input(spark, folder, "branches")
    known_branch_rule = Relationship("branch_code", branches, "branch_code")
    checks = [
        Check("not_null_journal_seq", postings, NotNull(["journal_seq"])),
        Check("not_null_posting_id", postings, NotNull(["posting_id"])),
        Check("unique_journal_seq", postings, Unique(["journal_seq"])),
        Check("unique_branch_code", branches, Unique(["branch_code"])),
        Check("accepted_values_status", postings, KNOWN_STATUS),
        Check("accepted_values_segment", extracts, AcceptedValues("segment", SEGMENTS)),
        Check(
            "relationships_account_id",
            postings,
            _build_known_account_rule(spark, folder),
        ),
        Check("relationships_branch_code", postings, known_branch_rule),
    ]
    return run_checks(spark, checks, resolve_target_schema(spark, schema, "checks"))


def checked_publish(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish valid journal entries, quarantine the rest, and return each entry's destination.

    Rejected rows are written to the `<target>__quarantine` table.
    """
    target = resolve_target_table(spark, target, "ledger.entries")
    rules = [
        NotNull(["posting_id", "account_id", "amount"]),
        ONE_ROW_PER_VERSION,
        KNOWN_STATUS,
        _build_known_account_rule(spark, folder),
    ]
    postings = read_input(spark, folder, "postings")
    valid_df, rejected_df = validate_and_publish(
        postings, rules, target, f"{target}__quarantine", row_id="journal_seq"
    )
    combined_df = valid_df.withColumn("destination", lit("published")).unionByName(
        rejected_df.withColumn("destination", lit("quarantine")),
        allowMissingColumns=True,
    )
    return combined_df.select("journal_seq", "amount", "destination", FAILED_CHECKS)


def approx_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute null counts and approximate distinct counts for each postings column in one scan."""
    return profile_columns(read_input(spark, folder, "postings"))


def approx_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate booking-to-update lag percentiles per batch, in seconds, to size a lookback."""
    lag = floor((col("updated_at") - col("booked_at")).cast("decimal(20,6)")).cast(
        "bigint"
    )
    lag_df = read_input(spark, folder, "postings").select(
        "batch_no", lag.alias("lag_seconds")
    )
    return estimate_percentiles(lag_df, ["batch_no"], "lag_seconds", [50, 90, 95, 99])


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find the account, posting and branch keys that appear in at least 1% of rows."""
    keys = ["account_id", "posting_id", "branch_code"]
    return find_frequent_values(read_input(spark, folder, "postings"), keys, share=0.01)


def _build_known_account_rule(spark: SparkSession, folder: str) -> Relationship:
    return Relationship(
        "account_id", read_input(spark, folder, "account_extracts"), "account_id"
    )
