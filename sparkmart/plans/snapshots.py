"""Jobs that build and query SCD Type 2 account history.

If `target` already contains history, only unprocessed extracts are loaded. An extract that
arrives out of order is rejected and stays pending.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sparkmart.operators.as_of import as_of_join
from sparkmart.operators.batches import iter_pending_batches_in_order
from sparkmart.operators.comparisons import diff_extracts
from sparkmart.operators.history import (
    VALID_FROM,
    VALID_TO,
    read_history,
    snapshot_by_columns,
    snapshot_by_timestamp,
    snapshot_with_hard_deletes,
)
from sparkmart.operators.tables import build_table
from sparkmart.plans.inputs import read_input
from sparkmart.plans.ledger import ACCOUNT_KEY, ACCOUNT_TERMS
from sparkmart.plans.targets import resolve_target_table

__all__ = [
    "snapshot_timestamp",
    "snapshot_check",
    "snapshot_with_closures",
    "snapshot_as_of_join",
    "extract_diff",
]

_snapshot_accounts_by_timestamp = partial(
    snapshot_by_timestamp,
    key=ACCOUNT_KEY,
    extracted_at="extracted_at",
    updated_at="updated_at",
)


def snapshot_timestamp(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Snapshot each account extract, detecting changes by the source's `updated_at` timestamp."""
    target = resolve_target_table(spark, target, "accounts.account_history")
    extracts = read_input(spark, folder, "account_extracts")
    for extract in iter_pending_batches_in_order(extracts, "extracted_at", target):
        _snapshot_accounts_by_timestamp(extract.rows, target)
    return read_history(spark, target)


def snapshot_check(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Snapshot each account extract, detecting changes in segment, branch and credit limit."""
    target = resolve_target_table(spark, target, "accounts.account_history")
    extracts = read_input(spark, folder, "account_extracts").drop("updated_at")
    for extract in iter_pending_batches_in_order(extracts, "extracted_at", target):
        snapshot_by_columns(
            extract.rows,
            target,
            ACCOUNT_KEY,
            extracted_at="extracted_at",
            checked=ACCOUNT_TERMS,
        )
    return read_history(spark, target)


def snapshot_with_closures(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Like `snapshot_check`, but treat accounts missing from an extract as hard deletes.

    Their versions are closed at that extract, so open versions match the existing accounts exactly.
    """
    target = resolve_target_table(spark, target, "accounts.account_history")
    extracts = read_input(spark, folder, "account_extracts").drop("updated_at")
    for extract in iter_pending_batches_in_order(extracts, "extracted_at", target):
        snapshot_with_hard_deletes(
            extract.rows,
            target,
            ACCOUNT_KEY,
            extracted_at="extracted_at",
            checked=ACCOUNT_TERMS,
        )
    return read_history(spark, target)


def snapshot_as_of_join(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish each journal entry with its account's segment and credit limit as of booking time.

    The account history is stored alongside the result, in `<target>__history`.
    """
    target = resolve_target_table(spark, target, "accounts.entries_with_terms")
    extracts = read_input(spark, folder, "account_extracts")
    history = _snapshot_accounts_by_timestamp(extracts, f"{target}__history")
    postings = read_input(spark, folder, "postings")
    facts = as_of_join(
        postings.select("journal_seq", "account_id", "booked_at", "amount").distinct(),
        history.select(*ACCOUNT_KEY, VALID_FROM, VALID_TO, "segment", "credit_limit"),
        ACCOUNT_KEY,
        "booked_at",
        fact_keys=postings.select(*ACCOUNT_KEY),
    )
    return build_table(facts.drop(VALID_TO), target)


def extract_diff(spark: SparkSession, folder: str) -> DataFrame:
    """List the accounts added, removed or changed in each extract. Snapshots miss some of these."""
    extracts = read_input(spark, folder, "account_extracts")
    return diff_extracts(extracts, ACCOUNT_KEY, "extracted_at")
