"""Jobs that create or replace tables and views from queries, and append to tables."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from sparkmart.errors import RelationExistsError
from sparkmart.functions.quoting import quote_literal
from sparkmart.operators import tables, views
from sparkmart.operators.definitions import Layout, describe
from sparkmart.operators.docs import Docs, persist_docs
from sparkmart.operators.frames import union_all
from sparkmart.operators.joins import lookup
from sparkmart.operators.relations import new_schema
from sparkmart.plans import ledger
from sparkmart.plans.expectations import expect_failure
from sparkmart.plans.inputs import input_path, read_input
from sparkmart.plans.targets import resolve_target_table
from sparkmart.session import clone_session
from sparkmart.workspace import checkpoint, run_concurrently

__all__ = [
    "create_table_as",
    "create_view_as",
    "insert_into_from",
    "stage_table",
    "build_table",
    "build_view",
    "rebuild_with_header",
]


def create_table_as(spark: SparkSession, folder: str) -> DataFrame:
    """Create a table of orders with line item totals, and verify that creating it again fails."""
    lines = read_input(spark, folder, "lineitem").groupBy(
        col("l_orderkey").alias("o_orderkey")
    )
    totals = lines.agg(
        count("*").alias("n_lines"),
        F.sum("l_extendedprice").alias("gross"),
        F.max("l_shipdate").alias("last_shipped"),
    )
    orders = read_input(spark, folder, "orders").select(
        "o_orderkey", "o_custkey", "o_orderdate"
    )
    target = f"{new_schema(spark, 'sales')}.order_totals"
    # A long-lived session may have cached stale versions of the inputs.
    header = [
        f"REFRESH {quote_literal(input_path(folder, name))}"
        for name in ("lineitem", "orders")
    ]
    tables.create_table_as(
        spark, target, orders.join(totals, "o_orderkey"), header=header
    )
    with expect_failure("creating the table again", RelationExistsError):
        tables.create_table_as(spark, target.upper(), orders.where(lit(False)))
    return spark.table(target)


def create_view_as(spark: SparkSession, folder: str) -> DataFrame:
    """Create a view of totals by territory and status, then populate its source table."""
    schema = new_schema(spark, "ledger")
    postings_table = f"{schema}.postings"
    view = f"{schema}.territory_totals"
    postings = read_input(spark, folder, "postings")
    tables.create_table_as(
        spark, f"{schema}.branches", read_input(spark, folder, "branches")
    )
    tables.ensure_table(postings, postings_table)
    views.create_view_as(
        spark,
        view,
        f"""
        WITH branch_totals AS (
            SELECT branch_code, status, count(*) AS n_rows, sum(amount) AS total_amount
            FROM {postings_table}
            GROUP BY branch_code, status
        )
        SELECT territory, status, sum(n_rows) AS n_rows,
               CAST(sum(total_amount) AS decimal(25,2)) AS total_amount
        FROM branch_totals LEFT JOIN {schema}.branches USING (branch_code)
        GROUP BY territory, status
        """,
        header=[f"ANALYZE TABLE {schema}.branches COMPUTE STATISTICS NOSCAN"],
    )
    tables.append(postings, postings_table)
    with expect_failure("creating the view again", RelationExistsError):
        views.create_view_as(spark, view, f"SELECT * FROM {postings_table}")
    return spark.table(view)


def insert_into_from(spark: SparkSession, folder: str) -> DataFrame:
    """Append all postings by column position to a table that contains the first batch.

    The source has its two timestamp columns in the opposite order, so their values are swapped.
    `append_mismatches` detects this mistake before the insert.
    """
    schema = new_schema(spark, "ledger")
    source = f"{schema}.incoming"
    target = f"{schema}.entries"
    postings = read_input(spark, folder, "postings")
    common_cols = ["journal_seq", "posting_id", "amount"]
    first_batch = ledger.get_first_batch(postings).select(
        *common_cols, "booked_at", "updated_at"
    )
    run_concurrently(
        spark,
        lambda: tables.build_table(first_batch, target),
        lambda: tables.build_table(
            postings.select(*common_cols, "updated_at", "booked_at"), source
        ),
    )
    tables.insert_into_from(spark, target, source)
    return spark.table(target)


def stage_table(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish totals by account and branch, enriched with per-account and per-branch row counts.

    The totals are used three times, so they are staged to avoid recomputation.
    """
    target = resolve_target_table(spark, target, "ledger.account_branch_totals")
    required_cols = ["journal_seq", "account_id", "branch_code", "amount"]
    entries = read_input(spark, folder, "postings").select(*required_cols).distinct()
    with tables.staged(
        ledger.aggregate_totals(entries, "account_id", "branch_code"), target
    ) as totals:
        result = totals
        for key, count_col in {
            "account_id": "account_rows",
            "branch_code": "branch_rows",
        }.items():
            row_counts = totals.groupBy(key).agg(F.sum("n_rows").alias(count_col))
            result = lookup(result, row_counts, [key], match_nulls=True)
        return tables.build_table(result, target)


def build_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write postings partitioned by month, then rebuild the table with only its posted entries.

    The rebuild preserves the partitioning and documentation without specifying either.
    """
    target = f"{new_schema(spark, 'ledger')}.entries"
    postings = ledger.with_booked_month(read_input(spark, folder, "postings"))
    entries = tables.build_table(
        postings, target, Layout(partition_by=["booked_month"])
    )
    persist_docs(spark, target, Docs("Journal entries by month of booking", "Entries"))
    posted_entries = entries.where(ledger.is_posted() & col("booked_month").isNotNull())
    return tables.build_table(posted_entries.distinct(), target)


def build_view(spark: SparkSession, folder: str) -> DataFrame:
    """Replace an accounts table with a view, then redefine it as the latest record per account.

    Later extracts are then appended to the source; the view reflects them without a rebuild.
    """
    schema = new_schema(spark, "accounts")
    source = f"{schema}.extracts"
    target = f"{schema}.current_accounts"
    extracts = read_input(spark, folder, "account_extracts")
    first_extract, later_extracts = ledger.split_earliest_extract(extracts)
    run_concurrently(
        spark,
        lambda: tables.build_table(first_extract, source),
        lambda: tables.build_table(first_extract, target),
    )
    views.build_view(spark, target, f"SELECT * FROM {source}")
    views.build_view(
        spark,
        target,
        f"""
        SELECT latest.*
        FROM (SELECT max_by(struct(*), extracted_at) AS latest FROM {source} GROUP BY account_id)
        """,
    )
    tables.append(later_extracts, source)
    return spark.table(target).withColumn(
        "table_type", lit(describe(spark, target).kind)
    )


def rebuild_with_header(spark: SparkSession, folder: str) -> DataFrame:
    """Build a model three times as a table and a view, using SQL headers to select its source.

    The first header selects the first batch and the second selects all postings. The third fails
    and leaves both relations unchanged. Returns a snapshot of both relations after each run.
    """
    postings = read_input(spark, folder, "postings")
    initial, full, mart = (
        new_schema(spark, purpose) for purpose in ("early", "whole", "mart")
    )
    tables.build_table(ledger.get_first_batch(postings), f"{initial}.entries")
    tables.build_table(postings, f"{full}.entries")
    query = """
        SELECT account_id, count(*) AS n_rows, sum(amount) AS total_amount
        FROM entries
        GROUP BY account_id
    """
    # Header settings persist in the session, so clone it to avoid affecting the caller.
    session = clone_session(spark)
    builders = {"totals": tables.build_table_as, "totals_v": views.build_view}

    def take_snapshot(run_no: int) -> DataFrame:
        for name in builders:
            spark.catalog.refreshTable(f"{mart}.{name}")
        selects = (
            f"SELECT {run_no} AS run_no, '{n}' AS name, * FROM {mart}.{n}"
            for n in builders
        )
        return checkpoint(spark.sql(" UNION ALL ".join(selects)))

    snapshots = []
    for run_no, header in enumerate(
        [[f"USE {initial}"], [f"USE {initial}", f"USE {full}"]], start=1
    ):
        for name, build in builders.items():
            build(session, f"{mart}.{name}", query, header=header)
        snapshots.append(take_snapshot(run_no))
    for name, build in builders.items():
        with expect_failure("a build under a failing header", AnalysisException):
            build(
                session,
                f"{mart}.{name}",
                query,
                header=[f"USE {initial}", f"USE {initial}_gone"],
            )
    return union_all([*snapshots, take_snapshot(3)])
