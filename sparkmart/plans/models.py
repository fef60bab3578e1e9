"""Common models and lookups, implemented as plain Spark queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    desc_nulls_last,
    explode,
    lit,
    lower,
    make_dt_interval,
    trim,
    upper,
    when,
)

from sparkmart.catalog.frames import CATALOG_COLUMN_KEY, CATALOG_RELATION_KEY
from sparkmart.functions.names import normalize_name, relation_kind
from sparkmart.functions.text import trim_to_null
from sparkmart.operators.ordering import sort_with_row_numbers
from sparkmart.operators.tables import build_table
from sparkmart.plans.inputs import read_input
from sparkmart.plans.targets import resolve_target_table

__all__ = [
    "staging_model",
    "column_count_statistics",
    "classified_relations",
    "hard_to_move_columns",
    "qualified_names",
    "label_states",
    "guarded_batch_sizes",
    "recent_postings",
    "relation_widths",
    "enriched_columns",
    "columns_with_relations",
    "control_total",
    "column_vocabulary",
    "columns_in_report_order",
    "largest_postings",
]


def staging_model(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Clean and publish journal entries that are posted, pending or have "50%" in their memo."""
    branch = upper(trim_to_null("branch_code"))
    state = lower(trim_to_null("status"))
    note = trim_to_null("memo")
    amount = col("amount")
    predicate = state.isin("posted", "pending") | col("memo").contains("50%")
    filtered_df = read_input(spark, folder, "postings").where(predicate)
    entries = filtered_df.select(
        "journal_seq", "branch_code", "status", "memo", "amount"
    ).distinct()
    cleaned_df = entries.select(
        "journal_seq",
        lit("ledger").alias("source_system"),
        branch.alias("branch"),
        state.alias("state"),
        note.alias("note"),
        concat(branch, lit(":"), state).alias("tag"),
        when(amount > 0, "debit").when(amount < 0, "credit").alias("side"),
        note.isNotNull().cast("int").alias("has_note"),
    )
    return build_table(
        cleaned_df, resolve_target_table(spark, target, "staging.stg_postings")
    )


def column_count_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Return each relation's column count as a labelled statistic."""
    return read_input(spark, folder, "table_details").select(
        col("table_schema").alias("schema_name"),
        col("table_name").alias("relation_name"),
        col("table_definer").alias("owner"),
        lit("Column Count").alias("statistic"),
        col("column_count").alias("value"),
    )


def classified_relations(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each relation as a table, a view or neither, and flag if its database is known."""
    return read_input(spark, folder, "catalog_tables").select(
        *CATALOG_RELATION_KEY,
        relation_kind().alias("kind"),
        when(col("table_catalog").isNull(), 0).otherwise(1).alias("has_database"),
    )


def hard_to_move_columns(spark: SparkSession, folder: str) -> DataFrame:
    """List columns that are hard to migrate to Spark: LOBs, TIME and decimals with no precision."""
    data_type = trim("data_type")
    is_hard_to_migrate = (
        data_type.like("%LARGE OBJECT%")
        | (data_type == "TIME")
        | (data_type.isin("DECIMAL", "NUMERIC") & col("numeric_precision").isNull())
    )
    columns = read_input(spark, folder, "catalog_columns")
    return columns.where(is_hard_to_migrate).select(
        *CATALOG_COLUMN_KEY, data_type.alias("data_type")
    )


def qualified_names(spark: SparkSession, folder: str) -> DataFrame:
    """Build each relation's qualified lookup name and display name."""
    name = concat(trim("table_schema"), lit("."), trim("table_name"))
    return read_input(spark, folder, "catalog_tables").select(
        *CATALOG_RELATION_KEY,
        upper(name).alias("lookup_name"),
        lower(concat(trim("table_catalog"), lit("."), name)).alias("display_name"),
    )


def label_states(spark: SparkSession, folder: str) -> DataFrame:
    """Return each relation's label, with flags that distinguish null labels from blank ones."""
    label = trim_to_null("table_text")
    raw_label = col("table_text")
    return read_input(spark, folder, "table_details").select(
        *CATALOG_RELATION_KEY,
        label.alias("label"),
        raw_label.isNull().alias("is_unset"),
        (raw_label.isNotNull() & label.isNull()).alias("is_blank"),
    )


def guarded_batch_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each batch's row count once per guard condition that the account extracts satisfy.

    The guards check whether any `updated_at` is null and whether any is later than `extracted_at`.
    """
    extracts = read_input(spark, folder, "account_extracts")
    predicates = {
        "undated": col("updated_at").isNull(),
        "future": col("updated_at") > col("extracted_at"),
    }
    guards = [
        when(extracts.where(predicate).exists(), f"any_{name}").otherwise(
            f"none_{name}"
        )
        for name, predicate in predicates.items()
    ]
    batch_sizes = read_input(spark, folder, "postings").groupBy("batch_no").count()
    return batch_sizes.withColumn("guards", array(*guards)).select(
        explode("guards").alias("guard"), "batch_no", col("count").alias("n_rows")
    )


def recent_postings(
    spark: SparkSession, folder: str, lookback_hours: int = 72
) -> DataFrame:
    """Select the postings updated within `lookback_hours` of the latest `updated_at`."""
    postings = read_input(spark, folder, "postings")
    max_updated_at = postings.agg(F.max("updated_at")).scalar()
    lookback = make_dt_interval(hours=lit(lookback_hours))
    return postings.where(col("updated_at") >= max_updated_at - lookback).select(
        "journal_seq", "posting_id", "updated_at", max_updated_at.alias("newest")
    )


def relation_widths(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the relation count and maximum column count per schema and type, using Spark SQL."""
    return spark.sql(
        """
        WITH widths AS (
            SELECT table_schema, table_name, count(*) AS n_columns
            FROM {columns}
            GROUP BY table_schema, table_name
        )
        SELECT table_schema, table_type, count(*) AS n_relations, max(n_columns) AS most_columns
        FROM widths
        JOIN (SELECT table_schema, table_name, table_type FROM {tables}) AS relations
            USING (table_schema, table_name)
        GROUP BY table_schema, table_type
        """,
        columns=read_input(spark, folder, "catalog_columns"),
        tables=read_input(spark, folder, "catalog_tables"),
    )


def enriched_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich system column metadata with the standard data type and relation type, where known."""
    details = read_input(spark, folder, "column_details").select(
        *CATALOG_COLUMN_KEY, "ordinal_position"
    )
    column_types = read_input(spark, folder, "catalog_columns").select(
        *CATALOG_COLUMN_KEY, col("data_type").alias("standard_type"), "table_catalog"
    )
    table_types = read_input(spark, folder, "catalog_tables").select(
        *CATALOG_RELATION_KEY, "table_type"
    )
    return details.join(column_types, CATALOG_COLUMN_KEY, "left").join(
        table_types, CATALOG_RELATION_KEY, "left"
    )


def columns_with_relations(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join columns to their relations in the same non-null database to add the table type."""
    join_keys = ["table_catalog", *CATALOG_RELATION_KEY]
    columns = read_input(spark, folder, "catalog_columns")
    return columns.join(read_input(spark, folder, "catalog_tables"), join_keys).select(
        *join_keys, "table_type", "column_name", "ordinal_position"
    )


def control_total(spark: SparkSession, folder: str) -> DataFrame:
    """Count the source postings rows as a control total for loads."""
    return read_input(spark, folder, "postings").agg(count("*").alias("n_rows"))


def column_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """List the distinct pairs of normalized column name and data type in the catalog."""
    normalized_cols = [
        normalize_name(name).alias(name) for name in ("column_name", "data_type")
    ]
    return (
        read_input(spark, folder, "catalog_columns").select(*normalized_cols).distinct()
    )


def columns_in_report_order(spark: SparkSession, folder: str) -> DataFrame:
    """Assign row numbers to all catalog columns, ordered by schema, relation and position."""
    sort_cols = [*CATALOG_RELATION_KEY, "ordinal_position", "column_name"]
    columns = read_input(spark, folder, "column_details").select(*sort_cols)
    return sort_with_row_numbers(columns, sort_cols, "row_no").drop("ordinal_position")


def largest_postings(spark: SparkSession, folder: str, n_rows: int = 100) -> DataFrame:
    """Return the top `n_rows` postings by amount. Pass `n_rows=0` to get only the schema."""
    output_cols = ["journal_seq", "posting_id", "account_id", "amount"]
    postings = read_input(spark, folder, "postings").select(*output_cols)
    return postings.orderBy(desc_nulls_last("amount"), "journal_seq").limit(n_rows)
