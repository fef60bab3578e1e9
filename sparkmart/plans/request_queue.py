"""Read-only jobs that resolve pending requests against the catalog export."""

from pyspark.sql import DataFrame, SparkSession

from sparkmart.catalog import requests
from sparkmart.plans.inputs import read_input

__all__ = [
    "schema_exists",
    "list_columns",
    "resolve_drops",
    "resolve_renames",
    "view_rename_statements",
    "resolve_schema_drops",
    "resolve_retypes",
    "retype_risks",
    "append_mismatches",
]


def schema_exists(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether the schema in each create or drop schema request exists."""
    return requests.count_matching_schemas(
        *_read_requests_and_input(spark, folder, "catalog_schemas")
    )


def list_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the relation's columns and types, in order, for each describe request."""
    return requests.resolve_describe_requests(
        *_read_requests_and_input(spark, folder, "catalog_columns")
    )


def resolve_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Determine whether each drop request would drop a table, a view or nothing."""
    return requests.resolve_drop_requests(
        *_read_requests_and_input(spark, folder, "catalog_tables")
    )


def resolve_renames(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the destination of each rename request and check whether that name is available."""
    return requests.resolve_rename_requests(
        *_read_requests_and_input(spark, folder, "catalog_tables")
    )


def view_rename_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Generate the DDL statements that rename the requested views by recreating them."""
    views = read_input(spark, folder, "catalog_views")
    return requests.plan_view_recreations(
        *_read_requests_and_input(spark, folder, "catalog_tables"), views
    )


def resolve_schema_drops(spark: SparkSession, folder: str) -> DataFrame:
    """List the objects that each requested schema drop would cascade to or be blocked by."""
    return requests.plan_schema_drops(
        *_read_requests_and_input(spark, folder, "catalog_tables")
    )


def resolve_retypes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the column order and types that would result from each type change request."""
    return requests.plan_retyped_layouts(
        *_read_requests_and_input(spark, folder, "catalog_columns")
    )


def retype_risks(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each type change request as safe based on its types or needing data validation."""
    return requests.retype_risks(
        *_read_requests_and_input(spark, folder, "catalog_columns")
    )


def append_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find where each requested positional append would misalign columns or truncate values."""
    return requests.find_append_mismatches(
        *_read_requests_and_input(spark, folder, "catalog_columns")
    )


def _read_requests_and_input(
    spark: SparkSession, folder: str, table: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, folder, "relation_requests"), read_input(
        spark, folder, table
    )
