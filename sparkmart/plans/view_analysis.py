"""Jobs that derive dependencies and lineage from stored view definitions."""

from pyspark.sql import DataFrame, SparkSession

from sparkmart.catalog import lineage
from sparkmart.catalog.column_lineage import find_column_dependents
from sparkmart.catalog.frames import CATALOG_RELATION_KEY
from sparkmart.catalog.requests import filter_valid_retypes, filter_requests
from sparkmart.functions.view_text import view_body
from sparkmart.operators.frames import union_all
from sparkmart.plans.inputs import read_input

__all__ = [
    "view_bodies",
    "view_dependencies",
    "drop_cascade",
    "view_rebuild_order",
    "view_base_relations",
    "view_column_lineage",
    "report_column_lineage",
]


def view_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each view's query body, so the view can be recreated under another name."""
    views = read_input(spark, folder, "catalog_views")
    return views.select(
        *CATALOG_RELATION_KEY, view_body("view_definition").alias("body")
    )


def view_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """List each view's direct dependencies, and flag those that no longer exist."""
    views = read_input(spark, folder, "catalog_views")
    return lineage.find_direct_dependencies(
        views, read_input(spark, folder, "catalog_tables")
    )


def drop_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Find every view that the requested drops would break, directly or transitively."""
    drops = filter_requests(read_input(spark, folder, "relation_requests"), "drop")
    return lineage.find_broken_views(read_input(spark, folder, "catalog_views"), drops)


def view_rebuild_order(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the views in topological order, so each can be created after its dependencies."""
    return lineage.compute_rebuild_levels(read_input(spark, folder, "catalog_views"))


def view_base_relations(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each view's lineage to its base relations."""
    return lineage.find_base_relations(read_input(spark, folder, "catalog_views"))


def view_column_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Find the views and view columns that depend on the column in each retype request.

    If a database changes a column's type by replacing the column, these dependents are dropped with
    it and must be recreated. A null view_column refers to the entire view. is_resolved is false
    for a view whose definition couldn't be fully traced.
    """
    columns = read_input(spark, folder, "catalog_columns")
    retypes = filter_valid_retypes(
        read_input(spark, folder, "relation_requests"), columns
    )
    views = read_input(spark, folder, "catalog_views")
    return find_column_dependents(retypes.drop("new_type"), views, columns)


def report_column_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Like `view_column_lineage`, but extend the lineage to downstream analyst reports.

    These hand-written views aren't in the catalog export, and read both its views and its tables.
    """
    columns = read_input(spark, folder, "catalog_columns")
    retypes = filter_valid_retypes(
        read_input(spark, folder, "relation_requests"), columns
    )
    views = union_all(
        read_input(spark, folder, f"{kind}_views") for kind in ("catalog", "report")
    )
    report_columns = read_input(spark, folder, "report_columns")
    columns = report_columns.union(columns.select(*report_columns.columns))
    return find_column_dependents(retypes.drop("new_type"), views, columns)
