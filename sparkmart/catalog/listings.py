"""Catalog listings and reports for users and documentation tools."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    lower,
    sort_array,
    struct,
    transform,
    trim,
)

from sparkmart.catalog.frames import (
    CATALOG_COLUMN_KEY,
    CATALOG_RELATION_KEY,
    TYPE_SIZE_COLUMNS,
    Catalog,
    filter_by_schemas,
    filter_tables_and_views,
)
from sparkmart.operators.joins import lookup

# Catalog report statistics, as (table_details column, label, description).
_STATISTICS = [
    ("file_type", "File Type", "Type of file"),
    (
        "system_table_name",
        "System Table Name",
        "A 10-character name that is generated by the system automatically when not defined",
    ),
    ("column_count", "Column Count", "Number of columns in the table"),
    (
        "last_altered_timestamp",
        "Last Altered Timestamp",
        "Last time table was modified",
    ),
]


def list_schema_names(schemas: DataFrame) -> DataFrame:
    """Return the distinct trimmed schema names in a `schema` column."""
    return schemas.select(trim("schema_name").alias("schema")).distinct()


def relation_listing(tables: DataFrame, schemas: DataFrame) -> DataFrame:
    """List tables and views in `schemas`: lowercase database, name and schema, plus table_type."""
    column_mapping = {
        "database": "table_catalog",
        "name": "table_name",
        "schema": "table_schema",
    }
    return filter_by_schemas(filter_tables_and_views(tables), schemas).select(
        *[
            lower(trim(source_col)).alias(name)
            for name, source_col in column_mapping.items()
        ],
        "table_type",
    )


def column_listing(catalog: Catalog) -> DataFrame:
    """List every table and view column with its position, type and size."""
    relations = filter_tables_and_views(catalog.tables).join(
        catalog.table_details, CATALOG_RELATION_KEY
    )
    return lookup(
        catalog.columns.drop("table_catalog"), relations, CATALOG_RELATION_KEY
    ).select(
        *CATALOG_RELATION_KEY,
        "table_type",
        "column_count",
        lower("column_name").alias("column_name"),
        col("ordinal_position").alias("column_index"),
        col("data_type").alias("column_type"),
        *TYPE_SIZE_COLUMNS,
    )


def column_report(catalog: Catalog, schemas: DataFrame | None = None) -> DataFrame:
    """Build the full catalog report, with one row per table or view column.

    The report is limited to `schemas` if provided. A column is included only if it has matching
    rows in all four catalog DataFrames and they agree on its database. Each statistic has a label,
    a description, a value, and an `include` flag that is 0 when the value is null.
    Rows are sorted by schema, relation and position.
    """
    inputs = (
        filter_tables_and_views(catalog.tables),
        catalog.columns,
        catalog.column_details,
    )
    if schemas is not None:
        inputs = [filter_by_schemas(df, schemas) for df in inputs]
    relations, columns, details = inputs
    relations = relations.join(catalog.table_details, CATALOG_RELATION_KEY)
    columns = details.join(
        columns.select("table_catalog", *CATALOG_COLUMN_KEY), CATALOG_COLUMN_KEY
    )
    has_comments = "column_comment" in catalog.column_details.columns
    report = lookup(
        columns, relations, ["table_catalog", *CATALOG_RELATION_KEY]
    ).select(
        trim("table_catalog").alias("table_database"),
        trim("table_schema").alias("table_schema"),
        trim("table_name").alias("table_name"),
        "table_type",
        col("table_text").alias("table_comment"),
        col("table_definer").alias("table_owner"),
        *[name for name, _, _ in _STATISTICS],
        lower(trim("column_name")).alias("column_name"),
        col("ordinal_position").alias("column_index"),
        col("data_type").alias("column_type"),
        (
            "column_comment"
            if has_comments
            else lit(None).cast("string").alias("column_comment")
        ),
        trim("system_column_name").alias("system_column_name"),
    )
    # Add the string literals after sorting to keep them out of the shuffle.
    stat_columns = {
        statistic[0]: _statistic_columns(*statistic) for statistic in _STATISTICS
    }
    return report.orderBy(*CATALOG_RELATION_KEY, "column_index").select(
        *[
            column
            for name in report.columns
            for column in stat_columns.get(name, [name])
        ]
    )


def build_relation_docs(catalog: Catalog) -> DataFrame:
    """Return one row per table or view, with its table_comment and ordered column_list."""
    column_struct = struct("ordinal_position", "column_name", "data_type")
    columns_by_relation = catalog.column_details.groupBy(*CATALOG_RELATION_KEY).agg(
        sort_array(collect_list(column_struct)).alias("entries")
    )
    column_list = transform(
        coalesce("entries", array()),
        lambda entry: struct(
            lower(trim(entry.column_name)).alias("column_name"),
            entry.ordinal_position.alias("column_index"),
            trim(entry.data_type).alias("column_type"),
        ),
    )
    comments = catalog.table_details.select(
        *CATALOG_RELATION_KEY, col("table_text").alias("table_comment")
    )
    return (
        filter_tables_and_views(catalog.tables)
        .join(comments, CATALOG_RELATION_KEY, "left")
        # Avoid a broadcast join: the arrays are far larger than Spark estimates.
        .join(columns_by_relation.hint("merge"), CATALOG_RELATION_KEY, "left")
        .select(
            *CATALOG_RELATION_KEY,
            "table_type",
            "table_comment",
            column_list.alias("column_list"),
        )
    )


def _statistic_columns(name: str, label: str, description: str) -> list[Column]:
    fields = {
        "label": lit(label),
        "description": lit(description),
        "value": col(name),
        "include": col(name).isNotNull().cast("int"),
    }
    return [value.alias(f"stats:{name}:{field}") for field, value in fields.items()]
