"""The catalog data model and helpers shared by catalog reports.

Names within a catalog are consistent and are compared as stored. User-supplied names, in models
and requests, are normalized (trimmed and uppercased) before comparison.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from sparkmart.functions.names import normalize_name, preferred_kind, relation_kind
from sparkmart.operators.joins import join_dimension
from sparkmart.workspace import checkpoint

CATALOG_RELATION_KEY = ["table_schema", "table_name"]
CATALOG_COLUMN_KEY = [*CATALOG_RELATION_KEY, "column_name"]
RELATION_KEY = ["schema_name", "relation_name"]
TYPE_SIZE_COLUMNS = ["character_maximum_length", "numeric_precision", "numeric_scale"]


@dataclass(frozen=True)
class Catalog:
    """Information schema listings and system metadata for a database's relations and columns.

    In addition to table_schema and table_name, the DataFrames have these columns:

    - tables: table_catalog, table_type.
    - table_details: table_definer, column_count, table_text, system_table_name, file_type,
      last_altered_timestamp.
    - columns: column_name, table_catalog, data_type, character_maximum_length, numeric_precision,
      numeric_scale, ordinal_position.
    - column_details: column_name, system_column_name, data_type, ordinal_position, column_text,
      and optionally column_comment.
    """

    tables: DataFrame
    table_details: DataFrame
    columns: DataFrame
    column_details: DataFrame


def normalize_relation(
    schema_col: str = "table_schema", name_col: str = "table_name"
) -> list[Column]:
    """Normalize the schema and relation name columns and alias them to match `RELATION_KEY`."""
    return [
        normalize_name(schema_col).alias("schema_name"),
        normalize_name(name_col).alias("relation_name"),
    ]


def relation_kinds(tables: DataFrame) -> DataFrame:
    """Return one row per normalized name with its kind: 'table', 'view', or null otherwise."""
    return tables.groupBy(*normalize_relation()).agg(
        preferred_kind(relation_kind()).alias("kind")
    )


def filter_by_schemas(df: DataFrame, schemas: DataFrame) -> DataFrame:
    """Keep rows whose table_schema matches a schema_name in `schemas` after normalization."""
    schema_keys = checkpoint(
        schemas.select(normalize_name("schema_name").alias("_schema")).distinct()
    )
    keyed = df.withColumn("_schema", normalize_name("table_schema"))
    return join_dimension(keyed, schema_keys, ["_schema"], "left_semi").drop("_schema")


def filter_tables_and_views(tables: DataFrame) -> DataFrame:
    """Keep only tables and views, normalizing table_type to 'table' or 'view'."""
    return tables.withColumn("table_type", relation_kind()).where(
        col("table_type").isNotNull()
    )
