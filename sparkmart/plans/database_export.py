"""Export a database's system views as input tables for the catalog jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from sparkmart.plans.inputs import SCHEMAS, input_path
from sparkmart.sources.databases import Database

# Maps each exported table to its source system view and the column used to partition the read.
SYSTEM_VIEWS = {
    "catalog_schemas": ("SCHEMATA", "SCHEMA_NAME"),
    "catalog_tables": ("TABLES", "TABLE_NAME"),
    "table_details": ("SYSTABLES", "TABLE_NAME"),
    "catalog_columns": ("COLUMNS", "COLUMN_NAME"),
    "column_details": ("SYSCOLUMNS", "COLUMN_NAME"),
    "catalog_views": ("VIEWS", "TABLE_NAME"),
}
_INITIALS = "BCDEFGHIJKLMNOPQRSTUVWXYZ"


def export_catalog(database: Database, system_schema: str, folder: str) -> None:
    """Export the views in `system_schema` to `folder`, which must not already contain them.

    The views have no numeric key, so reads are range-partitioned by a name column's first letter.
    """
    boundaries = [f"'{letter}'" for letter in _INITIALS]
    for table, (view, partition_col) in SYSTEM_VIEWS.items():
        source_df = database.read_between(
            f"{system_schema}.{view}", partition_col, boundaries
        )
        typed_df = _cast_to_declared_schema(source_df, table).coalesce(
            database.connections
        )
        typed_df.write.parquet(input_path(folder, table))


def _cast_to_declared_schema(df: DataFrame, table: str) -> DataFrame:
    schema = StructType.fromDDL(SCHEMAS[table])
    return df.select(*[col(f.name).cast(f.dataType).alias(f.name) for f in schema])
