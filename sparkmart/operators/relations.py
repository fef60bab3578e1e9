"""Create, list, rename and drop schemas and their relations.

Relations are named `schema.name` or `database.schema.name`, where the database is a Spark catalog.
Schemas are qualified the same way, and all names are case-insensitive.
"""

from pyspark.sql import SparkSession

from sparkmart.errors import RelationExistsError
from sparkmart.functions.names import NONE, TABLE, VIEW
from sparkmart.functions.quoting import (
    quote_literal,
    quote_relation,
    quote_schema,
    split_name,
    split_schema_and_name,
)
from sparkmart.operators.definitions import Definition, create_relation, describe
from sparkmart.workspace import make_unique_path


def create_schema(
    spark: SparkSession, schema: str, location: str | None = None
) -> None:
    """Create a schema if it doesn't exist. `location` defaults to the Spark warehouse."""
    location_clause = f" LOCATION {quote_literal(location)}" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote_schema(schema)}{location_clause}")


def new_schema(spark: SparkSession, purpose: str) -> str:
    """Create a uniquely named schema in the shared directory, and return its name."""
    location = make_unique_path(spark, purpose)
    schema = location.rpartition("/")[2]
    create_schema(spark, schema, location)
    return schema


def drop_schema(spark: SparkSession, schema: str) -> None:
    """Drop a schema and all its tables and views, if it exists."""
    spark.sql(f"DROP SCHEMA IF EXISTS {quote_schema(schema)} CASCADE")


def schema_exists(spark: SparkSession, schema: str) -> bool:
    """Return whether the schema currently exists in the catalog."""
    return spark.catalog.databaseExists(quote_schema(schema))


def list_relations(spark: SparkSession, schema: str, pattern: str = "*") -> list[str]:
    """Return the qualified names of a schema's tables and views, or [] if it doesn't exist."""
    if not schema_exists(spark, schema):
        return []
    rows = spark.sql(
        f"SHOW TABLES IN {quote_schema(schema)} LIKE {quote_literal(pattern)}"
    ).collect()
    return sorted(
        f"{schema.lower()}.{row.tableName}" for row in rows if not row.isTemporary
    )


def require_unused_name(spark: SparkSession, relation: str) -> None:
    """Raise `RelationExistsError` if a table or view with this name already exists."""
    if spark.catalog.tableExists(quote_relation(relation)):
        raise RelationExistsError(f"{relation} already exists")


def drop_relation(spark: SparkSession, relation: str) -> str:
    """Drop a table or view if it exists, and return its kind: 'table', 'view' or 'none'."""
    quoted_name = quote_relation(relation)
    if not spark.catalog.tableExists(quoted_name):
        return NONE
    kind = VIEW if spark.catalog.getTable(quoted_name).tableType == "VIEW" else TABLE
    spark.sql(f"DROP {kind} {quoted_name}")
    return kind


def rename_relation(spark: SparkSession, source: str, target: str) -> str | None:
    """Rename a table or view, preserving its data and documentation, and return its new name.

    A view moves to the target schema. A table stays in the source schema to avoid moving its
    files. If the source doesn't exist, this is a no-op and returns None.
    """
    definition = describe(spark, source)
    if definition is None:
        return None
    source_schema, _ = split_name(source)
    schema, name = split_name(target)
    changes_schema = definition.kind != TABLE and _qualify_schema(
        spark, schema
    ) != _qualify_schema(spark, source_schema)
    new_name = f"{schema if changes_schema else source_schema}.{name}"
    require_unused_name(spark, new_name)
    if changes_schema:
        create_relation(spark, new_name, definition)
        drop_relation(spark, source)
    else:
        rename_in_schema(spark, source, new_name, definition)
    return new_name


def rename_in_schema(
    spark: SparkSession, source: str, target: str, definition: Definition
) -> None:
    """Rename a relation within its schema, using an already loaded definition."""
    # Spark resolves the new name in the source's catalog and rejects an explicit catalog prefix.
    new_name = quote_relation(".".join(split_schema_and_name(target)))
    spark.sql(f"ALTER {definition.kind} {quote_relation(source)} RENAME TO {new_name}")
    repair_partition_locations(spark, target, definition)


def repair_partition_locations(
    spark: SparkSession, table: str, definition: Definition
) -> None:
    """Update a table's partition locations in the catalog after a rename.

    Some catalogs keep the old locations. The table then reads as empty, and dropping it deletes
    the files of any table that has since reused its old name.
    """
    if definition.layout.partition_by:
        spark.sql(f"MSCK REPAIR TABLE {quote_relation(table)} SYNC PARTITIONS")


def _qualify_schema(spark: SparkSession, schema: str) -> str:
    return (
        schema
        if "." in schema
        else f"{spark.catalog.currentCatalog().lower()}.{schema}"
    )
