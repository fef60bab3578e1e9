"""Resolve the target schemas and tables that jobs write to."""

from pyspark.sql import SparkSession

from sparkmart.functions.quoting import split_name
from sparkmart.operators.relations import create_schema, new_schema


def resolve_target_schema(spark: SparkSession, schema: str | None, purpose: str) -> str:
    """Return `schema`, creating it if needed. Defaults to a new schema in the shared folder."""
    if schema is None:
        return new_schema(spark, purpose)
    create_schema(spark, schema)
    return schema


def resolve_target_table(spark: SparkSession, target: str | None, default: str) -> str:
    """Return `target` as `schema.table`, falling back to `default` with a unique schema name."""
    schema, name = split_name(target or default)
    return f"{resolve_target_schema(spark, schema if target else None, schema)}.{name}"
