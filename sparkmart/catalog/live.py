"""Read the live Spark catalog into the catalog export format so the same reports run on both."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sparkmart.catalog.frames import (
    CATALOG_COLUMN_KEY,
    CATALOG_RELATION_KEY,
    TYPE_SIZE_COLUMNS,
    Catalog,
)
from sparkmart.functions.conversions import parse_type
from sparkmart.functions.names import TABLE
from sparkmart.functions.quoting import split_schema_and_name
from sparkmart.operators import docs
from sparkmart.operators.definitions import Definition, describe
from sparkmart.operators.publishing import is_temp_relation
from sparkmart.operators.relations import list_relations
from sparkmart.workspace import run_concurrently, create_local_dataframe

_RELATION_METADATA_SCHEMA = """
    table_schema string, table_name string, table_type string, column_count int,
    table_text string, file_type string
"""
_COLUMN_METADATA_SCHEMA = """
    table_schema string, table_name string, column_name string, ordinal_position int,
    data_type string, character_maximum_length int, numeric_precision int, numeric_scale int,
    column_text string, column_comment string
"""


def read_live_catalog(spark: SparkSession, schemas: Sequence[str]) -> Catalog:
    """Read metadata for the published tables and views in `schemas`, ignoring missing schemas.

    Temporary views and staging tables are excluded. Metadata that Spark doesn't track, such as
    system names, is null. This makes a few catalog calls per relation and scans no table data.
    """
    names = [
        name
        for schema in sorted(set(map(str.lower, schemas)))
        for name in list_relations(spark, schema)
        if not is_temp_relation(name)
    ]
    definitions = run_concurrently(
        spark, *[partial(describe, spark, name) for name in names]
    )
    definitions_by_name = {
        name: definition for name, definition in zip(names, definitions) if definition
    }
    database = lit(spark.catalog.currentCatalog()).alias("table_catalog")
    relations = _read_relation_metadata(spark, definitions_by_name)
    columns = _read_column_metadata(spark, definitions_by_name)

    null_string = lit(None).cast("string")
    null_timestamp = lit(None).cast("timestamp_ntz")
    null_columns = {
        "table_definer": null_string,
        "system_table_name": null_string,
        "last_altered_timestamp": null_timestamp,
    }
    return Catalog(
        tables=relations.select(database, *CATALOG_RELATION_KEY, "table_type"),
        table_details=relations.drop("table_type").withColumns(null_columns),
        columns=columns.select(
            database,
            *CATALOG_COLUMN_KEY,
            "data_type",
            *TYPE_SIZE_COLUMNS,
            "ordinal_position"
        ),
        column_details=columns.drop(*TYPE_SIZE_COLUMNS).withColumn(
            "system_column_name", null_string
        ),
    )


def _read_relation_metadata(
    spark: SparkSession, relations: dict[str, Definition]
) -> DataFrame:
    rows = []
    for name, definition in relations.items():
        doc_fields = docs.get_populated_doc_fields(definition)
        table_text = doc_fields.get(
            (docs.LABEL, None), doc_fields.get((docs.COMMENT, None))
        )
        is_table = definition.kind == TABLE
        table_type = "BASE TABLE" if is_table else "VIEW"
        file_type = definition.layout.file_format if is_table else None
        rows.append(
            (
                *split_schema_and_name(name),
                table_type,
                len(definition.columns),
                table_text,
                file_type,
            )
        )
    return create_local_dataframe(spark, rows, _RELATION_METADATA_SCHEMA)


def _read_column_metadata(
    spark: SparkSession, relations: dict[str, Definition]
) -> DataFrame:
    rows = []
    for name, definition in relations.items():
        doc_fields = docs.get_populated_doc_fields(definition)
        for position, column in enumerate(definition.columns, start=1):
            doc_values = [
                doc_fields.get((field, column.name))
                for field in (docs.COLUMN_TEXT, docs.COLUMN_COMMENT)
            ]
            column_key = (*split_schema_and_name(name), column.name, position)
            rows.append((*column_key, *parse_type(column.type), *doc_values))
    return create_local_dataframe(spark, rows, _COLUMN_METADATA_SCHEMA)
