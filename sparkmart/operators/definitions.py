"""Catalog metadata for tables and views, and the DDL to create them."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from sparkmart.errors import ColumnMismatchError, RelationNotFoundError
from sparkmart.functions import quoting
from sparkmart.functions.names import TABLE, VIEW
from sparkmart.operators.properties import (
    get_copyable_properties,
    without_load_metadata,
)
from sparkmart.session import bucket_count

# Spark reports CHAR/VARCHAR as `string` and keeps the declared type under this field metadata key.
_DECLARED_TYPE_KEY = "__CHAR_VARCHAR_TYPE_STRING"
_WRITERS_PER_PARTITION = 8


@dataclass(frozen=True)
class ColumnDefinition:
    """A catalog column with its declared type, such as `varchar(40)`."""

    name: str
    type: str
    comment: str | None = None


@dataclass(frozen=True)
class Layout:
    """A table's partitioning, bucketing and file format.

    Partitioning lets reads and merges prune data. Bucketing by key lets joins on that key avoid
    shuffling the table. The bucket count defaults to `spark.sparkmart.buckets`.
    """

    partition_by: Sequence[str] = ()
    bucket_by: Sequence[str] = ()
    buckets: int | None = None
    file_format: str = "parquet"

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition rows so that a write produces a small number of evenly sized files.

        Each partition is written by a few tasks, and rebalancing adds more for skewed partitions.
        """
        if self.bucket_by:
            n_buckets = self.buckets or bucket_count(df.sparkSession)
            return df.repartition(n_buckets, *self.bucket_by)
        if self.partition_by:
            salted_df = df.withColumn(
                "_writer", spark_partition_id() % _WRITERS_PER_PARTITION
            )
            return salted_df.hint("rebalance", *self.partition_by, "_writer").drop(
                "_writer"
            )
        return df


@dataclass(frozen=True)
class Definition:
    """A relation's catalog metadata, excluding its name."""

    kind: str
    columns: Sequence[ColumnDefinition]
    comment: str | None = None
    properties: Mapping[str, str] = field(default_factory=dict)
    layout: Layout = Layout()
    options: Mapping[str, str] = field(default_factory=dict)
    location: str | None = None
    is_managed: bool = True
    query: str | None = None
    query_outputs: Sequence[str] = ()
    default_schema: str | None = None

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def can_be_patched(self) -> bool:
        """Whether individual partitions can be swapped, which requires a managed table."""
        return bool(self.layout.partition_by) and self.is_managed

    def column(self, name: str) -> ColumnDefinition:
        """Look up a column by name (case-insensitive)."""
        for column in self.columns:
            if column.name.lower() == name.lower():
                return column
        raise ColumnMismatchError(f"no column {name!r} among {self.column_names}")

    def documented_like(self, previous: "Definition | None") -> "Definition":
        """Return this definition with the comments and properties of the one it replaces.

        The previous load metadata is dropped because it does not apply to the new rows.
        """
        if previous is None:
            return self
        comments = {column.name.lower(): column.comment for column in previous.columns}
        columns = [
            replace(c, comment=comments.get(c.name.lower())) for c in self.columns
        ]
        properties = {**without_load_metadata(previous.properties), **self.properties}
        return replace(
            self, columns=columns, comment=previous.comment, properties=properties
        )


def get_column_definitions(
    schema: StructType, type_overrides: Mapping[str, str] | None = None
) -> list[ColumnDefinition]:
    """Return a schema's column names and declared types, applying any `type_overrides`."""
    if unknown_columns := set(type_overrides or ()) - set(schema.names):
        raise ColumnMismatchError(
            f"no columns {sorted(unknown_columns)} among {schema.names}"
        )
    declared_types = {
        f.name: f.metadata.get(_DECLARED_TYPE_KEY) for f in schema
    } | dict(type_overrides or {})
    return [
        ColumnDefinition(
            f.name, declared_types[f.name] or quoting.type_to_ddl(f.dataType)
        )
        for f in schema
    ]


def describe(spark: SparkSession, relation: str) -> Definition | None:
    """Return a relation's current catalog definition, or None if it does not exist."""
    quoted_name = quoting.quote_relation(relation)
    if not spark.catalog.tableExists(quoted_name):
        return None
    metadata = json.loads(
        spark.sql(f"DESCRIBE EXTENDED {quoted_name} AS JSON").collect()[0][0]
    )
    if metadata["type"] == "VIEW":
        definition = _parse_view_definition(metadata)
    else:
        definition = _parse_table_definition(metadata, spark.table(quoted_name).schema)
    comments = {column["name"]: column.get("comment") for column in metadata["columns"]}
    return replace(
        definition,
        columns=[replace(c, comment=comments[c.name]) for c in definition.columns],
        comment=metadata.get("comment"),
        properties=get_copyable_properties(
            relation, metadata.get("table_properties", {})
        ),
    )


def require_table(relation: str, definition: Definition | None) -> Definition:
    """Return the table's definition, raising if the relation is a view or does not exist."""
    if definition is None or definition.kind != TABLE:
        raise RelationNotFoundError(f"{relation} is not a stored table")
    return definition


def create_relation(spark: SparkSession, relation: str, definition: Definition) -> None:
    """Create an empty managed table, or create or replace a view, from its definition."""
    if definition.kind == TABLE:
        spark.sql(_build_table_ddl(spark, relation, definition))
        return
    current_schema = spark.catalog.currentDatabase()
    if definition.default_schema in (None, current_schema):
        spark.sql(_build_view_ddl(spark, relation, definition))
        return
    # Unqualified names in the view query must resolve against its original default schema.
    spark.catalog.setCurrentDatabase(definition.default_schema)
    try:
        spark.sql(_build_view_ddl(spark, relation, definition))
    finally:
        spark.catalog.setCurrentDatabase(current_schema)


def _parse_table_definition(metadata: dict, schema: StructType) -> Definition:
    provider = metadata.get("provider", "hive").lower()
    layout = Layout(
        partition_by=tuple(metadata.get("partition_columns", ())),
        bucket_by=tuple(metadata.get("bucket_columns", ())),
        buckets=metadata.get("num_buckets"),
        file_format="parquet" if provider == "hive" else provider,
    )
    return Definition(
        TABLE,
        get_column_definitions(schema),
        layout=layout,
        options=get_copyable_properties(
            metadata["table_name"], metadata.get("storage_properties", {})
        ),
        location=metadata.get("location"),
        is_managed=metadata["type"] == "MANAGED" and provider != "hive",
    )


def _parse_view_definition(metadata: dict) -> Definition:
    """Parse a view from catalog metadata only, so it can be dropped even if its source is gone."""
    return Definition(
        VIEW,
        [
            ColumnDefinition(column["name"], _format_type(column["type"]))
            for column in metadata["columns"]
        ],
        query=metadata["view_text"],
        query_outputs=tuple(metadata.get("view_query_output_columns", ())),
        default_schema=metadata.get("view_catalog_and_namespace", "").partition(".")[2]
        or None,
    )


def _format_type(type_info: dict) -> str:
    name = type_info["name"].removesuffix("_ltz")
    sizes = [type_info.get(size) for size in ("length", "precision", "scale")]
    type_args = ",".join(str(size) for size in sizes if size is not None)
    return f"{name}({type_args})" if type_args else name


def _build_table_ddl(spark: SparkSession, relation: str, definition: Definition) -> str:
    layout = definition.layout
    options = definition.options
    columns = ", ".join(
        f"{quoting.identifier(c.name)} {c.type} {_build_comment_clause(c.comment)}"
        for c in definition.columns
    )
    clauses = [
        f"CREATE TABLE {quoting.quote_relation(relation)} ({columns}) USING {layout.file_format}"
    ]
    if layout.partition_by:
        clauses.append(
            f"PARTITIONED BY ({quoting.quote_identifiers(layout.partition_by)})"
        )
    if layout.bucket_by:
        clauses.append(f"CLUSTERED BY ({quoting.quote_identifiers(layout.bucket_by)})")
        clauses.append(f"INTO {layout.buckets or bucket_count(spark)} BUCKETS")
    if options:
        clauses.append(f"OPTIONS ({quoting.format_properties(options)})")
    return " ".join([*clauses, _build_metadata_clauses(definition)])


def _build_view_ddl(spark: SparkSession, relation: str, definition: Definition) -> str:
    """Build view DDL with type evolution, so source type changes are adopted, not cast back."""
    columns = ", ".join(
        f"{quoting.identifier(c.name)} {_build_comment_clause(c.comment)}"
        for c in definition.columns
    )
    return (
        f"CREATE OR REPLACE VIEW {quoting.quote_relation(relation)} ({columns})"
        f" {_build_metadata_clauses(definition)} WITH SCHEMA TYPE EVOLUTION"
        f" AS {_align_view_query(spark, definition)}"
    )


def _align_view_query(spark: SparkSession, view: Definition) -> str:
    """Return the view query, projected to its original output columns if they have changed.

    View columns map to query outputs by position, and `*` may now expand differently.
    """
    if view.query_outputs:
        outputs = spark.sql(f"DESCRIBE QUERY {view.query}").collect()
        if [row.col_name.lower() for row in outputs] != list(
            map(str.lower, view.query_outputs)
        ):
            return f"SELECT {quoting.quote_identifiers(view.query_outputs)} FROM (\n{view.query}\n)"
    return view.query


def _build_comment_clause(text: str | None) -> str:
    return "" if text is None else f"COMMENT {quoting.quote_literal(text)}"


def _build_metadata_clauses(definition: Definition) -> str:
    properties = quoting.format_properties(definition.properties)
    return _build_comment_clause(definition.comment) + (
        f" TBLPROPERTIES ({properties})" if properties else ""
    )
