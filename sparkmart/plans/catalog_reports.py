"""Jobs that list, export and audit a database's catalog export and its documentation."""

from pyspark.sql import DataFrame, SparkSession

from sparkmart.catalog import audits, documentation, listings
from sparkmart.catalog.frames import CATALOG_COLUMN_KEY
from sparkmart.catalog.type_suggestions import train_type_model, suggest_types
from sparkmart.functions.names import normalize_name
from sparkmart.operators.definitions import Layout, describe
from sparkmart.operators.tables import build_table
from sparkmart.plans.inputs import read_catalog, read_input
from sparkmart.plans.targets import resolve_target_table

__all__ = [
    "catalog_report",
    "catalog_export",
    "list_relations",
    "list_schemas",
    "catalog_audit",
    "model_reconciliation",
    "approx_table_copies",
    "table_copy_groups",
    "suggest_column_types",
    "doc_slots",
    "doc_statements",
    "doc_drift",
    "doc_coverage",
]

DOCUMENT_SCHEMA = """
    table_schema string, table_name string, table_type string, table_comment string,
    column_list array<struct<column_name: string, column_index: int, column_type: string>>
"""


def catalog_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report column metadata for all tables and views in the models' target schemas."""
    models = read_input(spark, folder, "model_specs")
    return listings.column_report(read_catalog(spark, folder), models)


def catalog_export(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Export one JSON document per table or view, and read the files back as a consumer would.

    The output directory is the `target` table's location, so a new export replaces the previous
    one only once it is complete.
    """
    target = resolve_target_table(spark, target, "docs.catalog_documents")
    documents = listings.build_relation_docs(read_catalog(spark, folder))
    build_table(documents, target, Layout(file_format="json"))
    return spark.read.json(
        describe(spark, target).location, DOCUMENT_SCHEMA, mode="FAILFAST"
    )


def list_relations(spark: SparkSession, folder: str) -> DataFrame:
    """List the tables and views in the models' target schemas."""
    models = read_input(spark, folder, "model_specs")
    return listings.relation_listing(
        read_input(spark, folder, "catalog_tables"), models
    )


def list_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """List the distinct schemas in the catalog."""
    return listings.list_schema_names(read_input(spark, folder, "catalog_schemas"))


def catalog_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find relations that are inconsistent across catalog listings exported at different times."""
    return audits.find_inconsistencies(read_catalog(spark, folder))


def model_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the declared models against the relations in the catalog."""
    models = read_input(spark, folder, "model_specs")
    return audits.reconcile_models(models, read_input(spark, folder, "catalog_tables"))


def approx_table_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of relations with nearly identical columns, such as backups and drifted copies."""
    return audits.find_similar_relations(read_input(spark, folder, "catalog_columns"))


def table_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group relations with identical columns, returning one row per relation."""
    return audits.find_duplicate_groups(read_input(spark, folder, "catalog_columns"))


def suggest_column_types(
    spark: SparkSession, folder: str, schema_name: str = "MART"
) -> DataFrame:
    """Return the actual type and the name-based predicted type of each column in `schema_name`.

    The model is trained only on the other schemas. Columns whose actual and suggested types differ
    are candidates for a type change.
    """
    columns = read_input(spark, folder, "catalog_columns")
    in_schema = normalize_name("table_schema") == schema_name.upper()
    model = train_type_model(columns.where(~in_schema))
    return suggest_types(columns.where(in_schema), model).select(
        *CATALOG_COLUMN_KEY,
        normalize_name("data_type").alias("actual_type"),
        "suggested_type"
    )


def doc_slots(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Materialize the documentation entries that each model would write to the catalog."""
    doc_entries = documentation.plan_doc_entries(
        read_input(spark, folder, "model_specs")
    )
    return build_table(
        doc_entries, resolve_target_table(spark, target, "docs.doc_slots")
    )


def doc_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Generate the SQL statements that persist model documentation in the source database."""
    return documentation.build_doc_statements(read_input(spark, folder, "model_specs"))


def doc_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find catalog labels that have drifted from their model definitions."""
    tables = ["model_specs", "table_details", "column_details"]
    return documentation.find_label_drift(
        *[read_input(spark, folder, name) for name in tables]
    )


def doc_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report label coverage for each schema."""
    tables = ["table_details", "column_details"]
    return documentation.label_coverage(
        *[read_input(spark, folder, name) for name in tables]
    )
