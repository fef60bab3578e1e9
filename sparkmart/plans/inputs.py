"""Input table schemas and readers. Each table is a file or directory named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from sparkmart.catalog.frames import Catalog

# Explicit schemas avoid scanning Parquet footers on each read and are required for streaming.
SCHEMAS = {
    "postings": """
        journal_seq bigint, batch_no int, posting_id bigint, account_id bigint, branch_code string,
        status string, amount decimal(15,2), unit_count int, value_date string, memo string,
        booked_at timestamp_ntz, updated_at timestamp_ntz
    """,
    "account_extracts": """
        account_id bigint, extracted_at timestamp_ntz, holder_name string, segment string,
        branch_code string, credit_limit decimal(13,2), updated_at timestamp_ntz
    """,
    "branches": "branch_code string, branch_name string, territory string, opened_on date",
    "csv_lines": "file_name string, line_no int, line_text string",
    "catalog_schemas": "schema_name string",
    "catalog_tables": """
        table_catalog string, table_schema string, table_name string, table_type string
    """,
    "table_details": """
        table_schema string, table_name string, table_definer string, column_count int,
        table_text string, system_table_name string, file_type string,
        last_altered_timestamp timestamp_ntz
    """,
    "catalog_columns": """
        table_catalog string, table_schema string, table_name string, column_name string,
        data_type string, character_maximum_length int, numeric_precision int, numeric_scale int,
        ordinal_position int
    """,
    "column_details": """
        table_schema string, table_name string, column_name string, system_column_name string,
        data_type string, ordinal_position int, column_text string
    """,
    "catalog_views": "table_schema string, table_name string, view_definition string",
    "report_views": "table_schema string, table_name string, view_definition string",
    "report_columns": """
        table_schema string, table_name string, column_name string, ordinal_position int
    """,
    "model_specs": """
        model_id bigint, schema_name string, relation_name string, build_kind string,
        description string, meta struct<short_description: string>,
        persist_relation_docs boolean, persist_column_docs boolean,
        column_docs array<struct<name: string, description: string, short_description: string>>
    """,
    "relation_requests": """
        request_id bigint, request_kind string, schema_name string, relation_name string,
        to_schema string, to_name string, column_name string, new_type string
    """,
    # The sales schemas include only the columns that jobs read.
    "nation": "n_nationkey int, n_name string",
    "customer": "c_custkey bigint, c_nationkey int",
    "orders": "o_orderkey bigint, o_custkey bigint, o_totalprice double, o_orderdate timestamp_ntz",
    "lineitem": "l_orderkey bigint, l_extendedprice double, l_shipdate timestamp_ntz",
}


def input_path(folder: str, table: str) -> str:
    """Return the Parquet path of an input table."""
    return f"{str(folder).rstrip('/')}/{table}.parquet"


def read_input(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(input_path(folder, table))


def read_texts(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read an input table for expensive per-row processing, using all cores even if it is small."""
    return repartition_to_cores(read_input(spark, folder, table))


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if there are too few partitions to use all cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def read_catalog(spark: SparkSession, folder: str) -> Catalog:
    """Read the four metadata tables of the catalog export."""
    tables = ["catalog_tables", "table_details", "catalog_columns", "column_details"]
    return Catalog(*[read_input(spark, folder, table) for table in tables])
