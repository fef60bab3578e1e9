"""Maintenance jobs that alter column types and rename, drop, document and describe relations."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, lit, struct

from sparkmart.catalog.listings import column_report
from sparkmart.catalog.live import read_live_catalog
from sparkmart.errors import IncompatibleTypeError, VerificationError
from sparkmart.functions.quoting import column, split_name
from sparkmart.operators import docs, migrations, relations, views
from sparkmart.operators.definitions import Layout, describe
from sparkmart.operators.docs import Docs
from sparkmart.operators.frames import union_all
from sparkmart.operators.relations import new_schema, list_relations
from sparkmart.operators.retype import alter_column_types
from sparkmart.operators.tables import build_table
from sparkmart.plans import ledger
from sparkmart.plans.inputs import input_path, read_input
from sparkmart.sources.registry import Source, SourceRegistry
from sparkmart.workspace import (
    make_unique_path,
    run_concurrently,
    create_local_dataframe,
    unique_suffix,
)

__all__ = [
    "schema_lifecycle",
    "alter_column_type",
    "alter_column_type_refused",
    "rename_relation",
    "drop_relation",
    "persist_docs",
    "query_columns",
    "warehouse_migration",
]

ENTRY_DOCS = Docs(
    "Holder's rows",
    "Ledger",
    {"amount": Docs("Größe; in 100%", "Amount"), "memo": Docs("Free text")},
)


def schema_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Run a schema through its lifecycle and report the catalog state after each step.

    The steps are: drop the nonexistent schema, create it, populate it, create it when it already
    exists, drop it with its contents, and recreate it.
    """
    schema = f"lifecycle_{unique_suffix()}"
    location = make_unique_path(spark, "lifecycle")
    create = partial(relations.create_schema, spark, location=location)
    drop = partial(relations.drop_schema, spark, schema)

    def populate() -> None:
        build_table(read_input(spark, folder, "postings"), f"{schema}.entries")
        views.build_view(
            spark, f"{schema}.entries_v", f"SELECT * FROM {schema}.entries"
        )

    create_lower = partial(create, schema)
    create_upper = partial(create, schema.upper())
    results = []
    for step, action in enumerate(
        [drop, create_lower, populate, create_upper, drop, create_lower], 1
    ):
        action()
        results.append(
            (
                step,
                int(relations.schema_exists(spark, schema)),
                *_count_relations_and_rows(spark, schema),
            )
        )
    if not column_report(read_live_catalog(spark, [schema])).isEmpty():
        raise VerificationError(
            f"the catalog still reports columns in the new schema {schema}"
        )
    return create_local_dataframe(
        spark, results, "step int, schema_exist int, n_relations int, n_rows bigint"
    )


def alter_column_type(spark: SparkSession, folder: str) -> DataFrame:
    """Widen `unit_count` and `amount` in the postings table and cast `account_id` to string.

    The three columns move to the end. Documentation is preserved and a dependent view stays valid.
    """
    schema = new_schema(spark, "ledger")
    table = f"{schema}.entries"
    build_table(read_input(spark, folder, "postings"), table)
    views.build_view(spark, f"{schema}.entries_v", f"SELECT * FROM {table}")
    docs.persist_docs(spark, table, ENTRY_DOCS)
    new_types = {
        "unit_count": "bigint",
        "AMOUNT": "decimal(20,4)",
        "account_id": "string",
    }
    return alter_column_types(spark, table, new_types)


def alter_column_type_refused(spark: SparkSession, folder: str) -> DataFrame:
    """Attempt three narrowing type changes on the postings table and list incompatible values."""
    table = f"{new_schema(spark, 'ledger')}.entries"
    build_table(read_input(spark, folder, "postings"), table)
    new_types = {"value_date": "date", "unit_count": "smallint", "memo": "varchar(100)"}
    violation_dfs = [
        create_local_dataframe(
            spark, [], "column_name string, journal_seq bigint, bad_value string"
        )
    ]
    for name, new_type in new_types.items():
        try:
            alter_column_types(
                spark, table, {name: new_type}, identify_by=["journal_seq"]
            )
        except IncompatibleTypeError as exc:
            violation_dfs.append(exc.violations)
    return union_all(violation_dfs).distinct()


def rename_relation(spark: SparkSession, folder: str) -> DataFrame:
    """Rename a partitioned table, a view and a missing relation, then summarize both schemas.

    The table and view renames both target another schema, but only the view moves there.
    """
    src_schema = new_schema(spark, "home")
    dst_schema = new_schema(spark, "away")
    postings = read_input(spark, folder, "postings")
    run_concurrently(
        spark,
        partial(build_table, postings, f"{src_schema}.base"),
        partial(_write_by_batch, postings, f"{src_schema}.old_table"),
    )
    views.build_view(
        spark, f"{src_schema}.old_view", f"SELECT * FROM {src_schema}.base"
    )
    for name in ("old_table", "old_view"):
        docs.persist_docs(spark, f"{src_schema}.{name}", Docs("kept"))

    relations.rename_relation(
        spark, f"{src_schema}.OLD_TABLE", f"{dst_schema}.new_table"
    )
    relations.rename_relation(spark, f"{src_schema}.old_view", f"{dst_schema}.new_view")
    relations.rename_relation(spark, f"{src_schema}.absent", f"{src_schema}.other")

    def summarize_relation(relation: str) -> DataFrame:
        (schema, name), definition = split_name(relation), describe(spark, relation)
        return ledger.aggregate_totals(spark.table(relation), "batch_no").select(
            lit(name).alias("name"),
            lit("home" if schema == src_schema else "away").alias("place"),
            lit(definition.kind).alias("table_type"),
            lit(definition.comment).cast("string").alias("table_comment"),
            "*",
        )

    return union_all(
        map(
            summarize_relation,
            list_relations(spark, src_schema) + list_relations(spark, dst_schema),
        )
    )


def drop_relation(spark: SparkSession, folder: str) -> DataFrame:
    """Drop relations by name only and report what was dropped and what remains after each step."""
    schema = new_schema(spark, "ledger")
    run_concurrently(
        spark,
        partial(
            _write_by_batch, read_input(spark, folder, "postings"), f"{schema}.entries"
        ),
        partial(
            build_table, read_input(spark, folder, "branches"), f"{schema}.offices"
        ),
    )
    views.build_view(spark, f"{schema}.entries_v", f"SELECT * FROM {schema}.entries")
    results = []
    for step, name in enumerate(["absent", "ENTRIES_V", "Entries", "entries"], 1):
        dropped = relations.drop_relation(spark, f"{schema}.{name}")
        results.append((step, dropped, *_count_relations_and_rows(spark, schema)))
    return create_local_dataframe(
        spark, results, "step int, dropped string, n_relations int, n_rows bigint"
    )


def persist_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Document two tables and a view, rebuild one table and the view, and read the docs back."""
    schema = new_schema(spark, "ledger")
    table, plain_table, view = (
        f"{schema}.{n}" for n in ("entries", "entries_plain", "entries_v")
    )
    write_table = partial(build_table, read_input(spark, folder, "postings"))
    create_view = partial(views.build_view, spark, view, f"SELECT * FROM {table}")
    run_concurrently(
        spark, partial(write_table, table), partial(write_table, plain_table)
    )
    create_view()

    docs.persist_docs(spark, table, ENTRY_DOCS)
    docs.persist_docs(spark, plain_table, ENTRY_DOCS, for_columns=False)
    docs.persist_docs(spark, view, ENTRY_DOCS)

    write_table(table)
    create_view()
    return docs.read_docs(spark, [table, plain_table, view])


def warehouse_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Back up a table, alter a column type, then document its view and move it to another schema.

    Returns the catalog metadata of each remaining column with the count and sum of its values,
    which show that the data still maps to the correct column names.
    """
    database = spark.catalog.currentCatalog()
    schemas = {
        label: f"{database}.{new_schema(spark, label)}" for label in ("home", "away")
    }
    src_schema, dst_schema = schemas.values()
    numeric_cols = ["posting_id", "account_id", "unit_count", "amount"]
    build_table(
        read_input(spark, folder, "postings").select(*numeric_cols),
        f"{src_schema}.entries",
    )
    changes = [
        migrations.BuildView(
            f"{src_schema}.entries_v", f"SELECT * FROM {src_schema}.entries"
        ),
        migrations.BuildTable(
            f"{src_schema}.backup", f"SELECT * FROM {src_schema}.entries"
        ),
        migrations.Retype(f"{src_schema}.entries", {"posting_id": "decimal(20,0)"}),
        migrations.Document(
            f"{src_schema}.entries_v", Docs(columns={"account_id": Docs("Holder")})
        ),
        migrations.Rename(f"{src_schema}.entries_v", to=f"{dst_schema}.ledger_v"),
        migrations.Rename(f"{src_schema}.backup", to=f"{src_schema}.archive"),
        migrations.Drop(f"{src_schema}.backup"),
    ]
    migrations.migrate(spark, changes)
    return union_all(
        _column_totals(spark, relation).select(lit(label).alias("place"), "*")
        for label, schema in schemas.items()
        for relation in list_relations(spark, schema)
    )


def query_columns(spark: SparkSession, folder: str) -> DataFrame:
    """List the output columns of three queries over the ledger without running them."""
    names = ["postings", "branches"]
    sources = SourceRegistry(
        spark, {name: Source(path=input_path(folder, name)) for name in names}
    )
    postings, branches = map(sources.in_sql, names)
    queries = {
        "all": f"SELECT * FROM {postings}",
        "joined": f"""
            SELECT p.posting_id, b.*, p.amount AS Net
            FROM {postings} p JOIN {branches} b ON p.branch_code = b.branch_code
        """,
        "empty": f"SELECT batch_no, count(*) AS n_rows FROM {postings} WHERE false GROUP BY 1",
    }
    results = [
        (query_name, position, column.name)
        for query_name, query in queries.items()
        for position, column in enumerate(views.query_columns(spark, query), 1)
    ]
    return create_local_dataframe(
        spark, results, "query_name string, position int, name string"
    )


def _write_by_batch(postings: DataFrame, table: str) -> None:
    """Write postings partitioned by batch, with no shuffle since the input files are per batch."""
    build_table(postings, table, Layout(partition_by=["batch_no"]), arranged=True)


def _count_relations_and_rows(spark: SparkSession, schema: str) -> tuple[int, int]:
    """Return the number of relations in a schema and their total row count."""
    names = list_relations(spark, schema)
    n_rows = (
        union_all(spark.table(name).select() for name in names).count() if names else 0
    )
    return len(names), n_rows


def _column_totals(spark: SparkSession, relation: str) -> DataFrame:
    definition = describe(spark, relation)
    column_stats = [
        struct(
            lit(split_name(relation)[1]).alias("name"),
            lit(definition.kind).alias("table_type"),
            lit(col_def.name.lower()).alias("column_name"),
            lit(index).alias("column_index"),
            lit(col_def.comment).cast("string").alias("column_comment"),
            count(column(col_def.name)).alias("n_values"),
            F.sum(column(col_def.name).cast("decimal(38,2)")).alias("total"),
        )
        for index, col_def in enumerate(definition.columns, start=1)
    ]
    return (
        spark.table(relation)
        .agg(array(*column_stats).alias("all"))
        .select(inline("all"))
    )
