"""Small end-to-end pipelines from sources to published models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, year, zeroifnull

from sparkmart.operators.comparisons import require_same_rows
from sparkmart.operators.definitions import describe
from sparkmart.operators.frames import union_all
from sparkmart.operators.relations import new_schema
from sparkmart.operators.tables import build_table, insert_into_from
from sparkmart.operators.views import build_view
from sparkmart.plans.inputs import SCHEMAS, read_input
from sparkmart.plans.targets import resolve_target_table
from sparkmart.sources.csv_files import read_csv, write_csv
from sparkmart.sources.registry import Source, SourceRegistry
from sparkmart.workspace import make_unique_path

__all__ = ["revenue_by_nation_year", "two_model_run"]


def revenue_by_nation_year(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish order count and revenue by customer nation and order year.

    Orders are pre-aggregated before each join to avoid skew from large customers or nations.
    """

    def aggregate_orders(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key, "order_year").agg(
            F.sum("n_orders").alias("n_orders"), F.sum("revenue").alias("revenue")
        )

    orders = read_input(spark, folder, "orders").select(
        col("o_custkey").alias("c_custkey"),
        year("o_orderdate").alias("order_year"),
        lit(1).alias("n_orders"),
        col("o_totalprice").alias("revenue"),
    )
    customers = read_input(spark, folder, "customer").select(
        "c_custkey", col("c_nationkey").alias("n_nationkey")
    )
    nations = read_input(spark, folder, "nation")
    by_customer = aggregate_orders(orders, "c_custkey").join(customers, "c_custkey")
    by_nation = aggregate_orders(by_customer, "n_nationkey").join(
        nations, "n_nationkey"
    )
    target = resolve_target_table(spark, target, "sales.revenue_by_nation_year")
    return build_table(aggregate_orders(by_nation, "n_name"), target)


def two_model_run(spark: SparkSession, folder: str) -> DataFrame:
    """Load a CSV export as a source, build a table and a view on it, then append to the source.

    Returns metrics per relation and batch, which show that the view reflects the appended rows,
    the table is unchanged, and the memos survive the CSV round trip.
    """
    schema = new_schema(spark, "two_models")
    csv_path = make_unique_path(spark, "postings_csv")
    base, table_model, view_model = (
        f"{schema}.{n}" for n in ("base", "table_model", "view_model")
    )
    write_csv(read_input(spark, folder, "postings"), csv_path)
    build_table(read_csv(spark, csv_path, SCHEMAS["postings"]), base)

    sources = SourceRegistry(spark, {"raw.seed": Source(schema=schema, name="base")})
    require_same_rows(
        spark.table(base),
        build_table(sources.read("raw.seed"), table_model),
        build_view(spark, view_model, f"SELECT * FROM {sources.in_sql('raw.seed')}"),
    )
    insert_into_from(spark, base, table_model)

    def summarize_relation(relation: str) -> DataFrame:
        name = lit(relation.partition(".")[2]).alias("name")
        table_type = lit(describe(spark, relation).kind).alias("table_type")
        by_batch = spark.table(relation).groupBy(name, table_type, "batch_no")
        return by_batch.agg(
            count("*").alias("n_rows"),
            F.sum("amount").alias("total_amount"),
            count("memo").alias("n_memos"),
            zeroifnull(F.sum(length("memo"))).alias("memo_chars"),
        )

    return union_all(map(summarize_relation, [base, table_model, view_model]))
