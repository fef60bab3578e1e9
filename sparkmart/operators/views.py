"""Create views from SQL queries and inspect a query's output schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sparkmart.functions.names import VIEW
from sparkmart.functions.quoting import quote_relation
from sparkmart.operators.definitions import (
    ColumnDefinition,
    Definition,
    create_relation,
)
from sparkmart.operators.publishing import Swap, recover
from sparkmart.operators.relations import require_unused_name


def query_columns(spark: SparkSession, query: str) -> list[ColumnDefinition]:
    """Return a query's output columns in order.

    The query is only analysed, so no data is read. Statements other than queries are rejected.
    """
    schema_rows = spark.sql(f"DESCRIBE QUERY {query}").collect()
    return [ColumnDefinition(row.col_name, row.data_type) for row in schema_rows]


def create_view_as(
    spark: SparkSession, target: str, query: str, *, header: Sequence[str] = ()
) -> DataFrame:
    """Run the `header` statements, then create a new view from a query and return it.

    Fails before running any of them if `target` already exists.
    """
    recover(spark, target)
    require_unused_name(spark, target)
    return build_view(spark, target, query, header=header)


def build_view(
    spark: SparkSession, target: str, query: str, *, header: Sequence[str] = ()
) -> DataFrame:
    """Create a view, replacing any view or table with the same name, and return it.

    The `header` statements run first, in order. Documentation is preserved. If the header fails or
    the query is invalid, the existing relation is left unchanged.
    """
    old_def = recover(spark, target)
    for statement in header:
        spark.sql(statement)
    new_def = Definition(
        VIEW, query_columns(spark, query), query=query
    ).documented_like(old_def)
    if old_def is None or old_def.kind == VIEW:
        create_relation(spark, target, new_def)
    else:
        with Swap(spark, target).around(old_def, new_def) as new_view:
            create_relation(spark, new_view, new_def)
    return spark.table(quote_relation(target))
