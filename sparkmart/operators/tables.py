"""Materialize queries as tables, replace them safely, and append to them."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from sparkmart.errors import ColumnMismatchError
from sparkmart.functions.names import TABLE
from sparkmart.functions.quoting import identifier, quote_relation
from sparkmart.operators.definitions import (
    Definition,
    Layout,
    get_column_definitions,
    create_relation,
    require_table,
)
from sparkmart.operators.partitions import Partition, clear_partition, partition_clause
from sparkmart.operators.publishing import (
    Swap,
    make_temp_relation_name,
    patching,
    recover,
)
from sparkmart.operators.relations import drop_relation, require_unused_name
from sparkmart.workspace import unique_suffix


def create_table_as(
    spark: SparkSession,
    target: str,
    query: DataFrame | str,
    *,
    header: Sequence[str] = (),
    layout: Layout | None = None,
) -> DataFrame:
    """Create a new table from a query (CTAS) and return it.

    The `header` statements run first, so a SQL query can use anything they set or declare. Fails
    before running any of them if `target` already exists.
    """
    recover(spark, target)
    require_unused_name(spark, target)
    return build_table_as(spark, target, query, header=header, layout=layout)


def build_table_as(
    spark: SparkSession,
    target: str,
    query: DataFrame | str,
    *,
    header: Sequence[str] = (),
    layout: Layout | None = None,
) -> DataFrame:
    """Run the `header` statements in order, then call `build_table` on the query.

    SQL text is analysed only after the header runs. If the header fails, the existing relation is
    left unchanged.
    """
    for statement in header:
        spark.sql(statement)
    return build_table(
        spark.sql(query) if isinstance(query, str) else query, target, layout
    )


def build_table(
    rows: DataFrame,
    target: str,
    layout: Layout | None = None,
    *,
    types: Mapping[str, str] | None = None,
    properties: Mapping[str, str] | None = None,
    arranged: bool = False,
) -> DataFrame:
    """Create or fully replace a table and return it. `rows` may read from the table itself.

    The existing relation stays in place until the write completes. The new table inherits its
    documentation and, unless `layout` is given, its layout. The load history is not inherited, so
    later loads reprocess previously ingested batches.

    `types` declares column types that a query can't express, such as `varchar(8)`. `properties`
    are committed together with the data, so they can record what it covers. Set `arranged` to skip
    a shuffle when the rows are already distributed as the layout requires.
    """
    old_def = recover(rows.sparkSession, target)
    inherit_layout = old_def is not None and layout is None
    new_def = Definition(
        TABLE,
        get_column_definitions(rows.schema, types),
        properties=properties or {},
        layout=old_def.layout if inherit_layout else layout or Layout(),
        options=old_def.options if inherit_layout else {},
    )
    return replace_table(
        rows, target, old_def, new_def.documented_like(old_def), arranged=arranged
    )


def replace_table(
    rows: DataFrame,
    target: str,
    old_def: Definition | None,
    new_def: Definition,
    *,
    arranged: bool = False,
) -> DataFrame:
    """Swap in a table defined exactly by `new_def` and return it."""
    spark = rows.sparkSession
    with Swap(spark, target).around(old_def, new_def) as new_table:
        write_new_table(
            rows if arranged else new_def.layout.arrange(rows), new_table, new_def
        )
    return spark.table(quote_relation(target))


def replace_partitions(
    rows: DataFrame, target: str, stored: Definition, partitions: Sequence[Partition]
) -> None:
    """Overwrite partitions with rows that are already distributed for writing.

    Every partition present in `rows` is replaced. Any of `partitions` with no new rows is dropped.
    """
    with patching(rows.sparkSession, target, partitions) as staging_table:
        write_new_table(rows, staging_table, stored)


def write_new_table(rows: DataFrame, table: str, definition: Definition) -> None:
    """Create a table and then insert into it, so that Spark enforces the declared types."""
    create_relation(rows.sparkSession, table, definition)
    insert(rows, table, definition)


def ensure_table(
    df: DataFrame,
    target: str,
    layout: Layout | None = None,
    *,
    types: Mapping[str, str] | None = None,
) -> Definition:
    """Return a table's definition, first creating it empty with the schema of `df` if missing."""
    spark = df.sparkSession
    definition = recover(spark, target)
    if definition is None:
        definition = Definition(
            TABLE, get_column_definitions(df.schema, types), layout=layout or Layout()
        )
        create_relation(spark, target, definition)
    return require_table(target, definition)


@contextmanager
def staged(
    rows: DataFrame, target: str, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Materialize an intermediate result in a staging table alongside `target` and yield it.

    The staging table has a unique name per run and is dropped on exit, even after a failure.
    """
    spark = rows.sparkSession
    staging_table = make_temp_relation_name(target, "stage", unique_suffix())
    definition = Definition(
        TABLE, get_column_definitions(rows.schema), layout=Layout(partition_by)
    )
    try:
        write_new_table(rows, staging_table, definition)
        yield spark.table(quote_relation(staging_table))
    finally:
        drop_relation(spark, staging_table)


def insert_into_from(spark: SparkSession, target: str, source: str) -> None:
    """Append all rows of `source` to `target` by column position, keeping duplicates.

    Positions follow the target's stored schema, in which partition columns come last.
    """
    target_def = require_table(target, recover(spark, target))
    df = spark.table(quote_relation(source))
    if len(df.columns) != len(target_def.columns):
        raise ColumnMismatchError(
            f"{source} has {len(df.columns)} columns, but {target} has {len(target_def.columns)}"
        )
    insert(
        target_def.layout.arrange(df.toDF(*target_def.column_names)), target, target_def
    )


def append(rows: DataFrame, target: str, layout: Layout | None = None) -> None:
    """Append rows by column name, creating the table with `layout` if it doesn't exist."""
    target_def = ensure_table(rows, target, layout)
    insert(target_def.layout.arrange(rows), target, target_def)


def insert(rows: DataFrame, table: str, stored: Definition) -> None:
    """Insert rows into a table with a known definition, without repartitioning them."""
    align_columns(rows, stored).write.insertInto(quote_relation(table))


def overwrite_partition(
    rows: DataFrame, table: str, stored: Definition, partition: Partition
) -> None:
    """Overwrite a single partition. All `rows` must belong to that partition.

    An interrupted write can leave the partition incomplete, so the caller must record completion.
    """
    spark = rows.sparkSession
    clear_partition(spark, table, partition)
    if None in partition.values():
        insert(rows, table, stored)
        return
    # A static partition insert avoids sorting by the partition columns, but doesn't support nulls.
    view = f"rows_{unique_suffix()}"
    align_columns(rows, stored).drop(*partition).createTempView(view)
    try:
        spark.sql(
            f"INSERT INTO {quote_relation(table)} {partition_clause(partition)} TABLE {view}"
        )
    finally:
        spark.catalog.dropTempView(view)


def align_columns(rows: DataFrame, stored: Definition) -> DataFrame:
    """Reorder columns to match the table schema, raising on missing or extra columns."""
    if sorted(map(str.lower, rows.columns)) != sorted(
        map(str.lower, stored.column_names)
    ):
        raise ColumnMismatchError(
            f"got columns {rows.columns}, expected {stored.column_names}"
        )
    partition_cols = [stored.column(name).name for name in stored.layout.partition_by]
    order = [
        name for name in stored.column_names if name not in partition_cols
    ] + partition_cols
    return rows if rows.columns == order else rows.select(*map(identifier, order))
