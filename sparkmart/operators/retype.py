"""Change a table's column types without data loss."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from sparkmart.errors import IncompatibleTypeError
from sparkmart.functions.conversions import (
    is_safe_cast,
    can_cast_losslessly,
    parse_type,
)
from sparkmart.functions.quoting import canonical_type, column, quote_relation
from sparkmart.operators.definitions import Definition, require_table
from sparkmart.operators.frames import union_all
from sparkmart.operators.publishing import recover, replace_table_definition
from sparkmart.operators.tables import append, replace_table
from sparkmart.workspace import checkpoint

# Parquet stores these types identically; length limits exist only in the catalog.
_STRING_TYPES = {"string", "varchar"}


def alter_column_types(
    spark: SparkSession,
    table: str,
    new_types: Mapping[str, str],
    *,
    keep_position: bool = False,
    identify_by: Sequence[str] = (),
) -> DataFrame:
    """Cast columns to new types in a single table rewrite, and return the updated table.

    Changing only the length limit of string columns doesn't rewrite the data files.

    Altered columns move to the end, in the order given, unless `keep_position` is set; partition
    columns always stay last. Documentation and layout are preserved, and views pick up the new
    types.

    If any value can't be cast losslessly, the table is left unchanged and `IncompatibleTypeError`
    lists each failure as `column_name`, the row's `identify_by` columns, and `bad_value`.
    """
    old_definition = require_table(table, recover(spark, table))
    target_types = {
        old_definition.column(n).name: canonical_type(t) for n, t in new_types.items()
    }
    df = spark.table(quote_relation(table))

    if unsafe_casts := {
        n: t
        for n, t in target_types.items()
        if not is_safe_cast(old_definition.column(n).type, t)
    }:
        # Checkpoint so the failures remain readable after later rewrites of the table.
        failures_df = checkpoint(
            _find_cast_failures(df, old_definition, unsafe_casts, identify_by)
        )
        if num_failures := failures_df.count():
            raise IncompatibleTypeError(
                f"{num_failures} values of {table} don't fit {unsafe_casts}",
                failures_df,
            )

    column_order = old_definition.column_names
    if not keep_position:
        column_order = [
            name for name in column_order if name not in target_types
        ] + list(target_types)
    columns = [
        replace(c, type=target_types.get(c.name, c.type))
        for c in map(old_definition.column, column_order)
    ]
    new_definition = replace(old_definition, columns=columns)
    if _can_skip_rewrite(old_definition, target_types):
        replace_table_definition(spark, table, old_definition, new_definition)
        return spark.table(quote_relation(table))
    converted_df = df.withColumns(
        {name: column(name).cast(t) for name, t in target_types.items()}
    )
    return replace_table(converted_df, table, old_definition, new_definition)


def append_with_widening(df: DataFrame, table: str) -> dict[str, int]:
    """Append rows by column name, first widening any `varchar` column that is too short.

    Columns are widened to exactly fit the longest incoming value and are never narrowed. Returns
    the new length of each widened column.
    """
    spark = df.sparkSession
    definition = require_table(table, recover(spark, table))
    column_types = {c.name: parse_type(c.type) for c in definition.columns}
    length_limits = {
        name: dtype.length
        for name, dtype in column_types.items()
        if dtype.family == "varchar"
    }
    new_lengths = {}
    if length_limits:
        max_lengths = df.agg(
            *[F.max(F.length(column(n))).alias(n) for n in length_limits]
        ).first()
        new_lengths = {
            n: max_lengths[n]
            for n, limit in length_limits.items()
            if (max_lengths[n] or 0) > limit
        }
    if new_lengths:
        alter_column_types(
            spark, table, {n: f"varchar({length})" for n, length in new_lengths.items()}
        )
    append(df, table)
    return new_lengths


def _can_skip_rewrite(definition: Definition, target_types: Mapping[str, str]) -> bool:
    """Return whether the type change is metadata-only.

    Parquet columns are resolved by name, so their order in the files doesn't matter.
    """
    all_types = [
        *target_types.values(),
        *(definition.column(name).type for name in target_types),
    ]
    only_strings = {parse_type(dtype).family for dtype in all_types} <= _STRING_TYPES
    return (
        only_strings
        and definition.is_managed
        and definition.layout.file_format == "parquet"
    )


def _find_cast_failures(
    df: DataFrame,
    definition: Definition,
    target_types: Mapping[str, str],
    identify_by: Sequence[str],
) -> DataFrame:
    """Find values that can't be cast losslessly, reading only altered and `identify_by` columns."""
    return union_all(
        df.where(
            ~can_cast_losslessly(column(name), definition.column(name).type, new_type)
        ).select(
            lit(name).alias("column_name"),
            *identify_by,
            column(name).cast("string").alias("bad_value"),
        )
        for name, new_type in target_types.items()
    )
