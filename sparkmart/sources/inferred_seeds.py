"""Load CSV files with differing schemas, inferring any column types that aren't declared."""

import logging
import re
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_and,
    bool_and,
    bool_or,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    expr,
    format_string,
    length,
    lit,
    lower,
    nullif,
    posexplode,
    sha2,
    size,
    sort_array,
    split_part,
    struct,
    substring,
    to_json,
    when,
)

from sparkmart.functions.conversions import is_valid_literal
from sparkmart.functions.quoting import canonical_type, quote_relation, split_name
from sparkmart.operators.joins import join_dimension
from sparkmart.operators.relations import drop_relation, list_relations
from sparkmart.operators.tables import build_table, staged
from sparkmart.sources.seeds import compatible_type_mask, narrowest_type, split_lines
from sparkmart.workspace import checkpoint, run_concurrently

log = logging.getLogger(__name__)

_MAX_PRECISION = 38
# Use this decimal scale whenever the values fit, so that more files share a table.
_DEFAULT_SCALE = 18
_LAYOUT_HASH_LENGTH = 16


def load_inferred_seeds(
    lines: DataFrame, declared_types: Mapping[str, str], target: str
) -> DataFrame:
    """Load each valid file with its own schema, and return a manifest of all files.

    A column uses its declared type, or else the narrowest that fits all its values in that file.
    Files with the same layout share a table `<target>__<layout>`, whose last column is the source
    file name. The manifest, `target`, lists every file_name with its table_name, or with the
    `problem` that caused the whole file to be rejected: 'header', 'quoting', 'field_count' or a
    declared column's name. Each load replaces the previous load's tables.
    """
    spark = lines.sparkSession
    parsed_lines = checkpoint(split_lines(lines).drop("line_text"))
    files = _infer_file_schemas(
        lines, parsed_lines, {n.lower(): t for n, t in declared_types.items()}
    )
    layout_hash = substring(sha2(to_json("columns"), 256), 1, _LAYOUT_HASH_LENGTH)
    table_name = when(
        col("problem").isNull(), concat(lit(f"{target}__".lower()), layout_hash)
    )
    files = checkpoint(files.withColumn("table_name", table_name))
    valid_files = files.where(col("problem").isNull())
    layouts = dict(valid_files.select("table_name", "columns").distinct().collect())

    records = parsed_lines.where(col("line_no") > 1)
    routed_records = join_dimension(
        records, valid_files.select("file_name", "table_name"), ["file_name"]
    )
    with staged(routed_records, target, ["table_name"]) as stage:
        run_concurrently(
            spark,
            *[partial(_write_layout_table, stage, *item) for item in layouts.items()],
        )
    manifest = build_table(files.select("file_name", "table_name", "problem"), target)
    for stale_table in set(_list_layout_tables(spark, target)) - set(layouts):
        drop_relation(spark, stale_table)
    if n_failed := manifest.where(col("problem").isNotNull()).count():
        log.warning("%d files were not loaded; %s names them", n_failed, target)
    return manifest


def read_loaded_tables(spark: SparkSession, target: str) -> list[DataFrame]:
    """Read the tables listed in the `target` manifest, one per layout."""
    names = spark.table(quote_relation(target)).select("table_name").dropna().distinct()
    return [spark.table(quote_relation(name)) for (name,) in sorted(names.collect())]


def _infer_file_schemas(
    lines: DataFrame, parsed_lines: DataFrame, declared_types: Mapping[str, str]
) -> DataFrame:
    """Return each file_name with its `columns` (position, name and type) and its `problem`, if any.

    Values are aggregated before the join with the headers, so large files don't cause join skew.
    """
    records = parsed_lines.where(col("line_no") > 1)
    text = col("text")
    types = sorted(set(map(canonical_type, declared_types.values())))
    int_length, frac_length = (
        length(split_part(text, lit("."), lit(part))) for part in (1, 2)
    )
    values = records.select("file_name", posexplode("fields").alias("position", "text"))
    column_stats = (
        values.where(text != "")
        .groupBy("file_name", "position")
        .agg(
            bit_and(compatible_type_mask(text)).alias("fitting"),
            F.max(int_length - text.startswith("-").cast("int")).alias("whole"),
            F.max(frac_length).alias("places"),
            *[
                bool_and(is_valid_literal(text, dtype)).alias(f"fits_{i}")
                for i, dtype in enumerate(types)
            ],
        )
    )

    headers = parsed_lines.where(col("line_no") == 1)
    header_columns = headers.select(
        "file_name", posexplode("fields").alias("position", "name")
    )
    column_type = _inferred_type()
    invalid_column = lit(None).cast("string")
    for name, dtype in zip(
        declared_types, map(canonical_type, declared_types.values())
    ):
        is_declared = lower("name") == name
        is_valid = col(f"fits_{types.index(dtype)}")
        column_type = when(is_declared, dtype).otherwise(column_type)
        invalid_column = when(is_declared & ~is_valid, col("name")).otherwise(
            invalid_column
        )
    column = struct("position", "name", column_type.alias("type"))
    n_distinct_names = size(collect_set(nullif(lower("name"), lit(""))))
    layouts = (
        header_columns.join(column_stats, ["file_name", "position"], "left")
        .groupBy("file_name")
        .agg(
            sort_array(collect_list(column)).alias("columns"),
            (n_distinct_names == count("*")).alias("is_named"),
            F.min(invalid_column).alias("misfit"),
        )
    )
    file_stats = records.groupBy("file_name").agg(
        bool_or(col("fields").isNull()).alias("is_misquoted"),
        F.min(array_size("fields")).alias("fewest"),
        F.max(array_size("fields")).alias("most"),
    )
    rejection_reason = (
        when(~col("is_named").eqNullSafe(True), "header")
        .when(col("is_misquoted"), "quoting")
        .when(expr("fewest != size(columns) OR most != size(columns)"), "field_count")
        .otherwise(col("misfit"))
    )
    files = lines.select("file_name").distinct()
    files = files.join(layouts, "file_name", "left").join(
        file_stats, "file_name", "left"
    )
    return files.select("file_name", "columns", rejection_reason.alias("problem"))


def _inferred_type() -> Column:
    int_digits = col("whole")
    frac_digits = col("places")
    base_type = narrowest_type(col("fitting"))
    fits_default_scale = (frac_digits <= _DEFAULT_SCALE) & (
        int_digits <= _MAX_PRECISION - _DEFAULT_SCALE
    )
    scale = when(fits_default_scale, _DEFAULT_SCALE).otherwise(frac_digits)
    return (
        when(base_type != "decimal", base_type)
        .when(
            int_digits + frac_digits <= _MAX_PRECISION,
            format_string(f"decimal({_MAX_PRECISION},%d)", scale),
        )
        .otherwise("string")
    )


def _write_layout_table(stage: DataFrame, table: str, columns: list) -> None:
    typed_columns = [
        nullif(col("fields")[position], lit("")).cast(dtype).alias(name)
        for position, name, dtype in columns
    ]
    file_column = "file_name"
    while file_column in {column.name.lower() for column in columns}:
        file_column = f"_{file_column}"
    records = stage.where(col("table_name") == table)
    build_table(
        records.select(*typed_columns, col("file_name").alias(file_column)), table
    )


def _list_layout_tables(spark: SparkSession, target: str) -> list[str]:
    schema, name = split_name(target)
    pattern = re.compile(
        rf"{re.escape(schema)}\.{name}__[0-9a-f]{{{_LAYOUT_HASH_LENGTH}}}"
    )
    return list(filter(pattern.fullmatch, list_relations(spark, schema, f"{name}__*")))
