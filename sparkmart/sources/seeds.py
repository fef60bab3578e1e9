"""Validate, cast and load seeds: hand-maintained CSV files with a header and one record per line.

The input is a DataFrame of lines, as returned by `sparkmart.sources.lines.read_lines`.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    coalesce,
    col,
    collect_set,
    count,
    get,
    length,
    lit,
    min_by,
    nullif,
    posexplode,
    size,
    when,
    zeroifnull,
)

from sparkmart.errors import ColumnMismatchError
from sparkmart.functions.conversions import is_boolean, is_date, is_valid_literal
from sparkmart.functions.csv_fields import split_fields
from sparkmart.functions.quoting import canonical_type
from sparkmart.functions.text import prevent_inlining, is_full_match
from sparkmart.operators.joins import join_dimension
from sparkmart.operators.tables import build_table
from sparkmart.workspace import cached

log = logging.getLogger(__name__)

# Bit flags for the types that can be inferred, from most to least specific.
_TYPE_BITS = {"bigint": 1, "decimal": 2, "date": 4, "boolean": 8}
# Maps the types inferred for a column across all files to the type it is loaded as.
_LOAD_TYPE_MAPPING = {
    ("bigint",): "bigint",
    ("decimal",): "decimal(38,18)",
    ("bigint", "decimal"): "decimal(38,18)",
    ("date",): "date",
    ("boolean",): "boolean",
}


@dataclass(frozen=True)
class SeedColumn:
    """A seed column definition. The `pattern` regex further restricts what its type accepts."""

    name: str
    type: str = "string"
    pattern: str | None = None

    def accepts(self, text: Column) -> Column:
        """Check whether a raw value is valid. An empty string is valid and represents null."""
        is_valid = is_valid_literal(text, canonical_type(self.type))
        if self.pattern:
            is_valid = is_full_match(text, self.pattern) & is_valid
        return (text == "") | is_valid


def find_rejected_records(lines: DataFrame, columns: Sequence[SeedColumn]) -> DataFrame:
    """Return the lines that fail validation, with the rejection reason.

    The reason is 'quoting', 'field_count', or the name of the first invalid field.
    """
    records = _parse_records(lines, columns)
    return records.where(col("reason").isNotNull()).select(*lines.columns, "reason")


def load_seed(
    lines: DataFrame, columns: Sequence[SeedColumn], target: str
) -> DataFrame:
    """Overwrite the target table with the typed records of all valid files, and return it.

    A file with any invalid record is skipped entirely. Each skipped file is listed by name, with
    its first invalid line, in the table `<target>__failed_files`.
    """
    with cached(_parse_records(lines, columns).drop("line_text")) as records:
        failures = records.where(col("reason").isNotNull()).groupBy("file_name")
        failed_files = build_table(
            failures.agg(
                count("*").alias("n_rejected"),
                F.min("line_no").alias("line_no"),
                min_by("reason", "line_no").alias("reason"),
            ),
            f"{target}__failed_files",
        )
        failed_names = failed_files.select("file_name")
        n_failed, example = failed_names.agg(count("*"), F.min("file_name")).first()
        if n_failed:
            log.warning(
                "%d files, such as %s, were not loaded into %s",
                n_failed,
                example,
                target,
            )

        valid_records = join_dimension(
            records, failed_names, ["file_name"], "left_anti"
        )
        typed_columns = [
            nullif(col("fields")[i], lit("")).cast(column.type).alias(column.name)
            for i, column in enumerate(columns)
        ]
        return build_table(valid_records.select("file_name", *typed_columns), target)


def resolve_seed_columns(
    lines: DataFrame, declared: Sequence[SeedColumn] = ()
) -> list[SeedColumn]:
    """Resolve the columns of files that share a header, inferring any types not declared."""
    inferred_type = when(col("n_values") > 0, col("inferred_type"))
    by_position = infer_column_types(lines).groupBy("position")
    column_stats = by_position.agg(
        F.min("column_name"), F.max("column_name"), collect_set(inferred_type)
    )
    overrides = {column.name: column for column in declared}
    columns = []
    for position, name, other_name, types in sorted(column_stats.collect()):
        if name != other_name:
            raise ColumnMismatchError(
                f"field {position} is both {name!r} and {other_name!r}"
            )
        common_type = _LOAD_TYPE_MAPPING.get(tuple(sorted(types)), "string")
        columns.append(overrides.pop(name, SeedColumn(name, common_type)))
    if overrides:
        raise ColumnMismatchError(f"the files have no columns {list(overrides)}")
    return columns


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each file.

    Returns a row per file_name and position, with column_name, n_values, max_length and
    inferred_type. Lines with malformed quoting or a field count unlike the header's are skipped.
    Values are aggregated before the join with the headers, so large files don't cause join skew.
    """
    join_keys = ["file_name", "n_fields", "position"]
    is_header = col("line_no") == 1
    text = col("text")
    column_stats = (
        _explode_fields(lines.where(~is_header))
        .where(text != "")
        .groupBy(*join_keys)
        .agg(
            count("*").alias("n_values"),
            F.max(length(text)).alias("max_length"),
            bit_and(compatible_type_mask(text)).alias("fitting"),
        )
    )
    headers = _explode_fields(lines.where(is_header))
    return headers.join(column_stats, join_keys, "left").select(
        "file_name",
        "position",
        text.alias("column_name"),
        zeroifnull("n_values").alias("n_values"),
        zeroifnull("max_length").alias("max_length"),
        narrowest_type(col("fitting")).alias("inferred_type"),
    )


def compatible_type_mask(text: Column) -> Column:
    """Return a bitmask of the types that a value is compatible with."""
    bigint_bit, decimal_bit, date_bit, boolean_bit = _TYPE_BITS.values()
    return (
        when(is_full_match(text, "-?[0-9]{1,18}"), bigint_bit | decimal_bit)
        .when(is_full_match(text, r"-?[0-9]++(?:\.[0-9]++)?"), decimal_bit)
        .when(is_date(text), date_bit)
        .when(is_boolean(text), boolean_bit)
        .otherwise(0)
    )


def narrowest_type(type_mask: Column) -> Column:
    """Return the most specific type in a `compatible_type_mask`, or 'string' if there is none."""
    names = [
        when(type_mask.bitwiseAND(bit) != 0, name) for name, bit in _TYPE_BITS.items()
    ]
    return coalesce(*names, lit("string"))


def _explode_fields(lines: DataFrame) -> DataFrame:
    """Explode parseable lines into one row per field: file_name, n_fields, position and text."""
    fields = posexplode("fields").alias("position", "text")
    exploded = split_lines(lines).select(
        "file_name", size("fields").alias("n_fields"), fields
    )
    return exploded.withColumn("position", col("position") + 1)


def split_lines(lines: DataFrame) -> DataFrame:
    """Return the non-empty lines with a `fields` array, which is null if quoting is malformed."""
    text = col("line_text")
    return lines.where(text != "").withColumn(
        "fields", prevent_inlining(split_fields(text))
    )


def _parse_records(lines: DataFrame, columns: Sequence[SeedColumn]) -> DataFrame:
    """Parse the non-empty lines after the header, adding a rejection reason to invalid ones."""
    fields = col("fields")
    reason = when(fields.isNull(), "quoting").when(
        size(fields) != len(columns), "field_count"
    )
    for i, column in enumerate(columns):
        reason = reason.when(~column.accepts(get(fields, i)), column.name)
    return split_lines(lines.where(col("line_no") != 1)).withColumn("reason", reason)
