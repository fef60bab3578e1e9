"""Capacity of the SQL types declared in a catalog, and the risk of changing between them."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    struct,
    substring_index,
    trim,
    upper,
    when,
    zeroifnull,
)

# Decimal digits that each integer type can store. The extra 0.5 represents an additional digit
# that is only partially covered by the type's range.
_INTEGER_DIGITS = {"SMALLINT": 4.5, "INT": 9.5, "INTEGER": 9.5, "BIGINT": 18.5}
_DECIMAL_TYPES = ["DECIMAL", "NUMERIC"]
_TEXT_TYPES = [
    "CHAR",
    "CHARACTER",
    "CHARACTER VARYING",
    "CHARACTER LARGE OBJECT",
    "VARCHAR",
]
_FIXED_SIZE_TYPES = ["BOOLEAN", "DATE", "DOUBLE", "DOUBLE PRECISION", "REAL"]


def capacity(
    type_name: Column, length: Column, precision: Column, scale: Column
) -> Column:
    """Return the family, size (null if unspecified) and scale of an uppercase type name."""

    def to_struct(family: Column, size: Column, type_scale: Column) -> Column:
        return struct(
            family.alias("family"), size.alias("size"), type_scale.alias("scale")
        )

    numeric = lit("number")
    type_scale = zeroifnull(scale)
    zero = lit(0)
    expr = when(type_name.isin(_TEXT_TYPES), to_struct(lit("text"), length, zero))
    expr = expr.when(
        type_name.isin(_DECIMAL_TYPES),
        to_struct(numeric, precision - type_scale, type_scale),
    )
    for integer_type, digits in _INTEGER_DIGITS.items():
        expr = expr.when(
            type_name == integer_type, to_struct(numeric, lit(digits), zero)
        )
    expr = expr.when(
        type_name.isin(_FIXED_SIZE_TYPES), to_struct(type_name, zero, zero)
    )
    return expr.otherwise(to_struct(type_name, coalesce(length, precision), type_scale))


def parse_capacity(type_string: Column | str) -> Column:
    """Parse a type string such as `decimal(20, 4)` into a `capacity` struct."""
    first_arg, second_arg = (
        regexp_extract(type_string, rf"[{delimiter}] *([0-9]+)", 1).try_cast("int")
        for delimiter in "(,"
    )
    return capacity(
        upper(trim(substring_index(type_string, "(", 1))),
        first_arg,
        first_arg,
        second_arg,
    )


def type_change_risk(old_col: str, new_col: str) -> Column:
    """Classify the change between two capacity columns as 'none', 'narrows' or 'converts'.

    Within a type family, an unknown size is treated as narrowing.
    """
    old, new = col(old_col), col(new_col)
    is_lossless = (new["size"] >= old["size"]) & (new["scale"] >= old["scale"])
    risk = when(old["family"] != new["family"], "converts")
    return risk.when(is_lossless, "none").otherwise("narrows")
