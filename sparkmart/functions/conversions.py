"""Checks for whether a value can be cast to a type losslessly.

Spark's casts are lenient: they trim text, accept `2024-1` as a date, drop decimal places and
ignore `varchar` lengths. Loads and type changes apply these stricter checks first.
"""

import re
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from sparkmart.functions.text import is_full_match

_TEXT_TYPES = ("string", "varchar", "char")
_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_SIZED_TYPE = re.compile(r"\w+\((\d+)(?:,(\d+))?\)")


class TypeParts(NamedTuple):
    """A parsed type: `varchar(8)` has a length, `decimal(15,2)` a precision and scale."""

    family: str
    length: int | None = None
    precision: int | None = None
    scale: int | None = None


def parse_type(type_name: str) -> TypeParts:
    """Parse a type string in the format that Spark prints."""
    family = re.split(r"[(<]", type_name)[0]
    size_match = _SIZED_TYPE.fullmatch(type_name)
    if size_match and family == "decimal":
        return TypeParts(
            family, precision=int(size_match[1]), scale=int(size_match[2] or 0)
        )
    if size_match and family in _TEXT_TYPES:
        return TypeParts(family, length=int(size_match[1]))
    return TypeParts(family)


def is_date(text: Column) -> Column:
    """Check whether text is exactly yyyy-MM-dd and a valid date in the years 0001 to 9999."""
    matches_format = is_full_match(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}")
    return matches_format & text.try_cast("date").isNotNull()


def is_boolean(text: Column) -> Column:
    """Check whether text is `true` or `false`, ignoring case."""
    return is_full_match(text, "(?i)true|false")


def is_valid_literal(text: Column, type_name: str) -> Column:
    """Check whether non-null text is a plain literal of the given type, without trimming it."""
    target_type = parse_type(type_name)
    if target_type.family in _TEXT_TYPES:
        return (
            lit(True)
            if target_type.length is None
            else F.length(text) <= target_type.length
        )
    if target_type.family == "date":
        return is_date(text)
    if target_type.family == "boolean":
        return is_boolean(text)
    is_castable = text.try_cast(type_name).isNotNull()
    if target_type.family in _INTEGER_TYPES:
        return is_full_match(text, "-?[0-9]+") & is_castable
    if target_type.family == "decimal":
        integer_pattern = (
            f"-?[0-9]{{1,{max(target_type.precision - target_type.scale, 1)}}}"
        )
        fraction_pattern = (
            rf"(?:\.[0-9]{{1,{target_type.scale}}})?" if target_type.scale else ""
        )
        return is_full_match(text, integer_pattern + fraction_pattern) & is_castable
    return is_castable


def is_safe_cast(old_type: str, new_type: str) -> bool:
    """Check whether the types alone guarantee that every value passes `can_cast_losslessly`."""
    old = parse_type(old_type)
    new = parse_type(new_type)
    if old.family in _INTEGER_TYPES and new.family in _INTEGER_TYPES:
        return _INTEGER_TYPES.index(old.family) <= _INTEGER_TYPES.index(new.family)
    if old.family == new.family == "decimal":
        return (
            old.scale <= new.scale
            and old.precision - old.scale <= new.precision - new.scale
        )
    if old.family == new.family == "varchar":
        return old.length <= new.length
    return new_type in (old_type, "string")


def can_cast_losslessly(value: Column, old_type: str, new_type: str) -> Column:
    """Check whether a value can be cast without becoming null, overflowing or being truncated."""
    if {parse_type(old_type).family, parse_type(new_type).family} & set(_TEXT_TYPES):
        is_lossless = is_valid_literal(value.cast("string"), new_type)
    else:
        is_lossless = value.try_cast(new_type).try_cast(old_type).eqNullSafe(value)
    return value.isNull() | is_lossless
