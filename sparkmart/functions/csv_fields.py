"""Strict splitting of one CSV line into fields.

Spark's CSV reader silently repairs malformed quoting. Errors in manually maintained files need to
be reported, so these expressions accept only fields that contain no double quotes, or are fully
quoted with inner quotes doubled.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from sparkmart.functions.text import is_full_match

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def split_fields(line: Column) -> Column:
    """Split a line into an array of unquoted values, or return null if its quoting is malformed."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    has_valid_quoting = is_full_match(line, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+")
    return when(~line.contains('"'), split(line, ",")).when(
        has_valid_quoting, transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    content = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )
