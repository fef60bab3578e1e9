"""String helpers that Spark doesn't provide as built-in functions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat_ws,
    explode,
    lit,
    nullif,
    regexp_replace,
    trim,
    when,
)


def trim_to_null(text: Column | str) -> Column:
    """Trim surrounding spaces, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def remove_first(text: Column | str, pattern: str) -> Column:
    """Remove only the first match of `pattern`; `regexp_replace` alone would remove all."""
    return regexp_replace(text, rf"\A((?s:.*?))(?:{pattern})", "$1")


def is_full_match(text: Column, pattern: str) -> Column:
    """Check if `pattern` matches the entire text. Unlike `$`, a trailing newline isn't ignored."""
    return text.rlike(rf"\A(?:{pattern})\z")


def concat_matching_names(conditions: Iterable[tuple[str, Column]]) -> Column:
    """Return the comma-separated names whose condition is true, or null if there are none."""
    names = [when(condition, name) for name, condition in conditions]
    return nullif(concat_ws(",", *names), lit(""))


def prevent_inlining(expr: Column) -> Column:
    """Wrap a `select` expression so that it isn't inlined into downstream filters.

    Predicate pushdown copies an expression into every reference in a filter, which multiplies the
    cost of an expensive one. Spark doesn't push these filters below a generator.
    """
    return explode(array(expr))
