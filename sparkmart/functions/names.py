"""Column expressions for comparing catalog names and relation kinds."""

from pyspark.sql import Column
from pyspark.sql.functions import bool_or, col, concat, lit, replace, trim, upper, when

TABLE = "table"
VIEW = "view"
NONE = "none"


def normalize_name(name: Column | str) -> Column:
    """Trim and uppercase a name for lookups."""
    return upper(trim(name))


def double_quote(name: Column | str) -> Column:
    """Wrap an identifier in double quotes, escaping any embedded double quotes."""
    quote = lit('"')
    return concat(quote, replace(name, quote, lit('""')), quote)


def relation_kind(type_col: str = "table_type") -> Column:
    """Return 'table' for a catalog type containing TABLE, 'view' for VIEW, and null otherwise."""
    table_type = col(type_col)
    return when(table_type.contains("TABLE"), TABLE).when(table_type == "VIEW", VIEW)


def preferred_kind(kind: Column) -> Column:
    """Aggregate the kinds of relations with the same normalized name, preferring table to view."""
    return when(bool_or(kind == TABLE), TABLE).when(bool_or(kind == VIEW), VIEW)
