"""Quoting and escaping of identifiers, literals and types in SQL statements."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from sparkmart.errors import ConfigurationError

_RELATION_NAME = re.compile(r"((?:\w+\.)?\w+)\.(\w+)", re.ASCII)


def split_name(relation: str) -> tuple[str, str]:
    """Split a relation into `[database.]schema` and name, lowercased to match the catalog."""
    match = _RELATION_NAME.fullmatch(relation.strip().lower())
    if match is None:
        raise ConfigurationError(
            f"{relation!r} is not of the form [database.]schema.name"
        )
    return match[1], match[2]


def split_schema_and_name(relation: str) -> tuple[str, str]:
    """Return a relation's schema and name, dropping any database qualifier."""
    schema, name = split_name(relation)
    return schema.rpartition(".")[2], name


def identifier(name: str) -> str:
    """Quote a single identifier with backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> str:
    """Return a comma-separated list of backtick-quoted identifiers."""
    return ", ".join(map(identifier, names))


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or spaces."""
    return col(identifier(name))


def quote_relation(relation: str) -> str:
    """Quote each part of `[database.]schema.name` with backticks."""
    schema, name = split_name(relation)
    return f"{quote_schema(schema)}.{identifier(name)}"


def quote_schema(schema: str) -> str:
    """Quote each part of `[database.]schema` with backticks."""
    return ".".join(map(identifier, schema.split(".")))


def quote_literal(text: str | None) -> str:
    """Return a SQL string literal or NULL. `$` is escaped because Spark expands `${...}`."""
    if text is None:
        return "NULL"
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def format_properties(properties: Mapping[str, str]) -> str:
    """Format the `'key' = 'value'` list of an OPTIONS or TBLPROPERTIES clause."""
    return ", ".join(
        f"{quote_literal(key)} = {quote_literal(value)}"
        for key, value in properties.items()
    )


def type_to_ddl(data_type: DataType) -> str:
    """Render a type as DDL. Unlike `simpleString`, this quotes nested field names."""
    if isinstance(data_type, StructType):
        fields = (
            f"{identifier(field.name)}:{type_to_ddl(field.dataType)}"
            for field in data_type
        )
        return f"struct<{','.join(fields)}>"
    if isinstance(data_type, ArrayType):
        return f"array<{type_to_ddl(data_type.elementType)}>"
    if isinstance(data_type, MapType):
        return (
            f"map<{type_to_ddl(data_type.keyType)},{type_to_ddl(data_type.valueType)}>"
        )
    return data_type.simpleString()


def canonical_type(spelling: str) -> str:
    """A type as Spark prints it, such as `decimal(9,2)` for `NUMERIC(9, 2)`."""
    return type_to_ddl(DataType.fromDDL(spelling))
