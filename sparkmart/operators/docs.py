"""Persist table and view documentation in the catalog.

A relation has two doc fields, `comment` and `label`. A column has three: `column_comment`,
`column_heading` and `column_text`. Comment fields hold descriptions and use native Spark comments;
the other fields hold short descriptions and use table properties. Rebuilds preserve all five.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from sparkmart.errors import RelationNotFoundError
from sparkmart.functions.names import VIEW
from sparkmart.functions.quoting import (
    identifier,
    quote_literal,
    quote_relation,
    split_name,
)
from sparkmart.operators.definitions import (
    ColumnDefinition,
    Definition,
    create_relation,
    describe,
)
from sparkmart.operators.properties import (
    escape_property_text,
    set_properties,
    unescaped,
)
from sparkmart.workspace import create_local_dataframe

COMMENT = "comment"
LABEL = "label"
COLUMN_COMMENT = "column_comment"
COLUMN_HEADING = "column_heading"
COLUMN_TEXT = "column_text"

# (field name, column name). The column name is None for relation-level fields.
DocField = tuple[str, str | None]


@dataclass(frozen=True)
class Docs:
    """The documentation of a relation and its columns, or of a single column."""

    description: str | None = None
    short_description: str | None = None
    columns: Mapping[str, "Docs"] = field(default_factory=dict)


def persist_docs(
    spark: SparkSession,
    relation: str,
    docs: Docs,
    *,
    for_relation: bool = True,
    for_columns: bool = True,
) -> None:
    """Attach documentation to a table or view without modifying its data.

    None leaves a field unchanged, and an empty string clears a column-level field. Documentation
    for an unknown column is rejected before anything is written.
    """
    definition = _require_definition(spark, relation)
    requested: dict[DocField, str | None] = {}
    if for_relation:
        requested[COMMENT, None] = docs.description or None
        requested[LABEL, None] = docs.short_description or None
    if for_columns:
        for name, column_docs in docs.columns.items():
            resolved_name = definition.column(name).name
            requested[COLUMN_COMMENT, resolved_name] = column_docs.description
            requested[COLUMN_HEADING, resolved_name] = column_docs.short_description
            requested[COLUMN_TEXT, resolved_name] = column_docs.short_description
    existing = get_populated_doc_fields(definition)
    changes = {
        f: text
        for f, text in requested.items()
        if text not in (None, existing.get(f, ""))
    }
    if changes:
        _write_docs(spark, relation, definition, _with_doc_fields(definition, changes))


def read_docs(spark: SparkSession, relations: Sequence[str]) -> DataFrame:
    """Return one row per populated doc field, with `name`, `slot`, `column_name` and `value`."""
    rows = [
        (split_name(relation)[1], field_name, column_name, text)
        for relation in relations
        for (field_name, column_name), text in get_populated_doc_fields(
            _require_definition(spark, relation)
        ).items()
    ]
    return create_local_dataframe(
        spark, rows, "name string, slot string, column_name string, value string"
    )


def get_populated_doc_fields(definition: Definition) -> dict[DocField, str]:
    """Return a relation's non-empty doc fields."""
    return {doc_field: text for doc_field, text in _iter_doc_fields(definition) if text}


def _iter_doc_fields(definition: Definition) -> Iterator[tuple[DocField, str | None]]:
    def read_property(
        doc_field: DocField, default: str | None = None
    ) -> tuple[DocField, str | None]:
        text = definition.properties.get(_property_name(doc_field))
        return doc_field, default if text is None else unescaped(text)

    yield (COMMENT, None), definition.comment
    yield read_property((LABEL, None))
    for column in definition.columns:
        yield read_property((COLUMN_COMMENT, column.name), column.comment)
        yield read_property((COLUMN_HEADING, column.name))
        yield read_property((COLUMN_TEXT, column.name))


def _with_doc_fields(
    definition: Definition, updates: Mapping[DocField, str]
) -> Definition:
    """Apply updates as native Spark comments where those can be altered, else as properties."""
    comments = {
        column.name: updates.get((COLUMN_COMMENT, column.name), column.comment)
        for column in definition.columns
        if _can_alter_comment(definition, column)
    }
    comment_fields = {(COMMENT, None), *((COLUMN_COMMENT, name) for name in comments)}
    doc_properties = {
        _property_name(f): escape_property_text(text)
        for f, text in updates.items()
        if f not in comment_fields
    }
    return replace(
        definition,
        comment=updates.get((COMMENT, None), definition.comment),
        columns=[
            replace(c, comment=comments.get(c.name, c.comment))
            for c in definition.columns
        ],
        properties={**definition.properties, **doc_properties},
    )


def _can_alter_comment(definition: Definition, column: ColumnDefinition) -> bool:
    """Return whether the column's description can be updated as a native Spark comment.

    Spark cannot alter a table's partition columns or CHAR/VARCHAR columns.
    """
    if _property_name((COLUMN_COMMENT, column.name)) in definition.properties:
        return False
    is_immutable = (
        column.name in definition.layout.partition_by or "char(" in column.type
    )
    return definition.kind == VIEW or not is_immutable


def _write_docs(
    spark: SparkSession, relation: str, old: Definition, new: Definition
) -> None:
    if new.kind == VIEW:
        if (new.comment, new.columns) == (old.comment, old.columns):
            set_properties(spark, relation, new.properties, VIEW)
        else:
            create_relation(spark, relation, new)
        return
    table = quote_relation(relation)
    if new.comment != old.comment:
        spark.sql(f"COMMENT ON TABLE {table} IS {quote_literal(new.comment)}")
    if new.properties != old.properties:
        set_properties(spark, relation, new.properties)
    for column in set(new.columns) - set(old.columns):
        alter_clause = (
            f"{identifier(column.name)} COMMENT {quote_literal(column.comment)}"
        )
        spark.sql(f"ALTER TABLE {table} ALTER COLUMN {alter_clause}")


def _require_definition(spark: SparkSession, relation: str) -> Definition:
    definition = describe(spark, relation)
    if definition is None:
        raise RelationNotFoundError(f"{relation} does not exist")
    return definition


def _property_name(doc_field: DocField) -> str:
    return escape_property_text(
        ".".join(part.lower() for part in ("doc", *doc_field) if part is not None)
    )
