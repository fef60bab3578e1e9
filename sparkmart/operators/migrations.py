"""Declarative migrations for tables and views, applied in order."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from sparkmart.functions.quoting import split_name
from sparkmart.operators.docs import Docs, persist_docs
from sparkmart.operators.relations import drop_relation, rename_relation
from sparkmart.operators.retype import alter_column_types
from sparkmart.operators.tables import build_table_as
from sparkmart.operators.views import build_view

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BuildTable:
    """Create or replace a table from a query."""

    relation: str
    query: str
    header: Sequence[str] = ()

    def apply(self, spark: SparkSession) -> None:
        build_table_as(spark, self.relation, self.query, header=self.header)


@dataclass(frozen=True)
class BuildView:
    """Create or replace a view."""

    relation: str
    query: str
    header: Sequence[str] = ()

    def apply(self, spark: SparkSession) -> None:
        build_view(spark, self.relation, self.query, header=self.header)


@dataclass(frozen=True)
class Retype:
    """Change column types, moving the altered columns to the end of the schema."""

    relation: str
    types: Mapping[str, str]

    def apply(self, spark: SparkSession) -> None:
        alter_column_types(spark, self.relation, self.types)


@dataclass(frozen=True)
class Document:
    """Attach documentation to a table or view."""

    relation: str
    docs: Docs

    def apply(self, spark: SparkSession) -> None:
        persist_docs(spark, self.relation, self.docs)


@dataclass(frozen=True)
class Rename:
    """Rename a table or view, if it exists."""

    relation: str
    to: str

    def apply(self, spark: SparkSession) -> None:
        rename_relation(spark, self.relation, self.to)


@dataclass(frozen=True)
class Drop:
    """Drop a table or view, if it exists."""

    relation: str

    def apply(self, spark: SparkSession) -> None:
        drop_relation(spark, self.relation)


Change = BuildTable | BuildView | Retype | Document | Rename | Drop


def migrate(spark: SparkSession, changes: Sequence[Change]) -> None:
    """Validate all relation names, then apply the changes in order.

    A failed change leaves its relation unchanged. Earlier changes are not rolled back.
    """
    for change in changes:
        split_name(change.relation)
        if isinstance(change, Rename):
            split_name(change.to)
    for step, change in enumerate(changes, start=1):
        log.info("change %d of %d: %s", step, len(changes), change)
        change.apply(spark)
