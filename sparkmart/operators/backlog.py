"""Merge-on-read upserts that are appended to a backlog and periodically merged into the base table.

Evenly distributed updates touch every bucket, so merging each small batch would rewrite the whole
table every time. Deferring the merge until the backlog reaches a fixed fraction of the table keeps
the number of rows written proportional to the number received.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sparkmart.functions.quoting import quote_relation
from sparkmart.operators.definitions import Layout
from sparkmart.operators.frames import any_null, latest_per_key, union_all
from sparkmart.operators.merges import merge_newest, read_merged
from sparkmart.operators.publishing import recover
from sparkmart.operators.relations import drop_relation
from sparkmart.operators.tables import append, build_table

# Compact the backlog once it has this many more files than its row count requires.
_SPARE_FILES, _ROWS_PER_FILE = 16, 100_000


@dataclass(frozen=True)
class BackloggedTable:
    """A table of the latest row per key, maintained by `merge_newest`, plus `<table>__backlog`.

    A row version may appear in both tables or twice in the backlog, so every step is safe to retry.
    """

    spark: SparkSession
    table: str
    key: Sequence[str]
    newer_by: Sequence[str]
    layout: Layout | None = None
    backlog_share: float = 0.25

    def add(self, updates: DataFrame) -> None:
        """Add updates to the backlog, or merge if it would exceed `backlog_share` of the table."""
        updates = updates.where(~any_null(self.key))
        backlog = self._backlog()
        n_pending = union_all([updates, *backlog]).count()
        table_exists = recover(self.spark, self.table) is not None
        if not table_exists or n_pending > self.backlog_share * self._merged().count():
            self._merge([updates, *backlog])
        elif (
            backlog
            and len(backlog[0].inputFiles())
            >= _SPARE_FILES + n_pending // _ROWS_PER_FILE
        ):
            build_table(self._newest([updates, *backlog]), self._backlog_name)
        else:
            append(self._newest([updates]), self._backlog_name)

    def read(self) -> DataFrame:
        """Return the latest row per key. Base rows with no pending updates aren't shuffled."""
        base_df, backlog = self._merged(), self._backlog()
        if not backlog:
            return base_df
        keys = backlog[0].select(*self.key)
        matched_df, unmatched_df = (
            base_df.join(keys, list(self.key), how) for how in ("semi", "anti")
        )
        return unmatched_df.unionByName(self._newest([matched_df, *backlog])).select(
            *base_df.columns
        )

    def catch_up(self) -> None:
        """Merge the backlog into the base table to bring it up to date."""
        if backlog := self._backlog():
            self._merge(backlog)

    @property
    def _backlog_name(self) -> str:
        return f"{self.table}__backlog"

    def _backlog(self) -> list[DataFrame]:
        """Return the backlog as a single-element list, or an empty list if it doesn't exist."""
        exists = recover(self.spark, self._backlog_name) is not None
        return [self.spark.table(quote_relation(self._backlog_name))] if exists else []

    def _merged(self) -> DataFrame:
        recover(self.spark, self.table)
        return read_merged(self.spark, self.table)

    def _newest(self, dfs: Sequence[DataFrame]) -> DataFrame:
        return latest_per_key(union_all(dfs), self.key, self.newer_by)

    def _merge(self, dfs: Sequence[DataFrame]) -> None:
        merge_newest(union_all(dfs), self.table, self.key, self.newer_by, self.layout)
        drop_relation(self.spark, self._backlog_name)
