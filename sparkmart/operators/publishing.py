"""Replace a relation, or some of its partitions, only once the replacement is fully written.

Spark's file-based tables have no transactions, so a staging relation is built and swapped in: the
old relation is renamed to a backup, the staging relation takes its name, and the backup is dropped.
The names in the catalog record the swap's progress, so the next run can recover an interrupted one.

Concurrent writers to a target are not supported, and the target is absent between the two renames.
"""

import logging
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from sparkmart.functions.names import TABLE
from sparkmart.functions.quoting import quote_relation, split_name
from sparkmart.operators.definitions import Definition, create_relation, describe
from sparkmart.operators.folders import transfer_table_files
from sparkmart.operators.partitions import Partition, commit_patch, finalize_patch
from sparkmart.operators.relations import (
    drop_relation,
    repair_partition_locations,
    list_relations,
    rename_in_schema,
    rename_relation,
)
from sparkmart.workspace import unique_suffix

log = logging.getLogger(__name__)

_TEMP_RELATION_PATTERN = re.compile(
    r"tmp__(?P<target>\w+)__(?P<role>[a-z]+)_(?P<suffix>[0-9a-f]{12})"
)
_PUBLISHING_ROLES = {"new", "heir", "old", "patch"}


def make_temp_relation_name(target: str, role: str, suffix: str) -> str:
    """Build a temporary name in the target's schema, such as `mart.tmp__sales__new_1f...`."""
    schema, name = split_name(target)
    return f"{schema}.tmp__{name}__{role}_{suffix}"


def is_temp_relation(relation: str) -> bool:
    """Return whether the name matches the format used by `make_temp_relation_name`."""
    return _TEMP_RELATION_PATTERN.fullmatch(split_name(relation)[1]) is not None


@dataclass(frozen=True)
class Swap:
    """A single attempt to publish a staging relation as `target`."""

    spark: SparkSession
    target: str
    suffix: str = field(default_factory=unique_suffix)

    @property
    def successor(self) -> str:
        return make_temp_relation_name(self.target, "new", self.suffix)

    @property
    def backup(self) -> str:
        return make_temp_relation_name(self.target, "old", self.suffix)

    @contextmanager
    def around(
        self, old_definition: Definition | None, new_definition: Definition
    ) -> Iterator[str]:
        """Yield the staging relation's name for the caller to build, and publish it on success."""
        try:
            yield self.successor
            if old_definition is not None:
                self.set_aside(old_definition)
            self.promote(new_definition)
        except Exception:
            self.abandon()
            raise
        log.info("published %s", self.target)

    def set_aside(self, old_definition: Definition) -> None:
        """Rename the target to its backup name, which marks the staging relation as complete."""
        rename_in_schema(self.spark, self.target, self.backup, old_definition)

    def promote(self, new_definition: Definition) -> None:
        """Rename the staging relation to the target and drop the backup."""
        # Fail on a view that references the relation it replaces, while rollback is still possible.
        self.spark.table(quote_relation(self.successor))
        rename_in_schema(self.spark, self.successor, self.target, new_definition)
        drop_relation(self.spark, self.backup)

    def abandon(self) -> None:
        """Drop the staging relation, and restore the backup if the target is missing."""
        drop_relation(self.spark, self.successor)
        target_definition = describe(self.spark, self.target)
        if target_definition is None:
            rename_relation(self.spark, self.backup, self.target)
        else:
            repair_partition_locations(self.spark, self.target, target_definition)
            drop_relation(self.spark, self.backup)

    def settle(self) -> None:
        """Finish an interrupted swap if staging was complete; otherwise roll it back."""
        old_definition = describe(self.spark, self.backup)
        new_definition = describe(self.spark, self.successor)
        if old_definition is None or new_definition is None:
            self.abandon()
            return
        repair_partition_locations(self.spark, self.backup, old_definition)
        try:
            self.promote(new_definition)
        except AnalysisException:
            self.abandon()


class FileTransferSwap(Swap):
    """A swap that moves the old table's files into an initially empty staging table."""

    @property
    def successor(self) -> str:
        return make_temp_relation_name(self.target, "heir", self.suffix)

    def promote(self, new_definition: Definition) -> None:
        transfer_table_files(self.spark, self.backup, self.successor)
        super().promote(new_definition)

    def abandon(self) -> None:
        transfer_table_files(self.spark, self.successor, self.backup)
        super().abandon()


def recover(spark: SparkSession, target: str) -> Definition | None:
    """Recover any interrupted publish of `target`, and return its definition or None if absent.

    Every writer calls this first: the target appears to be missing mid-swap, which an incremental
    load would otherwise mistake for a first run and rebuild from scratch.
    """
    schema, name = split_name(target)
    roles_by_suffix = defaultdict(set)
    for relation in list_relations(spark, schema, f"tmp__{name}__*"):
        match = _TEMP_RELATION_PATTERN.fullmatch(split_name(relation)[1])
        if match and match["target"] == name and match["role"] in _PUBLISHING_ROLES:
            roles_by_suffix[match["suffix"]].add(match["role"])
    for suffix, roles in roles_by_suffix.items():
        log.warning("settling a stopped change of %s", target)
        if "patch" in roles:
            finalize_patch(
                spark, make_temp_relation_name(target, "patch", suffix), target
            )
        elif "heir" in roles:
            FileTransferSwap(spark, target, suffix).settle()
        else:
            Swap(spark, target, suffix).settle()
    definition = describe(spark, target)
    if definition is not None and definition.kind == TABLE:
        # The cached file listing may be stale if another session has written to the table.
        spark.catalog.refreshTable(quote_relation(target))
    return definition


def replace_table_definition(
    spark: SparkSession,
    table: str,
    old_definition: Definition,
    new_definition: Definition,
) -> None:
    """Replace a managed table's definition. The new one must be compatible with existing files."""
    with FileTransferSwap(spark, table).around(
        old_definition, new_definition
    ) as staging_table:
        create_relation(spark, staging_table, new_definition)


@contextmanager
def patching(
    spark: SparkSession, target: str, replaced: Sequence[Partition]
) -> Iterator[str]:
    """Like `Swap.around`, but stage and publish only the `replaced` partitions."""
    patch_table = make_temp_relation_name(target, "patch", unique_suffix())
    try:
        yield patch_table
        commit_patch(spark, patch_table, replaced)
    except Exception:
        drop_relation(spark, patch_table)
        raise
    finalize_patch(spark, patch_table, target)
    log.info("exchanged %d partitions of %s", len(replaced), target)
