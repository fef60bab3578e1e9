"""Drop table partitions, or replace them with staged ones.

Spark's partition overwrite deletes each old partition just before moving the new one in, and
records no state to resume from after an interruption. This module keeps the new partitions in a
staging table (the patch) until all of them have been moved into the target.
"""

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession

from sparkmart.functions.quoting import identifier, quote_literal, quote_relation
from sparkmart.operators.definitions import describe
from sparkmart.operators.folders import TableFolder
from sparkmart.operators.properties import set_properties
from sparkmart.operators.relations import drop_relation

# A partition spec, mapping partition column names to string values.
Partition = Mapping[str, str | None]

_COMMITTED_PROPERTY = "sparkmart.sealed"
# Spark's placeholder for null in partition paths.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def partition_clause(partition: Partition) -> str:
    """Build the SQL `PARTITION (...)` clause for a partition spec."""
    assignments = (
        f"{identifier(name)} = {quote_literal(value)}"
        for name, value in partition.items()
    )
    return f"PARTITION ({', '.join(assignments)})"


def clear_partition(spark: SparkSession, table: str, partition: Partition) -> None:
    """Drop a partition, even if an interrupted write never registered it in the catalog."""
    _add_partitions(spark, table, [partition])
    _drop_partitions(spark, table, [partition])


def commit_patch(
    spark: SparkSession, patch_table: str, replaced: Sequence[Partition]
) -> None:
    """Mark a patch as committed. `replaced` partitions with no staged rows will be dropped."""
    _add_partitions(spark, patch_table, replaced)
    patch_folder = TableFolder(spark, describe(spark, patch_table).location)
    for path in _list_partition_folders(spark, patch_table):
        patch_folder.make_folder(path)
    set_properties(spark, patch_table, {_COMMITTED_PROPERTY: "true"})


def finalize_patch(spark: SparkSession, patch_table: str, target: str) -> None:
    """Move a patch's partitions into the target if it is committed, then drop the patch either way.

    Partitions that were already moved are skipped, so this is safe to retry from any point.
    """
    patch_definition = describe(spark, patch_table)
    target_definition = describe(spark, target)
    if (
        target_definition is not None
        and _COMMITTED_PROPERTY in patch_definition.properties
    ):
        patch_folder = TableFolder(spark, patch_definition.location)
        paths = _list_partition_folders(spark, patch_table)
        pending_paths = [path for path in paths if patch_folder.exists(path)]
        empty_paths = {path for path in pending_paths if patch_folder.is_empty(path)}
        non_empty_paths = [path for path in paths if path not in empty_paths]

        _drop_partitions(
            spark, target, [_parse_partition_path(path) for path in pending_paths]
        )
        target_folder = TableFolder(spark, target_definition.location)
        for path in sorted(set(pending_paths) - empty_paths):
            patch_folder.move(target_folder, path)
        _add_partitions(
            spark, target, [_parse_partition_path(path) for path in non_empty_paths]
        )
    drop_relation(spark, patch_table)


def _list_partition_folders(spark: SparkSession, table: str) -> list[str]:
    return [
        row[0]
        for row in spark.sql(f"SHOW PARTITIONS {quote_relation(table)}").collect()
    ]


def _parse_partition_path(path: str) -> Partition:
    pairs = (segment.split("=") for segment in path.split("/"))
    return {
        unquote(name): None if value == _NULL_PARTITION_VALUE else unquote(value)
        for name, value in pairs
    }


def _add_partitions(
    spark: SparkSession, table: str, partitions: Sequence[Partition]
) -> None:
    if clauses := " ".join(map(partition_clause, partitions)):
        spark.sql(f"ALTER TABLE {quote_relation(table)} ADD IF NOT EXISTS {clauses}")


def _drop_partitions(
    spark: SparkSession, table: str, partitions: Sequence[Partition]
) -> None:
    if clauses := ", ".join(map(partition_clause, partitions)):
        spark.sql(f"ALTER TABLE {quote_relation(table)} DROP IF EXISTS {clauses}")
