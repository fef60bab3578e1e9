"""Relation-level lineage: the direct and transitive dependencies of views.

`views` has table_schema, table_name and view_definition. All names are normalized, and names that
normalize to the same value are treated as one relation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, split, struct, upper

from sparkmart.catalog.frames import RELATION_KEY, normalize_relation
from sparkmart.functions.view_text import relations_read
from sparkmart.operators.graphs import (
    DEPENDENT,
    NODE,
    compute_distances,
    compute_topological_levels,
)
from sparkmart.operators.joins import lookup
from sparkmart.workspace import checkpoint


def relation_node(qualified_name: Column | None = None) -> Column:
    """Build a relation struct from a SCHEMA.NAME string, or from the catalog row if omitted."""
    if qualified_name is None:
        return struct(*normalize_relation())
    parts = split(upper(qualified_name), r"\.")
    return struct(*[parts[i].alias(name) for i, name in enumerate(RELATION_KEY)])


def build_dependency_edges(views: DataFrame) -> DataFrame:
    """Build the dependency graph, with an edge from each relation to each view that reads it."""
    dependencies = views.select(
        relation_node().alias(DEPENDENT),
        explode(relations_read("view_definition")).alias("read"),
    )
    return dependencies.select(
        relation_node(col("read")).alias(NODE), DEPENDENT
    ).distinct()


def find_direct_dependencies(views: DataFrame, tables: DataFrame) -> DataFrame:
    """Return each view's direct dependencies, flagging those missing from the catalog."""
    dependencies = build_dependency_edges(views).select(
        *_node_name_columns(DEPENDENT, "view"), *_node_name_columns(NODE, "read")
    )
    existing = tables.select(*normalize_relation(), lit(False)).distinct()
    existing = existing.toDF("read_schema", "read_name", "is_missing")
    return lookup(dependencies, existing, ["read_schema", "read_name"], "left").fillna(
        True, "is_missing"
    )


def find_broken_views(views: DataFrame, dropped: DataFrame) -> DataFrame:
    """Find views downstream of the dropped relations, with the distance to the nearest one.

    `dropped` has schema_name and relation_name. Views that are themselves dropped are excluded.
    """
    start_nodes = dropped.select(struct(*normalize_relation(*RELATION_KEY)).alias(NODE))
    broken = compute_distances(start_nodes, checkpoint(build_dependency_edges(views)))
    return broken.select(*_node_name_columns(NODE, "view"), "distance")


def compute_rebuild_levels(views: DataFrame) -> DataFrame:
    """Assign each view a topological level higher than that of every view it reads.

    Create views in ascending level order and drop them in descending order. The level is null for
    views in or downstream of a cycle.
    """
    nodes = _view_nodes(views)
    view_edges = checkpoint(
        lookup(build_dependency_edges(views), nodes, [NODE], "left_semi")
    )
    return compute_topological_levels(nodes, view_edges).select(
        *_node_name_columns(NODE, "view"), "level"
    )


def find_base_relations(views: DataFrame) -> DataFrame:
    """Return each view's upstream base (non-view) relations, with the shortest distance to each."""
    edges = checkpoint(build_dependency_edges(views))
    base_nodes = (
        edges.select(NODE).distinct().join(_view_nodes(views), NODE, "left_anti")
    )
    downstream = compute_distances(base_nodes.withColumn("base", col(NODE)), edges)
    return downstream.select(
        *_node_name_columns(NODE, "view"),
        *_node_name_columns("base", "base"),
        "distance",
    )


def _view_nodes(views: DataFrame) -> DataFrame:
    return views.select(relation_node().alias(NODE)).distinct()


def _node_name_columns(node_col: str, prefix: str) -> list[Column]:
    return [
        col(f"{node_col}.schema_name").alias(f"{prefix}_schema"),
        col(f"{node_col}.relation_name").alias(f"{prefix}_name"),
    ]
