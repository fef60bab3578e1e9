"""Distributed union-find."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from sparkmart.llm.corpus import settle
from sparkmart.operators.joins import lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` in `edges` (node, other) to its `root`, the component's minimum.

    Every node points to smaller nodes. The union step keeps each node's minimum parent and points
    its other parents to that one; the find step then advances each pointer to its target's minimum
    parent. These are the small-star and large-star steps of Kiveris et al. (2014), so even a long
    chain converges in a logarithmic number of iterations. The neighbors of a high-degree node are
    aggregated with `min` and never collected.
    """
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "root"
    )
    parents = settle(edges.where(col("node") != col("other")).select(*endpoints))
    while not _has_converged(parents):
        parents = settle(_find(_union(parents)))
    return parents


def merge_components(components: DataFrame, root_edges: DataFrame) -> DataFrame:
    """Merge the `components` whose roots are paired in the two columns of `root_edges`."""
    merged_roots = connected_components(root_edges.toDF("node", "other"))
    if merged_roots.isEmpty():
        return components
    joined = components.join(merged_roots.toDF("root", "new_root"), "root", "left")
    return settle(
        joined.select("node", coalesce("new_root", "root").alias("root")).union(
            merged_roots
        )
    )


def with_roots(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `root` of each row's `node` from `components`, defaulting to the node itself."""
    return df.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _has_converged(parents: DataFrame) -> bool:
    """Check whether every node that has a parent appears in exactly one edge."""
    endpoints = parents.select(
        posexplode(array("root", "node")).alias("is_child", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("n")
    )
    return degrees.where("is_child = 1 AND n > 1").count() == 0


def _min_parents(parents: DataFrame) -> DataFrame:
    return parents.groupBy("node").agg(F.min("root").alias("least"))


def _union(parents: DataFrame) -> DataFrame:
    child = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = lookup(parents, _min_parents(parents), ["node"])
    return joined.select(child.alias("node"), col("least").alias("root")).distinct()


def _find(parents: DataFrame) -> DataFrame:
    grandparents = _min_parents(parents).withColumnRenamed("node", "root")
    joined = lookup(parents, grandparents, ["root"], "left")
    return joined.select("node", coalesce("least", "root").alias("root")).distinct()
