"""Traverse dependency graphs to any depth using iterative joins.

A graph is a DataFrame of edges from a `node` to its `dependent`. Both columns have the same type,
which may be a struct. Edges are read many times, so pass a stored or checkpointed DataFrame.

Each iteration checkpoints the newly reached nodes and covers an increasing number of hops (path
doubling), so a chain of a thousand dependencies takes ten iterations.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, posexplode, when

from sparkmart.operators.frames import columns_except, union_all
from sparkmart.operators.joins import join_many_to_many, lookup, split_by_bloom_filter
from sparkmart.workspace import checkpoint

NODE = "node"
DEPENDENT = "dependent"

# Double the hop count only if the self-join produces at most this many rows per graph edge.
_GROWTH_LIMIT = 16
# Regardless of graph size, a join of up to this many rows is cheaper than the iterations it saves.
_ALWAYS_AFFORDABLE = 2_000_000


def compute_distances(
    start_nodes: DataFrame, edges: DataFrame, *, reaches_little: bool = False
) -> DataFrame:
    """Return all transitive dependents of `start_nodes` with their shortest-path `distance`.

    `start_nodes` must have a `node` column. Any other columns are passed through as labels, and
    distances are computed per label. Start nodes are not returned, and cycles have no effect.

    Set `reaches_little` if only a small part of the graph is reachable. Each iteration then prunes
    the edges with a Bloom filter before shuffling them.
    """
    label_columns = columns_except(start_nodes, NODE)
    # With labels, a high-degree node has many rows on both sides of the join.
    join_func = join_many_to_many if label_columns else lookup
    layers = [start_nodes.distinct().withColumn("distance", lit(0))]
    depth = 0
    for hops, pairs in _iter_k_hop_pairs(edges):
        visited = union_all(layers)
        frontier = visited.where(col("distance") > depth - hops)
        if reaches_little:
            _, pairs = split_by_bloom_filter(pairs, frontier, [NODE])
        reached = join_func(pairs, frontier, [NODE]).select(
            col(DEPENDENT).alias(NODE),
            *label_columns,
            (col("distance") + hops).alias("distance"),
        )
        min_distances = visited.unionByName(reached).groupBy(NODE, *label_columns)
        min_distances = min_distances.agg(F.min("distance").alias("distance"))
        layers.append(checkpoint(min_distances.where(col("distance") > depth)))
        depth += hops
        if _get_column_max(layers[-1], "distance") < depth:
            return union_all(layers[1:])


def compute_topological_levels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each of the distinct `nodes` a `level` higher than those of all its dependencies.

    Nodes without dependencies have level 1. Nodes in or downstream of a cycle have a null level.
    Both endpoints of every edge must be in `nodes`.
    """
    initial_levels = nodes.select(NODE, lit(1).alias("level")).union(
        edges.select(DEPENDENT, lit(None))
    )
    resolved = checkpoint(_get_resolved_levels(initial_levels))
    depth = 1
    for hops, pairs in _iter_k_hop_pairs(edges):
        lower_bounds = lookup(pairs, resolved, [NODE], "left").select(
            col(DEPENDENT).alias(NODE), (col("level") + hops).alias("level")
        )
        newly_resolved = checkpoint(
            _get_resolved_levels(lower_bounds).where(col("level") > depth)
        )
        resolved = resolved.union(newly_resolved)
        depth = depth + hops
        if _get_column_max(newly_resolved, "level") < depth:
            return nodes.join(resolved, NODE, "left")


def _get_resolved_levels(lower_bounds: DataFrame) -> DataFrame:
    """Return the maximum level for each node that has no unresolved (null) lower bound."""
    max_level = when(count("level") == count("*"), F.max("level"))
    return (
        lower_bounds.groupBy(NODE)
        .agg(max_level.alias("level"))
        .where(col("level").isNotNull())
    )


def _iter_k_hop_pairs(edges: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield a hop count and the node pairs connected by that many hops, indefinitely.

    The hop count doubles each iteration. Doubling pairs every predecessor of a node with every
    successor, which is expensive for high-degree nodes. The join size is therefore computed first,
    and the hop count stops growing once that size exceeds the limit.
    """
    hops, pairs = 1, edges
    yield hops, pairs
    n_edges, n_walks = _count_pairs_and_two_hop_walks(edges)
    while n_walks <= max(_GROWTH_LIMIT * n_edges, _ALWAYS_AFFORDABLE):
        incoming = pairs.withColumnRenamed(DEPENDENT, "_middle")
        outgoing = pairs.withColumnRenamed(NODE, "_middle")
        hops *= 2
        walks = join_many_to_many(incoming, outgoing, ["_middle"])
        pairs = checkpoint(walks.select(NODE, DEPENDENT).distinct())
        yield hops, pairs
        _, n_walks = _count_pairs_and_two_hop_walks(pairs)
    while True:
        yield hops, pairs


def _count_pairs_and_two_hop_walks(pairs: DataFrame) -> tuple[float, float]:
    endpoints = pairs.select(posexplode(array(NODE, DEPENDENT)).alias("is_end", NODE))
    degrees = endpoints.groupBy(NODE).agg(
        F.sum("is_end").cast("double").alias("n_in"),
        F.sum(1 - col("is_end")).alias("n_out"),
    )
    n_pairs, n_walks = degrees.agg(
        F.sum("n_in"), F.sum(col("n_in") * col("n_out"))
    ).first()
    return n_pairs or 0, n_walks or 0


def _get_column_max(rows: DataFrame, name: str) -> int:
    return rows.agg(F.max(name)).first()[0] or 0
