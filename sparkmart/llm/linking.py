"""Cluster similar items from LSH signatures without comparing all pairs in each bucket.

The clusters are identical to those produced by comparing every pair that shares a bucket:

1. Compare each member with the bucket's pivot, its most central member. This takes linear work
   and merges a group of near duplicates of any size.
2. Revisit only the buckets that still contain multiple clusters. Prune members and pairs that
   provably can't reach the threshold, without comparing their contents.
3. Compare members outside a bucket's largest cluster with a small sample, then a much larger one,
   and finally all members. Clusters are merged between rounds, so a high-degree item joins a
   cluster before most of its edges are generated.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from sparkmart.functions.text import prevent_inlining
from sparkmart.llm.components import connected_components, merge_components, with_roots
from sparkmart.llm.corpus import settle
from sparkmart.operators.frames import any_null, columns_except
from sparkmart.operators.joins import join_dimension, join_many_to_many, lookup
from sparkmart.session import shuffle_partitions

# Up to this bucket size, finding terms exclusive to one cluster isn't worth the cost.
_SMALL_BUCKET_SIZE = 12
_FIRST_PARTNERS, _PARTNER_GROWTH = 32, 256
# Member bitmaps are replicated to each tile, so larger tiles reduce shuffle volume.
_TILE_ROWS = 1024
_PARITY_COLUMNS = [f"parity_{word}" for word in range(32)]
# Lets a similarity equal to the threshold pass despite floating-point error.
_TOLERANCE = 1e-9
# Target members per shard when counting bucket sizes, independent of corpus size.
_SHARD_MEMBERS = 2**16
# One in this many nodes is sampled to plan the shards. The sample doesn't affect the counts.
_PLANNING_STRIDE = 1024


@dataclass(frozen=True)
class JaccardVerifier:
    """An exact, optionally weighted Jaccard similarity check for candidate pairs."""

    threshold: float
    terms: Callable[[Column], Column]
    """Extracts terms from content, in the format `similarity` and `weights` expect.

    Terms can be many times larger than the content, so they are computed on use and never stored.
    """
    similarity: Callable[[Column, Column], Column]
    """Must be exact at or above the threshold. Otherwise it may return any value below it."""
    weights: Callable[[Column], Column]
    """Returns an array of (term, weight) entries. Each weight must be at least 1."""


def meets_threshold(similarity: Column, threshold: float) -> Column:
    """Check whether `similarity` reaches `threshold`, within floating-point tolerance."""
    return similarity >= threshold - _TOLERANCE


def find_shared_buckets(signatures: DataFrame) -> DataFrame:
    """Return one row per node and shared `bucket` from materialized `signatures` (node, bands, ...).

    Other columns pass through, and `size` is the bucket's member count. Band values must differ
    across bands, since each one is used as a bucket key.
    """
    sizes = settle(_shared_bucket_sizes(signatures))
    return settle(join_dimension(_explode_buckets(signatures), sizes, ["bucket"]))


def deduplicate_pair_buckets(members: DataFrame) -> DataFrame:
    """Deduplicate the buckets in `members` (node, bucket, size) made up of the same two nodes."""
    endpoints = F.min("node").alias("one"), F.max("node").alias("other")
    pairs = members.where("size = 2").groupBy("bucket", "size").agg(*endpoints)
    distinct_pairs = pairs.groupBy("one", "other", "size").agg(
        F.min("bucket").alias("bucket")
    )
    pair_members = distinct_pairs.select(
        explode(array("one", "other")).alias("node"), "bucket", "size"
    )
    return settle(pair_members.unionByName(members.where("size > 2")))


def similar_classes(
    members: DataFrame, contents: DataFrame, test: JaccardVerifier
) -> DataFrame:
    """Return the `connected_components` of similar nodes in the output of `find_shared_buckets`.

    `contents` must have one row per member node, with the `content` that `test` requires.
    """
    contents = settle(contents)
    pivot_pairs = settle(_pair_with_pivots(members))
    star_edges = pivot_pairs.select("node", col("pivot").alias("other"))
    clusters = connected_components(_verified(star_edges, contents, test))

    unresolved = _find_multi_cluster_buckets(
        pivot_pairs.where("size > 2").select("bucket", "node"), clusters
    )
    if unresolved.isEmpty():
        return clusters
    contents = settle(contents.join(unresolved.select("node").distinct(), "node"))
    large_buckets = unresolved.where(_is_large_bucket())
    profiles = _build_profiles(unresolved, contents, test)
    sample_size = _FIRST_PARTNERS
    candidates = _prune_by_overlap(large_buckets, profiles, test)
    unresolved = settle(
        candidates.union(unresolved.where(~_is_large_bucket())).repartition("node")
    )
    while not unresolved.isEmpty():
        pairs = _generate_candidate_pairs(unresolved, profiles, sample_size, test)
        clusters = merge_components(
            clusters, _verified(pairs, contents, test).select("root", "other_root")
        )
        remaining = unresolved.where(col("size") > sample_size).select("bucket", "node")
        if remaining.isEmpty():
            break
        unresolved = _find_multi_cluster_buckets(remaining, clusters)
        sample_size = sample_size * _PARTNER_GROWTH
    return clusters


def _explode_buckets(signatures: DataFrame) -> DataFrame:
    return signatures.withColumn("bucket", explode("bands")).drop("bands")


def _shared_bucket_sizes(signatures: DataFrame) -> DataFrame:
    """Return the exact `size` of each `bucket` with more than one member.

    Nearly all buckets are singletons, and grouping by bucket would shuffle a row for each. Keys are
    shuffled in arrays instead, then sorted so that duplicates are adjacent. Hot buckets that would
    skew a shard are counted separately and never collected into arrays.
    """
    is_sampled = pmod(xxhash64("node"), lit(_PLANNING_STRIDE)) == 0
    estimated_size = (count("*") * _PLANNING_STRIDE).alias("size")
    estimates = settle(
        _explode_buckets(signatures.where(is_sampled))
        .groupBy("bucket")
        .agg(estimated_size)
    )
    is_hot = col("size") > _SHARD_MEMBERS / 8
    n_members, n_hot = estimates.agg(
        zeroifnull(F.sum("size")), count_if(is_hot)
    ).first()
    n_shards = max(
        n_members // _SHARD_MEMBERS, 4 * shuffle_partitions(signatures.sparkSession)
    )

    buckets = _explode_buckets(signatures).select("bucket")
    if not n_hot:
        return _sizes_by_shard(buckets, n_shards)
    hot_keys = estimates.where(is_hot).select("bucket")
    hot_buckets = join_dimension(buckets, hot_keys, ["bucket"], "left_semi")
    regular_buckets = join_dimension(buckets, hot_keys, ["bucket"], "left_anti")
    hot_sizes = hot_buckets.groupBy("bucket").agg(count("*").alias("size"))
    return hot_sizes.where("size > 1").union(_sizes_by_shard(regular_buckets, n_shards))


def _sizes_by_shard(buckets: DataFrame, n_shards: int) -> DataFrame:
    shards = buckets.groupBy(pmod(xxhash64("bucket"), lit(n_shards)).alias("shard"))
    shards = shards.agg(sort_array(collect_list("bucket")).alias("buckets"))
    adjacent_pairs = arrays_zip("buckets", F.slice("buckets", 2, size("buckets")))
    duplicates = shards.select("shard", inline(adjacent_pairs).alias("bucket", "next"))
    duplicates = duplicates.where(col("bucket") == col("next"))
    return (
        duplicates.groupBy("shard", "bucket")
        .agg((count("*") + 1).alias("size"))
        .drop("shard")
    )


def _pair_with_pivots(members: DataFrame) -> DataFrame:
    """Return each non-pivot `node` with its `bucket` and that bucket's `size` and `pivot`.

    The pivot is the member with the largest total bucket size across its bands. Among variants of
    one text, this is the original or the variant closest to it.
    """
    centrality = F.sum("size").over(Window.partitionBy("node")).alias("company")
    pivot_node = F.max(struct("company", "node"))["node"].alias("pivot")
    pivots = (
        members.select("bucket", "node", centrality).groupBy("bucket").agg(pivot_node)
    )
    with_pivots = lookup(members.select("bucket", "size", "node"), pivots, ["bucket"])
    return with_pivots.where("node != pivot")


def _verified(
    pairs: DataFrame, contents: DataFrame, test: JaccardVerifier
) -> DataFrame:
    """Return the distinct `pairs` whose `node` and `other` meet the similarity threshold.

    `other` may be skewed. It is joined last, when its partitions are big enough for Spark to split.
    """
    pairs = settle(pairs.distinct())
    other_contents = contents.select(
        col("node").alias("other"), col("content").alias("other_content")
    )
    joined = lookup(pairs.join(contents, "node"), other_contents, ["other"])
    joined = _with_non_inlined_column(joined, "terms", test.terms(col("content")))
    joined = _with_non_inlined_column(
        joined, "other_terms", test.terms(col("other_content"))
    )
    joined = _with_non_inlined_column(
        joined, "score", test.similarity(col("terms"), col("other_terms"))
    )
    return joined.where(meets_threshold(col("score"), test.threshold)).select(
        *pairs.columns
    )


def _with_non_inlined_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column, applying `prevent_inlining` in a separate projection to preserve codegen."""
    return rows.withColumn(name, value).withColumn(name, prevent_inlining(col(name)))


def _find_multi_cluster_buckets(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return members of multi-cluster buckets with `root`, `size` and an `outside` flag.

    `outside` marks the members that are not in the bucket's largest cluster.
    """
    members = with_roots(members, clusters)
    buckets = (
        members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            count("*").alias("classes"),
            F.max(struct("count", "root"))["root"].alias("largest"),
            F.sum("count").alias("size"),
        )
    )
    unresolved = lookup(members, buckets.where("classes > 1"), ["bucket"])
    is_outside_largest = col("root") != col("largest")
    return settle(
        unresolved.select(
            "bucket", "node", "root", "size", is_outside_largest.alias("outside")
        )
    )


def _build_profiles(
    members: DataFrame, contents: DataFrame, test: JaccardVerifier
) -> DataFrame:
    """Return each node's `total` weight, bitmap and maximum weight `shared` with another cluster.

    Each term flips one bit of the bitmap (Sandes et al., 2017). `shared` requires shuffling terms,
    so it is computed only where bitmaps are insufficient: in large buckets, and where total weight
    exceeds the bitmap size. It is null otherwise, and the bound holds only if both nodes have it.
    """
    bitmaps = settle(
        _build_bitmaps(_weighted_terms(contents.repartition("node"), test))
    )
    weighted_members = members.where(col("size") > _SMALL_BUCKET_SIZE).join(
        bitmaps, "node"
    )
    eligible_nodes = weighted_members.where(
        _is_large_bucket() | (col("total") > 64 * len(_PARITY_COLUMNS))
    )
    eligible_nodes = settle(eligible_nodes.select("node", "root", "total").distinct())
    # Using only a term's min and max node avoids joining it back to every node that contains it.
    term_nodes = array_distinct(array(F.min("node"), F.max("node")))
    by_term = _weighted_terms(contents.join(eligible_nodes, "node"), test).groupBy(
        "term"
    )
    exclusive_terms = by_term.agg(
        when(F.min("root") == F.max("root"), term_nodes).alias("holders"),
        F.min("weight").alias("weight"),
    )
    exclusive_terms = exclusive_terms.select(
        explode("holders").alias("node"), "weight"
    ).groupBy("node")
    node_weights = eligible_nodes.join(
        exclusive_terms.agg(F.sum("weight").alias("private")), "node", "left"
    )
    overlap_bounds = node_weights.select(
        "node", (col("total") - zeroifnull("private")).alias("shared")
    )
    return bitmaps.join(settle(overlap_bounds), "node", "left")


def _weighted_terms(items: DataFrame, test: JaccardVerifier) -> DataFrame:
    """Explode `content` into one row per `term`, with its `weight`."""
    passthrough_cols = columns_except(items, "content")
    items = _with_non_inlined_column(items, "terms", test.terms(col("content")))
    items = _with_non_inlined_column(items, "entries", test.weights(col("terms")))
    return items.select(*passthrough_cols, inline("entries").alias("term", "weight"))


def _build_bitmaps(terms: DataFrame) -> DataFrame:
    """Build each node's `total` and bitmap, grouping by word first so a term updates only one."""
    bit = xxhash64("term").bitwiseAND(64 * len(_PARITY_COLUMNS) - 1).cast("int")
    by_word = terms.withColumn("bit", bit).groupBy("node", expr("bit >> 6 AS word"))
    words = by_word.agg(
        expr("bit_xor(1L << (bit & 63)) AS bits"), F.sum("weight").alias("sum")
    )
    parity_aggs = [
        expr(f"bit_or(if(word = {i}, bits, 0)) AS {n}")
        for i, n in enumerate(_PARITY_COLUMNS)
    ]
    return words.groupBy("node").agg(F.sum("sum").alias("total"), *parity_aggs)


def _prune_by_overlap(
    members: DataFrame, profiles: DataFrame, test: JaccardVerifier
) -> DataFrame:
    """Drop members whose overlap bound is too low to match any other member of their bucket.

    This prunes the many items that collide only because they quote the same passage.
    """
    weighted_members = members.join(profiles.select("node", "total", "shared"), "node")
    min_weights = weighted_members.groupBy("bucket").agg(
        F.min("total").alias("lightest")
    )
    can_match = _can_meet_threshold(
        col("shared"), col("total"), greatest("lightest", "shared"), test
    )
    return (
        lookup(weighted_members, min_weights, ["bucket"])
        .where(can_match)
        .select(*members.columns)
    )


def _generate_candidate_pairs(
    members: DataFrame, profiles: DataFrame, sample_size: int, test: JaccardVerifier
) -> DataFrame:
    """Pair members outside a bucket's largest cluster with about `sample_size` bucket members.

    Returns node, root, other and other_root.
    """
    is_sampled = pmod(xxhash64("bucket", "node"), col("size")) < sample_size
    members = members.withColumn("is_partner", is_sampled).join(profiles, "node")
    # Non-nullable words and sums of doubles avoid per-pair null and overflow checks, which make
    # the join's generated code too large for the JVM to compile. `fillna` would keep the checks.
    members = settle(
        members.withColumns({name: coalesce(name, lit(0)) for name in _PARITY_COLUMNS})
    )
    sampled = members.where("is_partner")
    sampled = sampled.toDF(
        *[n if n == "bucket" else f"other_{n}" for n in sampled.columns]
    )
    # Each differing bit implies at least one term in the pair's symmetric difference.
    hamming_distance = " + ".join(
        f"double(bit_count({name} ^ other_{name}))" for name in _PARITY_COLUMNS
    )
    bitmap_bound = expr(f"(total + other_total - ({hamming_distance})) / 2")
    bound_checks = [
        _can_meet_threshold(overlap, col("total"), col("other_total"), test)
        for overlap in (least("shared", "other_shared"), bitmap_bound)
    ]
    is_unbounded = any_null(["shared", "other_shared"])
    return (
        join_many_to_many(members.where("outside"), sampled, ["bucket"], _TILE_ROWS)
        .where(
            "root != other_root AND NOT (is_partner AND other_outside AND node > other_node)"
        )
        .where((is_unbounded | bound_checks[0]) & bound_checks[1])
        .select("node", "root", col("other_node").alias("other"), "other_root")
    )


def _is_large_bucket() -> Column:
    """Check whether a bucket is larger than the first round's sample size."""
    return col("size") > _FIRST_PARTNERS


def _can_meet_threshold(
    overlap: Column, total: Column, other_total: Column, test: JaccardVerifier
) -> Column:
    min_similarity = test.threshold - 2 * _TOLERANCE
    return overlap * (1 + min_similarity) >= min_similarity * (total + other_total)
