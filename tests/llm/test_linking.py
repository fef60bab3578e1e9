"""Tests for connected components and similarity clustering within LSH buckets."""

from collections import Counter
from random import Random
from unittest.mock import patch

from pyspark.sql.functions import (
    array_intersect,
    array_union,
    lit,
    size,
    struct,
    transform,
)

from sparkmart.llm import linking
from sparkmart.llm.components import connected_components
from sparkmart.llm.linking import JaccardVerifier, find_shared_buckets, similar_classes
from tests.llm.samples import find_cluster_representatives
from tests.support import assert_rows


def test_connected_components_of_chain_star_and_cycle(frame):
    chain = Random(1).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *[(500, i) for i in range(400, 600)], (7, 7)]
    edges += [(1001, 1002), (1002, 1003), (1003, 1001), (1002, 1001)]
    expected_components = [
        (0, range(1, 100)),
        (400, range(401, 600)),
        (1001, (1002, 1003)),
    ]
    components_df = connected_components(frame("node long, other long", *edges))
    assert_rows(
        components_df,
        [(node, root) for root, nodes in expected_components for node in nodes],
    )


def cluster_sets(frame, sets, buckets):
    """Cluster the sets, identified by index, and return the clusters and the comparison count."""
    rows = [
        (i, sorted(terms), bands) for i, (terms, bands) in enumerate(zip(sets, buckets))
    ]
    items_df = frame("node long, content array<long>, bands array<long>", *rows)
    verifier = JaccardVerifier(
        0.8,
        terms=lambda content: content,
        similarity=lambda a, b: size(array_intersect(a, b)) / size(array_union(a, b)),
        weights=lambda terms: transform(terms, lambda term: struct(term, lit(1.0))),
    )
    with patch.object(linking, "_verified", wraps=linking._verified) as verify_spy:
        clusters_df = similar_classes(
            find_shared_buckets(items_df.drop("content")),
            items_df.drop("bands"),
            verifier,
        )
    return clusters_df, sum(call.args[0].count() for call in verify_spy.call_args_list)


def test_clusters_match_brute_force_comparison_within_buckets(frame):
    rng = Random(2)
    starts = [rng.randrange(400) for _ in range(150)]
    sets = [set(range(start, start + rng.randint(16, 22))) for start in starts]
    buckets = [[rng.randrange(2), 10 + start // 25] for start in starts]

    def are_linked(a, b):
        shared_buckets = set(buckets[a]) & set(buckets[b])
        return shared_buckets and 5 * len(sets[a] & sets[b]) >= 4 * len(
            sets[a] | sets[b]
        )

    expected = find_cluster_representatives(range(len(sets)), are_linked)
    clusters_df, _ = cluster_sets(frame, sets, buckets)
    assert_rows(clusters_df, [pair for pair in expected.items() if pair[0] != pair[1]])


def test_avoids_quadratic_comparisons_for_near_duplicates_and_shared_passages(frame):
    near_duplicates = [{*range(30), 1000 + i} for i in range(600)]
    overlapping_sets = [
        {*range(100, 120), *range(10_000 + 10 * i, 10_010 + 10 * i)} for i in range(600)
    ]
    clusters_df, n_compared = cluster_sets(
        frame, near_duplicates + overlapping_sets, [[1]] * 600 + [[2]] * 600
    )
    assert_rows(clusters_df, [(node, 0) for node in range(1, 600)])
    assert n_compared < 1200


def test_dissimilar_members_of_small_buckets_are_compared_only_with_pivot(frame):
    # Twenty buckets of six sets, which share half of their terms.
    shared_terms = [range(100 * (i // 6), 100 * (i // 6) + 20) for i in range(120)]
    sets = [
        {*terms, *range(5000 + 20 * i, 5020 + 20 * i)}
        for i, terms in enumerate(shared_terms)
    ]
    clusters_df, n_compared = cluster_sets(frame, sets, [[i // 6] for i in range(120)])
    assert_rows(clusters_df, [])
    assert n_compared == 20 * 5


def make_half_overlapping_sets(n_sets, n_terms):
    """Build sets that share half of their terms."""
    half = n_terms // 2
    return [
        {*range(half), *range(half * i, half * (i + 1))} for i in range(1, n_sets + 1)
    ]


def test_bitmap_filter_alone_prunes_bucket_of_small_sets(frame):
    explode_patch = patch.object(
        linking, "_weighted_terms", wraps=linking._weighted_terms
    )
    join_patch = patch.object(
        linking, "join_many_to_many", wraps=linking.join_many_to_many
    )
    with explode_patch as explode_spy, join_patch as join_spy:
        clusters_df, n_compared = cluster_sets(
            frame, make_half_overlapping_sets(20, 40), [[1]] * 20
        )
    assert_rows(clusters_df, [])
    assert n_compared == 19
    assert sum(call.args[0].count() for call in explode_spy.call_args_list) == 19
    assert not any(
        join_spy.call_args.args[0].schema[name].nullable
        for name in linking._PARITY_COLUMNS
    )


def test_sets_too_large_for_bitmap_filter_are_pruned_by_terms(frame):
    clusters_df, n_compared = cluster_sets(
        frame, make_half_overlapping_sets(20, 6000), [[1]] * 20
    )
    assert_rows(clusters_df, [])
    assert n_compared == 19


def test_bucket_sizes_are_exact_and_hot_bucket_skips_shard_aggregation(frame, any_size):
    rows = [(i, [-(2**63), i // 3, -1 - i, 2**63 - 1 - i % 7]) for i in range(20_002)]
    sizes = Counter(bucket for _, bands in rows for bucket in bands)
    with patch.object(
        linking, "_sizes_by_shard", wraps=linking._sizes_by_shard
    ) as shard_sizes_spy:
        members_df = find_shared_buckets(frame("node long, bands array<long>", *rows))
    expected = [
        (node, bucket, sizes[bucket]) for node, bands in rows for bucket in bands
    ]
    assert_rows(members_df, [row for row in expected if row[2] > 1])
    assert shard_sizes_spy.call_args.args[0].count() == 3 * len(rows)
