"""Tests for DartMinHash signatures and near-deduplication, using a brute-force reference."""

from collections import Counter
from math import log

import numpy as np
import pytest

from sparkmart.llm.darts import NO_DART, dart_signatures
from sparkmart.llm.near_dedup import drop_near_duplicates, near_duplicate_clusters
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    replace_words,
    find_cluster_representatives,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows


def weighted_jaccard(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total() if left or right else 1.0


def compute_signatures(*weighted_sets: Counter, coordinates: int):
    offsets = np.cumsum([0, *map(len, weighted_sets)])
    elements = np.array(
        [element for counter in weighted_sets for element in counter], np.uint64
    )
    weights = np.array(
        [weight for counter in weighted_sets for weight in counter.values()], float
    )
    return dart_signatures(offsets, elements, weights, coordinates)


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ({1: 0.2}, {1: 0.5}),
        ({1: 7.5, 2: 1.0}, {1: 2.25, 2: 3.0, 3: 0.5}),
        (dict.fromkeys(range(50_000), 1.0), dict.fromkeys(range(10_000, 60_000), 1.5)),
        ({1: 1.0}, {2: 1.0}),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other):
    one, other = Counter(one), Counter(other)
    sig_a, sig_b = compute_signatures(one, other, coordinates=4096)
    assert (sig_a == sig_b).mean() == pytest.approx(
        weighted_jaccard(one, other), abs=0.03
    )


def test_signature_is_independent_of_other_sets_in_batch():
    weighted_set = Counter({5: 1.5, 6: 0.25})
    signatures = compute_signatures(
        Counter(), weighted_set, Counter(range(900)), coordinates=64
    )
    assert (signatures[1] == compute_signatures(weighted_set, coordinates=64)[0]).all()
    assert (signatures[0] == NO_DART).all() and (signatures[1:] != NO_DART).all()


def weighted_shingles(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 4, bool(words)))
    counts = Counter(tuple(words[start : start + 5]) for start in starts)
    return Counter({shingle: 1 + log(count) for shingle, count in counts.items()})


def test_clusters_match_brute_force_pairwise_comparison(frame):
    texts = [
        None,
        "",
        " \n",
        "Short one",
        "short  ONE",
        "short two",
        "la " * 500,
        "la " * 400,
    ]
    for seed in range(12):
        base = generate_text(seed, 200)
        texts += [
            base,
            base,
            *[replace_words(base, *range(9 * n, 200, 200 // n)) for n in range(1, 9)],
        ]
    shingles = dict(enumerate(map(weighted_shingles, texts)))
    roots = find_cluster_representatives(
        shingles, lambda a, b: weighted_jaccard(shingles[a], shingles[b]) >= 0.8
    )
    cluster_sizes = Counter(roots.values())
    assert 16 < len(cluster_sizes) < len(texts) - 40
    expected = [
        (doc_id, root, cluster_sizes[root], doc_id == root)
        for doc_id, root in roots.items()
    ]
    assert_rows(
        near_duplicate_clusters(frame(DOCS_SCHEMA, *enumerate(texts))), expected
    )


def test_keeps_one_row_per_cluster_with_edge_case_rows(frame, any_size):
    near_duplicate = (2**62 + 9, replace_words(EDGE_CASE_ROWS[-2][1], 5))
    docs_df = with_clashing_columns(
        frame(DOCS_SCHEMA, *EDGE_CASE_ROWS, near_duplicate), "digest", "bands"
    )
    deduped_df = drop_near_duplicates(docs_df)
    dropped_rows = [(-5, ""), (-4, " \t\r\n\x0b\n"), (2**62, "two texts")]
    assert deduped_df.columns == docs_df.columns
    assert_rows(
        deduped_df.select("doc_id", "text"), set(EDGE_CASE_ROWS) - set(dropped_rows)
    )


def test_empty_input_returns_no_clusters(frame):
    assert_rows(near_duplicate_clusters(frame(DOCS_SCHEMA)), [])
