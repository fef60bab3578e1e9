"""Tests for the set similarity join, checked against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import pytest

from sparkmart.operators import similarity
from sparkmart.operators.similarity import find_similar_items
from tests.support import assert_rows


def generate_near_duplicate_sets():
    """Generate groups of sets of varying sizes, with in-group similarity near the threshold."""
    rng, sets = random.Random(2), []
    for size in [*range(1, 45), 63, 64, 80, 200, 1000]:
        original = set(rng.sample(range(3 * size + 20), size))
        for _ in range(5):
            removed = rng.sample(sorted(original), rng.randint(0, size // 5))
            added = rng.sample(range(10_000), rng.randint(0, size // 4 + 1))
            sets.append(original - set(removed) | set(added))
        sets += [original] * 2
    # Sample many sets from a small vocabulary so that many pairs fall right at the threshold.
    for n_tokens in (12, 24):
        sizes = range(n_tokens * 2 // 3, n_tokens)
        sets += [set(rng.sample(range(n_tokens), rng.choice(sizes))) for _ in range(80)]
    return sets


@pytest.mark.parametrize(
    "threshold", [Fraction(4, 5), Fraction(1, 2), Fraction(1)], ids=str
)
@pytest.mark.parametrize("crowd", [similarity._CROWD, 1])
def test_similar_pairs_match_brute_force_jaccard(frame, monkeypatch, threshold, crowd):
    monkeypatch.setattr(similarity, "_CROWD", crowd)
    sets = generate_near_duplicate_sets()
    expected = [
        (i, j, len(a & b), len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if min(len(a), len(b)) >= 3 and len(a & b) >= threshold * len(a | b)
    ]
    rows = [(item, str(token)) for item, tokens in enumerate(sets) for token in tokens]
    pairs_df = find_similar_items(
        frame("item int, token string", *rows, *rows[:9]), threshold, 3
    )
    assert expected
    assert_rows(pairs_df, expected)


def test_finds_all_pairs_in_large_duplicate_group(frame):
    sets = ["abcde"] * 300 + ["abcdef"]
    rows = [(item, token) for item, tokens in enumerate(sets) for token in tokens]
    pairs_df = find_similar_items(
        frame("item int, token string", *rows), Fraction(4, 5)
    )
    assert_rows(
        pairs_df, [(a, b, 5, len(sets[b])) for a, b in combinations(range(301), 2)]
    )


@pytest.mark.parametrize(("n_common", "n_own"), [(6, 4), (8, 2), (7, 1)])
def test_prunes_candidate_pairs_sharing_only_frequent_tokens(frame, n_common, n_own):
    n_sets = 3000
    common_tokens = [f"common {n}" for n in range(n_common)]
    sets = [
        [*common_tokens, *(f"own {item} {n}" for n in range(n_own))]
        for item in range(n_sets)
    ]
    sets.append([*sets[0], "added"])
    rows = [(item, token) for item, tokens in enumerate(sets) for token in tokens]
    with patch.object(
        similarity, "_overlaps", wraps=similarity._overlaps
    ) as overlaps_spy:
        pairs_df = find_similar_items(
            frame("item int, token string", *rows), Fraction(4, 5)
        )
    assert_rows(pairs_df, [(0, n_sets, len(sets[0]), len(sets[-1]))])
    assert overlaps_spy.call_args.args[0].count() < n_sets
