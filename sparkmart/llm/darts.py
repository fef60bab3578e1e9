"""DartMinHash (Christiani, 2020): MinHash signatures of weighted sets.

Each element covers a region as wide as its weight and unbounded along the rank axis. The plane is
tiled with unit cells, and a cell's darts depend only on its hash, so all sets share the same darts.
Each dart maps to one coordinate of the signature, which keeps the lowest-ranked dart that hits the
set. Two sets agree on a coordinate with a probability equal to their weighted Jaccard similarity.
A set of n elements with k coordinates needs about n + k log k darts instead of n * k hashes.
"""

from math import exp, factorial, log

import numpy as np

from sparkmart.llm.text_arrays import GOLDEN_GAMMA, expand_ranges, splitmix64

NO_DART = np.uint64(2**64 - 1)
# A dart's rank is its cell index followed by this many random bits.
_FRACTION_BITS = 44
# Maps 16 random bits to the number of darts in a cell, which is Poisson-distributed with mean 1.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([exp(-1) / factorial(n) for n in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)
# Signatures are computed in batches of about this many darts so that they fit in the CPU cache.
_DARTS_PER_BATCH = 2**14


def dart_signatures(
    offsets: np.ndarray, elements: np.ndarray, weights: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Return one row of minimum dart ranks per set. Empty sets are filled with `NO_DART`.

    `elements` are 64-bit hashes with positive `weights`. Consecutive `offsets` delimit each set.
    """
    sizes = np.diff(offsets)
    total_weights = np.bincount(expand_ranges(sizes)[0], weights, len(sizes))
    signatures = np.full((len(sizes), n_hashes), NO_DART)
    start_cells = np.zeros_like(sizes)
    # The first pass fills every coordinate for most sets. The rest get extra, smaller passes.
    pending = np.flatnonzero(total_weights)
    n_darts = n_hashes * (log(n_hashes) + 1)
    while len(pending):
        cell_counts = np.ceil(n_darts / total_weights[pending]).astype(np.int64)
        batch_ids = np.cumsum(cell_counts * sizes[pending]) // _DARTS_PER_BATCH
        for batch in np.split(
            np.arange(len(pending)), np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            idx_in_batch, idx_in_set = expand_ranges(sizes[pending[batch]])
            set_idx = pending[batch][idx_in_batch]
            element_idx = offsets[set_idx] + idx_in_set
            hit_idx, dart_hash, rank = _generate_darts(
                elements[element_idx],
                weights[element_idx],
                start_cells[set_idx],
                cell_counts[batch][idx_in_batch],
            )
            coordinate = (dart_hash >> np.uint64(32)).astype(np.int64) * n_hashes >> 32
            np.minimum.at(
                signatures.reshape(-1), set_idx[hit_idx] * n_hashes + coordinate, rank
            )
        start_cells[pending] += cell_counts
        pending = pending[(signatures[pending] == NO_DART).any(axis=1)]
        n_darts = 2 * n_hashes
    return signatures


def _generate_darts(
    elements: np.ndarray,
    weights: np.ndarray,
    start_cells: np.ndarray,
    cell_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the element index, hash and rank of each dart hitting an element in its cell range."""
    element_idx, strip = expand_ranges(np.ceil(weights).astype(np.int64))
    strip_hash = splitmix64(
        splitmix64(elements)[element_idx] + strip.astype(np.uint64) * GOLDEN_GAMMA
    )
    strip_idx, cell_rank = expand_ranges(cell_counts[element_idx])
    cell_rank = (cell_rank + start_cells[element_idx][strip_idx]).astype(np.uint64)
    cell_hash = splitmix64(strip_hash[strip_idx] + cell_rank * GOLDEN_GAMMA)
    cell_idx, dart_idx = expand_ranges(
        _POISSON_LOOKUP[cell_hash.astype(np.uint16)].astype(np.int64)
    )
    random_bits = splitmix64(
        cell_hash[cell_idx] + dart_idx.astype(np.uint64) * GOLDEN_GAMMA
    )
    rank = cell_rank[cell_idx] << np.uint64(_FRACTION_BITS) | random_bits >> np.uint64(
        64 - _FRACTION_BITS
    )
    dart_hash = splitmix64(random_bits)
    strip_idx = strip_idx[cell_idx]
    is_hit = (
        dart_hash.astype(np.uint32)
        < ((weights[element_idx] - strip) * 2**32)[strip_idx]
    )
    return element_idx[strip_idx[is_hit]], dart_hash[is_hit], rank[is_hit]
