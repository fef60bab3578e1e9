"""Gap-weighted subsequence kernel on words (Lodhi et al., 2002) and its Nystrom approximation.

The kernel measures word similarity by shared character subsequences. A subsequence's weight decays
with each skipped character, so a word stays similar to variants with inserted characters.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sparkmart.llm.text_arrays import strings_to_bytes, expand_ranges

SUBSEQUENCE_CHARS, MOST_SKIPPED, DECAY = 4, 2, 0.7
# Subsequences are hashed to slot indices with this many bits.
_SLOT_BITS = 21
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Outside the Unicode range, so word boundaries never collide with a real character.
_BOUNDARY_MARKER = 0x110000
# Longer words are split into sliding windows of this length with 50% overlap.
_WINDOW_CHARS = 32
# Shorter words are padded with boundary markers.
_MIN_CHARS = 3
_WORDS_PER_BATCH = 1024


@dataclass(frozen=True)
class KernelFunction:
    """A weighted sum of landmark kernels, expanded into one weight per subsequence.

    Evaluation time is therefore independent of the number of landmarks.
    """

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def __call__(self, words: pa.Array) -> np.ndarray:
        """Return the score of each word, taking the maximum over windows for long words."""
        dense_weights = np.zeros(2**_SLOT_BITS, np.float32)
        dense_weights[self.slots] = self.weights
        scores = np.full(len(words), -np.inf, np.float32)
        for word_idx, slots, values in _iter_subsequence_features(words):
            np.maximum.at(scores, word_idx, (dense_weights[slots] * values).sum(axis=1))
        return scores.astype(np.float64) + self.bias


class NystromApproximation:
    """Nystrom approximation of the kernel, based on a small set of landmark words."""

    def __init__(self, landmarks: pa.Array):
        batches = list(_iter_subsequence_features(_first_window(landmarks)))
        self._slots = np.unique(
            np.concatenate([slots.ravel() for _, slots, _ in batches])
        )
        # Subsequences that occur in no landmark map to the last row, which stays zero.
        self._shares = np.zeros((len(self._slots) + 1, len(landmarks)), np.float32)
        self._row_of = np.full(2**_SLOT_BITS, len(self._slots), np.int32)
        self._row_of[self._slots] = np.arange(len(self._slots))
        for word_idx, slots, values in batches:
            np.add.at(self._shares, (self._row_of[slots], word_idx[:, None]), values)
        eigvals, eigvecs = np.linalg.eigh(self.kernel(landmarks))
        self._whitening = eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])

    def kernel(self, words: pa.Array) -> np.ndarray:
        """Return the word-by-landmark kernel matrix, normalised so identical words score 1."""
        matrix = np.zeros((len(words), self._shares.shape[1]))
        for word_idx, slots, values in _iter_subsequence_features(_first_window(words)):
            columns = zip(self._row_of[slots].T, values.T)
            matrix[word_idx] = sum(
                self._shares[rows] * value[:, None] for rows, value in columns
            )
        return matrix

    def features(self, words: pa.Array) -> np.ndarray:
        """Return feature vectors whose dot products approximate the kernel."""
        return self.kernel(words) @ self._whitening

    def function(self, weights: np.ndarray) -> KernelFunction:
        """Convert linear model weights over `features` (bias last) to a `KernelFunction`."""
        dual_coefs = (self._whitening @ weights[:-1]).astype(np.float32)
        return KernelFunction(
            self._slots, self._shares[:-1] @ dual_coefs, float(weights[-1])
        )


def iter_window_batches(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of equal-length windows as (word indices, boundary-padded code points)."""
    data, _ = strings_to_bytes(words)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
    stride = _WINDOW_CHARS // 2
    word_idx, window_idx = expand_ranges(np.maximum(-(-lengths // stride) - 1, 1))
    starts = (np.cumsum(lengths) - lengths)[word_idx] + stride * window_idx
    sizes = np.minimum(lengths[word_idx] - stride * window_idx, _WINDOW_CHARS)
    for size in np.flatnonzero(np.bincount(sizes)):
        indices = np.flatnonzero(sizes == size)
        for batch in np.split(
            indices, range(_WORDS_PER_BATCH, len(indices), _WORDS_PER_BATCH)
        ):
            padded = np.full(
                (len(batch), max(size, _MIN_CHARS) + 2), _BOUNDARY_MARKER, np.uint32
            )
            padded[:, 1 : size + 1] = code_points[starts[batch, None] + np.arange(size)]
            yield word_idx[batch], padded


def pattern_hashes(windows: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Return a 32-bit hash of the characters at `offsets` from each start position in each row."""
    n_starts = max(windows.shape[1] - offsets[-1], 0)
    hashes = np.zeros((len(windows), n_starts), np.uint32)
    for offset in offsets:
        hashes ^= hashes >> np.uint32(15)
        hashes += windows[:, offset : offset + n_starts]
        hashes *= _HASH_MULTIPLIER
    return hashes


def _iter_subsequence_features(
    words: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of L2-normalised sparse window vectors as (word indices, slots, values)."""
    positions = range(1, SUBSEQUENCE_CHARS + MOST_SKIPPED)
    patterns = [(0, *rest) for rest in combinations(positions, SUBSEQUENCE_CHARS - 1)]
    low_bits = np.uint32(32 - _SLOT_BITS)
    decays = DECAY ** np.arange(MOST_SKIPPED + 1, dtype=np.float32)
    for word_idx, windows in iter_window_batches(words):
        # The low bits of each key store the number of skipped characters.
        keys = [
            pattern_hashes(windows, offsets) >> low_bits << low_bits
            | np.uint32(offsets[-1] + 1 - SUBSEQUENCE_CHARS)
            for offsets in patterns
        ]
        keys = np.sort(np.hstack(keys), axis=1)
        slots = keys >> low_bits
        values = decays[keys.astype(np.uint8)]
        is_run_start = np.ones(slots.shape, bool)
        is_run_start[:, 1:] = slots[:, 1:] != slots[:, :-1]
        run_starts = np.flatnonzero(is_run_start)
        squares = np.add.reduceat(values.ravel(), run_starts) ** 2
        norms = np.sqrt(np.bincount(run_starts // slots.shape[1], squares)).astype(
            np.float32
        )
        yield word_idx, slots, values / norms[:, None]


def _first_window(words: pa.Array) -> pa.Array:
    return pc.utf8_slice_codeunits(words, 0, _WINDOW_CHARS)
