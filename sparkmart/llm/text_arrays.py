"""Vectorised text operations that process a task's input in blocks of bounded size."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

BLOCK_BYTES = 2**20
# 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Parts:
    """Flattened words or lines of several texts, in order. `owner` holds each part's text index."""

    strings: pa.Array
    owner: np.ndarray
    n_texts: int

    def total(self, values: np.ndarray | None = None) -> np.ndarray:
        """Count the parts in each text, or sum `values` (one per part) by text if given."""
        return np.bincount(self.owner, values, self.n_texts)

    def different(self) -> np.ndarray:
        """Count the distinct parts in each text."""
        text_idx, _ = unique_pairs(self.owner, factorize(self.strings))
        return np.bincount(text_idx, minlength=self.n_texts)

    def where(self, condition: pa.Array) -> "Parts":
        """Return the parts for which `condition` is true."""
        mask = condition.to_numpy(zero_copy_only=False)
        return Parts(self.strings.filter(condition), self.owner[mask], self.n_texts)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from `func`, which maps a block of texts to one value per text."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        use_system_memory_pool()
        for texts in batches:
            yield pa.concat_arrays(
                [func(block) for _, block in iter_text_blocks(texts, block_bytes)]
            )
        release_memory()

    return arrow_udf(process_batches, return_type)


def use_system_memory_pool() -> None:
    """Use the system allocator in this worker, since Arrow's own pool retains most freed memory."""
    pa.set_memory_pool(pa.system_memory_pool())


def release_memory() -> None:
    """Release unused memory at the end of a task so that an idle worker doesn't retain it."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[int, pa.Array]]:
    """Yield (start index, block) pairs, with about `block_bytes` of whole texts per block.

    Nulls are replaced with empty strings.
    """
    texts = texts.fill_null("")
    sizes = pc.binary_length(texts).to_numpy()
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // block_bytes)) + 1
    for start, end in zip([0, *starts], [*starts, len(texts)]):
        yield start, texts[start:end]


def strings_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and the offsets that delimit them."""
    if len(strings) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = (binary := strings.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets. The inverse of `strings_to_bytes`."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64))
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def byte_lookup_table(byte_values: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for each byte in `byte_values`."""
    return np.isin(np.arange(256), list(byte_values))


def count_bytes(texts: pa.Array, byte_values: bytes) -> np.ndarray:
    """Count the bytes in each text that are in `byte_values`."""
    data, offsets = strings_to_bytes(texts)
    return np.diff(
        np.searchsorted(np.flatnonzero(byte_lookup_table(byte_values)[data]), offsets)
    )


def split_words(texts: pa.Array) -> Parts:
    """Split texts on ASCII whitespace, dropping empty strings."""
    words = _flatten_to_parts(pc.ascii_split_whitespace(texts))
    return words.where(pc.not_equal(words.strings, ""))


def split_nonblank_lines(texts: pa.Array) -> Parts:
    """Split texts into lines, dropping blank ones."""
    lines = _flatten_to_parts(pc.split_pattern(texts, "\n"))
    return lines.where(pc.not_equal(pc.ascii_ltrim_whitespace(lines.strings), ""))


def factorize(values: pa.Array) -> np.ndarray:
    """Encode values as zero-based integer codes, with one code per distinct value."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Apply `factorize` to pairs of integer codes."""
    return factorize(pa.array(first << 32 | second))


def unique_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pairs of 32-bit integers in sorted order."""
    pairs = first.astype(np.int64) << 32 | second
    pairs.sort()
    pairs = pairs[np.append(pairs[:-1] != pairs[1:], True)[: len(pairs)]]
    return (pairs >> 32).astype(np.int32), pairs.astype(np.uint32)


def expand_ranges(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand each size to `range(size)`, returning flat arrays of range indices and positions."""
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    return range_idx, np.arange(len(range_idx)) - (np.cumsum(sizes) - sizes)[range_idx]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64, a bijection on 64-bit integers whose output bits appear independent."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty string, reading it in 8-byte chunks."""
    data, offsets = strings_to_bytes(strings)
    lengths = np.diff(offsets)
    string_idx, chunk_idx = expand_ranges((lengths + 7) // 8)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    excess_bits = 8 * np.maximum(8 * (chunk_idx + 1) - lengths[string_idx], 0)
    chunks = uint64_view[offsets[string_idx] + 8 * chunk_idx] << excess_bits.astype(
        np.uint64
    )
    chunk_hashes = splitmix64(chunks ^ splitmix64(chunk_idx << 8 | excess_bits))
    return np.add.reduceat(chunk_hashes, np.flatnonzero(chunk_idx == 0))


def _flatten_to_parts(lists: pa.Array) -> Parts:
    sizes = pc.list_value_length(lists).to_numpy()
    return Parts(lists.flatten(), np.repeat(np.arange(len(lists)), sizes), len(lists))
