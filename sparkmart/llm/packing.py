"""Pack documents into training sequences with minimal padding and balanced compute cost."""

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparkmart.llm.text_arrays import (
    iter_text_blocks,
    release_memory,
    use_system_memory_pool,
)
from sparkmart.llm.tokenizing import Encoder

ID_BYTES = 4


@dataclass(frozen=True)
class PackingConfig:
    """Sequence format and training cost model used for packing."""

    end_id: int
    """Token id appended to every document."""
    capacity: int = 2048
    attention_break_even: int = 12_288
    """Length at which attention cost equals all other compute, about six times the hidden size."""
    pool_bytes: int = 2**22
    """Bytes of text packed at a time. Bounds memory usage per task."""

    def cost(self, length: int) -> float:
        """Return a segment's linear plus quadratic cost, assuming no cross-segment attention."""
        return length + length * length / self.attention_break_even


class Segment(NamedTuple):
    """A span of `length` tokens at offset `start` in the document at index `document`."""

    document: int
    start: int
    length: int


def pack_documents(
    docs: DataFrame, tokenizer_file: str, config: PackingConfig
) -> DataFrame:
    """Pack documents into one row per sequence: sequence_id, n_tokens, cost, token_ids and pieces.

    `token_ids` holds little-endian unsigned 32-bit ids. `pieces` records each segment's doc_id,
    start, length, doc_tokens and offset in the sequence. Each partition is packed locally, one
    block at a time, so there is no shuffle and each block needs less than one sequence of
    padding. Partitions are sorted first so that task retries produce the same sequences.

    A null or empty text yields only the end token. Duplicate rows are each packed, as dataset
    mixing requires. `tokenizer_file` is a `tokenizers` model that only the driver needs to read.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    id_type = docs.select("doc_id").dtypes[0][1]
    schema = StructType.fromDDL(
        "n_tokens long, cost double, token_ids binary, pieces "
        f"array<struct<doc_id {id_type}, start long, length long, doc_tokens long, offset long>>"
    )
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        use_system_memory_pool()
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_json)
            for block_start, texts in iter_text_blocks(
                batch.column(1), config.pool_bytes
            ):
                doc_ids = batch.column(0)[
                    block_start : block_start + len(texts)
                ].to_pylist()
                sequences = _build_sequences(doc_ids, *encoder.encode(texts), config)
                yield pa.RecordBatch.from_pylist(list(sequences), arrow_schema)
                release_memory()
        del encoder
        release_memory()

    sorted_docs = docs.select("doc_id", "text").sortWithinPartitions("doc_id", "text")
    sequence_id = monotonically_increasing_id().alias("sequence_id")
    return sorted_docs.mapInArrow(pack_partition, schema).select(sequence_id, "*")


def pack_balanced(lengths: Sequence[int], config: PackingConfig) -> list[list[Segment]]:
    """Bin-pack documents of the given lengths into the minimum number of sequences.

    Documents are assigned longest first to the lowest-cost sequence with enough space. If none has
    enough, the document is split to fill the emptiest sequence and the remainder is requeued.
    Ties are broken by the lowest document and sequence index.
    """
    queue = [(-length, doc_idx, 0) for doc_idx, length in enumerate(lengths) if length]
    heapify(queue)
    sequences = [[] for _ in range(-(-sum(lengths) // config.capacity))]
    size_heap = [(0, 0.0, seq_idx) for seq_idx in range(len(sequences))]
    cost_heap = []
    while queue:
        negated_length, doc_idx, start = heappop(queue)
        remaining = -negated_length
        # Lengths never increase, so a sequence with enough space now still has enough when popped.
        while size_heap and size_heap[0][0] + remaining <= config.capacity:
            size, cost, seq_idx = heappop(size_heap)
            heappush(cost_heap, (cost, seq_idx, size))
        if cost_heap:
            cost, seq_idx, size = heappop(cost_heap)
        else:
            size, cost, seq_idx = heappop(size_heap)
        length = min(remaining, config.capacity - size)
        sequences[seq_idx].append(Segment(doc_idx, start, length))
        heappush(size_heap, (size + length, cost + config.cost(length), seq_idx))
        if length < remaining:
            heappush(queue, (length - remaining, doc_idx, start + length))
    return sequences


def _build_sequences(
    doc_ids: list, token_ids: np.ndarray, doc_offsets: np.ndarray, config: PackingConfig
) -> Iterator[dict]:
    terminated_ids = np.insert(token_ids, doc_offsets[1:], config.end_id).astype(
        "<u4", copy=False
    )
    doc_starts = (doc_offsets + np.arange(len(doc_offsets))).tolist()
    lengths = (np.diff(doc_offsets) + 1).tolist()
    for sequence in pack_balanced(lengths, config):
        pieces, token_chunks, offset = [], [], 0
        for doc_idx, start, length in sequence:
            pieces.append((doc_ids[doc_idx], start, length, lengths[doc_idx], offset))
            token_chunks.append(
                terminated_ids[doc_starts[doc_idx] + start :][:length].tobytes()
            )
            offset += length
        cost = sum(config.cost(segment.length) for segment in sequence)
        yield {
            "n_tokens": offset,
            "cost": cost,
            "token_ids": b"".join(token_chunks),
            "pieces": pieces,
        }
