"""Tests for tokenization and sequence packing: exact round trip, minimal padding, balanced cost."""

import os
from collections import Counter
from pathlib import Path
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sparkmart.llm import jobs
from sparkmart.llm.packing import PackingConfig, Segment, pack_balanced, pack_documents
from sparkmart.llm.tokenizing import Encoder
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows, final_plan, collect_row_counts

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    " ",
    "　",
    "\x85",
    "'s",
    "'",
    ".",
    "!",
    "a",
    "Zé",
    "7",
]


@pytest.fixture(scope="module")
def models() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR doesn't name the folder of the tokenizers")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(models, name):
    tokenizer_json = (models / name).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = Encoder(tokenizer_json)
    fragments = st.sampled_from([*EDGE_CASE_FRAGMENTS, "<|endoftext|>"]) | st.text(
        max_size=3
    )

    @settings(deadline=None, max_examples=300, database=None)
    @given(st.lists(st.lists(fragments, max_size=20).map("".join), max_size=4))
    def assert_matches_tokenizer(texts):
        token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        actual = [
            token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_matches_tokenizer()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 50), max_size=40))
def test_packs_each_token_once_into_minimum_number_of_sequences(lengths):
    sequences = pack_balanced(lengths, PackingConfig(end_id=1, capacity=16))
    assert len(sequences) == -(-sum(lengths) // 16)
    assert all(
        0 < sum(segment.length for segment in segments) <= 16 for segments in sequences
    )
    positions = [
        (doc, start + i)
        for segments in sequences
        for doc, start, n in segments
        for i in range(n)
    ]
    assert sorted(positions) == [
        (doc, i) for doc, n in enumerate(lengths) for i in range(n)
    ]


def test_assigns_document_by_lowest_cost_not_most_free_space():
    first, second = pack_balanced(
        [7, 4, 4, 2], PackingConfig(end_id=1, capacity=10, attention_break_even=1)
    )
    assert first == [Segment(0, 0, 7)]
    assert second == [Segment(1, 0, 4), Segment(2, 0, 4), Segment(3, 0, 2)]


def test_balanced_packing_has_lower_cost_variance_than_sequential():
    rng = Random(1)
    config = PackingConfig(end_id=1, attention_break_even=512)
    lengths = [min(int(rng.lognormvariate(5, 0.8)), 1000) for _ in range(2000)]
    balanced_costs = [
        sum(config.cost(n) for *_, n in segments)
        for segments in pack_balanced(lengths, config)
    ]
    boundaries = np.union1d(np.cumsum(lengths), np.arange(0, sum(lengths), 2048))
    sequential_costs = np.bincount(
        boundaries[:-1] // 2048, config.cost(np.diff(boundaries))
    )[:-1]
    assert np.std(balanced_costs) < 0.7 * np.std(sequential_costs)


def test_packed_token_ids_match_source_documents(frame, models):
    tokenizer_path = str(models / "byte_bpe_50k.json")
    rows = [*EDGE_CASE_ROWS, *[(i, generate_text(i, 20 * i)) for i in range(30)]]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    docs_df = frame(DOCS_SCHEMA, *rows).coalesce(2)
    encoded = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for _, text in rows
    ]
    docs_df = with_clashing_columns(docs_df, "pieces", "sequence_id")
    sequences_df = pack_documents(
        docs_df, tokenizer_path, PackingConfig(end_id=1, pool_bytes=50_000)
    )
    assert "Exchange" not in final_plan(sequences_df)

    packed_tokens, checksums = Counter(), []
    for sequence in sequences_df.collect():
        token_ids, next_offset = np.frombuffer(sequence.token_ids, "<u4"), 0
        for doc_id, start, length, doc_tokens, offset in sequence.pieces:
            assert offset == next_offset
            segment, next_offset = (
                token_ids[offset : offset + length],
                next_offset + length,
            )
            packed_tokens.update(
                (doc_id, doc_tokens, *entry)
                for entry in enumerate(segment.tolist(), start)
            )
            checksums.append((sequence.sequence_id, offset, crc32(segment.tobytes())))
        assert next_offset == len(token_ids) == sequence.n_tokens <= 2048
    assert packed_tokens == Counter(
        (doc_id, len(token_ids), position, token_id)
        for (doc_id, _), token_ids in zip(rows, encoded)
        for position, token_id in enumerate(token_ids)
    )
    assert len({entry[:2] for entry in checksums}) == len(checksums)
    assert_rows(
        jobs.explode_segments(sequences_df).select(
            "sequence_id", "offset", "ids_crc32"
        ),
        checksums,
    )


def test_packing_is_independent_of_row_order_within_partition(frame, models):
    rows = [(i % 5, generate_text(i, 500)) for i in range(12)]
    forward_df, reversed_df = (
        frame(DOCS_SCHEMA, *ordering).coalesce(1) for ordering in (rows, rows[::-1])
    )
    assert collect_row_counts(
        jobs.build_training_sequences(forward_df)
    ) == collect_row_counts(jobs.build_training_sequences(reversed_df))


def test_empty_input_returns_no_sequences(frame, models):
    assert_rows(jobs.build_training_sequences(frame(DOCS_SCHEMA)), [])
