"""Tests for exact deduplication and document fingerprints."""

import pytest

from sparkmart.llm import jobs
from sparkmart.llm.exact_dedup import (
    FingerprintConfig,
    drop_exact_duplicates,
    exact_duplicate_groups,
    compute_fingerprints,
)
from sparkmart.plans import equivalent_sql
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, assert_rows, collect_row_counts


def test_fingerprint_is_independent_of_chunk_size(frame):
    docs_df = frame(DOCS_SCHEMA, *EDGE_CASE_ROWS)
    unchunked_df, chunked_df = (
        compute_fingerprints(docs_df, FingerprintConfig(chunk_bytes=size))
        for size in (2**20, 7)
    )
    assert collect_row_counts(unchunked_df) == collect_row_counts(chunked_df)
    assert unchunked_df.select("fingerprint").distinct().count() == len(
        {t or "" for _, t in EDGE_CASE_ROWS}
    )


@pytest.mark.parametrize("fold_case", [False, True])
def test_fingerprint_collisions_do_not_merge_distinct_texts(frame, fold_case):
    texts = [
        f"{generate_text(1, 9)}{suffix}" for suffix in ("ae", "ae", "AE", "ä", "Ä", "Ä")
    ] + [None, ""]
    keys = [(text or "").encode() for text in texts]
    keys = [key.lower() for key in keys] if fold_case else keys
    max_id_by_key = {key: i for i, key in enumerate(keys)}
    # Both hash bases are even, so with modulus 2 only the first byte affects the fingerprint.
    weak_config = FingerprintConfig(fold_case, chunk_bytes=5, modulus=2)
    expected = [
        (i, max_id_by_key[key], keys.count(key), i == max_id_by_key[key])
        for i, key in enumerate(keys)
    ]
    assert_rows(
        exact_duplicate_groups(frame(DOCS_SCHEMA, *enumerate(texts)), weak_config),
        expected,
    )


def test_keeps_one_row_per_text_with_edge_case_input(frame, any_size):
    duplicate_rows = [(i, "one id") for i in range(300)]
    docs_df = with_clashing_columns(
        frame(DOCS_SCHEMA, *EDGE_CASE_ROWS, *duplicate_rows), "chunk", "start"
    )
    deduped_df = drop_exact_duplicates(docs_df)
    dropped_rows = [(None, None), (-2, "two texts"), (-2, "one id")]
    assert deduped_df.columns == docs_df.columns
    assert_rows(
        deduped_df.select("doc_id", "text"),
        {*EDGE_CASE_ROWS, duplicate_rows[-1]} - set(dropped_rows),
    )


def test_empty_input(frame):
    assert_rows(exact_duplicate_groups(frame(DOCS_SCHEMA)), [])


def test_matches_equivalent_sql_on_sample_data(spark, inputs):
    job = jobs.exact_duplicates
    input_dir = inputs["given"]
    assert_matches_sql(job(spark, input_dir), equivalent_sql(job), input_dir)
