"""Tests for mixing data sources according to target weights."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from sparkmart.llm import jobs
from sparkmart.llm.mixing import (
    mix_sources,
    explode_epochs,
    word_count,
    type_token_ratio,
)
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    runs_python,
    with_clashing_columns,
)
from tests.support import assert_rows, collect_row_counts

SIZED_DOCS_SCHEMA = "doc_id bigint, source string, size int, quality double"
WEIGHTS_SCHEMA = "source string, weight int"


def run_mix_sources(docs_df, weights_df, **options):
    return mix_sources(docs_df, weights_df, col("size"), col("quality"), **options)


def test_targets_are_capped_redistributed_and_filled_with_full_epochs_first(
    frame, any_size
):
    counts = {"hot": 800, "small": 10, "middle": 80, None: 100, "unweighted": 10}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs_df = frame(
        SIZED_DOCS_SCHEMA, *[(i, source, 10, 1.0) for i, source in enumerate(sources)]
    )
    weights_df = frame(
        WEIGHTS_SCHEMA,
        ("hot", 3),
        ("small", 9),
        ("middle", 2),
        (None, 1),
        ("absent", 5),
    )
    # "small" hits its cap immediately; "middle" only after the excess from "small" is redistributed.
    targets = {"small": 300, "middle": 2400, "hot": 5475, None: 1825, "unweighted": 0}
    copies_by_source = defaultdict(list)
    for row in run_mix_sources(docs_df, weights_df).collect():
        assert row.target == pytest.approx(targets[row.source])
        copies_by_source[row.source].append(row.copies)
    for source, copies in copies_by_source.items():
        assert len(copies) == counts[source] and max(copies) - min(copies) <= 1
        assert abs(10 * sum(copies) - targets[source]) <= 5


def test_sampling_is_quality_weighted_and_independent_of_partitioning(frame):
    quality_scores = [1.0, 4.0, 0.0, None, float("nan")]
    docs_df = frame(
        SIZED_DOCS_SCHEMA,
        *[(i, "web", 1, quality_scores[i % 5]) for i in range(10_000)],
    )
    weights_df = frame(WEIGHTS_SCHEMA, ("web", 1))
    sample, repartitioned_sample = (
        collect_row_counts(
            run_mix_sources(df, weights_df, budget_share=0.04)
            .where("copies = 1")
            .select("doc_id")
        )
        for df in (docs_df, docs_df.repartition(5))
    )
    n_low_quality, n_high_quality, *zero_weight_counts = (
        sum(i % 5 == group for (i,) in sample) for group in range(5)
    )
    assert (
        sample == repartitioned_sample
        and n_low_quality + n_high_quality == 400
        and not any(zero_weight_counts)
    )
    assert 3 < n_high_quality / n_low_quality < 4.6


def test_edge_case_rows_are_repeated_once_per_epoch(frame):
    docs_df = frame(DOCS_SCHEMA, *EDGE_CASE_ROWS).withColumn(
        "source", lit(None).cast("string")
    )
    docs_df = with_clashing_columns(docs_df, "origin", "copies", "target")
    weights_df = frame(WEIGHTS_SCHEMA, (None, 1))
    mixed_df = mix_sources(
        docs_df, weights_df, word_count(), type_token_ratio(), budget_share=9
    )
    n_words = sum(len((text or "").encode().split()) for _, text in EDGE_CASE_ROWS)
    assert_rows(
        mixed_df.select("source_size", "target", "key").distinct(),
        [(n_words, 3 * n_words, "kept")],
    )
    assert_rows(explode_epochs(mixed_df).select("doc_id", "text"), 3 * EDGE_CASE_ROWS)
    assert not runs_python(mixed_df)


def test_empty_input(frame):
    assert_rows(run_mix_sources(frame(SIZED_DOCS_SCHEMA), frame(WEIGHTS_SCHEMA)), [])


def test_round_robin_weights_follow_code_point_order_with_nulls_last(frame):
    sorted_sources = ["", "B", "a", "src10", "src2", "～", "𝒳", None]
    docs_df = frame("source string", *[(source,) for source in 2 * sorted_sources])
    assert_rows(
        jobs.round_robin_weights(docs_df), zip(sorted_sources, [1, 2, 3, 1, 2, 3, 1, 2])
    )
