"""End-to-end tests for the corpus pipeline stages, using synthetic documents."""

import os
from collections import Counter
from unittest.mock import patch

import pytest

import corpus_pipeline
from sparkmart.plans.inputs import input_path
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    replace_words,
    generate_text,
    with_clashing_columns,
)

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR"
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def run(spark, input_dir, docs_df, labels_df):
    """Run the pipeline and return each stage's input rows and the final output rows."""
    docs_df.write.parquet(input_path(input_dir, "documents"))
    labels_df.write.parquet(input_path(input_dir, "labels"))
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def record_and_run(session, df, sf_dir):
            assert df.dtypes == docs_df.dtypes
            stage_inputs[name] = df.collect()
            return stage(session, df, sf_dir)

        return name, record_and_run

    with patch.object(
        corpus_pipeline, "STAGES", [spy_on_stage(*s) for s in corpus_pipeline.STAGES]
    ):
        return stage_inputs, corpus_pipeline.run(spark, str(input_dir)).collect()


def test_pipeline_applies_every_stage(spark, frame, tmp_path):
    texts = {i: generate_text(i) for i in range(120)}
    toxic_ids = set(range(0, 120, 4))
    texts |= {
        i: replace_words(replace_words(texts[i], 3, word="nitwit"), 40, word="buffoon")
        for i in toxic_ids
    }
    texts[200] = texts[1]
    texts[201] = f"{generate_text(201)}\n{replace_words(texts[2], 7)}"
    # Same words as document 3 with different line breaks, so only near-dedup catches it.
    texts[202] = texts[3].replace(". ", ".\n")
    rows = [
        (doc_id, text, None, ["a", "b", None][index % 3], text and len(text) or None)
        for index, (doc_id, text) in enumerate([*texts.items(), *EDGE_CASE_ROWS[:-2]])
    ]
    docs_df = with_clashing_columns(
        frame(DOCUMENTS_SCHEMA, *rows), "given", "copies", "n_removed"
    )
    labels_df = frame(
        "doc_id bigint, toxic int", *[(i, int(i in toxic_ids)) for i in range(100)]
    )
    stage_inputs, segments = run(spark, tmp_path, docs_df, labels_df)

    doc_ids = {
        name: Counter(row.doc_id for row in rows) for name, rows in stage_inputs.items()
    }
    assert set(doc_ids["toxicity"] - doc_ids["line_dedup"]) == toxic_ids
    assert set(doc_ids["line_dedup"] - doc_ids["near_dedup"]) == {200, 2**62}
    assert set(doc_ids["near_dedup"] - doc_ids["mixing"]) == {202, -5, -4, -3}
    deduped_row = next(row for row in stage_inputs["mixing"] if row.doc_id == 201)
    assert (deduped_row.text, deduped_row.n_chars) == (
        generate_text(201),
        len(generate_text(201)),
    )
    assert doc_ids["packing"] - doc_ids["mixing"] and set(doc_ids["packing"]) < set(
        doc_ids["mixing"]
    )
    assert {row[5:] for row in stage_inputs["packing"]} == {("kept",) * 13}
    assert (
        Counter(segment.doc_id for segment in segments if segment.start == 0)
        == doc_ids["packing"]
    )


def test_empty_input_returns_no_segments(spark, frame, tmp_path):
    _, segments = run(
        spark, tmp_path, frame(DOCUMENTS_SCHEMA), frame("doc_id bigint, toxic int")
    )
    assert segments == []
