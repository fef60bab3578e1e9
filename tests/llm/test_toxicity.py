"""Tests for the string kernel and toxicity model, using synthetic texts with injected insults."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from sparkmart.llm import jobs
from sparkmart.llm.corpus import sample_documents, limit_by_bytes
from sparkmart.llm.string_kernel import (
    DECAY,
    MOST_SKIPPED,
    SUBSEQUENCE_CHARS,
    NystromApproximation,
)
from sparkmart.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    replace_words,
    generate_text,
    with_clashing_columns,
    words,
)
from tests.support import assert_rows

INSULTS = ["blockhead", "nitwit", "scoundrel", "buffoon", "dimwitted"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def kernel(left, right):
    def extract_subsequences(word):
        padded, weights = f"^{word}^", Counter()
        for indices in combinations(range(len(padded)), SUBSEQUENCE_CHARS):
            if (
                n_skipped := indices[-1] - indices[0] + 1 - SUBSEQUENCE_CHARS
            ) <= MOST_SKIPPED:
                weights["".join(padded[i] for i in indices)] += DECAY**n_skipped
        return {
            key: value / np.linalg.norm(list(weights.values()))
            for key, value in weights.items()
        }

    left_features = extract_subsequences(left)
    right_features = extract_subsequences(right)
    return sum(
        value * right_features.get(key, 0) for key, value in left_features.items()
    )


def test_kernel_and_nystrom_features_match_reference():
    landmarks = ["nitwit", "banana", "größe", "aaaaaa"]
    variants = ["nitxwit", "bananas", "größer", "aaa"]
    nystrom = NystromApproximation(pa.array(landmarks))
    expected = np.array(
        [[kernel(word, landmark) for landmark in landmarks] for word in variants]
    )
    features = nystrom.features(pa.array(variants))
    landmark_features = nystrom.features(pa.array(landmarks))
    assert nystrom.kernel(pa.array(variants)) == pytest.approx(expected, abs=1e-5)
    assert features @ landmark_features.T == pytest.approx(expected, abs=1e-5)
    decision_fn = nystrom.function(np.array([1.0, -2.0, 0.5, 3.0, 0.25]))
    assert decision_fn(pa.array(variants)) == pytest.approx(
        features @ [1, -2, 0.5, 3] + 0.25, abs=1e-5
    )


@pytest.fixture(scope="module")
def model(frame):
    """Train a toxicity model on sentences where every third one contains an insult."""
    sentences = [generate_text(i, 8) for i in range(900)]
    for i in range(0, 900, 3):
        sentences[i] = replace_words(
            sentences[i], Random(i).randrange(7), word=INSULTS[i % 5]
        )
    labels_df = frame(
        LABELS_SCHEMA,
        *[(i, int(i % 3 == 0)) for i in range(900)],
        (-1, None),
        (None, 0),
    )
    return train_toxicity(
        frame(DOCS_SCHEMA, *enumerate(sentences), *EDGE_CASE_ROWS), labels_df
    )


def test_detects_obfuscated_insults(frame, model):
    spellings = ["NITWIT!", "block.head", "b-u-f-f-o-o-n", "n i t w i t"]
    spellings += ["scounxdrel", "dimwiitted"]
    toxic_texts = [
        replace_words(generate_text(1000 + i, 8), 3, word=word)
        for i, word in enumerate(spellings)
    ]
    clean_texts = [generate_text(2000 + i, 8) for i in range(200)]
    filtered_df = drop_toxic(
        frame(DOCS_SCHEMA, *enumerate(clean_texts + toxic_texts)), model
    )
    assert_rows(filtered_df, enumerate(clean_texts))


def test_score_depends_only_on_full_document_text(frame, model):
    long_text = EDGE_CASE_ROWS[-2][1]
    docs_df = with_clashing_columns(
        frame(DOCS_SCHEMA, *EDGE_CASE_ROWS, (1, f"{long_text} nitwit"))
    )
    scores = [
        tuple(row)
        for row in score_toxicity(docs_df, model).select("text", "score").collect()
    ]
    assert len(scores) == len(EDGE_CASE_ROWS) + 1
    for text, score in scores:
        assert (
            0 <= score <= 1 and score == model.scores(pa.array([text or ""]))[0].as_py()
        )
    assert (
        dict(scores)[None] < 0.5
        and dict(scores)[f"{long_text} nitwit"] > dict(scores)[long_text]
    )


def test_held_out_accuracy_on_sample_dataset(spark, inputs):
    labels_df = jobs.read_table(spark, inputs["given"], "labels")
    held_out_df = (
        jobs.toxicity_scores(spark, inputs["given"])
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    confusion = Counter((row.toxic, row.predicted) for row in held_out_df.collect())
    assert (
        confusion[1, 1] >= 5 * confusion[1, 0]
        and confusion[0, 0] >= 50 * confusion[0, 1]
    )
    assert confusion[1, 1]


def test_training_sample_respects_limits_regardless_of_partitioning(frame):
    texts = [" ".join(words(i, i)) for i in range(300)]
    docs_df = frame(DOCS_SCHEMA, *enumerate(texts))
    assert sample_documents(docs_df, docs_df, 40).count() == 40
    sample, repartitioned_sample = (
        sorted(
            row.text
            for row in limit_by_bytes(sample_documents(df, df, 40), 9000).collect()
        )
        for df in (docs_df, docs_df.repartition(3))
    )
    assert (
        sample == repartitioned_sample
        and set(sample) < set(texts)
        and 8000 < len("".join(sample).encode()) <= 9000
    )


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 1), (2, 0)]])
def test_keeps_all_documents_when_training_data_is_insufficient(frame, labels):
    docs_df = frame(DOCS_SCHEMA, (1, "nitwit"), (2, None))
    model = train_toxicity(docs_df, frame(LABELS_SCHEMA, *labels))
    assert drop_toxic(docs_df, model).count() == 2
    assert_rows(score_toxicity(frame(DOCS_SCHEMA), model), [])
