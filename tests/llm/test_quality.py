"""Tests for the quality rules and classifier. The low-quality samples here are synthetic."""

from base64 import b64encode
from collections import Counter
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from sparkmart.llm import jobs
from sparkmart.llm.quality_classifier import (
    estimate_prior,
    score_quality,
    train_quality,
)
from sparkmart.llm.quality_rules import apply_quality_rules
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    generate_text,
    with_clashing_columns,
    words,
)
from tests.support import assert_rows

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_counts(text):
    tokens = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(tokens) < 50 or 100 * n_repeated > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_counts_match_python_reference(frame):
    rng, fragments = Random(1), [
        "a",
        "b ",
        "é ",
        "#|",
        "\n",
        " ",
        "\r\n",
        "\x1c",
        "\x0c",
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=i))) for i in range(300)
    ] + EDGE_CASE_ROWS
    result_df = apply_quality_rules(
        with_clashing_columns(frame(DOCS_SCHEMA, *rows), "N_WORDS", "reason")
    )
    expected = [(doc_id, *expected_counts(text), "kept") for doc_id, text in rows]
    assert_rows(result_df.select("doc_id", *COUNT_COLUMNS, "`a.b`"), expected)
    assert result_df.where("base_failed AND kept").isEmpty()


def test_rejects_repetitive_and_incompressible_texts_at_any_length(frame):
    def make_noise(n_words):
        return " ".join(
            b64encode(Random(i).randbytes(30)).decode() for i in range(n_words)
        )

    def make_boilerplate(n_words):
        return " ".join(f"{'placeholder' * 4}{i}" for i in range(n_words))

    reasons = {generate_text(1, n_words): None for n_words in (50, 500, 50_000)}
    reasons |= {make_noise(n_words): "incompressible" for n_words in (60, 5000)}
    reasons |= {make_boilerplate(n_words): "repetitive" for n_words in (60, 5000)}
    reasons[f"{make_noise(500)} {make_boilerplate(500)}"] = "chunks out of band"
    reasons |= {
        generate_text(1, 49): "too few words",
        f"{generate_text(1, 30)} " * 2: "repeated words",
    }
    result_df = apply_quality_rules(frame(DOCS_SCHEMA, *enumerate(reasons)))
    expected = [
        (i, reason, reason is None) for i, reason in enumerate(reasons.values())
    ]
    assert_rows(result_df.select("doc_id", "reason", "kept"), expected)


@pytest.mark.parametrize("n_near_copies", [0, 600])
def test_compression_thresholds_adapt_to_corpus(frame, n_near_copies):
    def make_symbol_spam(n_words):
        symbols = Random(1).choices("#$%&*", k=n_words)
        return " ".join(
            word + 3 * symbol for word, symbol in zip(words(1, n_words), symbols)
        )

    def make_menu(n_words):
        return " | ".join(Random(1).choices(words(1, 60), k=n_words)).replace(
            " | ", "| "
        )

    def make_gibberish(n_words):
        return " ".join(
            "".join(Random(i).choices(ascii_lowercase, k=6)) for i in range(n_words)
        )

    reasons = {generate_text(i, int(60 * 1.01**i)): None for i in range(400)}
    reasons |= {f"{generate_text(-1, 300)} {i}": None for i in range(n_near_copies)}
    reasons |= {
        make_text(n_words): "repetitive"
        for make_text in (make_symbol_spam, make_menu)
        for n_words in (300, 1500)
    }
    reasons |= {make_gibberish(n_words): "incompressible" for n_words in (300, 1500)}
    docs_df = frame(
        DOCS_SCHEMA,
        *enumerate(reasons),
        (-1, f"{generate_text(1, 2000)} {make_gibberish(300)} {make_menu(400)}"),
    )
    expected = [*enumerate(reasons.values()), (-1, "chunks out of band")]
    assert_rows(apply_quality_rules(docs_df).select("doc_id", "reason"), expected)


def test_compression_filter_rejects_low_quality_text_missed_by_base_rules(
    spark, inputs
):
    labels_df = jobs.read_table(spark, inputs["given"], "labels")
    passed_df = jobs.quality_verdicts(spark, inputs["given"]).where("NOT base_failed")
    results = passed_df.join(labels_df, "doc_id").collect()
    assert np.mean([row.kept for row in results if row.quality == 1]) >= 0.98
    assert np.mean([row.kept for row in results if row.quality == 0]) <= 0.4


@pytest.mark.parametrize("prior", [0.3, 0.85])
def test_estimates_class_prior_from_ranks(prior):
    rng = np.random.default_rng(1)
    n_positive = int(20_000 * prior)
    unlabeled_scores = np.append(
        rng.normal(0, 1, n_positive), rng.normal(-4, 1, 20_000 - n_positive)
    )
    assert estimate_prior(rng.normal(0, 1, 20_000), unlabeled_scores) == pytest.approx(
        prior, abs=0.02
    )


def test_detects_low_quality_text_without_negative_labels(frame):
    def make_text(i):
        tokens = words(i, 60 + i % 90)
        low_quality_texts = [
            " | ".join(tokens),
            "!! ".join(tokens).upper(),
            " ".join(sorted(tokens[:5] * 20)),
        ]
        return (
            low_quality_texts[i % 10] if i % 10 < 3 else generate_text(i, len(tokens))
        )

    docs_df = with_clashing_columns(
        frame(DOCS_SCHEMA, *[(i, make_text(i)) for i in range(1200)], *EDGE_CASE_ROWS)
    )
    model = train_quality(
        docs_df, docs_df.where("doc_id BETWEEN 0 AND 599 AND doc_id % 10 >= 3"), 1000
    )
    scores = score_quality(docs_df, model).select("doc_id", "score").collect()
    eval_scores = [(i, score) for i, score in scores if i in range(600, 1200)]
    assert model.prior == pytest.approx(0.7, abs=0.05)
    assert (
        np.mean([(score >= 0.7) == (i % 10 >= 3) for i, score in eval_scores]) >= 0.98
    )
    assert len(scores) == 1200 + len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )


def test_accounts_for_all_unlabeled_documents_with_small_trusted_sample(frame):
    clean_texts = [generate_text(i, 60 + i % 90) for i in range(600)]
    menu_text = " | ".join(words(1, 100))
    uppercase_text = generate_text(1, 100).upper()
    docs_df = frame(
        DOCS_SCHEMA, *enumerate(clean_texts + [menu_text] * 570 + [uppercase_text] * 30)
    )
    model = train_quality(docs_df, docs_df.where("doc_id < 600"), max_rows=300)
    assert model.prior == pytest.approx(0.5, abs=0.03)
    *clean_scores, menu_score, uppercase_score = model.scores(
        pa.array([*clean_texts, menu_text, uppercase_text])
    ).to_pylist()
    assert (
        np.mean(np.array(clean_scores) >= 0.7) >= 0.98
        and max(menu_score, uppercase_score) < 0.7
    )


def test_held_out_accuracy_on_sample_dataset(spark, inputs):
    labels_df = jobs.read_table(spark, inputs["given"], "labels")
    held_out_df = (
        jobs.quality_scores(spark, inputs["given"])
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    assert (
        np.mean([row.predicted == row.quality for row in held_out_df.collect()]) >= 0.95
    )


def test_handles_empty_trusted_set_and_empty_input(frame):
    model = train_quality(frame(DOCS_SCHEMA, *EDGE_CASE_ROWS), frame(DOCS_SCHEMA))
    assert_rows(score_quality(frame(DOCS_SCHEMA, (1, None)), model), [(1, None, 0.5)])
    assert_rows(score_quality(frame(DOCS_SCHEMA), model), [])
    assert_rows(apply_quality_rules(frame(DOCS_SCHEMA)), [])
    assert_rows(
        apply_quality_rules(frame(DOCS_SCHEMA, (1, None))).select("ratio", "kept"),
        [(1.0, False)],
    )
