"""Tests for license scanning. Documents are synthetic; the licenses they mention do not apply."""

import re

import pytest

from sparkmart.errors import ConfigurationError
from sparkmart.llm import jobs
from sparkmart.llm.license_templates import KEY_PHRASES, Template
from sparkmart.llm.licenses import scan_licenses
from sparkmart.plans.inputs import input_path
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows

NOTICE = [f"w{i}" for i in range(40)]


def expected_key_phrase_stats(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    phrases = {phrase.label: phrase.text.lower().split() for phrase in KEY_PHRASES}
    matches = [
        (start, label)
        for start in range(len(words))
        for label, phrase in phrases.items()
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_finds_every_key_phrase_occurrence(spark, frame, tmp_path):
    texts = [
        "CC-BY cc by,cc\nBY cc",
        "all rights rights reserved; ALL RIGHTS RESERVÉD; acc by; ｃｃ by",
        "Under the GNU General Public License, version 3. All_rights_reserved",
        *["x " * offset + "all rights reserved" for offset in range(252, 258)],
        f"{generate_text(1, 5000)} cc by",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    frame(DOCS_SCHEMA, *rows).write.parquet(input_path(tmp_path, "documents"))
    results = jobs.license_scan(spark, str(tmp_path)).collect()
    expected = [
        (doc_id, *expected_key_phrase_stats(text)) for doc_id, text in set(rows)
    ]
    assert sorted((row[:6] for row in results), key=repr) == sorted(expected, key=repr)
    results_by_id = {row.doc_id: (row.labels, row.score) for row in results}
    assert (results_by_id[1], results_by_id[2]) == (
        ("", 0.0),
        ("gpl,gpl-3.0,reserved", 1.0),
    )


def test_matches_notice_despite_word_insertions_and_deletions(frame):
    words_by_id = {
        0: ["pre", *NOTICE[:10], "put", "in", *NOTICE[10:25], *NOTICE[29:], "post"],
        1: [*NOTICE, *NOTICE],
        2: NOTICE[:25],
        3: [*NOTICE[20:], *NOTICE[:20]],
        4: [*NOTICE[:20], *["far"] * 100, *NOTICE[20:]],
        5: ["la"] * 5,
    }
    docs_df = frame(
        DOCS_SCHEMA,
        *[(doc_id, " ".join(words)) for doc_id, words in words_by_id.items()],
    )
    templates = [
        Template("long", " ".join(NOTICE), 0.75),
        Template("echo", "la la la la"),
    ]
    spans = {
        0: [(1, 39, 0, "long", 0.9)],
        1: [(0, 40, 0, "long", 1.0), (40, 80, 0, "long", 1.0)],
        5: [(0, 4, 1, "echo", 1.0), (1, 5, 1, "echo", 1.0)],
    }
    expected = [
        (doc_id, len(words), spans.get(doc_id, []))
        for doc_id, words in words_by_id.items()
    ]
    assert_rows(
        scan_licenses(with_clashing_columns(docs_df, "spans", "words"), templates),
        expected,
    )


def test_accepts_empty_input_and_rejects_template_without_words(frame):
    assert_rows(scan_licenses(frame(DOCS_SCHEMA)), [])
    with pytest.raises(ConfigurationError):
        scan_licenses(frame(DOCS_SCHEMA), [Template("empty", "(!)")])
