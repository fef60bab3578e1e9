"""Detect license notices in documents using diagonal voting.

Each word n-gram is hashed and joined to an index of template n-grams. A match at word i of a
document and word j of a template votes for the diagonal i - j, the offset at which that template
would start. A verbatim match puts all its votes on one diagonal, and each inserted or deleted word
shifts the remaining votes to an adjacent one.
"""

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from math import ceil
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    inline,
    lag,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from sparkmart.errors import ConfigurationError
from sparkmart.llm.corpus import keyed_texts
from sparkmart.llm.license_templates import KEY_PHRASES, NOTICES, Template
from sparkmart.workspace import create_local_dataframe

# A word is a sequence of ASCII digits, ASCII letters and non-ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Limits the broadcast template index to tens of megabytes.
_MAX_TEMPLATE_WORDS = 1_000_000
# N-grams are exploded from windows of this many words, so no row holds an entire long text.
_WINDOW_WORDS = 256
_SPAN_SCHEMA = (
    "first_word long, end_word long, template int, label string, score double"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = KEY_PHRASES + NOTICES,
    run_words: int = 3,
) -> DataFrame:
    """Return one row per document with doc_id, n_words and the `spans` that match a template.

    A span has first_word and end_word (zero-based, end exclusive), the `template` index, its
    `label`, and a `score`: the fraction of template words matched in order, in runs of at least
    `run_words`. Matching ignores ASCII case and punctuation. A template that requires all its
    words is reported at every occurrence, including overlapping ones. Spans are sorted by start.

    Null or empty text has no words and no spans. Duplicate rows count as one document.
    """
    template_tokens = [
        re.findall(_WORD, template.text.encode().lower().decode())
        for template in templates
    ]
    if (
        not template_tokens
        or not all(template_tokens)
        or sum(map(len, template_tokens)) > _MAX_TEMPLATE_WORDS
    ):
        raise ConfigurationError(
            f"templates need a word each, and {_MAX_TEMPLATE_WORDS} at most"
        )

    texts = keyed_texts(docs)
    votes = _match_ngrams(texts, templates, template_tokens, run_words)
    matches = _verified(_select_candidates(votes), templates, template_tokens)
    spans = matches.groupBy("doc").agg(sort_array(collect_list("span")).alias("spans"))
    n_words = F.max(regexp_count("text", lit(_WORD))).cast("long").alias("n_words")
    scanned = texts.groupBy("doc").agg(n_words).join(spans, "doc", "left")
    return scanned.select(
        "doc.doc_id", "n_words", coalesce("spans", array()).alias("spans")
    )


def _match_ngrams(
    texts: DataFrame,
    templates: Sequence[Template],
    template_tokens: list[list[str]],
    ngram_size: int,
) -> DataFrame:
    """Collect matching n-grams (position, words) as `runs` per document, template and `diagonal`."""
    index_rows = []
    for template_id, (template, tokens) in enumerate(zip(templates, template_tokens)):
        width = min(ngram_size, len(tokens))
        min_matches = _min_matching_words(template, tokens)
        for offset in range(len(tokens) - width + 1):
            index_rows.append(
                (
                    template_id,
                    offset,
                    tokens[offset : offset + width],
                    min_matches,
                    len(tokens) - min_matches,
                )
            )
    schema = "template int, at int, run array<string>, needed int, drift int"
    index = create_local_dataframe(texts.sparkSession, index_rows, schema)
    index = index.withColumn("hash", xxhash64("run")).drop("run")

    widths = sorted({min(ngram_size, len(tokens)) for tokens in template_tokens})
    matches = _hash_ngrams(texts, widths).join(broadcast(index), "hash")
    position, tokens = col("first") + col("step"), F.slice(
        "window", col("step") + 1, "width"
    )
    diagonal = (position - col("at")).alias("diagonal")
    return matches.groupBy("doc", "template", "needed", "drift", "width", diagonal).agg(
        collect_set(struct(position.alias("place"), tokens.alias("words"))).alias(
            "runs"
        )
    )


def _hash_ngrams(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Hash every n-gram of each `width`, at offset `step` in the `window` starting at `first`."""
    lowercased = translate("text", ascii_uppercase, ascii_lowercase)
    tokenized = texts.select(
        "doc", regexp_extract_all(lowercased, lit(_WORD), 0).alias("words")
    )
    windows = transform(
        sequence(lit(0), size("words"), lit(_WINDOW_WORDS)),
        lambda start: struct(
            start, F.slice("words", start + 1, _WINDOW_WORDS + widths[-1] - 1)
        ),
    )
    ngram_positions = (
        tokenized.select("doc", inline(windows).alias("first", "window"))
        .withColumn("width", explode(lit(widths)))
        .withColumn("step", explode(sequence(lit(0), size("window"))))
        .where(f"step < {_WINDOW_WORDS} AND step + width <= size(window)")
    )
    # xxhash64 skips nulls, so the result equals the hash of an array of the non-null values.
    ngram = [
        expr(f"if(width > {i}, get(window, step + {i}), NULL)")
        for i in range(widths[-1])
    ]
    return ngram_positions.withColumn("hash", xxhash64(*ngram))


def _select_candidates(votes: DataFrame) -> DataFrame:
    """Group nearby diagonals and keep the groups with enough votes to match."""
    window_spec = Window.partitionBy("doc", "template").orderBy("diagonal")
    is_new_group = col("diagonal") - lag("diagonal").over(window_spec) > col("drift")
    merged = (
        votes.withColumn("is_apart", is_new_group)
        .withColumn("stretch", count_if("is_apart").over(window_spec))
        .groupBy("doc", "template", "stretch", "needed", "width")
        .agg(
            F.sum(size("runs")).alias("votes"),
            collect_list(struct("diagonal", "runs")).alias("diagonals"),
        )
    )
    return merged.where("votes * width >= needed")


def _verified(
    candidates: DataFrame,
    templates: Sequence[Template],
    template_tokens: list[list[str]],
) -> DataFrame:
    """Verify candidates by word alignment and return the `doc` and `span` of each match."""
    spans_type = ArrayType(StructType.fromDDL(_SPAN_SCHEMA))
    arrow_type = to_arrow_type(spans_type)

    def verify(template_ids: pa.Array, diagonal_groups: pa.Array) -> pa.Array:
        spans = [
            list(
                _align_template(
                    group.as_py(),
                    template_id,
                    templates[template_id],
                    template_tokens[template_id],
                )
            )
            for template_id, group in zip(template_ids.to_pylist(), diagonal_groups)
        ]
        return pa.array(spans, arrow_type)

    spans = arrow_udf(verify, spans_type)("template", "diagonals")
    return candidates.select("doc", explode(spans).alias("span"))


def _align_template(
    diagonals: list[dict], template_id: int, template: Template, tokens: list[str]
) -> Iterator[tuple]:
    """Align the template around each diagonal, most votes first, using each word at most once."""
    unmatched_tokens = {
        ngram["place"] + i: token
        for diagonal in diagonals
        for ngram in diagonal["runs"]
        for i, token in enumerate(ngram["words"])
    }
    min_matches = _min_matching_words(template, tokens)
    max_drift = len(tokens) - min_matches
    matcher = SequenceMatcher(b=tokens, autojunk=False)
    for diagonal in sorted(diagonals, key=lambda d: (-len(d["runs"]), d["diagonal"])):
        start = diagonal["diagonal"] - max_drift
        window = [
            unmatched_tokens.get(start + i) for i in range(len(tokens) + 2 * max_drift)
        ]
        if len(window) - window.count(None) < min_matches:
            continue
        matcher.set_seq1(window)
        positions = [
            start + offset + i
            for offset, _, n in matcher.get_matching_blocks()
            for i in range(n)
        ]
        if len(positions) >= min_matches:
            yield positions[0], positions[-1] + 1, template_id, template.label, len(
                positions
            ) / len(tokens)
            for position in positions:
                del unmatched_tokens[position]


def _min_matching_words(template: Template, tokens: list[str]) -> int:
    """Return the minimum number of words required to match the template."""
    return min(max(ceil(round(template.min_score * len(tokens), 9)), 1), len(tokens))
