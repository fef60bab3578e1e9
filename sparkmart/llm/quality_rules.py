"""Rule-based quality filtering on word counts, repetition and compression ratios."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, when, xxhash64

from sparkmart.llm.corpus import with_struct_fields
from sparkmart.llm.ratio_bands import RatioBands, fit_ratio_bands
from sparkmart.llm.text_arrays import (
    Parts,
    strings_to_bytes,
    factorize,
    count_bytes,
    split_nonblank_lines,
    factorize_pairs,
    make_text_udf,
    expand_ranges,
    split_words,
)

_SYMBOLS = b"#*$%&|<>"
_WINDOW_WORDS = 3
_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    ratio double, least_ratio double, greatest_ratio double,
    n_chunks long, n_repetitive_chunks long, n_incompressible_chunks long
"""
_RATIOS_SCHEMA = """
    n_words long, n_repeat_words long, n_bytes long, ratio double, chunk_ratios array<double>
"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must satisfy to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[tuple[int, float, float], ...] = (
        (1, 0.50, 12.0),
        (16, 0.50, 2.00),
        (64, 0.45, 1.30),
        (256, 0.38, 1.05),
        (1024, 0.28, 0.78),
        (4096, 0.22, 0.72),
        (16384, 0.18, 0.68),
        (2**20, 0.10, 0.66),
    )
    """Bounds on the ratio of compressed to original size, as (length in bytes, min, max).

    Longer prose compresses better. Bounds between entries are interpolated on log length.
    These are hard limits for any corpus, which are then narrowed using corpus statistics.
    """
    spreads_below: float = 3.0
    """Robust standard deviations that a ratio may fall below the median for its text length."""
    spreads_above: float = 5.0
    """The same limit above the median, where names, numbers and quotations give prose a longer tail."""
    chunk_bytes: int = 1024
    max_bad_chunk_share: float = 0.2
    zstd_level: int = 3

    def band(self, lengths: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hard lower and upper compression ratio limits for the given lengths."""
        band_lengths, *limits = zip(*self.bands)
        log_lengths = np.log(np.maximum(lengths, 1))
        return tuple(
            np.interp(log_lengths, np.log(band_lengths), limit) for limit in limits
        )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, `base_failed`, the rejection `reason` (if any) and `kept` to `docs`.

    Counts: n_words; word_chars (code points in words); n_symbols (characters in `#*$%&|<>`);
    n_dup_lines (non-blank lines that duplicate an earlier line); n_repeat_words (words covered by
    a repeated word trigram). Texts with too few words or too many repeats fail the base rules.

    Compression: the full text's zstandard `ratio` must fall within the band for its length. Most
    chunks must also be in band, which catches texts whose repetitive and random parts average out.

    Bands are fitted in a first pass over all distinct texts that satisfy the base rules and hard
    limits, assuming most are prose. With fewer than 40 such texts, only the hard limits apply.
    A null or empty text has no words and a ratio of 1.
    """
    fitted_bands = _fit_compression_bands(docs, rules)
    metrics_udf = make_text_udf(
        lambda texts: _compute_metrics(texts, rules, fitted_bands), _METRICS_SCHEMA
    )
    docs_with_metrics = with_struct_fields(docs, metrics_udf("text"))
    is_short, has_excess_repeats = _base_failures(rules)
    n_bad_chunks = col("n_repetitive_chunks") + col("n_incompressible_chunks")
    reason = (
        when(is_short, "too few words")
        .when(has_excess_repeats, "repeated words")
        .when(col("ratio") < col("least_ratio"), "repetitive")
        .when(col("ratio") > col("greatest_ratio"), "incompressible")
        .when(
            n_bad_chunks > rules.max_bad_chunk_share * col("n_chunks"),
            "chunks out of band",
        )
    )
    return docs_with_metrics.withColumns(
        {
            "base_failed": is_short | has_excess_repeats,
            "reason": reason,
            "kept": reason.isNull(),
        }
    )


def _base_failures(rules: QualityRules) -> tuple[Column, Column]:
    is_short = col("n_words") < rules.min_words
    return is_short, 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )


def _fit_compression_bands(docs: DataFrame, rules: QualityRules) -> RatioBands:
    ratios_udf = make_text_udf(
        lambda texts: _compute_inlier_ratios(texts, rules), _RATIOS_SCHEMA
    )
    # Use a generator to block predicate pushdown, which would rerun the UDF on every text.
    ratios = docs.select(xxhash64("text"), inline(array(ratios_udf("text"))))
    is_short, has_excess_repeats = _base_failures(rules)
    inliers = ratios.where(
        ~is_short & ~has_excess_repeats & col("ratio").isNotNull()
    ).distinct()
    return fit_ratio_bands(inliers, rules.spreads_below, rules.spreads_above)


def _compute_inlier_ratios(texts: pa.Array, rules: QualityRules) -> pa.Array:
    """Compute the metrics used to fit the bands. `ratio` is null if it is outside the hard limits."""
    words, (data, offsets) = split_words(texts), strings_to_bytes(texts)
    ratio, n_chunks, chunk_ratios = _compression_ratios(data, offsets, rules)
    min_ratio, max_ratio = rules.band(np.diff(offsets))
    fields = {
        "n_words": words.total().astype(np.int64),
        "n_repeat_words": words.total(_in_repeated_window(words)).astype(np.int64),
        "n_bytes": np.diff(offsets),
        "ratio": pa.array(ratio, mask=(ratio < min_ratio) | (ratio > max_ratio)),
        "chunk_ratios": pa.ListArray.from_arrays(
            np.append(0, np.cumsum(n_chunks)), chunk_ratios
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _compute_metrics(
    texts: pa.Array, rules: QualityRules, fitted_bands: RatioBands
) -> pa.Array:
    words = split_words(texts)
    lines = split_nonblank_lines(texts)
    counts = {
        "n_words": words.total(),
        "word_chars": words.total(pc.utf8_length(words.strings).to_numpy()),
        "n_symbols": count_bytes(texts, _SYMBOLS),
        "n_dup_lines": lines.total() - lines.different(),
        "n_repeat_words": words.total(_in_repeated_window(words)),
    }
    fields = {name: values.astype(np.int64) for name, values in counts.items()}
    fields |= _compression_metrics(*strings_to_bytes(texts), rules, fitted_bands)
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _in_repeated_window(words: Parts) -> np.ndarray:
    codes = factorize(words.strings)
    starts = np.flatnonzero(
        words.owner[_WINDOW_WORDS - 1 :] == words.owner[: 1 - _WINDOW_WORDS]
    )
    window_ids = words.owner[starts]
    for i in range(_WINDOW_WORDS):
        window_ids = factorize_pairs(window_ids, codes[starts + i])
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    is_covered = np.zeros(len(codes), bool)
    is_covered[repeated_starts[:, None] + np.arange(_WINDOW_WORDS)] = True
    return is_covered


def _compression_ratios(
    data: np.ndarray, offsets: np.ndarray, rules: QualityRules
) -> tuple[np.ndarray, ...]:
    """Return per-text compression ratios, per-text chunk counts and a flat array of chunk ratios."""
    compress = zstandard.ZstdCompressor(level=rules.zstd_level).compress

    def compute_ratios(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        spans = zip(starts.tolist(), ends.tolist())
        return np.array(
            [len(compress(data[a:b])) / (b - a) if b > a else 1.0 for a, b in spans]
        )

    lengths = np.diff(offsets)
    chunk_size = rules.chunk_bytes
    # A text's last chunk may overlap the previous one so that all chunks have the same size.
    n_chunks = np.where(lengths < chunk_size, 0, -(-lengths // chunk_size))
    text_idx, chunk_idx = expand_ranges(n_chunks)
    starts = np.minimum(
        offsets[text_idx] + chunk_size * chunk_idx, offsets[text_idx + 1] - chunk_size
    )
    return (
        compute_ratios(offsets[:-1], offsets[1:]),
        n_chunks,
        compute_ratios(starts, starts + chunk_size),
    )


def _compression_metrics(
    data: np.ndarray, offsets: np.ndarray, rules: QualityRules, fitted_bands: RatioBands
) -> dict:
    ratio, n_chunks, chunk_ratios = _compression_ratios(data, offsets, rules)
    lengths, (text_idx, _) = np.diff(offsets), expand_ranges(n_chunks)
    min_ratio, max_ratio = np.clip(fitted_bands.of_texts(lengths), *rules.band(lengths))
    min_chunk_ratio, max_chunk_ratio = np.clip(
        fitted_bands.of_chunks, *rules.band(rules.chunk_bytes)
    )
    too_low = text_idx[chunk_ratios < min_chunk_ratio]
    too_high = text_idx[chunk_ratios > max_chunk_ratio]
    return {
        "ratio": ratio,
        "least_ratio": min_ratio,
        "greatest_ratio": max_ratio,
        "n_chunks": n_chunks,
        "n_repetitive_chunks": np.bincount(too_low, minlength=len(lengths)),
        "n_incompressible_chunks": np.bincount(too_high, minlength=len(lengths)),
    }
