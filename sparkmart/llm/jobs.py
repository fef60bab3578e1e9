"""Predefined corpus jobs. Each takes a SparkSession and the folder containing its input tables."""

import os

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    crc32,
    inline,
    lit,
    sha2,
    size,
    sort_array,
    substring,
    transform,
)

from sparkmart.llm.chat import build_prefix_examples
from sparkmart.llm.corpus import settle, use_small_batches
from sparkmart.llm.exact_dedup import FingerprintConfig, exact_duplicate_groups
from sparkmart.llm.license_templates import KEY_PHRASES, NOTICES
from sparkmart.llm.licenses import scan_licenses
from sparkmart.llm.line_dedup import dedup_lines
from sparkmart.llm.mixing import mix_sources, word_count, type_token_ratio
from sparkmart.llm.near_dedup import near_duplicate_clusters
from sparkmart.llm.packing import ID_BYTES, PackingConfig, pack_documents
from sparkmart.llm.quality_classifier import score_quality, train_quality
from sparkmart.llm.quality_rules import apply_quality_rules
from sparkmart.llm.text_arrays import make_text_udf
from sparkmart.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from sparkmart.operators.ordering import with_group_row_numbers
from sparkmart.plans.inputs import input_path, repartition_to_cores

__all__ = [
    "license_scan",
    "source_mix",
    "packed_pieces",
    "deduplicated_lines",
    "near_duplicates",
    "toxicity_scores",
    "quality_verdicts",
    "quality_scores",
    "exact_duplicates",
    "reply_examples",
]

TOXIC_FROM, GOOD_FROM = 0.5, 0.7


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read `documents`, `labels` or `conversations`. Applies `use_small_batches` to the session."""
    use_small_batches(spark)
    return spark.read.parquet(input_path(folder, table))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the license key phrase positions and all detected licenses for each document."""
    scanned = scan_licenses(_read_texts(spark, folder), KEY_PHRASES + NOTICES)
    key_phrase_spans = F.filter(
        "spans", lambda span: span["template"] < len(KEY_PHRASES)
    )

    def format_labels(labels_col: str) -> Column:
        return array_join(sort_array(array_distinct(labels_col)), ",")

    return scanned.withColumn("base", key_phrase_spans).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        format_labels("base.label").alias("base_labels"),
        format_labels("spans.label").alias("labels"),
        coalesce(array_max("spans.score"), lit(0.0)).alias("score"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix the size of the corpus."""
    metrics = word_count().alias("size"), type_token_ratio().alias("quality")
    docs = settle(
        read_table(spark, folder, "documents").select("doc_id", "source", *metrics)
    )
    mixed = mix_sources(docs, round_robin_weights(docs), col("size"), col("quality"))
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document segment's position in the packed sequences and its token id checksum."""
    return explode_segments(
        build_training_sequences(read_table(spark, folder, "documents"))
    ).drop("token_ids")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return every document with exact and near duplicates of earlier lines removed."""
    return dedup_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return near_duplicate_clusters(_read_texts(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity using a model trained with 20% of the labels held out."""
    scored = score_toxicity(
        _read_texts(spark, folder), build_toxicity_model(spark, folder)
    )
    return _select_predictions(scored, _is_toxicity_holdout(), TOXIC_FROM)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word and repetition counts and whether it passes the quality rules."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = apply_quality_rules(_read_texts(spark, folder))
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "reason", "ratio"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality using a model trained with 25% of the labels held out."""
    is_holdout = _fold_index(4) == 2
    positives = read_table(spark, folder, "labels").where(
        ~is_holdout & (col("quality") == 1)
    )
    model = train_quality(read_table(spark, folder, "documents"), positives)
    return _select_predictions(
        score_quality(_read_texts(spark, folder), model), is_holdout, GOOD_FROM
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's highest-id exact duplicate and text digest, ignoring ASCII case."""
    docs = read_table(spark, folder, "documents")
    digest = sha2(make_text_udf(pc.ascii_lower, "string")("text"), 256).alias(
        "text_sha256"
    )
    return exact_duplicate_groups(
        docs, FingerprintConfig(fold_case=True), details=[digest]
    )


def reply_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Build one training example per assistant turn, with all prior turns and a loss mask."""
    return build_prefix_examples(read_table(spark, folder, "conversations"))


def build_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on the folder's labels, excluding the holdout set."""
    docs, labels = (
        read_table(spark, folder, table) for table in ("documents", "labels")
    )
    return train_toxicity(docs, labels.where(~_is_toxicity_holdout()))


def round_robin_weights(docs: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, ... to the sources in code point order, nulls last."""
    sources = settle(docs.select("source").distinct())
    sort_order = [asc_nulls_last("source")]
    ranked = with_group_row_numbers(
        sources, "place", within=[], order_by=sort_order, largest=sources.count()
    )
    return ranked.select("source", ((col("place") - 1) % 3 + 1).alias("weight"))


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of 2,048 byte-level BPE tokens.

    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    return pack_documents(docs, tokenizer_path, PackingConfig(end_id=1))


def explode_segments(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per segment, with its `token_ids` and their CRC-32."""

    def with_token_ids(segment: Column) -> Column:
        token_ids = substring(
            "token_ids", ID_BYTES * segment["offset"] + 1, ID_BYTES * segment["length"]
        )
        return segment.withField("token_ids", token_ids)

    segments = sequences.select(
        "sequence_id", inline(transform("pieces", with_token_ids))
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_to_cores(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def _fold_index(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _is_toxicity_holdout() -> Column:
    return _fold_index(5) == 0


def _select_predictions(
    scored: DataFrame, is_holdout: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_holdout.alias("held_out"), "score", predicted)
