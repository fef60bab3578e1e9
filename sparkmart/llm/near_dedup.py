"""Near-duplicate detection using DartMinHash signatures of weighted word shingles."""

from dataclasses import dataclass
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    greatest,
    lit,
    map_entries,
    map_values,
    map_zip_with,
    monotonically_increasing_id,
    try_divide,
)

from sparkmart.llm.components import with_roots
from sparkmart.llm.corpus import filter_kept_documents, keyed_texts, settle
from sparkmart.llm.darts import dart_signatures
from sparkmart.llm.linking import JaccardVerifier, find_shared_buckets, similar_classes
from sparkmart.llm.text_arrays import (
    GOLDEN_GAMMA,
    hash_strings,
    make_text_udf,
    splitmix64,
    split_words,
)
from sparkmart.operators.joins import join_dimension, lookup


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    Text is split on ASCII whitespace, and A-Z is lowercased. A shingle that occurs n times has
    weight 1 + ln n, so repetition contributes without dominating. A text shorter than the shingle
    size yields a single shingle. The default bands miss 6 in 100,000 pairs at similarity 0.8.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6


def near_duplicate_clusters(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return doc_id, class_id, class_size and kept for each document.

    Two documents are linked if their weighted Jaccard similarity, verified on all their shingles,
    meets the threshold. Each cluster is a connected component. The document with the smallest id
    is kept, and its id becomes the `class_id`. Texts with no words, including nulls, form one
    cluster. Duplicate rows count as one document.
    """
    return _resolve_duplicates(docs, config).select(
        "doc.doc_id", "class_id", "class_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per cluster from `near_duplicate_clusters`, preserving all input columns."""
    return filter_kept_documents(docs, _resolve_duplicates(docs, config))


def _resolve_duplicates(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    sketch_udf = make_text_udf(
        lambda texts: _compute_sketches(texts, config),
        "digest binary, bands array<long>",
    )
    sketches = keyed_texts(docs).select("doc", sketch_udf("text").alias("sketch"))
    sketches = settle(sketches.select("doc", "sketch.*"))
    # Collapse documents with identical shingles into one node before searching for candidates.
    nodes = sketches.dropDuplicates(["digest"])
    nodes = settle(nodes.withColumn("node", monotonically_increasing_id()))
    roots = with_roots(
        nodes.select("digest", "node"), _cluster_documents(docs, nodes, config)
    )
    doc_counts = sketches.groupBy("doc", "digest").agg(count("*").alias("n_rows"))
    members = settle(
        lookup(doc_counts, roots, ["digest"]).select("doc", "n_rows", "root")
    )
    clusters = members.groupBy("root").agg(
        F.min("doc").alias("first"), count("*").alias("size")
    )
    return lookup(members, clusters, ["root"]).select(
        "doc",
        "n_rows",
        col("first.doc_id").alias("class_id"),
        col("size").alias("class_size"),
        (col("doc") == col("first")).alias("kept"),
    )


def _cluster_documents(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Cluster similar nodes, rereading and shingling only the texts that share an LSH bucket."""
    bucket_members = find_shared_buckets(nodes.drop("digest"))
    candidates = settle(bucket_members.select("doc", "node").distinct())
    texts = join_dimension(keyed_texts(docs), candidates, ["doc"]).dropDuplicates(
        ["node"]
    )
    shingle_udf = make_text_udf(
        lambda block: _build_shingle_maps(block, config), "map<long, double>"
    )
    verifier = JaccardVerifier(
        config.threshold,
        terms=lambda shingles: shingles,
        similarity=_weighted_jaccard,
        weights=map_entries,
    )
    return similar_classes(
        bucket_members,
        texts.select("node", shingle_udf("text").alias("content")),
        verifier,
    )


def _weighted_jaccard(first: Column, second: Column) -> Column:
    def sum_weights(weights: Column) -> Column:
        return aggregate(map_values(weights), lit(0.0), lambda acc, x: acc + x)

    union = map_zip_with(first, second, lambda _, left, right: greatest(left, right))
    return try_divide(sum_weights(first) + sum_weights(second), sum_weights(union)) - 1


def _weighted_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingles, sorted by hash, as (text offsets, hashes, weights)."""
    words = split_words(pc.ascii_lower(texts))
    n_words = words.total()
    # Zero-pad each text so that a short text still yields one full shingle.
    padded = np.zeros(len(words.owner) + width * (len(texts) + 1), np.uint64)
    padded[np.arange(len(words.owner)) + width * words.owner] = hash_strings(
        words.strings
    )
    rolling_hashes = np.zeros(len(padded) - width, np.uint64)
    for i in range(width):
        rolling_hashes = (
            rolling_hashes ^ rolling_hashes >> np.uint64(32)
        ) * GOLDEN_GAMMA + padded[i : i - width]
    starts = np.cumsum(n_words + width) - (n_words + width)
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    shingle_sets = [
        np.unique(rolling_hashes[pos : pos + n], return_counts=True)
        for pos, n in zip(starts, n_shingles)
    ]
    offsets = np.cumsum([0, *(len(hashes) for hashes, _ in shingle_sets)])
    hashes, frequencies = map(
        np.concatenate, zip((rolling_hashes[:0], n_shingles[:0]), *shingle_sets)
    )
    return offsets, hashes, 1 + np.log(frequencies)


def _compute_sketches(texts: pa.Array, config: SimilarityConfig) -> pa.Array:
    offsets, hashes, weights = _weighted_shingles(texts, config.shingle_words)
    signatures = dart_signatures(
        offsets, hashes, weights, config.bands * config.band_rows
    )
    band_keys = np.tile(np.arange(config.bands, dtype=np.uint64), len(texts))
    for row in signatures.reshape(-1, config.band_rows).T:
        band_keys = splitmix64(band_keys) ^ row
    digests = [
        blake2b(
            hashes[start:end].tobytes() + weights[start:end].tobytes(), digest_size=16
        ).digest()
        for start, end in pairwise(offsets)
    ]
    bands = pa.FixedSizeListArray.from_arrays(band_keys.view(np.int64), config.bands)
    fields = [pa.array(digests, pa.binary()), bands.cast(pa.list_(pa.int64()))]
    return pa.StructArray.from_arrays(fields, ["digest", "bands"])


def _build_shingle_maps(texts: pa.Array, config: SimilarityConfig) -> pa.Array:
    offsets, hashes, weights = _weighted_shingles(texts, config.shingle_words)
    return pa.MapArray.from_arrays(
        offsets, pa.array(hashes.view(np.int64)), pa.array(weights)
    )
