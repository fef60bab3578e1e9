"""Exact deduplication using polynomial fingerprints composed from chunk hashes.

A text's fingerprint is the sum of byte[i] * base**i modulo a prime. A chunk at byte offset n
contributes its own fingerprint times base**n, so the chunks of a large text can be hashed in
separate tasks. Fingerprints only identify candidates: duplicates are confirmed by comparing all
of their chunks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)

from sparkmart.errors import ConfigurationError
from sparkmart.llm.corpus import filter_kept_documents, keyed_texts, settle
from sparkmart.operators.frames import union_all
from sparkmart.operators.joins import join_dimension, lookup

# One hash per base. Both are primitive roots of the default modulus.
_HASH_BASES = (742_938_285, 950_706_376)
# Target number of candidate duplicates compared with their group's leader in one task.
_DUPLICATES_PER_TASK = 64


@dataclass(frozen=True)
class FingerprintConfig:
    """Chunking and hashing settings. Only `fold_case` (ASCII only) affects the results."""

    fold_case: bool = False
    chunk_bytes: int = 2**16
    modulus: int = 2**31 - 1


def exact_duplicate_groups(
    docs: DataFrame,
    config: FingerprintConfig = FingerprintConfig(),
    details: Sequence[Column] = (),
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and any text-derived `details` for each document.

    The document with the highest id in each duplicate group is kept. Null and empty texts are
    treated as equal. Duplicate rows count as one document.
    """
    decisions = _resolve_duplicates(docs, config).select(
        "doc", "doc.doc_id", "keep_id", "group_size", "kept"
    )
    if details:
        decisions = decisions.join(
            keyed_texts(docs).select("doc", *details).distinct(), "doc"
        )
    return decisions.drop("doc")


def drop_exact_duplicates(
    docs: DataFrame, config: FingerprintConfig = FingerprintConfig()
) -> DataFrame:
    """Keep one row from each of the `exact_duplicate_groups`, preserving all columns."""
    return filter_kept_documents(docs, _resolve_duplicates(docs, config))


def compute_fingerprints(
    docs: DataFrame, config: FingerprintConfig = FingerprintConfig()
) -> DataFrame:
    """Return doc, n_rows and a `fingerprint` (byte length and hashes) for each document."""
    if not (0 < config.chunk_bytes <= 2**24 and 1 < config.modulus < 2**31):
        raise ConfigurationError(
            "a chunk may hold up to 16 MiB, and the modulus up to 31 bits"
        )
    texts = keyed_texts(docs)
    is_large = octet_length("text") > config.chunk_bytes
    large_doc_chunks = _split_into_chunks(texts.where(is_large), config).repartition(
        "doc", "start"
    )
    chunks = _split_into_chunks(texts.where(~is_large), config).unionByName(
        large_doc_chunks
    )
    hashed = chunks.select(
        "doc",
        "start",
        length("chunk").alias("length"),
        _shifted_hashes(config).alias("hashes"),
    )
    # Duplicate rows contribute the same terms again, so divide the sums by the row count.
    n_rows = "count_if(start = 0)"
    hash_sums = [
        f"sum(hashes[{i}]) DIV {n_rows} % {config.modulus}"
        for i in range(len(_HASH_BASES))
    ]
    fingerprint = array(*map(expr, [f"sum(length) DIV {n_rows}", *hash_sums])).alias(
        "fingerprint"
    )
    return hashed.groupBy("doc").agg(expr(n_rows).alias("n_rows"), fingerprint)


def _resolve_duplicates(docs: DataFrame, config: FingerprintConfig) -> DataFrame:
    """Verify each document against its leader, the highest-keyed one with the same fingerprint.

    Documents that differ are regrouped and verified again until no hash collisions remain.
    """
    pending = settle(compute_fingerprints(docs, config))
    confirmed = []
    while True:
        groups = pending.groupBy("fingerprint").agg(
            F.max("doc").alias("leader"), count("*").alias("claims")
        )
        candidates = settle(lookup(pending, groups, ["fingerprint"]))
        collisions = settle(
            _find_hash_collisions(docs, candidates.where("claims > 1"), config)
        )
        if collisions.isEmpty():
            break
        confirmed.append(candidates.join(collisions, "doc", "left_anti"))
        pending = candidates.join(collisions, "doc", "left_semi").select(
            *pending.columns
        )
    members = union_all([*confirmed, candidates])
    group_sizes = members.groupBy("leader").agg(count("*").alias("group_size"))
    return lookup(members, group_sizes, ["leader"]).withColumns(
        {"keep_id": col("leader.doc_id"), "kept": col("doc") == col("leader")}
    )


def _find_hash_collisions(
    docs: DataFrame, candidates: DataFrame, config: FingerprintConfig
) -> DataFrame:
    """Find documents that differ from their leader. Large groups are salted to avoid skew."""
    n_salts = ceil(col("claims") / _DUPLICATES_PER_TASK).alias("lanes")
    texts = join_dimension(
        keyed_texts(docs), candidates.select("doc", "leader", n_salts), ["doc"]
    )
    is_leader = col("doc") == col("leader")
    candidate_chunks = _split_into_chunks(texts.where(~is_leader), config)
    candidate_chunks = candidate_chunks.withColumn(
        "lane", pmod(xxhash64("doc"), "lanes")
    )
    leader_chunks = _split_into_chunks(texts.where(is_leader), config).dropDuplicates(
        ["leader", "start"]
    )
    salt = explode(sequence(lit(0), col("lanes") - 1)).alias("lane")
    leader_chunks = leader_chunks.select(
        "leader", "start", col("chunk").alias("expected"), salt
    )
    mismatches = candidate_chunks.join(
        leader_chunks, ["leader", "start", "lane"]
    ).where("chunk != expected")
    if config.fold_case:
        lowercase_udf = arrow_udf(_lowercase_ascii, "binary")
        mismatches = mismatches.where(
            lowercase_udf("chunk") != lowercase_udf("expected")
        )
    return mismatches.select("doc").distinct()


def _split_into_chunks(texts: DataFrame, config: FingerprintConfig) -> DataFrame:
    """Explode `text` into rows of a binary `chunk` and `start` offset, at least one per text."""
    other_cols = [name for name in texts.columns if name != "text"]
    last_offset = greatest(length("bytes") - 1, lit(0))
    chunks = transform(
        sequence(lit(0), last_offset, lit(config.chunk_bytes)),
        lambda offset: struct(
            offset, substring("bytes", offset + 1, config.chunk_bytes)
        ),
    )
    encoded = texts.select(*other_cols, col("text").cast("binary").alias("bytes"))
    return encoded.select(*other_cols, inline(chunks).alias("start", "chunk"))


def _shifted_hashes(config: FingerprintConfig) -> Column:
    """Compute the contribution of each `chunk` to its text's hashes, given its `start` offset."""

    def hash_chunks(chunks: pa.Array, offsets: pa.Array) -> pa.Array:
        powers, terms = _base_powers(config), []
        for chunk, offset in zip(chunks, offsets.to_pylist()):
            data = chunk.as_py().lower() if config.fold_case else chunk.as_py()
            chunk_hashes = (
                powers[:, : len(data)] @ np.frombuffer(data, np.uint8)
            ).tolist()
            shifts = (pow(base, offset, config.modulus) for base in _HASH_BASES)
            terms.append(
                [
                    value * shift % config.modulus
                    for value, shift in zip(chunk_hashes, shifts)
                ]
            )
        return pa.array(terms, pa.list_(pa.int64()))

    return arrow_udf(hash_chunks, "array<long>")("chunk", "start")


def _base_powers(config: FingerprintConfig) -> np.ndarray:
    """Return one row of modular powers per base, covering at least `chunk_bytes` positions."""
    powers = np.ones((len(_HASH_BASES), 1), np.int64)
    while (n_powers := powers.shape[1]) < config.chunk_bytes:
        multipliers = np.array(
            [[pow(base, n_powers, config.modulus)] for base in _HASH_BASES]
        )
        powers = np.hstack([powers, powers * multipliers % config.modulus])
    return powers


def _lowercase_ascii(chunks: pa.Array) -> pa.Array:
    return pa.array((chunk.as_py().lower() for chunk in chunks), pa.binary())
