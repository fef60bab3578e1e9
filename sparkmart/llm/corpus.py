"""Helpers for keying and sampling documents, and joining filter decisions back to their rows.

Operators compute decisions on narrow key tables to avoid shuffling document text.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from sparkmart.operators.frames import columns_except
from sparkmart.operators.joins import join_dimension
from sparkmart.workspace import checkpoint, create_local_dataframe

WORD = r"[^\x20\x09-\x0D]+"
_MIN_PARTITION_BYTES = 2**17
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def doc_key() -> Column:
    """Build the document key `doc`, which sorts by id and is null-safe in joins."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash")).alias("doc")


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's `doc` key and `text`, replacing null text with an empty string."""
    return docs.select(doc_key(), text_or_empty().alias("text"))


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the `doc` key and nest all columns in a `row` struct to avoid name collisions."""
    return docs.select(doc_key(), struct("*").alias("row"))


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct to `docs` as a column, replacing any with the same name."""
    nested = docs.select(struct("*").alias("row"), struct_col.alias("fields"))
    passthrough_cols = columns_except(docs, *nested.schema["fields"].dataType.names)
    return nested.select(
        *[col("row")[name].alias(name) for name in passthrough_cols], "fields.*"
    )


def settle(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` and immediately clean up the upstream shuffle files.

    This limits a job's peak disk usage to that of its largest step instead of the sum of all steps.
    Small results are coalesced to a few partitions, regardless of how many tasks wrote them.
    """
    return _checkpoint_with_path(rows)[0]


@contextmanager
def settled_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint `rows` like `settle`, and delete the checkpoint when the block exits.

    Any derived result needed afterwards must be checkpointed inside the block.
    """
    checkpointed, fs, checkpoint_path = _checkpoint_with_path(rows)
    try:
        yield checkpointed
    finally:
        fs.delete(checkpoint_path, True)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MiB, unless the session already sets a limit.

    Every task holds several copies of a batch outside the executor's heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(2**22))


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row for each document marked as kept in `decisions` (doc, kept, n_rows)."""
    dropped_or_duplicated = settle(
        decisions.where("NOT kept OR n_rows > 1").select("doc", "kept")
    )
    joined = join_dimension(keyed_rows(docs), dropped_or_duplicated, ["doc"], "left")
    retained = joined.where(col("kept").isNull())
    if not dropped_or_duplicated.where("kept").isEmpty():
        retained = retained.unionByName(joined.where("kept").dropDuplicates(["doc"]))
    return retained.select("row.*")


def sample_documents(docs: DataFrame, ids: DataFrame, max_rows: int) -> DataFrame:
    """Sample the `text` of up to `max_rows` documents whose `doc_id` is in `ids`.

    The sample depends only on the ids, not on partitioning. The ids are prefiltered to a small
    multiple of `max_rows` and sampled before any text is read.
    """
    ids = ids.select("doc_id")
    sample_key = pmod(xxhash64("doc_id"), lit(2**52)) / 2**52
    candidate_ids = ids.where(
        sample_key < (2 * max_rows + 100) / max(ids.count(), 1)
    ).distinct()
    sampled_ids = (
        candidate_ids.orderBy(sample_key)
        .limit(max_rows)
        .select(struct("doc_id").alias("id"))
    )
    texts = docs.select(struct("doc_id").alias("id"), text_or_empty().alias("text"))
    sampled_texts = texts.join(broadcast(sampled_ids), "id", "left_semi")
    return sampled_texts.groupBy("id").agg(F.min("text").alias("text")).select("text")


def limit_by_bytes(sample: DataFrame, max_bytes: int) -> DataFrame:
    """Select distinct, untruncated texts from a bounded sample in hash order, up to `max_bytes`."""
    hashed = settle(
        sample.withColumn("draw", xxhash64("text")).dropDuplicates(["draw"])
    )
    selected_hashes, remaining_bytes = [], max_bytes
    for text_hash, size in sorted(
        hashed.select("draw", octet_length("text")).collect()
    ):
        if size <= remaining_bytes:
            selected_hashes.append((text_hash,))
            remaining_bytes -= size
    selected = broadcast(
        create_local_dataframe(sample.sparkSession, selected_hashes, "draw long")
    )
    return hashed.join(selected, "draw", "left_semi").drop("draw")


def _checkpoint_with_path(rows: DataFrame) -> tuple[DataFrame, JavaObject, JavaObject]:
    """Checkpoint `rows` and return the result, its Hadoop file system and its checkpoint path."""
    # Use a new DataFrame so that cleanup doesn't remove shuffles from one the caller may reuse.
    spark, df = rows.sparkSession, rows.select("*")
    checkpointed = checkpoint(df)
    # Clean up only the shuffles that the result depends on. Spark's eager cleanup setting also
    # removes those abandoned by adaptive query execution, whose stages may still be running.
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    checkpoint_uri = checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get()
    checkpoint_path = spark._jvm.org.apache.hadoop.fs.Path(checkpoint_uri)
    fs = checkpoint_path.getFileSystem(spark._jsc.hadoopConfiguration())
    n_partitions = (
        2 + fs.getContentSummary(checkpoint_path).getLength() // _MIN_PARTITION_BYTES
    )
    return checkpointed.coalesce(min(n_partitions, 2**31 - 1)), fs, checkpoint_path
