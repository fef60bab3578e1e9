"""Build training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns. Null text is treated as empty, and an
empty input produces an empty output.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from sparkmart.functions.quoting import column
from sparkmart.llm import jobs
from sparkmart.llm.line_dedup import dedup_lines
from sparkmart.llm.mixing import (
    mix_sources,
    explode_epochs,
    word_count,
    type_token_ratio,
)
from sparkmart.llm.near_dedup import drop_near_duplicates
from sparkmart.llm.toxicity import drop_toxic
from sparkmart.session import build_session
from sparkmart.workspace import make_unique_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled documents in `sf_dir`."""
    return drop_toxic(docs, jobs.build_toxicity_model(spark, sf_dir), jobs.TOXIC_FROM)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines and drop documents whose lines were all removed."""
    deduped = dedup_lines(docs.select("doc_id", "text", _non_text_columns()))
    filtered = deduped.where("n_removed = 0 OR n_removed < n_lines")
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("given.n_chars"))
    filtered = filtered.withColumn("given", col("given").withField("n_chars", n_chars))
    return filtered.select("text", "given.*").select(*map(column, docs.columns))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, choosing the lowest document ID."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the source mix, emitting each row zero to three times."""
    nested = docs.select("doc_id", "text", "source", _non_text_columns())
    mixed = mix_sources(
        nested, jobs.round_robin_weights(docs), word_count(), type_token_ratio()
    )
    return (
        explode_epochs(mixed)
        .select("text", "given.*")
        .select(*map(column, docs.columns))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including repeats, into sequences and return the segments with their IDs."""
    return jobs.explode_segments(jobs.build_training_sequences(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each output to the shared directory."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    work_dir = make_unique_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs


def _non_text_columns() -> Column:
    """Nest all columns except `text` in a `given` struct so operators do not overwrite them."""
    return struct("*").dropFields("text").alias("given")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input", required=True, help="the folder of documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the packed pieces"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.input).write.parquet(arguments.output)
