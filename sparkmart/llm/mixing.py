"""Mix data sources to target weights by weighted sampling, using built-in Spark functions."""

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from sparkmart.llm.corpus import WORD, settle, text_or_empty
from sparkmart.operators.joins import join_dimension
from sparkmart.operators.ordering import running

_MIN_QUALITY = 1e-30


def word_count() -> Column:
    """Return the number of words in `text`."""
    return F.size(_words()).cast("long")


def type_token_ratio() -> Column:
    """Return the fraction of distinct words in `text` as a simple quality score; null if no words."""
    return try_divide(F.size(array_distinct(_words())), F.size(_words()))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    quality: Column,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each document's number of `copies` in the mix, and its `source_size` and source `target`.

    The budget, `budget_share` times the total size, is allocated by `weights` (source, weight).
    Targets are capped at `max_epochs` times the source size; the excess is redistributed by weight.
    Each source first contributes as many full epochs as fit its target. The remainder is sampled
    without replacement (Efraimidis-Spirakis): documents are sorted by an exponential key divided
    by their `quality`, and selected while doing so brings the source closer to its target.

    A null source is its own group, and sources without a positive weight get no copies. A null size
    counts as 0. Documents with null or non-positive quality are sampled last. Duplicate rows each
    count and get the same number of copies. The result depends on `seed` but not on partitioning.
    """
    size = greatest(size.cast("long"), lit(0))
    quality = greatest(nanvl(quality.cast("double"), lit(0.0)), lit(_MIN_QUALITY))
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", size), 12) + 0.5
    ) / 2**52
    source_key = struct("source").alias("origin")
    sampling_key = (-log(uniform) / quality).alias("key")

    keyed_docs = settle(docs.select(source_key, sampling_key, size.alias("size")))
    source_sizes = keyed_docs.groupBy("origin").agg(F.sum("size").alias("source_size"))
    source_weights = (
        weights.where("weight > 0")
        .groupBy(source_key)
        .agg(F.sum("weight").alias("weight"))
    )
    sources = settle(
        source_sizes.join(source_weights, "origin", "left").fillna(0, ["weight"])
    )
    plan = _with_targets(sources, budget_share, max_epochs)
    plan = settle(plan.join(_find_cutoff_keys(keyed_docs, plan), "origin", "left"))

    rows = docs.select(source_key, sampling_key, struct("*").alias("row"))
    extra_copy = when(col("key") <= col("last_key"), 1).otherwise(0)
    row = (
        col("row")
        .withField("source_size", col("source_size"))
        .withField("target", col("target"))
        .withField("copies", col("epochs") + extra_copy)
    )
    joined = join_dimension(
        rows, plan, ["origin"], fact_keys=keyed_docs.select("origin")
    )
    return joined.select(row.alias("row")).select("row.*")


def explode_epochs(mixed: DataFrame) -> DataFrame:
    """Replicate each row `copies` times, adding a zero-based `epoch` column."""
    epochs = sequence(lit(0), col("copies") - 1)
    return mixed.withColumn("epoch", explode(when(col("copies") > 0, epochs)))


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add each source's `target` size and the number of full `epochs` that fit in it."""
    max_size = max_epochs * col("source_size")
    weight = col("weight").cast("double")
    budget_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = budget_per_weight * weight > max_size
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            budget_share * F.sum("source_size")
            - F.sum(when(is_capped, max_size).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            break
        budget_per_weight = remaining_budget / uncapped_weight
        prev_n_capped = n_capped
    target = least(budget_per_weight * weight, max_size.cast("double"))
    epochs = zeroifnull(floor(try_divide(target, "source_size")))
    return sources.withColumns({"target": target, "epochs": epochs})


def _find_cutoff_keys(keyed_docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the largest sampling key included in each source's fractional epoch."""
    # Always use range partitioning, since any source may be too large to sort in one task.
    running_options = {
        "within": ["origin"],
        "order_by": ["key"],
        "largest": sys.maxsize,
    }
    running_totals = running(
        keyed_docs, "before", F.sum, col("size"), **running_options
    )
    remainder = col("target") - col("epochs") * col("source_size")
    with_budget = join_dimension(
        running_totals, plan.select("origin", remainder.alias("rest")), ["origin"]
    )
    sampled = with_budget.where(zeroifnull("before") + col("size") / 2 < col("rest"))
    return sampled.groupBy("origin").agg(F.max("key").alias("last_key"))


def _words() -> Column:
    return regexp_extract_all(text_or_empty(), lit(WORD), 0)
