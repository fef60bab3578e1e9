"""Suggest column types from the naming conventions in a catalog.

The model is a table of name features (`cue`), each with the most common type among the names that
have it. A name's features are its ending, which is the text after its last underscore; its short
suffixes without trailing digits, which relate NETAMT and FEE_AMT2 to the ending AMT; and an empty
feature shared by all names. An ending seen in training takes precedence; the rest are fallbacks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    inline,
    lit,
    min_by,
    right,
    rtrim,
    sqrt,
    struct,
    substring_index,
    when,
)

from sparkmart.functions.names import normalize_name
from sparkmart.operators.joins import lookup

_MAX_SUFFIX_LENGTH = 6


def train_type_model(columns: DataFrame) -> DataFrame:
    """Train on column_name and data_type, returning is_ending, cue, suggested_type and weight."""
    examples = columns.groupBy(
        normalize_name("column_name").alias("name"),
        normalize_name("data_type").alias("type"),
    ).count()
    type_counts = (
        examples.select("type", "count", _explode_name_features(col("name")))
        .groupBy("is_ending", "cue", "type")
        .agg(F.sum("count").alias("count"))
    )
    max_count = F.max("count")
    total_count = F.sum("count")
    # Relative frequency of the most common type, discounted for features with few examples.
    confidence = (max_count - sqrt(max_count)) / total_count
    return type_counts.groupBy("is_ending", "cue").agg(
        min_by("type", struct(-col("count"), "type")).alias("suggested_type"),
        when(col("is_ending"), 1.0).otherwise(confidence).alias("weight"),
    )


def suggest_types(columns: DataFrame, model: DataFrame) -> DataFrame:
    """Add suggested_type from each column_name's top-weighted feature; null for an empty model."""
    normalized = columns.withColumn("_name", normalize_name("column_name"))
    features = (
        normalized.select("_name")
        .distinct()
        .select("_name", _explode_name_features(col("_name")))
    )
    best_type = min_by("suggested_type", struct(-col("weight"), "suggested_type"))
    candidates = lookup(features, model, ["is_ending", "cue"]).groupBy("_name")
    result = lookup(
        normalized, candidates.agg(best_type.alias("suggested_type")), ["_name"], "left"
    )
    return result.drop("_name")


def _explode_name_features(name: Column) -> Column:
    """Explode a name into one row per feature, with columns is_ending and cue."""

    def build_feature(is_ending: bool, text: Column) -> Column:
        return struct(lit(is_ending).alias("is_ending"), text.alias("cue"))

    stem = rtrim(name, lit("0123456789"))
    suffixes = [
        build_feature(False, right(stem, lit(n))) for n in range(_MAX_SUFFIX_LENGTH + 1)
    ]
    ending = build_feature(True, substring_index(name, "_", -1))
    return inline(array_distinct(array(ending, *suffixes)))
