"""Find items with identical or similar token sets without an all-pairs comparison.

Identical sets are deduplicated first. The distinct sets are then matched using the pigeonhole
principle (Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity
Joins", VLDB 2015): if two sets differ in d tokens and are hashed into more than d / 2 parts, at
least one part is identical in both or differs by a single token. Only sets that match on such a
part are compared, with no false negatives. Parts hold about eight tokens, so a full set never has
to be collected, regardless of its size.

A part made of very frequent tokens would still produce a hot signature shared by many unrelated
sets. Prefix filtering requires those sets to also share one of their rarest tokens, as any two
similar sets do (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection",
WWW 2008).

Tokens are represented by their 64-bit hashes throughout.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from sparkmart.operators.joins import join_dimension, join_many_to_many, lookup
from sparkmart.operators.ordering import with_group_row_numbers
from sparkmart.workspace import checkpoint

# Part counts are rounded up to a power of this base to limit the partitionings per set.
_PART_COUNT_STEP = 1.25
# A signature is hot if more than this many sets share it.
_CROWD = 64
# Above this part count, hot signatures are merged to avoid repeating prefix tokens for each part.
_FEW_PARTS = 4


def compute_set_fingerprints(item_tokens: DataFrame) -> DataFrame:
    """Return each item's set size and fingerprint (`identity`) from (item, token) rows."""
    return _compute_fingerprints(_hash_tokens(item_tokens))


def find_similar_items(
    item_tokens: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return all item pairs whose token sets have a Jaccard similarity of at least `threshold`.

    `item_tokens` has one row per item and token. The result has item_a, item_b (the greater of the
    two), n_shared and n_union. Items with fewer than `min_size` distinct tokens are excluded.
    """
    item_tokens = checkpoint(_hash_tokens(item_tokens))
    items = checkpoint(
        _compute_fingerprints(item_tokens).where(col("size") >= min_size)
    )
    sets = checkpoint(
        items.groupBy("identity", "size")
        .agg(F.min("item").alias("item"), count("*").alias("n_items"))
        .withColumn("set_no", monotonically_increasing_id())
    )
    signatures = checkpoint(_compute_signatures(sets, item_tokens, threshold))
    overlaps = _overlaps(_find_candidate_pairs(signatures, threshold), signatures)
    similar_pairs = overlaps.where(
        _meets_threshold(col("n_shared"), col("n_union"), threshold)
    )
    self_pairs = sets.where(col("n_items") > 1).select(
        "set_no", "set_no", "size", "size"
    )
    set_items = items.join(sets.select("identity", "set_no"), "identity").select(
        "set_no", "item"
    )
    return _expand_to_item_pairs(
        checkpoint(similar_pairs.union(self_pairs)), checkpoint(set_items)
    )


def _hash_tokens(item_tokens: DataFrame) -> DataFrame:
    return item_tokens.select("item", xxhash64("token").alias("token")).distinct()


def _compute_fingerprints(hashed_df: DataFrame) -> DataFrame:
    """Compute each set's size and a 128-bit fingerprint that supports partial aggregation."""
    fingerprint = struct(bit_xor("token"), bit_xor(xxhash64("token")))
    return hashed_df.groupBy("item").agg(
        count("*").alias("size"), fingerprint.alias("identity")
    )


def _meets_threshold(part: Column, total: Column, threshold: Fraction) -> Column:
    return part * threshold.denominator >= total * threshold.numerator


def _part_count(size: Column, threshold: Fraction) -> Column:
    """Return the number of parts to split two similar sets into, given the smaller set's size."""
    diff_ratio = 1 / threshold - 1
    max_diffs = floor(size * diff_ratio.numerator / diff_ratio.denominator)
    min_parts = floor(max_diffs / 2) + 1
    rounded = floor(
        F.pow(lit(_PART_COUNT_STEP), ceil(log(_PART_COUNT_STEP, min_parts)))
    )
    return greatest(min_parts, rounded)


def _compute_signatures(
    sets: DataFrame, item_tokens: DataFrame, threshold: Fraction
) -> DataFrame:
    """For each set, partitioning and token, hash the token's part with that token removed.

    Every part, even an empty one, also gets a row with a null token and the hash of the full part.
    """
    candidate_sizes = sequence(floor(col("size") * float(threshold)), "size")
    counts = array_distinct(
        transform(candidate_sizes, lambda n: _part_count(n, threshold))
    )
    schemes = sets.select("item", "set_no", "size", explode(counts).alias("n_parts"))
    tokens = item_tokens.join(schemes, "item").withColumn(
        "part", pmod("token", "n_parts")
    )
    full_parts = schemes.withColumn(
        "part", explode(sequence(lit(0), col("n_parts") - 1))
    )

    part_window = Window.partitionBy("set_no", "n_parts", "part")
    part_hash = zeroifnull(bit_xor("token").over(part_window))
    signature = xxhash64("n_parts", "part", part_hash.bitwiseXOR(zeroifnull("token")))
    is_whole = col("token").isNull().alias("is_whole")
    return tokens.unionByName(full_parts, allowMissingColumns=True).select(
        "set_no", "size", "n_parts", "token", is_whole, signature.alias("signature")
    )


def _find_candidate_pairs(signed: DataFrame, threshold: Fraction) -> DataFrame:
    """Find pairs of sets with a part that is identical in both or differs by one token."""
    left, right = _split_hot_signatures(signed, threshold)
    right = right.select("set_no", "size", "signature").toDF(
        "other", "other_size", "signature"
    )
    smaller = least("size", "other_size")
    larger = greatest("size", "other_size")
    return (
        join_many_to_many(left.where("is_whole"), right, ["signature"])
        .where(col("set_no") != col("other"))
        .where(_meets_threshold(smaller, larger, threshold))
        .where(col("n_parts") == _part_count(smaller, threshold))
        .select(
            least("set_no", "other").alias("set_a"),
            greatest("set_no", "other").alias("set_b"),
            "n_parts",
            (smaller + larger).alias("sizes"),
        )
        .distinct()
    )


def _split_hot_signatures(
    signed: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return both sides of the signature join, with hot signatures split by prefix token."""
    signature_counts = signed.where("is_whole").groupBy("signature").count()
    hot_keys = checkpoint(
        signature_counts.where(col("count") > _CROWD).select("signature")
    )
    signatures = signed.drop("token")
    if hot_keys.count() == 0:
        return signatures, signatures
    regular_df = join_dimension(signatures, hot_keys, ["signature"], "left_anti")
    hot_df = join_dimension(signatures, hot_keys, ["signature"], "left_semi")
    hot_key = when(col("n_parts") <= _FEW_PARTS, col("signature")).otherwise(
        col("n_parts")
    )
    hot_df = checkpoint(hot_df.withColumn("signature", hot_key).distinct())

    tokens = signed.join(hot_df, "set_no", "left_semi").select(
        "set_no", "size", "token"
    )
    prefix_tokens = _select_prefix_tokens(
        checkpoint(tokens.dropna().distinct()), threshold
    )
    prefixed_df = checkpoint(hot_df.join(prefix_tokens, "set_no"))

    def build_join_side(*channels: Column) -> DataFrame:
        exploded = prefixed_df.withColumn(
            "channel", explode(array_distinct(array(*channels)))
        )
        rekeyed = exploded.withColumn(
            "signature", xxhash64("signature", "rare", "channel")
        )
        return regular_df.unionByName(rekeyed.select(*signatures.columns))

    # The two sides share a channel only if the token is flagged `is_rarest` on at least one side.
    return build_join_side(col("is_rarest")), build_join_side(
        ~col("is_rarest"), lit(True)
    )


def _select_prefix_tokens(tokens: DataFrame, threshold: Fraction) -> DataFrame:
    """Select each set's prefix: enough of its rarest tokens that any similar set contains one.

    `is_rarest` flags the shorter prefix that suffices when the other set is at least as large.
    """
    counts = lookup(tokens, tokens.groupBy("token").count(), ["token"])
    max_size = tokens.agg(F.max("size")).first()[0]
    order = ["count", "token"]
    ranked = with_group_row_numbers(
        counts, "rank", within=["set_no"], order_by=order, largest=max_size
    )
    size = col("size")
    remaining = size - col("rank") + 1
    is_rarest = _meets_threshold(remaining, size, 2 * threshold / (1 + threshold))
    return ranked.where(_meets_threshold(remaining, size, threshold)).select(
        "set_no", col("token").alias("rare"), is_rarest.alias("is_rarest")
    )


def _overlaps(candidates: DataFrame, signed: DataFrame) -> DataFrame:
    """Compute the intersection and union sizes for each candidate pair."""
    tokens = signed.select("set_no", "n_parts", "token")
    return (
        candidates.join(
            tokens.withColumnRenamed("set_no", "set_a"), ["set_a", "n_parts"]
        )
        .join(
            tokens.withColumnRenamed("set_no", "set_b"), ["set_b", "n_parts", "token"]
        )
        .groupBy("set_a", "set_b", "sizes")
        .agg(count("*").alias("n_shared"))
        .select(
            "set_a",
            "set_b",
            "n_shared",
            (col("sizes") - col("n_shared")).alias("n_union"),
        )
    )


def _expand_to_item_pairs(set_pairs: DataFrame, set_items: DataFrame) -> DataFrame:
    """Expand pairs of deduplicated sets into the corresponding item pairs."""
    with_item_a = join_many_to_many(set_pairs, set_items.toDF("set_a", "a"), ["set_a"])
    return (
        join_many_to_many(with_item_a, set_items.toDF("set_b", "b"), ["set_b"])
        .where((col("set_a") != col("set_b")) | (col("a") < col("b")))
        .select(
            least("a", "b").alias("item_a"),
            greatest("a", "b").alias("item_b"),
            col("n_shared").cast("int"),
            col("n_union").cast("int"),
        )
    )
