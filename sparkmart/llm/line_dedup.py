"""Remove exact and near-duplicate lines across a corpus using built-in Spark functions."""

from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import accumulate
from math import comb
from string import whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_repeat,
    array_size,
    array_union,
    arrays_zip,
    bit_get,
    bit_or,
    bit_xor,
    coalesce,
    col,
    collect_list,
    encode,
    flatten,
    greatest,
    inline,
    length,
    lit,
    ltrim,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from sparkmart.llm.corpus import keyed_rows, keyed_texts, settle, settled_briefly
from sparkmart.llm.linking import (
    JaccardVerifier,
    meets_threshold,
    find_shared_buckets,
    similar_classes,
    deduplicate_pair_buckets,
)
from sparkmart.operators.joins import join_dimension, lookup

# Fixed-width encodings allow slicing a shingle by offset without scanning the line.
# Signatures only generate candidates, so they can treat the rare surrogate pair as two characters.
_EXACT_ENCODING = ("UTF-32", 4)
_COMPACT_ENCODING = ("UTF-16BE", 2)
# Shingles reduced per row before updating the line's MinHash values. Must be a power of two.
_SHINGLES_PER_ROW = 16
# The leading bits determine the minimum, so bit rotations of one hash give several permutations.
_ROTATIONS = range(0, 64, 4)
# Sketches are packed into 64-bit words. The top byte is left unused to prevent overflow in sums.
_WORD_BYTES = 7
# Up to this bucket size, comparing all sketches is cheaper than fetching the lines.
_PREFILTER_BUCKET_SIZE = 1024
# Maximum probability that the sketch prefilter rejects a pair of similar lines.
_SKETCH_FALSE_NEGATIVE_RATE = 1e-9


def dedup_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_chars: int = 8,
    bands: int = 10,
    band_rows: int = 3,
) -> DataFrame:
    """Keep one line per cluster of similar lines in `docs`, and add `n_lines` and `n_removed`.

    Two lines are similar if their sets of character shingles have a Jaccard similarity of at least
    `threshold`; a line shorter than a shingle is treated as one shingle. MinHash LSH generates
    candidate pairs, and each match is verified. The default bands miss a pair at 0.8 with
    probability below 0.1%, and almost never miss one at 0.9. The first line of each connected
    component is kept, ordered by `doc_id` and then position.

    Blank lines are preserved and not counted. Every row is returned, even if all its lines are
    removed, and null text stays null. Duplicate rows count as one document and get the same text.
    """
    signatures = _compute_signatures(
        _distinct_lines(docs), shingle_chars, bands, band_rows
    )
    with settled_briefly(
        signatures.withColumn("node", monotonically_increasing_id())
    ) as signatures:
        members = deduplicate_pair_buckets(
            find_shared_buckets(signatures.select("node", "bands"))
        )
        colliding_lines = _filter_member_lines(signatures.drop("bands"), members)
        distinct_bitmaps = settle(_build_line_bitmaps(signatures))
    members = _prefilter_by_sketch(
        members, colliding_lines, bands * band_rows, threshold
    )
    candidates = _filter_member_lines(colliding_lines.drop("sketch"), members)
    verifier = JaccardVerifier(
        threshold,
        terms=lambda line: _hash_shingles(line, shingle_chars),
        similarity=lambda a, b: _jaccard(a, b, threshold),
        weights=_unit_weights,
    )
    clusters = similar_classes(members, _lines_at(docs, candidates), verifier)
    return _apply_line_masks(
        docs,
        _build_keep_masks(
            distinct_bitmaps,
            _build_line_bitmaps(_find_duplicate_lines(candidates, clusters)),
        ),
    )


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """Deduplicate non-blank lines by 128-bit hash, keeping the first occurrence and its position."""
    lines = keyed_texts(docs).select(
        "doc", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    hash_cols = xxhash64("line").alias("high"), xxhash64(lit(1), "line").alias("low")
    first_occurrence = F.min(
        struct("doc.doc_id", "doc.text_hash", "line_no", "line")
    ).alias("first")
    distinct = (
        lines.where(_has_word(col("line"))).groupBy(*hash_cols).agg(first_occurrence)
    )
    return distinct.select("high", "low", "first.*")


def _compute_signatures(
    lines: DataFrame, shingle_chars: int, bands: int, band_rows: int
) -> DataFrame:
    """Return each line's doc, line_no, LSH `bands` and a `sketch` of one byte per MinHash value.

    MinHash values are aggregated over exploded shingles because aggregates support codegen, unlike
    higher-order array functions. Lines are already partitioned by hash, so no shingle is shuffled.
    """
    key_cols = ["high", "low", "doc_id", "text_hash", "line_no"]
    encoding, char_bytes = _COMPACT_ENCODING
    width = char_bytes * shingle_chars
    stride = char_bytes * _SHINGLES_PER_ROW
    offsets = range(0, stride, char_bytes)
    # Start and offset have no bits in common, so `|` adds them without an overflow check.
    shingles = {
        offset: f"substring(wide, least(start | {offset}, last), {width})"
        for offset in offsets
    }
    hashed = (
        lines.select(*key_cols, encode("line", encoding).alias("wide"))
        .selectExpr("*", f"greatest(length(wide) - {width - 1}, 1) AS last")
        .selectExpr("*", f"explode(sequence(1, last, {stride})) AS start")
        .selectExpr(
            *key_cols,
            *[
                f"xxhash64({shingle}) AS at_{offset}"
                for offset, shingle in shingles.items()
            ],
        )
    )
    minhash_aggs = _minhash_aggregates(
        [f"at_{offset}" for offset in offsets], bands * band_rows
    )
    minhash_cols = [f"minimum_{i}" for i in range(len(minhash_aggs))]
    band_keys = [
        xxhash64(lit(band), *minhash_cols[band::bands]) for band in range(bands)
    ]
    signatures = (
        hashed.groupBy(*key_cols).agg(*minhash_aggs).toDF(*key_cols, *minhash_cols)
    )
    signatures = signatures.withColumns(
        {"bands": array(*band_keys), "sketch": _build_sketch(minhash_cols)}
    )
    return signatures.select(
        struct("doc_id", "text_hash").alias("doc"), "line_no", "bands", "sketch"
    )


def _minhash_aggregates(hash_cols: Sequence[str], count: int) -> list[Column]:
    """Build MinHash aggregates over `hash_cols` for `count` random permutations.

    The second half reverses the permutations of the first, so a band rarely contains both the
    minimum and the maximum of the same permutation.
    """
    permutations = [
        ", ".join(_permutation_sql(name, i) for name in hash_cols)
        for i in range((count + 1) // 2)
    ]
    agg_exprs = [f"min(least({permutation}))" for permutation in permutations]
    agg_exprs += [f"max(greatest({permutation}))" for permutation in permutations]
    return [F.expr(expr) for expr in agg_exprs[:count]]


def _permutation_sql(value: str, index: int) -> str:
    seed, rotation_index = divmod(index, len(_ROTATIONS))
    if seed:
        # Rehash, since an XOR mask alone would favour the same shingles in every band.
        value = f"xxhash64({value} ^ xxhash64({seed}))"
    bits = _ROTATIONS[rotation_index]
    return f"({value} << {bits}) | ({value} >>> {64 - bits})" if bits else value


def _build_sketch(minhash_cols: Sequence[str]) -> Column:
    """Pack the low byte of each MinHash value into a struct of 64-bit words."""
    shifted_bytes = [
        f"(({name} & 255) << {8 * (i % _WORD_BYTES)})"
        for i, name in enumerate(minhash_cols)
    ]
    words = {
        offset: shifted_bytes[offset : offset + _WORD_BYTES]
        for offset in range(0, len(minhash_cols), _WORD_BYTES)
    }
    return struct(
        *[
            F.expr(" | ".join(word)).alias(f"at_{offset}")
            for offset, word in words.items()
        ]
    )


def _count_sketch_matches(n_hashes: int) -> Column:
    """Count the matching bytes of `sketch` and `other_sketch`, one 64-bit word at a time."""
    low_mask, high_mask = (f"{int(byte * _WORD_BYTES, 16)}L" for byte in ("7f", "80"))
    xor_words = [
        f"(sketch.at_{offset} ^ other_sketch.at_{offset})"
        for offset in range(0, n_hashes, _WORD_BYTES)
    ]
    # The addition carries into a byte's high bit if any of its seven low bits is set.
    mismatch_counts = [
        f"bit_count(((({word} & {low_mask}) + {low_mask}) | {word}) & {high_mask})"
        for word in xor_words
    ]
    return n_hashes - F.expr(" + ".join(mismatch_counts))


def _filter_member_lines(lines: DataFrame, members: DataFrame) -> DataFrame:
    """Return the `lines` whose node appears in `members`."""
    nodes = settle(members.select("node").distinct())
    return settle(join_dimension(lines, nodes, ["node"], "left_semi"))


def _prefilter_by_sketch(
    members: DataFrame, signatures: DataFrame, n_hashes: int, threshold: float
) -> DataFrame:
    """Drop `members` whose sketch is not similar to any other in their bucket.

    Random collisions between unrelated lines grow quadratically with corpus size. Such lines match
    on little more than the colliding band, so sketches filter them out before any text is fetched.
    Very large buckets pass through unfiltered.
    """
    should_prefilter = col("size") <= _PREFILTER_BUCKET_SIZE
    is_similar = _count_sketch_matches(n_hashes) >= _min_sketch_matches(
        n_hashes, threshold
    )
    is_collision = F.expr("bucket = other_bucket AND node != other_node")
    sketches = members.where(should_prefilter).join(
        signatures.select("node", "sketch"), "node"
    )
    with settled_briefly(sketches) as sketches:
        other_sketches = sketches.toDF(*[f"other_{name}" for name in sketches.columns])
        matched = sketches.join(
            other_sketches, is_collision & is_similar, "left_semi"
        ).drop("sketch")
        return settle(matched.unionByName(members.where(~should_prefilter)))


def _min_sketch_matches(n_hashes: int, threshold: float) -> int:
    """Return how many MinHash matches to require while meeting `_SKETCH_FALSE_NEGATIVE_RATE`."""
    p = Fraction(threshold)
    binomial_pmf = (
        comb(n_hashes, k) * p**k * (1 - p) ** (n_hashes - k) for k in range(n_hashes)
    )
    return sum(cdf <= _SKETCH_FALSE_NEGATIVE_RATE for cdf in accumulate(binomial_pmf))


def _lines_at(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Return the `node` and line text (`content`) for each position in `places`."""
    line_refs = collect_list(struct("node", "line_no")).alias("wanted")
    matched_docs = join_dimension(
        keyed_texts(docs), _aggregate_per_document(places, line_refs), ["doc"]
    )

    def select_lines(lines: Column) -> Column:
        return transform(
            "wanted", lambda ref: struct(ref["node"], lines[ref["line_no"]])
        )

    entries = matched_docs.select(inline(_bind_once(split("text", "\n"), select_lines)))
    return entries.toDF("node", "content").dropDuplicates(["node"])


def _aggregate_per_document(places: DataFrame, agg_expr: Column) -> DataFrame:
    """Aggregate per document, grouping by the key's fields as they sort much faster than a struct."""
    documents = places.groupBy("doc.text_hash", "doc.doc_id").agg(agg_expr)
    key = struct("doc_id", "text_hash").alias("doc")
    return settle(documents.select(key, documents.columns[-1]))


def _build_line_bitmaps(places: DataFrame) -> DataFrame:
    """Encode line positions as `bits`, one bitmap per document and 64-line block from `first`."""
    block_start = F.expr("line_no >> 6 << 6 AS first")
    bit = F.expr("1L << (line_no & 63)")
    return places.groupBy("doc.doc_id", "doc.text_hash", block_start).agg(
        bit_or(bit).alias("bits")
    )


def _build_keep_masks(
    distinct_bitmaps: DataFrame, duplicate_bitmaps: DataFrame
) -> DataFrame:
    """Build `masks` of the lines to keep per `doc`: its distinct lines minus near duplicates."""
    blocks = distinct_bitmaps.unionByName(duplicate_bitmaps).groupBy(
        "doc_id", "text_hash", "first"
    )
    blocks = blocks.agg(bit_xor("bits").alias("bits"))
    blocks = blocks.withColumn("doc", struct("doc_id", "text_hash"))
    return _aggregate_per_document(
        blocks, collect_list(struct("first", "bits")).alias("masks")
    )


def _mask_to_line_numbers(mask: Column) -> Column:
    bits = sequence(lit(0), length(F.bin(mask["bits"])) - 1)
    set_bits = F.filter(bits, lambda bit: bit_get(mask["bits"], bit) == 1)
    return transform(set_bits, lambda bit: mask["first"] + bit)


def _find_duplicate_lines(places: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the positions of all but the first line in each cluster."""
    roots = clusters.select(col("root").alias("node"), "root").distinct()
    members = settle(places.join(clusters.union(roots), "node"))
    first_node = F.min(struct("doc", "line_no", "node"))["node"].alias("first")
    with_first_node = lookup(members, members.groupBy("root").agg(first_node), ["root"])
    return with_first_node.where(col("node") != col("first")).select("doc", "line_no")


def _apply_line_masks(docs: DataFrame, masks: DataFrame) -> DataFrame:
    """Filter each document's text to its blank lines and the lines set in `masks`."""
    rows = join_dimension(keyed_rows(docs), masks, ["doc"], "left")
    mask_indices = coalesce(flatten(transform("masks", _mask_to_line_numbers)), array())
    rows = rows.withColumn("lines", split("row.text", "\n"))
    non_blank_indices = array_compact(
        transform("lines", lambda line, i: when(_has_word(line), i))
    )
    rows = rows.withColumn("worded", non_blank_indices)
    rows = rows.withColumn("gone", array_except("worded", mask_indices))
    retained_indices = array_except(sequence(lit(0), array_size("lines") - 1), "gone")
    text = array_join(transform(retained_indices, lambda i: col("lines")[i]), "\n")
    row = (
        col("row")
        .withField("text", text)
        .withField("n_lines", zeroifnull(array_size("worded")))
        .withField("n_removed", zeroifnull(array_size("gone")))
    )
    return rows.select(inline(array(row)))


def _hash_shingles(line: Column, shingle_chars: int) -> Column:
    """Return the 64-bit hashes of a line's shingles, including duplicates."""
    encoding, char_bytes = _EXACT_ENCODING
    width = char_bytes * shingle_chars

    def hash_encoded(encoded: Column) -> Column:
        last_start = greatest(length(encoded) - (width - 1), lit(1))
        starts = sequence(lit(1), last_start, lit(char_bytes))
        return transform(
            starts, lambda start: xxhash64(substring(encoded, start, width))
        )

    return _bind_once(encode(line, encoding), hash_encoded)


def _jaccard(left: Column, right: Column, threshold: float) -> Column:
    """Return the Jaccard similarity, or an upper bound if that bound is below `threshold`.

    Counting duplicates as shared can only overestimate, so most dissimilar pairs need just a union.
    """
    union_size = size(array_union(left, right))
    upper_bound = (size(left) + size(right)) / union_size - 1
    exact = (size(array_distinct(left)) + size(array_distinct(right))) / union_size - 1
    return when(meets_threshold(upper_bound, threshold), exact).otherwise(upper_bound)


def _unit_weights(shingles: Column) -> Column:
    distinct_shingles = array_distinct(shingles)
    return arrays_zip(
        distinct_shingles, array_repeat(lit(1.0), size(distinct_shingles))
    )


def _has_word(line: Column) -> Column:
    return ltrim(line, lit(whitespace)) != ""


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once regardless of how often it is referenced."""
    return transform(array(value), func)[0]
