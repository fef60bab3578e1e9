"""Tests for fuzzy line deduplication, checked against a brute-force pairwise comparison."""

from random import Random
from string import ascii_lowercase
from unittest.mock import patch

from sparkmart.llm import line_dedup
from sparkmart.llm.line_dedup import dedup_lines
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    replace_words,
    find_cluster_representatives,
    generate_text,
    runs_python,
    with_clashing_columns,
)
from tests.support import assert_rows, final_plan, settings, stored_sizes


def shingles(line):
    return {line[i : i + 8] for i in range(max(len(line) - 7, 1))}


def are_similar(left, right):
    return 5 * len(left & right) >= 4 * len(left | right)


def expected_deduplicated_texts(rows):
    """Yield each document's expected output row, keeping only the first line of each cluster."""
    texts = {
        (doc_id is not None, doc_id or 0, text): text for doc_id, text in rows if text
    }
    lines = {
        (doc, i): line for doc in texts for i, line in enumerate(texts[doc].split("\n"))
    }
    shingle_sets = {
        key: shingles(line) for key, line in lines.items() if line.encode().strip()
    }
    representatives = find_cluster_representatives(
        shingle_sets, lambda a, b: are_similar(shingle_sets[a], shingle_sets[b])
    )
    for doc_id, text in rows:
        line_keys = [
            key for key in lines if key[0] == (doc_id is not None, doc_id or 0, text)
        ]
        retained_lines = [
            lines[key] for key in line_keys if representatives.get(key, key) == key
        ]
        n_lines = sum(key in shingle_sets for key in line_keys)
        yield doc_id, text and "\n".join(retained_lines), n_lines, len(line_keys) - len(
            retained_lines
        )


def test_keeps_one_line_per_cluster(frame, any_size):
    base_line = generate_text(1, 120)
    other_line = generate_text(2, 60)
    # Adjacent lines in the chain are similar, but its endpoints are below the threshold.
    chain = [replace_words(base_line, *range(0, 8 * step, 4)) for step in range(1, 13)]
    assert len(shingles(base_line) & shingles(chain[-1])) < 0.8 * len(
        shingles(base_line)
    )
    rows = [
        (3, f"{chain[-1]}\n\nHome\n{other_line}\nHome\n"),
        (4, "\n".join([base_line, "home", "Home", " ", *chain[:-1]])),
        (5, replace_words(other_line, 30, word="𝒳𝒳")),
        (6, replace_words(other_line, *range(0, 60, 5))),
        (7, "ab " * 400 + "\n" + "ab " * 300),
        *EDGE_CASE_ROWS,
    ]
    deduped_df = dedup_lines(
        with_clashing_columns(frame(DOCS_SCHEMA, *rows), "N_LINES", "gone")
    )
    assert_rows(
        deduped_df.select("doc_id", "text", "n_lines", "n_removed"),
        expected_deduplicated_texts(rows),
    )
    assert_rows(
        deduped_df.select("kept", "lines", "gone", "`a.b`").distinct(), [("kept",) * 4]
    )
    assert not runs_python(deduped_df)


def test_finds_pairs_at_and_just_above_threshold(frame):
    # Pair each synthetic line with a near-duplicate that differs only in its last character.
    lines = [
        "".join(Random(i).choices(ascii_lowercase, k=16 + i % 2)) for i in range(3000)
    ]
    pairs = [(line, f"{line[:-1]}!") for line in lines]
    assert all(are_similar(*map(shingles, pair)) for pair in pairs)
    deduped_df = dedup_lines(frame(DOCS_SCHEMA, *enumerate(map("\n".join, pairs))))
    assert deduped_df.where("n_removed != 1").count() <= 0.002 * len(pairs)


def random_letters(seed, count):
    """Generate a seeded random string of lowercase letters."""
    return "".join(Random(seed).choices(ascii_lowercase, k=count))


def test_does_not_materialize_shingles_for_repeatedly_compared_lines(frame):
    # Groups of six lines share 75% of their text, which is below the similarity threshold.
    lines = [
        random_letters(i // 6, 1500) + random_letters(1000 + i, 500) for i in range(120)
    ]
    with stored_sizes() as sizes:
        deduped_df = dedup_lines(frame(DOCS_SCHEMA, *enumerate(lines)))
    assert_rows(deduped_df, [(i, line, 1, 0) for i, line in enumerate(lines)])
    assert sum(sizes.values()) < 3 * sum(map(len, lines))


def test_does_not_fetch_lines_for_false_positive_candidates(frame):
    lines = [
        random_letters(i % 60, 30) + random_letters(100 + i, 200) for i in range(3000)
    ]
    lines.append(f"{lines[0]}!")
    fetch_patch = patch.object(line_dedup, "_lines_at", wraps=line_dedup._lines_at)
    with fetch_patch as fetch_spy, stored_sizes() as sizes:
        deduped_df = dedup_lines(frame(DOCS_SCHEMA, *enumerate(lines)))
    assert_rows(deduped_df.where("n_removed > 0").select("doc_id"), [(3000,)])
    assert fetch_spy.call_args.args[1].count() < 20
    assert not max(sizes, key=sizes.get).exists()


def test_finds_all_duplicates_in_bucket_too_large_for_sketch_comparison(frame):
    lines = [f"{random_letters(1, 300)} {i}" for i in range(1500)]
    deduped_df = dedup_lines(frame(DOCS_SCHEMA, *enumerate(lines)))
    assert_rows(deduped_df.where("n_removed = 0").select("doc_id"), [(0,)])


def test_pair_colliding_in_many_bands_is_compared_in_one_bucket(frame):
    rows = [
        (i, f"{random_letters(i, 200)}\n{random_letters(i, 200)}!") for i in range(50)
    ]
    with patch.object(
        line_dedup, "similar_classes", wraps=line_dedup.similar_classes
    ) as cluster_spy:
        deduped_df = dedup_lines(frame(DOCS_SCHEMA, *rows))
    assert_rows(deduped_df, [(i, random_letters(i, 200), 2, 1) for i in range(50)])
    assert cluster_spy.call_args.args[0].count() == 2 * len(rows)


def test_removing_long_run_of_near_duplicates_preserves_adjacent_lines(frame):
    lines = [
        *[f"{random_letters(1, 200)} {i}" for i in range(140)],
        random_letters(2, 50),
    ]
    deduped_df = dedup_lines(frame(DOCS_SCHEMA, (1, "\n".join(lines))))
    assert_rows(deduped_df, [(1, f"{lines[0]}\n{lines[-1]}", 141, 139)])


def test_hashes_per_shingle_do_not_grow_with_signature_length(frame):
    lines_df = line_dedup._distinct_lines(
        frame(DOCS_SCHEMA, (1, random_letters(1, 100)))
    )
    short_sig_df, long_sig_df = (
        line_dedup._compute_signatures(lines_df, 8, 10, band_rows)
        for band_rows in (1, 3)
    )
    with settings(lines_df.sparkSession, {"spark.sql.debug.maxToStringFields": "1000"}):
        assert final_plan(long_sig_df).count("xxhash64") == final_plan(
            short_sig_df
        ).count("xxhash64")


def test_packed_sketches_count_matching_low_bytes(frame):
    rng = Random(3)
    values = (0, 1, 127, 128, 255, 256, -1, -128, 2**63 - 1)
    rows = [rng.choices(values, k=60) for _ in range(200)]
    columns = [f"minimum_{i}" for i in range(60)]
    sketches_df = frame(
        ", ".join(f"{name} long" for name in columns), *rows
    ).withColumns(
        {
            "sketch": line_dedup._build_sketch(columns[:30]),
            "other_sketch": line_dedup._build_sketch(columns[30:]),
        }
    )
    expected = [
        (sum(a % 256 == b % 256 for a, b in zip(row, row[30:])),) for row in rows
    ]
    assert_rows(sketches_df.select(line_dedup._count_sketch_matches(30)), expected)


def test_repeated_shingles_count_once_with_any_number_of_bands(frame):
    # The first two lines share most of their text, but only half of their distinct shingles.
    repeated_text = random_letters(1, 40)
    lines = [
        repeated_text * 9 + random_letters(2, 20),
        repeated_text * 9 + random_letters(3, 20),
    ]
    rows = list(enumerate([*lines, repeated_text * 2 + random_letters(2, 20)]))
    assert_rows(
        dedup_lines(frame(DOCS_SCHEMA, *rows), bands=35, band_rows=1),
        expected_deduplicated_texts(rows),
    )


def test_empty_input(frame):
    assert_rows(dedup_lines(frame(DOCS_SCHEMA)), [])
