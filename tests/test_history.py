"""Test SCD Type 2 snapshots and as-of joins against row-by-row reference implementations."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparkmart.errors import ConfigurationError, KeyViolationError
from sparkmart.operators import history
from sparkmart.operators.as_of import as_of_join
from sparkmart.operators.relations import new_schema
from tests.support import (
    assert_rows,
    with_failing_column,
    list_data_files,
    collect_row_counts,
)

EXTRACTS_SCHEMA = "id int, extracted int, value string, updated int"
FACTS_SCHEMA = "id int, time int"
HISTORY_SCHEMA = "id int, value string, valid_from int, valid_to int"

extract_rows = st.dictionaries(
    st.tuples(st.integers(0, 5), st.integers(1, 3)),
    st.tuples(st.sampled_from([None, "a", "A"]), st.none() | st.integers(0, 3)),
    min_size=8,
).map(lambda rows: [(*key, *values) for key, values in rows.items()])
few_examples = settings(max_examples=3, deadline=None, database=None, derandomize=True)


def by_timestamp(extracts, target):
    return history.snapshot_by_timestamp(
        extracts, target, ["id"], extracted_at="extracted", updated_at="updated"
    )


def by_columns(extracts, target):
    return history.snapshot_by_columns(
        extracts.drop("updated"),
        target,
        ["id"],
        extracted_at="extracted",
        checked=["value"],
    )


def closing_missing(extract, target):
    return history.snapshot_with_hard_deletes(
        extract.drop("updated"),
        target,
        ["id"],
        extracted_at="extracted",
        checked=["value"],
    )


def fitting_in(extracts, target):
    return history.merge_versions(
        extracts, target, ["id"], extracted_at="extracted", updated_at="updated"
    )


def expected_history(rows, strategy):
    versions, latest_by_key = [], {}
    for key, extracted, value, updated in sorted(rows, key=lambda row: row[1]):
        current = latest_by_key.get(key)
        if strategy is by_columns:
            valid_from = extracted
            is_new_version = current is None or current[1] != value
        else:
            valid_from = updated
            is_new_version = updated is not None and (
                current is None or updated > current[2]
            )
        if is_new_version:
            if current:
                current[3] = valid_from
            latest_by_key[key] = [key, value, valid_from, None]
            versions.append(latest_by_key[key])
    return versions


@pytest.mark.parametrize("strategy", [by_timestamp, by_columns])
@few_examples
@given(rows=extract_rows)
def test_incremental_snapshots_match_reference_and_are_idempotent(
    spark, frame, strategy, rows
):
    target = f"{new_schema(spark, 'test')}.history"
    for extracted in (1, 2, 3):
        strategy(
            frame(EXTRACTS_SCHEMA, *[row for row in rows if row[1] == extracted]),
            target,
        )
    assert_rows(history.read_history(spark, target), expected_history(rows, strategy))
    assert_rows(
        strategy(frame(EXTRACTS_SCHEMA, *rows), target),
        expected_history(rows, strategy),
    )


@pytest.mark.parametrize("strategy", [by_timestamp, by_columns])
def test_multi_extract_snapshot_matches_reference(schema, frame, any_size, strategy):
    rng = random.Random(1)
    rows = [
        (key, n, rng.choice([None, "a", "b"]), rng.choice([None, n + rng.randrange(5)]))
        for key, n_extracts in enumerate([60, 1, 5])
        for n in range(n_extracts)
    ]
    assert_rows(
        strategy(frame(EXTRACTS_SCHEMA, *rows), f"{schema}.t"),
        expected_history(rows, strategy),
    )


@pytest.mark.parametrize("strategy", [by_timestamp, by_columns, closing_missing])
def test_snapshot_deduplicates_identical_rows(schema, frame, any_size, strategy):
    for row in [(1, 1, "a", 1), (1, 2, None, 2)]:
        history_df = strategy(frame(EXTRACTS_SCHEMA, row, row, row), f"{schema}.t")
    assert_rows(history_df, [(1, "a", 1, 2), (1, None, 2, None)])


def test_hard_deleted_key_is_closed_and_can_be_reinserted(schema, frame):
    extracts = {
        1: {1: "a", 2: None, 3: "c"},
        2: {1: "a", 3: "C"},
        3: {2: None, 3: "C"},
        4: {3: "C"},
    }
    for extracted in [1, 2, 3, 4, 4, 3, 5]:
        rows = [
            (key, extracted, value, 0)
            for key, value in extracts.get(extracted, {}).items()
        ]
        history_df = closing_missing(frame(EXTRACTS_SCHEMA, *rows), f"{schema}.t")
    reinserted = [(2, None, 1, 2), (2, None, 3, 4)]
    assert_rows(
        history_df, [(1, "a", 1, 3), *reinserted, (3, "c", 1, 2), (3, "C", 2, None)]
    )
    with pytest.raises(ConfigurationError, match="one extract"):
        closing_missing(
            frame(EXTRACTS_SCHEMA, (1, 6, "a", 0), (1, 7, "a", 0)), f"{schema}.t"
        )


@pytest.mark.parametrize("strategy", [by_timestamp, by_columns, closing_missing])
def test_rejected_or_failed_snapshot_leaves_history_unchanged(
    spark, schema, frame, strategy
):
    target = f"{schema}.t"
    updated_row = (1, 2, "b", 2)
    counts_before = collect_row_counts(
        strategy(frame(EXTRACTS_SCHEMA, (1, 1, "a", 1)), target)
    )
    for invalid_rows in ([updated_row, (1, 2, "c", 3)], [(None, 2, "b", 2)]):
        with pytest.raises(KeyViolationError):
            strategy(frame(EXTRACTS_SCHEMA, *invalid_rows), target)
    with pytest.raises(Exception, match="made to fail"):
        strategy(
            with_failing_column(frame(EXTRACTS_SCHEMA, updated_row), "value"), target
        )
    assert collect_row_counts(history.read_history(spark, target)) == counts_before


@pytest.mark.parametrize("strategy", [by_timestamp, by_columns, fitting_in])
def test_closed_versions_are_not_rewritten(spark, schema, frame, strategy):
    target = f"{schema}.t"
    strategy(frame(EXTRACTS_SCHEMA, (1, 1, "a", 1), (1, 2, "b", 2)), target)
    closed_files = {file for file in list_data_files(spark, target) if "closed" in file}
    history_df = strategy(frame(EXTRACTS_SCHEMA, (1, 3, "c", 3)), target)
    assert_rows(
        history_df.select("value", "valid_to"), [("a", 2), ("b", 3), ("c", None)]
    )
    assert closed_files and closed_files <= list_data_files(spark, target)


def test_late_arriving_versions_are_merged_in_timestamp_order(schema, frame, any_size):
    batches = [
        [(1, 4, "newest", 30), (1, 3, "extracted later", 10), (2, 1, "other", 5)],
        [(1, 2, "between", 20), (1, 5, "undated", None)],
        [(1, 1, "oldest", 10), (1, 2, "between", 20)],
    ]
    for rows in batches:
        history_df = fitting_in(frame(EXTRACTS_SCHEMA, *rows), f"{schema}.t")
    merged_versions = [
        (1, "oldest", 10, 20),
        (1, "between", 20, 30),
        (1, "newest", 30, None),
    ]
    assert_rows(history_df.drop("extracted"), [*merged_versions, (2, "other", 5, None)])


@few_examples
@given(rows=extract_rows.flatmap(st.permutations))
def test_merge_versions_is_independent_of_arrival_order(spark, frame, rows):
    schema = new_schema(spark, "test")
    for batch in (rows[0::3], rows[1::3], rows[2::3], rows[0::3]):
        incremental_df = fitting_in(
            frame(EXTRACTS_SCHEMA, *batch), f"{schema}.piecemeal"
        )
    assert collect_row_counts(incremental_df) == collect_row_counts(
        fitting_in(frame(EXTRACTS_SCHEMA, *rows), f"{schema}.whole")
    )


@pytest.mark.parametrize("n_versions", [3, 65, 5000])
def test_as_of_join_matches_version_valid_at_event_time(frame, any_size, n_versions):
    versions = [(1, f"v{n}", 10 * n, 10 * n + 10) for n in range(n_versions - 1)]
    versions += [
        (1, "open", 10 * n_versions - 10, None),
        (2, "ended", 0, 5),
        (2, "back", 20, None),
    ]
    event_times = [
        None,
        -1,
        0,
        5,
        9,
        10,
        639,
        640,
        40959,
        40960,
        10 * n_versions - 10,
        10**6,
    ]
    facts = [(key, ts) for key in (1, 1, 2, 3, None) for ts in event_times]

    def find_version(key, ts):
        for version_key, value, start, end in versions:
            if (
                key == version_key
                and ts is not None
                and start <= ts
                and (end is None or ts < end)
            ):
                return value, start, end
        return None, None, None

    joined_df = as_of_join(
        frame(FACTS_SCHEMA, *facts), frame(HISTORY_SCHEMA, *versions), ["id"], "time"
    )
    assert_rows(joined_df, [(*fact, *find_version(*fact)) for fact in facts])
