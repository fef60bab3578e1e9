"""Tests for data quality rules, check suites and validation before publishing."""

import pytest

from sparkmart.errors import VerificationError
from sparkmart.operators.checks import (
    AcceptedValues,
    Check,
    NotNull,
    Relationship,
    Unique,
    validate_and_publish,
    run_checks,
)
from sparkmart.operators.comparisons import require_same_rows
from tests.support import assert_rows, with_failing_column, list_relation_names


@pytest.fixture
def rows(frame):
    return frame(
        "id int, code string", (1, "a"), (2, "A"), (2, "A"), (None, ""), (None, None)
    )


@pytest.fixture
def parent(frame):
    return frame("name string", ("a",), ("a",), (None,), ("unused",))


def test_each_rule_reports_expected_violations(rows, parent, any_size):
    assert_rows(NotNull(["id"]).violations(rows), [(None, ""), (None, None)])
    assert_rows(Unique(["id"]).violations(rows), [(2, 2)])
    assert_rows(
        AcceptedValues("code", ["a", None]).violations(rows), [("A", 2), ("", 1)]
    )
    assert_rows(
        AcceptedValues("code", []).violations(rows), [("a", 1), ("A", 2), ("", 1)]
    )
    orphans_df = Relationship("code", parent, "name").violations(rows)
    assert_rows(orphans_df, [(2, "A"), (2, "A"), (None, "")])


def test_suite_runs_all_checks_and_stores_violations(spark, schema, rows):
    checks = [
        Check("misdeclared", rows, NotNull(["missing"])),
        Check("crashing", with_failing_column(rows, "id"), NotNull(["id"])),
        Check("repeats", rows, Unique(["id"])),
        Check("sound", rows, AcceptedValues("id", [1, 2])),
    ]
    run_checks(spark, checks, schema)
    assert_rows(
        spark.table(f"{schema}.check_results"),
        [
            ("misdeclared", None, "error"),
            ("crashing", None, "error"),
            ("repeats", 1, "fail"),
            ("sound", 0, "pass"),
        ],
    )
    assert_rows(spark.table(f"{schema}.failures_repeats"), [(2, 2)])
    assert list_relation_names(spark, schema) == [
        "check_results",
        "failures_repeats",
        "failures_sound",
    ]


def test_publishes_valid_rows_and_quarantines_invalid_rows(
    spark, schema, frame, parent, any_size
):
    records = [(1, 10, "a"), (1, 10, "a"), (2, 11, "a"), (2, 12, "A"), (None, 13, None)]
    df = frame("id int, seq int, code string", *records)
    rules = [NotNull(["id"]), Unique(["id"]), Relationship("code", parent, "name")]
    valid_df, rejected_df = validate_and_publish(
        df, rules, f"{schema}.t", f"{schema}.q", row_id="seq"
    )
    assert_rows(valid_df, records[:1])
    reasons = ["unique", "unique,relationships", "not_null"]
    assert_rows(
        rejected_df, [(*record, reason) for record, reason in zip(records[2:], reasons)]
    )
    assert list_relation_names(spark, schema) == ["q", "t"]


def test_publishes_nothing_when_rule_evaluation_raises(spark, schema, rows, parent):
    rules = [Relationship("code", with_failing_column(parent, "name"), "name")]
    with pytest.raises(Exception, match="made to fail"):
        validate_and_publish(rows, rules, f"{schema}.t", f"{schema}.q", row_id="id")
    assert list_relation_names(spark, schema) == []


@pytest.mark.parametrize(
    "other", [[(1, None)], [(None, 1), (None, 1)], [(1, None), (2, None)]]
)
def test_require_same_rows_compares_values_and_duplicate_counts(frame, other):
    duplicates_df = frame("a int, b int", (1, None), (1, None))
    require_same_rows(duplicates_df, duplicates_df.select("b", "a").repartition(2))
    with pytest.raises(VerificationError):
        require_same_rows(duplicates_df, frame("a int, b int", *other))
