"""Data quality checks: four rule types, check suites, and validation before publishing.

String comparisons are exact. As with SQL constraints, nulls violate only the `NotNull` rule.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar, Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit

from sparkmart.functions.text import concat_matching_names
from sparkmart.operators.frames import any_null, deduplicate_by_id
from sparkmart.operators.joins import join_dimension
from sparkmart.operators.tables import build_table
from sparkmart.workspace import checkpoint, run_concurrently, create_local_dataframe

log = logging.getLogger(__name__)

FAILED_CHECKS = "failed_checks"


@dataclass(frozen=True)
class NotNull:
    """Require the columns to be non-null. Violations are the rows with a null in any of them."""

    kind: ClassVar[str] = "not_null"
    columns: Sequence[str]

    def offence(self, df: DataFrame, row_id: str | None = None) -> Column:
        return any_null(self.columns)

    def violations(self, df: DataFrame) -> DataFrame:
        return df.where(self.offence(df))


@dataclass(frozen=True)
class AcceptedValues:
    """Restrict a column to the listed values. Violations are other values, with their `n_rows`."""

    kind: ClassVar[str] = "accepted_values"
    column: str
    values: Sequence[object]

    @property
    def columns(self) -> Sequence[str]:
        return [self.column]

    def offence(self, df: DataFrame, row_id: str | None = None) -> Column:
        accepted = col(self.column).isin(
            [value for value in self.values if value is not None]
        )
        return col(self.column).isNotNull() & ~accepted

    def violations(self, df: DataFrame) -> DataFrame:
        return (
            df.where(self.offence(df))
            .groupBy(self.column)
            .agg(count("*").alias("n_rows"))
        )


@dataclass(frozen=True)
class Unique:
    """Require the columns to form a unique key. Violations are duplicate keys, with `n_rows`."""

    kind: ClassVar[str] = "unique"
    columns: Sequence[str]

    def offence(self, df: DataFrame, row_id: str | None = None) -> DataFrame:
        is_duplicate = F.min(row_id) < F.max(row_id) if row_id else count("*") > 1
        keys = self._by_key(df).agg(is_duplicate.alias("_is_shared"))
        return checkpoint(keys.where("_is_shared").select(*self.columns))

    def violations(self, df: DataFrame) -> DataFrame:
        return self._by_key(df).agg(count("*").alias("n_rows")).where(col("n_rows") > 1)

    def _by_key(self, df: DataFrame) -> GroupedData:
        return df.where(~any_null(self.columns)).groupBy(*self.columns)


@dataclass(frozen=True)
class Relationship:
    """Require foreign key values to exist in a parent table. Violations are the orphaned rows.

    Only distinct keys are compared. The child rows are then filtered by the orphaned keys,
    which avoids a shuffle as long as there are few of them.
    """

    kind: ClassVar[str] = "relationships"
    column: str
    parent: DataFrame
    parent_column: str

    @property
    def columns(self) -> Sequence[str]:
        return [self.column]

    def offence(self, df: DataFrame, row_id: str | None = None) -> DataFrame:
        child_keys = df.select(self.column).where(col(self.column).isNotNull())
        parent_keys = self.parent.select(self.parent_column, lit(True))
        keys = (
            child_keys.withColumn("_is_known", lit(False))
            .union(parent_keys)
            .groupBy(self.column)
        )
        orphaned_keys = keys.agg(bool_or("_is_known").alias("_is_known")).where(
            ~col("_is_known")
        )
        return checkpoint(orphaned_keys.select(self.column))

    def violations(self, df: DataFrame) -> DataFrame:
        return join_dimension(df, self.offence(df), [self.column], "left_semi")


class Rule(Protocol):
    """Interface for the rules used by `run_checks` and `validate_and_publish`."""

    kind: ClassVar[str]
    columns: Sequence[str]

    def offence(self, df: DataFrame, row_id: str | None = None) -> Column | DataFrame:
        """Return a predicate matching invalid rows, or a materialised DataFrame of their keys.

        If `row_id` is given, rows with the same value in that column count as a single row.
        """

    def violations(self, df: DataFrame) -> DataFrame:
        """Return a DataFrame of violations, which is empty if the rule passes."""


@dataclass(frozen=True)
class Check:
    """A rule applied to a DataFrame. `name` must be valid as part of a table name."""

    name: str
    rows: DataFrame
    rule: Rule


def run_checks(spark: SparkSession, checks: Sequence[Check], schema: str) -> DataFrame:
    """Run all checks, write the results to `schema`, and return the summary.

    Each check's violations go to `failures_<name>`. The summary, `check_results`, has check_name,
    n_failures and outcome: 'pass', 'fail', or 'error' for a check that could not be run.
    """
    results = run_concurrently(
        spark, *[partial(_run_check, check, schema) for check in checks]
    )
    summary_df = create_local_dataframe(
        spark, results, "check_name string, n_failures bigint, outcome string"
    )
    return build_table(summary_df, f"{schema}.check_results")


def flag_violations(
    df: DataFrame, rules: Mapping[str, Rule], row_id: str | None = None
) -> DataFrame:
    """Add a boolean column named after each rule that is true for rows that violate it."""
    tasks = [partial(rule.offence, df, row_id) for rule in rules.values()]
    for name, predicate_or_keys in zip(
        rules, run_concurrently(df.sparkSession, *tasks)
    ):
        if isinstance(predicate_or_keys, DataFrame):
            keys = predicate_or_keys.withColumn(name, lit(True))
            df = join_dimension(df, keys, predicate_or_keys.columns, "left").fillna(
                False, name
            )
        else:
            df = df.withColumn(name, predicate_or_keys)
    return df


def validate_and_publish(
    df: DataFrame, rules: Sequence[Rule], target: str, quarantine: str, *, row_id: str
) -> tuple[DataFrame, DataFrame]:
    """Publish valid rows, and quarantine invalid ones with a `failed_checks` column.

    Rows with the same `row_id` must be identical and are deduplicated. All rules are evaluated
    before any write, on only the columns they need. Returns the target and quarantine tables.
    """
    rules_by_flag = {f"_breaks_{i}": rule for i, rule in enumerate(rules)}
    required_columns = dict.fromkeys(
        [row_id, *(name for rule in rules for name in rule.columns)]
    )
    flagged_df = flag_violations(df.select(*required_columns), rules_by_flag, row_id)
    failed_checks = concat_matching_names(
        (rule.kind, col(name)) for name, rule in rules_by_flag.items()
    )
    failures_df = checkpoint(
        flagged_df.select(row_id, failed_checks.alias(FAILED_CHECKS))
        .dropna()
        .distinct()
    )

    invalid_df = deduplicate_by_id(join_dimension(df, failures_df, [row_id]), row_id)
    quarantine_df = build_table(invalid_df, quarantine)
    valid_df = deduplicate_by_id(df, row_id).join(failures_df, row_id, "left_anti")
    return build_table(valid_df.select(*df.columns), target), quarantine_df


def _run_check(check: Check, schema: str) -> tuple[str, int | None, str]:
    try:
        failures_df = build_table(
            check.rule.violations(check.rows), f"{schema}.failures_{check.name}"
        )
        n_failures = failures_df.count()
    except (PySparkException, Py4JJavaError):
        log.exception("check %s could not be run", check.name)
        return check.name, None, "error"
    return check.name, n_failures, "fail" if n_failures else "pass"
