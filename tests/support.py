"""Helpers for building inputs and comparing results."""

import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch
from urllib.parse import unquote, urlparse

import duckdb
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import raise_error
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from sparkmart.operators.definitions import describe
from sparkmart.operators.folders import TableFolder
from sparkmart.operators.relations import list_relations

_DUCKDB_TYPES = {"int": "INTEGER", "string": "VARCHAR", "timestamp_ntz": "TIMESTAMP"}


def collect_row_counts(df: DataFrame) -> Counter:
    """Collect the DataFrame's rows as a multiset of tuples."""
    return Counter(map(_normalize_value, df.collect()))


def assert_rows(df: DataFrame, expected_rows) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual = collect_row_counts(df)
    expected = Counter(map(_normalize_value, expected_rows))
    assert (
        actual == expected
    ), f"missing {[*expected - actual][:9]}, surplus {[*actual - expected][:9]}"


def assert_matches_sql(df: DataFrame, sql: str, input_dir: str) -> None:
    """Assert that column names, types and rows match a DuckDB query over `input_dir`'s tables."""
    with connect_duckdb(input_dir) as conn:
        expected_schema = conn.sql(f"DESCRIBE {sql}").fetchall()
        expected = list(map(_normalize_value, conn.sql(sql).fetchall()))
    assert df.columns == [column[0] for column in expected_schema]
    for (name, spark_type), column in zip(df.dtypes, expected_schema):
        if not spark_type.startswith("array"):
            assert _DUCKDB_TYPES.get(spark_type, spark_type.upper()) == column[1], name

    def sort_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    actual = list(map(_normalize_value, df.collect()))
    if "double" not in dict(df.dtypes).values():
        missing = Counter(expected) - Counter(actual)
        extra = Counter(actual) - Counter(expected)
        assert (list(missing)[:5], list(extra)[:5]) == ([], [])
        return
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert all(map(_values_match, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )


def connect_duckdb(input_dir: str):
    """Return a DuckDB connection with a view for each Parquet table in `input_dir`."""
    conn = duckdb.connect()
    for table_path in Path(input_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        conn.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return conn


@contextmanager
def settings(spark, values):
    """Override Spark session config values and restore them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def run_ahead(request, check):
    """Submit `check` with the parameters of each selected test that uses the calling fixture.

    Runs concurrently because one small job leaves most cores idle. Yields futures keyed by test ID.
    """
    selected = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    try:
        yield {
            test.nodeid: pool.submit(check, **test.callspec.params) for test in selected
        }
    finally:
        pool.shutdown(cancel_futures=True)


def list_relation_names(spark, schema: str) -> list[str]:
    """Return the unqualified names of the relations in a schema."""
    return [relation.partition(".")[2] for relation in list_relations(spark, schema)]


def get_table_path(spark, table: str) -> Path:
    """Return the table's storage location as a local path."""
    return Path(unquote(urlparse(describe(spark, table).location).path))


def list_data_files(spark, table: str) -> set[str]:
    """Return the table's data file paths, relative to its location."""
    table_path = get_table_path(spark, table)
    return {str(path.relative_to(table_path)) for path in table_path.rglob("part-*")}


def with_failing_column(df: DataFrame, column: str) -> DataFrame:
    """Replace `column` with an expression that raises an error when evaluated."""
    error = raise_error("made to fail by the test").cast(df.schema[column].dataType)
    return df.repartition(2).withColumn(column, error)


class SimulatedCrash(BaseException):
    """Simulates an application crash by bypassing cleanup in `except Exception` handlers."""


@contextmanager
def interrupted(spark, statement: int, error=SimulatedCrash):
    """Raise `error` instead of running the block's DDL statement at 0-based index `statement`."""
    original_sql, ddl_counter = spark.sql, count()

    def failing_sql(query, *args, **kwargs):
        if (
            query.startswith(("CREATE", "ALTER", "MSCK", "DROP"))
            and next(ddl_counter) == statement
        ):
            raise error
        return original_sql(query, *args, **kwargs)

    with patch.object(spark, "sql", failing_sql):
        yield


@contextmanager
def interrupted_after_one_move(error=SimulatedCrash):
    """Raise `error` once, right after the first file or directory move in the block."""
    original_move = TableFolder.move
    move_counter = count()

    def move_and_fail(*args):
        original_move(*args)
        if next(move_counter) == 0:
            raise error

    with patch.object(TableFolder, "move", move_and_fail):
        yield


@contextmanager
def written_plans():
    """Capture the query plan of each `insertInto` call in the block."""
    plans = []
    original_insert_into = DataFrameWriter.insertInto

    def record_and_insert(writer, table):
        explain_sql = f"EXPLAIN INSERT INTO {table} SELECT * FROM {{rows}}"
        plans.append(writer._spark.sql(explain_sql, rows=writer._df).first()[0])
        original_insert_into(writer, table)

    with patch.object(DataFrameWriter, "insertInto", record_and_insert):
        yield plans


@contextmanager
def stored_sizes():
    """Capture the size in bytes of each checkpoint written in the block, keyed by directory."""
    sizes = {}
    original_checkpoint = ClassicDataFrame.checkpoint

    def checkpoint_and_record(df):
        checkpointed_df = original_checkpoint(df)
        checkpoint_dir = Path(
            urlparse(
                checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
            ).path
        )
        sizes[checkpoint_dir] = sum(
            file.stat().st_size for file in checkpoint_dir.glob("part-*")
        )
        return checkpointed_df

    with patch.object(ClassicDataFrame, "checkpoint", checkpoint_and_record):
        yield sizes


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9)
    return got == wanted
