"""Tests for the source registry, CSV files and seeds."""

import pytest

from sparkmart.errors import ColumnMismatchError, ConfigurationError
from sparkmart.operators.tables import build_table
from sparkmart.plans.inputs import SCHEMAS, read_input
from sparkmart.sources.csv_files import read_csv, write_csv
from sparkmart.sources.lines import read_lines, write_lines
from sparkmart.sources.registry import Source, SourceRegistry
from sparkmart.sources.seeds import SeedColumn, load_seed, resolve_seed_columns
from tests.support import assert_rows, collect_row_counts, settings

LINES_SCHEMA = "file_name string, line_no int, line_text string"


def test_source_lookup_by_logical_name_is_case_insensitive(
    spark, schema, frame, tmp_path
):
    build_table(frame("id int", (1,)), f"{schema}.base")
    frame("id int", (2,)).write.json(str(tmp_path / "odd `name`"))
    sources = {
        "raw.Seed": Source(schema=schema, name="BASE"),
        "raw.files": Source(path=str(tmp_path / "odd `name`"), file_format="json"),
    }
    assert_rows(SourceRegistry(spark, sources).read("RAW.seed"), [(1,)])
    assert_rows(SourceRegistry(spark, sources).read("raw.FILES"), [(2,)])


def test_rejects_unknown_and_misconfigured_sources(spark):
    with pytest.raises(ConfigurationError, match="unknown source"):
        SourceRegistry(spark, {}).read("raw.seed")
    with pytest.raises(ConfigurationError, match="undefined"):
        Source(name="base")
    with pytest.raises(ConfigurationError, match="either"):
        Source(schema="raw")
    with pytest.raises(ConfigurationError, match="case"):
        SourceRegistry(spark, {"a": Source(path="x"), "A": Source(path="y")})


def test_csv_round_trip_preserves_values(spark, inputs, tmp_path):
    postings_df = read_input(spark, inputs["awkward"], "postings")
    write_csv(postings_df, str(tmp_path / "export"))
    exported_df = read_csv(spark, str(tmp_path / "export"), SCHEMAS["postings"])
    assert collect_row_counts(exported_df) == collect_row_counts(postings_df)


# These files are synthetic and intentionally malformed.
@pytest.mark.parametrize(
    "text", ["id,name\nx,a\n", "id,name\n1,a,b\n", "name,id\n1,2\n"]
)
def test_read_csv_fails_on_malformed_file(spark, tmp_path, text):
    (tmp_path / "a.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), "id int, name string").collect()


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines = [f"line {n}" * (n % 3) for n in range(500)]
    (tmp_path / "a+b 100%.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "short.csv").write_bytes(b"one\n\nthree\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        lines_df = read_lines(spark, str(tmp_path))
    expected = [("a+b 100%.csv", n, text) for n, text in enumerate(lines, 1)]
    expected += [
        ("short.csv", n, text) for n, text in enumerate(["one", "", "three"], 1)
    ]
    assert_rows(lines_df, expected)


def test_lines_round_trip_when_written_in_chunks(spark, frame, tmp_path, any_size):
    rows = [("ä/1", n, f" {n}\r") for n in range(1, 25)] + [("2024-01-01", 1, "")]
    write_lines(frame(LINES_SCHEMA, *rows).repartition(3), str(tmp_path / "files"))
    assert_rows(read_lines(spark, str(tmp_path / "files")), rows)


def test_load_seed_overwrites_table_and_reports_failed_files(
    spark, schema, tmp_path, caplog
):
    (tmp_path / "good.csv").write_text('id,code\n1,007\n,""\n')
    (tmp_path / "bad.csv").write_text("id,code\n2,a\n3,too long\nx,b\n")
    columns = [SeedColumn("id", "INTEGER"), SeedColumn("code", "VARCHAR(3)")]
    for _ in range(2):
        loaded_df = load_seed(read_lines(spark, str(tmp_path)), columns, f"{schema}.t")
        assert_rows(loaded_df, [("good.csv", 1, "007"), ("good.csv", None, None)])
    assert_rows(spark.table(f"{schema}.t__failed_files"), [("bad.csv", 2, 3, "code")])
    assert "bad.csv" in caplog.text


def test_declared_seed_columns_override_inferred_types(frame):
    header = "n,x,code,day,mixed"
    files = {"a": [header, "1,1,007,,1"], "b": [header, "2,0.5,8,2024-02-29,true"]}
    rows = [
        (name, n, text)
        for name, lines in files.items()
        for n, text in enumerate(lines, 1)
    ]
    columns = resolve_seed_columns(frame(LINES_SCHEMA, *rows), [SeedColumn("code")])
    assert [c.type for c in columns] == [
        "bigint",
        "decimal(38,18)",
        "string",
        "date",
        "string",
    ]

    with pytest.raises(ColumnMismatchError, match="gone"):
        resolve_seed_columns(frame(LINES_SCHEMA, *rows), [SeedColumn("gone")])
    with pytest.raises(ColumnMismatchError, match="field 1"):
        resolve_seed_columns(frame(LINES_SCHEMA, *rows, ("c", 1, "other")))
