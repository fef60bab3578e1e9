"""Tests for the command-line interface."""

from unittest.mock import patch

import pytest

from sparkmart import cli
from sparkmart.plans import all_jobs
from tests.support import assert_rows, list_relation_names


@pytest.fixture(autouse=True)
def build_session(spark):
    with patch.object(cli, "build_session", return_value=spark) as mock_build_session:
        yield mock_build_session


def test_every_job_is_listed_and_supports_help(capsys):
    cli.main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_jobs()
    )
    for name in all_jobs():
        with pytest.raises(SystemExit, match="0"):
            cli.main(["run", name, "--help"])


def test_run_does_not_overwrite_existing_output(spark, inputs, tmp_path):
    output_dir = str(tmp_path / "result")
    cli.main(
        ["run", "control_total", "--input", inputs["empty"], "--output", output_dir]
    )
    with pytest.raises(SystemExit, match="already exists"):
        cli.main(
            [
                "run",
                "control_total",
                "--input",
                inputs["awkward"],
                "--output",
                output_dir,
            ]
        )
    assert_rows(spark.read.parquet(output_dir), [(0,)])


def test_job_parameters_are_exposed_as_cli_options(
    spark, schema, inputs, build_session, capsys
):
    args = ["--input", inputs["awkward"], "--target", f"{schema}.t", "--full-refresh"]
    cli.main(["run", "incremental_append", *args])
    build_session.assert_called_with({"spark.sql.catalogImplementation": "hive"})
    n_rows = spark.table(f"{schema}.t").count()
    assert_rows(all_jobs()["control_total"](spark, inputs["awkward"]), [(n_rows,)])

    capsys.readouterr()
    cli.main(["describe", "--schema", schema])
    assert "timestamp_ntz" in capsys.readouterr().out


def test_strict_build_exits_on_failed_check(spark, schema, inputs):
    cli.main(["build", "--input", inputs["empty"], "--schema", schema, "--strict"])
    assert "monthly_activity" in list_relation_names(spark, schema)
    with pytest.raises(SystemExit, match="did not pass"):
        cli.main(
            ["build", "--input", inputs["awkward"], "--schema", schema, "--strict"]
        )


def test_malformed_target_is_reported_without_traceback(inputs):
    with pytest.raises(SystemExit, match="schema.name"):
        cli.main(
            [
                "run",
                "staging_model",
                "--input",
                inputs["empty"],
                "--target",
                "unqualified",
            ]
        )


def test_export_catalog_requires_jdbc_url(tmp_path):
    with pytest.raises(SystemExit, match="jdbcUrl"):
        cli.main(["export-catalog", "--schema", "info", "--output", str(tmp_path)])
