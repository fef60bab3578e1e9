"""Tests for running corpus jobs from the command line."""

from unittest.mock import patch

from sparkmart.llm import __main__ as command_line
from sparkmart.llm.jobs import read_table


def test_job_writes_result_to_output_path(spark, inputs, tmp_path):
    output_path = str(tmp_path / "examples")
    with patch.object(command_line, "build_session", lambda: spark):
        command_line.main(
            ["reply_examples", "--input", inputs["given"], "--output", output_path]
        )
    replies_df = read_table(spark, inputs["given"], "conversations").where(
        "role = 'assistant'"
    )
    assert spark.read.parquet(output_path).count() == replies_df.count()
