"""Tests that streaming output is unaffected by micro-batch order and query restarts."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from sparkmart.errors import ConfigurationError
from sparkmart.operators.backlog import BackloggedTable
from sparkmart.operators.history import read_history
from sparkmart.operators.merges import read_merged
from sparkmart.streaming import sinks
from sparkmart.streaming.feeds import FileFeed
from tests.support import assert_rows

COLUMNS = "seq int, id int, updated int"
MICRO_BATCHES = [
    [(5, 1, 30), (6, None, 30), (5, 1, 30)],
    [(1, 1, 10), (7, 2, None), (6, None, 30)],
    [(5, 1, 30), (2, 2, 5), (3, 1, 20)],
]
DISTINCT_ROWS = {row for batch in MICRO_BATCHES for row in batch}


@pytest.fixture
def feed(spark, tmp_path):
    return FileFeed(spark, str(tmp_path / "inbox"), COLUMNS, str(tmp_path / "progress"))


@pytest.fixture
def stream(feed, frame):
    """Return a micro-batch runner that fails once between the sink write and the batch commit."""

    def run_stream(sink):
        def write_then_fail(batch_df, batch_id):
            sink(batch_df, batch_id)
            raise RuntimeError("stopped by the test")

        for batch_index, rows in enumerate(MICRO_BATCHES):
            feed.deliver(frame(COLUMNS, *rows))
            if batch_index == 1:
                with pytest.raises(
                    StreamingQueryException, match="stopped by the test"
                ):
                    feed.drain(write_then_fail)
            else:
                feed.drain(sink)

    return run_stream


def test_deduplicating_sink_appends_each_row_exactly_once(spark, schema, stream):
    stream(sinks.make_deduplicating_sink(f"{schema}.t", "seq"))
    assert_rows(spark.table(f"{schema}.t"), DISTINCT_ROWS)


@pytest.mark.parametrize("share", [0, 100])
def test_upsert_ignores_stale_versions_and_quarantines_null_keys_once(
    spark, schema, stream, share
):
    target, quarantine = f"{schema}.t", f"{schema}.q"
    table = BackloggedTable(
        spark, target, ["id"], ["updated", "seq"], backlog_share=share
    )
    stream(sinks.make_upsert_sink(table, row_id="seq", quarantine=quarantine))
    assert_rows(table.read(), [(5, 1, 30), (2, 2, 5)])
    table.catch_up()
    assert_rows(read_merged(spark, target), [(5, 1, 30), (2, 2, 5)])
    assert_rows(spark.table(quarantine), [(6, None, 30)])


def test_history_has_no_gaps(spark, schema, stream):
    stream(
        sinks.make_history_sink(
            f"{schema}.t", ["id"], extracted_at="seq", updated_at="updated"
        )
    )
    expected = [(1, 1, 10, 20), (1, 3, 20, 30), (1, 5, 30, None), (2, 2, 5, None)]
    assert_rows(read_history(spark, f"{schema}.t"), expected)


def test_totals_sink_counts_each_batch_once_and_detects_duplicates(
    spark, schema, stream
):
    def aggregate(df):
        measures = [F.sum("copies"), count_if("is_new"), F.max("updated")]
        return (
            df.groupBy("id").agg(*measures).toDF("id", "n_rows", "n_entries", "newest")
        )

    stream(
        sinks.make_totals_sink(
            f"{schema}.t",
            aggregate,
            row_id="seq",
            columns=["id", "updated"],
            group_by=["id"],
            maxima=["newest"],
        )
    )
    assert_rows(
        spark.table(f"{schema}.t"), [(1, 5, 3, 30), (2, 2, 2, 5), (None, 2, 1, 30)]
    )


def test_totals_sink_rejects_stream_with_lost_checkpoint(schema, frame):
    def aggregate(df):
        return df.groupBy("id").count()

    target = f"{schema}.t"
    sink = sinks.make_totals_sink(
        target, aggregate, row_id="seq", columns=["id"], group_by=["id"]
    )
    sink(frame(COLUMNS, *MICRO_BATCHES[0]), 7)
    with pytest.raises(ConfigurationError, match="at run 7"):
        sink(frame(COLUMNS, *MICRO_BATCHES[1]), 0)


def test_running_stream_processes_new_files(spark, schema, frame, feed):
    feed.deliver(frame(COLUMNS, *MICRO_BATCHES[0]))
    query = feed.follow(
        sinks.make_deduplicating_sink(f"{schema}.t", "seq"), "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        feed.deliver(frame(COLUMNS, *MICRO_BATCHES[1], *MICRO_BATCHES[2]))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(spark.table(f"{schema}.t"), DISTINCT_ROWS)
