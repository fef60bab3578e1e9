"""Test cursor-based incremental loads, batch loads, merges and running totals."""

from datetime import datetime, timedelta
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from sparkmart.errors import ConfigurationError, KeyViolationError
from sparkmart.operators import cursors, totals
from sparkmart.operators.backlog import BackloggedTable
from sparkmart.operators.batches import (
    BatchLog,
    split_into_batches,
    load_batches,
    iter_pending_batches,
    write_batch,
)
from sparkmart.operators.cursors import (
    append_new,
    append_deduplicated,
    append_with_lookback,
)
from sparkmart.operators.definitions import Layout
from sparkmart.operators.merges import merge, merge_newest, read_merged, replace_by_key
from sparkmart.operators.publishing import recover
from sparkmart.operators.relations import create_schema, drop_relation
from sparkmart.operators.totals import update_current_totals
from sparkmart.plans.incremental import incremental_append
from sparkmart.session import BUCKET_BYTES, BUCKETS
from tests.support import (
    SimulatedCrash,
    assert_rows,
    with_failing_column,
    list_data_files,
    get_table_path,
    interrupted,
    interrupted_after_one_move,
    list_relation_names,
    settings,
)

CURSOR_SCHEMA = "id int, seen int"
VERSIONS_SCHEMA = "id int, version int, amount int, month string"
BY_MONTH = Layout(partition_by=["month"], bucket_by=["id"])
LAYOUTS = {"plain": Layout(), "default": None, "by_month": BY_MONTH}


@pytest.mark.parametrize(
    ("stored", "appended"),
    [
        ([], [(7, None), (8, 5), (9, 6), (9, 6)]),
        ([(1, None)], [(8, 5), (9, 6), (9, 6)]),
        ([(1, None), (2, 5)], [(9, 6), (9, 6)]),
    ],
)
def test_cursor_load_resumes_from_target_high_watermark(
    spark, schema, frame, stored, appended
):
    target = f"{schema}.t"
    append_new(frame(CURSOR_SCHEMA, *stored), target, "seen")
    files = list_data_files(spark, target)
    for _ in range(2):
        append_new(
            frame(CURSOR_SCHEMA, (7, None), (8, 5), (9, 6), (9, 6)), target, "seen"
        )
    assert_rows(spark.table(target), stored + appended)
    assert files <= list_data_files(spark, target)


def test_cursor_load_handles_ambiguous_dst_timestamp(spark, schema):
    source_df = spark.sql("SELECT TIMESTAMP '2024-11-03 01:30:00.000001-05:00' AS seen")
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        for _ in range(2):
            append_new(source_df, f"{schema}.t", "seen")
    assert spark.table(f"{schema}.t").count() == 1


@pytest.mark.parametrize("looks_back", [False, True])
def test_retry_completes_append_that_wrote_only_latest_rows(schema, frame, looks_back):
    target = f"{schema}.t"
    columns = "id int, seen timestamp_ntz"
    real_insert = cursors.insert
    rows = [(day, datetime(2024, 1, day)) for day in (1, 5, 9, 9)]
    load_with_lookback = partial(
        append_with_lookback, lookback=timedelta(days=1), row_id="id"
    )
    load = load_with_lookback if looks_back else append_new
    source_df = frame(columns, *rows)

    def insert_one_row_and_crash(_, *args):
        real_insert(frame(columns, rows[-1]), *args)
        raise SimulatedCrash

    load(frame(columns, rows[0]), target, "seen")
    with patch.object(cursors, "insert", insert_one_row_and_crash), pytest.raises(
        SimulatedCrash
    ):
        load(source_df, target, "seen")
    for _ in range(2):
        load(source_df, target, "seen")
        assert_rows(
            source_df.sparkSession.table(target), set(rows) if looks_back else rows
        )


def test_full_refresh_replaces_data_and_schema_only_on_success(spark, schema, frame):
    target = f"{schema}.t"
    append_new(frame(CURSOR_SCHEMA, (1, 9)), target, "seen")
    wider_df = frame(f"{CURSOR_SCHEMA}, note string", (2, 1, "late"))
    with pytest.raises(Exception, match="made to fail"):
        append_new(
            with_failing_column(wider_df, "id"), target, "seen", full_refresh=True
        )
    assert_rows(spark.table(target), [(1, 9)])
    append_new(wider_df, target, "seen", full_refresh=True)
    assert_rows(spark.table(target), [(2, 1, "late")])


def test_full_refresh_resets_batch_log_to_loaded_batches(
    spark, schema, inputs, earlier_input
):
    target = f"{schema}.t"
    log = BatchLog(spark, f"{schema}.t")
    incremental_append(spark, inputs["awkward"], target)
    all_labels = log.finished()
    n_refreshed = incremental_append(
        spark, earlier_input, target, full_refresh=True
    ).count()
    assert (
        log.finished()
        == {label for label in all_labels if int(label) < 10}
        != all_labels
    )
    assert incremental_append(spark, inputs["awkward"], target).count() > n_refreshed
    assert log.finished() == all_labels


def test_append_deduplicated_rejects_null_ids(spark, schema, frame):
    append_deduplicated(frame(CURSOR_SCHEMA, (1, 1)), f"{schema}.t", "id")
    with pytest.raises(KeyViolationError):
        append_deduplicated(
            frame(CURSOR_SCHEMA, (2, 1), (None, 1), (None, 2)), f"{schema}.t", "id"
        )
    assert_rows(spark.table(f"{schema}.t"), [(1, 1)])


def test_batches_are_loaded_once_in_ascending_order(spark, schema, frame):
    target = f"{schema}.t"
    rows = [(1, 10), (2, 9), (2, 9), (3, None)]
    batches = split_into_batches(frame("id int, batch int", *rows), "batch")
    write_batch(batches[0], target, "batch")
    assert BatchLog(spark, target).finished() == set()
    assert load_batches(spark, batches, target, "batch") == [None, "9", "10"]

    files = list_data_files(spark, target)
    assert load_batches(spark, batches, target, "batch") == []
    assert list_data_files(spark, target) == files
    assert_rows(spark.table(target), rows)


def test_unregistered_partition_files_do_not_cause_duplicates(spark, schema, frame):
    target, rows = f"{schema}.t", [(1, 1), (2, 2)]
    first_batch, second_batch = split_into_batches(
        frame("id int, batch int", *rows), "batch"
    )
    load_batches(spark, [first_batch], target, "batch")
    second_batch.rows.drop("batch").write.parquet(
        str(get_table_path(spark, target) / "batch=2")
    )
    load_batches(spark, [first_batch, second_batch], target, "batch")
    assert_rows(spark.table(target), rows)


def test_batch_log_persists_until_table_is_dropped(spark, schema, frame):
    target = f"{schema}.t"
    columns = "id int, batch string"
    load_batches(spark, split_into_batches(frame(columns), "batch"), target, "batch")
    assert BatchLog(spark, target).finished() == set()

    batches = split_into_batches(frame(columns, (1, "it's 100% {url}")), "batch")
    assert load_batches(spark, batches, target, "batch") == ["it's 100% {url}"]
    assert load_batches(spark, batches, target, "batch") == []
    drop_relation(spark, target)
    load_batches(spark, batches, target, "batch")
    assert_rows(spark.table(target), [(1, "it's 100% {url}")])


def test_failed_batch_remains_pending(schema, frame):
    target = f"{schema}.t"
    source_df = frame(CURSOR_SCHEMA, (1, 1), (2, 2), (3, 3))
    with pytest.raises(Exception, match="made to fail"):
        for label, df in iter_pending_batches(source_df, "seen", target):
            append_new(
                with_failing_column(df, "id") if label == "2" else df, target, "seen"
            )
    assert [
        batch.label for batch in iter_pending_batches(source_df, "seen", target)
    ] == ["2", "3"]


@pytest.mark.parametrize("partition_by", [[], ["month"]])
def test_replace_by_key_replaces_all_matching_rows(
    spark, schema, frame, any_size, partition_by
):
    target = f"{schema}.t"
    existing = [
        (1, 1, 10, "jan"),
        (1, 2, 11, "feb"),
        (2, 1, 20, "feb"),
        (2, 1, 20, "feb"),
    ]
    source = [(1, 0, 12, None), (1, 0, 12, None), (3, 1, 30, "feb")]
    for rows in (existing, source, source, []):
        replace_by_key(frame(VERSIONS_SCHEMA, *rows), target, ["id"], partition_by)
    with pytest.raises(KeyViolationError):
        replace_by_key(
            frame(VERSIONS_SCHEMA, existing[0], (None, 1, 1, "jan")), target, ["id"]
        )
    assert_rows(spark.table(target), existing[2:] + source)


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("newer_wins", [False, True])
def test_merge_replaces_entire_rows(spark, schema, frame, layout, newer_wins):
    target = f"{schema}.t"
    existing = [
        (1, 5, 10, "jan"),
        (2, 5, 20, "jan"),
        (3, None, 30, None),
        (4, 5, 40, "feb"),
    ]
    source = [
        (1, 6, None, "feb"),
        (2, None, 21, "mar"),
        (3, 1, 31, "jan"),
        (5, None, 50, "apr"),
    ]
    upsert = partial(merge_newest, newer_by=["version"]) if newer_wins else merge
    for rows in (existing, source, source):
        upsert(frame(VERSIONS_SCHEMA, *rows), target, ["id"], layout=LAYOUTS[layout])
    second_row = existing[1] if newer_wins else source[1]
    assert_rows(
        read_merged(spark, target),
        [source[0], second_row, source[2], existing[3], source[3]],
    )
    assert list_relation_names(spark, schema) == ["t"]


@pytest.mark.parametrize("layout", ["default", "by_month"])
def test_rejected_or_failed_merge_leaves_target_unchanged(spark, schema, frame, layout):
    target, row = f"{schema}.t", (1, 1, 10, "jan")
    merge(frame(VERSIONS_SCHEMA, row), target, ["id"], layout=LAYOUTS[layout])
    files = list_data_files(spark, target)

    with pytest.raises(KeyViolationError) as exc_info:
        merge(
            frame(VERSIONS_SCHEMA, row, row, (None, 1, 1, "jan"), (2, 1, 1, "jan")),
            target,
            ["id"],
        )
    assert_rows(
        exc_info.value.violations, [(1, "duplicate_key", 2), (None, "null_key", 1)]
    )
    with pytest.raises(Exception, match="made to fail"):
        merge(
            with_failing_column(frame(VERSIONS_SCHEMA, row), "amount"), target, ["id"]
        )
    assert list_data_files(spark, target) == files
    assert_rows(read_merged(spark, target), [row])


@pytest.mark.parametrize("upsert", [merge, replace_by_key])
def test_single_key_upsert_rewrites_only_one_bucket(spark, schema, frame, upsert):
    target = f"{schema}.t"
    rows = [(i, 1) for i in range(100)]
    with settings(spark, {BUCKETS: "8"}):
        upsert(frame("id bigint, seen int", *rows), target, ["id"])
    files = list_data_files(spark, target)
    upsert(frame(CURSOR_SCHEMA, (0, 2)), target, ["id"])
    assert len({file.partition("/")[0] for file in files}) == 8
    assert (
        len({file.partition("/")[0] for file in files ^ list_data_files(spark, target)})
        == 1
    )
    assert_rows(read_merged(spark, target), [(0, 2), *rows[1:]])


def test_merge_rebuckets_table_when_buckets_exceed_size_limit(spark, schema, frame):
    target = f"{schema}.t"
    rows = [(i, 1) for i in range(100)]
    for _ in iter_pending_batches(frame(CURSOR_SCHEMA, *rows), "seen", target):
        merge(frame(CURSOR_SCHEMA, *rows), target, ["id"])
    with settings(spark, {BUCKET_BYTES: "500"}):
        merge(frame(CURSOR_SCHEMA, (0, 2)), target, ["id"])
    assert recover(spark, target).layout.buckets == 4
    assert BatchLog(spark, target).finished() == {"1"}
    merge(frame(CURSOR_SCHEMA, (1, 2)), target, ["id"])
    assert_rows(read_merged(spark, target), [(0, 2), (1, 2), *rows[2:]])


def test_small_batches_are_buffered_in_backlog_with_bounded_file_count(
    spark, schema, frame
):
    target = f"{schema}.t"
    rows = [(i, 0) for i in range(200)]
    table = BackloggedTable(spark, target, ["id"], ["seen"])
    table.add(frame(CURSOR_SCHEMA, *rows))
    files = list_data_files(spark, target)
    for batch_no in range(1, 21):
        table.add(frame(CURSOR_SCHEMA, (batch_no % 2, batch_no)))
        assert len(list_data_files(spark, f"{target}__backlog")) <= 17
    assert list_data_files(spark, target) == files
    assert_rows(table.read(), [(0, 20), (1, 19), *rows[2:]])

    table.add(frame(CURSOR_SCHEMA, *[(i, -1) for i in range(60)]))
    assert list_relation_names(spark, schema) == ["t"]
    assert_rows(read_merged(spark, target), [(0, 20), (1, 19), *rows[2:]])


def test_merge_rewrites_only_changed_partitions_and_drops_empty_ones(
    spark, schema, frame
):
    target = f"{schema}.t"
    existing = [
        (1, 1, 10, "jan"),
        (2, 1, 20, None),
        (3, 5, 30, "mar"),
        (4, 1, 40, "apr"),
    ]
    source = [(1, 2, 10, "feb"), (2, 2, 20, "feb"), (3, 4, 31, "apr")]
    merge(frame(VERSIONS_SCHEMA, *existing), target, ["id"], layout=BY_MONTH)
    unchanged = {
        file
        for file in list_data_files(spark, target)
        if "=mar" in file or "=apr" in file
    }

    merge_newest(frame(VERSIONS_SCHEMA, *source), target, ["id"], ["version"])
    assert {
        file for file in list_data_files(spark, target) if "=feb" not in file
    } == unchanged
    expected_partitions = [("month=apr",), ("month=feb",), ("month=mar",)]
    assert_rows(spark.sql(f"SHOW PARTITIONS {target}"), expected_partitions)


BEFORE = [(1, 1, 10, "jan"), (2, 1, 20, "a/b=c%"), (3, 1, 30, "a/b=c%")]
AFTER = [(1, 2, 10, "a/b=c%"), (2, 2, 20, None), BEFORE[2]]


@pytest.mark.parametrize("statement", range(6))
def test_recovery_rolls_back_or_completes_interrupted_merge(
    spark, schema, frame, statement
):
    target = f"{schema}.t"
    merge(frame(VERSIONS_SCHEMA, *BEFORE), target, ["id"], BY_MONTH)
    with interrupted(spark, statement), pytest.raises(SimulatedCrash):
        merge(frame(VERSIONS_SCHEMA, *AFTER[:2]), target, ["id"])

    recover(spark, target)
    patch_was_committed = statement >= 3
    assert_rows(spark.table(target), AFTER if patch_was_committed else BEFORE)
    assert list_relation_names(spark, schema) == ["t"]


def test_next_merge_completes_merge_interrupted_between_partitions(
    spark, schema, frame
):
    target = f"{schema}.t"
    merge(frame(VERSIONS_SCHEMA, *BEFORE), target, ["id"], BY_MONTH)
    with interrupted_after_one_move(), pytest.raises(SimulatedCrash):
        merge(frame(VERSIONS_SCHEMA, *AFTER[:2]), target, ["id"])
    merge(frame(VERSIONS_SCHEMA, (4, 1, 40, "may")), target, ["id"])
    assert_rows(spark.table(target), [*AFTER, (4, 1, 40, "may")])


def test_merge_handles_nested_partitions_with_special_characters_in_path(
    spark, frame, tmp_path
):
    create_schema(spark, "nested_partitions", str(tmp_path / "a b%20c"))
    target = "nested_partitions.t"
    columns = "id int, Kind string, Seen timestamp_ntz"
    noon = datetime(2024, 1, 1, 12, 0, 0, 500)
    rows = [(1, "x y", noon), (2, None, noon), (3, "x y", None)]
    merge(frame(columns, *rows), target, ["id"], Layout(partition_by=["Kind", "Seen"]))
    merge(frame(columns, (2, "x y", noon), (3, "new", None)), target, ["id"])
    assert_rows(spark.table(target), [rows[0], (2, "x y", noon), (3, "new", None)])


def test_merge_preserves_other_partitions_of_externally_created_table(
    spark, schema, frame
):
    target = f"{schema}.t"
    rows = [(1, 1, 10, "jan"), (2, 1, 20, "feb")]
    frame(VERSIONS_SCHEMA, rows[0]).write.partitionBy("month").saveAsTable(target)
    merge(frame(VERSIONS_SCHEMA, rows[1]), target, ["id"])
    assert_rows(spark.table(target), rows)


def merge_monthly_totals(batch_df, target):
    update_current_totals(
        batch_df,
        target,
        key=["id"],
        newer_by=["version"],
        counted=~col("month").eqNullSafe("void"),
        group_by=["month"],
        sums={"total": "amount"},
    )
    return batch_df.sparkSession.table(target).select("month", "n_rows", "total")


def test_totals_apply_corrections_and_ignore_stale_versions(schema, frame):
    first_batch = [
        (1, 1, 10, "jan"),
        (2, 1, 20, "feb"),
        (3, 1, None, "feb"),
        (4, 5, 40, None),
    ]
    second_batch = [(1, 2, 11, "void"), (2, 2, 20, None), (4, 4, 99, "jan")]
    merge_monthly_totals(frame(VERSIONS_SCHEMA, *first_batch), f"{schema}.t")
    for batch in (second_batch, second_batch, first_batch, []):
        summary_df = merge_monthly_totals(frame(VERSIONS_SCHEMA, *batch), f"{schema}.t")
        assert_rows(summary_df, [("feb", 1, None), (None, 2, 60)])


def test_totals_state_is_compacted_periodically(spark, schema, frame):
    with patch.object(totals, "_RUNS_PER_FOLD", 2):
        for run in range(5):
            batch_df = frame(
                VERSIONS_SCHEMA, (0, run, run, "jan"), (run + 1, 0, 1, "feb")
            )
            summary_df = merge_monthly_totals(batch_df, f"{schema}.t")
            assert spark.sql(f"SHOW PARTITIONS {schema}.t__state").count() <= 3
    assert_rows(summary_df, [("jan", 1, 4), ("feb", 5, 5)])
    assert spark.table(f"{schema}.t__state").where("id = 0").count() == 2


def test_totals_do_not_overwrite_unrelated_table_with_same_name(spark, schema, frame):
    append_new(frame(CURSOR_SCHEMA, (1, 1)), f"{schema}.t", "seen")
    with pytest.raises(ConfigurationError, match="running summary"):
        merge_monthly_totals(frame(VERSIONS_SCHEMA, (1, 1, 10, "jan")), f"{schema}.t")
    assert_rows(spark.table(f"{schema}.t"), [(1, 1)])


@pytest.mark.parametrize("statement", range(6))
def test_totals_count_batch_exactly_once_after_crash_and_retry(
    spark, schema, frame, statement
):
    target = f"{schema}.t"
    batch_df = frame(VERSIONS_SCHEMA, (1, 2, 11, "feb"), (2, 1, 20, "feb"))
    merge_monthly_totals(frame(VERSIONS_SCHEMA, (1, 1, 10, "jan")), target)
    with interrupted(spark, statement), pytest.raises(SimulatedCrash):
        merge_monthly_totals(batch_df, target)
    assert_rows(merge_monthly_totals(batch_df, target), [("feb", 2, 31)])
