"""Test the physical plan properties that matter at scale: shuffles, pushdown and pruning."""

import re

import pytest

from sparkmart.operators.cursors import append_new, append_deduplicated
from sparkmart.operators.definitions import Layout
from sparkmart.operators.history import snapshot_by_columns
from sparkmart.operators.merges import merge_newest, replace_by_key
from sparkmart.operators.retype import alter_column_types
from sparkmart.operators.tables import build_table
from sparkmart.plans import all_jobs
from sparkmart.session import BROADCAST_BYTES
from tests.support import assert_rows, final_plan, settings, written_plans

COLUMNS = "id bigint, version int, month string"


@pytest.fixture(autouse=True)
def as_if_large(spark):
    full_metadata_conf = {"spark.sql.maxMetadataStringLength": "1000"}
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", **full_metadata_conf}
    ):
        yield


def get_operators_above_scans(plan, relation):
    """Return the operator path from the plan root to each file scan of `relation`."""
    path, scan_paths = {}, []
    for line in plan.splitlines():
        depth = len(re.match(r"[ :+-]*", line)[0])
        path = {level: node for level, node in path.items() if level < depth} | {
            depth: line
        }
        if "FileScan" in line and relation in line:
            scan_paths.append("\n".join(path.values()))
    assert scan_paths
    return scan_paths


@pytest.mark.parametrize("partition_by", [[], ["month"]])
def test_merge_does_not_shuffle_target_rows(schema, frame, partition_by):
    target = f"{schema}.t"
    layout = Layout(partition_by, bucket_by=["id"])
    merge_newest(
        frame(COLUMNS, (1, 1, "jan"), (2, 1, "feb")),
        target,
        ["id"],
        ["version"],
        layout,
    )
    with written_plans() as plans:
        merge_newest(frame(COLUMNS, (1, 2, "jan")), target, ["id"], ["version"])
    assert not [
        path
        for path in get_operators_above_scans(plans[0], target)
        if "Exchange" in path
    ]


def test_replacing_few_keys_does_not_shuffle_target_rows(schema, frame):
    target = f"{schema}.t"
    replace_by_key(
        frame(COLUMNS, (1, 1, "jan"), (2, 1, "jan")), target, ["id"], ["month"]
    )
    with written_plans() as plans:
        replace_by_key(frame(COLUMNS, (1, 2, "jan")), target, ["id"])
    assert not [
        path
        for path in get_operators_above_scans(plans[0], target)
        if "Exchange" in path
    ]


def test_replacing_many_keys_skips_shuffle_for_unmatched_target_rows(
    spark, schema, frame
):
    target = f"{schema}.t"
    existing = [(i, 1, "jan") for i in range(100)]
    source = [(i, 2, "jan") for i in range(90, 110)]
    replace_by_key(frame(COLUMNS, *existing), target, ["id"], ["month"])
    with settings(spark, {BROADCAST_BYTES: "0"}), written_plans() as plans:
        replace_by_key(frame(COLUMNS, *source), target, ["id"])
    assert [
        path
        for path in get_operators_above_scans(plans[0], target)
        if "Exchange" not in path
    ]
    assert_rows(spark.table(target), existing[:90] + source)


def test_snapshot_shuffles_full_rows_once(schema, frame):
    with written_plans() as plans:
        for version in (1, 2):
            extract_df = frame(COLUMNS, (1, version, "jan"), (1, version, "jan"))
            snapshot_by_columns(
                extract_df,
                f"{schema}.t",
                ["id"],
                extracted_at="version",
                checked=["month"],
            )
    assert [plan.count("Exchange") for plan in plans] == [1, 1]


def test_alter_column_types_does_not_shuffle(spark, schema, frame):
    build_table(frame(COLUMNS, (1, 1, "jan")), f"{schema}.t", Layout(["month"], ["id"]))
    with written_plans() as plans:
        alter_column_types(spark, f"{schema}.t", {"version": "bigint"})
    assert "Exchange" not in plans[0]


def test_cursor_filter_is_pushed_down_to_source_scan(schema, frame):
    source_df = build_table(frame(COLUMNS, (1, 7, "jan")), f"{schema}.source")
    append_new(source_df, f"{schema}.t", "version")
    with written_plans() as plans:
        append_new(source_df, f"{schema}.t", "version")
    assert "GreaterThan(version,7)" in plans[0]


def test_append_deduplicated_scans_only_target_ids_in_batch_range(schema, frame):
    append_deduplicated(frame(COLUMNS, (1, 1, "jan")), f"{schema}.t", "id")
    with written_plans() as plans:
        append_deduplicated(frame(COLUMNS, (5, 1, "feb")), f"{schema}.t", "id")
    scan = get_operators_above_scans(plans[0], f"{schema}.t")[0].splitlines()[-1]
    assert "GreaterThanOrEqual(id," in scan and "ReadSchema: struct<id:bigint>" in scan


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        ("check_not_null", "PushedFilters: [IsNull(account_id)]"),
        ("check_accepted_values", "ReadSchema: struct<status:string>"),
        ("resolve_drops", "EqualTo(request_kind,drop)"),
        ("largest_postings", "TakeOrderedAndProject"),
        ("control_total", "ReadSchema: struct<>"),
    ],
)
def test_filters_projections_and_limits_are_pushed_down(spark, inputs, job, expected):
    assert expected in final_plan(all_jobs()[job](spark, inputs["awkward"]))


def test_relationship_check_does_not_shuffle_child_rows(spark, inputs):
    plan = final_plan(all_jobs()["check_relationships"](spark, inputs["awkward"]))
    assert "Exchange hashpartitioning" not in plan
