"""Test that skew-aware joins match regular joins and distribute hot-key output across tasks."""

from decimal import Decimal
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, spark_partition_id

from sparkmart.catalog import requests
from sparkmart.operators import graphs
from sparkmart.operators.as_of import as_of_join
from sparkmart.operators.joins import (
    can_be_broadcast,
    join_dimension,
    join_many_to_many,
    lookup,
)
from sparkmart.operators.merges import read_merged, replace_by_key
from sparkmart.plans.inputs import SCHEMAS
from sparkmart.workspace import checkpoint
from tests.support import assert_rows, settings

SIXTEEN_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.mark.parametrize("join", [lookup, join_dimension])
@pytest.mark.parametrize(
    ("key_type", "one"), [("bigint", 1), ("decimal(9,2)", Decimal(1)), ("string", "01")]
)
def test_join_keys_of_different_types_match_at_any_size(
    frame, any_size, join, key_type, one
):
    left = frame("id int", (1,), (2,))
    right = frame(f"id {key_type}, name string", (one, "one"))
    assert_rows(join(left, right, ["id"], "left"), [(1, "one"), (2, None)])


def test_operators_match_int_with_bigint_keys_at_any_size(
    spark, schema, frame, any_size
):
    replace_by_key(frame("id bigint, note string", (1, "old")), f"{schema}.t", ["id"])
    replace_by_key(frame("id int, note string", (1, "new")), f"{schema}.t", ["id"])
    assert_rows(read_merged(spark, f"{schema}.t"), [(1, "new")])

    history_df = frame(
        "id bigint, valid_from int, valid_to int, note string", (1, 0, None, "open")
    )
    joined_df = as_of_join(
        frame("id int, seen int", (1, 5)), history_df, ["id"], "seen"
    )
    assert_rows(joined_df.select("id", "note"), [(1, "open")])


def test_size_estimates_do_not_compound_across_iterative_joins(frame):
    df = frame("id int", (1,), (2,))
    for _ in range(15):
        df = checkpoint(df.join(df, "id"))
    assert can_be_broadcast(df)
    assert_rows(df, [(1,), (2,)])


def get_max_task_output_fraction(spark, module, run_job) -> float:
    """Return the maximum per-task row fraction for the largest many-to-many join in `run_job`."""
    row_counts = []

    def join_spy(*args):
        df = join_many_to_many(*args)
        row_counts.append(
            [n for _, n in df.groupBy(spark_partition_id()).count().collect()]
        )
        return df

    with settings(spark, SIXTEEN_PARTITIONS_CONF), patch.object(
        module, "join_many_to_many", join_spy
    ):
        run_job()
    largest_join_counts = max(row_counts, key=sum)
    assert sum(largest_join_counts) >= 700 * 700
    return max(largest_join_counts) / sum(largest_join_counts)


def test_describe_requests_for_one_wide_relation_are_distributed_across_tasks(
    spark, frame
):
    describe_requests = [
        (i, "describe", "S", "T", None, None, None, None) for i in range(700)
    ]
    columns = [
        ("DB", "S", "T", f"C{i}", "DATE", None, None, None, i) for i in range(700)
    ]
    describe_requests = frame(SCHEMAS["relation_requests"], *describe_requests)
    tables = describe_requests, frame(SCHEMAS["catalog_columns"], *columns)
    max_fraction = get_max_task_output_fraction(
        spark, requests, lambda: requests.resolve_describe_requests(*tables)
    )
    assert max_fraction <= 0.25


def test_paths_through_hub_node_are_distributed_across_tasks(spark, frame):
    in_edges = [(i, 0) for i in range(1, 701)]
    out_edges = [(0, -i) for i in range(1, 701)]
    edges_df = frame("node int, dependent int", *in_edges, *out_edges)
    starts_df = edges_df.where("node > 0").select("node", col("node").alias("base"))
    assert (
        get_max_task_output_fraction(
            spark, graphs, lambda: graphs.compute_distances(starts_df, edges_df)
        )
        <= 0.25
    )
