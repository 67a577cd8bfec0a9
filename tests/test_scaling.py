"""Tests for the physical plan properties the jobs need to scale on a large cluster."""

from __future__ import annotations

import re

import pytest

from livetally.catalog import QUERIES
from livetally.operators.changelog import net
from livetally.operators.joins import live_join
from livetally.operators.lookup import KeySet
from livetally.operators.sequences import Sequences
from livetally.operators.timeline import JoinTimeline
from livetally.settings import MAX_LISTED_KEYS, SLICE_ROWS, SMALL_BYTES
from tests.support import get_physical_plan, new_session_with_settings

NUM_ROWS = 300_000

# A third of the rows have the key 0.
SKEWED_KEY = "if(id % 3 = 0, 0, id DIV 6) AS key"


@pytest.fixture(scope="module")
def scaled_down(spark):
    """Return a session with size thresholds lowered so the test data simulates cluster scale."""
    settings = {
        SMALL_BYTES.key: "0",
        SLICE_ROWS.key: "1024",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    }
    session = new_session_with_settings(spark, settings)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    return session


def _max_task_row_fraction(df, result_col):
    """Return the largest fraction of rows for which a single task computes ``result_col``."""
    by_task = df.selectExpr("spark_partition_id() AS task", result_col).groupBy("task")
    row_counts = [
        row["count(1)"]
        for row in by_task.agg({"*": "count", result_col: "max"}).collect()
    ]
    return max(row_counts) / sum(row_counts)


def test_revenue_query_pushes_down_filters_and_prunes_columns(spark, awkward_dir):
    plan = get_physical_plan(QUERIES["order_revenue_at_audit"](spark, awkward_dir))
    pushed_filters = " ".join(re.findall(r"PushedFilters: (.*)", plan))
    assert "EqualTo(c_mktsegment,BUILDING)" in pushed_filters
    assert "LessThan(o_orderdate,1995-03-15)" in pushed_filters
    assert "GreaterThan(l_shipdate,1995-03-15)" in pushed_filters
    assert pushed_filters.count("LessThanOrEqual(arrived_at") == 3
    assert "comment" not in " ".join(re.findall(r"ReadSchema: (.*)", plan))


@pytest.mark.parametrize(
    "name",
    [
        "backlog_by_cutoff",
        "decode_lineitem_feed",
        "live_line_changes",
        "order_revenue_reconcile",
    ],
)
def test_plans_avoid_python_udfs_and_use_equi_joins(scaled_down, awkward_dir, name):
    plan = get_physical_plan(QUERIES[name](scaled_down, awkward_dir))
    assert not re.findall("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


def test_decoding_splits_each_line_once(spark, awkward_dir):
    assert (
        get_physical_plan(QUERIES["decode_lineitem_feed"](spark, awkward_dir)).count(
            "split("
        )
        == 1
    )


def test_lookup_pushes_down_separate_ranges_for_old_and_recent_keys(spark, tmp_path):
    spark = new_session_with_settings(spark, {MAX_LISTED_KEYS.key: 9})
    spark.range(NUM_ROWS).write.parquet(f"{tmp_path}/table")
    keys = KeySet(spark.range(3, 4), spark.range(NUM_ROWS - 9, NUM_ROWS))
    matched_df = keys.exactly("id")(spark.read.parquet(f"{tmp_path}/table"))
    assert "And(GreaterThanOrEqual(id,3),LessThanOrEqual(id,3))" in get_physical_plan(
        matched_df
    )
    assert matched_df.count() == 10


def test_sliced_running_totals_deduplicate_only_once(as_if_large, awkward_dir):
    plan = get_physical_plan(QUERIES["line_running_totals"](as_if_large, awkward_dir))
    assert "_slice" in plan and "lineitem_log" not in plan


def test_join_distributes_skewed_key_across_tasks(scaled_down):
    child_df = scaled_down.range(NUM_ROWS, numPartitions=16).selectExpr(
        "id", SKEWED_KEY, "1 AS weight"
    )
    parent_df = scaled_down.range(NUM_ROWS // 6).selectExpr(
        "id AS parent", "1 AS weight"
    )
    joined_df = live_join(net(parent_df, ["parent"]), child_df, {"parent": "key"})
    assert _max_task_row_fraction(joined_df, "id") < 0.1


def test_running_sums_distribute_skewed_key_with_tied_timestamps(scaled_down):
    df = scaled_down.range(NUM_ROWS).selectExpr("id", SKEWED_KEY, "0 AS instant")
    running_sums_df = Sequences.of(df, ["key"], ["instant", "id"]).scan(
        df, running={"n": "1"}
    )
    assert _max_task_row_fraction(running_sums_df, "n") < 0.1
    assert running_sums_df.where("key = 0 AND id > 5 AND n != id / 3 + 5").isEmpty()


def test_replay_avoids_join_explosion_when_both_sides_are_skewed(scaled_down):
    events_df = scaled_down.range(NUM_ROWS).selectExpr(
        "0L AS key", "id AS at", "id DIV 4 AS version"
    )
    # The parent is alternately inserted and deleted, with one child insert after each change.
    parent_df = events_df.where("at % 2 = 0").selectExpr("*", "1 - at % 4 AS weight")
    child_df = events_df.where("at % 2 = 1").selectExpr("*", "1 AS weight")
    totals_df = JoinTimeline(
        parent_df, child_df, "key", ["at"], ["version"]
    ).running_totals()
    # Three in four changes update a total. The first parent and the last child are unmatched.
    expected = (NUM_ROWS * 3 // 4 - 1, NUM_ROWS // 2 - 1)
    assert totals_df.selectExpr("count(*)", "max(weight)").first() == expected
    assert _max_task_row_fraction(totals_df, "weight") < 0.1
