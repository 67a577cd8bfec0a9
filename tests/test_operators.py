"""Test the generic operators against brute-force implementations on domain-independent data."""

from __future__ import annotations

from collections import Counter
from itertools import product
from random import Random

import pytest

from livetally.operators.changelog import (
    get_distinct_live_rows,
    get_live_rows,
    net,
    retractable_sum,
    explode_weights,
)
from livetally.operators.joins import live_join, live_semi_join, span_join, span_max
from livetally.operators.lookup import KeySet
from livetally.operators.sequences import Sequences
from livetally.operators.timeline import JoinTimeline
from livetally.settings import MAX_BROADCAST_KEYS, MAX_LISTED_KEYS
from tests.support import (
    create_df,
    get_physical_plan,
    collect_row_counts,
    new_session_with_settings,
)

PARENT_SCHEMA = "id bigint, color string, at int, weight int"
CHILD_SCHEMA = "parent_id bigint, size int, at int, weight int"
JOIN_KEYS = {"id": "parent_id"}


@pytest.fixture(params=["whole", "sliced"])
def session(request, spark, as_if_large):
    return spark if request.param == "whole" else as_if_large


@pytest.fixture(scope="module")
def family():
    """Generate parent and child changes with distinct timestamps, skewed toward one join key."""
    rng = Random(3)
    times = iter(rng.sample(range(1000), 500))

    def generate_changes(count, values):
        keys = [0] * 6 + [1, 2, rng.randrange(3, 99)]
        pick = rng.choice
        return [
            (pick(keys), pick(values), next(times), pick([1, 1, -1]))
            for _ in range(count)
        ]

    return generate_changes(200, ["red", "blue", "green"]), generate_changes(
        300, range(9)
    )


def _net(weighted_rows):
    net_weights = Counter()
    for *key, weight in weighted_rows:
        net_weights[tuple(key)] += weight
    return Counter((*key, weight) for key, weight in net_weights.items() if weight)


def _expected_join_pairs(changes):
    """Return every matching parent-child pair as (key, time, color, size, weight)."""
    return [
        (parent[0], max(parent[2], child[2]), parent[1], child[1], parent[3] * child[3])
        for parent, child in product(*changes)
        if parent[0] == child[0]
    ]


def _build_timeline(session, changes):
    parents_df = create_df(session, changes[0], PARENT_SCHEMA).withColumnsRenamed(
        JOIN_KEYS
    )
    children_df = create_df(session, changes[1], CHILD_SCHEMA)
    return JoinTimeline(
        parents_df, children_df, "parent_id", ["at"], ["color"], ["size"]
    )


def test_net_live_and_distinct_live_row_weights(spark):
    weights = {"gone": [1, -1], "once": [1, -1, 1], "twice": [1, 1], "stray": [-1]}
    rows = [(name, weight) for name, history in weights.items() for weight in history]
    changes_df = create_df(spark, rows, "name string, weight int")
    assert dict(net(changes_df, ["name"]).collect()) == {
        "once": 1,
        "twice": 2,
        "stray": -1,
    }
    assert dict(get_live_rows(changes_df, ["name"]).collect()) == {
        "once": 1,
        "twice": 2,
    }
    assert dict(get_distinct_live_rows(changes_df, ["name"]).collect()) == {
        "once": 1,
        "twice": 1,
    }


def test_explode_weights_handles_large_negative_and_zero_weights(spark):
    rows = [("a", 250_001), ("b", -2), ("c", 0)]
    changes_df = create_df(spark, rows, "name string, weight int")
    summary_df = (
        explode_weights(changes_df)
        .groupBy("name", "weight")
        .agg({"*": "count", "copy": "sum"})
    )
    assert collect_row_counts(
        summary_df.select("name", "weight", "count(1)", "sum(copy)")
    ) == Counter([("a", 1, 250_001, sum(range(250_002))), ("b", -1, 2, 3)])


def test_live_join_of_net_rows_matches_net_of_all_pairs(spark, family):
    parents_df = net(create_df(spark, family[0], PARENT_SCHEMA), ["id", "color"])
    children_df = net(create_df(spark, family[1], CHILD_SCHEMA), ["parent_id", "size"])
    joined_df = live_join(parents_df, children_df, JOIN_KEYS).select(
        "parent_id", "color", "size", "weight"
    )
    assert collect_row_counts(joined_df) == _net(
        (key, *rest) for key, _, *rest in _expected_join_pairs(family)
    )


def test_live_semi_join_does_not_duplicate_child_rows(spark):
    history = [(1, 1), (1, 1), (2, 1), (2, -1), (3, -1)]
    parents_df = create_df(spark, history, "id int, weight int")
    children_df = create_df(
        spark, [(n, 5) for n in (1, 2, 3, 4, None)], "parent_id int, n int"
    )
    assert collect_row_counts(
        live_semi_join(parents_df, children_df, JOIN_KEYS)
    ) == Counter([(1, 5)])


def test_live_join_matches_int_and_bigint_keys(spark):
    parents_df = create_df(spark, [(1, 1)], "id int, weight int")
    children_df = create_df(spark, [(1, -1)], "parent_id bigint, weight int")
    assert collect_row_counts(live_join(parents_df, children_df, JOIN_KEYS)) == Counter(
        [(1, -1)]
    )


def test_live_join_and_retractable_sum_support_streaming(spark, family, tmp_path):
    def create_stream(name, rows, schema):
        create_df(spark, rows, schema).repartition(2).write.parquet(
            f"{tmp_path}/{name}"
        )
        reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
        return reader.parquet(f"{tmp_path}/{name}").drop("at")

    def run_stream(name, writer):
        writer = writer.option("checkpointLocation", f"{tmp_path}/{name}-progress")
        writer.trigger(availableNow=True).start().awaitTermination()

    parents_df = create_stream("p", family[0], PARENT_SCHEMA)
    children_df = create_stream("c", family[1], CHILD_SCHEMA)
    joined_df = live_join(parents_df, children_df, JOIN_KEYS)
    run_stream("join", joined_df.writeStream.option("path", f"{tmp_path}/joined"))
    changelog_df = spark.readStream.schema(joined_df.schema).parquet(
        f"{tmp_path}/joined"
    )
    totals = {}
    sum_writer = retractable_sum(changelog_df, ["color"], []).writeStream.outputMode(
        "update"
    )
    run_stream(
        "sum",
        sum_writer.foreachBatch(lambda batch_df, _: totals.update(batch_df.collect())),
    )
    assert Counter(totals.items()) == _net(
        (pair[2], pair[4]) for pair in _expected_join_pairs(family)
    )


def test_span_join_matches_points_within_range(spark):
    rng = Random(4)
    spans = [(n % 2, n, rng.randint(-30, 30), rng.randint(-30, 30)) for n in range(40)]
    points = list(product(range(2), range(-32, 33, 3)))
    joined_df = span_join(
        create_df(spark, spans, "key int, span int, low int, high int"),
        create_df(spark, points, "key int, at int"),
        ["key"],
        "low",
        "high",
        "at",
        block=8,
    )
    assert collect_row_counts(joined_df.select("span", "at")) == Counter(
        (span, at)
        for (key, span, low, high), (point_key, at) in product(spans, points)
        if key == point_key and low <= at <= high
    )


def test_span_max_returns_max_value_of_spans_containing_point(spark):
    rng = Random(8)
    spans = [(n % 30, *sorted(rng.choices(range(1, 70), k=2)), n) for n in range(90)]
    points = list(product(range(30), range(1, 70)))
    result_df = span_max(
        create_df(spark, spans, "key int, low bigint, high bigint, value int"),
        create_df(spark, points, "key int, at bigint"),
        ["key"],
        *("low", "high", "at", "value"),
    )
    expected = {
        (key, at): n for key, low, high, n in spans for at in range(low, high + 1)
    }
    assert {(key, at): value for key, at, value in result_df.collect()} == expected


def test_sequences_match_sequential_scan_per_key(session):
    rng = Random(6)
    rows = [
        (rng.choice(["hot", "hot", None, str(n)]), n // 150, n, rng.randint(-5, 5))
        for n in range(400)
    ]
    expected = Counter()
    for key in {row[0] for row in rows}:
        key_rows = [row for row in rows if row[0] == key]
        values = [row[3] for row in key_rows]
        lead_values = [value or None for value in values[1:]] + [None]
        lag_values = [None] + [value or None for value in values]
        for n, row in enumerate(key_rows):
            expected[
                (*row, sum(values[: n + 1]), sum(values), lead_values[n], lag_values[n])
            ] += 1

    rng.shuffle(rows)
    df = create_df(session, rows, "key string, day int, id int, value int")
    result_df = Sequences.of(df, ["key"], ["day", "id"]).scan(
        df,
        running={"so_far": "value"},
        totals={"total": "value"},
        following={"upcoming": "nullif(value, 0)"},
        preceding={"passed": "nullif(value, 0)"},
    )
    assert collect_row_counts(result_df) == expected


def test_timeline_changes_net_join_pairs_at_later_timestamp(session, family):
    changes_df = _build_timeline(session, family).joined_changes()
    assert collect_row_counts(changes_df) == _net(_expected_join_pairs(family))


def test_timeline_effects_sum_pair_weights_per_change(session, family):
    effects_df = _build_timeline(session, family).effects().filter("weight != 0")
    assert collect_row_counts(effects_df) == _net(
        (key, at, weight) for key, at, *_, weight in _expected_join_pairs(family)
    )


def test_timeline_tracks_running_totals_per_version(session, family):
    totals, expected = Counter(), []
    for key, at, color, delta in sorted(
        _net((*pair[:3], pair[4]) for pair in _expected_join_pairs(family))
    ):
        totals[key, color] += delta
        expected.append((key, at, color, totals[key, color], delta))
    timeline = _build_timeline(session, family)
    assert collect_row_counts(timeline.running_totals()) == Counter(expected)
    transitions = [row for row in expected if (row[3] > 0) != (row[3] - row[4] > 0)]
    assert collect_row_counts(timeline.switches()) == Counter(transitions)


@pytest.mark.parametrize(
    ("limit", "join"), [(3, "BroadcastHashJoin"), (2, "SortMergeJoin")]
)
def test_key_set_respects_broadcast_limit(spark, limit, join):
    session = new_session_with_settings(
        spark, {MAX_BROADCAST_KEYS.key: limit, MAX_LISTED_KEYS.key: 2}
    )
    keys = KeySet(session.range(5, 7), session.range(6, 90, 80))
    matched_df = keys.exactly("id")(session.range(100))
    assert collect_row_counts(matched_df) == Counter([(5,), (6,), (86,)])
    assert join in get_physical_plan(matched_df)
