"""Test the error bounds of estimates, using enough rows to force the sketches to approximate."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal

import pytest

from livetally.definitions import with_shared_ctes
from livetally.model import FOREIGN_KEYS, RELATIONS
from livetally.plans.log_profile import (
    arrival_lag_quantiles,
    changed_keys_estimate,
    hot_join_keys,
)
from livetally.plans.reports import order_revenue_quantiles
from tests.order_book import customer, append_to_logs, line, order
from tests.support import run_sql


@pytest.fixture(params=["sample", "awkward", "empty"])
def tables_dir(request, data_dir, awkward_dir, empty_dir):
    dataset_dirs = {
        "sample": str(data_dir / "sf0.1"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    return dataset_dirs[request.param]


def _run_exact_query(sql, tables_dir):
    return list(run_sql(with_shared_ctes(sql), tables_dir)[1].elements())


def _assert_quantiles(estimates, keyed_values, percentiles, tolerance):
    values = defaultdict(list)
    for key, value in sorted(keyed_values):
        values[key].append(value)
    estimates = sorted(estimates.collect())
    assert [row[:2] for row in estimates] == [
        (key, pct) for key in values for pct in percentiles
    ]
    assert estimates == sorted(estimates, key=lambda row: (row[0], row[3]))
    for key, pct, count, estimate in estimates:
        lower_rank = bisect_left(values[key], estimate)
        upper_rank = bisect_right(values[key], estimate)
        assert count == len(values[key])
        assert lower_rank < upper_rank
        assert 100 * lower_rank / count <= pct + tolerance
        assert 100 * upper_rank / count >= pct - tolerance


def test_arrival_lag_quantiles(spark, tables_dir):
    lag_sql = " UNION ALL ".join(
        f"""SELECT '{relation.log}', epoch_us(arrived_at) - epoch_us(changed_at)
            FROM (SELECT DISTINCT * FROM {relation.log}) WHERE changed_at IS NOT NULL"""
        for relation in RELATIONS
    )
    estimates_df = arrival_lag_quantiles(spark, tables_dir)
    _assert_quantiles(
        estimates_df,
        _run_exact_query(lag_sql, tables_dir),
        (50, 90, 95, 99),
        tolerance=0.2,
    )


def test_order_revenue_quantiles(spark, tables_dir):
    revenue_sql = "-- uses: log_records, triples\nSELECT o_shippriority, revenue FROM order_revenue"
    estimates_df = order_revenue_quantiles(spark, tables_dir)
    _assert_quantiles(
        estimates_df,
        _run_exact_query(revenue_sql, tables_dir),
        (25, 50, 75, 90, 99),
        tolerance=0.5,
    )


def test_hot_join_keys(spark, tables_dir):
    reported = {
        (source, key): n
        for source, key, n in hot_join_keys(spark, tables_dir).collect()
    }
    for _, child, column in FOREIGN_KEYS:
        sql = f"SELECT {column}, count(*) FROM {child.log} WHERE {column} IS NOT NULL GROUP BY 1"
        counts = dict(_run_exact_query(sql, tables_dir))
        total = sum(counts.values())
        for key, count in counts.items():
            estimate = reported.pop((child.log, key), None)
            if estimate is None:
                assert count < 0.01 * total
            else:
                assert count >= 0.005 * total
                assert abs(estimate - count) <= 0.005 * total
    assert not reported


def test_changed_keys_estimate(spark, tables_dir):
    estimates = {
        row[:2]: row[2:] for row in changed_keys_estimate(spark, tables_dir).collect()
    }
    for relation in RELATIONS:
        key = relation.key
        sql = f"SELECT arrived_at::DATE, {key} FROM {relation.log} WHERE {key} IS NOT NULL"
        keys_by_day = defaultdict(list)
        for day, value in sorted(_run_exact_query(sql, tables_dir)):
            keys_by_day[day].append(value)
        seen_keys = set()
        for day, keys in keys_by_day.items():
            seen_keys.update(keys)
            n_rows, *counts = estimates.pop((relation.log, day))
            assert n_rows == len(keys)
            assert counts == pytest.approx(
                [len(set(keys)), len(seen_keys)], rel=0.05, abs=2
            )
    assert not estimates


def test_quantiles_keep_cent_precision_beyond_int64_range(spark, tmp_path):
    lines = [line(1, "9999999999999.99") for _ in range(10_001)]
    quantiles_df = order_revenue_quantiles(
        spark, append_to_logs(tmp_path, [customer(7), order(1, 7), *lines])
    )
    assert [row.revenue_at for row in quantiles_df.collect()] == [
        Decimal("100009999999999899.99")
    ] * 5
