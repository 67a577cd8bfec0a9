"""Operational metrics for the change logs: volume, churn, skew and arrival lag."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livetally.functions.times import micros_between
from livetally.model import DEFAULT_VIEW, FOREIGN_KEYS, RELATIONS, Relation, RevenueView
from livetally.operators.changelog import WEIGHT, sum_by, union_all
from livetally.operators.sketches import (
    approx_distinct_over_time,
    approx_frequent_values,
    approx_quantiles,
)
from livetally.sources.logs import (
    ARRIVAL_DAY,
    IS_DELETE,
    valid_record_condition,
    read_changes,
    read_log,
    source_column_expr,
)


def change_filter_funnel(
    spark: SparkSession, tables_dir: str, view: RevenueView = DEFAULT_VIEW
) -> DataFrame:
    """Count log rows by outcome: duplicate, invalid, filtered out by the view, delete or insert.

    ``n_odd_ops`` counts the inserts whose op is neither INSERT nor null.
    """

    def count_by_outcome(relation: Relation) -> DataFrame:
        outcome_expr = f"""CASE WHEN NOT ({valid_record_condition(relation)}) THEN 'unusable'
                        WHEN NOT ({view.condition(relation)}) THEN 'filtered'
                        WHEN {IS_DELETE} THEN 'delete'
                        WHEN op != 'INSERT' THEN 'odd'
                        ELSE 'insert' END AS fate"""
        record_counts = (
            read_log(spark, tables_dir, relation)
            .groupBy("change_id", F.expr(outcome_expr))
            .count()
        )
        return record_counts.selectExpr(
            source_column_expr(relation),
            "nvl(sum(count), 0) AS n_rows",
            "nvl(sum(count - 1), 0) AS n_repeats",
            "count_if(fate = 'unusable') AS n_unusable",
            "count_if(fate = 'filtered') AS n_filtered",
            "count_if(fate = 'delete') AS n_deletes",
            "count_if(fate IN ('insert', 'odd')) AS n_inserts",
            "count_if(fate = 'odd') AS n_odd_ops",
        )

    return union_all(map(count_by_outcome, RELATIONS))


def live_rows_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each log's daily churn with its live row count, to help decide when to compact.

    Records are first aggregated by distinct row and day, so each window partition has at most one
    row per day.
    """

    def compute_daily_deltas(relation: Relation) -> DataFrame:
        changes = read_changes(spark, tables_dir, relation, [ARRIVAL_DAY])
        daily_counts = changes.groupBy(*relation.core, "arrival_day").agg(
            F.expr(f"count_if({WEIGHT} > 0) AS n_inserts"),
            F.expr(f"count_if({WEIGHT} < 0) AS n_deletes"),
        )
        window_spec = f"PARTITION BY {', '.join(relation.core)} ORDER BY arrival_day"
        balances = daily_counts.selectExpr(
            "*", f"sum(n_inserts - n_deletes) OVER ({window_spec}) AS evening"
        )
        opening_balance = "evening - n_inserts + n_deletes"
        return balances.selectExpr(
            source_column_expr(relation),
            "arrival_day",
            "n_inserts",
            "n_deletes",
            f"int(evening > 0) - int({opening_balance} > 0) AS more_live",
            f"int(evening < 0) - int({opening_balance} < 0) AS more_negative",
        )

    deltas = union_all(map(compute_daily_deltas, RELATIONS))
    daily_totals = sum_by(deltas, ["source", "arrival_day"], deltas.columns[2:])
    cumulative_window = "OVER (PARTITION BY source ORDER BY arrival_day)"
    return daily_totals.selectExpr(
        "source",
        "arrival_day",
        "n_inserts",
        "n_deletes",
        f"sum(n_inserts + n_deletes) {cumulative_window} AS n_records",
        f"sum(more_live) {cumulative_window} AS n_live_rows",
        f"sum(more_negative) {cumulative_window} AS n_negative_rows",
    )


def hot_join_keys(
    spark: SparkSession, tables_dir: str, share: float = 0.0075
) -> DataFrame:
    """Find customer and order keys that account for about ``share`` or more of their child log."""
    keys = union_all(
        read_log(spark, tables_dir, child).selectExpr(
            source_column_expr(child), f"{column} AS join_key"
        )
        for _, child, column in FOREIGN_KEYS
    )
    return approx_frequent_values(
        keys.filter("join_key IS NOT NULL"), "source", "join_key", share
    )


def changed_keys_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the daily and cumulative number of distinct keys changed in each log."""
    keys = union_all(
        read_log(spark, tables_dir, relation).selectExpr(
            source_column_expr(relation), ARRIVAL_DAY, f"{relation.key} AS row_key"
        )
        for relation in RELATIONS
    )
    daily_counts = approx_distinct_over_time(
        keys.filter("row_key IS NOT NULL"), "source", "arrival_day", "row_key"
    )
    return daily_counts.withColumnsRenamed(
        {"in_period": "keys_that_day", "so_far": "keys_so_far"}
    )


def arrival_lag_quantiles(
    spark: SparkSession, tables_dir: str, percents: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate arrival lag quantiles per log, which indicate how long a total may still change."""

    def compute_lags(relation: Relation) -> DataFrame:
        log = read_log(spark, tables_dir, relation).filter("changed_at IS NOT NULL")
        lag_expr = f"{micros_between('changed_at', 'arrived_at')} AS lag"
        records = log.selectExpr("change_id", lag_expr).distinct()
        return records.selectExpr(source_column_expr(relation), "lag")

    quantiles = approx_quantiles(
        union_all(map(compute_lags, RELATIONS)), ["source"], "lag", percents
    )
    return quantiles.selectExpr(
        "source", "pct", "n_rows AS n_records", "quantile AS lag_micros"
    )
