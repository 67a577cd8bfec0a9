"""Every ready-made query. Each takes a session and the folder that holds the tables."""

from __future__ import annotations

from livetally.plans import (
    batch_job,
    comparisons,
    daily_merge,
    export,
    feed_loads,
    join_history,
    live_rows,
    log_history,
    log_profile,
    log_quality,
    reports,
    revenue,
    snapshot,
    tombstones,
    update_text,
)
from livetally.streaming import (
    counters,
    current_rows,
    ingest,
    joined_logs,
    liveness_job,
    log_streams,
    movement,
    restart,
    revenue_job,
    rollups,
    strict,
)

# Given the same ``output_dir`` again, these go on from where they stopped.
INCREMENTAL_JOBS = (
    revenue_job.order_revenue_stream_job,
    revenue_job.order_revenue_resume_job,
    liveness_job.order_revenue_liveness_job,
    strict.order_revenue_strict_stream,
    strict.order_revenue_strict_feeds,
    daily_merge.order_revenue_daily_merge,
    restart.order_revenue_compact_restart,
    rollups.order_revenue_top_ten_stream,
    rollups.customer_revenue_stream,
    movement.revenue_movement_stream,
    joined_logs.live_orders_stream,
    joined_logs.live_order_lines_stream,
    counters.line_totals_stream,
    counters.duplicate_order_alerts,
    current_rows.customer_table_upsert,
    current_rows.order_table_upsert,
    log_streams.changelog_dedupe_stream,
    ingest.feed_ingest_stream,
    feed_loads.feed_strict_load,
)

# These compute their whole result on every run.
BATCH_QUERIES = (
    batch_job.order_revenue_batch_job,
    update_text.order_revenue_update_text,
    update_text.order_revenue_emission_trace,
    update_text.result_text_compact,
    revenue.order_revenue_current,
    revenue.order_revenue_as_of,
    revenue.order_revenue_at_audit,
    snapshot.order_revenue_snapshot,
    snapshot.order_revenue_top_ten,
    snapshot.rounding_drift,
    live_rows.live_orders,
    live_rows.live_order_lines,
    live_rows.order_revenue_clamped,
    join_history.live_order_changes,
    join_history.live_line_changes,
    join_history.parent_delete_impact,
    tombstones.order_revenue_tombstones,
    comparisons.order_revenue_cutoff_move,
    comparisons.late_change_restatement,
    comparisons.order_revenue_reconcile,
    reports.nation_revenue,
    reports.order_revenue_all_views,
    reports.backlog_by_cutoff,
    reports.order_revenue_quantiles,
    feed_loads.decode_customer_feed,
    feed_loads.decode_order_feed,
    feed_loads.decode_lineitem_feed,
    feed_loads.feed_quarantine,
    export.customer_log_to_text,
    export.order_log_to_text,
    export.lineitem_log_to_text,
    log_history.lineitem_log_compact,
    log_history.line_running_totals,
    log_history.order_updates,
    log_history.order_live_periods,
    log_quality.changelog_violations,
    log_quality.parent_key_conflicts,
    log_quality.orphan_rows,
    log_quality.early_children,
    log_quality.unmatched_deletes,
    log_profile.change_filter_funnel,
    log_profile.live_rows_by_day,
    log_profile.hot_join_keys,
    log_profile.changed_keys_estimate,
    log_profile.arrival_lag_quantiles,
)

QUERIES = {query.__name__: query for query in (*INCREMENTAL_JOBS, *BATCH_QUERIES)}
