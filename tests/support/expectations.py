"""Map each job to the reference query, implementation or property check that validates it."""

from __future__ import annotations

from collections.abc import Callable

from seriate.plans import (
    acceptance,
    backfills,
    clocks,
    daily_loads,
    device_patterns,
    device_streams,
    devices,
    disorder,
    ingest,
    late_streams,
    marker_audits,
    predictions,
    row_streams,
    session_streams,
    sizing,
    tuning,
    uploads,
    visits,
)
from tests.support import properties, sequential
from tests.support.compare import assert_same_rows, query_duckdb

REFERENCE_QUERIES = {
    session_streams.gap_sessions_stream: backfills.GAP_SESSIONS_SQL,
    session_streams.flush_on_marker_stream: backfills.FLUSH_ON_MARKER_SQL,
    session_streams.marker_sessions_stream: backfills.MARKER_SESSIONS_SQL,
    session_streams.marker_sessions_indexed_stream: session_streams.INDEXED_SESSION_LISTS_SQL,
    session_streams.marker_sessions_idle_stream: session_streams.IDLE_MARKER_SESSIONS_SQL,
    session_streams.session_pages_stream: backfills.SESSION_PAGES_SQL,
    session_streams.backfill_then_stream: session_streams.HANDED_OVER_SESSIONS_SQL,
    session_streams.session_rollup_stream: session_streams.HOURLY_SESSION_TOTALS_SQL,
    backfills.gap_sessions: backfills.GAP_SESSIONS_SQL,
    backfills.flush_on_marker: backfills.FLUSH_ON_MARKER_SQL,
    backfills.marker_sessions: backfills.MARKER_SESSIONS_SQL,
    backfills.marker_sessions_indexed: backfills.MARKER_SESSIONS_INDEXED_SQL,
    backfills.reorder: backfills.REORDER_SQL,
    backfills.gap_sessions_rows: backfills.GAP_SESSIONS_ROWS_SQL,
    backfills.gap_sessions_own_gap: backfills.GAP_SESSIONS_OWN_GAP_SQL,
    backfills.session_pages: backfills.SESSION_PAGES_SQL,
    backfills.stitch_renamed_keys: backfills.STITCH_RENAMED_KEYS_SQL,
    visits.user_visits: visits.USER_VISITS_SQL,
    visits.purchase_journeys: visits.PURCHASE_JOURNEYS_SQL,
    visits.ordered_funnel: visits.ORDERED_FUNNEL_SQL,
    daily_loads.ordered_archive_merge: daily_loads.ORDERED_ARCHIVE_SQL,
    daily_loads.gap_sessions_upsert: daily_loads.SESSIONS_WITH_LOAD_DAYS_SQL,
    daily_loads.session_change_feed: daily_loads.SESSION_CHANGE_FEED_SQL,
    daily_loads.marker_sessions_daily: daily_loads.DAILY_RUN_ACCOUNTS_SQL,
    late_streams.marker_sessions_late_stream: late_streams.ON_TIME_MARKER_SESSIONS_SQL,
    late_streams.reorder_late_stream: late_streams.ON_TIME_AND_LATE_ROWS_SQL,
    late_streams.quiet_feed_release_stream: late_streams.RELEASE_LOG_SQL,
    late_streams.stream_then_repair: late_streams.REPAIRED_SESSIONS_SQL,
    row_streams.reorder_stream: backfills.REORDER_SQL,
    row_streams.dedup_reorder_stream: row_streams.DEDUP_REORDER_SQL,
    row_streams.latest_message_upsert_stream: row_streams.LATEST_MESSAGES_SQL,
    uploads.is_sorted: uploads.IS_SORTED_SQL,
    uploads.sort_lists_stream: uploads.REPAIRED_LISTS_SQL,
    uploads.merge_lists: uploads.MERGE_LISTS_SQL,
    uploads.reconcile: uploads.RECONCILE_SQL,
    uploads.reconcile_rows: uploads.RECONCILE_ROWS_SQL,
    marker_audits.reconcile_session_sink: marker_audits.SESSION_SINK_AUDIT_SQL,
    marker_audits.open_sessions: marker_audits.OPEN_SESSIONS_SQL,
    marker_audits.strategy_comparison: marker_audits.STRATEGY_COMPARISON_SQL,
    marker_audits.marker_anomalies: marker_audits.MARKER_ANOMALIES_SQL,
    marker_audits.missing_counters: marker_audits.MISSING_COUNTERS_SQL,
    disorder.arrival_disorder: disorder.ARRIVAL_DISORDER_SQL,
    clocks.clock_disagreement: clocks.CLOCK_DISAGREEMENT_SQL,
    clocks.clock_drift_fit: clocks.CLOCK_DRIFT_FIT_SQL,
    clocks.recover_event_times: clocks.RECOVERED_EVENT_TIMES_SQL,
    tuning.gap_sweep: tuning.GAP_SWEEP_SQL,
    tuning.watermark_delay_sweep: tuning.WATERMARK_DELAY_SWEEP_SQL,
    tuning.session_release_wait: tuning.SESSION_RELEASE_WAIT_SQL,
    sizing.reorder_backlog: sizing.REORDER_BACKLOG_SQL,
    sizing.concurrent_sessions: sizing.CONCURRENT_SESSIONS_SQL,
    sizing.largest_sessions: sizing.LARGEST_SESSIONS_SQL,
    devices.device_sessions_nested: devices.DEVICE_SESSIONS_SQL,
    devices.state_history: devices.STATE_HISTORY_SQL,
    device_patterns.event_transitions: device_patterns.EVENT_TRANSITIONS_SQL,
    device_patterns.top_session_paths: device_patterns.TOP_SESSION_PATHS_SQL,
    device_streams.device_runs_stream: device_streams.DEVICE_RUNS_SQL,
    device_streams.fault_pattern_stream: device_streams.FAULT_ALERTS_SQL,
}

REFERENCE_IMPLEMENTATIONS = {
    ingest.ingest_json_lines: sequential.parsed_lines,
    ingest.decode_wire_frames: sequential.parsed_frames,
    ingest.wire_sessions_stream: sequential.frame_sessions,
    late_streams.gap_sessions_late_stream: sequential.closed_windows,
    late_streams.flush_on_marker_live_stream: sequential.live_flushes,
    session_streams.sessions_trailing_watermark_stream: sequential.trailing_sessions,
    disorder.inversion_counts: sequential.inversions,
    tuning.learn_session_gap: sequential.learned_gaps,
    devices.session_state_machine: sequential.machine_runs,
    devices.smooth_readings: sequential.smoothed_readings,
    device_streams.running_level_stream: sequential.tank_levels,
    device_patterns.frequent_sequences: sequential.frequent_patterns,
}

PROPERTY_CHECKS = {
    acceptance.generate_events: properties.series_follow_requests,
    acceptance.verify_sort_strategies: properties.strategies_agree,
    acceptance.verify_stream_strategies: properties.strategies_agree,
    row_streams.hot_keys_approx_stream: properties.hot_keys_within_bounds,
    disorder.delay_quantiles_approx: properties.quantiles_within_rank_error,
    sizing.active_keys_approx: properties.key_counts_within_error,
    predictions.late_risk_model: properties.lateness_beats_channel_hour_means,
    predictions.session_resume_model: properties.resumption_beats_firmware_means,
    predictions.next_event_model: properties.successors_beat_commonest,
}

JOBS = [*REFERENCE_QUERIES, *REFERENCE_IMPLEMENTATIONS, *PROPERTY_CHECKS]


def assert_expected_result(job: Callable, rows: list[dict], data_dir: str) -> None:
    if job in REFERENCE_QUERIES:
        assert_same_rows(rows, query_duckdb(REFERENCE_QUERIES[job], data_dir))
    elif job in REFERENCE_IMPLEMENTATIONS:
        assert_same_rows(rows, REFERENCE_IMPLEMENTATIONS[job](data_dir))
    else:
        PROPERTY_CHECKS[job](rows, data_dir)
