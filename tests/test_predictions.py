"""Test that predictions are free of target leakage."""

from __future__ import annotations

from datetime import timedelta
from statistics import fmean

from seriate.plans import clocks, predictions
from tests.support.compare import (
    assert_same_rows,
    to_epoch_micros,
    collect_rows,
    read_parquet_rows,
)
from tests.support.made_up import (
    generate_edge_case_tables,
    millis_to_datetime,
    write_tables,
)

TRAIN_CUTOFF_MS = predictions.TRAIN_BEFORE_MS


def test_late_risk_ignores_arrival_time_of_scored_messages(spark, data_dirs, tmp_path):
    tables = generate_edge_case_tables(seed=0)
    tables["messages"] = [
        (
            message | {"arrival_ts": message["arrival_ts"] + timedelta(days=1)}
            if message["element_ts"]
            and message["element_ts"] >= millis_to_datetime(TRAIN_CUTOFF_MS)
            else message
        )
        for message in tables["messages"]
    ]
    original_df = predictions.late_risk_model(spark, data_dirs["awkward"])
    delayed_df = predictions.late_risk_model(spark, write_tables(tmp_path, **tables))
    assert_same_rows(delayed_df.drop("label"), collect_rows(original_df.drop("label")))


def test_predictions_ignore_future_rows(spark, data_dirs, tmp_path):
    tables = generate_edge_case_tables(seed=0)
    end_ms = TRAIN_CUTOFF_MS + 900_000
    for name, time_col in ("messages", "element_ts"), ("device_events", "event_ts"):
        tables[name] = [
            row
            for row in tables[name]
            if row[time_col] and row[time_col] < millis_to_datetime(end_ms)
        ]
    truncated_dir = write_tables(tmp_path, **tables)

    def collect_resume_scores(data_dir: str) -> list[dict]:
        scored_df = predictions.session_resume_model(spark, data_dir)
        return collect_rows(
            scored_df.where(f"last_ms + 30000 <= {end_ms}").drop("label")
        )

    assert_same_rows(
        collect_resume_scores(truncated_dir),
        collect_resume_scores(data_dirs["awkward"]),
    )
    truncated_predictions = set(
        predictions.next_event_model(spark, truncated_dir).collect()
    )
    full_predictions = set(
        predictions.next_event_model(spark, data_dirs["awkward"]).collect()
    )
    assert set() < truncated_predictions < full_predictions


def test_recovered_times_outperform_payload_timestamps_on_holdout(
    spark, data_dirs, tmp_path
):
    messages = [
        m for m in read_parquet_rows(data_dirs["sf0.01"], "messages") if m["element_ts"]
    ]
    holdout_times = {
        m["delivery_id"]: to_epoch_micros(m["element_ts"]) // 1000
        for m in messages[::10]
    }
    masked_messages = [
        m | {"element_ts": None} if m["delivery_id"] in holdout_times else m
        for m in messages
    ]
    recovered_df = clocks.recover_event_times(
        spark, write_tables(tmp_path, messages=masked_messages)
    )
    estimates = collect_rows(recovered_df.where("estimated_ms IS NOT NULL"))
    mean_abs_errors = {
        time_col: fmean(
            abs(row[time_col] - holdout_times[row["delivery_id"]]) for row in estimates
        )
        for time_col in ("estimated_ms", "event_timestamp")
    }
    assert len(estimates) > 0.95 * len(holdout_times)
    assert mean_abs_errors["estimated_ms"] < mean_abs_errors["event_timestamp"] / 5
