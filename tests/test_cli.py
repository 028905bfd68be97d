"""Test the command-line interface."""

from __future__ import annotations

import pytest

from seriate import Folder
from seriate.cli import main
from tests.support.scenes import SCHEMA, deliver, outline


def build_visits_command(data_dirs: dict, output_path) -> list[str]:
    path_args = [
        "--input",
        f"{data_dirs['sf0.001']}/events.parquet",
        "--output",
        str(output_path),
    ]
    return [
        "table",
        *path_args,
        *"--keys user_id --time ts --ties event_id --gap-ms 21600000".split(),
    ]


@pytest.mark.parametrize(
    "strategy, n_rows",
    [
        ("gap_sessions", 585),
        ("gap_sessions --form rows", 1000),
        ("flush_on_marker", 1000),
        ("flush_on_marker --form lists", 15),
        ("flush_on_marker --form pages --page-rows 1", 1000),
        ("marker_sessions", 181),
        ("reorder", 1000),
    ],
)
def test_table_command_supports_custom_columns(
    spark, data_dirs, tmp_path, strategy, n_rows
):
    strategy_args = [
        "--strategy",
        *strategy.split(),
        "--marker",
        "event_type = 'purchase'",
    ]
    main([*build_visits_command(data_dirs, tmp_path / "out"), *strategy_args])
    assert spark.read.parquet(f"{tmp_path}/out").count() == n_rows


@pytest.mark.parametrize(
    "mistake, complaint",
    [
        ("--gap-ms 0", "at least 1 ms"),
        ("--ties event", "unknown columns ['event']"),
        ("--strategy marker_sessions", "needs a marker"),
    ],
)
def test_invalid_args_report_error_and_write_nothing(
    data_dirs, tmp_path, capsys, mistake, complaint
):
    with pytest.raises(SystemExit):
        main([*build_visits_command(data_dirs, tmp_path / "out"), *mistake.split()])
    assert complaint in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_stream_command_resumes_and_flushes_at_end(spark, tmp_path):
    command = ["stream", "--input", f"{tmp_path}/in", "--output", f"{tmp_path}/out"]
    command += [
        "--schema",
        SCHEMA,
        *"--keys key --time t_ms --delay-ms 60000 --until".split(),
    ]
    batches = deliver(Folder(spark, tmp_path / "in"), "a:0 a:120 / a:100 a:200")
    for _, until in zip(batches, ["caught-up", "end"]):
        main([*command, until])
    sessions_df = spark.read.parquet(f"{tmp_path}/out/sessions")
    assert outline(sessions_df) == {"a": [[0], [100, 120], [200]]}


def test_jobs_are_listed_and_run_with_parameters(spark, data_dirs, tmp_path, capsys):
    main(["jobs"])
    stdout = capsys.readouterr().out
    assert "largest_sessions gap_ms=30000 limit=100" in stdout
    assert (
        "reorder_stream out_dir=None source_dir=None log_dir=None delay_ms=None"
        in stdout
    )
    path_args = ["--data", data_dirs["sf0.001"], "--result", f"{tmp_path}/out"]
    main(["run", "largest_sessions", *path_args, "--set", "limit=3"])
    assert spark.read.parquet(f"{tmp_path}/out").count() == 3
