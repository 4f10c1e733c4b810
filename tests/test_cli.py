"""Tests for the CLI, run in the shared test SparkSession."""

import pytest

from peerpitch import cli


@pytest.fixture
def run(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    paths = {"--tables": data_dir / "sf0.001", "--warehouse": tmp_path / "warehouse"}

    def run_command(name: str, *args: str) -> int:
        path_args = [
            f"{option}={path}"
            for option, path in paths.items()
            if option in getattr(cli.Commands, name).options
        ]
        return cli.main([name, *args, *path_args])

    return run_command


def test_stages_run_in_sequence(run, tmp_path, capsys):
    assert run("export") == 1
    assert "nothing has been written" in capsys.readouterr().err
    assert [
        run("ingest"),
        run("build"),
        run("export", "--min-minutes=450", "--provider=Test feed"),
    ] == [0, 0, 0]
    profiles = [
        path
        for path in (tmp_path / "warehouse/site").rglob("*.json")
        if "Test feed" in path.read_text("utf-8")
    ]
    assert profiles and all(
        "at least 450 minutes" in path.read_text("utf-8") for path in profiles
    )
    assert run("show", "dropped_columns") == 0
    assert "shot_freeze_frame" in capsys.readouterr().out


def test_report_writes_parquet_output(run, spark, tmp_path):
    assert run("report", "league_season_trends", f"--output={tmp_path / 'trends'}") == 0
    assert spark.read.parquet(str(tmp_path / "trends")).count() > 0


def test_stream_processes_available_data_and_stops(run, capsys):
    assert [run("stream", "volume"), run("show", "live_feed_volume")] == [0, 0]
    assert "max_delay_seconds" in capsys.readouterr().out


def test_reports_have_docstrings_and_unknown_report_is_rejected():
    assert all(report.__doc__ for report in cli.REPORTS.values())
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["report", "no_such_report", "--tables=."])
