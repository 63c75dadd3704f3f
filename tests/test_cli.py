"""Test the CLI in-process using the shared test SparkSession."""

import pytest

from hitmeter import cli
from hitmeter.plans.catalog import discover_jobs
from hitmeter.streaming.consumer_groups import ConsumerGroup
from tests.support import to_multiset, write_parquet

COMMANDS = [
    "",
    "meter",
    "publish",
    "load",
    "ledger",
    "run",
    *(f"run {name}" for name in discover_jobs()),
]


@pytest.fixture
def hitmeter(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name, master: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_every_command_prints_help(capsys):
    parser = cli.build_parser()
    for command in COMMANDS:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([*command.split(), "--help"])
        assert exc_info.value.code == 0
        assert f"usage: hitmeter {command}" in capsys.readouterr().out


def test_recorded_clock_requires_lateness_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "meter",
                "--folder=in",
                "--output=out",
                "--checkpoint=state",
                "--clock=recorded",
            ]
        )
    assert "needs --lateness-ms" in capsys.readouterr().err


def test_invalid_settings_cause_usage_error(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "usage_counts", "--data", "unread", "--window-ms", "9000"])
    assert "multiple of the slide" in capsys.readouterr().err


def test_job_accepts_parameters_as_cli_options(spark, hitmeter, small_dir, tmp_path):
    result_path = f"{tmp_path}/result"
    path_args = (f"--data={small_dir}", f"--result={result_path}")
    hitmeter("run", "window_size_sweep", *path_args, "--windows-ms", 4000, 8000)
    assert to_multiset(spark.read.parquet(result_path), "window_ms") == {
        (4_000,): 1,
        (8_000,): 1,
    }


def test_consumer_group_meters_each_load_once_across_checkpoints(
    spark, hitmeter, tmp_path
):
    write_parquet(tmp_path / "clients", "client STRING", [("a",), ("b",), ("a",)])
    topic_arg = f"--folder={tmp_path}/topic"
    offsets_dir = f"{tmp_path}/positions"
    for run in (1, 2):
        schedule_args = (
            f"--start-ms={run}00000",
            f"--duration-ms={run}000",
            "--max-hits=1",
        )
        hitmeter(
            "load",
            f"--clients={tmp_path}/clients",
            topic_arg,
            "--groups=3",
            *schedule_args,
        )
        path_args = (
            f"--output={tmp_path}/out{run}",
            f"--checkpoint={tmp_path}/state{run}",
        )
        clock_args = ("--clock=recorded", "--lateness-ms=0", "--once")
        hitmeter(
            "meter",
            topic_arg,
            *path_args,
            *clock_args,
            f"--positions={offsets_dir}",
            "--group=billing",
        )
    runs_df = ConsumerGroup(spark, offsets_dir, name="billing").runs()
    assert to_multiset(runs_df.groupBy("run_number").sum("accepted_hits")) == {
        (1, 6): 1,
        (2, 12): 1,
    }


def test_ledger_reports_already_merged_load(hitmeter, small_dir, tmp_path, capsys):
    log_path = f"{small_dir}/request_log.parquet"
    for _ in range(2):
        hitmeter("ledger", f"--log={log_path}", "--load=1", f"--output={tmp_path}")
    assert capsys.readouterr().out.splitlines() == [
        "load 1 merged",
        "load 1 was merged before",
    ]
