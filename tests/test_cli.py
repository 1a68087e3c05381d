"""Tests that the CLI runs reports, jobs and streams with the given options."""

import pytest

from tests.builders import NOW, OVER_BUDGET, request, write_tables
from tests.compare import collect_sorted_rows
from tokenmeter import cli
from tokenmeter.sources.schemas import GATEWAY_USAGE, USAGE_SNAPSHOTS
from tokenmeter.sources.state import StateStore
from tokenmeter.streaming.request_log import CLEAN_USAGE


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    write_tables(tmp_path, OVER_BUDGET)
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda command: cli.main([*command.split(), "--as-of", NOW.isoformat()])


def read_state_table(spark, base_dir, table):
    return StateStore.open(spark, f"{base_dir}/state").read(table)


def test_report_prints_to_stdout(run, tmp_path, capsys):
    run(f"report user_costs --data-dir {tmp_path} --dollar-rate 0.5")
    assert "50.00" in capsys.readouterr().out


@pytest.mark.parametrize("option", ["--where user_email='{}'", "--users {} cy"])
@pytest.mark.parametrize("user", ["ann", "bob"])
def test_report_filters_by_user(run, tmp_path, capsys, option, user):
    run(f"report daily_usage --data-dir {tmp_path} {option.format(user)}")
    stdout = capsys.readouterr().out
    assert "user_email" in stdout and ("|ann" in stdout) == (user == "ann")


def test_backfill_requires_explicit_dates(tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(f"report cost_window_backfill --data-dir {tmp_path}".split())
    assert "required: --first-date, --last-date" in capsys.readouterr().err


def test_tidy_lists_unreferenced_versions(run, spark, tmp_path, capsys):
    for _ in range(2):
        run(f"job refresh-snapshots --data-dir {tmp_path} --state {tmp_path}/state")
    cli.main(f"tidy --state {tmp_path}/state".split())
    listed_paths = capsys.readouterr().out.split()
    assert len(listed_paths) == 3 and all("/000000001" in path for path in listed_paths)
    assert read_state_table(spark, tmp_path, USAGE_SNAPSHOTS).count() == 1


def test_report_writes_parquet_output(run, spark, tmp_path):
    run(f"report top_users --data-dir {tmp_path} --count 1 --output {tmp_path}/out")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == [
        (1, "ann", 100, 1)
    ]


def test_first_evaluation_requires_only_usage_and_prices(run, spark, tmp_path):
    table_names = ("gateway_usage", "endpoint_prices")
    table_args = " ".join(
        f"--table {name} {tmp_path}/{name}.parquet" for name in table_names
    )
    run(f"job evaluate {table_args} --state {tmp_path}/state --sync-users")
    assert collect_sorted_rows(
        read_state_table(spark, tmp_path, USAGE_SNAPSHOTS), "dollar_cost_1d"
    ) == [(7,)]


def test_reports_and_exports_read_published_state(run, spark, tmp_path):
    run(f"job evaluate --data-dir {tmp_path} --state {tmp_path}/state")
    run(
        f"report active_warnings --data-dir {tmp_path}/state --output {tmp_path}/report"
    )
    cli.main(
        f"table budget_warnings --state {tmp_path}/state --output {tmp_path}/export".split()
    )
    for output_dir in ("report", "export"):
        assert collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/{output_dir}"), "user_id"
        ) == [("ann",)]


def test_table_command_fails_without_published_state(run, tmp_path):
    with pytest.raises(SystemExit, match="no job has published anything"):
        cli.main(f"table budget_decisions --state {tmp_path}".split())


def test_stream_processes_available_data_and_stops(run, spark, frame, tmp_path):
    frame(GATEWAY_USAGE, request("ann"), request("ann")).write.parquet(
        f"{tmp_path}/feed"
    )
    run(
        f"stream deduplicate --table gateway_usage {tmp_path}/feed --state {tmp_path}/state"
    )
    assert read_state_table(spark, tmp_path, CLEAN_USAGE).count() == 1


@pytest.mark.parametrize(
    "command",
    [
        "report nothing",
        "job evaluate",
        "report user_costs --data-dir . --dollar-rate lots",
    ],
)
def test_invalid_arguments_exit_with_usage_error(run, command):
    with pytest.raises(SystemExit, match="2"):
        run(command)
