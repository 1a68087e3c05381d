"""Tests for the output layout and rerun behavior of jobs that write partitioned tables."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    FLAT_PRICE,
    NOW,
    make_arrow_table,
    at,
    make_price,
    reopen_store,
    request,
    usd,
)
from tests.compare import collect_sorted_rows
from tokenmeter.operators.costs import user_costs
from tokenmeter.plans import billing, exports, landing, rollups
from tokenmeter.sources.schemas import ENDPOINT_PRICES, GATEWAY_USAGE, USAGE_SNAPSHOTS
from tokenmeter.sources.state import StateStore
from tokenmeter.sources.streams import read_stream
from tokenmeter.sources.tables import Tables, read_table
from tokenmeter.streaming import clocks, enforcement

REQUEST_LOG = [
    request("ann"),
    request("ann"),
    request("bob", time=at("2023-11-01")),
    request("cy", time=None),
]


@pytest.fixture
def inputs(store_of):
    return store_of(gateway_usage=REQUEST_LOG, endpoint_prices=[FLAT_PRICE]).inputs


def list_partition_files(table_dir: Path) -> dict[str, Path]:
    return {file.parent.name: file for file in table_dir.glob("*=*/*.parquet")}


def land_request_file(inputs: Tables, file_path: Path, *rows: dict) -> Tables:
    """Write requests to a Parquet file and return ``inputs`` with its directory as the usage log."""
    file_path.parent.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(GATEWAY_USAGE, rows), file_path)
    return Tables(
        inputs.spark, {**inputs.locations, GATEWAY_USAGE.name: str(file_path.parent)}
    )


def test_ingestion_and_quarantine_are_idempotent(spark, inputs, tmp_path):
    for _ in range(2):
        ingested = landing.ingest_usage_log(
            inputs, f"{tmp_path}/log", f"{tmp_path}/quarantine"
        )
    assert collect_sorted_rows(ingested, "requester") == [("ann",), ("ann",), ("bob",)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"), "requester"
    ) == [("cy",)]
    assert set(list_partition_files(tmp_path / "log")) == {
        "usage_date=2023-11-01",
        "usage_date=2024-01-25",
    }


def test_incremental_batches_are_appended_and_charged_once(spark, inputs, tmp_path):
    store = StateStore(inputs, f"{tmp_path}/state")
    costs = []
    files = []
    late_inputs = land_request_file(
        inputs, tmp_path / "new files" / "0.parquet", request("ann")
    )
    for batch_inputs in (inputs, late_inputs, late_inputs):
        landing.ingest_usage_log(
            batch_inputs, f"{tmp_path}/log", f"{tmp_path}/quarantine"
        )
        usage = read_stream(spark, GATEWAY_USAGE, f"{tmp_path}/log")
        enforcement.enforce_budgets(
            usage, store, clocks.fixed_clock(NOW)
        ).awaitTermination()
        costs += collect_sorted_rows(store.read(USAGE_SNAPSHOTS), "dollar_cost_1d")
        files.append(set((tmp_path / "log").glob("*=*/*.parquet")))
    assert costs == [(14,), (21,), (21,)]
    assert files[0] < files[1] == files[2]


def test_user_costs_prunes_old_partitions(spark, inputs, tmp_path):
    landing.ingest_usage_log(inputs, f"{tmp_path}/log", f"{tmp_path}/quarantine")
    usage = read_table(spark, GATEWAY_USAGE, f"{tmp_path}/log")
    # Corrupt this partition so the query fails unless it is pruned.
    list_partition_files(tmp_path / "log")["usage_date=2023-11-01"].write_text(
        "not Parquet"
    )
    costs = user_costs(usage, inputs.read(ENDPOINT_PRICES), NOW)
    assert collect_sorted_rows(costs, "requester", "dollar_cost_30d") == [("ann", 14)]


def test_metrics_without_data_points_are_quarantined(spark, store_of, tmp_path):
    metrics = [
        {"name": "kept", "gauge": {"value": 1.0}},
        {"name": "hollow", "metric_type": "gauge"},
    ]
    points = landing.read_points(
        store_of(otel_metrics=metrics).inputs, f"{tmp_path}/aside"
    )
    assert collect_sorted_rows(points, "name") == [("kept",)]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/aside"), "name") == [
        ("hollow",)
    ]


def test_statements_overwrite_only_requested_months_even_with_empty_input(
    inputs, tmp_path
):
    store = StateStore(inputs, f"{tmp_path}/state")
    november = date(2023, 11, 15)
    for _ in range(2):
        statements = exports.publish_statements(store)
    assert collect_sorted_rows(statements, "requester", "dollar_cost") == [
        ("ann", 14),
        ("bob", 7),
    ]
    assert list(store.folders(exports.MONTHLY_STATEMENTS).values()) == [
        "2023-11-01",
        "2024-01-01",
    ]
    store = StateStore(
        land_request_file(inputs, tmp_path / "emptied" / "0.parquet"), store.folder
    )
    assert (
        collect_sorted_rows(exports.publish_statements(store, november, november)) == []
    )
    assert collect_sorted_rows(store.read(exports.MONTHLY_STATEMENTS), "requester") == [
        ("ann",)
    ]


def test_single_month_statement_includes_month_over_month_change(store_of):
    monthly_requests = [
        request("ann", n * 100, at(f"2023-{n + 9}-01")) for n in (1, 2, 3)
    ]
    store = store_of(gateway_usage=monthly_requests, endpoint_prices=[FLAT_PRICE])
    statements = exports.publish_statements(
        store, date(2023, 11, 1), date(2023, 11, 30)
    )
    assert collect_sorted_rows(statements, "dollar_cost", "cost_change") == [(14, 7)]


def test_backfill_overwrites_only_requested_dates_even_with_empty_input(
    inputs, tmp_path
):
    first_date = date(2023, 11, 1)
    second_date = date(2023, 11, 2)
    store = StateStore(inputs, f"{tmp_path}/state")
    exports.backfill_costs(store, first_date, second_date)
    unchanged_path = next(iter(store.folders(exports.COST_HISTORY)))
    backfilled = exports.backfill_costs(store, second_date, second_date)
    assert collect_sorted_rows(
        backfilled, "snapshot_date", "dollar_cost_1d", "dollar_cost_7d"
    ) == [(second_date, 0, 7)]
    store = StateStore(
        land_request_file(inputs, tmp_path / "emptied" / "0.parquet"), store.folder
    )
    assert (
        collect_sorted_rows(exports.backfill_costs(store, second_date, second_date))
        == []
    )
    assert store.folders(exports.COST_HISTORY) == {unchanged_path: "2023-11-01"}


def test_late_request_is_billed_once_as_adjustment_to_monthly_total(
    store_of, stop_before_step
):
    def make_november_request(ingested_at: str) -> dict:
        return request("ann", 5, at("2023-11-30"), ingested_at=at(ingested_at))

    usage = [
        make_november_request("2023-11-30"),
        make_november_request("2023-12-01"),
        request(None, None),
        request("cy", time=None),
    ]
    store = store_of(
        gateway_usage=usage, endpoint_prices=[make_price("flat", "0.3", 0)]
    )
    november = date(2023, 11, 1)
    december = date(2023, 12, 1)
    january = date(2024, 1, 1)
    stop_before_step(2)
    with pytest.raises(InterruptedError):
        billing.close_books(store, january, first_close=december)
    closed_partitions = store.folders(billing.BILLING_LEDGER)
    for _ in range(2):
        billing.close_books(store := reopen_store(store), date(2024, 2, 20))
    assert collect_sorted_rows(store.read(billing.BILLING_LEDGER)) == [
        (december, "ann", november, "statement", 1, 5, usd("0.11")),
        (january, "ann", november, "adjustment", 1, 5, usd("0.10")),
        (date(2024, 2, 1), None, january, "statement", 1, 0, 0),
    ]
    assert (
        closed_partitions
        and closed_partitions.items() < store.folders(billing.BILLING_LEDGER).items()
    )
    assert collect_sorted_rows(store.read(billing.UNBILLABLE_USAGE), "requester") == [
        ("cy",)
    ]


def test_backfill_rejects_reversed_date_range(store_of):
    with pytest.raises(ValueError, match="is after the last date"):
        exports.backfill_costs(store_of(), date(2024, 1, 2), date(2024, 1, 1))


def test_late_row_updates_only_its_partition_exactly_once(store_of, stop_before_step):
    daily_requests = [
        request("ann", time=at(day)) for day in ("2024-01-01", "2024-01-02")
    ]
    store = store_of(
        gateway_usage=[*daily_requests, daily_requests[0] | {"ingested_at": NOW}]
    )
    rollups.load_daily_rollup(store, until=NOW)
    unchanged_path = list(store.folders(rollups.DAILY_ROLLUP))[-1]
    stop_before_step(1)
    with pytest.raises(InterruptedError):
        rollups.load_daily_rollup(store)
    store = reopen_store(store)
    for until in (NOW, None, None):
        rollups.load_daily_rollup(store, until)
    rollup = store.read(rollups.DAILY_ROLLUP)
    assert collect_sorted_rows(rollup, "usage_date", "request_count", "last_load") == [
        (date(2024, 1, 1), 2, 2),
        (date(2024, 1, 2), 1, 1),
    ]
    assert store.folders(rollups.DAILY_ROLLUP)[unchanged_path] == "2024-01-02"


def test_rollup_loads_late_arriving_file_exactly_once(inputs, tmp_path):
    log_inputs = land_request_file(
        inputs, tmp_path / "the log" / "0.parquet", request("ann")
    )
    store = StateStore(log_inputs, f"{tmp_path}/state")
    rollups.load_daily_rollup(store)
    land_request_file(
        inputs,
        tmp_path / "the log" / "1.parquet",
        request("bob", time=at("2024-01-20")),
    )
    for _ in range(2):
        rollups.load_daily_rollup(store)
    rollup = collect_sorted_rows(
        store.read(rollups.DAILY_ROLLUP), "requester", "request_count", "last_load"
    )
    assert rollup == [("ann", 1, 1), ("bob", 1, 2)]
