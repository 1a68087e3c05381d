"""Streaming budget enforcement: runs the ``plans.cycles`` stages on each micro-batch."""

from datetime import datetime, timedelta
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tokenmeter.functions.money import DOLLARS_PER_UNIT
from tokenmeter.functions.utc import utc_date, utc_midnight
from tokenmeter.operators.snapshots import merge_snapshots
from tokenmeter.operators.usage import (
    distinct_users,
    filter_lookback,
    usage_totals,
    drop_null_requesters,
)
from tokenmeter.plans import cycles
from tokenmeter.plans.decisions import stage_changed_decisions, stage_decisions
from tokenmeter.plans.ids import max_stored_id
from tokenmeter.plans.parts import bucket_id, merge_partitions
from tokenmeter.sources.schemas import (
    BUDGET_CONFIGS,
    DEFAULT_BUDGETS,
    ENDPOINT_PRICES,
    TOTALS_DDL,
    USAGE_SNAPSHOTS,
    Table,
)
from tokenmeter.sources.state import StateStore, Step
from tokenmeter.streaming.clocks import Clock, fixed_clock, wall_clock, with_heartbeat
from tokenmeter.streaming.runner import start_request_stream

# Daily token totals, used in place of the raw request log. A user's cost is recomputed whenever
# their totals change, because summing rounded per-batch costs would accumulate rounding error.
USAGE_LEDGER = Table("usage_ledger", f"event_time timestamp, {TOTALS_DDL}")

# Progress keys for the timestamp and pricing fingerprint of the last full ledger repricing.
_PRICED_AT = "budget_enforcement.priced_at"
_PRICED_ON = "budget_enforcement.priced_on"

# Progress key for the pricing and budget fingerprint of the last full decision table refresh.
_LAST_EVALUATION_KEY = "budget_enforcement.decided_on"


def enforce_budgets(
    usage: DataFrame,
    store: StateStore,
    clock: Clock,
    every: timedelta | None = None,
    dollar_rate: Decimal = DOLLARS_PER_UNIT,
) -> StreamingQuery:
    """Update snapshots, decisions, warnings and the audit log after each batch of requests.

    All users are repriced when the date or prices change; otherwise only users in the batch are.
    Stored costs are still checked against budgets on every batch, so expirations and budget edits
    take effect even when no requests arrive.
    """

    def stage_batch(step: Step, requests: DataFrame, now: datetime) -> None:
        batch_totals = step.keep(
            _aggregate_daily_totals(drop_null_requesters(requests))
        )
        pricing_fingerprint = f"{now.date()} {dollar_rate} {_compute_checksum(store.inputs.read(ENDPOINT_PRICES))}"
        updated_costs = None
        priced_at = store.time_reached(_PRICED_AT)
        if pricing_fingerprint == store.progress(_PRICED_ON):
            updated_costs = _reprice_users(step, batch_totals, now, dollar_rate)
        else:
            _reprice_all_users(step, batch_totals, now, dollar_rate)
            step.record(_PRICED_ON, pricing_fingerprint)
            step.record_time(_PRICED_AT, priced_at := now)
        evaluation_fingerprint = f"{pricing_fingerprint} {_compute_checksum(step.read(BUDGET_CONFIGS), step.read(DEFAULT_BUDGETS))}"
        if evaluation_fingerprint != store.progress(_LAST_EVALUATION_KEY):
            stage_decisions(step)
            step.record(_LAST_EVALUATION_KEY, evaluation_fingerprint)
        elif updated_costs is not None:
            stage_changed_decisions(step, updated_costs)
        # Older snapshots belong to users with no usage left in the lookback window.
        current_snapshots = step.read_staged(USAGE_SNAPSHOTS).filter(
            F.col("updated_at") >= priced_at
        )
        costs = current_snapshots.withColumnRenamed("user_id", "requester")
        cycles.append_audit(step, *cycles.stage_warnings(step, costs, now))

    stream = with_heartbeat(usage)
    return start_request_stream(
        "budget_enforcement", stream, store, clock, stage_batch, every
    )


def enforce_live(
    usage: DataFrame,
    store: StateStore,
    every: timedelta | None = None,
    dollar_rate: Decimal = DOLLARS_PER_UNIT,
) -> StreamingQuery:
    """Enforce budgets using wall-clock time, rolling over at midnight even with no requests."""
    return enforce_budgets(usage, store, wall_clock, every, dollar_rate)


def sync_users(
    usage: DataFrame,
    store: StateStore,
    as_of: datetime | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Assign each user a copy of the default budget when their first request is processed.

    Known users are tracked only in the budget table, so a deleted budget is recreated on the user's
    next request. ``as_of`` fixes the current time; if omitted, wall-clock time is used.
    """

    def stage_batch(step: Step, requests: DataFrame, now: datetime) -> None:
        users = step.keep(distinct_users(requests, now))
        cycles.append_audit(step, cycles.stage_user_sync(step, users, now))

    stream = with_heartbeat(usage)
    clock = fixed_clock(as_of)
    return start_request_stream("user_sync", stream, store, clock, stage_batch, every)


def _reprice_all_users(
    step: Step, batch_totals: DataFrame, now: datetime, dollar_rate: Decimal
) -> None:
    """Reprice all users, compact the ledger and drop days outside the lookback window."""
    ledger = step.read(USAGE_LEDGER).unionByName(batch_totals)
    step.replace(USAGE_LEDGER, _aggregate_daily_totals(filter_lookback(ledger, now)))
    cycles.stage_snapshots(
        step, cycles.compute_current_costs(step, ledger, now, dollar_rate), now
    )


def _reprice_users(
    step: Step, batch_totals: DataFrame, now: datetime, dollar_rate: Decimal
) -> DataFrame | None:
    """Stage snapshots for the batch's users and return their costs, or None for an empty batch."""
    if batch_totals.isEmpty():
        return None
    step.append(USAGE_LEDGER, batch_totals)
    users = batch_totals.select("requester").distinct()
    affected_usage = (
        step.read(USAGE_LEDGER)
        .join(users, "requester", "left_semi")
        .unionByName(batch_totals)
    )
    costs = cycles.compute_current_costs(step, affected_usage, now, dollar_rate)

    def upsert_snapshots(existing: DataFrame) -> DataFrame:
        max_id = max_stored_id(step, USAGE_SNAPSHOTS)
        return merge_snapshots(existing, costs, now, ids_above=max_id)

    updated_costs = costs.withColumnRenamed("requester", "user_id")
    merge_partitions(
        step,
        USAGE_SNAPSHOTS,
        updated_costs,
        bucket_id(step, "user_id"),
        upsert_snapshots,
    )
    return updated_costs


def _compute_checksum(*tables: DataFrame) -> int | None:
    hashes = (
        table.select(F.xxhash64(F.to_json(F.struct("*"))).alias("hash"))
        for table in tables
    )
    return reduce(DataFrame.union, hashes).agg(F.bit_xor("hash")).first()[0]


def _aggregate_daily_totals(usage: DataFrame) -> DataFrame:
    day_start = utc_midnight(utc_date("event_time")).alias("event_time")
    return usage_totals(usage, day_start, "requester", "endpoint_name")
