"""Running totals and threshold alerts for the request stream.

Each batch is aggregated and merged into the affected date partitions of the totals tables, which
are the only state. ``as_of`` fixes the current time; if omitted, wall-clock time is used.
"""

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tokenmeter.functions.arithmetic import sum_or_zero
from tokenmeter.functions.money import DOLLARS_PER_UNIT, MONEY
from tokenmeter.functions.utc import utc_date
from tokenmeter.operators.costs import spend_by
from tokenmeter.operators.decisions import reached_thresholds
from tokenmeter.operators.usage import daily_rollup, usage_totals, drop_null_requesters
from tokenmeter.plans.parts import merge_partitions
from tokenmeter.plans.rollups import ROLLUP_KEY
from tokenmeter.sources.schemas import (
    BUDGET_CONFIGS,
    DEFAULT_BUDGETS,
    ENDPOINT_PRICES,
    TOTALS_DDL,
    Table,
)
from tokenmeter.sources.state import StateStore, Step
from tokenmeter.streaming.clocks import fixed_clock, with_heartbeat
from tokenmeter.streaming.runner import start_request_stream

DAILY_USAGE = Table("daily_usage", f"usage_date date, {TOTALS_DDL}")

ENDPOINT_LOAD = Table(
    "endpoint_load",
    """
    window_start timestamp, endpoint_name string, request_count bigint, total_tokens bigint,
    max_tokens bigint
    """,
)

THRESHOLD_ALERTS = Table(
    "threshold_alerts",
    f"requester string, usage_date date, threshold_percent int, dollar_limit {MONEY}",
)

# Daily totals used for alerting. Negative token counts are excluded so that costs never decrease.
ALERTING_USAGE = Table("alerting_usage", DAILY_USAGE.ddl)


def track_daily_usage(
    usage: DataFrame,
    store: StateStore,
    as_of: datetime | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Incrementally update ``DAILY_USAGE``, including late rows within the lookback window."""

    def stage_batch(step: Step, requests: DataFrame, _: datetime) -> None:
        _upsert_daily_totals(step, DAILY_USAGE, step.keep(daily_rollup(requests)))

    stream = with_heartbeat(usage)
    clock = fixed_clock(as_of)
    return start_request_stream(
        DAILY_USAGE.name, stream, store, clock, stage_batch, every
    )


def track_endpoint_load(
    usage: DataFrame,
    store: StateStore,
    as_of: datetime | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Incrementally update ``ENDPOINT_LOAD`` using one-hour windows that slide every 15 minutes."""

    def aggregate_load(loads: DataFrame) -> DataFrame:
        return loads.groupBy("window_start", "endpoint_name").agg(
            F.sum("request_count").alias("request_count"),
            sum_or_zero("total_tokens").alias("total_tokens"),
            F.max("max_tokens").alias("max_tokens"),
        )

    def stage_batch(step: Step, requests: DataFrame, _: datetime) -> None:
        loads = requests.select(
            F.window("event_time", "1 hour", "15 minutes")["start"].alias(
                "window_start"
            ),
            "endpoint_name",
            F.lit(1).alias("request_count"),
            "total_tokens",
            F.col("total_tokens").alias("max_tokens"),
        )
        batch_totals = step.keep(aggregate_load(loads))
        window_date = utc_date("window_start")
        merge_partitions(
            step,
            ENDPOINT_LOAD,
            batch_totals,
            window_date,
            lambda existing: aggregate_load(existing.unionByName(batch_totals)),
        )

    stream = with_heartbeat(usage)
    clock = fixed_clock(as_of)
    return start_request_stream(
        ENDPOINT_LOAD.name, stream, store, clock, stage_batch, every
    )


def alert_on_thresholds(
    usage: DataFrame,
    store: StateStore,
    as_of: datetime | None = None,
    every: timedelta | None = None,
    dollar_rate: Decimal = DOLLARS_PER_UNIT,
) -> StreamingQuery:
    """Append to ``THRESHOLD_ALERTS`` once when daily spend nears the limit and once on reaching it.

    Negative token counts and rates are excluded so that alerts do not depend on row order.
    """
    daily_keys = ["requester", "usage_date"]

    def drop_negative_rows(df: DataFrame, *columns: str) -> DataFrame:
        return df.filter(F.least(*columns, F.lit(0)) == 0)

    def stage_batch(step: Step, requests: DataFrame, _: datetime) -> None:
        charges = drop_negative_rows(
            drop_null_requesters(requests), "input_tokens", "output_tokens"
        )
        batch_totals = step.keep(daily_rollup(charges))
        if not (partitions := _upsert_daily_totals(step, ALERTING_USAGE, batch_totals)):
            return
        prices = store.inputs.read(ENDPOINT_PRICES)
        prices = drop_negative_rows(
            prices, "dbu_per_input_token", "dbu_per_output_token"
        )
        affected_usage = step.read_staged(ALERTING_USAGE, partitions).join(
            batch_totals, daily_keys, "left_semi"
        )
        costs = spend_by(affected_usage, prices, daily_keys, dollar_rate)
        alerts = reached_thresholds(
            costs, step.read(BUDGET_CONFIGS), step.read(DEFAULT_BUDGETS)
        )
        existing_alerts = step.read(THRESHOLD_ALERTS, partitions)
        new_alerts = alerts.join(
            existing_alerts, [*daily_keys, "threshold_percent"], "left_anti"
        )
        step.append(THRESHOLD_ALERTS, new_alerts, F.col("usage_date"))

    stream = with_heartbeat(usage)
    clock = fixed_clock(as_of)
    return start_request_stream(
        THRESHOLD_ALERTS.name, stream, store, clock, stage_batch, every
    )


def _upsert_daily_totals(step: Step, table: Table, batch_totals: DataFrame) -> set[str]:
    """Stage a merge of ``daily_rollup`` output into ``table``; return the affected partitions."""

    def merge_totals(existing: DataFrame) -> DataFrame:
        return usage_totals(existing.unionByName(batch_totals), *ROLLUP_KEY)

    return merge_partitions(
        step, table, batch_totals, F.col("usage_date"), merge_totals
    )
