"""Jobs that publish monthly statements and cost history for downstream systems."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenmeter.functions.money import DOLLARS_PER_UNIT, MONEY
from tokenmeter.functions.periods import next_month_start
from tokenmeter.functions.utc import start_of_day
from tokenmeter.operators.chargeback import monthly_chargeback
from tokenmeter.operators.cost_history import cost_history
from tokenmeter.sources.schemas import (
    ENDPOINT_PRICES,
    GATEWAY_USAGE,
    MEASURES_DDL,
    Table,
)
from tokenmeter.sources.state import StateStore

MONTHLY_STATEMENTS = Table(
    "monthly_statements",
    f"""
    requester string, month_start date, request_count bigint, total_tokens bigint,
    dollar_cost {MONEY}, cost_change {MONEY}
    """,
)

COST_HISTORY = Table(
    "cost_history", f"snapshot_date date, requester string, {MEASURES_DDL}"
)


def publish_statements(
    store: StateStore,
    first_month: date | None = None,
    last_month: date | None = None,
    dollar_rate: Decimal = DOLLARS_PER_UNIT,
) -> DataFrame:
    """Overwrite statements for the given months (default: all) and return the stored rows.

    Any date in a month selects it. Each month is one partition, left empty if it has no requests.
    """
    usage = store.inputs.read(GATEWAY_USAGE)
    prices = store.inputs.read(ENDPOINT_PRICES)
    start = (first_month or date.min).replace(day=1)
    if first_month:
        previous_month = (start - timedelta(days=1)).replace(day=1)
        usage = usage.filter(F.col("event_time") >= start_of_day(previous_month))
    if last_month:
        usage = usage.filter(
            F.col("event_time") < start_of_day(next_month_start(last_month))
        )
    statements = monthly_chargeback(usage, prices, dollar_rate)
    end = last_month or date.max
    return _overwrite_date_range(
        store, MONTHLY_STATEMENTS, statements, "month_start", start, end
    )


def backfill_costs(
    store: StateStore,
    first_date: date,
    last_date: date,
    dollar_rate: Decimal = DOLLARS_PER_UNIT,
) -> DataFrame:
    """Overwrite end-of-day window costs for the date range and return the stored rows.

    The table is partitioned by ``snapshot_date``. Dates in the range that no longer have rows are
    cleared, and partitions outside the range are unchanged.
    """
    usage = store.inputs.read(GATEWAY_USAGE)
    prices = store.inputs.read(ENDPOINT_PRICES)
    history = cost_history(usage, prices, first_date, last_date, dollar_rate)
    return _overwrite_date_range(
        store, COST_HISTORY, history, "snapshot_date", first_date, last_date
    )


def _overwrite_date_range(
    store: StateStore,
    table: Table,
    df: DataFrame,
    date_column: str,
    start: date,
    end: date,
) -> DataFrame:
    def list_partitions_in_range() -> list[str]:
        partitions = store.folders(table).values()
        return [
            partition
            for partition in partitions
            if start.isoformat() <= partition <= end.isoformat()
        ]

    with store.step() as step:
        rows_in_range = df.filter(
            F.col(date_column).between(start.isoformat(), end.isoformat())
        )
        step.replace_parts(
            table, rows_in_range, F.col(date_column), list_partitions_in_range()
        )
    return store.read(table, list_partitions_in_range())
