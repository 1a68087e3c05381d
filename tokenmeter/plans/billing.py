"""Monthly billing close, written to an append-only ledger."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenmeter.functions.money import DOLLARS_PER_UNIT, MONEY
from tokenmeter.functions.periods import MONTHLY, next_month_start
from tokenmeter.functions.utc import start_of_day, utc_date
from tokenmeter.operators.chargeback import pending_ledger_entries
from tokenmeter.operators.costs import spend_by
from tokenmeter.operators.usage import usage_totals
from tokenmeter.sources.folders import scratch_space
from tokenmeter.sources.schemas import ENDPOINT_PRICES, GATEWAY_USAGE, Table
from tokenmeter.sources.state import StateStore

BILLING_LEDGER = Table(
    "billing_ledger",
    f"""
    closed_on date, requester string, month_start date, entry_type string, request_count bigint,
    total_tokens bigint, dollar_cost {MONEY}
    """,
)

# Requests with a null event time, which cannot be assigned to a billing month.
UNBILLABLE_USAGE = Table("unbillable_usage", GATEWAY_USAGE.ddl)

# Progress key for the date of the last close.
CLOSED_ON_KEY = "billing_ledger.closed_on"


def close_books(
    store: StateStore,
    through: date,
    first_close: date | None = None,
    dollar_rate: Decimal = DOLLARS_PER_UNIT,
) -> None:
    """Run every pending first-of-month close up to and including ``through``.

    A close covers requests that occurred and were ingested before it. It posts a statement for the
    previous month and adjustments for late-arriving requests from earlier months. An adjustment
    reprices the whole month and posts the difference, so retain a month's log for as long as late
    data can arrive. A new ledger starts at ``first_close``, defaulting to the latest close. Each
    close is one step, and the log is scanned once for all of them.
    """
    closed_on = store.progress(CLOSED_ON_KEY)
    close_date = (
        next_month_start(date.fromisoformat(closed_on))
        if closed_on
        else first_close or through
    )
    close_dates = []
    while (close_date := close_date.replace(day=1)) <= through:
        close_dates.append(close_date)
        close_date = next_month_start(close_date)
    if not close_dates:
        return
    usage = store.inputs.read(GATEWAY_USAGE)
    prices = store.inputs.read(ENDPOINT_PRICES)
    with scratch_space(store.spark) as scratch:
        totals = scratch.keep(_totals_by_close(usage, close_dates[-1]))
        for close_date in close_dates:
            with store.step() as step:
                billable_usage = totals.filter(F.col("seen_on") <= close_date)
                charges = spend_by(
                    billable_usage, prices, ["requester", "month_start"], dollar_rate
                )
                entries = pending_ledger_entries(
                    charges, step.read(BILLING_LEDGER), close_date
                )
                step.append(BILLING_LEDGER, entries, F.col("closed_on"))
                step.record(CLOSED_ON_KEY, close_date.isoformat())
                if close_date == close_dates[-1]:
                    step.replace(UNBILLABLE_USAGE, usage.filter(F.isnull("event_time")))


def _totals_by_close(usage: DataFrame, last_close: date) -> DataFrame:
    """Aggregate monthly usage, grouped by the earliest close date that includes each row."""
    cutoff = start_of_day(last_close)
    return usage_totals(
        usage.filter((F.col("event_time") < cutoff) & (F.col("ingested_at") < cutoff)),
        MONTHLY.end(utc_date(F.greatest("event_time", "ingested_at"))).alias("seen_on"),
        MONTHLY.start(utc_date("event_time")).alias("month_start"),
        "requester",
        "endpoint_name",
    )
