"""Spend reports by user, endpoint and group."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tokenmeter.functions.money import DOLLARS_PER_UNIT
from tokenmeter.operators import activity, chargeback, costs, prices, sessions
from tokenmeter.plans import billing, exports
from tokenmeter.queries.common import (
    create_state_store,
    read,
    read_daily_costs,
    read_user_costs,
)
from tokenmeter.queries.examples import (
    AS_OF,
    BACKFILL_FROM,
    BACKFILL_THROUGH,
    FIRST_CLOSE,
    LAST_CLOSE,
)
from tokenmeter.sources.schemas import (
    ENDPOINT_PRICES,
    GATEWAY_USAGE,
    IDENTITIES,
    SESSION_MAPPINGS,
)
from tokenmeter.sources.state import open_tables
from tokenmeter.sources.tables import read_table


def user_costs(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    dollar_rate: Decimal = DOLLARS_PER_UNIT,
    price_table: str | None = None,
) -> DataFrame:
    """Return each user's dollar cost, tokens and requests today, this week and in the last 30 days.

    ``price_table`` is a path that overrides the price table in ``data_dir``.
    """
    inputs = open_tables(spark, data_dir)
    rates = read_table(
        spark, ENDPOINT_PRICES, price_table or inputs.location(ENDPOINT_PRICES)
    )
    return costs.user_costs(inputs.read(GATEWAY_USAGE), rates, as_of, dollar_rate)


def windowed_usage(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Total tokens and requests per user and endpoint in the three cost windows, before pricing."""
    return costs.windowed_usage(*read(spark, data_dir, GATEWAY_USAGE), as_of)


def endpoint_costs(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Break down each user's cost per window by endpoint."""
    usage, rates = read(spark, data_dir, GATEWAY_USAGE, ENDPOINT_PRICES)
    return costs.endpoint_costs(costs.windowed_usage(usage, as_of), rates)


def overview_metrics(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return today's total cost, requests and active users."""
    return costs.overview_metrics(read_user_costs(spark, data_dir, as_of))


def unpriced_usage(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report zero-cost usage, which counts toward no budget, by endpoint and cause."""
    return prices.unpriced_usage(
        *read(spark, data_dir, GATEWAY_USAGE, ENDPOINT_PRICES), as_of
    )


def cost_window_backfill(
    spark: SparkSession,
    data_dir: str,
    first_date: date = BACKFILL_FROM,
    last_date: date = BACKFILL_THROUGH,
) -> DataFrame:
    """Backfill each user's end-of-day cost per window for every date in the range."""
    return exports.backfill_costs(
        create_state_store(spark, data_dir), first_date, last_date
    )


def monthly_chargeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each user's monthly statement, including the month-over-month change."""
    return exports.publish_statements(create_state_store(spark, data_dir))


def billing_close(
    spark: SparkSession,
    data_dir: str,
    first_close: date = FIRST_CLOSE,
    through: date = LAST_CLOSE,
) -> DataFrame:
    """Run each monthly billing close, posting late requests as adjustments; return the ledger."""
    store = create_state_store(spark, data_dir)
    billing.close_books(store, through, first_close)
    return store.read(billing.BILLING_LEDGER)


def group_chargeback(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Allocate 30-day spend across directory groups, preserving the total to the cent."""
    spend = read_user_costs(spark, data_dir, as_of)
    return chargeback.group_chargeback(spend, *read(spark, data_dir, IDENTITIES))


def spend_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by month, requester type and model, including all subtotals."""
    return chargeback.spend_cube(*read(spark, data_dir, GATEWAY_USAGE, ENDPOINT_PRICES))


def spend_concentration(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank all users by 30-day spend, with their cumulative share of the total."""
    return chargeback.spend_concentration(read_user_costs(spark, data_dir, as_of))


def spend_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's daily cost with their baseline and flag spikes."""
    return activity.flag_spend_spikes(read_daily_costs(spark, data_dir))


def session_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost per client session, attributing each request to its user's latest session."""
    tables = read(spark, data_dir, GATEWAY_USAGE, ENDPOINT_PRICES, SESSION_MAPPINGS)
    return sessions.session_costs(*tables)
