"""Tests for cost calculations and window boundaries, using hand-computed expected values."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import FLAT_PRICE, NOW, at, make_price, request, usd
from tests.compare import collect_sorted_rows
from tokenmeter.functions.periods import COST_COLUMNS
from tokenmeter.operators.chargeback import group_chargeback
from tokenmeter.operators.cost_history import cost_history
from tokenmeter.operators.costs import overview_metrics, user_costs
from tokenmeter.operators.prices import Price, price_override_impact, price_table
from tokenmeter.operators.usage import daily_usage, explode_periods, usage_history
from tokenmeter.sources.schemas import ENDPOINT_PRICES, GATEWAY_USAGE, IDENTITIES

PRICES = [
    FLAT_PRICE,
    make_price("large", "0.000071429", "0.000357143"),
    make_price("medium", "0.000042857", "0.000214286"),
    make_price("small", "0.000025", "0.0002"),
]
MICROSECOND = timedelta(microseconds=1)


def make_endpoint_request(
    endpoint: str,
    input_tokens: int | None,
    output_tokens: int = 0,
    time: datetime = NOW,
) -> dict:
    return request(
        "ann", input_tokens, time, endpoint_name=endpoint, output_tokens=output_tokens
    )


@pytest.fixture
def costs_of(frame):
    def compute_costs(requests, as_of=NOW, **options):
        usage_df = frame(GATEWAY_USAGE, *requests)
        prices_df = frame(ENDPOINT_PRICES, *PRICES)
        return user_costs(usage_df, prices_df, as_of, **options)

    return compute_costs


@pytest.mark.parametrize(
    ("requests", "dollars"),
    [
        pytest.param(
            [make_endpoint_request("large", 1_000_000, 100_000)],
            "7.50",
            id="both sides are priced",
        ),
        pytest.param(
            [make_endpoint_request("small", 60_000)], "0.11", id="half a cent rounds up"
        ),
        pytest.param(
            [
                make_endpoint_request("large", 800),
                make_endpoint_request("medium", 1300),
            ],
            "0",
            id="rounded per endpoint",
        ),
        pytest.param(
            [make_endpoint_request("large", 800), make_endpoint_request("large", 800)],
            "0.01",
            id="not per request",
        ),
        pytest.param([make_endpoint_request("unknown", 1_000_000)], "0", id="unpriced"),
        pytest.param(
            [make_endpoint_request("large", None, 1_000_000)],
            "0",
            id="input never reported",
        ),
        pytest.param(
            [make_endpoint_request("flat", 10**17 + 1)],
            "7000000000000000.07",
            id="beyond doubles",
        ),
    ],
)
def test_cost_of_todays_requests(costs_of, requests, dollars):
    assert collect_sorted_rows(costs_of(requests), *COST_COLUMNS) == [
        (usd(dollars),) * 3
    ]


def test_null_input_tokens_are_priced_in_short_windows_when_older_request_exists(
    costs_of,
):
    requests = [
        make_endpoint_request("large", None, 1_000_000),
        make_endpoint_request("large", None, time=NOW - timedelta(days=20)),
    ]
    assert collect_sorted_rows(costs_of(requests), *COST_COLUMNS) == [(25, 25, 0)]


@pytest.mark.parametrize(
    "as_of",
    [NOW, NOW.replace(tzinfo=None), NOW.astimezone(timezone(timedelta(hours=9)))],
)
def test_windows_run_from_utc_midnight_through_as_of(costs_of, as_of):
    boundaries = [
        NOW + MICROSECOND,
        at("2024-01-25"),
        at("2024-01-22"),
        at("2023-12-26"),
    ]
    requests = [
        request("ann", time=time)
        for boundary in boundaries
        for time in (boundary, boundary - MICROSECOND)
    ]
    counts_df = costs_of(requests, as_of).select(
        *(f"request_count_{w}" for w in ("1d", "7d", "30d"))
    )
    assert collect_sorted_rows(counts_df) == [(2, 4, 6)]


def test_dollar_rate_is_configurable(costs_of):
    costs_df = costs_of([request("ann", 1000)], dollar_rate=Decimal("0.12345"))
    assert collect_sorted_rows(costs_df, "dollar_cost_1d") == [(usd("123.45"),)]


@pytest.mark.parametrize("rate", ["-0.07", "100", "0.000001"])
def test_rejects_dollar_rate_outside_supported_range_or_scale(costs_of, rate):
    with pytest.raises(ValueError, match="dollar rate"):
        costs_of([], dollar_rate=Decimal(rate))


def test_overview_counts_only_users_active_today(costs_of):
    requests = [request("ann"), request(None), request("bob", time=at("2024-01-24"))]
    assert collect_sorted_rows(overview_metrics(costs_of(requests))) == [(14, 2, 2)]


def test_chargeback_allocates_remainder_cents_to_first_groups(costs_of, frame):
    identities_df = frame(
        IDENTITIES, {"email": "ann", "groups": ["c", "b", "a", "a", "", None]}
    )
    charges_df = group_chargeback(
        costs_of([request("ann", 1), request("bob", 1)]), identities_df
    )
    assert collect_sorted_rows(charges_df, "group_name", "dollar_cost") == [
        (None, usd("0.07")),
        ("a", usd("0.03")),
        ("b", usd("0.02")),
        ("c", usd("0.02")),
    ]


def test_overrides_replace_and_add_prices(frame):
    usage_df = frame(
        GATEWAY_USAGE,
        make_endpoint_request("flat", 100),
        make_endpoint_request("new", 100),
        make_endpoint_request("small", 60_000),
    )
    overrides = [
        Price("flat", Decimal(2), Decimal(0)),
        Price("new", Decimal(1), Decimal(0)),
    ]
    impact_df = price_override_impact(
        usage_df, frame(ENDPOINT_PRICES, *PRICES), overrides, NOW
    )
    assert collect_sorted_rows(
        impact_df, "endpoint_name", "overridden", "cost_before", "cost_after"
    ) == [
        ("flat", True, 7, 14),
        ("large", False, 0, 0),
        ("medium", False, 0, 0),
        ("new", True, 0, 7),
        ("small", False, usd("0.11"), usd("0.11")),
    ]


def test_prices_are_unchanged_without_overrides(frame):
    assert (
        price_table(frame(ENDPOINT_PRICES, *PRICES)).filter("NOT overridden").count()
        == 4
    )


def test_rejects_duplicate_endpoint_overrides(frame):
    with pytest.raises(ValueError, match="more than one override for flat"):
        price_table(frame(ENDPOINT_PRICES), [Price("flat", None, None)] * 2)


@pytest.mark.parametrize(
    ("period", "day", "start", "end"),
    [
        ("daily", "2024-02-28", "2024-02-28", "2024-02-29"),
        ("weekly", "2024-01-22", "2024-01-22", "2024-01-29"),
        ("weekly", "2023-12-31", "2023-12-25", "2024-01-01"),
        ("monthly", "2024-01-31", "2024-01-01", "2024-02-01"),
        ("monthly", "2023-12-25", "2023-12-01", "2024-01-01"),
    ],
)
def test_period_bounds(spark, period, day, start, end):
    days_df = spark.range(1).select(F.lit(date.fromisoformat(day)).alias("day"))
    bounds = collect_sorted_rows(
        explode_periods(days_df, "day", [period]), "period_start", "period_end"
    )
    assert bounds == [(date.fromisoformat(start), date.fromisoformat(end))]


def test_rejects_unknown_period(spark):
    with pytest.raises(ValueError, match="unknown period 'yearly'"):
        explode_periods(spark.range(1), "day", ["yearly"])


def test_usage_history_averages_over_active_days_of_selected_users(frame):
    requests = [
        request("ann", 3),
        request("ann", 4, at("2024-01-20")),
        request("ann", 9, at("2024-01-19")),
    ]
    users_df = frame(IDENTITIES, {"email": "ann"}, {"email": "idle"})
    daily_df = daily_usage(
        frame(GATEWAY_USAGE, *requests, request("bob")), NOW, days=5, users=users_df
    )
    history_df = usage_history(daily_df, users_df)
    assert collect_sorted_rows(
        history_df, "user_email", "day_position", "total_tokens_30d", "daily_average"
    ) == [
        ("ann", 1, 7, 3),
        ("ann", 2, 7, 3),
        ("idle", None, 0, 0),
    ]


def test_cost_history_keeps_partitions_small_for_many_users(spark, frame):
    users_df = spark.range(400_000).select(
        F.col("id").cast("string").alias("requester")
    )
    usage_df = users_df.crossJoin(frame(GATEWAY_USAGE, request(None)).drop("requester"))
    history_df = cost_history(
        usage_df, frame(ENDPOINT_PRICES, FLAT_PRICE), NOW.date(), NOW.date()
    )
    partition_stats_df = history_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.sum("dollar_cost_30d")
    )
    _, row_counts, costs = zip(*partition_stats_df.collect())
    assert (sum(row_counts), sum(costs)) == (400_000, 7 * 400_000)
    assert max(row_counts) < 30_000
