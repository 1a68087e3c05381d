"""Chargeback statements and spend reports for finance."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokenmeter.functions.arithmetic import floor_div, sum_or_zero
from tokenmeter.functions.money import (
    DOLLARS_PER_UNIT,
    MONEY,
    from_cents,
    sum_dollars,
    to_cents,
)
from tokenmeter.functions.periods import MONTHLY
from tokenmeter.functions.text import is_named
from tokenmeter.operators.costs import spend_by
from tokenmeter.operators.skew import with_skew_safe_windows
from tokenmeter.operators.usage import with_usage_date, drop_null_requesters


def monthly_chargeback(
    usage: DataFrame, prices: DataFrame, dollar_rate: Decimal = DOLLARS_PER_UNIT
) -> DataFrame:
    """Return a statement per requester and calendar month, with the month-over-month cost change."""
    statements = spend_by(
        _with_month(usage), prices, ["requester", "month_start"], dollar_rate
    )
    month_index = F.year("month_start") * 12 + F.month("month_start")
    prev_month_window = (
        Window.partitionBy("requester").orderBy(month_index).rangeBetween(-1, -1)
    )
    prev_cost = F.coalesce(F.first("dollar_cost").over(prev_month_window), F.lit(0))
    return statements.withColumn(
        "cost_change", (F.col("dollar_cost") - prev_cost).cast(MONEY)
    )


def pending_ledger_entries(
    monthly_totals: DataFrame, ledger: DataFrame, closed_on: date
) -> DataFrame:
    """Return the entries to post at close to reconcile ``ledger`` with each requester's monthly totals.

    Only months with additional requests get an entry, so a price change alone posts nothing.
    """
    keys = ["requester", "month_start"]
    measures = ["request_count", "total_tokens", "dollar_cost"]
    negated_ledger = ledger.select(
        *keys, *((-F.col(name)).alias(name) for name in measures)
    )
    is_current = MONTHLY.end(F.col("month_start")) == closed_on
    return (
        monthly_totals.unionByName(negated_ledger)
        .groupBy(*keys)
        .agg(*(sum_or_zero(name).alias(name) for name in measures))
        .filter(F.col("request_count") > 0)
        .withColumn("closed_on", F.lit(closed_on))
        .withColumn(
            "entry_type", F.when(is_current, "statement").otherwise("adjustment")
        )
    )


def group_chargeback(costs: DataFrame, identities: DataFrame) -> DataFrame:
    """Allocate each 30-day cost from ``user_costs`` evenly across the user's groups, to the cent.

    Remainder cents go to the first groups by name, and users without a group are charged to the
    null group, so the charges add up to the total spend.
    """
    groups = F.sort_array(F.array_distinct(F.filter("groups", is_named)))
    directory = identities.select(
        F.col("email").alias("requester"), groups.alias("groups")
    )
    shares = costs.join(directory, "requester", "left").select(
        to_cents(F.col("dollar_cost_30d")).alias("cents"),
        F.greatest(F.array_size("groups"), F.lit(1)).alias("group_count"),
        F.posexplode_outer("groups").alias("place", "group_name"),
    )
    gets_remainder = F.col("place") < F.pmod("cents", "group_count")
    share = floor_div(F.col("cents"), F.col("group_count")) + F.when(
        gets_remainder, 1
    ).otherwise(0)
    return shares.groupBy("group_name").agg(
        F.count("*").alias("requester_count"),
        from_cents(F.sum(share)).alias("dollar_cost"),
    )


def spend_cube(
    usage: DataFrame, prices: DataFrame, dollar_rate: Decimal = DOLLARS_PER_UNIT
) -> DataFrame:
    """Aggregate spend, requests and users by month, requester type and model, with all subtotals.

    ``total_level`` is the grouping id, a bitmask of the rolled-up dimensions (4, 2 and 1
    respectively), which distinguishes a subtotal from a null in the data.
    """
    dimensions = ["month_start", "requester_type", "destination_model"]
    per_requester = spend_by(
        _with_month(usage), prices, [*dimensions, "requester"], dollar_rate
    )
    cube = per_requester.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("total_level"),
        sum_dollars("dollar_cost").alias("dollar_cost"),
        F.sum("request_count").alias("request_count"),
        F.count_distinct("requester").alias("requester_count"),
    )
    measures = ["dollar_cost", "request_count", "requester_count"]
    return cube.select("total_level", *dimensions, *measures)


def spend_concentration(costs: DataFrame) -> DataFrame:
    """Rank the users in ``user_costs`` by 30-day cost, with the cumulative share of total spend."""
    cost = F.col("dollar_cost_30d")
    ranked = with_skew_safe_windows(
        drop_null_requesters(costs).select("requester", cost),
        keys=[],
        order=[cost.desc(), "requester"],
        running={"position": F.lit(1), "running_cost": cost},
        totals={"total_cost": cost},
    )
    share = F.try_divide(
        F.col("running_cost").cast("double"), F.col("total_cost").cast("double")
    )
    return ranked.select(
        "requester",
        cost,
        "position",
        F.col("running_cost").cast(MONEY),
        share.alias("running_share"),
    )


def _with_month(usage: DataFrame) -> DataFrame:
    return with_usage_date(usage).withColumn(
        "month_start", MONTHLY.start(F.col("usage_date"))
    )
