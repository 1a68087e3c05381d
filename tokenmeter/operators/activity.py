"""Time-based usage analysis: spend spikes, peak rates, activity bursts and retention.

Windows partitioned only by requester see at most one row per day, week or half hour, so partition
size is bounded by the time range rather than by the requester's volume.
"""

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenmeter.functions.arithmetic import floor_div, sum_or_zero
from tokenmeter.functions.periods import LOOKBACK_DAYS, WEEKLY
from tokenmeter.functions.text import is_named
from tokenmeter.functions.utc import (
    BUCKET_WIDTH,
    as_utc,
    to_micros,
    time_bucket,
    utc_date,
)
from tokenmeter.operators.skew import (
    HOT_KEY_SHARE,
    may_be_hot_key,
    with_skew_safe_windows,
)
from tokenmeter.operators.usage import with_usage_date, drop_null_requesters

# Maximum gap between consecutive requests in the same burst.
BURST_GAP = timedelta(minutes=30)


def flag_spend_spikes(
    daily: DataFrame,
    factor: int = 5,
    min_cost: Decimal = Decimal("1.00"),
    min_baseline_days: int = 5,
) -> DataFrame:
    """Flag days in ``daily_costs`` whose cost exceeds ``factor`` times the user's baseline.

    The baseline is the lower median cost of the user's active days in the preceding 30 days.
    """
    date_window = Window.partitionBy("requester").orderBy(F.unix_date("usage_date"))
    previous_costs = F.collect_list("dollar_cost").over(
        date_window.rangeBetween(-LOOKBACK_DAYS, -1)
    )
    baseline_days = F.size("baseline")
    median = F.get("baseline", F.shiftright(baseline_days - 1, 1))
    cost = F.col("dollar_cost")
    is_spike = (
        (baseline_days >= min_baseline_days)
        & (cost > min_cost)
        & (cost > median * factor)
    )
    return daily.withColumn("baseline", F.sort_array(previous_costs)).select(
        "requester",
        "usage_date",
        "dollar_cost",
        baseline_days.cast("long").alias("baseline_days"),
        median.alias("baseline_cost"),
        F.coalesce(is_spike, F.lit(False)).alias("is_spike"),
    )


def peak_token_rate(
    usage: DataFrame, duration: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Return each requester's peak token and request counts over a rolling window of ``duration``.

    Each window ends at a request. Requests are partitioned by time slice, and those near the end of
    a slice are replicated into the next. A window total is the difference of two running sums,
    which takes linear time, whereas a sliding frame would recompute every sum. The log is shuffled
    once; only the few hot slices use a costlier skew-safe path that spreads them over many tasks.
    """
    window_micros = to_micros(duration)
    slice_micros = to_micros(max(BUCKET_WIDTH, duration))
    partition_keys = ["requester", "slice"]
    event_micros = F.col("instant")
    event_slice = floor_div(event_micros, slice_micros)
    last_slice = floor_div(event_micros + window_micros - 1, slice_micros)
    sliced = (
        with_usage_date(drop_null_requesters(usage))
        .select(
            "requester",
            F.unix_micros("event_time").alias("instant"),
            F.zeroifnull("total_tokens").alias("tokens"),
        )
        .withColumn("slice", F.explode(F.sequence(event_slice, last_slice)))
    )
    slice_window = Window.partitionBy(*partition_keys).orderBy("instant")

    def rolling_sum(amount: Column) -> Column:
        running_total = F.sum(amount).over(
            slice_window.rangeBetween(Window.unboundedPreceding, 0)
        )
        expired_total = F.sum(amount).over(
            slice_window.rangeBetween(Window.unboundedPreceding, -window_micros)
        )
        return running_total - F.coalesce(expired_total, F.lit(0))

    is_hot = may_be_hot_key(sliced, partition_keys, HOT_KEY_SHARE)
    rolling_totals = (
        sliced.filter(~is_hot)
        .withColumns(
            {"tokens": rolling_sum(F.col("tokens")), "requests": rolling_sum(F.lit(1))}
        )
        .unionByName(
            _rolling_totals_for_large_slices(
                sliced.filter(is_hot), partition_keys, window_micros
            )
        )
        .filter(F.col("slice") == event_slice)
    )
    earliest_peak = F.max_by("instant", F.struct("tokens", -F.col("instant")))
    return rolling_totals.groupBy("requester").agg(
        F.max("tokens").alias("peak_tokens"),
        F.timestamp_micros(earliest_peak).alias("peak_time"),
        F.max("requests").alias("peak_requests"),
    )


def adoption_cohorts(usage: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate active users and tokens by cohort (first active week) and week offset."""
    weekly_usage = (
        usage.filter(
            is_named(F.col("requester")) & (F.col("event_time") <= as_utc(as_of))
        )
        .groupBy("requester", WEEKLY.start(utc_date("event_time")).alias("week"))
        .agg(sum_or_zero("total_tokens").alias("total_tokens"))
    )
    cohorts = (
        weekly_usage.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("requester"))
        )
        .withColumn("week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
        .groupBy("cohort_week", "week_offset")
        .agg(
            F.count("*").alias("active_users"),
            F.sum("total_tokens").alias("total_tokens"),
        )
    )
    size = F.first("active_users").over(
        Window.partitionBy("cohort_week").orderBy("week_offset")
    )
    return cohorts.select(
        "cohort_week",
        "week_offset",
        "active_users",
        size.alias("cohort_size"),
        "total_tokens",
    )


def activity_spans(usage: DataFrame, gap: timedelta = BURST_GAP) -> DataFrame:
    """Pre-aggregate each named requester's requests into time buckets of width ``gap``.

    Requests in a bucket are at most ``gap`` apart, so each span lies within a single burst.
    """
    return (
        with_usage_date(usage)
        .filter(is_named(F.col("requester")))
        .groupBy("requester", time_bucket("event_time", gap).alias("stretch"))
        .agg(
            F.min("event_time").alias("first_request"),
            F.max("event_time").alias("last_request"),
            F.count("*").alias("request_count"),
            sum_or_zero("total_tokens").alias("total_tokens"),
        )
        .drop("stretch")
    )


def activity_bursts(spans: DataFrame, gap: timedelta = BURST_GAP) -> DataFrame:
    """Sessionize ``activity_spans`` or existing bursts by merging those at most ``gap`` apart."""
    requester_window = Window.partitionBy("requester").orderBy("first_request")
    previous_end = F.max("last_request").over(
        requester_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = F.unix_micros("first_request") - F.unix_micros(previous_end)
    return (
        spans.withColumn("starts_burst", idle_micros > to_micros(gap))
        .withColumn("burst", F.count_if("starts_burst").over(requester_window))
        .groupBy("requester", "burst")
        .agg(
            F.min("first_request").alias("first_request"),
            F.max("last_request").alias("last_request"),
            F.sum("request_count").alias("request_count"),
            F.sum("total_tokens").alias("total_tokens"),
        )
        .drop("burst")
    )


def _rolling_totals_for_large_slices(
    requests: DataFrame, partition_keys: list[str], window_micros: int
) -> DataFrame:
    """Compute rolling totals as a skew-safe running sum of deltas.

    Each request is added at its timestamp and subtracted ``window_micros`` later.
    """
    sign = F.col("sign")
    deltas = (
        requests.withColumn("sign", F.explode(F.lit([1, -1])))
        .groupBy(
            *partition_keys,
            (F.col("instant") + (sign < 0).cast("long") * window_micros).alias(
                "instant"
            )
        )
        .agg(
            F.sum(sign * F.col("tokens")).alias("more_tokens"),
            F.sum(sign).alias("more_requests"),
            F.max(sign).alias("sign"),
        )
    )
    running_sums = {"tokens": F.col("more_tokens"), "requests": F.col("more_requests")}
    rolling_totals = with_skew_safe_windows(
        deltas, partition_keys, ["instant"], running_sums
    )
    return rolling_totals.filter(sign > 0).select(
        *partition_keys, "instant", *running_sums
    )
