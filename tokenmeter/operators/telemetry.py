"""Per-session and per-user telemetry, computed from the output of ``otel_points``.

Points are attributed to their session's current owner, regardless of registration time; points
without an owner are kept with a null user. Aggregating operators pre-aggregate by session before
joining to owners, so a hot session cannot skew the join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenmeter.functions.arithmetic import is_finite, sum_or_zero
from tokenmeter.functions.utc import from_epoch_nanos, utc_date, utc_midnight
from tokenmeter.operators.points import CUMULATIVE, DELTA
from tokenmeter.operators.skew import balanced_slice, salted_join
from tokenmeter.operators.usage import with_usage_date, drop_null_requesters
from tokenmeter.sources.folders import checkpointed

# Metrics emitted by coding agents.
TOKENS_METRIC = "agent.token.usage"
LINES_METRIC = "agent.lines.changed"
CONTEXT_METRIC = "agent.context.size"

# The series key and the columns that are constant within a series.
SERIES_COLUMNS = ("series_id", "name", "session_id", "temporality")


def with_owner(per_session: DataFrame, mappings: DataFrame) -> DataFrame:
    """Add the session owner's ``user_email``. Expects only a few rows per session."""
    return per_session.join(_session_owners(mappings), "session_id", "left")


def attribute_metrics(points: DataFrame, mappings: DataFrame) -> DataFrame:
    """Return every point with its session owner's ``user_email``."""
    projected = points.select("name", "kind", "point_time", "point_value", "session_id")
    attributed = salted_join(
        projected, _session_owners(mappings), ["session_id"], "left"
    )
    return attributed.select(*projected.columns, "user_email")


def attribution_coverage(points: DataFrame, mappings: DataFrame) -> DataFrame:
    """Count points per day with no session, an unregistered session, or a mapped user."""
    per_session = points.groupBy(
        utc_date("point_time").alias("point_date"), "session_id"
    ).count()
    is_unmapped = F.isnotnull("session_id") & F.isnull("user_email")

    def count_points_if(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("count")))

    return (
        with_owner(per_session, mappings)
        .groupBy("point_date")
        .agg(
            count_points_if(F.isnull("session_id")).alias("no_session_points"),
            count_points_if(is_unmapped).alias("unmapped_points"),
            count_points_if(F.isnotnull("user_email")).alias("mapped_points"),
            F.count_if(is_unmapped).alias("unmapped_sessions"),
            F.count_distinct("user_email").alias("mapped_users"),
        )
    )


def deduplicate_readings(points: DataFrame, *labels: Column) -> DataFrame:
    """Keep the maximum value per series and timestamp, dropping points with a null time or value.

    ``labels`` are additional expressions to keep, which must be constant within a series.
    """
    return (
        points.filter(F.isnotnull("point_time") & F.isnotnull("point_value"))
        .groupBy(*SERIES_COLUMNS, *labels, "point_time")
        .agg(F.max("point_value").alias("point_value"))
    )


def series_totals(readings: DataFrame) -> DataFrame:
    """Aggregate ``deduplicate_readings`` output to a count, sum and latest reading per series."""
    return readings.groupBy(*SERIES_COLUMNS).agg(
        F.count("*").alias("point_count"),
        F.sum("point_value").alias("value_sum"),
        F.max("point_time").alias("latest_time"),
        F.max_by("point_value", "point_time").alias("latest_value"),
    )


def session_totals(series: DataFrame) -> DataFrame:
    """Roll up ``series_totals`` by session and metric.

    A delta series contributes its sum. Other series report cumulative or instantaneous values,
    which are not additive, so they contribute their latest value.
    """
    is_delta = F.col("temporality") == DELTA
    contribution = F.when(is_delta, F.col("value_sum")).otherwise(F.col("latest_value"))
    return series.groupBy("session_id", "name").agg(
        F.sum("point_count").alias("point_count"), F.sum(contribution).alias("total")
    )


def totals_by_owner(sessions: DataFrame) -> DataFrame:
    """Roll up ``session_totals`` by user and metric. The input must include ``user_email``."""
    return sessions.groupBy("user_email", "name").agg(
        F.count("session_id").alias("session_count"),
        F.sum("point_count").alias("point_count"),
        F.sum("total").alias("total"),
    )


def user_metric_totals(points: DataFrame, mappings: DataFrame) -> DataFrame:
    """Compute session count, point count and total per user and metric, ignoring duplicates."""
    return totals_by_owner(
        with_owner(
            session_totals(series_totals(deduplicate_readings(points))), mappings
        )
    )


def counter_increases(points: DataFrame) -> DataFrame:
    """Compute the increase and reset count of each monotonic counter series per time slice.

    Each point is compared with the previous one in its slice. A second window, over one row per
    slice, compares each slice's first point with the previous slice's last. Hot sessions get
    narrower slices, so that even a single hour of their points is spread across tasks.
    """
    counters = points.filter(F.col("is_monotonic") & F.isnotnull("temporality"))
    token_type = F.try_element_at("attributes", F.lit("type")).alias("token_type")
    value = F.col("point_value")
    previous = F.col("previous")
    has_baseline = (F.col("temporality") == CUMULATIVE) & previous.isNotNull()
    is_reset = has_baseline & (value < previous)
    increase = F.when(has_baseline & ~is_reset, value - previous).otherwise(value)

    slice_window = Window.partitionBy("series_id", "slice").orderBy("point_time")
    slice_totals = (
        deduplicate_readings(counters, token_type)
        .withColumn("slice", balanced_slice(counters, ["session_id"], "point_time"))
        .withColumn("previous", F.lag(value).over(slice_window))
        .groupBy(*SERIES_COLUMNS, "token_type", "slice")
        .agg(
            utc_date(F.min("point_time")).alias("point_date"),
            F.min_by(value, "point_time").alias("point_value"),
            F.max_by(value, "point_time").alias("closing_value"),
            sum_or_zero(F.when(previous.isNotNull(), increase)).alias("later_increase"),
            F.count_if(is_reset).alias("later_resets"),
        )
    )
    series_window = Window.partitionBy("series_id").orderBy("slice")
    return slice_totals.withColumn(
        "previous", F.lag("closing_value").over(series_window)
    ).select(
        "session_id",
        "name",
        "token_type",
        "point_date",
        (increase + F.col("later_increase")).alias("increase"),
        (is_reset.cast("long") + F.col("later_resets")).alias("reset_count"),
    )


def counter_increments(points: DataFrame, mappings: DataFrame) -> DataFrame:
    """Compute each user's daily increase and reset count per delta or cumulative counter."""
    sums = [F.sum(name).alias(name) for name in ("increase", "reset_count")]
    per_session = (
        counter_increases(points).groupBy("session_id", "name", "point_date").agg(*sums)
    )
    return (
        with_owner(per_session, mappings)
        .groupBy("user_email", "name", "point_date")
        .agg(*sums)
    )


def session_summary(points: DataFrame, mappings: DataFrame) -> DataFrame:
    """Summarize each session's owner, time range, tokens, changed lines and peak context size."""
    valid_points = points.filter(F.isnotnull("session_id") & F.isnotnull("point_time"))
    metric_name = F.col("name")
    session_stats = valid_points.groupBy("session_id").agg(
        F.min("point_time").alias("first_point"),
        F.max("point_time").alias("last_point"),
        F.max(F.when(metric_name == CONTEXT_METRIC, F.col("point_value"))).alias(
            "peak_context"
        ),
    )
    counter_filters = {
        "input_tokens": (metric_name == TOKENS_METRIC)
        & (F.col("token_type") == "input"),
        "output_tokens": (metric_name == TOKENS_METRIC)
        & (F.col("token_type") == "output"),
        "lines_changed": metric_name == LINES_METRIC,
    }
    counter_totals = (
        counter_increases(
            valid_points.filter(metric_name.isin(TOKENS_METRIC, LINES_METRIC))
        )
        .groupBy("session_id")
        .agg(
            *(
                F.sum(F.when(condition, F.col("increase"))).alias(name)
                for name, condition in counter_filters.items()
            )
        )
    )
    sessions = with_owner(
        session_stats.join(counter_totals, "session_id", "left").fillna(
            0, list(counter_filters)
        ),
        mappings,
    )
    return sessions.select(
        "session_id",
        "user_email",
        "first_point",
        "last_point",
        *counter_filters,
        "peak_context"
    )


def telemetry_reconciliation(
    points: DataFrame, mappings: DataFrame, usage: DataFrame
) -> DataFrame:
    """Reconcile reported and metered tokens per user and day, over the user's telemetry date range.

    The status is ``match`` if they differ by at most one percent of the metered tokens.
    """
    reported = checkpointed(
        counter_increments(points.filter(F.col("name") == TOKENS_METRIC), mappings)
        .filter(F.col("user_email").isNotNull())
        .select(
            "user_email",
            F.col("point_date").alias("usage_date"),
            F.col("increase").alias("telemetry_tokens"),
        )
    )
    telemetry_start = reported.agg(utc_midnight(F.min("usage_date"))).scalar()
    metered = (
        with_usage_date(drop_null_requesters(usage))
        .filter(F.col("event_time") >= telemetry_start)
        .groupBy(F.col("requester").alias("user_email"), "usage_date")
        .agg(
            (sum_or_zero("input_tokens") + sum_or_zero("output_tokens")).alias(
                "gateway_tokens"
            )
        )
    )
    telemetry_tokens, gateway_tokens, usage_date = map(
        F.col, ["telemetry_tokens", "gateway_tokens", "usage_date"]
    )
    user_window = Window.partitionBy("user_email")
    reported_date = F.when(telemetry_tokens.isNotNull(), usage_date)
    in_date_range = usage_date.between(
        F.min(reported_date).over(user_window), F.max(reported_date).over(user_window)
    )
    status = (
        F.when(gateway_tokens.isNull(), "telemetry_only")
        .when(telemetry_tokens.isNull(), "gateway_only")
        .when(F.abs(telemetry_tokens - gateway_tokens) * 100 <= gateway_tokens, "match")
        .otherwise("differs")
    )
    daily_totals = reported.join(metered, ["user_email", "usage_date"], "full")
    return daily_totals.withColumn("status", F.when(in_date_range, status)).dropna(
        subset="status"
    )


def top_exemplars(points: DataFrame, mappings: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` largest distinct exemplars per user and metric, with their trace IDs.

    Spark also applies the rank limit before the shuffle, so each task sends at most ``top_n``
    rows per group.
    """
    exemplars = (
        points.select("session_id", "name", F.explode("exemplars").alias("exemplar"))
        .filter(is_finite(F.col("exemplar.value")))
        .select(
            "session_id",
            "name",
            F.col("exemplar.value").alias("exemplar_value"),
            from_epoch_nanos(F.col("exemplar.time_unix_nano")).alias("exemplar_time"),
            "exemplar.trace_id",
            "exemplar.span_id",
        )
    )
    tiebreakers = ["exemplar_time", "trace_id", "span_id"]

    def select_top_n(df: DataFrame, group_col: str) -> DataFrame:
        order = [F.desc("exemplar_value"), *map(F.asc_nulls_last, tiebreakers)]
        rank = F.row_number().over(
            Window.partitionBy(group_col, "name").orderBy(*order)
        )
        return (
            df.select(group_col, "name", "exemplar_value", *tiebreakers)
            .distinct()
            .select(
                group_col,
                "name",
                rank.alias("position"),
                "exemplar_value",
                *tiebreakers
            )
            .filter(F.col("position") <= top_n)
        )

    return select_top_n(
        with_owner(select_top_n(exemplars, "session_id"), mappings), "user_email"
    )


def _session_owners(mappings: DataFrame) -> DataFrame:
    return mappings.select("session_id", "user_email")
