"""Per-user telemetry totals from two streams: data points and session registrations.

Each batch is rolled up by series, then session, then user. Affected sessions are re-aggregated, as
are the buckets containing their series and their previous and current owners, each in a single
pass. As a result, points that arrive before their session is registered and sessions that change
owner need no separate correction.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tokenmeter.functions.utc import utc_date
from tokenmeter.operators.joins import null_safe_join
from tokenmeter.operators.points import SESSION_ATTRIBUTE, otel_points
from tokenmeter.operators.telemetry import (
    SERIES_COLUMNS,
    deduplicate_readings,
    session_totals,
    totals_by_owner,
    with_owner,
)
from tokenmeter.plans.admin import stage_registrations
from tokenmeter.plans.parts import (
    bucket_id,
    merge_partitions,
    affected_partitions,
    unaffected_partitions,
)
from tokenmeter.sources.schemas import SESSION_MAPPINGS, Table
from tokenmeter.sources.state import StateStore, Step
from tokenmeter.streaming.runner import start_stream

USER_METRIC_TOTALS = Table(
    "user_metric_totals",
    "user_email string, name string, session_count bigint, point_count bigint, total double",
)

# Bucketed by owner, like USER_METRIC_TOTALS.
SESSION_TOTALS = Table(
    "session_totals",
    "user_email string, session_id string, name string, point_count bigint, total double",
)

# Bucketed by session ID.
SERIES_TOTALS = Table(
    "series_totals",
    """
    series_id binary, name string, session_id string, temporality string, point_count bigint,
    value_sum double, latest_time timestamp, latest_value double
    """,
)

# All processed readings, partitioned by date. Used to detect redelivered points, however late.
PROCESSED_READINGS = Table(
    "counted_readings", "series_id binary, point_time timestamp, point_value double"
)

# Progress key for the latest SESSION_MAPPINGS folder reflected in the totals.
_OWNERS_AS_OF_KEY = "user_metric_totals.owners_as_of"


def attribute_metrics(
    metrics: DataFrame,
    changes: DataFrame,
    store: StateStore,
    every: timedelta | None = None,
    session_attribute: str = SESSION_ATTRIBUTE,
) -> StreamingQuery:
    """Incrementally update ``USER_METRIC_TOTALS`` and ``SESSION_MAPPINGS`` from both streams."""
    point_struct = F.struct(*SERIES_COLUMNS, "point_time", "point_value").alias("point")
    points = otel_points(metrics, session_attribute).select(point_struct)
    change_requests = changes.select(F.struct("*").alias("change"))
    combined_stream = points.unionByName(change_requests, allowMissingColumns=True)
    return start_stream(
        USER_METRIC_TOTALS.name, combined_stream, store, _stage_batch, every
    )


def _stage_batch(step: Step, batch: DataFrame) -> None:
    rows = step.keep(batch)
    remapped_sessions = stage_registrations(step, rows.select("change.*")).select(
        "session_id"
    )
    if step.store.progress(_OWNERS_AS_OF_KEY) != max(
        step.store.folders(SESSION_MAPPINGS), default=""
    ):
        remapped_sessions = remapped_sessions.union(_find_reassigned_sessions(step))
    new_readings = _stage_new_readings(
        step, step.keep(deduplicate_readings(rows.select("point.*")))
    )
    affected_sessions = step.keep(
        new_readings.select("session_id", F.lit(True).alias("has_news"))
        .unionByName(remapped_sessions.withColumn("has_news", F.lit(False)))
        .groupBy("session_id")
        .agg(F.bool_or("has_news").alias("has_news"))
    )
    _stage_series_totals(step, new_readings, affected_sessions.filter("has_news"))
    _stage_session_and_user_totals(step, affected_sessions.select("session_id"))
    step.record(
        _OWNERS_AS_OF_KEY, max(step.staged_folders(SESSION_MAPPINGS), default="")
    )


def _stage_new_readings(step: Step, incoming: DataFrame) -> DataFrame:
    """Append unprocessed readings to ``PROCESSED_READINGS`` and return them."""
    point_date = utc_date("point_time")
    new_readings = step.keep(
        _filter_new_or_increased_readings(
            incoming,
            step.read(PROCESSED_READINGS, affected_partitions(incoming, point_date)),
        )
    )
    step.append(PROCESSED_READINGS, new_readings, point_date)
    return new_readings


def _stage_series_totals(
    step: Step, new_readings: DataFrame, sessions: DataFrame
) -> None:
    """Merge ``new_readings`` into the ``SERIES_TOTALS`` buckets that contain ``sessions``."""

    def merge_new_readings(existing: DataFrame) -> DataFrame:
        return _merge_series_totals(existing, new_readings)

    merge_partitions(
        step, SERIES_TOTALS, sessions, bucket_id(step, "session_id"), merge_new_readings
    )


def _stage_session_and_user_totals(step: Step, sessions: DataFrame) -> None:
    """Recompute totals for ``sessions``, then for their current and previous owners' buckets."""

    def filter_by_keys(
        df: DataFrame, keys: DataFrame, how: str = "left_semi"
    ) -> DataFrame:
        return null_safe_join(df, keys, keys.columns, how)

    session_buckets = affected_partitions(sessions, bucket_id(step, "session_id"))
    series = filter_by_keys(step.read_staged(SERIES_TOTALS, session_buckets), sessions)
    mappings = step.read_staged(SESSION_MAPPINGS, session_buckets)
    recomputed_totals = step.keep(with_owner(session_totals(series), mappings))

    owner_bucket = bucket_id(step, "user_email")
    owners = step.keep(recomputed_totals.select("user_email").distinct())
    # Current owners' buckets are rewritten anyway, so only scan the rest for previous owners.
    other_bucket_totals = step.read(
        SESSION_TOTALS,
        unaffected_partitions(step, SESSION_TOTALS, owners, owner_bucket),
    )
    previous_owners = filter_by_keys(other_bucket_totals, sessions).select("user_email")

    def upsert_session_totals(existing: DataFrame) -> DataFrame:
        return filter_by_keys(existing, sessions, "left_anti").unionByName(
            recomputed_totals
        )

    if partitions := merge_partitions(
        step,
        SESSION_TOTALS,
        owners.union(previous_owners),
        owner_bucket,
        upsert_session_totals,
    ):
        user_totals = totals_by_owner(step.read_staged(SESSION_TOTALS, partitions))
        step.replace_parts(USER_METRIC_TOTALS, user_totals, owner_bucket, partitions)


def _find_reassigned_sessions(step: Step) -> DataFrame:
    """Return the IDs of sessions whose stored totals are not attributed to their current owner."""
    stored_owners = step.read(SESSION_TOTALS).select(
        "session_id", F.col("user_email").alias("holder")
    )
    joined = with_owner(stored_owners, step.read(SESSION_MAPPINGS))
    return joined.filter(~F.col("holder").eqNullSafe(F.col("user_email"))).select(
        "session_id"
    )


def _filter_new_or_increased_readings(
    incoming: DataFrame, processed: DataFrame
) -> DataFrame:
    """Return readings that are new or exceed the ``counted_value`` for the same series and time."""
    join_keys = ["series_id", "point_time"]
    previous_values = (
        processed.join(incoming, join_keys, "left_semi")
        .groupBy(*join_keys)
        .agg(F.max("point_value").alias("counted_value"))
    )
    is_new_or_increased = F.isnull("counted_value") | (
        F.col("point_value") > F.col("counted_value")
    )
    return incoming.join(previous_values, join_keys, "left").filter(is_new_or_increased)


def _merge_series_totals(series: DataFrame, new_readings: DataFrame) -> DataFrame:
    increments = new_readings.select(
        *SERIES_COLUMNS,
        F.isnull("counted_value").cast("long").alias("point_count"),
        (F.col("point_value") - F.zeroifnull("counted_value")).alias("value_sum"),
        F.col("point_time").alias("latest_time"),
        F.col("point_value").alias("latest_value"),
    )
    return (
        series.unionByName(increments)
        .groupBy(*SERIES_COLUMNS)
        .agg(
            F.sum("point_count").alias("point_count"),
            F.sum("value_sum").alias("value_sum"),
            F.max("latest_time").alias("latest_time"),
            F.max_by("latest_value", F.struct("latest_time", "latest_value")).alias(
                "latest_value"
            ),
        )
    )
