"""Streaming jobs that deduplicate the request log and sessionize it into activity bursts.

``as_of`` fixes the current time; if omitted, wall-clock time is used.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tokenmeter.functions.periods import LOOKBACK_DAYS
from tokenmeter.functions.utc import as_utc, to_micros, utc_date, utc_midnight
from tokenmeter.operators.activity import BURST_GAP, activity_bursts, activity_spans
from tokenmeter.plans.parts import merge_partitions
from tokenmeter.sources.schemas import REQUEST_COLUMNS, REQUEST_DDL, Table
from tokenmeter.sources.state import StateStore, Step
from tokenmeter.streaming.clocks import fixed_clock, with_heartbeat
from tokenmeter.streaming.runner import start_request_stream

CLEAN_USAGE = Table("clean_usage", REQUEST_DDL)

ACTIVITY_BURSTS = Table(
    "activity_bursts",
    """
    requester string, first_request timestamp, last_request timestamp, request_count bigint,
    total_tokens bigint
    """,
)

# The lookback window plus the current day and a one-day buffer, so no row in the window is late.
_WATERMARK_DELAY = f"{LOOKBACK_DAYS + 2} days"


def drop_redeliveries(
    usage: DataFrame,
    store: StateStore,
    as_of: datetime | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Deduplicate requests and append each to its ``CLEAN_USAGE`` date partition once it is due.

    ``dropDuplicates`` would shuffle every copy of a request to the same task, whereas partial
    aggregation combines duplicates before the shuffle. The aggregate tracks each request's first
    and last batch time, and the request is new if the two are equal.
    """
    first_deliveries = (
        _with_safe_watermark(with_heartbeat(usage), as_of)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*REQUEST_COLUMNS)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
    )

    def stage_batch(step: Step, requests: DataFrame, _: datetime) -> None:
        step.append(CLEAN_USAGE, requests, utc_date("event_time"))

    name, clock = CLEAN_USAGE.name, fixed_clock(as_of)
    return start_request_stream(
        name, first_deliveries, store, clock, stage_batch, every, stateful=True
    )


def track_activity_bursts(
    usage: DataFrame,
    store: StateStore,
    as_of: datetime | None = None,
    every: timedelta | None = None,
    gap: timedelta = BURST_GAP,
) -> StreamingQuery:
    """Incrementally update ``ACTIVITY_BURSTS``, including bursts still in progress.

    A session window would not emit a burst until the entire lookback window had elapsed. Instead,
    each batch is merged with its users' stored bursts, so a late request can merge two bursts.
    The table is partitioned by burst end date, and only changed partitions are rewritten.
    """
    end_date = utc_date("last_request")
    join_keys = ["requester", "first_request"]

    def stage_batch(step: Step, requests: DataFrame, _: datetime) -> None:
        spans = step.keep(activity_spans(requests, gap))
        cutoff_micros = F.unix_micros(F.min("first_request")) - to_micros(gap)
        cutoff_time = F.timestamp_micros(cutoff_micros).alias("reach")
        cutoff_date = spans.agg(utc_date(cutoff_time).cast("string")).first()[0]
        if cutoff_date is None:
            return
        partitions = [
            date
            for date in store.folders(ACTIVITY_BURSTS).values()
            if date >= cutoff_date
        ]
        candidate_bursts = step.keep(
            step.read(ACTIVITY_BURSTS, partitions)
            .join(spans.groupBy("requester").agg(cutoff_time), "requester")
            .filter(F.col("last_request") >= F.col("reach"))
            .drop("reach")
        )
        merged = step.keep(activity_bursts(candidate_bursts.unionByName(spans), gap))
        row_counts = (
            merged.unionByName(candidate_bursts).groupBy(*merged.columns).count()
        )
        changed = step.keep(row_counts.filter(F.col("count") == 1))

        def replace_changed_bursts(existing: DataFrame) -> DataFrame:
            unchanged = existing.join(changed, join_keys, "left_anti")
            return unchanged.unionByName(merged.join(changed, join_keys, "left_semi"))

        merge_partitions(
            step, ACTIVITY_BURSTS, changed, end_date, replace_changed_bursts
        )

    stream = with_heartbeat(usage)
    clock = fixed_clock(as_of)
    return start_request_stream(
        ACTIVITY_BURSTS.name, stream, store, clock, stage_batch, every
    )


def _with_safe_watermark(usage: DataFrame, as_of: datetime | None) -> DataFrame:
    """Drop requests before the lookback window and add a watermark that ignores future-dated rows.

    The watermark therefore never drops a row; it only evicts state for days outside the window.
    It is defined on a separate column so that one scan handles both past and future-dated requests.
    """
    now = F.lit(as_utc(as_of)) if as_of else F.current_timestamp()
    event_time = F.col("event_time")
    watermarked = (
        usage.filter(
            event_time >= utc_midnight(F.date_sub(utc_date(now), LOOKBACK_DAYS))
        )
        .withColumn(
            "past_time",
            F.when(event_time <= now, event_time).otherwise(
                F.timestamp_seconds(F.lit(0))
            ),
        )
        .withWatermark("past_time", _WATERMARK_DELAY)
    )
    # Spark evicts state using the column with the watermark metadata, so copy it to event_time.
    return watermarked.withMetadata(
        "event_time", watermarked.schema["past_time"].metadata
    ).drop("past_time")
