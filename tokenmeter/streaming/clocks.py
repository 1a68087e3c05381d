"""Processing-time clocks for streaming jobs, and deferral of future-dated requests."""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenmeter.functions.utc import as_utc, utc_date
from tokenmeter.operators.usage import filter_lookback
from tokenmeter.sources.schemas import REQUEST_COLUMNS, REQUEST_DDL, Table
from tokenmeter.sources.state import Step

# Maps the previous batch time (None for the first batch) to the current batch time.
Clock = Callable[[datetime | None], datetime]

# Requests beyond this horizon share the horizon date's partition and are rechecked on that date.
_FAR_FUTURE_THRESHOLD = timedelta(days=7)


def wall_clock(previous: datetime | None) -> datetime:
    """Return the current UTC time, clamped so it never precedes the previous batch time."""
    now = datetime.now(UTC)
    return max(now, previous or now)


def fixed_clock(timestamp: datetime | None) -> Clock:
    """Return a clock fixed at ``timestamp``, or ``wall_clock`` if it is None."""
    return ticking_clock(timestamp, timedelta(0)) if timestamp else wall_clock


def ticking_clock(start: datetime, interval: timedelta) -> Clock:
    """Return a clock that begins at ``start`` and advances by ``interval`` per batch."""
    start = as_utc(start)
    return lambda previous: max(start, previous + interval) if previous else start


def get_due_requests(
    step: Step, job: str, batch_df: DataFrame, now: datetime
) -> DataFrame:
    """Return the requests in the lookback window that are due for ``job``, each exactly once.

    Future-dated requests are deferred to a per-job table partitioned by date, and released in the
    first batch at or after their event time.
    """
    deferred_table = Table(f"{job}_parked", REQUEST_DDL)
    today = now.date()
    due_partitions = [
        p for p in step.store.folders(deferred_table).values() if p <= today.isoformat()
    ]
    requests = batch_df.select(*REQUEST_COLUMNS).unionByName(
        step.read(deferred_table, due_partitions)
    )
    partition_expr = F.least(
        utc_date("event_time"), F.lit(today + _FAR_FUTURE_THRESHOLD)
    )
    step.replace_parts(
        deferred_table,
        requests.filter(F.col("event_time") > now),
        partition_expr,
        due_partitions,
    )
    return filter_lookback(requests, now)


def with_heartbeat(stream: DataFrame) -> DataFrame:
    """Add one all-null row per trigger so that micro-batches run even when ``stream`` is idle."""
    reader = stream.sparkSession.readStream.format("rate-micro-batch")
    heartbeats = reader.options(rowsPerBatch=1, numPartitions=1).load().select()
    return stream.unionByName(heartbeats, allowMissingColumns=True)
