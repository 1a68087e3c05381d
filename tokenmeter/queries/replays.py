"""Replay stored tables through the streaming jobs in batches. Each job returns its final table.

Input tables are split into ``batches`` by arrival time. After each batch arrives, the job processes
all available data and stops, so every replay also exercises restarting from the checkpoint.
"""

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenmeter.functions.utc import as_utc
from tokenmeter.operators.costs import COST_MEASURES
from tokenmeter.operators.points import point_time
from tokenmeter.plans.decisions import BUDGET_DECISIONS
from tokenmeter.queries.common import create_state_store
from tokenmeter.queries.examples import AS_OF, LIVE_TICKS
from tokenmeter.sources.folders import Folder
from tokenmeter.sources.schemas import (
    AUDIT_LOG,
    BUDGET_CONFIGS,
    BUDGET_WARNINGS,
    CHANGE_REQUESTS,
    GATEWAY_USAGE,
    OTEL_METRICS,
    SESSION_MAPPINGS,
    USAGE_SNAPSHOTS,
    Table,
)
from tokenmeter.sources.state import StateStore
from tokenmeter.sources.streams import split_by_arrival_time, replay
from tokenmeter.streaming import (
    changes,
    clocks,
    enforcement,
    request_log,
    telemetry,
    totals,
)

BATCHES = 3


def stream_budget_enforcement(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, batches: int = BATCHES
) -> DataFrame:
    """Enforce budgets batch by batch; return each user's final snapshot and decision."""
    store = create_state_store(spark, data_dir)
    for usage in _replay_table(store, GATEWAY_USAGE, batches):
        enforcement.enforce_budgets(
            usage, store, clocks.fixed_clock(as_of)
        ).awaitTermination()
    decisions = store.read(BUDGET_DECISIONS).withColumnRenamed("email", "user_id")
    user_status = store.read(USAGE_SNAPSHOTS).join(decisions, "user_id")
    return user_status.select("user_id", *COST_MEASURES, "allowed", "reason")


def stream_live_warnings(
    spark: SparkSession, data_dir: str, ticks: Sequence[datetime] = LIVE_TICKS
) -> DataFrame:
    """Enforce budgets as a simulated clock advances through ``ticks``; return the warnings.

    Each tick delivers the requests ingested by that time. If there are none, the heartbeat
    still triggers window rollover and warning expiry. The CLI runs the same job on
    wall-clock time.
    """
    store = create_state_store(spark, data_dir)
    ticks = sorted(map(as_utc, ticks))
    remaining = store.inputs.read(GATEWAY_USAGE)
    batch_dfs = []
    for tick in ticks:
        batch_dfs.append(remaining.filter(F.col("ingested_at") <= tick))
        remaining = remaining.filter(F.col("ingested_at") > tick)
    for tick, usage in zip(ticks, _replay_batches(store, GATEWAY_USAGE, batch_dfs)):
        enforcement.enforce_budgets(
            usage, store, clocks.fixed_clock(tick)
        ).awaitTermination()
    return store.read(BUDGET_WARNINGS)


def stream_user_sync(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, batches: int = BATCHES
) -> DataFrame:
    """Assign the default budget to new users; return the added budgets and audit entry counts."""
    store = create_state_store(spark, data_dir)
    for usage in _replay_table(store, GATEWAY_USAGE, batches):
        enforcement.sync_users(usage, store, as_of).awaitTermination()
    audit_counts = (
        store.read_written(AUDIT_LOG)
        .groupBy(F.col("user_id").alias("entity_id"))
        .count()
    )
    new_budgets = store.read_written(BUDGET_CONFIGS).drop(
        "id", "updated_at", "created_by"
    )
    joined = new_budgets.join(
        audit_counts.withColumnRenamed("count", "audit_entries"), "entity_id", "left"
    )
    return joined.fillna(0, ["audit_entries"])


def stream_daily_usage(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, batches: int = BATCHES
) -> DataFrame:
    """Maintain usage totals per day, user and endpoint, including late-arriving rows."""
    store = create_state_store(spark, data_dir)
    for usage in _replay_table(store, GATEWAY_USAGE, batches):
        totals.track_daily_usage(usage, store, as_of).awaitTermination()
    return store.read(totals.DAILY_USAGE)


def stream_endpoint_load(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, batches: int = BATCHES
) -> DataFrame:
    """Track load per endpoint over one-hour windows that slide every 15 minutes."""
    store = create_state_store(spark, data_dir)
    for usage in _replay_table(store, GATEWAY_USAGE, batches):
        totals.track_endpoint_load(usage, store, as_of).awaitTermination()
    return store.read(totals.ENDPOINT_LOAD)


def stream_threshold_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, batches: int = BATCHES
) -> DataFrame:
    """Alert once at 75 and once at 100 percent of a user's daily limit."""
    store = create_state_store(spark, data_dir)
    for usage in _replay_table(store, GATEWAY_USAGE, batches):
        totals.alert_on_thresholds(usage, store, as_of).awaitTermination()
    return store.read(totals.THRESHOLD_ALERTS)


def stream_usage_dedup(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, batches: int = BATCHES
) -> DataFrame:
    """Write a deduplicated log with one row per request."""
    store = create_state_store(spark, data_dir)
    for usage in _replay_table(store, GATEWAY_USAGE, batches):
        request_log.drop_redeliveries(usage, store, as_of).awaitTermination()
    return store.read(request_log.CLEAN_USAGE)


def stream_activity_bursts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, batches: int = BATCHES
) -> DataFrame:
    """Sessionize each user's requests by inactivity gap."""
    store = create_state_store(spark, data_dir)
    for usage in _replay_table(store, GATEWAY_USAGE, batches):
        request_log.track_activity_bursts(usage, store, as_of).awaitTermination()
    return store.read(request_log.ACTIVITY_BURSTS)


def stream_sessions(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Upsert session mappings from registrations that may arrive out of order."""
    store = create_state_store(spark, data_dir)
    for requests in _replay_table(store, CHANGE_REQUESTS, batches):
        changes.follow_registrations(requests, store).awaitTermination()
    return store.read(SESSION_MAPPINGS).select("session_id", "user_email", "created_at")


def stream_budget_changes(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Apply a change feed of edits, deletions and new defaults to the budget table."""
    store = create_state_store(spark, data_dir)
    for requests in _replay_table(store, CHANGE_REQUESTS, batches):
        changes.follow_budget_changes(requests, store).awaitTermination()
    return store.read(BUDGET_CONFIGS).drop("id", "created_by")


def stream_metric_attribution(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Maintain per-user telemetry totals from the metric and session registration streams."""
    store = create_state_store(spark, data_dir)
    replays = (
        _replay_table(store, table, batches)
        for table in (OTEL_METRICS, CHANGE_REQUESTS)
    )
    for metrics, requests in zip(*replays):
        telemetry.attribute_metrics(metrics, requests, store).awaitTermination()
    return store.read(telemetry.USER_METRIC_TOTALS)


def _replay_table(
    store: StateStore, table: Table, num_batches: int
) -> Iterator[DataFrame]:
    arrival_cols = {
        GATEWAY_USAGE: F.col("ingested_at"),
        CHANGE_REQUESTS: F.col("received_at"),
    }
    order_col = point_time() if table == OTEL_METRICS else arrival_cols[table]
    return _replay_batches(
        store,
        table,
        split_by_arrival_time(store.inputs.read(table), order_col, num_batches),
    )


def _replay_batches(
    store: StateStore, table: Table, batches: list[DataFrame]
) -> Iterator[DataFrame]:
    return replay(
        batches, table, Folder(store.spark, f"{store.folder}/replay/{table.name}")
    )
