"""Client session ownership, cost attribution and account linking."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenmeter.functions.arithmetic import floor_div
from tokenmeter.functions.money import DOLLARS_PER_UNIT
from tokenmeter.functions.utc import BUCKET_WIDTH, to_micros
from tokenmeter.operators.components import connected_components
from tokenmeter.operators.costs import spend_by
from tokenmeter.operators.requests import REGISTER_SESSION, filter_by_operation
from tokenmeter.operators.skew import (
    HOT_KEY_SHARE,
    may_be_hot_key_from_totals,
    salted_join,
)
from tokenmeter.operators.upserts import source_column, upsert
from tokenmeter.sources.folders import checkpointed

# Requests are not charged to a session that was registered longer ago than this.
SESSION_LIFETIME = timedelta(hours=12)

# Up to this many sessions per user can safely be collected into a single row.
_SESSION_COUNT_THRESHOLD = 1000


def merge_sessions(
    mappings: DataFrame, registrations: DataFrame, ids_above: int = 0
) -> DataFrame:
    """Upsert registrations, keeping each session's latest caller and first registration time.

    Each row tracks the ``first_seq`` and ``last_seq`` that set its time and owner, so the merge is
    idempotent and independent of batching and ordering. A row that did not come from a
    registration has neither: its time is preserved and any caller overwrites its owner.
    """
    updates = registrations.groupBy("session_id").agg(
        F.max_by("caller", "seq").alias("user_email"),
        F.min_by("received_at", "seq").alias("created_at"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    stored_is_older = F.coalesce(
        F.col("first_seq") <= source_column("first_seq"), F.lit(True)
    )
    stored_is_newer = F.coalesce(
        F.col("last_seq") >= source_column("last_seq"), F.lit(False)
    )
    keep_stored = {
        "created_at": stored_is_older,
        "first_seq": stored_is_older,
        "user_email": stored_is_newer,
        "last_seq": stored_is_newer,
    }
    return upsert(mappings, updates, ["session_id"], keep_stored, ids_above)


def assign_sessions(
    usage: DataFrame, mappings: DataFrame, lifetime: timedelta = SESSION_LIFETIME
) -> DataFrame:
    """Add the ``session_id`` that was active at each request's event time, using an as-of join.

    Picks the requester's latest session at or before the request, at most ``lifetime`` old, and
    breaks ties by highest id. Each request joins to one row that lists the candidate sessions for
    its requester and time slice, so the log is shuffled at most once. Hot slices are salted.
    """
    user_sessions = mappings.withColumnRenamed("user_email", "requester")
    event_micros = F.unix_micros("event_time")
    started_count = F.col("started")
    width = _slice_width(user_sessions, lifetime)
    session_starts = checkpointed(_starts_by_slice(user_sessions, width))
    max_candidates = 1 + (session_starts.agg(F.max(F.size("sessions"))).first()[0] or 0)
    sliced_usage = usage.withColumn("slice", floor_div(event_micros, width))
    candidates = _open_sessions(session_starts, width, lifetime)
    joined = salted_join(sliced_usage, candidates, ["requester", "slice"], "left")
    # Count the started sessions by binary search, unrolled to run in the join's generated code.
    # Use as few steps as possible, since the JVM does not JIT-compile oversized methods.
    joined = joined.withColumn("started", F.lit(0))
    for step in (1 << bit for bit in reversed(range(max_candidates.bit_length()))):
        has_started = (
            F.get("sessions", started_count + (step - 1))["start"] <= event_micros
        )
        joined = joined.withColumn(
            "started",
            F.when(has_started, started_count + step).otherwise(started_count),
        )
    latest = F.get("sessions", started_count - 1)
    session_id = F.when(
        event_micros - latest["start"] <= to_micros(lifetime), latest["session_id"]
    )
    return joined.select(*usage.columns, session_id.alias("session_id"))


def session_costs(
    usage: DataFrame,
    prices: DataFrame,
    mappings: DataFrame,
    lifetime: timedelta = SESSION_LIFETIME,
    dollar_rate: Decimal = DOLLARS_PER_UNIT,
) -> DataFrame:
    """Aggregate requests and cost by requester and session; unassigned usage has a null session."""
    assigned = assign_sessions(usage, mappings, lifetime)
    return spend_by(assigned, prices, ["requester", "session_id"], dollar_rate).drop(
        "total_tokens"
    )


def session_claims(mappings: DataFrame, changes: DataFrame) -> DataFrame:
    """Return (``user_email``, ``session_id``) pairs from mappings and registration requests."""
    registrations = filter_by_operation(changes, REGISTER_SESSION).select(
        F.col("caller").alias("user_email"), "session_id"
    )
    return (
        mappings.select("user_email", "session_id").unionByName(registrations).dropna()
    )


def linked_accounts(claims: DataFrame) -> DataFrame:
    """Cluster the accounts in ``session_claims`` that share sessions, directly or transitively.

    Each account is linked only to its session's minimum ``user_email``, avoiding all-pairs edges.
    """
    shared_sessions = (
        claims.groupBy("session_id")
        .agg(F.min("user_email").alias("peer"), F.max("user_email").alias("greatest"))
        .filter(F.col("peer") != F.col("greatest"))
    )
    edges = salted_join(claims, shared_sessions, ["session_id"], "inner")
    members = connected_components(
        edges.select(F.col("user_email").alias("node"), "peer")
    )
    clusters = members.groupBy("root").agg((F.count("*") + 1).alias("cluster_size"))
    linked = salted_join(members, clusters, ["root"], "inner").unionByName(
        clusters.withColumn("node", F.col("root"))
    )
    accounts = claims.select("user_email").distinct()
    return accounts.join(linked, F.col("user_email") == F.col("node"), "left").select(
        "user_email",
        F.coalesce("root", "user_email").alias("cluster_email"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def _slice_width(user_sessions: DataFrame, lifetime: timedelta) -> Column:
    """Return the time slice width for the row's requester, in microseconds.

    By default a slice covers at least ``lifetime``, so a session appears in at most two slices.
    Requesters with the most sessions get one-minute slices to keep their session arrays small.
    """
    session_counts = (
        user_sessions.groupBy("requester")
        .count()
        .filter(F.col("count") > _SESSION_COUNT_THRESHOLD)
    )
    is_hot = may_be_hot_key_from_totals(
        session_counts, ["requester"], "count", HOT_KEY_SHARE
    )
    hot_width = timedelta(minutes=1)
    default_width = max(lifetime, BUCKET_WIDTH)
    return F.when(is_hot, to_micros(hot_width)).otherwise(to_micros(default_width))


def _starts_by_slice(user_sessions: DataFrame, width: Column) -> DataFrame:
    """Collect a sorted array of the ``sessions`` that start in each time slice, per requester."""
    start = F.unix_micros("created_at")
    sessions = F.sort_array(
        F.collect_list(F.struct(start.alias("start"), "id", "session_id"))
    )
    start_slice = floor_div(start, width).alias("own_slice")
    return user_sessions.groupBy("requester", start_slice).agg(
        sessions.alias("sessions")
    )


def _open_sessions(
    session_starts: DataFrame, width: Column, lifetime: timedelta
) -> DataFrame:
    """List candidate sessions per requester and slice: the latest prior one, then any new ones."""
    requester_window = Window.partitionBy("requester").orderBy("own_slice")
    expiry_slice = floor_div(F.col("last.start") + to_micros(lifetime), width)
    with_previous = F.when(F.isnull("earlier"), F.col("sessions")).otherwise(
        F.concat(F.array("earlier"), "sessions")
    )
    candidates = F.when(F.col("slice") == F.col("own_slice"), with_previous).otherwise(
        F.array("last")
    )
    return (
        session_starts.withColumn("last", F.element_at("sessions", -1))
        .withColumns(
            {
                "earlier": F.lag("last").over(requester_window),
                "last_slice": F.least(
                    expiry_slice, F.lead("own_slice").over(requester_window) - 1
                ),
            }
        )
        .withColumn("slice", F.explode(F.sequence("own_slice", "last_slice")))
        .select("requester", "slice", candidates.alias("sessions"))
    )
