"""Historical views derived from the audit log: budget versions, warning episodes and audit gaps."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokenmeter.functions.arithmetic import floor_div, sum_or_zero
from tokenmeter.functions.limits import is_limit_violated
from tokenmeter.functions.money import MONEY
from tokenmeter.functions.periods import DAILY, LIMIT_COLUMNS, PERIODS
from tokenmeter.functions.text import json_field
from tokenmeter.functions.utc import to_micros, time_bucket, utc_date
from tokenmeter.operators.audit import ADD_WARNING, AUTO_ASSIGN_BUDGET
from tokenmeter.operators.requests import DELETE_BUDGET, RESOLVE_WARNING, SAVE_BUDGET
from tokenmeter.operators.skew import with_skew_safe_windows, salted_join

# State of the user-level budget after each audit action.
_BUDGET_STATES = {
    SAVE_BUDGET: "custom",
    AUTO_ASSIGN_BUDGET: "default",
    DELETE_BUDGET: "deleted",
}

_WARNING_KEY = ("user_id", "reason")


def recent_audit(audit_log: DataFrame, count: int = 100) -> DataFrame:
    """Return the latest ``count`` entries with row numbers, breaking ties by descending ID."""
    sort_order = [F.desc("created_at"), F.desc("id")]
    latest_entries = audit_log.orderBy(*sort_order).limit(count)
    return latest_entries.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("position"), "*"
    )


def cycle_entry_details(audit_log: DataFrame) -> DataFrame:
    """Extract the JSON ``details`` fields written by the cycles into columns."""
    return audit_log.select(
        "action",
        "user_id",
        json_field("details", "reason").alias("reason"),
        json_field("details", "usage", MONEY).alias("dollar_usage"),
        json_field("details", "limit", MONEY).alias("dollar_limit"),
        json_field("details", "source").alias("source"),
        "created_at",
    )


def budget_history(audit_log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of user-level budgets. Current rows have a null ``valid_to``."""
    versions = with_skew_safe_windows(
        _budget_changes(audit_log),
        keys=["user_id"],
        order=["valid_from", "audit_id"],
        running={"version_number": F.lit(1)},
        following={"valid_to": F.col("valid_from")},
    )
    return versions.select(
        "audit_id",
        "user_id",
        F.col("version_number").cast("int"),
        "budget_state",
        "valid_from",
        "valid_to",
        *LIMIT_COLUMNS,
    )


def historical_limit_breaches(
    daily_spend: DataFrame, audit_log: DataFrame, defaults: DataFrame
) -> DataFrame:
    """Return the ``daily_costs`` rows that violated the daily limit in effect at end of day.

    ``warned`` indicates whether the user received any warning that day. Only the latest budget
    change per day is kept, so a user's window partition has at most two rows per date.
    """
    version = F.struct("budget_state", DAILY.limit_column)
    end_of_day_versions = (
        _budget_changes(audit_log)
        .groupBy(
            F.col("user_id").alias("requester"),
            utc_date("valid_from").alias("usage_date"),
        )
        .agg(F.max_by(version, F.struct("valid_from", "audit_id")).alias("version"))
    )
    forward_fill_window = Window.partitionBy("requester").orderBy(
        "usage_date", F.isnull("version")
    )
    is_custom = F.col("version.budget_state") == "custom"
    limit = F.when(is_custom, F.col("version")[DAILY.limit_column]).otherwise(
        F.col("default")
    )
    last_saved_on = defaults.agg(F.max(utc_date("updated_at"))).scalar()
    breaches = (
        daily_spend.unionByName(end_of_day_versions, allowMissingColumns=True)
        .withColumn(
            "version", F.last("version", ignorenulls=True).over(forward_fill_window)
        )
        .filter(F.col("dollar_cost").isNotNull())
        .withColumn("default_date", F.least("usage_date", last_saved_on))
        .join(_default_by_date(defaults), "default_date", "left")
        .select(
            "requester",
            "usage_date",
            "dollar_cost",
            limit.alias("dollar_limit"),
            F.when(is_custom, "custom").otherwise("default").alias("limit_source"),
        )
        .filter(is_limit_violated(F.col("dollar_cost"), F.col("dollar_limit")))
    )
    warned_days = (
        audit_log.filter(F.col("action") == ADD_WARNING)
        .groupBy(
            F.col("user_id").alias("requester"),
            utc_date("created_at").alias("usage_date"),
        )
        .agg(F.lit(True).alias("warned"))
    )
    return breaches.join(warned_days, ["requester", "usage_date"], "left").fillna(
        False, ["warned"]
    )


def warning_episodes(audit_log: DataFrame, warnings: DataFrame) -> DataFrame:
    """Pair each audited warning with its next resolution, numbered per user and reason."""
    is_raise_event = F.isnull("resolution")
    outcome = F.when(~is_raise_event, F.struct("created_at", "resolution"))
    events = with_skew_safe_windows(
        _warning_events(audit_log, warnings),
        keys=_WARNING_KEY,
        order=["created_at", "audit_id"],
        running={"episode_number": is_raise_event.cast("int")},
        following={"outcome": outcome},
    )
    open_micros = F.unix_micros("outcome.created_at") - F.unix_micros("created_at")
    return events.filter(is_raise_event).select(
        "audit_id",
        *_WARNING_KEY,
        F.col("episode_number").cast("int"),
        F.col("created_at").alias("raised_at"),
        F.col("outcome.created_at").alias("resolved_at"),
        "outcome.resolution",
        floor_div(open_micros, to_micros(timedelta(seconds=1))).alias("open_seconds"),
    )


def warning_audit_gaps(
    warnings: DataFrame,
    audit_log: DataFrame,
    tolerance: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Return warnings without exactly one audit entry within ``tolerance`` after being raised.

    The join key includes a time bucket to spread each user's entries across tasks.
    """
    entry_counts = (
        audit_log.filter(F.col("action") == ADD_WARNING)
        .groupBy(
            "user_id", json_field("details", "reason").alias("reason"), "created_at"
        )
        .agg(F.count("*").alias("entries"))
        .withColumn("slice", time_bucket("created_at", tolerance))
    )
    first_bucket = time_bucket("enforced_at", tolerance)
    delay_micros = F.unix_micros("created_at") - F.unix_micros("enforced_at")
    matching_entries = F.when(
        (delay_micros >= 0) & (delay_micros < to_micros(tolerance)), F.col("entries")
    )
    return (
        warnings.withColumn("slice", F.explode(F.array(first_bucket, first_bucket + 1)))
        .join(entry_counts, [*_WARNING_KEY, "slice"], "left")
        .groupBy("id", *_WARNING_KEY, "enforced_at")
        .agg(sum_or_zero(matching_entries).alias("entry_count"))
        .filter(F.col("entry_count") != 1)
    )


def _budget_changes(audit_log: DataFrame) -> DataFrame:
    action = F.col("action")
    budget_state = F.coalesce(
        *(F.when(action == name, state) for name, state in _BUDGET_STATES.items())
    )
    saved_details = F.when(action == SAVE_BUDGET, F.col("details"))
    return audit_log.filter(
        action.isin(*_BUDGET_STATES) & F.isnotnull("user_id")
    ).select(
        F.col("id").alias("audit_id"),
        "user_id",
        budget_state.alias("budget_state"),
        F.col("created_at").alias("valid_from"),
        *(
            json_field(saved_details, period.name, MONEY).alias(period.limit_column)
            for period in PERIODS
        ),
    )


def _default_by_date(defaults: DataFrame) -> DataFrame:
    """Return the end-of-day ``default`` daily limit for each date from the first save to the last.

    The unpartitioned window has one row per date, so its size is bounded by the date range.
    """
    per_date = defaults.groupBy(utc_date("updated_at").alias("saved_on")).agg(
        F.max(F.struct("id", DAILY.limit_column)).alias("saved")
    )
    date_window = Window.orderBy("saved_on")
    last_date = F.coalesce(
        F.date_sub(F.lead("saved_on").over(date_window), 1), "saved_on"
    )
    effective_limit = F.max("saved").over(date_window)[DAILY.limit_column]
    date_ranges = per_date.withColumns(
        {"last_date": last_date, "default": effective_limit}
    )
    dates = F.explode(F.sequence("saved_on", "last_date"))
    return date_ranges.select(dates.alias("default_date"), "default")


def _warning_events(audit_log: DataFrame, warnings: DataFrame) -> DataFrame:
    """Return raise and resolve events with user and reason. ``resolution`` is null for raises."""
    entries = audit_log.withColumnRenamed("id", "audit_id")
    is_resolution = F.col("action") == RESOLVE_WARNING
    automatic_events = entries.filter(
        F.col("action").isin(ADD_WARNING, RESOLVE_WARNING)
    ).select(
        "audit_id",
        "created_at",
        F.when(is_resolution, "expiry").alias("resolution"),
        "user_id",
        json_field("details", "reason").alias("reason"),
    )
    manual_entries = entries.filter(is_resolution & F.isnull("user_id")).select(
        "audit_id",
        "created_at",
        F.lit("manual").alias("resolution"),
        json_field("details", "warning_id", "long").alias("id"),
    )
    manual_events = salted_join(
        manual_entries, warnings.select("id", *_WARNING_KEY), ["id"], "inner"
    ).drop("id")
    return automatic_events.dropna(subset=list(_WARNING_KEY)).unionByName(manual_events)
