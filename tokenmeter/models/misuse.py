"""Detect anomalous daily account behavior, such as from a leaked token or a runaway script.

An account's baseline is learned from its previous active days, weighted equally regardless of
request volume. Accounts with little history are smoothed toward the global baseline.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenmeter.functions.text import is_named
from tokenmeter.functions.utc import utc_date, utc_hour
from tokenmeter.operators.skew import salted_join
from tokenmeter.operators.usage import with_usage_date
from tokenmeter.sources.folders import checkpointed

_BEHAVIOR_FEATURES = ("hour", "endpoint", "size")
SIGNALS = (*_BEHAVIOR_FEATURES, "volume", "session")

# Weight of the global prior, in days of an account's own history.
_PRIOR_DAYS = 1.0

# The score is halved for an account with this many days of history, and is 0 with no history.
_HALF_CONFIDENCE_DAYS = 3

# Small samples are noisy, so the divergence is halved for a day with this many requests.
_HALF_EVIDENCE_REQUESTS = 10

# Session registration is known to fail silently, so a missing session alone must not produce a high
# score. Its contribution is capped at this many standard deviations.
_MAX_SESSION_EXCESS = 2.0

_USER_DAY_KEY = ("requester", "usage_date")


def account_misuse_scores(usage: DataFrame, mappings: DataFrame) -> DataFrame:
    """Compute a non-negative ``misuse_score`` for each named account and active day.

    The five ``*_surprise`` columns measure unusual hours, endpoints and request sizes, elevated
    request volume, and a missing session on an account that usually registers one. Each is
    converted to a z-score across all days with history. The score combines the positive z-scores,
    and ``top_signal`` names the largest.
    """
    daily_signals = checkpointed(
        _with_daily_signals(_behavior_divergences(usage), mappings)
    )
    signal_stats = daily_signals.filter(F.col("history_days") > 0).agg(
        F.struct(
            *(
                _mean_and_stddev(f"{signal}_surprise").alias(signal)
                for signal in SIGNALS
            )
        )
    )

    def clipped_z_score(signal: str) -> Column:
        stats = F.col("norms")[signal]
        z_score = F.try_divide(
            F.col(f"{signal}_surprise") - stats["mean"], stats["spread"]
        )
        non_negative = F.greatest(z_score, F.lit(0.0))
        return (
            F.least(non_negative, F.lit(_MAX_SESSION_EXCESS))
            if signal == "session"
            else non_negative
        )

    confidence = F.col("history_days") / (F.col("history_days") + _HALF_CONFIDENCE_DAYS)
    score = confidence * F.sqrt(sum(clipped_z_score(signal) ** 2 for signal in SIGNALS))
    top_signal = F.greatest(
        *(
            F.struct(clipped_z_score(signal).alias("by"), F.lit(signal).alias("signal"))
            for signal in SIGNALS
        )
    )
    return daily_signals.withColumn("norms", signal_stats.scalar()).select(
        *daily_signals.columns,
        score.alias("misuse_score"),
        F.when(score > 0, top_signal["signal"]).alias("top_signal"),
    )


def _behavior_divergences(usage: DataFrame) -> DataFrame:
    """Compute the Kullback-Leibler divergence from the baseline per account, day and feature."""
    distributions = checkpointed(_daily_distributions(usage))
    day_count = distributions.agg(F.sum("share") / len(_BEHAVIOR_FEATURES)).scalar()
    global_shares = (
        distributions.groupBy("habit", "value")
        .agg(F.sum("share").alias("common_share"))
        .withColumn("common_share", F.col("common_share") / day_count)
    )
    baseline_share = (F.col("earlier_shares") + _PRIOR_DAYS * F.col("common_share")) / (
        F.col("history_days") + _PRIOR_DAYS
    )
    evidence_weight = F.col("request_count") / (
        F.col("request_count") + _HALF_EVIDENCE_REQUESTS
    )
    divergence = (
        evidence_weight * F.col("share") * F.log(F.col("share") / baseline_share)
    )
    divergence_aggs = [
        F.sum(F.when(F.col("habit") == feature, divergence)).alias(
            f"{feature}_surprise"
        )
        for feature in _BEHAVIOR_FEATURES
    ]
    joined = salted_join(distributions, global_shares, ["habit", "value"], "inner")
    return joined.groupBy(*_USER_DAY_KEY, "request_count", "history_days").agg(
        *divergence_aggs
    )


def _daily_distributions(usage: DataFrame) -> DataFrame:
    """Compute each account's daily request shares by hour, endpoint and size bucket.

    ``earlier_shares`` is the cumulative sum of each share over the account's previous days.
    """
    size_bucket = F.floor(F.log2(F.greatest("total_tokens", F.lit(1))))
    values = [utc_hour("event_time"), F.xxhash64("endpoint_name"), size_bucket]
    feature_map = F.map_from_arrays(F.lit(list(_BEHAVIOR_FEATURES)), F.array(*values))
    counts = (
        with_usage_date(usage)
        .filter(is_named(F.col("requester")))
        .select(*_USER_DAY_KEY, F.explode(feature_map).alias("habit", "value"))
        .groupBy(*_USER_DAY_KEY, "habit", "value")
        .count()
    )
    account_window = Window.partitionBy("requester").orderBy("usage_date")
    value_window = Window.partitionBy("requester", "habit", "value").orderBy(
        "usage_date"
    )
    history_window = value_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        counts.repartition("requester")
        .withColumn("history_days", F.dense_rank().over(account_window) - 1)
        .withColumn(
            "request_count",
            F.sum("count").over(Window.partitionBy(*_USER_DAY_KEY, "habit")),
        )
        .withColumn("share", F.col("count") / F.col("request_count"))
        .withColumn("earlier_shares", F.zeroifnull(F.sum("share").over(history_window)))
    )


def _with_daily_signals(account_days: DataFrame, mappings: DataFrame) -> DataFrame:
    session_days = mappings.groupBy(
        F.col("user_email").alias("requester"),
        utc_date("created_at").alias("usage_date"),
    ).agg(F.lit(True).alias("has_session"))
    account_window = Window.partitionBy("requester").orderBy("usage_date")
    history_window = account_window.rowsBetween(Window.unboundedPreceding, -1)
    log_volume = F.log("request_count")
    is_missing_session = F.isnull("has_session")
    missing_rate = (F.count_if(is_missing_session).over(history_window) + 1) / (
        F.col("history_days") + 1
    )
    return account_days.join(session_days, list(_USER_DAY_KEY), "left").select(
        *account_days.columns,
        F.greatest(
            log_volume - F.avg(log_volume).over(history_window), F.lit(0.0)
        ).alias("volume_surprise"),
        F.when(is_missing_session, F.log(1 / missing_rate))
        .otherwise(0.0)
        .alias("session_surprise"),
    )


def _mean_and_stddev(column: str) -> Column:
    return F.struct(F.avg(column).alias("mean"), F.stddev_pop(column).alias("spread"))
