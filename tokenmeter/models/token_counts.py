"""Impute missing token counts from text length or from a user's request history."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenmeter.functions.text import estimate_token_count
from tokenmeter.functions.utc import as_utc
from tokenmeter.operators.fallback import PAYLOAD_COLUMNS
from tokenmeter.operators.skew import salted_join
from tokenmeter.sources.folders import checkpointed

# Prior weight per level, from coarsest to finest: the request count at which a level's own mean
# has the same weight as the previous level's estimate.
_PRIOR_REQUESTS = {"overall": 0, "endpoint": 20, "user": 2, "pair": 50}

_SUM_COLUMNS = ("input_count", "input_sum", "output_count", "output_sum")


def token_estimator_fit(serving: DataFrame) -> DataFrame:
    """Fit and evaluate a least-squares regression of ln(tokens) on ln(text length) per side.

    ``fit_error`` and ``rule_error`` are the mean absolute errors of the regression and of the
    ``estimate_token_count`` heuristic. The texts are read once; both passes use only their lengths.
    """
    side_structs = [
        F.struct(
            F.lit(side).alias("side"),
            F.length(text_column).alias("length"),
            F.col(f"{side}_token_count").alias("tokens"),
        )
        for side, text_column in PAYLOAD_COLUMNS.items()
    ]
    length, tokens = F.col("length"), F.col("tokens")
    unpivoted = serving.select(F.inline(F.array(*side_structs)))
    samples = checkpointed(unpivoted.filter((length > 0) & (tokens > 0)))
    coefficients = (
        samples.groupBy("side")
        .agg(
            F.count("*").alias("sample_count"),
            F.regr_slope(F.log(tokens), F.log(length)).alias("slope"),
            F.regr_intercept(F.log(tokens), F.log(length)).alias("intercept"),
            (F.min(length) < F.max(length)).alias("is_determined"),
        )
        .filter("is_determined")
    )
    predicted_tokens = F.exp(F.col("intercept") + F.col("slope") * F.log(length))
    # Safe to broadcast: there is at most one row of coefficients per side.
    return (
        samples.join(F.broadcast(coefficients), "side")
        .groupBy("side", "sample_count", "slope", "intercept")
        .agg(
            F.avg(F.abs(tokens - predicted_tokens)).alias("fit_error"),
            F.avg(F.abs(tokens - estimate_token_count(length))).alias("rule_error"),
        )
    )


def impute_output_tokens(usage: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict ``estimated_output`` for requests at or after ``cutoff``, training on earlier ones.

    On a log scale, the estimate is the smoothed mean output of the user-endpoint pair, adjusted in
    proportion to the deviation of the request's input from the pair's smoothed mean input.
    """
    is_train = F.col("event_time") < as_utc(cutoff)
    requests = usage.withColumn("pair", F.struct("requester", "endpoint_name"))
    scored = salted_join(
        requests.filter(~is_train),
        _fit_hierarchical_means(requests, is_train),
        ["pair"],
        "left",
    )
    input_deviation = F.zeroifnull(_log_tokens("input_tokens") - F.col("usual_input"))
    estimate = F.expm1(F.col("usual_output") + F.col("slope") * input_deviation)
    return scored.select(
        "request_id",
        "requester",
        "endpoint_name",
        "event_time",
        "output_tokens",
        F.greatest(F.least(estimate, "largest_output"), F.lit(0.0)).alias(
            "estimated_output"
        ),
    )


def _fit_hierarchical_means(requests: DataFrame, is_train: Column) -> DataFrame:
    """Fit model parameters for every user-endpoint pair, including those with no training data.

    A pair with few requests is shrunk toward its user's mean, which is shrunk toward the endpoint
    mean, which in turn is shrunk toward the global mean.
    """
    log_output = F.when(is_train, _log_tokens("output_tokens"))
    log_input = F.when(log_output.isNotNull(), _log_tokens("input_tokens"))
    pair_stats = checkpointed(
        requests.groupBy("requester", "endpoint_name").agg(
            F.count(log_input).alias("input_count"),
            F.sum(log_input).alias("input_sum"),
            F.count(log_output).alias("output_count"),
            F.sum(log_output).alias("output_sum"),
            F.regr_sxy(log_output, log_input).alias("covariation"),
            F.regr_sxx(log_output, log_input).alias("variation"),
            F.max(log_output).alias("largest"),
        )
    )
    totals = F.struct(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
    # Adding 1 to the denominator regularizes the slope toward 0 when input variance is low.
    slope = F.zeroifnull(F.sum("covariation") / (F.sum("variation") + 1))
    global_stats = totals.withField("slope", slope).withField(
        "largest", F.max("largest")
    )
    user_window = Window.partitionBy("requester")
    # Wrap the endpoint in a struct to make the join key null-safe.
    keyed_pairs = pair_stats.withColumn("endpoint_key", F.struct("endpoint_name"))
    endpoint_stats = keyed_pairs.groupBy("endpoint_key").agg(totals.alias("endpoint"))
    level_stats = salted_join(
        keyed_pairs, endpoint_stats, ["endpoint_key"], "inner"
    ).withColumns(
        {
            "overall": pair_stats.agg(global_stats).scalar(),
            "user": F.struct(
                *(F.sum(name).over(user_window).alias(name) for name in _SUM_COLUMNS)
            ),
            "pair": F.struct(*_SUM_COLUMNS),
        }
    )
    return level_stats.select(
        F.struct("requester", "endpoint_name").alias("pair"),
        _shrunk_mean("input").alias("usual_input"),
        _shrunk_mean("output").alias("usual_output"),
        "overall.slope",
        F.expm1("overall.largest").alias("largest_output"),
    )


def _shrunk_mean(side: str) -> Column:
    mean = F.lit(0.0)
    for level, prior_weight in _PRIOR_REQUESTS.items():
        total = F.col(f"{level}.{side}_sum")
        count = F.col(f"{level}.{side}_count")
        mean = (F.zeroifnull(total) + mean * prior_weight) / F.greatest(
            count + prior_weight, F.lit(1)
        )
    return mean


def _log_tokens(column: str) -> Column:
    return F.when(F.col(column) >= 0, F.log1p(column))
