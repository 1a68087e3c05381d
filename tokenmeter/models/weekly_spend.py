"""Forecast each user's spend for the next week and the risk of exceeding their weekly limit.

Both models train on rolling forecast origins. Each user's features are computed as of the cutoff
and as of the start of every earlier week, for which the label is already known. To account for
drift, a training example's weight halves every ``half_life_weeks``. No data from the cutoff onward
leaks into a model.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenmeter.functions.arithmetic import floor_div, sum_or_zero
from tokenmeter.functions.money import sum_dollars
from tokenmeter.functions.periods import WEEKLY
from tokenmeter.functions.utc import end_of_day
from tokenmeter.operators.budgets import with_limits
from tokenmeter.operators.costs import daily_costs
from tokenmeter.sources.folders import checkpointed

# Only users active within RECENT_WEEKS get a forecast; features look back up to HISTORY_WEEKS.
RECENT_WEEKS, HISTORY_WEEKS = 4, 12

HALF_LIFE_WEEKS = 2.0

# Minimal regularization to keep the fit well defined under collinearity or perfect separation.
_RIDGE_PENALTY = 1e-3


def weekly_histories(usage: DataFrame, prices: DataFrame, cutoff: date) -> DataFrame:
    """Aggregate daily costs per recently active user and ``origin`` (weeks before the cutoff).

    ``actual_cost`` is the spend in the week starting at the origin; all other aggregates use only
    earlier data. ``logged_weeks`` is the number of weeks the log covers before the origin.
    """
    horizon_end = end_of_day(cutoff + timedelta(days=6))
    weeks_ago = floor_div(F.datediff(F.lit(cutoff), "usage_date") - 1, 7)
    weekly_costs = checkpointed(
        daily_costs(usage.filter(F.col("event_time") <= horizon_end), prices)
        .groupBy("requester", weeks_ago.alias("weeks_ago"))
        .agg(F.sum("dollar_cost").alias("cost"), F.count("*").alias("days"))
    )
    lag_weeks = F.col("weeks_ago") - F.col("origin")

    def in_last_weeks(weeks: int, column: str) -> Column:
        return F.when(lag_weeks.between(0, weeks - 1), F.col(column))

    origins = F.sequence(F.col("weeks_ago") - HISTORY_WEEKS + 1, F.col("weeks_ago") + 1)
    first_week = weekly_costs.agg(F.max("weeks_ago")).scalar()
    histories = (
        weekly_costs.withColumn("origin", F.explode(origins))
        .filter(F.col("origin") >= 0)
        .groupBy("requester", "origin")
        .agg(
            sum_dollars(in_last_weeks(1, "cost")).alias("last_week_cost"),
            sum_dollars(F.when(lag_weeks == -1, F.col("cost"))).alias("actual_cost"),
            sum_dollars(in_last_weeks(RECENT_WEEKS, "cost")).alias("recent_cost"),
            sum_dollars(in_last_weeks(HISTORY_WEEKS, "cost")).alias("history_cost"),
            sum_or_zero(in_last_weeks(RECENT_WEEKS, "days")).alias("recent_days"),
            sum_or_zero(in_last_weeks(HISTORY_WEEKS, "days")).alias("history_days"),
            (F.min(in_last_weeks(RECENT_WEEKS, "weeks_ago")) - F.col("origin")).alias(
                "idle_weeks"
            ),
        )
        .withColumn("logged_weeks", first_week - F.col("origin") + 1)
    )
    return checkpointed(histories.filter(F.col("recent_days") > 0))


def forecast_spend(
    histories: DataFrame, half_life_weeks: float = HALF_LIFE_WEEKS
) -> DataFrame:
    """Return each user's ``forecast_cost`` and actual cost for the week starting at the cutoff.

    Fits a linear regression on past spend. Heavy spenders have higher variance and are downweighted
    so they do not dominate the fit. Falls back to the recent weekly mean without training data.
    """
    recent_mean, history_mean = _weekly_means()
    features = [
        _non_negative_dollars("last_week_cost"),
        recent_mean,
        history_mean,
        F.col("idle_weeks"),
    ]
    weight = _recency_weight(half_life_weeks) / (1 + recent_mean + history_mean)
    train_df, scoring_df = _split_train_and_scoring(
        histories, features, _non_negative_dollars("actual_cost"), weight
    )
    if train_df.isEmpty():
        predictions = scoring_df.withColumn("prediction", recent_mean)
    else:
        regressor = LinearRegression(
            weightCol="weight", regParam=_RIDGE_PENALTY, solver="normal"
        )
        predictions = regressor.fit(train_df).transform(scoring_df)
    forecast = F.greatest("prediction", F.lit(0.0)).alias("forecast_cost")
    return predictions.select("requester", "last_week_cost", "actual_cost", forecast)


def budget_breach_risk(
    histories: DataFrame,
    configs: DataFrame,
    defaults: DataFrame,
    half_life_weeks: float = HALF_LIFE_WEEKS,
) -> DataFrame:
    """Predict the probability that each user with a positive weekly limit exceeds it next week.

    Fits a logistic regression on past spend relative to the limit and on regularity of usage.
    Without training data, the risk is 1 if the last week exceeded the limit and 0 otherwise.
    """
    limit = F.col("dollar_limit")
    histories_with_limits = (
        with_limits(histories, "requester", configs, defaults)
        .withColumnRenamed(WEEKLY.limit_column, "dollar_limit")
        .filter(limit > 0)
        .withColumn("breached", F.col("actual_cost") > limit)
    )

    def log_ratio_to_limit(dollars: Column) -> Column:
        return F.log(0.01 + dollars / limit)

    features = [
        log_ratio_to_limit(_non_negative_dollars("last_week_cost")),
        *map(log_ratio_to_limit, _weekly_means()),
        log_ratio_to_limit(
            _non_negative_dollars("history_cost") / F.col("history_days")
        ),
        F.log("recent_days"),
        F.col("idle_weeks"),
    ]
    weight = _recency_weight(half_life_weeks)
    train_df, scoring_df = _split_train_and_scoring(
        checkpointed(histories_with_limits), features, F.col("breached"), weight
    )
    if train_df.isEmpty():
        predictions = scoring_df.withColumn(
            "risk", (F.col("last_week_cost") > limit).cast("double")
        )
    else:
        classifier = LogisticRegression(
            family="binomial", weightCol="weight", regParam=_RIDGE_PENALTY, tol=1e-4
        )
        model = classifier.fit(train_df)
        predictions = model.transform(scoring_df).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    return predictions.select("requester", "dollar_limit", "breached", "risk")


def _split_train_and_scoring(
    histories: DataFrame, features: Sequence[Column], label: Column, weight: Column
) -> tuple[DataFrame, DataFrame]:
    """Split into labeled training rows (past origins) and unlabeled scoring rows (the cutoff)."""
    vector = array_to_vector(F.array(*(feature.cast("double") for feature in features)))
    features_df = histories.withColumns({"features": vector, "weight": weight})
    train_df = features_df.filter(F.col("origin") > 0).withColumn(
        "label", label.cast("double")
    )
    return train_df, features_df.filter(F.col("origin") == 0)


def _recency_weight(half_life_weeks: float) -> Column:
    return F.pow(F.lit(0.5), F.col("origin") / half_life_weeks)


def _weekly_means() -> list[Column]:
    """Return the recent and long-term mean weekly cost, counting only weeks the log covers."""
    lookbacks = {"recent_cost": RECENT_WEEKS, "history_cost": HISTORY_WEEKS}
    return [
        _non_negative_dollars(name) / F.least("logged_weeks", F.lit(weeks))
        for name, weeks in lookbacks.items()
    ]


def _non_negative_dollars(column: str) -> Column:
    return F.greatest(F.col(column).cast("double"), F.lit(0.0))
