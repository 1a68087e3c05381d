"""Cluster users with similar usage into segments, as a basis for budget tiers."""

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenmeter.functions.text import is_named
from tokenmeter.functions.utc import as_utc, utc_date
from tokenmeter.operators.usage import filter_lookback
from tokenmeter.sources.folders import checkpointed

PROFILE_COLUMNS = ("request_count", "active_days", "mean_input", "mean_output")


def usage_profiles(usage: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each named user's request count, active days and mean tokens in the lookback window.

    Null and negative token counts are treated as 0. The window's dates fit in a 64-bit mask,
    so distinct days can be counted without a second shuffle.
    """
    days_ago = F.datediff(F.lit(as_utc(as_of).date()), utc_date("event_time"))
    day_bit = F.call_function("shiftleft", F.lit(1).cast("long"), days_ago)
    return (
        filter_lookback(usage, as_of)
        .filter(is_named(F.col("requester")))
        .groupBy("requester")
        .agg(
            F.count("*").alias("request_count"),
            F.bit_count(F.bit_or(day_bit)).cast("long").alias("active_days"),
            F.avg(F.greatest("input_tokens", F.lit(0))).alias("mean_input"),
            F.avg(F.greatest("output_tokens", F.lit(0))).alias("mean_output"),
        )
    )


def usage_segments(
    profiles: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Add a ``segment`` to ``usage_profiles`` using k-means on standardized log features.

    Segments are numbered in ascending order of request count so they can be used as tiers.
    """
    profiles = checkpointed(profiles)
    if profiles.select(*PROFILE_COLUMNS).distinct().limit(2).count() < 2:
        return profiles.withColumn("segment", F.lit(0))
    log_features = F.array(*map(F.log1p, PROFILE_COLUMNS))
    vectorized = profiles.withColumn("logs", array_to_vector(log_features))
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    k_means = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01)
    model = Pipeline(stages=[scaler, k_means]).fit(vectorized)
    centroid_requests = [center[0] for center in model.stages[-1].clusterCenters()]
    sorted_clusters = sorted(
        range(len(centroid_requests)), key=centroid_requests.__getitem__
    )
    segment = (
        F.array_position(F.lit(sorted_clusters), F.col("prediction")).cast("int") - 1
    )
    return model.transform(vectorized).select(
        *profiles.columns, segment.alias("segment")
    )
