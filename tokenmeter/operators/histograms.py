"""Merge histogram points from ``otel_points`` into one distribution per user and metric."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenmeter.functions.arithmetic import is_finite
from tokenmeter.operators.points import CUMULATIVE, DELTA
from tokenmeter.operators.skew import with_skew_safe_windows, with_group_minimum
from tokenmeter.operators.telemetry import SERIES_COLUMNS, with_owner
from tokenmeter.sources.folders import checkpointed

_OWNER_AND_METRIC = ("user_email", "name")

# Maximum useful shift for a 64-bit index. The JVM would wrap larger shift distances.
_LONGEST_SHIFT = 63


def histogram_percentiles(
    points: DataFrame, mappings: DataFrame, percents: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute percentiles per user and metric across histograms whose bounds may differ.

    Observations are assigned to their bucket's upper bound, so percentiles are never
    underestimated. A percentile in the overflow bucket is null. Malformed points are dropped.
    """
    is_well_formed = (
        F.forall("explicit_bounds", is_finite)
        & F.forall("bucket_counts", lambda count: count >= 0)
        & (F.array_size("bucket_counts") == F.array_size("explicit_bounds") + 1)
    )
    contributing_points = _select_contributing_points(
        points.filter(is_well_formed), ["explicit_bounds", "bucket_counts"]
    )
    buckets = F.arrays_zip(
        F.array_append("explicit_bounds", float("inf")).alias("bound"),
        F.col("bucket_counts").alias("count"),
    )
    bucket_counts = contributing_points.select(
        "session_id", "name", F.inline(buckets)
    ).filter(F.col("count") > 0)
    cumulative_counts = with_skew_safe_windows(
        _counts_by_owner(bucket_counts, mappings, ["bound"]),
        keys=_OWNER_AND_METRIC,
        order=["bound"],
        running={"at_or_below": F.col("count")},
        totals={"observations": F.col("count")},
    )

    def percentile(percent: int) -> Column:
        is_reached = F.col("at_or_below") * 100 >= F.col("observations") * percent
        return F.min(F.when(is_reached & is_finite(F.col("bound")), F.col("bound")))

    return cumulative_counts.groupBy(*_OWNER_AND_METRIC, "observations").agg(
        *(percentile(percent).alias(f"p{percent}") for percent in percents)
    )


def exponential_histogram_merge(points: DataFrame, mappings: DataFrame) -> DataFrame:
    """Merge histograms per user and metric at their coarsest scale, returning non-empty buckets.

    Downscaling by one combines pairs of adjacent buckets, so the merge is exact.
    """
    contributing_points = _select_contributing_points(
        points.filter(F.isnotnull("scale")),
        ["scale", "zero_count", "positive_bucket", "negative_bucket"],
    )
    # Emit a zero bucket for every point so that empty points still affect the merged scale.
    zero_bucket = F.struct(
        F.lit(0).alias("offset"), F.array("zero_count").alias("bucket_counts")
    )
    buckets_by_sign = F.create_map(
        *(F.lit("zero"), zero_bucket),
        *(F.lit("positive"), F.col("positive_bucket")),
        *(F.lit("negative"), F.col("negative_bucket")),
    )
    bucket_counts = (
        contributing_points.select(
            "session_id",
            "name",
            "scale",
            F.explode(buckets_by_sign).alias("side", "buckets"),
        )
        .select("*", F.posexplode("buckets.bucket_counts").alias("place", "count"))
        .withColumn(
            "index", F.zeroifnull("buckets.offset").cast("long") + F.col("place")
        )
    )
    bucket_keys = ["scale", "side", "index"]
    counts_with_scale = with_group_minimum(
        checkpointed(_counts_by_owner(bucket_counts, mappings, bucket_keys)),
        keys=_OWNER_AND_METRIC,
        value="scale",
        spread_by=bucket_keys,
        name="merged_scale",
    )
    scale_delta = F.least(
        F.col("scale").cast("long") - F.col("merged_scale"), F.lit(_LONGEST_SHIFT)
    )
    merged_index = F.call_function(
        "shiftright", F.col("index"), scale_delta.cast("int")
    )
    return (
        counts_with_scale.withColumn("bucket_index", merged_index)
        .groupBy(*_OWNER_AND_METRIC, "side", "bucket_index", "merged_scale")
        .agg(F.sum("count").alias("observations"))
        .filter(F.col("observations") > 0)
    )


def _select_contributing_points(
    points: DataFrame, payload_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate points, keeping all delta points and each cumulative series' latest points."""
    timestamped = points.filter(F.isnotnull("point_time"))
    deduplicated = checkpointed(
        timestamped.select(*SERIES_COLUMNS, "point_time", *payload_cols).distinct()
    )
    latest_times = (
        deduplicated.filter(F.col("temporality") == CUMULATIVE)
        .groupBy("series_id")
        .agg(F.max("point_time").alias("point_time"))
    )
    latest_cumulative = deduplicated.join(
        latest_times, ["series_id", "point_time"], "left_semi"
    )
    return deduplicated.filter(F.col("temporality") == DELTA).unionByName(
        latest_cumulative
    )


def _counts_by_owner(
    bucket_counts: DataFrame, mappings: DataFrame, bucket_keys: Sequence[str]
) -> DataFrame:
    total = F.sum("count").alias("count")
    per_session = bucket_counts.groupBy("session_id", "name", *bucket_keys).agg(total)
    return (
        with_owner(per_session, mappings)
        .groupBy(*_OWNER_AND_METRIC, *bucket_keys)
        .agg(total)
    )
