"""Tests for metric points, series and histograms against hand-calculated results."""

from datetime import date, timedelta

import pytest

from tests.builders import NOW
from tests.compare import collect_sorted_rows
from tokenmeter.operators.histograms import (
    exponential_histogram_merge,
    histogram_percentiles,
)
from tokenmeter.operators.points import otel_points
from tokenmeter.operators.telemetry import (
    attribute_metrics,
    counter_increments,
    user_metric_totals,
)
from tokenmeter.sources.schemas import OTEL_METRICS, SESSION_MAPPINGS


def make_metric_point(
    metric_type: str, minute: int, temporality: str = "DELTA", name: str = "m", **fields
) -> dict:
    """Build a metric point for session ``s``, ``minute`` minutes after ``NOW``."""
    point = {
        "time_unix_nano": int((NOW + timedelta(minutes=minute)).timestamp()) * 10**9,
        "attributes": {"session.id": "s"},
        "aggregation_temporality": f"AGGREGATION_TEMPORALITY_{temporality}",
        "is_monotonic": True,
    }
    return {"name": name, metric_type: point | fields}


@pytest.fixture
def analyze(frame):
    """Apply an operator to metric rows, with ``s`` as the only registered session."""
    mappings_df = frame(SESSION_MAPPINGS, {"session_id": "s", "user_email": "ann"})

    def apply_operator(operator, *rows, **options):
        return operator(otel_points(frame(OTEL_METRICS, *rows), **options), mappings_df)

    return apply_operator


def test_point_session_overrides_resource_session(analyze):
    resource = {"resource": {"attributes": {"run": "s"}}}
    rows = [
        make_metric_point("gauge", 0, attributes={"run": session_id}) | resource
        for session_id in ("other", None)
    ]
    attributed_df = analyze(attribute_metrics, *rows, session_attribute="run")
    assert collect_sorted_rows(attributed_df, "session_id", "user_email") == [
        ("other", None),
        ("s", "ann"),
    ]


def test_totals_deduplicate_points_sum_deltas_and_use_latest_cumulative_value(analyze):
    readings = [(0, 5.0), (1, 7.0), (1, 7.0), (1, 6.0)]
    rows = [
        make_metric_point("sum", minute, temporality, name=temporality, value=value)
        for temporality in ("DELTA", "CUMULATIVE")
        for minute, value in readings
    ]
    assert collect_sorted_rows(analyze(user_metric_totals, *rows)) == [
        ("ann", "CUMULATIVE", 1, 2, 7),
        ("ann", "DELTA", 1, 2, 12),
    ]


@pytest.mark.parametrize(
    ("first", "second", "series"),
    [
        ({"a": "1", "b": "2"}, {"b": "2", "a": "1"}, 1),
        (None, {}, 1),
        ({"a": None}, {"a": ""}, 2),
        ({"a": "1,b=2"}, {"a": "1", "b": "2"}, 2),
    ],
)
def test_series_are_keyed_by_attributes_regardless_of_order(
    analyze, first, second, series
):
    rows = [
        make_metric_point("gauge", 0, value=1.0, attributes=attributes)
        for attributes in (first, second)
    ]
    assert collect_sorted_rows(analyze(user_metric_totals, *rows), "total") == [
        (series,)
    ]


@pytest.mark.parametrize("nanos_apart", [100_000, 300_000_000])
def test_counter_increments_handle_many_points_in_one_hour_or_second(
    analyze, nanos_apart
):
    timestamps = [
        int(NOW.timestamp()) * 10**9 + i * nanos_apart for i in range(7 * 300)
    ]
    rows = [
        make_metric_point(
            "sum", 0, "CUMULATIVE", value=1.0 + i % 7, time_unix_nano=time
        )
        for i, time in enumerate(timestamps)
    ]
    assert collect_sorted_rows(
        analyze(counter_increments, *rows), "increase", "reset_count"
    ) == [(2100, 299)]


def test_counter_increments_span_hours_days_and_resets(analyze):
    readings = {0: 10.0, 1: 4.0, 90: 9.0, 180: 2.0, 400: 3.0}
    rows = [
        make_metric_point("sum", minute, "CUMULATIVE", value=value)
        for minute, value in readings.items()
    ]
    increments_df = analyze(counter_increments, *rows[::-1])
    assert collect_sorted_rows(
        increments_df, "point_date", "increase", "reset_count"
    ) == [
        (date(2024, 1, 25), 10 + 4 + 5 + 2, 2),
        (date(2024, 1, 26), 1, 0),
    ]


def test_percentiles_merge_different_bounds_and_use_latest_cumulative_histogram(
    analyze,
):
    rows = [
        make_metric_point(
            "histogram", 0, explicit_bounds=[10.0], bucket_counts=[50, 2]
        ),
        make_metric_point(
            "histogram", 0, "CUMULATIVE", explicit_bounds=[25.0], bucket_counts=[30, 0]
        ),
        make_metric_point(
            "histogram", 1, "CUMULATIVE", explicit_bounds=[25.0], bucket_counts=[48, 0]
        ),
        make_metric_point("histogram", 2, explicit_bounds=[1.0], bucket_counts=[1000]),
    ]
    assert collect_sorted_rows(analyze(histogram_percentiles, *rows)) == [
        ("ann", "m", 100, 10, 25, None)
    ]


def test_exponential_histogram_merge_downscales_finer_buckets(analyze):
    def make_point(minute: int, scale: int, offset: int, counts: list[int]) -> dict:
        buckets = {"offset": offset, "bucket_counts": counts}
        return make_metric_point(
            "exponential_histogram", minute, scale=scale, positive_bucket=buckets
        )

    merged_df = analyze(
        exponential_histogram_merge,
        make_point(0, 1, -1, [1, 2, 4]),
        make_point(1, 0, 0, [8]),
    )
    assert collect_sorted_rows(
        merged_df, "merged_scale", "bucket_index", "observations"
    ) == [
        (0, -1, 1),
        (0, 0, 14),
    ]
