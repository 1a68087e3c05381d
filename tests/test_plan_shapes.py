"""Tests for physical plan properties that determine report scalability."""

import re

import pytest

from tokenmeter.cli import REPORTS


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(report_name: str, condition: str = "true") -> str:
        REPORTS[report_name](spark, sample_dir("sf0.001")).filter(condition).explain(
            "formatted"
        )
        return capsys.readouterr().out

    return explain


def find_scan_nodes(plan: str, table: str) -> list[str]:
    return [node for node in plan.split("\n\n") if f"/{table}.parquet" in node]


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name",
    ["user_costs", "top_users", "usage_history", "budget_violations", "unpriced_usage"],
)
def test_usage_log_is_scanned_once_with_predicate_pushdown_and_column_pruning(
    plan_of, name
):
    (scan,) = find_scan_nodes(plan_of(name), "gateway_usage")
    assert (
        "GreaterThanOrEqual(event_time" in scan and "LessThanOrEqual(event_time" in scan
    )
    assert "destination_model" not in scan and "request_id" not in scan


@pytest.mark.parametrize(
    ("name", "column"), [("user_costs", "requester"), ("daily_usage", "user_email")]
)
def test_user_filter_is_pushed_down_to_scan(plan_of, name, column):
    (scan,) = find_scan_nodes(plan_of(name, f"{column} = 'ann'"), "gateway_usage")
    assert "EqualTo(requester,ann)" in scan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("user_costs", 2),
        ("endpoint_costs", 1),
        ("top_users", 1),
        ("recent_audit", 0),
        ("otel_points", 0),
    ],
)
def test_reports_have_expected_shuffle_count(plan_of, name, shuffles):
    assert count_shuffles(plan_of(name)) == shuffles


def test_duplicate_charges_scans_usage_log_once(plan_of):
    assert len(find_scan_nodes(plan_of("duplicate_charges"), "gateway_usage")) == 1


@pytest.mark.parametrize(
    "name", ["user_costs", "session_costs", "daily_limit_overspend"]
)
def test_codegen_methods_stay_within_jit_size_limit(spark, sample_dir, capsys, name):
    """The JVM does not JIT-compile methods over 8,000 bytes, so they run many times slower."""
    report = REPORTS[name](spark, sample_dir("sf0.001"))
    report.collect()
    report.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )


@pytest.mark.parametrize(
    "name", ["user_metric_totals", "attribute_metrics", "counter_increments"]
)
def test_unused_nested_metric_fields_are_pruned(plan_of, name):
    (scan,) = find_scan_nodes(plan_of(name), "otel_metrics")
    assert "exemplars" not in scan and "bucket_counts" not in scan
