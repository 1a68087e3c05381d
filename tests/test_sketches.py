"""Tests that approximate reports match the exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.builders import write_tables
from tests.compare import run_sql, run_named_query
from tokenmeter.queries import estimates, metrics

RANK_ERROR = 0.002


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir("sf0.1")
    tables = generate_edge_case_tables(3) if request.param == "awkward" else {}
    return write_tables(tmp_path_factory.mktemp(request.param), tables)


def is_close_count(estimate: int, exact: int) -> bool:
    return estimate >= 1 and abs(estimate - exact) <= max(0.05 * exact, 2)


def is_close_percentile(estimate, percent: int, sorted_values: list) -> bool:
    left_rank = bisect_left(sorted_values, estimate)
    right_rank = bisect_right(sorted_values, estimate)
    min_rank, max_rank = (
        (percent / 100 + error) * len(sorted_values)
        for error in (-RANK_ERROR, RANK_ERROR)
    )
    return left_rank < right_rank and left_rank <= max_rank and right_rank >= min_rank


def group_sorted_values(rows: list[dict], key_column: str, value_column: str) -> dict:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[value_column]):
        groups[row[key_column]].append(row[value_column])
    return groups


def index_by_key(rows, *key_columns: str) -> dict:
    return {tuple(row[column] for column in key_columns): row for row in rows}


def test_approx_active_users_within_error_bounds(spark, data_dir):
    key_columns = ("endpoint_name", "usage_date")
    exact = index_by_key(run_named_query(data_dir, "active_users"), *key_columns)
    approx = index_by_key(
        estimates.approx_active_users(spark, data_dir).collect(), *key_columns
    )
    assert approx.keys() == exact.keys()
    for column in ("users_1d", "users_7d", "users_30d"):
        assert all(
            is_close_count(approx[key][column], exact[key][column]) for key in exact
        )


def test_approx_metric_cardinality_within_error_bounds(spark, data_dir):
    key_columns = ("name", "place", "attribute_key", "entry_count")
    exact = index_by_key(run_named_query(data_dir, "metric_cardinality"), *key_columns)
    approx = index_by_key(
        metrics.approx_metric_cardinality(spark, data_dir).collect(), *key_columns
    )
    assert approx.keys() == exact.keys()
    assert all(
        is_close_count(approx[key]["approx_values"], exact[key]["distinct_values"])
        for key in exact
    )


def test_approx_request_size_quantiles_within_error_bounds(spark, data_dir):
    sizes_sql = "SELECT endpoint_name, total_tokens FROM gateway_usage WHERE total_tokens IS NOT NULL"
    exact = group_sorted_values(
        run_sql(data_dir, sizes_sql).to_pylist(), "endpoint_name", "total_tokens"
    )
    approx = estimates.approx_request_size_quantiles(spark, data_dir).collect()
    assert len(approx) == len(exact)
    for row in approx:
        sizes = exact[row.endpoint_name]
        assert (row.request_count, row.max_tokens) == (len(sizes), sizes[-1])
        assert all(
            is_close_percentile(row[f"p{percent}"], percent, sizes)
            for percent in (50, 95, 99)
        )


def test_suggested_default_limits_within_error_bounds(spark, data_dir):
    exact = group_sorted_values(
        run_named_query(data_dir, "period_costs"), "period", "dollar_cost"
    )
    approx = estimates.suggested_default_limits(spark, data_dir).collect()
    assert len(approx) == len(exact)
    for row in approx:
        costs = exact[row.period]
        assert row.observation_count == len(costs)
        assert all(
            is_close_percentile(row[f"p{percent}"], percent, costs)
            for percent in (90, 95, 99)
        )


def test_approx_heavy_requesters_match_exact_counts(spark, data_dir):
    pairs = run_sql(
        data_dir, "SELECT requester, endpoint_name FROM gateway_usage"
    ).drop_null()
    exact = Counter(zip(*pairs.to_pydict().values()))
    heavy_hitters = {
        (*pair, count) for pair, count in exact.items() if count * 500 >= exact.total()
    }
    assert (
        set(map(tuple, estimates.approx_heavy_requesters(spark, data_dir).collect()))
        == heavy_hitters
    )
