"""Tests for the ML models: holdout accuracy, data leakage, and sparse training data."""

from datetime import date, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.builders import FLAT_PRICE, at, default, request, write_tables
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tokenmeter.models.misuse import account_misuse_scores
from tokenmeter.models.segments import PROFILE_COLUMNS
from tokenmeter.models.weekly_spend import weekly_histories
from tokenmeter.queries import estimates
from tokenmeter.queries.sql import load_sql
from tokenmeter.sources.schemas import ENDPOINT_PRICES, GATEWAY_USAGE, SESSION_MAPPINGS

CUTOFF = at("2024-01-15")

# Maps each model to its prediction column.
PREDICTION_COLUMNS = {
    estimates.spend_forecast: "forecast_cost",
    estimates.budget_breach_risk: "risk",
    estimates.output_token_imputation: "estimated_output",
}
MODEL_OUTPUT_COLUMNS = PREDICTION_COLUMNS | {
    estimates.usage_segments: "segment",
    estimates.account_misuse_scores: "misuse_score",
}


@pytest.fixture
def checked(spark, sample_dir):
    """Run a model on the largest sample and validate its non-prediction columns against SQL."""

    def run_and_validate(query, reference_sql_name: str) -> pd.DataFrame:
        result = query(spark, sample_dir("sf0.1"))
        assert_same_rows(
            result.drop(MODEL_OUTPUT_COLUMNS[query]),
            run_sql(sample_dir("sf0.1"), load_sql(reference_sql_name)),
        )
        return result.toArrow().to_pandas()

    return run_and_validate


def test_spend_forecast_outperforms_last_week_baseline(checked):
    forecasts = checked(estimates.spend_forecast, "weeks_around_cutoff")
    baseline = forecasts.last_week_cost.astype(float)
    actual = forecasts.actual_cost.astype(float)
    assert (forecasts.forecast_cost - actual).abs().mean() < (
        baseline - actual
    ).abs().mean()
    assert forecasts.forecast_cost.sum() == pytest.approx(actual.sum(), rel=0.25)


def test_breach_risk_meets_auc_threshold_and_is_calibrated(checked):
    users = checked(estimates.budget_breach_risk, "weekly_breaches")
    ranks = users.risk.rank()[users.breached]
    area_under_curve = (ranks.mean() - (len(ranks) + 1) / 2) / (len(users) - len(ranks))
    assert area_under_curve >= 0.75
    assert users.risk.mean() == pytest.approx(users.breached.mean(), abs=0.05)


def test_segments_are_compact_and_numbered_by_activity(checked):
    users = checked(estimates.usage_segments, "usage_profiles")
    log_features = np.log1p(users[list(PROFILE_COLUMNS)])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(users.segment).mean()
    distances = ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.request_count.is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) == users.segment).mean() >= 0.95
    assert (
        distances[users.index, users.segment].sum()
        <= (scaled_features**2).to_numpy().sum() / 2
    )


def test_output_token_imputation_outperforms_mean_baseline(checked, sample_dir):
    requests = checked(estimates.output_token_imputation, "requests_from_cutoff")
    labeled = requests[requests.output_tokens >= 0]
    training_clause = (
        f"FROM gateway_usage WHERE output_tokens >= 0 AND event_time < '{CUTOFF}'"
    )
    mean = run_sql(
        sample_dir("sf0.1"), f"SELECT avg(ln(1 + output_tokens)) {training_clause}"
    )[0][0].as_py()
    log_actual = np.log1p(labeled.output_tokens)
    error = np.linalg.norm(np.log1p(labeled.estimated_output) - log_actual)
    assert error <= 0.8 * np.linalg.norm(mean - log_actual)


@pytest.mark.parametrize("query", PREDICTION_COLUMNS)
def test_post_cutoff_data_does_not_leak_into_predictions(spark, tmp_path, query):
    tables = generate_edge_case_tables(4)
    inflated_usage = [
        (
            row | {"output_tokens": 10**7, "total_tokens": 10**8}
            if row["event_time"] and row["event_time"] >= CUTOFF
            else row
        )
        for row in tables["gateway_usage"]
    ]
    columns = ("requester", PREDICTION_COLUMNS[query])
    original = query(spark, write_tables(tmp_path / "a", tables))
    altered = query(
        spark, write_tables(tmp_path / "b", tables | {"gateway_usage": inflated_usage})
    )
    assert_same_rows(altered.select(*columns), original.select(*columns).toArrow())


@pytest.mark.parametrize("query", MODEL_OUTPUT_COLUMNS)
@pytest.mark.parametrize(
    "days", [[], [-1, 0], [-8, -1, 0]], ids=["nothing", "no example", "one"]
)
def test_models_handle_empty_or_minimal_history(spark, tmp_path, query, days):
    tables = {
        "gateway_usage": [
            request("ann", time=CUTOFF + timedelta(days=day)) for day in days
        ],
        "endpoint_prices": [FLAT_PRICE],
        "default_budgets": [default(1, None, 10)],
    }
    values = (
        query(spark, write_tables(tmp_path, tables))
        .toArrow()[MODEL_OUTPUT_COLUMNS[query]]
        .to_numpy()
    )
    assert bool(len(values)) == bool(days)
    assert np.isfinite(values).all() and (values >= 0).all()


def test_anomalous_overnight_requests_get_highest_misuse_score(frame):
    rng, requests, sessions = Random(1), [], []
    for user in ("ann", "bob", "night-owl"):
        for day in range(14):
            start = CUTOFF + timedelta(days=day, hours=2 if user == "night-owl" else 9)
            if (user, day) == ("bob", 12):
                anomaly_time = start - timedelta(hours=7)
                requests += [
                    request(user, 90_000, anomaly_time, endpoint_name="rare")
                ] * 60
                continue
            sessions.append({"user_email": user, "created_at": start})
            for _ in range(rng.randrange(4, 9)):
                time = start + timedelta(minutes=rng.randrange(240))
                requests.append(request(user, rng.randrange(100, 900), time))
    requests_with_nulls = [
        request(None),
        request("ann", None, endpoint_name=None, time=CUTOFF),
        request("ann", time=None),
    ]
    scores = account_misuse_scores(
        frame(GATEWAY_USAGE, *requests, *requests_with_nulls),
        frame(SESSION_MAPPINGS, *sessions),
    )
    first, second, *rest = sorted(scores.collect(), key=lambda row: -row.misuse_score)
    assert (first.requester, first.usage_date) == ("bob", date(2024, 1, 27))
    assert first.misuse_score > 3 * second.misuse_score
    assert len(rest) == 40


def test_misuse_signals_are_detected_independently_and_missing_session_scores_lowest(
    frame,
):
    anomalies = {
        "hour": {"hour": 2},
        "endpoint": {"endpoint": "rare"},
        "size": {"tokens": 90_000},
        "volume": {"count": 400},
        "session": {"registered": False},
    }
    baseline = {
        "hour": 9,
        "endpoint": "flat",
        "tokens": 300,
        "count": 20,
        "registered": True,
    }
    requests, sessions = [], []
    for user, anomaly in anomalies.items():
        for offset, profile in enumerate([*[baseline] * 13, baseline | anomaly]):
            time = CUTOFF + timedelta(days=offset, hours=profile["hour"])
            request_row = request(
                user, profile["tokens"], time, endpoint_name=profile["endpoint"]
            )
            requests += [request_row] * profile["count"]
            sessions += [{"user_email": user, "created_at": time}] * profile[
                "registered"
            ]
    scores = account_misuse_scores(
        frame(GATEWAY_USAGE, *requests), frame(SESSION_MAPPINGS, *sessions)
    )
    top_rows = sorted(scores.collect(), key=lambda row: -row.misuse_score)[:5]
    actual = {(row.requester, row.top_signal, row.usage_date) for row in top_rows}
    assert actual == {(signal, signal, date(2024, 1, 28)) for signal in anomalies}
    assert top_rows[-1].top_signal == "session"
    assert top_rows[-1].misuse_score < top_rows[-2].misuse_score / 2


def test_weekly_histories_builds_training_examples_for_every_past_week(frame):
    weekly_requests = [
        request("ann", time=CUTOFF - timedelta(weeks=weeks)) for weeks in range(1, 41)
    ]
    usage = frame(GATEWAY_USAGE, *weekly_requests)
    prices = frame(ENDPOINT_PRICES, FLAT_PRICE)
    histories = weekly_histories(usage, prices, CUTOFF.date())
    assert collect_sorted_rows(histories, "origin", "logged_weeks", "history_cost") == [
        (origin, 40 - origin, 7 * min(12, 40 - origin)) for origin in range(40)
    ]
