"""Tests for the enforcement replay, checked against the sequential reference implementation."""

import re
from datetime import timedelta
from random import Random

import pytest

from tests import sequential
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import (
    FLAT_PRICE,
    NOW,
    make_budget,
    default,
    make_price,
    request,
    write_tables,
)
from tests.compare import collect_sorted_rows
from tokenmeter.operators import admission
from tokenmeter.queries.limits import enforcement_replay

MINUTE = timedelta(minutes=1)
DAY = timedelta(days=1)


def make_tight_budget_tables() -> dict[str, list[dict]]:
    """Build tables where users often hit each limit, with credits, gaps and null token counts."""
    rng = Random(1)
    users = [f"user{i}" for i in range(30)]
    usage = [
        request(
            rng.choice(users),
            rng.choice([None, -100, 5, 100, 100, 250]),
            NOW
            + rng.choice([*range(12), 30, 31, 41, 90]) * DAY
            + rng.randrange(20) * MINUTE,
            endpoint_name=rng.choice(["flat", "flat", "fine", "rebate", None]),
            output_tokens=rng.choice([None, 50]),
        )
        for _ in range(1500)
    ]
    budgets = [
        make_budget(
            budget_id,
            user,
            *(rng.choice([None, limit, 9 * limit]) for limit in (7, 21, 35)),
        )
        for budget_id, user in enumerate(users[1:])
    ]
    return {
        "gateway_usage": usage,
        "endpoint_prices": [
            FLAT_PRICE,
            make_price("fine", "0.3", "0.01"),
            make_price("rebate", "-0.3", 1),
        ],
        "budget_configs": budgets,
        "default_budgets": [default(1, 0)],
    }


@pytest.mark.parametrize(
    ("tables", "minutes"),
    [(generate_edge_case_tables(5), 5), (make_tight_budget_tables(), 7)],
    ids=["awkward", "tight"],
)
def test_replay_matches_sequential_reference(scattered, tmp_path, tables, minutes):
    replay_df = enforcement_replay(
        scattered, write_tables(tmp_path, tables), minutes * MINUTE
    )
    expected = sequential.replay_enforcement(tables, minutes * MINUTE)
    assert collect_sorted_rows(replay_df) == expected
    assert len({row[5] for row in expected}) > 2


def test_refused_requests_incur_no_cost_and_stale_snapshot_blocks_indefinitely(
    spark, tmp_path
):
    delays = [0 * MINUTE, 4 * MINUTE, 5 * MINUTE, 100 * DAY]
    usage = [request("ann", time=NOW + delay) for delay in delays]
    data_dir = write_tables(
        tmp_path, {"gateway_usage": usage, "endpoint_prices": [FLAT_PRICE]}
    )
    budget_dir = write_tables(
        tmp_path / "tried", {"budget_configs": [make_budget(1, "ann", None, None, 5)]}
    )
    replay_df = enforcement_replay(
        spark, data_dir, budget_table=f"{budget_dir}/budget_configs.parquet"
    )
    assert collect_sorted_rows(replay_df.drop("requester", "usage_date")) == [
        (0, 1, NOW + 100 * DAY, "monthly_limit", 0, 7),
        (2, 1, NOW + 5 * MINUTE, "monthly_limit", 14, 7),
    ]
    assert collect_sorted_rows(
        enforcement_replay(spark, data_dir), "refused_requests"
    ) == [(0,), (0,)]
    assert collect_sorted_rows(enforcement_replay(spark, budget_dir)) == []


def test_interval_aggregates_are_shuffled_only_twice(
    spark, tmp_path, monkeypatch, capsys
):
    original_checkpointed = admission.checkpointed
    plans = []

    def capture_and_checkpoint(df):
        plans.append(df.select("*"))
        return original_checkpointed(df)

    monkeypatch.setattr(admission, "checkpointed", capture_and_checkpoint)
    plans.append(
        enforcement_replay(spark, write_tables(tmp_path, make_tight_budget_tables()))
    )
    for plan in plans:
        plan.explain("formatted")
    shuffle_inputs = re.findall(
        r"^\(\d+\) Exchange\n(Input.*)", capsys.readouterr().out, re.MULTILINE
    )
    assert (
        len(
            [
                line
                for line in shuffle_inputs
                if re.search("tick#|_groupingexpression#", line)
            ]
        )
        == 2
    )


def test_edge_case_and_duplicate_rows_are_counted_consistently_across_arrow_batches(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    endpoint_requests = [
        request("", endpoint_name=name) for name in ("flat", "unpriced", None)
    ]
    requests_with_nulls = [
        request("", None, NOW + 5 * MINUTE),
        request(None),
        request("", time=None),
    ]
    tables = {
        "gateway_usage": 2 * [*endpoint_requests, *requests_with_nulls, request("bob")],
        "endpoint_prices": [FLAT_PRICE],
        "budget_configs": 2
        * [make_budget(1, "", 10), make_budget(2, "bob", 50), make_budget(3, "", 99)],
    }
    replay_df = enforcement_replay(session, write_tables(tmp_path, tables))
    assert collect_sorted_rows(replay_df.drop("usage_date")) == [
        ("", 6, 2, NOW + 5 * MINUTE, "daily_limit", 14, 0),
        ("bob", 2, 0, None, None, 14, 0),
    ]
