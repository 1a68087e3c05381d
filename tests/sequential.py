"""Row-by-row reference implementations of the cycles and budget feed, to verify the Spark jobs."""

from collections import defaultdict
from collections.abc import Iterable
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from operator import itemgetter

from tokenmeter.functions.periods import LIMIT_COLUMNS

REASONS = ("daily_limit", "weekly_limit", "monthly_limit")


def compute_window_costs(
    requests: list[dict], prices: list[dict], now: datetime
) -> dict[str, list]:
    """Return the daily, weekly and 30-day costs for each non-null requester."""
    today = _start_of_day(now)
    window_starts = [today - timedelta(days=days) for days in (0, today.weekday(), 30)]
    rates = {row["endpoint_name"]: row for row in prices}
    grouped_requests = defaultdict(list)
    for row in requests:
        event_time = row["event_time"]
        if (
            row["requester"] is not None
            and event_time
            and window_starts[-1] <= event_time <= now
        ):
            grouped_requests[row["requester"], row["endpoint_name"]].append(row)
    costs = defaultdict(lambda: [0, 0, 0])
    for (user, endpoint), rows in grouped_requests.items():
        for window, start in enumerate(window_starts):
            costs[user][window] += _compute_endpoint_cost(
                rows, rates.get(endpoint, {}), start
            )
    return costs


def find_violations(
    tables: dict[str, list[dict]], user: str, costs: list
) -> list[tuple]:
    """Return ``(reason, cost, limit)`` for each of the user's limits that ``costs`` violate."""
    configs = {
        (row["entity_type"], row["entity_id"]): row for row in tables["budget_configs"]
    }
    budget = configs.get(("user", user)) or max(
        tables["default_budgets"], key=itemgetter("id")
    )
    return [
        (reason, cost, limit)
        for reason, cost, limit in zip(
            REASONS, costs, itemgetter(*LIMIT_COLUMNS)(budget)
        )
        if limit is not None and (limit == 0 or limit < cost)
    ]


def evaluate_warnings(
    tables: dict[str, list[dict]], warnings: dict[tuple, dict], now: datetime
) -> None:
    """Upsert and expire ``warnings``, keyed by user and reason, from usage ingested by ``now``."""
    ingested = [row for row in tables["gateway_usage"] if row["ingested_at"] <= now]
    warned_users = {user for (user, _), row in warnings.items() if row["is_active"]}
    period_ends = dict(zip(REASONS, _get_period_ends(now)))
    for user, costs in compute_window_costs(
        ingested, tables["endpoint_prices"], now
    ).items():
        violations = find_violations(tables, user, costs)
        if violations and user not in warned_users:
            reason, cost, limit = violations[0]
            row = warnings.setdefault(
                (user, reason), {"user_id": user, "reason": reason}
            )
            row.update(dollar_usage=cost, dollar_limit=limit)
            row.update(enforced_at=now, expires_at=period_ends[reason], is_active=True)
    for row in warnings.values():
        if row["is_active"] and row["expires_at"] <= now:
            row.update(is_active=False, resolved_at=now)


def apply_budget_changes(
    existing_budgets: list[dict], changes: Iterable[dict]
) -> list[dict]:
    """Return the budget table after applying the deduplicated change requests in ``seq`` order."""
    table = {
        (row["entity_type"], row["entity_id"]): dict(row) for row in existing_budgets
    }
    for _, change in sorted({change["seq"]: change for change in changes}.items()):
        updates = {name: change[name] for name in LIMIT_COLUMNS} | {
            "updated_at": change["received_at"]
        }
        user, budget_id = change.get("entity_id"), change.get("budget_id")
        if change["operation"] == "save_budget" and user is not None:
            new_row = {
                "entity_type": "user",
                "entity_id": user,
                "created_at": change["received_at"],
            }
            table.setdefault(("user", user), new_row).update(updates, is_custom=True)
        elif change["operation"] == "delete_budget" and budget_id is not None:
            table = {
                key: row for key, row in table.items() if row.get("id") != budget_id
            }
        elif change["operation"] == "save_default_budget":
            table = {
                key: row if row["is_custom"] else row | updates
                for key, row in table.items()
            }
    return list(table.values())


def replay_enforcement(
    tables: dict[str, list[dict]], interval: timedelta
) -> list[tuple]:
    """Admit or refuse each request in event-time order, then aggregate by user and day."""
    prices = tables["endpoint_prices"]
    admitted_by_user = defaultdict(list)
    daily_outcomes = defaultdict(list)

    def get_snapshot_costs(user: str, tick: datetime) -> list | None:
        prior_rows = [row for row in admitted_by_user[user] if row["event_time"] < tick]
        while prior_rows and user not in (
            costs := compute_window_costs(prior_rows, prices, tick)
        ):
            tick = _start_of_day(tick) - timedelta(microseconds=1)
        return costs[user] if prior_rows else None

    def compute_daily_cost(user: str, rows: list[dict]) -> Decimal:
        return (
            compute_window_costs(rows, prices, rows[-1]["event_time"])[user][0]
            if rows
            else 0
        )

    valid_rows = (
        row for row in tables["gateway_usage"] if row["requester"] is not None
    )
    for row in sorted(
        filter(itemgetter("event_time"), valid_rows), key=itemgetter("event_time")
    ):
        user, event_time = row["requester"], row["event_time"]
        costs = get_snapshot_costs(
            user, event_time - (event_time - _start_of_day(event_time)) % interval
        )
        violations = find_violations(tables, user, costs) if costs else []
        daily_outcomes[user, event_time.date()].append(
            (row, violations[0][0] if violations else None)
        )
        if not violations:
            admitted_by_user[user].append(row)
    result = []
    for (user, day), outcomes in sorted(daily_outcomes.items()):
        admitted = [row for row, reason in outcomes if not reason]
        refused = [(row["event_time"], reason) for row, reason in outcomes if reason]
        admitted_cost = compute_daily_cost(user, admitted)
        total_cost = compute_daily_cost(user, [row for row, _ in outcomes])
        first_refusal = min(refused, default=(None, None))
        result.append(
            (
                user,
                day,
                len(admitted),
                len(refused),
                *first_refusal,
                admitted_cost,
                total_cost - admitted_cost,
            )
        )
    return result


def _start_of_day(timestamp: datetime) -> datetime:
    return timestamp.replace(hour=0, minute=0, second=0, microsecond=0)


def _compute_endpoint_cost(rows: list[dict], rates: dict, start: datetime) -> Decimal:
    dbus = Decimal(0)
    for token_type in ("input", "output"):
        counts = [
            row[f"{token_type}_tokens"] if row["event_time"] >= start else 0
            for row in rows
        ]
        rate = rates.get(f"dbu_per_{token_type}_token")
        if rate is None or set(counts) == {None}:
            return Decimal(0)
        dbus += rate * sum(filter(None, counts))
    return (dbus * Decimal("0.07")).quantize(Decimal("0.01"), ROUND_HALF_UP)


def _get_period_ends(now: datetime) -> list[datetime]:
    today = _start_of_day(now)
    upcoming_days = [today + timedelta(days=days) for days in range(1, 32)]
    return [
        upcoming_days[0],
        next(day for day in upcoming_days if day.weekday() == 0),
        next(day for day in upcoming_days if day.day == 1),
    ]
