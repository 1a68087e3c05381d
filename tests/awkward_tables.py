"""Generate small random tables with many ties, boundary values, nulls, duplicates and outliers.

All data is synthetic, including the intentionally malformed JSON.
"""

import json
from datetime import datetime, timedelta
from random import Random

from tests.builders import (
    NOW,
    at,
    make_budget,
    change,
    default,
    make_price,
    snapshot,
    warning,
)
from tokenmeter.operators.points import KINDS

# The last two sort differently by code point than by UTF-16 code unit.
_USERS = [
    "ann",
    "Ann",
    "ann ",
    "",
    "zoë",
    "ZOË",
    *(f"user{n}" for n in range(10)),
    "ﬀ",
    "𝒳",
]
_UNKNOWN_USERS = ["idle", " ANN", "USER1"]
_GROUPS = ["all", "finops", " finops", "admins", "", "ann", "ﬀ", "𝒳"]
_SESSIONS = ["s", "S", "s ", "", *(f"s{n}" for n in range(40))]
_REASONS = ["daily_limit", "weekly_limit", "monthly_limit"]
_AMOUNTS = [None, None, 0, "-4", "0.07", "3", "4", "7", "28", "900"]

_PRICES = [
    make_price("flat", "0.01", "0.02"),
    make_price("Flat ", "0.000025", "0.0002"),
    make_price("fine", "0.000071429", "0.000357143"),
    make_price("half", "0.001", None),
    make_price("free", 0, 0),
]
_ENDPOINTS = ["flat", "flat", "fine", "Flat ", "half", "free", "FLAT", "unknown", None]

_BOUNDARIES = [
    NOW,
    *map(at, ["2024-01-26", "2024-01-25", "2024-01-22", "2024-01-20", "2024-01-15"]),
    *map(at, ["2024-01-08", "2024-01-01", "2023-12-26", "2023-11-30", "2023-10-01"]),
]
_OFFSETS = [
    timedelta(minutes=minutes) for minutes in (0, 0, -2, 3, -5, 5, -30, -60, -720)
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    all_users = _USERS + _UNKNOWN_USERS
    warning_keys = [(user, reason) for user in _USERS for reason in _REASONS]
    entities = [("user", user) for user in rng.sample(all_users, 14)]
    entities += [("group", group) for group in [*_GROUPS, "empty"]]
    return {
        "gateway_usage": rng.redelivered([rng.request() for _ in range(500)]),
        "serving_usage": rng.with_copies([rng.serving_request() for _ in range(120)]),
        "endpoint_prices": _PRICES,
        "default_budgets": [
            *(default(n, *rng.amounts(), updated_at=rng.time()) for n in range(1, 5)),
            default(9, 7, None, 900),
        ],
        "budget_configs": [
            make_budget(n, name, *rng.amounts(), entity_type=kind, is_custom=rng.coin())
            for n, (kind, name) in enumerate(entities, 1)
        ],
        "usage_snapshots": [
            snapshot(n, user, *rng.amounts())
            for n, user in enumerate(rng.sample(all_users, 16))
        ],
        "budget_warnings": [
            rng.warning(n, *key) for n, key in enumerate(rng.sample(warning_keys, 20))
        ],
        "audit_log": [rng.audit_entry(n) for n in rng.sample(range(1000), 400)],
        "session_mappings": [
            {
                "id": n,
                "session_id": name,
                "user_email": rng.user(),
                "created_at": rng.time(),
            }
            for n, name in enumerate(rng.sample(_SESSIONS, 36))
        ],
        "identities": [rng.identity(user) for user in rng.sample(all_users, 18)],
        "change_requests": rng.with_copies([rng.change(seq) for seq in range(-5, 115)]),
        "otel_metrics": rng.with_copies(
            [row for _ in range(120) for row in rng.series()]
        ),
    }


class _RandomDataGenerator(Random):
    def coin(self) -> bool:
        return self.random() < 0.5

    def maybe(self, value: object) -> object:
        return value if self.random() < 0.9 else None

    def user(self) -> str:
        return "ann" if self.random() < 1 / 3 else self.choice(_USERS)

    def time(self, base_times: list[datetime] = _BOUNDARIES) -> datetime:
        jitter = timedelta(microseconds=self.choice([0, 0, 0, 1, -1]))
        return self.choice(base_times) + self.choice(_OFFSETS) + jitter

    def amounts(self) -> list:
        return self.choices(_AMOUNTS, k=3)

    def tokens(self) -> int | None:
        token_count = self.choice(
            [None, 0, -9000, 100, 800, 2500, 5000, 10_000, 60_000]
        )
        return 10**12 + 1 if self.random() < 0.002 else token_count

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))

    def redelivered(self, requests: list[dict]) -> list[dict]:
        return [
            row | {"ingested_at": self.time([row["event_time"] or NOW, NOW])}
            for row in self.with_copies(requests)
        ]

    def request(self) -> dict:
        input_tokens = self.tokens()
        output_tokens = self.tokens()
        return {
            "request_id": self.randrange(60),
            "requester": self.maybe(self.user()),
            "requester_type": self.choice(["USER", "SERVICE_PRINCIPAL", None]),
            "endpoint_name": self.choice(_ENDPOINTS),
            "event_time": self.maybe(self.time()),
            "input_tokens": input_tokens,
            "output_tokens": output_tokens,
            "total_tokens": self.choice(
                [(input_tokens or 0) + (output_tokens or 0), self.tokens()]
            ),
            "destination_model": self.choice(["small", "large", None]),
        }

    def serving_request(self) -> dict:
        texts = [None, "", " ", "abc", "éé", "🙂" * 7, "word " * 500]
        return {
            "request_id": self.randrange(40, 80),
            "requester": self.maybe(self.user()),
            "request_time": self.maybe(self.time()),
            "input_token_count": self.tokens(),
            "output_token_count": self.tokens(),
            "prompt_text": self.choice(texts),
            "response_text": self.choice(texts),
        }

    def warning(self, row_id: int, user: str, reason: str) -> dict:
        return warning(
            row_id,
            user,
            expires_at=self.time([NOW]),
            reason=reason,
            enforced_at=self.time([NOW]),
            resolved_at=self.choice([None, self.time()]),
            is_active=self.choice([True, False, None]),
        )

    def audit_entry(self, row_id: int) -> dict:
        fields = {
            "reason": self.maybe(self.choice(_REASONS)),
            "warning_id": self.choice(
                [self.randrange(25), self.randrange(25), "x", None]
            ),
            "daily": self.choice([None, 0, 1.005, 7, -2.345, 1e30, "much", [1]]),
            "weekly": self.choice([None, 28.5]),
        }
        malformed = [
            None,
            "",
            "[]",
            '{"reason": "daily_limit"',
            "{'reason': 'daily_limit'}",
        ]
        budget_actions = [
            "save_budget",
            "save_budget",
            "auto_assign_budget",
            "delete_budget",
        ]
        return {
            "id": row_id,
            "action": self.choice(
                ["add_warning", "resolve_warning", self.choice(budget_actions)]
            ),
            "user_id": self.maybe(self.maybe(self.user())),
            "details": (
                json.dumps(fields) if self.random() < 0.85 else self.choice(malformed)
            ),
            "created_at": self.time([NOW, self.choice(_BOUNDARIES)]),
        }

    def identity(self, user: str) -> dict:
        groups = ["all", *self.choices([*_GROUPS, None], k=self.randrange(5))]
        return {
            "email": user,
            "groups": self.choice([groups, groups, groups[1:], None]),
        }

    def change(self, seq: int) -> dict:
        common_operations = [
            "save_budget",
            "delete_budget",
            "resolve_warning",
            "register_session",
        ]
        return change(
            seq,
            self.choice(
                [*common_operations * 4, "save_default_budget", "Save_Budget", None]
            ),
            *self.amounts(),
            caller=self.maybe(self.choice(_USERS + _UNKNOWN_USERS)),
            session_id=self.maybe(self.choice([*_SESSIONS[:12], "new", "newer"])),
            entity_id=self.maybe(self.user()),
            budget_id=self.maybe(self.randrange(30)),
            warning_id=self.maybe(self.randrange(25)),
        )

    def attributes(self) -> dict | None:
        attrs = {
            "session.id": self.maybe(self.choice(_SESSIONS[:8])),
            "type": self.choice(["input", "output", "", None]),
        }
        return self.choice([attrs, attrs, {"𝒳": "a,b=c", "ﬀ": None}, {}, None])

    def number(self) -> float | None:
        return self.choice(
            [0.0, 1.0, 2.5, 100.0, 2500.0, -3.0, float("nan"), float("inf"), None]
        )

    def counts(self, length: int) -> list | None:
        return self.maybe(self.choices([0, 1, 3, 50] * 6 + [None, -1], k=length))

    def series(self) -> list[dict]:
        """Generate points for one series, with shuffled attributes and an optional extra struct."""
        kind = self.choice([*KINDS, "sum", "sum", None])
        name = self.choice(
            ["agent.token.usage", "agent.lines.changed", "agent.context.size", None]
        )
        temporality = self.choice(["DELTA", "CUMULATIVE"] * 3 + ["UNSPECIFIED"])
        attrs = self.attributes()
        resource = self.attributes()
        start = self.choice([None, -1, 999])
        rows = []
        for _ in range(self.randrange(1, 12)):
            point = self.point() | {
                "start_time_unix_nano": start,
                "attributes": attrs and self.sample(list(attrs.items()), len(attrs)),
                "aggregation_temporality": f"AGGREGATION_TEMPORALITY_{temporality}",
            }
            extra = {"summary": self.point()} if self.coin() else {}
            rows.append(
                {
                    "name": name,
                    "resource": {"attributes": resource},
                    **extra,
                    kind: point,
                }
            )
        return rows

    def point(self) -> dict:
        """Generate fields for all point types; each struct uses only those in its schema."""
        nanos = round(
            self.time(_BOUNDARIES[:3]).timestamp() * 10**6
        ) * 1000 + self.choice([0, 999])
        bounds = self.choice(
            [[], [1.0], [5.0, 1.0], [-2.0, 1.0, 9.0], [1.0, self.number()]]
        )
        exemplar = {
            "time_unix_nano": self.choice([None, -1, 1000]),
            "value": self.number(),
            "trace_id": self.choice([None, "a", "b"]),
            "span_id": self.choice([None, "a"]),
        }
        buckets = {
            field: self.maybe(
                {
                    "offset": self.maybe(self.randrange(-9, 9)),
                    "bucket_counts": self.counts(3),
                }
            )
            for field in ("positive_bucket", "negative_bucket")
        }
        return buckets | {
            "time_unix_nano": self.maybe(nanos),
            "value": self.number(),
            "sum": self.number(),
            "count": self.maybe(3),
            "is_monotonic": self.choice([True] * 6 + [False, None]),
            "exemplars": self.choice(
                [None, [], [exemplar], [None, exemplar, exemplar]]
            ),
            "explicit_bounds": self.maybe(bounds),
            "bucket_counts": self.counts(len(bounds) + self.choice([1, 1, 1, 0])),
            "scale": self.maybe(self.choice([-1, 0, 2, 3, 70])),
            "zero_count": self.choice([None, 0, 2]),
        }
