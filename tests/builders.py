"""Helpers for building test rows. All names and figures are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tokenmeter.functions.periods import COST_COLUMNS, LIMIT_COLUMNS
from tokenmeter.sources.schemas import INPUT_TABLES, Table
from tokenmeter.sources.state import StateStore

# A Thursday. The week starts on 22 January and the lookback window on 26 December.
NOW = datetime(2024, 1, 25, 18, tzinfo=UTC)
EARLIER = datetime(2024, 1, 1, tzinfo=UTC)

Amount = int | str | None


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def usd(amount: Amount) -> Decimal | None:
    """Convert an amount to ``Decimal``, preserving ``None``."""
    return None if amount is None else Decimal(amount)


def make_limits(
    daily: Amount = None, weekly: Amount = None, monthly: Amount = None
) -> dict:
    """Build the daily, weekly and monthly limit columns."""
    return dict(zip(LIMIT_COLUMNS, map(usd, (daily, weekly, monthly))))


def make_price(endpoint: str, input_rate: Amount, output_rate: Amount) -> dict:
    """Build an endpoint price row."""
    return {
        "endpoint_name": endpoint,
        "dbu_per_input_token": usd(input_rate),
        "dbu_per_output_token": usd(output_rate),
    }


# At this price, 100 input tokens cost $7 and output tokens are free.
FLAT_PRICE = make_price("flat", 1, 0)


def request(
    user: str | None, tokens: int | None = 100, time: datetime | None = NOW, **other
) -> dict:
    """Build a request log row with ``tokens`` input tokens for the flat-priced endpoint."""
    return {
        "request_id": 1,
        "requester": user,
        "endpoint_name": "flat",
        "event_time": time,
        "input_tokens": tokens,
        "output_tokens": 0,
        "total_tokens": tokens,
        "ingested_at": time or NOW,
    } | other


def make_budget(row_id: int, user: str, *limits: Amount, **other) -> dict:
    """Build a custom budget row for a user."""
    return {
        "id": row_id,
        "entity_type": "user",
        "entity_id": user,
        **make_limits(*limits),
        "is_custom": True,
        "created_at": EARLIER,
        "updated_at": EARLIER,
    } | other


def default(row_id: int, *limits: Amount, **other) -> dict:
    """Build a default budget row."""
    return {"id": row_id, **make_limits(*limits), "updated_at": EARLIER} | other


def snapshot(row_id: int, user: str, *costs: Amount) -> dict:
    """Build a usage snapshot row with daily, weekly and monthly costs."""
    cost_fields = dict(zip(COST_COLUMNS, map(usd, costs)))
    return {"id": row_id, "user_id": user, **cost_fields, "updated_at": EARLIER}


def warning(row_id: int, user: str, expires_at: datetime, **other) -> dict:
    """Build an active daily-limit warning row."""
    return {
        "id": row_id,
        "user_id": user,
        "reason": "daily_limit",
        "enforced_at": EARLIER,
        "expires_at": expires_at,
        "is_active": True,
    } | other


def get_received_time(seq: int) -> datetime:
    """Return ``received_at`` for a change request. It intentionally decreases as ``seq`` grows."""
    return datetime.fromtimestamp(NOW.timestamp() - seq, UTC)


def change(seq: int, operation: str | None, *limits: Amount, **fields) -> dict:
    """Build a change request row."""
    header = {"seq": seq, "received_at": get_received_time(seq), "operation": operation}
    return header | make_limits(*limits) | fields


# Input tables in which one user has spent $7 today against a default limit of $5.
OVER_BUDGET = {
    "gateway_usage": [request("ann")],
    "endpoint_prices": [FLAT_PRICE],
    "default_budgets": [default(1, 5)],
}


def make_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the declared schema of ``table``."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def write_tables(folder: Path, rows: Mapping[str, Iterable[dict]]) -> str:
    """Write every input table to ``folder`` as Parquet. Tables missing from ``rows`` are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        arrow_table = make_arrow_table(table, rows.get(table.name, ())).select(
            table.required.names
        )
        pq.write_table(arrow_table, folder / f"{table.name}.parquet")
    return str(folder)


def reopen_store(store: StateStore) -> StateStore:
    """Reopen the state store to simulate an application restart."""
    return StateStore(store.inputs, store.folder)
