"""ID high-water marks. Budget IDs are never reused, so stale requests cannot match new budgets."""

from collections.abc import Collection

from pyspark.sql import functions as F

from tokenmeter.sources.schemas import BUDGET_CONFIGS, Table
from tokenmeter.sources.state import Step

_RESERVED_IDS_KEY = "budget_configs.reserved_ids"


def max_stored_id(
    step: Step, table: Table, partitions: Collection[str] | None = None
) -> int:
    """Return the max ``id`` in ``table`` or the given partitions before this step, 0 if empty."""
    return step.read(table, partitions).agg(F.max("id")).first()[0] or 0


def reserve_ids(step: Step) -> None:
    """Reserve all IDs assigned so far. Call this in every step that deletes budgets."""
    max_budget_id = max_stored_id(step, BUDGET_CONFIGS)
    step.record(_RESERVED_IDS_KEY, str(max(max_budget_id, last_reserved_id(step))))


def last_reserved_id(step: Step) -> int:
    """Return the high-water mark that new budget IDs must exceed, even if its row was deleted."""
    return int(
        step.progress.get(_RESERVED_IDS_KEY)
        or step.store.progress(_RESERVED_IDS_KEY)
        or 0
    )
