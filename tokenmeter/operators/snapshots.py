"""The snapshot table, which stores each user's latest computed costs for budget checks."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenmeter.functions.utc import as_utc
from tokenmeter.operators.costs import COST_MEASURES
from tokenmeter.operators.upserts import upsert
from tokenmeter.operators.usage import filter_by_users, drop_null_requesters


def lookup_snapshots(snapshots: DataFrame, users: DataFrame) -> DataFrame:
    """Return the snapshots that match an ``email`` in ``users``."""
    return filter_by_users(
        snapshots.select("user_id", *COST_MEASURES, "updated_at"), "user_id", users
    )


def merge_snapshots(
    snapshots: DataFrame,
    costs: DataFrame,
    as_of: datetime,
    reset_absent: bool = False,
    ids_above: int = 0,
) -> DataFrame:
    """Upsert ``user_costs`` output into the snapshot table, dropping null requesters.

    Users with no usage in the lookback window keep their last snapshot, so they can stay blocked.
    Set ``reset_absent`` to zero their measures instead. New ids also exceed ``ids_above``.
    """
    updated_at = F.lit(as_utc(as_of))
    if reset_absent:
        zeros = {
            name: F.lit(0).cast(snapshots.schema[name].dataType)
            for name in COST_MEASURES
        }
        snapshots = snapshots.withColumns(zeros | {"updated_at": updated_at})
    updates = drop_null_requesters(costs).select(
        F.col("requester").alias("user_id"),
        *COST_MEASURES,
        updated_at.alias("updated_at")
    )
    return upsert(snapshots, updates, ["user_id"], ids_above=ids_above)
