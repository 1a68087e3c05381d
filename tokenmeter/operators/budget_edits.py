"""Apply changes to the budget tables. Operators take the current table and return the updated one.

New budgets get ids greater than both the existing ids and ``ids_above``, which callers use to
prevent the ids of deleted budgets from being reused.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenmeter.functions.periods import LIMIT_COLUMNS
from tokenmeter.functions.utc import as_utc
from tokenmeter.operators.budgets import (
    BUDGET_KEY,
    USER,
    current_default_literal,
    unbudgeted_users,
)
from tokenmeter.operators.requests import (
    DELETE_BUDGET,
    SAVE_BUDGET,
    SAVE_DEFAULT_BUDGET,
    filter_by_operation,
)
from tokenmeter.operators.skew import with_skew_safe_windows, salted_join
from tokenmeter.operators.upserts import max_id, upsert, with_new_ids


def build_default_budget_rows(
    users: DataFrame,
    configs: DataFrame,
    defaults: DataFrame,
    as_of: datetime,
    ids_above: int = 0,
) -> DataFrame:
    """Build a budget row from the current default for each ``requester`` without a budget.

    The result is empty if there is no default or the default has no limits.
    """
    default = current_default_literal(defaults)
    now = F.lit(as_utc(as_of))
    candidates = unbudgeted_users(users, configs).select(
        F.lit(USER).alias("entity_type"),
        F.col("requester").alias("entity_id"),
        *(default[name].alias(name) for name in LIMIT_COLUMNS),
        F.lit(False).alias("is_custom"),
        now.alias("created_at"),
        now.alias("updated_at"),
        F.lit(None).cast("string").alias("created_by"),
    )
    new_budgets = candidates.filter(F.coalesce(*LIMIT_COLUMNS).isNotNull())
    return with_new_ids(new_budgets, configs, ["entity_id"], ids_above).select(
        *configs.columns
    )


def merge_budgets(
    configs: DataFrame,
    saves: DataFrame,
    ids_above: int = 0,
    creator: str | None = None,
    made_by_saves: Column | None = None,
) -> DataFrame:
    """Upsert a custom budget per user with the limits from their latest save, including nulls.

    New rows take ``created_at`` from the user's first save and ``created_by`` from ``creator``.
    Existing rows keep their id and both of those columns, except that ``created_at`` is recomputed
    for rows matching ``made_by_saves``, since an earlier save may have arrived late.
    """
    updates = saves.groupBy("entity_id").agg(
        F.lit(USER).alias("entity_type"),
        *(F.max_by(name, "seq").alias(name) for name in LIMIT_COLUMNS),
        F.lit(True).alias("is_custom"),
        F.min_by("received_at", "seq").alias("created_at"),
        F.max_by("received_at", "seq").alias("updated_at"),
        F.lit(creator).cast("string").alias("created_by"),
    )
    keep_created_at = F.lit(True) if made_by_saves is None else ~made_by_saves
    keep_existing = {"created_at": keep_created_at, "created_by": F.lit(True)}
    return upsert(configs, updates, BUDGET_KEY, keep_existing, ids_above)


def validate_deletions(requests: DataFrame, configs: DataFrame) -> DataFrame:
    """Validate pre-checked ``delete_budget`` requests, accepting only the first per existing id.

    Accepted requests get their budget's ``entity_type`` and ``entity_id``; the rest get a ``cause``.
    """
    targets = (
        requests.groupBy(F.col("budget_id").alias("id"))
        .agg(F.min("seq").alias("first_seq"))
        .join(configs, "id")
        .select(
            F.col("id").alias("budget_id"),
            F.struct("first_seq", *BUDGET_KEY).alias("target"),
        )
    )
    is_first = F.col("seq") == F.col("target.first_seq")
    cause = F.when(F.isnull("target"), "unknown_budget").when(
        ~is_first, "already_deleted"
    )
    key_columns = {name: F.when(is_first, F.col("target")[name]) for name in BUDGET_KEY}
    joined = salted_join(requests, targets, ["budget_id"], "left")
    return joined.withColumns(key_columns | {"cause": F.coalesce("cause", cause)}).drop(
        "target"
    )


def delete_budgets(configs: DataFrame, deletions: DataFrame) -> DataFrame:
    """Return ``configs`` without the rows whose id matches a ``budget_id`` in ``deletions``."""
    ids = deletions.select(F.col("budget_id").alias("id")).distinct()
    return configs.join(ids, "id", "left_anti")


def get_effective_saves(history: DataFrame, new_requests: DataFrame) -> DataFrame:
    """Return the saves not superseded by a later deletion, for users affected by ``new_requests``.

    ``history`` holds all processed requests, including the new ones. A budget counts as deleted at
    the lowest ``seq`` of its delete requests, even if another request had already removed the row.
    """
    owner = F.when(F.col("entity_type") == USER, F.col("entity_id"))
    deletions = (
        filter_by_operation(history, DELETE_BUDGET)
        .groupBy("budget_id")
        .agg(F.max(owner).alias("entity_id"), F.min("seq").alias("deleted_seq"))
    )
    affected_users = (
        deletions.join(
            new_requests.select("budget_id").distinct(), "budget_id", "left_semi"
        )
        .select("entity_id")
        .unionByName(new_requests.select("entity_id"))
        .distinct()
        .join(deletions, "entity_id", "left")
        .groupBy("entity_id")
        .agg(F.max("deleted_seq").alias("deleted_seq"))
    )
    saves = salted_join(
        filter_by_operation(history, SAVE_BUDGET),
        affected_users,
        ["entity_id"],
        "inner",
    )
    is_effective = F.isnull("deleted_seq") | (F.col("seq") > F.col("deleted_seq"))
    return saves.filter(is_effective).drop("deleted_seq")


def append_defaults(defaults: DataFrame, requests: DataFrame) -> DataFrame:
    """Append one default per request, assigning ids above the existing ones in ``seq`` order.

    The row with the highest ``seq`` must have the highest id, so when a request arrives late,
    existing defaults with a higher ``seq`` are renumbered to follow it.
    """
    needs_new_id = F.coalesce(
        F.col("seq") > requests.agg(F.min("seq")).scalar(), F.lit(False)
    )
    new_defaults = requests.select(
        *LIMIT_COLUMNS,
        F.col("received_at").alias("updated_at"),
        F.col("caller").alias("updated_by"),
        "seq",
    )
    pending = new_defaults.unionByName(defaults.filter(needs_new_id).drop("id"))
    numbered = with_skew_safe_windows(
        pending, keys=[], order=["seq"], running={"id": F.lit(1)}
    )
    appended = numbered.withColumn("id", F.col("id") + max_id(defaults))
    return defaults.filter(~needs_new_id).unionByName(appended)


def with_propagated_counts(requests: DataFrame, configs: DataFrame) -> DataFrame:
    """Return the applied ``requests`` that save a default, each with its ``propagated_count``.

    This is the number of budgets in ``configs`` that inherit the default at the request's ``seq``:
    the non-custom budgets that no earlier request has overwritten or deleted.
    """
    inherited_budgets = configs.filter(~F.col("is_custom"))
    saves = filter_by_operation(requests, SAVE_BUDGET).withColumn(
        "entity_type", F.lit(USER)
    )
    first_edits = (
        saves.unionByName(
            filter_by_operation(requests, DELETE_BUDGET), allowMissingColumns=True
        )
        .groupBy(*BUDGET_KEY)
        .agg(F.min("seq").alias("seq"))
        .join(inherited_budgets, list(BUDGET_KEY), "left_semi")
        .select("seq")
    )
    defaults = filter_by_operation(requests, SAVE_DEFAULT_BUDGET)
    timeline = defaults.unionByName(first_edits, allowMissingColumns=True)
    counts = with_skew_safe_windows(
        timeline, [], ["seq"], {"departed": F.isnull("operation").cast("long")}
    )
    propagated_count = inherited_budgets.agg(F.count("*")).scalar() - F.col("departed")
    return filter_by_operation(counts, SAVE_DEFAULT_BUDGET).withColumn(
        "propagated_count", propagated_count
    )


def propagate_default(configs: DataFrame, defaults: DataFrame) -> DataFrame:
    """Copy the current default's limits and ``updated_at`` to every non-custom budget."""
    default = current_default_literal(defaults)
    inherits_default = ~F.col("is_custom") & default.isNotNull()
    columns = (*LIMIT_COLUMNS, "updated_at")
    return configs.withColumns(
        {
            name: F.when(inherits_default, default[name]).otherwise(F.col(name))
            for name in columns
        }
    )
