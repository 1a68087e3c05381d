"""Streaming jobs for change requests. The final state matches applying them in ``seq`` order."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tokenmeter.plans import admin
from tokenmeter.plans.decisions import stage_decisions
from tokenmeter.plans.ids import max_stored_id
from tokenmeter.sources.schemas import BUDGET_CONFIGS
from tokenmeter.sources.state import StateStore, Step
from tokenmeter.streaming.runner import start_stream

# Progress key for the highest budget id that existed when the feed started.
_LAST_ORIGINAL_ID_KEY = "budget_feed.last_original_id"


def follow_registrations(
    changes: DataFrame, store: StateStore, every: timedelta | None = None
) -> StreamingQuery:
    """Stream registrations into the session table, quarantining those with a missing argument."""
    return start_stream(
        "registrations", changes, store, admin.stage_registrations, every
    )


def follow_budget_changes(
    changes: DataFrame, store: StateStore, every: timedelta | None = None
) -> StreamingQuery:
    """Update budgets, defaults and decisions from a change feed, auditing each change once.

    Deletes never apply to budgets created by this feed, because their ids were not known when its
    requests were made. Budgets created by an earlier feed can be deleted as usual.
    """

    def stage_batch(step: Step, batch_df: DataFrame) -> None:
        last_original_id = store.progress(_LAST_ORIGINAL_ID_KEY) or max_stored_id(
            step, BUDGET_CONFIGS
        )
        step.record(_LAST_ORIGINAL_ID_KEY, str(last_original_id))
        admin.stage_budget_changes(step, batch_df, int(last_original_id))
        stage_decisions(step)

    return start_stream(admin.BUDGET_FEED, changes, store, stage_batch, every)
