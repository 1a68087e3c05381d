"""Run streaming queries, committing each micro-batch as exactly one state store step."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tokenmeter.sources.state import StateStore, Step
from tokenmeter.streaming.clocks import Clock, get_due_requests


def start_stream(
    name: str,
    stream: DataFrame,
    store: StateStore,
    stage_batch: Callable[[Step, DataFrame], object],
    trigger_interval: timedelta | None,
) -> StreamingQuery:
    """Start a query that calls ``stage_batch`` with a new step for each micro-batch of ``stream``.

    Writes are idempotent because the batch ID is committed with the batch's changes. If the job
    stops before Spark checkpoints the batch, the replayed batch is detected and not applied twice.

    Args:
        name: Job name, used for the checkpoint directory and progress key in the state folder.
        stream: Streaming DataFrame. For an aggregation, each batch contains the updated groups.
        store: State store to commit changes to.
        stage_batch: Callback that stages one batch's changes. It must consume the entire batch.
        trigger_interval: Time between batches. If None, process all available data and stop.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with store.step() as step:
            if batch_id > int(store.progress(name) or -1):
                stage_batch(step, batch)
                step.record(name, str(batch_id))
            else:
                # Stateful operators only update their state if their output is consumed.
                batch.write.format("noop").mode("append").save()

    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.folder}/checkpoints/{name}")
        .foreachBatch(process_batch)
    )
    if trigger_interval is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(
        processingTime=f"{trigger_interval.total_seconds()} seconds"
    ).start()


def start_request_stream(
    name: str,
    requests: DataFrame,
    store: StateStore,
    clock: Clock,
    stage_batch: Callable[[Step, DataFrame, datetime], object],
    trigger_interval: timedelta | None,
    stateful: bool = False,
) -> StreamingQuery:
    """Wrap ``start_stream`` to pass ``stage_batch`` the ``get_due_requests`` result and batch time.

    Each batch is read twice. Set ``stateful`` if ``requests`` comes from a stateful operator, so
    that the batch is materialized first.
    """
    batch_time_key = f"{name}.time"

    def stage_due_requests(step: Step, batch: DataFrame) -> None:
        now = clock(store.time_reached(batch_time_key))
        incoming = step.keep(batch) if stateful else batch
        stage_batch(step, get_due_requests(step, name, incoming, now), now)
        step.record_time(batch_time_key, now)

    return start_stream(name, requests, store, stage_due_requests, trigger_interval)
