"""Incremental loading of the request log's daily rollup."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenmeter.functions.utc import as_utc
from tokenmeter.operators.usage import daily_rollup, usage_totals
from tokenmeter.plans.parts import merge_partitions
from tokenmeter.sources.schemas import GATEWAY_USAGE, TOTALS_DDL, Table
from tokenmeter.sources.state import StateStore, Step
from tokenmeter.sources.tables import read_files

ROLLUP_KEY = ("usage_date", "requester", "endpoint_name")

DAILY_ROLLUP = Table("daily_rollup", f"usage_date date, {TOTALS_DDL}, last_load int")

# Log files whose rows have been loaded up to the watermark stored under ``LOADED_UNTIL_KEY``.
LOADED_FILES = Table("daily_rollup_files", "file string")

# State store keys for the ingestion watermark and the number of completed loads.
LOADED_UNTIL_KEY = "daily_rollup.loaded_until"
LOAD_COUNT_KEY = "daily_rollup.load_count"


def load_daily_rollup(store: StateStore, until: datetime | None = None) -> None:
    """Merge unprocessed log rows ingested before ``until`` into the daily rollup.

    If ``until`` is omitted, all available rows are loaded. Loads are idempotent, and late rows
    count toward their event date. New files from a lagging writer are loaded even if their rows
    predate the watermark. Log files may therefore be added, but must not be rewritten.
    """
    with store.step() as step:
        usage = store.inputs.read(GATEWAY_USAGE)
        ingested_at = F.col("ingested_at")
        watermark = store.time_reached(LOADED_UNTIL_KEY)
        new_files = _stage_new_files(step, usage)
        pending = usage.filter(ingested_at >= watermark) if watermark else usage
        until = as_utc(until) if until else _next_watermark(pending)
        until = max(filter(None, [until, watermark]), default=None)
        if until is None or (until == watermark and not new_files):
            return
        if watermark and new_files:
            location = store.inputs.location(GATEWAY_USAGE)
            new_rows = read_files(store.spark, GATEWAY_USAGE, location, new_files)
            pending = pending.drop("usage_date").unionByName(
                new_rows.filter(ingested_at < watermark)
            )

        load_number = int(store.progress(LOAD_COUNT_KEY) or 0) + 1
        totals = daily_rollup(pending.filter(ingested_at < until))
        increment = step.keep(totals.withColumn("last_load", F.lit(load_number)))

        def merge_increment(existing: DataFrame) -> DataFrame:
            last_load = F.max("last_load").alias("last_load")
            return usage_totals(
                existing.unionByName(increment), *ROLLUP_KEY, also=[last_load]
            )

        merge_partitions(
            step, DAILY_ROLLUP, increment, F.col("usage_date"), merge_increment
        )
        step.record_time(LOADED_UNTIL_KEY, until)
        step.record(LOAD_COUNT_KEY, str(load_number))


def _stage_new_files(step: Step, usage: DataFrame) -> list[str]:
    """Record and return the unprocessed files in Spark's file listing for ``usage``."""
    input_files = step.store.spark.createDataFrame(
        zip(usage.inputFiles()), LOADED_FILES.schema
    )
    new_files = step.keep(
        input_files.join(step.read(LOADED_FILES), "file", "left_anti")
    )
    step.append(LOADED_FILES, new_files)
    return [row.file for row in new_files.collect()]


def _next_watermark(usage: DataFrame) -> datetime | None:
    max_ingested_at = usage.agg(F.max("ingested_at")).first()[0]
    return max_ingested_at and max_ingested_at.astimezone(UTC) + timedelta(
        microseconds=1
    )
