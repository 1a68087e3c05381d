"""Data quality checks for request log issues that distort costs."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenmeter.functions.text import is_named
from tokenmeter.functions.utc import to_micros, utc_date
from tokenmeter.sources.schemas import REQUEST_COLUMNS, TOKEN_COLUMNS

# A row that arrives later than this has missed at least one evaluation.
LATE_AFTER = timedelta(minutes=5)


def quality_rules(late_after: timedelta = LATE_AFTER) -> dict[str, Column]:
    """Map each row-level rule name to a predicate that is true for rows that violate it."""
    input_tokens, output_tokens, total_tokens = map(F.col, TOKEN_COLUMNS)
    ingestion_lag = F.unix_micros("ingested_at") - F.unix_micros("event_time")
    return {
        "no_requester": ~is_named(F.col("requester")),
        "no_endpoint": F.isnull("endpoint_name"),
        "no_time": F.isnull("event_time"),
        "null_tokens": input_tokens.isNull()
        | output_tokens.isNull()
        | total_tokens.isNull(),
        "negative_tokens": F.least(input_tokens, output_tokens, total_tokens) < 0,
        # Cast to decimal so that extreme counts are reported instead of overflowing.
        "total_mismatch": total_tokens
        != input_tokens.cast("decimal(20,0)") + output_tokens,
        "future_rows": ingestion_lag < 0,
        "late_rows": ingestion_lag > to_micros(late_after),
    }


def usage_quality_report(
    usage: DataFrame, late_after: timedelta = LATE_AFTER
) -> DataFrame:
    """Count ``quality_rules`` violations and duplicate deliveries per ingestion date."""
    rules = quality_rules(late_after)
    ingest_date = utc_date("ingested_at").alias("ingest_date")
    violation_counts = usage.groupBy(ingest_date).agg(
        F.count("*").alias("row_count"),
        *(F.count_if(rule).alias(name) for name, rule in rules.items()),
    )
    distinct_counts = (
        usage.groupBy(*REQUEST_COLUMNS)
        .agg(F.min("ingested_at").alias("ingested_at"))
        .groupBy(ingest_date)
        .agg(F.count("*").alias("originals"))
    )
    duplicate_count = F.col("row_count") - F.zeroifnull("originals")
    report = violation_counts.join(distinct_counts, "ingest_date", "left")
    return report.select(
        *violation_counts.columns, duplicate_count.alias("extra_copies")
    )
