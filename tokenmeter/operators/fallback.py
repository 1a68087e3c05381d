"""Operators for the fallback log, which includes calls bypassing the gateway but no endpoints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenmeter.functions.arithmetic import sum_or_zero
from tokenmeter.functions.text import estimate_token_count
from tokenmeter.operators.skew import salted_join
from tokenmeter.sources.folders import checkpointed
from tokenmeter.sources.schemas import REQUEST_COLUMNS

# Payload text column for each token type. The matching count is in ``<token_type>_token_count``.
PAYLOAD_COLUMNS = {"input": "prompt_text", "output": "response_text"}


def normalize_serving_usage(serving_log: DataFrame) -> DataFrame:
    """Map the fallback log to the gateway log schema. Rows have a null endpoint and zero cost."""
    null_string = F.lit(None).cast("string")
    return serving_log.select(
        "request_id",
        "requester",
        null_string.alias("requester_type"),
        null_string.alias("endpoint_name"),
        F.col("request_time").alias("event_time"),
        F.col("input_token_count").alias("input_tokens"),
        F.col("output_token_count").alias("output_tokens"),
        (F.col("input_token_count") + F.col("output_token_count")).alias(
            "total_tokens"
        ),
        null_string.alias("destination_model"),
    )


def combine_logs(gateway_log: DataFrame, serving_log: DataFrame) -> DataFrame:
    """Union the gateway log with fallback-only requests, tagging each row with its ``source``."""
    unmatched_ids = _distinct_request_ids(serving_log).join(
        _distinct_request_ids(gateway_log), "request_id", "left_anti"
    )
    unmatched_rows = salted_join(
        normalize_serving_usage(serving_log), unmatched_ids, ["request_id"], "left_semi"
    )
    gateway_rows = gateway_log.select(
        *REQUEST_COLUMNS, F.lit("gateway").alias("source")
    )
    return gateway_rows.unionByName(
        unmatched_rows.withColumn("source", F.lit("serving"))
    )


def estimate_tokens(serving_log: DataFrame) -> DataFrame:
    """Estimate missing token counts in the fallback log from text length and flag the estimates."""
    token_cols, flag_cols = [], []
    for token_type, text_col in PAYLOAD_COLUMNS.items():
        count = F.col(f"{token_type}_token_count")
        estimate = estimate_token_count(F.length(text_col))
        token_cols.append(F.coalesce(count, estimate).alias(f"{token_type}_tokens"))
        flag_cols.append(
            (count.isNull() & F.isnotnull(text_col)).alias(f"{token_type}_estimated")
        )
    return serving_log.select(
        "request_id", "requester", "request_time", *token_cols, *flag_cols
    )


def fallback_log_reconciliation(
    serving_log: DataFrame, gateway_log: DataFrame
) -> DataFrame:
    """Count distinct matched, mismatched and gateway-bypassing fallback records per requester.

    The much larger gateway log is shuffled once, to filter it to IDs present in both logs. The
    resulting lookups are unique on their join keys, so duplicates and retries cause no fan-out.
    """
    token_counts = F.struct("input_tokens", "output_tokens").alias("counts")
    in_both_logs = salted_join(
        gateway_log, _distinct_request_ids(serving_log), ["request_id"], "left_semi"
    )
    gateway_counts = checkpointed(
        in_both_logs.select("request_id", token_counts).distinct()
    )
    known_ids = _distinct_request_ids(gateway_counts).withColumn(
        "is_known", F.lit(True)
    )
    serving_counts = normalize_serving_usage(serving_log).select(
        "request_id", "requester", token_counts
    )
    reconciled = (
        salted_join(serving_counts, known_ids, ["request_id"], "left")
        .distinct()
        .join(
            gateway_counts.withColumn("agrees", F.lit(True)),
            ["request_id", "counts"],
            "left",
        )
    )
    is_bypassed = F.isnull("is_known")
    total_tokens = F.zeroifnull("counts.input_tokens") + F.zeroifnull(
        "counts.output_tokens"
    )
    return reconciled.groupBy("requester").agg(
        F.count("agrees").alias("matched_count"),
        (F.count("is_known") - F.count("agrees")).alias("mismatched_count"),
        F.count_if(is_bypassed).alias("bypassed_count"),
        sum_or_zero(F.when(is_bypassed, total_tokens)).alias("bypassed_tokens"),
    )


def _distinct_request_ids(request_log: DataFrame) -> DataFrame:
    return request_log.select("request_id").distinct()
