"""Explicit schemas for all input tables. Data is never read with an inferred schema."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import StructType

from tokenmeter.functions.money import MONEY


@dataclass(frozen=True)
class Table:
    """A table's name and schema.

    Attributes:
        name: Table name used in location mappings and in the state folder.
        ddl: DDL for the required columns.
        bookkeeping: DDL for internal metadata columns, which are null if missing from the source.
        date_partition: Optional date partition column, preserved if the source has it.
    """

    name: str
    ddl: str
    bookkeeping: str = ""
    date_partition: str | None = None

    @cached_property
    def required(self) -> StructType:
        """The schema of the required columns."""
        return StructType.fromDDL(self.ddl)

    @cached_property
    def schema(self) -> StructType:
        """The full schema: required columns followed by internal metadata columns."""
        return StructType.fromDDL(", ".join(filter(None, [self.ddl, self.bookkeeping])))


_LIMITS = f"daily_dollar_limit {MONEY}, weekly_dollar_limit {MONEY}, monthly_dollar_limit {MONEY}"

REQUEST_DDL = """
    request_id bigint, requester string, requester_type string, endpoint_name string,
    event_time timestamp, input_tokens bigint, output_tokens bigint, total_tokens bigint,
    destination_model string
"""

# Deduplication key: log rows that match on these columns represent the same request.
REQUEST_COLUMNS = tuple(column.split()[0] for column in REQUEST_DDL.split(","))

TOKEN_COLUMNS = ("input_tokens", "output_tokens", "total_tokens")

# Schema of the stored totals per requester and endpoint.
TOTALS_DDL = """
    requester string, endpoint_name string, input_tokens bigint, output_tokens bigint,
    total_tokens bigint, request_count bigint
"""

# Per-user dollar cost, token count and request count for the three cost windows.
MEASURES_DDL = f"""
    dollar_cost_1d {MONEY}, dollar_cost_7d {MONEY}, dollar_cost_30d {MONEY},
    total_tokens_1d bigint, total_tokens_7d bigint, total_tokens_30d bigint,
    request_count_1d bigint, request_count_7d bigint, request_count_30d bigint
"""

GATEWAY_USAGE = Table(
    "gateway_usage",
    f"{REQUEST_DDL}, ingested_at timestamp",
    date_partition="usage_date",
)

SERVING_USAGE = Table(
    "serving_usage",
    """
    request_id bigint, requester string, request_time timestamp, input_token_count bigint,
    output_token_count bigint, prompt_text string, response_text string
    """,
)

ENDPOINT_PRICES = Table(
    "endpoint_prices",
    "endpoint_name string, dbu_per_input_token decimal(10,9), dbu_per_output_token decimal(10,9)",
)

DEFAULT_BUDGETS = Table(
    "default_budgets",
    f"id bigint, {_LIMITS}, updated_at timestamp, updated_by string",
    bookkeeping="seq bigint",
)

BUDGET_CONFIGS = Table(
    "budget_configs",
    f"""
    id bigint, entity_type string, entity_id string, {_LIMITS}, is_custom boolean,
    created_at timestamp, updated_at timestamp, created_by string
    """,
)

USAGE_SNAPSHOTS = Table(
    "usage_snapshots",
    f"id bigint, user_id string, {MEASURES_DDL}, updated_at timestamp",
)

BUDGET_WARNINGS = Table(
    "budget_warnings",
    f"""
    id bigint, user_id string, reason string, dollar_usage {MONEY}, dollar_limit {MONEY},
    enforced_at timestamp, expires_at timestamp, resolved_at timestamp, is_active boolean
    """,
)

AUDIT_LOG = Table(
    "audit_log",
    "id bigint, action string, user_id string, details string, created_at timestamp",
)

SESSION_MAPPINGS = Table(
    "session_mappings",
    "id bigint, session_id string, user_email string, created_at timestamp",
    bookkeeping="first_seq bigint, last_seq bigint",
)

IDENTITIES = Table(
    "identities", "email string, display_name string, groups array<string>"
)

CHANGE_REQUESTS = Table(
    "change_requests",
    f"""
    seq bigint, received_at timestamp, operation string, caller string, session_id string,
    entity_id string, budget_id bigint, warning_id bigint, {_LIMITS}
    """,
)

# The OpenTelemetry metrics data model, with one data point per row.
_ATTRIBUTES = "map<string,string>"
_POINT = f"start_time_unix_nano bigint, time_unix_nano bigint, attributes {_ATTRIBUTES}, flags int"
_EXEMPLARS = f"""
    exemplars array<struct<
        time_unix_nano bigint, value double, span_id string, trace_id string,
        filtered_attributes {_ATTRIBUTES}
    >>
"""
_DISTRIBUTION = (
    "count bigint, sum double, min double, max double, aggregation_temporality string"
)
_BUCKETS = "struct<offset int, bucket_counts array<bigint>>"

OTEL_METRICS = Table(
    "otel_metrics",
    f"""
    name string, description string, unit string, metric_type string,
    gauge struct<{_POINT}, {_EXEMPLARS}, value double>,
    sum struct<
        {_POINT}, {_EXEMPLARS}, value double, aggregation_temporality string, is_monotonic boolean
    >,
    histogram struct<
        {_POINT}, {_EXEMPLARS}, {_DISTRIBUTION},
        bucket_counts array<bigint>, explicit_bounds array<double>
    >,
    exponential_histogram struct<
        {_POINT}, {_EXEMPLARS}, {_DISTRIBUTION},
        scale int, zero_count bigint, zero_threshold double,
        positive_bucket {_BUCKETS}, negative_bucket {_BUCKETS}
    >,
    summary struct<
        {_POINT}, count bigint, sum double,
        quantile_values array<struct<quantile double, value double>>
    >,
    metadata {_ATTRIBUTES},
    resource struct<attributes {_ATTRIBUTES}, dropped_attributes_count int>,
    resource_schema_url string,
    instrumentation_scope struct<
        name string, version string, attributes {_ATTRIBUTES}, dropped_attributes_count int
    >,
    metric_schema_url string
    """,
)

# Tables that jobs update. Their inputs provide only the initial state.
STATE_TABLES = (
    DEFAULT_BUDGETS,
    BUDGET_CONFIGS,
    USAGE_SNAPSHOTS,
    BUDGET_WARNINGS,
    AUDIT_LOG,
    SESSION_MAPPINGS,
)

INPUT_TABLES = (
    GATEWAY_USAGE,
    SERVING_USAGE,
    ENDPOINT_PRICES,
    IDENTITIES,
    CHANGE_REQUESTS,
    OTEL_METRICS,
    *STATE_TABLES,
)
