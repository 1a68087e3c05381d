"""Flatten the nested OpenTelemetry metric table to one row per data point."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import chain
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenmeter.functions.arithmetic import is_finite
from tokenmeter.functions.utc import from_epoch_nanos

SESSION_ATTRIBUTE = "session.id"

DELTA, CUMULATIVE = "delta", "cumulative"

# A row's data point is read from the first non-null struct, in this order.
KINDS = ("gauge", "sum", "histogram", "exponential_histogram", "summary")

_NUMBERS, _DISTRIBUTIONS = KINDS[:2], KINDS[2:]
_KINDS_WITH_TEMPORALITY = ("sum", "histogram", "exponential_histogram")
_KINDS_WITH_EXEMPLARS = ("gauge", *_KINDS_WITH_TEMPORALITY)

_TEMPORALITIES = {
    "AGGREGATION_TEMPORALITY_DELTA": DELTA,
    "AGGREGATION_TEMPORALITY_CUMULATIVE": CUMULATIVE,
}

# The scalar (non-nested) columns of ``otel_points``.
FLAT_COLUMNS = (
    "name",
    "unit",
    "kind",
    "start_time",
    "point_time",
    "point_value",
    "observation_count",
    "temporality",
    "session_id",
    "attributes_text",
)


def otel_points(
    metrics: DataFrame, session_attribute: str = SESSION_ATTRIBUTE
) -> DataFrame:
    """Flatten metrics of any kind to one row per data point, without deduplicating resent points.

    The result has the ``FLAT_COLUMNS`` plus the nested columns that some analyses need; Spark
    prunes the unused ones. ``point_value`` is the sum for a distribution, and is null if not
    finite. A point-level session attribute takes precedence over a resource-level one.

    ``series_id`` is a SHA-256 digest of name, kind, temporality, start time and both attribute
    maps, which keeps the series shuffle key at 32 bytes regardless of attribute size.
    """
    value = _field_by_kind(
        {kind: "value" if kind in _NUMBERS else "sum" for kind in KINDS}
    )
    temporality_map = F.create_map(*map(F.lit, chain(*_TEMPORALITIES.items())))
    temporality = F.try_element_at(
        temporality_map,
        _point_field("aggregation_temporality", _KINDS_WITH_TEMPORALITY),
    )
    points = metrics.filter(_has_point()).select(
        "name",
        "unit",
        F.coalesce(*(F.when(F.isnotnull(kind), kind) for kind in KINDS)).alias("kind"),
        from_epoch_nanos(_point_field("start_time_unix_nano")).alias("start_time"),
        point_time().alias("point_time"),
        F.when(is_finite(value), value).alias("point_value"),
        _point_field("count", _DISTRIBUTIONS).alias("observation_count"),
        temporality.alias("temporality"),
        _point_field("attributes").alias("attributes"),
        F.col("resource.attributes").alias("resource_attributes"),
        _point_field("exemplars", _KINDS_WITH_EXEMPLARS).alias("exemplars"),
        *_point_fields("sum", "is_monotonic"),
        *_point_fields("histogram", "explicit_bounds", "bucket_counts"),
        *_point_fields("exponential_histogram", "scale", "zero_count"),
        *_point_fields("exponential_histogram", "positive_bucket", "negative_bucket"),
    )
    attribute_cols = ("attributes", "resource_attributes")
    session_id = F.coalesce(
        *(F.try_element_at(name, F.lit(session_attribute)) for name in attribute_cols)
    )
    attribute_pairs = F.transform(
        _sorted_entries("attributes"),
        lambda entry: F.concat_ws("", entry["key"], F.lit("="), entry["value"]),
    )
    series_key = F.struct(
        "name",
        "kind",
        "temporality",
        F.unix_micros("start_time"),
        *map(_sorted_entries, attribute_cols),
    )
    return points.withColumns(
        {
            "session_id": session_id,
            "attributes_text": F.array_join(attribute_pairs, ","),
            "series_id": F.unhex(F.sha2(F.to_json(series_key), 256)),
        }
    )


def point_time() -> Column:
    """Return the data point timestamp for a metric row of any kind."""
    return from_epoch_nanos(_point_field("time_unix_nano"))


def rows_without_point(metrics: DataFrame) -> DataFrame:
    """Return the metric rows with no data point, which ``otel_points`` drops."""
    return metrics.filter(~_has_point())


def _has_point() -> Column:
    return reduce(or_, map(F.isnotnull, KINDS))


def _field_by_kind(fields: Mapping[str, str]) -> Column:
    """Select the field that ``fields`` maps the row's metric kind to, or null for other kinds."""
    value = F.when(F.lit(False), None)
    for kind in KINDS[: max(map(KINDS.index, fields)) + 1]:
        field = F.col(kind)[fields[kind]] if kind in fields else None
        value = value.when(F.col(kind).isNotNull(), field)
    return value


def _point_field(name: str, kinds: Sequence[str] = KINDS) -> Column:
    return _field_by_kind(dict.fromkeys(kinds, name))


def _point_fields(kind: str, *names: str) -> list[Column]:
    return [_point_field(name, [kind]).alias(name) for name in names]


def _sorted_entries(attributes: str) -> Column:
    return F.coalesce(F.sort_array(F.map_entries(attributes)), F.array())
