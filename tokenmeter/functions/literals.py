"""Helpers for embedding single rows as literals in a query plan."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def struct_literal(row: Sequence[object] | None, schema: StructType) -> Column:
    """Convert a collected row to a struct literal of type ``schema``; ``None`` becomes null."""
    if row is None:
        return F.lit(None).cast(schema)
    values = (
        value.astimezone(UTC) if isinstance(value, datetime) else value for value in row
    )
    return F.struct(*map(F.lit, values)).cast(schema)
