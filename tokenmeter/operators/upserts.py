"""Join-based update and upsert operations that return the updated table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenmeter.operators.joins import force_sort_merge_join

# Number of hash buckets used to generate IDs in parallel.
_ID_BUCKETS = 4096

_CHANGE_COLUMN = "_change"


def max_id(df: DataFrame) -> Column:
    """Return the maximum ``id`` as a scalar subquery, or 0 if ``df`` is empty."""
    return df.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()


def with_new_ids(
    new_rows: DataFrame, target: DataFrame, keys: Sequence[str], ids_above: int = 0
) -> DataFrame:
    """Assign each row a unique ``id`` greater than ``ids_above`` and every ID in ``target``.

    Rows are hashed by ``keys`` into buckets with interleaved ID sequences. This leaves gaps, but
    avoids a global sort and the collisions of hashed IDs, and is deterministic across task retries.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_ID_BUCKETS))
    row_index = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*keys)).cast("long") - 1
    )
    numbered = new_rows.withColumn("id", row_index * _ID_BUCKETS + bucket + 1)
    return numbered.withColumn(
        "id", F.col("id") + F.greatest(max_id(target), F.lit(ids_above))
    )


def source_column(name: str) -> Column:
    """Reference a column of the matched source row in a ``preserve_when`` condition."""
    return F.col(_CHANGE_COLUMN)[name]


def update_rows(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    preserve_when: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Update matching ``target`` rows with the values from ``source``, including nulls.

    ``source`` must be unique on ``keys``; its unmatched rows are ignored. ``preserve_when`` maps a
    column name to a condition on the target row under which the existing value is retained.
    """
    preserve_when = preserve_when or {}
    update_columns = [name for name in source.columns if name not in keys]
    updates = force_sort_merge_join(
        source.select(*keys, F.struct(*update_columns).alias(_CHANGE_COLUMN))
    )

    def merge_column(name: str) -> Column:
        if name not in update_columns:
            return F.col(name)
        should_update = F.col(_CHANGE_COLUMN).isNotNull() & ~preserve_when.get(
            name, F.lit(False)
        )
        return (
            F.when(should_update, source_column(name))
            .otherwise(F.col(name))
            .alias(name)
        )

    return target.join(updates, list(keys), "left").select(
        *map(merge_column, target.columns)
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    preserve_when: Mapping[str, Column] | None = None,
    ids_above: int = 0,
) -> DataFrame:
    """Update matched rows with ``update_rows`` and insert unmatched source rows with new IDs."""
    unmatched = source.join(force_sort_merge_join(target), list(keys), "left_anti")
    inserted = with_new_ids(unmatched, target, keys, ids_above)
    updated = update_rows(target, source, keys, preserve_when)
    return updated.unionByName(inserted, allowMissingColumns=True)
