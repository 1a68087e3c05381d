"""Bin-pack document pieces into as few training sequences as possible, without splitting them.

A sequence holds at most two pieces longer than a third of its capacity, so these are paired by
greedy matching. The smaller pieces are then placed using best-fit decreasing.

Pieces are hash-partitioned into pools of bounded size, and each pool is packed by one task. Every
pool has the corpus's length distribution, so partitioning wastes less than one sequence per pool.
"""

from bisect import bisect_left, bisect_right, insort
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenmeter.sources.folders import checkpointed


def pack_pieces(
    pieces: DataFrame, capacity: int = 4096, pool_size: int = 20_000
) -> DataFrame:
    """Pack rows by ``length``, adding a ``sequence_id`` and the ``offset`` within that sequence.

    Offsets are contiguous from 0. Duplicate rows are packed separately, a null length counts as 0,
    and a length below 0 or above ``capacity`` fails the job. Only lengths are sent to the pools;
    rows are checkpointed to the shared folder so that their ids stay stable if an executor is lost.
    """

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("length", "descending"), ("draw", "ascending")])
        row_ids = pool["row"].to_numpy()
        sequence_heads, offsets = _assign_to_sequences(
            pool["length"].to_numpy().tolist(), capacity
        )
        return pa.table(
            {"row": row_ids, "sequence_id": row_ids[sequence_heads], "offset": offsets}
        )

    indexed_pieces = checkpointed(
        pieces.drop("sequence_id", "offset").select(
            F.struct("*").alias("piece"), F.monotonically_increasing_id().alias("row")
        )
    )
    num_pools = max(1, ceil(indexed_pieces.count() / pool_size))
    length = F.coalesce(F.col("piece.length").cast("long"), F.lit(0))
    assignments = (
        indexed_pieces.select(
            "row", length.alias("length"), F.xxhash64("row").alias("draw")
        )
        .groupBy(F.pmod("draw", F.lit(num_pools)))
        .applyInArrow(pack_pool, "row long, sequence_id long, offset long")
    )
    return indexed_pieces.join(assignments, "row").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and list the pieces' ``doc_ids`` and ``offsets``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _assign_to_sequences(
    lengths: list[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Return, for each piece, the index of the first piece in its sequence and its own offset.

    ``lengths`` must be sorted in descending order.
    """
    if lengths[0] > capacity or lengths[-1] < 0:
        raise ValueError(f"piece lengths must be from 0 to {capacity}")
    sequence_heads = list(range(len(lengths)))
    offsets = [0] * len(lengths)
    num_large = sum(3 * length > capacity for length in lengths)
    unmatched = list(reversed(range(num_large)))
    gaps = []
    while unmatched:
        head = unmatched.pop()
        gap = capacity - lengths[head]
        if num_fitting := bisect_right(unmatched, gap, key=lengths.__getitem__):
            match_index = unmatched.pop(num_fitting - 1)
            sequence_heads[match_index], offsets[match_index] = head, lengths[head]
            gap -= lengths[match_index]
        gaps.append((gap, head))
    gaps.sort()
    for index in range(num_large, len(lengths)):
        best_fit = bisect_left(gaps, (lengths[index], 0))
        gap, head = gaps.pop(best_fit) if best_fit < len(gaps) else (capacity, index)
        sequence_heads[index], offsets[index] = head, capacity - gap
        insort(gaps, (gap - lengths[index], head))
    return sequence_heads, offsets
