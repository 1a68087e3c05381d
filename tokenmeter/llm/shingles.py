"""Word shingle sets and an inverted index of the shingles shared between documents.

Shingles are identified by a 64-bit hash. For two documents of a thousand words each, the collision
probability is about one in 10**13, and a collision would change the overlap count by one.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenmeter.llm.frames import sanitize_utf8
from tokenmeter.llm.words import iter_chunks, hash_strings, split_words

# Sampling rate (one in N documents) for finding the most common shingles, and the maximum number
# of them to broadcast. Both only affect load balancing, not results.
_SCOUTED_ONE_IN, _MAX_COMMON = 128, 1 << 18

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def summarize_shingle_sets(documents: DataFrame, width: int) -> DataFrame:
    """Return ``n_shingles``, a 128-bit shingle set ``fingerprint`` and ``scouted`` per document.

    ``scouted`` holds the full shingle set for documents sampled to estimate the common shingles,
    and is null for all others.
    """
    is_sampled = F.pmod(F.xxhash64("doc_id"), F.lit(_SCOUTED_ONE_IN)) == 0
    return documents.select(
        "doc_id", sanitize_utf8(), is_sampled.alias("is_scout")
    ).mapInArrow(
        partial(_summarize_batches, width=width),
        "doc_id long, n_shingles long, fingerprint binary, scouted array<long>",
    )


def build_shared_postings(
    documents: DataFrame, shingle_sets: DataFrame, width: int, postings_per_task: int
) -> DataFrame:
    """Build an inverted index of shingles in two or more documents, one row per list and document.

    Identical posting lists are deduplicated: ``list_id`` identifies the list, ``length`` counts its
    documents and ``weight`` counts its shingles. Weights are computed per task, so callers must sum
    them. To avoid skew, the postings of a common shingle are partitioned by document; each common
    shingle gets its own list, with an estimated length.
    """
    spark = documents.sparkSession
    n_postings = shingle_sets.agg(F.sum("n_shingles")).first()[0] or 0
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(shuffle_partitions, ceil(n_postings / postings_per_task))
    common = spark.sparkContext.broadcast(_estimate_common_shingles(shingle_sets))
    return (
        documents.select("doc_id", sanitize_utf8())
        .mapInArrow(
            partial(_partition_postings, width=width, tasks=tasks, common=common),
            "task int, shingles binary, doc_ids binary",
        )
        .repartitionById(tasks, "task")
        .mapInArrow(
            partial(_build_inverted_index, common=common),
            "doc_id long, list_id long, length long, weight long",
        )
    )


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles in one flat array, and the count per text."""
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad every text so that a short text yields one shingle of all its words.
    padded = np.zeros(len(words.codes) + width * (len(texts) + 1), np.uint64)
    positions = np.arange(len(words.codes)) + width * words.owners
    padded[positions] = hash_strings(words.vocabulary)[words.codes]
    window_hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        window_hashes = (
            window_hashes * _GOLDEN_RATIO_64
            + padded[offset : offset + len(window_hashes)]
        )
    is_shingle_start = (np.diff(words.owners, prepend=-1) > 0) | (
        padded[positions + width - 1] != 0
    )
    shingles = window_hashes[positions[is_shingle_start]].view(np.int64)
    text_indices = words.owners[is_shingle_start]
    is_text_start = np.diff(text_indices, prepend=-1) > 0
    for text_shingles in np.split(shingles, np.flatnonzero(is_text_start)):
        text_shingles.sort()
    is_distinct = is_text_start | _is_run_start(shingles)
    return shingles[is_distinct], np.bincount(
        text_indices[is_distinct], minlength=len(texts)
    )


def _summarize_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[chunk] for batch in batches for chunk in iter_chunks(batch["text"])
    ):
        shingles, sizes = _build_shingle_sets(rows["text"], width)
        shingle_sets = np.split(shingles, np.cumsum(sizes)[:-1])
        sampled_sets = [
            hashes if is_sampled else None
            for hashes, is_sampled in zip(shingle_sets, rows["is_scout"].to_pylist())
        ]
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "n_shingles": sizes,
                "fingerprint": [
                    xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets
                ],
                "scouted": pa.array(sampled_sets, pa.list_(pa.int64())),
            }
        )


def _estimate_common_shingles(shingle_sets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return shingles in three or more sampled documents, with estimated document frequencies."""
    top_shingles = (
        shingle_sets.select(F.explode("scouted").alias("shingle"))
        .groupBy("shingle")
        .count()
        .filter(F.col("count") >= 3)
        .orderBy(F.desc("count"), "shingle")
        .limit(_MAX_COMMON)
        .toArrow()
    )
    return (
        top_shingles["shingle"].to_numpy(),
        top_shingles["count"].to_numpy() * _SCOUTED_ONE_IN,
    )


def _partition_postings(
    batches: Iterator[pa.RecordBatch], width: int, tasks: int, common: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Pack each chunk's postings into one row per target partition to reduce shuffle size."""
    for rows in (
        batch[chunk] for batch in batches for chunk in iter_chunks(batch["text"])
    ):
        shingles, sizes = _build_shingle_sets(rows["text"], width)
        doc_ids = np.repeat(rows["doc_id"].to_numpy(), sizes)
        is_common = _find_indices(shingles, common.value[0]) >= 0
        partition_ids = _mix64(np.where(is_common, doc_ids, shingles)) % tasks
        order = np.argsort(
            partition_ids.astype(np.min_scalar_type(tasks)), kind="stable"
        )
        starts = np.flatnonzero(_is_run_start(partition_ids[order]))
        packed = {
            name: pa.array(
                [part.tobytes() for part in np.split(values, starts)[1:]], pa.binary()
            )
            for name, values in (
                ("shingles", shingles[order]),
                ("doc_ids", doc_ids[order]),
            )
        }
        yield pa.record_batch(
            {"task": partition_ids[order[starts]].astype(np.int32), **packed}
        )


def _build_inverted_index(
    batches: Iterator[pa.RecordBatch], common: Broadcast
) -> Iterator[pa.RecordBatch]:
    packed = {"shingles": bytearray(), "doc_ids": bytearray()}
    for batch in batches:
        for name, buffer in packed.items():
            for value in batch[name]:
                buffer += value.as_buffer()
    shingles, doc_ids = (np.frombuffer(buffer, np.int64) for buffer in packed.values())
    common_shingles, estimated_lengths = common.value
    common_indices = _find_indices(shingles, common_shingles)
    is_common = common_indices >= 0
    unit_weights = np.ones(is_common.sum(), np.int64)
    yield _make_postings_batch(
        doc_ids[is_common],
        shingles[is_common],
        estimated_lengths[common_indices[is_common]],
        unit_weights,
    )
    order = np.argsort(shingles)
    is_list_start = _is_run_start(shingles[order])
    shared_indices = order[
        ~(is_list_start & np.roll(is_list_start, -1)) & ~is_common[order]
    ]
    if len(shared_indices):
        yield _deduplicate_posting_lists(
            shingles[shared_indices], doc_ids[shared_indices]
        )


def _deduplicate_posting_lists(
    shingles: np.ndarray, doc_ids: np.ndarray
) -> pa.RecordBatch:
    """Deduplicate posting lists by a hash of their doc ids. Input must be sorted by shingle."""
    starts = np.flatnonzero(_is_run_start(shingles))
    lengths = np.diff(starts, append=len(shingles))
    list_ids = np.add.reduceat(_mix64(doc_ids), starts)
    _, first_indices, counts = np.unique(
        list_ids, return_index=True, return_counts=True
    )
    weights = np.zeros(len(starts), np.int64)
    weights[first_indices] = counts
    list_indices = np.repeat(np.arange(len(starts)), lengths)
    keep_mask = weights[list_indices] > 0
    return _make_postings_batch(
        doc_ids[keep_mask],
        *(column[list_indices[keep_mask]] for column in (list_ids, lengths, weights))
    )


def _make_postings_batch(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(list(columns), ["doc_id", "list_id", "length", "weight"])


def _find_indices(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if absent."""
    return pc.index_in(pa.array(values), pa.array(value_set)).fill_null(-1).to_numpy()


def _is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash so that sums and remainders are pseudorandom."""
    mixed = values.view(np.uint64) + _GOLDEN_RATIO_64
    for _ in range(3):
        mixed *= _GOLDEN_RATIO_64
        mixed ^= mixed >> np.uint64(31)
    return mixed.view(np.int64)
