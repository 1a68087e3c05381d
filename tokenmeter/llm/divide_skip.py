"""DivideSkip T-occurrence search over weighted posting lists.

Based on Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String
Searches" (2008). A list of weight w is equivalent to w identical lists.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from heapq import heapify, heappop, heappush
from math import log2

# Record ids in ascending order, and the weight of the list.
WeightedList = tuple[Sequence[int], int]

# The paper's coefficient that controls how much of the threshold is allocated to the long lists.
_MU = 0.0085


def divide_skip(
    posting_lists: Iterable[WeightedList],
    threshold: int,
    next_candidate: Callable[[int], int] = lambda record_id: record_id,
) -> Iterator[tuple[int, int]]:
    """Yield ``(record_id, weight)`` for each record whose total list weight reaches ``threshold``.

    The longest lists, whose combined weight is below the threshold, are only probed by binary
    search. The rest are merged with a heap. ``next_candidate`` returns the first record id at or
    after a given one that the caller still needs, so the merge can skip those in between.
    """
    short_lists = sorted(
        (entry for entry in posting_lists if entry[0]), key=lambda entry: len(entry[0])
    )
    if not short_lists:
        return
    max_long_weight = min(
        threshold - 1, threshold / (_MU * log2(len(short_lists[-1][0])) + 1)
    )
    long_lists, long_weight = [], 0
    while short_lists and long_weight + short_lists[-1][1] <= max_long_weight:
        long_lists.append(short_lists.pop())
        long_weight += long_lists[-1][1]
    long_lists.reverse()
    for record_id, weight in _merge_skip(
        short_lists, threshold - long_weight, next_candidate
    ):
        weight += long_weight
        for record_ids, list_weight in long_lists:
            position = bisect_left(record_ids, record_id)
            if position == len(record_ids) or record_ids[position] != record_id:
                weight -= list_weight
                if weight < threshold:
                    break
        else:
            yield record_id, weight


def _merge_skip(
    posting_lists: list[WeightedList],
    threshold: int,
    next_candidate: Callable[[int], int],
) -> Iterator[tuple[int, int]]:
    heap = [
        (record_ids[0], list_idx)
        for list_idx, (record_ids, _) in enumerate(posting_lists)
    ]
    heapify(heap)
    while heap:
        record_id, popped, weight = heap[0][0], [], 0
        while heap and heap[0][0] == record_id:
            popped.append(heappop(heap)[1])
            weight += posting_lists[popped[-1]][1]
        if weight >= threshold:
            if next_candidate(record_id) == record_id:
                yield record_id, weight
            target_id = next_candidate(record_id + 1)
        else:
            # Lists whose combined weight is below the threshold cannot produce a match on their own.
            while heap and weight + posting_lists[heap[0][1]][1] < threshold:
                popped.append(heappop(heap)[1])
                weight += posting_lists[popped[-1]][1]
            if not heap:
                return
            target_id = next_candidate(heap[0][0])
        while heap and heap[0][0] < target_id:
            popped.append(heappop(heap)[1])
        for list_idx in popped:
            record_ids = posting_lists[list_idx][0]
            position = bisect_left(record_ids, target_id)
            if position < len(record_ids):
                heappush(heap, (record_ids[position], list_idx))
