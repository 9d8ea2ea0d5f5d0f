"""Union and difference of posting lists (ascending lists of distinct ids).

Merges use galloping search (Demaine, López-Ortiz and Munro, 2000): they find the next crossover
point with doubling strides and copy the preceding slice in bulk, so their cost depends on how often
the lists interleave rather than on their length.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Sequence

PostingList = list[int]


def galloping_search(ids: PostingList, target: int, start: int) -> int:
    """Return the first index from ``start`` whose id is at least ``target``, or ``len(ids)``."""
    probe, stride, end = start, 1, len(ids)
    while probe < end and ids[probe] < target:
        start = probe + 1
        probe = probe + stride
        stride = 2 * stride
    return bisect_left(ids, target, start, min(probe, end))


def union(posting_lists: Sequence[PostingList]) -> PostingList:
    """Return the union of ``posting_lists`` using a single k-way merge."""
    heap = sorted(
        (ids[0], list_index, 0) for list_index, ids in enumerate(posting_lists) if ids
    )
    merged: PostingList = []
    while heap:
        min_id, list_index, start = heapq.heappop(heap)
        ids = posting_lists[list_index]
        stop = galloping_search(ids, heap[0][0], start + 1) if heap else len(ids)
        is_duplicate = bool(merged) and merged[-1] == min_id
        merged += ids[start + is_duplicate : stop]
        if stop < len(ids):
            heapq.heappush(heap, (ids[stop], list_index, stop))
    return merged


def difference(ids: PostingList, excluded: PostingList) -> PostingList:
    """Return the ``ids`` that are not in ``excluded``."""
    result: PostingList = []
    i = j = 0
    while i < len(ids) and (j := galloping_search(excluded, ids[i], j)) < len(excluded):
        if excluded[j] == ids[i]:
            i, j = i + 1, j + 1
        else:
            stop = galloping_search(ids, excluded[j], i + 1)
            result += ids[i:stop]
            i = stop
    return result + ids[i:]
