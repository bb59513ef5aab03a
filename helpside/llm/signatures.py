"""Shingle sets, MinHash signatures, and helpers for comparing signatures."""

import heapq
import math
from bisect import bisect_left
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from helpside.llm.batches import lengths_to_offsets
from helpside.llm.words import WordSpans, hash_ngrams, mix64


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets.

    A text with fewer than ``shingle_size`` words has one shingle, or none if it has no words.
    """
    words = WordSpans(texts)
    ngram_hashes = hash_ngrams(words.hashes, shingle_size)
    sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start < shingle_size:
            sets.append(hash_ngrams(words.hashes[start:end], shingle_size)[:1])
        else:
            sorted_hashes = np.sort(ngram_hashes[start : end - shingle_size + 1])
            sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
    return np.concatenate(sets), lengths_to_offsets(
        [len(shingles) for shingles in sets]
    )


def reduce_sets(
    operation: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each set's values with ``operation``, returning zero for empty sets."""
    non_empty = offsets[1:] > offsets[:-1]
    results = np.zeros(len(non_empty), np.uint64)
    results[non_empty] = operation.reduceat(values, offsets[:-1][non_empty])
    return results


def set_digests(shingles: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Compute a 128-bit digest of each shingle set."""
    halves = [
        reduce_sets(np.add, values, offsets) for values in (shingles, mix64(shingles))
    ]
    return [digest.tobytes() for digest in np.column_stack(halves)]


def minhash(shingles: np.ndarray, offsets: np.ndarray, n_hashes: int) -> np.ndarray:
    """Compute one MinHash signature per set. Each entry encodes both its index and its value."""
    multipliers = mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)) | np.uint64(1)
    minima = [
        reduce_sets(np.minimum, shingles * factor, offsets) for factor in multipliers
    ]
    return np.column_stack(minima) * n_hashes + np.arange(n_hashes, dtype=np.uint64)


def match_threshold(n_hashes: int, similarity: float, max_miss_rate: float) -> int:
    """Return the highest number of MinHash collisions that can be required for a match.

    Pairs with the given ``similarity`` have a false negative rate of at most ``max_miss_rate``.
    """
    cumulative_prob = 0.0
    for count in range(n_hashes):
        n_choose_k = math.comb(n_hashes, count)
        cumulative_prob += (
            n_choose_k * similarity**count * (1 - similarity) ** (n_hashes - count)
        )
        if cumulative_prob > max_miss_rate:
            return count
    return n_hashes


def merge_skip(lists: Sequence[Sequence[int]], threshold: int) -> list[int]:
    """Find the values that occur in at least ``threshold`` of the strictly ascending ``lists``.

    See Li, Lu and Lu, "Efficient merging and filtering algorithms for approximate string searches"
    (2008). No value below the ``threshold``-th smallest list head can occur often enough, so lists
    with smaller heads skip ahead to it.
    """
    heap = [(values[0], list_idx, 0) for list_idx, values in enumerate(lists) if values]
    heapq.heapify(heap)
    matches = []
    while len(heap) >= threshold:
        popped = [heapq.heappop(heap) for _ in range(threshold)]
        target = popped[-1][0]
        if popped[0][0] == target:
            matches.append(target)
            while heap and heap[0][0] == target:
                popped.append(heapq.heappop(heap))
            target += 1
        for _, list_idx, position in popped:
            position = bisect_left(lists[list_idx], target, position)
            if position < len(lists[list_idx]):
                heapq.heappush(heap, (lists[list_idx][position], list_idx, position))
    return matches
