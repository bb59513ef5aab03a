"""Vectorized word tokenization, with words stored as NumPy arrays of offsets and 64-bit hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from helpside.llm.batches import (
    encode_utf8,
    lengths_to_offsets,
    iter_chunks,
    to_list_array,
    offsets_to_segment_ids,
)

WHITE_SPACE = b" \t\n\v\f\r"

# Multipliers of the SplitMix64 generator.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MIXER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MIXER = np.uint64(0x94D049BB133111EB)

_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST_MIXER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MIXER
    mixed ^= mixed >> 31
    return mixed


def salt_hashes(hashes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Salt hashes with their group ID so that they match only within a group."""
    return hashes + groups.astype(np.uint64) * _GOLDEN_RATIO


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort 64-bit hashes in ascending order."""
    # np.sort is much faster than np.argsort, so pack each index into the low bits of its sort key.
    mask = hashes.dtype.type((1 << len(hashes).bit_length()) - 1)
    keys = hashes & ~mask | np.arange(len(hashes), dtype=hashes.dtype)
    order = (np.sort(keys) & mask).view(np.int64)
    # Only hashes that differ solely in the low bits can still be out of order, so this is fast.
    return order[np.argsort(hashes[order], kind="stable")]


def first_occurrences(hashes: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each distinct hash, in ascending order."""
    order = argsort_hashes(hashes)
    is_first = np.ones(len(hashes), bool)
    is_first[order[1:]] = np.diff(hashes[order]) != 0
    return np.flatnonzero(is_first)


def hash_spans(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each non-empty span of ``raw``, reading it in 8-byte blocks."""
    blocks = np.ndarray(len(raw), "<u8", raw + bytes(8), strides=(1,))

    def hash_blocks(block_starts: np.ndarray, span_ends: np.ndarray) -> np.ndarray:
        remaining = span_ends - block_starts
        return mix64(
            salt_hashes(
                blocks[block_starts] & _BYTE_MASKS[np.minimum(remaining, 8)], remaining
            )
        )

    hashes = hash_blocks(starts, ends)
    long_spans = np.flatnonzero(ends - starts > 8)
    block_offsets = lengths_to_offsets((ends[long_spans] - starts[long_spans] - 1) // 8)
    span_ids = offsets_to_segment_ids(block_offsets)
    byte_offsets = 8 * (np.arange(1, len(span_ids) + 1) - block_offsets[span_ids])
    tail_hashes = hash_blocks(
        starts[long_spans][span_ids] + byte_offsets, ends[long_spans][span_ids]
    )
    hashes[long_spans] += np.add.reduceat(tail_hashes, block_offsets[:-1])
    return hashes


def hash_ngrams(
    hashes: np.ndarray, length: int, starts: np.ndarray | None = None
) -> np.ndarray:
    """Hash the n-gram of ``length`` items at each of ``starts``, or at every position by default.

    Without ``starts``, n-grams that extend past the last item are zero-padded.
    """
    padded = np.concatenate([hashes, np.zeros(length, np.uint64)])
    positions = slice(len(hashes)) if starts is None else starts
    combined = padded[positions].copy()
    for offset in range(1, length):
        combined *= _FIRST_MIXER
        combined += padded[offset:][positions]
    return mix64(combined)


class WordSpans:
    """Word spans for a batch of texts. A word is a maximal run of bytes not in ``separators``.

    Attributes:
        raw: the concatenated texts, each followed by a newline.
        starts, ends: the byte offsets of each word in ``raw``.
        hashes: the hash of each word after ASCII lowercasing.
        bounds: the index of each text's first word, followed by the total word count.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        encoded = encode_utf8(texts)
        self.raw = b"\n".join([*encoded, b""])
        in_word = (b"\n" + self.raw).translate(
            bytes(b not in separators for b in range(256))
        )
        edges = np.flatnonzero(np.diff(np.frombuffer(in_word, bool)))
        self.starts = edges[::2].copy()
        self.ends = edges[1::2].copy()
        self.hashes = hash_spans(self.raw.lower(), self.starts, self.ends)
        self.bounds = np.searchsorted(
            self.starts, lengths_to_offsets([len(text) + 1 for text in encoded])
        )

    def room(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.hashes)
        )

    def locate(self, word_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map global word indices to text indices and positions within those texts."""
        text_indices = np.searchsorted(self.bounds, word_indices, "right") - 1
        return text_indices, word_indices - self.bounds[text_indices]


class DictionaryEncoding(NamedTuple):
    """Texts encoded as ``codes`` that index the distinct ``words``, ordered by first appearance."""

    words: pa.StringArray
    codes: np.ndarray
    bounds: np.ndarray


def dictionary_encode(texts: pa.Array, split_table: np.ndarray) -> DictionaryEncoding:
    """Split texts into words without dropping any bytes, then dictionary-encode the words.

    Args:
        split_table: whether to split between two adjacent bytes, indexed as ``[first, second]``.
    """
    split_by_pair = split_table.T.ravel()
    word_arrays = []
    word_counts = [np.zeros(0, np.int64)]
    for chunk in iter_chunks(texts):
        encoded = encode_utf8(texts[chunk])
        raw = b"".join(encoded)
        bounds = lengths_to_offsets([len(text) for text in encoded])
        is_boundary = split_by_pair[
            np.ndarray(len(raw) + 1, "<u2", b"\0" + raw + b"\0", strides=(1,))
        ]
        is_boundary[bounds] = True
        offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(raw)]
        word_arrays.append(
            pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)
        )
        word_counts.append(np.diff(np.searchsorted(offsets, bounds)))
    dict_array = (
        pa.chunked_array(word_arrays, pa.string()).dictionary_encode().combine_chunks()
    )
    return DictionaryEncoding(
        dict_array.dictionary,
        dict_array.indices.to_numpy(),
        lengths_to_offsets(np.concatenate(word_counts)),
    )


def dictionary_decode(
    entries: pa.ListArray, codes: np.ndarray, bounds: np.ndarray
) -> pa.ListArray:
    """Look up ``codes`` in ``entries`` and concatenate the lists within each ``bounds`` segment."""
    decoded = entries.take(codes[bounds[0] : bounds[-1]])
    return to_list_array(decoded.offsets.to_numpy()[bounds - bounds[0]], decoded.values)
