"""Extract language-independent numeric features from lines of text."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from helpside.llm.batches import offsets_to_segment_ids
from helpside.llm.words import (
    WHITE_SPACE,
    WordSpans,
    hash_ngrams,
    hash_spans,
    salt_hashes,
)

# Byte classes. Any byte not listed below is classified as a symbol.
_PLAIN, _UPPER, _FOREIGN, _DIGIT, _PAUSE, _EMPHASIS, _SYMBOL = _KINDS = range(7)
_BYTES_BY_CLASS = {
    _PLAIN: string.ascii_lowercase.encode() + WHITE_SPACE,
    _UPPER: string.ascii_uppercase.encode(),
    _FOREIGN: bytes(range(128, 256)),
    _DIGIT: string.digits.encode(),
    _PAUSE: b".,;:'\"()-",
    _EMPHASIS: b"!?",
}
_CLASS_BY_BYTE = bytes(
    next(
        (
            byte_class
            for byte_class, members in _BYTES_BY_CLASS.items()
            if byte in members
        ),
        _SYMBOL,
    )
    for byte in range(256)
)

FEATURES = (
    "log_words",
    "log_word_length",
    "upper_case",
    "digits",
    "pauses",
    "emphasis",
    "symbols",
    "short_words",
    "words_starting_oddly",
    "words_ending_oddly",
    "words_repeated_in_line",
    "words_repeated_at_once",
    "phrases_repeated_in_text",
    "log_copies_in_text",
    "ends_with_full_stop",
)


class LineFeatures(NamedTuple):
    """A ``FEATURES`` row and a length per non-blank line, with per-text offsets in ``bounds``."""

    features: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Compute the features of every non-blank line. Lengths are in bytes."""
    words = WordSpans(texts)
    data = np.frombuffer(words.raw, np.uint8)
    byte_classes = np.frombuffer(words.raw.translate(_CLASS_BY_BYTE), np.uint8)
    word_bounds = np.union1d(
        [0], np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))
    )
    starts = words.starts[word_bounds[:-1]]
    ends = words.ends[word_bounds[1:] - 1]
    bounds = np.searchsorted(word_bounds, words.bounds)
    line_ids = offsets_to_segment_ids(word_bounds)
    n_words = np.diff(word_bounds)
    lengths = ends - starts

    def word_ratio(matched_line_ids: np.ndarray) -> np.ndarray:
        return np.bincount(matched_line_ids, minlength=len(n_words)) / n_words

    sqrt_class_ratios = np.sqrt(
        _count_byte_classes(byte_classes, starts) / lengths[:, None]
    )
    is_adjacent_repeat = (words.hashes[1:] == words.hashes[:-1]) & (
        line_ids[1:] == line_ids[:-1]
    )
    word_keys = salt_hashes(words.hashes, line_ids)
    trigram_keys = salt_hashes(
        hash_ngrams(words.hashes, 3), offsets_to_segment_ids(words.bounds)
    )
    is_complete = words.room() >= 3
    line_keys = salt_hashes(
        hash_spans(words.raw, starts, ends), offsets_to_segment_ids(bounds)
    )
    _, inverse, counts = np.unique(line_keys, return_inverse=True, return_counts=True)
    columns = {
        "log_words": np.log(n_words),
        "log_word_length": np.log((lengths + 1) / n_words),
        "upper_case": sqrt_class_ratios[:, _UPPER],
        "digits": sqrt_class_ratios[:, _DIGIT],
        "pauses": sqrt_class_ratios[:, _PAUSE],
        "emphasis": sqrt_class_ratios[:, _EMPHASIS],
        "symbols": sqrt_class_ratios[:, _SYMBOL],
        "short_words": word_ratio(line_ids[words.ends - words.starts <= 3]),
        "words_starting_oddly": word_ratio(
            line_ids[byte_classes[words.starts] >= _PAUSE]
        ),
        "words_ending_oddly": word_ratio(
            line_ids[byte_classes[words.ends - 1] >= _EMPHASIS]
        ),
        "words_repeated_in_line": word_ratio(
            _find_lines_with_duplicates(word_keys, line_ids)
        ),
        "words_repeated_at_once": word_ratio(line_ids[1:][is_adjacent_repeat]),
        "phrases_repeated_in_text": word_ratio(
            _find_lines_with_duplicates(
                trigram_keys[is_complete], line_ids[is_complete]
            )
        ),
        "log_copies_in_text": np.log(counts[inverse]),
        "ends_with_full_stop": data[ends - 1] == ord("."),
    }
    return LineFeatures(
        np.column_stack([columns[name] for name in FEATURES]), lengths, bounds
    )


def _count_byte_classes(byte_classes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Count the bytes of each class per line, excluding ``_PLAIN``."""
    positions = np.flatnonzero(byte_classes != _PLAIN)
    line_ids = offsets_to_segment_ids(
        np.append(np.searchsorted(positions, starts), len(positions))
    )
    counts = np.bincount(
        line_ids * len(_KINDS) + byte_classes[positions],
        minlength=len(starts) * len(_KINDS),
    )
    return counts.reshape(-1, len(_KINDS))


def _find_lines_with_duplicates(hashes: np.ndarray, line_ids: np.ndarray) -> np.ndarray:
    """Return the line id of every item whose hash occurs more than once."""
    # Pack the line id into the low bits of the hash so a plain sort can replace a slower argsort.
    n_bits = int(line_ids.max(initial=0)).bit_length()
    packed = np.sort(hashes >> n_bits << n_bits | line_ids.astype(np.uint64))
    is_duplicate = np.zeros(len(packed), bool)
    is_duplicate[1:] = (packed[1:] ^ packed[:-1]) >> n_bits == 0
    is_duplicate[:-1] |= is_duplicate[1:]
    return (packed[is_duplicate] & np.uint64((1 << n_bits) - 1)).astype(np.int64)
