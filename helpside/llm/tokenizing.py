"""Byte-level tokenization that encodes each distinct word only once."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from helpside.llm.batches import (
    encode_utf8,
    lengths_to_offsets,
    iter_chunks,
    to_list_array,
)
from helpside.llm.words import dictionary_encode, dictionary_decode

TOKEN_DTYPE = np.dtype("<u4")

_WORDS_PER_CALL = 200


def tokenize(texts: pa.Array, tokenizer: Tokenizer) -> Iterator[np.ndarray]:
    """Yield the token ids of each text, without adding special tokens."""
    if not _supports_wordwise_encoding(tokenizer):
        yield from (_encode(text.as_py(), tokenizer) for text in texts)
        return

    words, codes, offsets = dictionary_encode(texts, _safe_split_table())
    entries = _tokenize_words(words, tokenizer)
    for chunk in iter_chunks(texts):
        decoded = dictionary_decode(
            entries, codes, offsets[chunk.start : chunk.stop + 1]
        )
        ids = decoded.values.to_numpy()
        yield from (
            ids[start:end]
            for start, end in pairwise(decoded.offsets.to_numpy().tolist())
        )


def _supports_wordwise_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer's only preprocessing is the standard byte-level regex split."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            map(_is_plain_added_token, tokenizer.get_added_tokens_decoder().values())
        )
    )


def _is_plain_added_token(added: AddedToken) -> bool:
    needs_context = added.lstrip or added.rstrip or added.single_word
    return (
        not needs_context
        and added.content.isascii()
        and set(added.content).isdisjoint(" .,")
    )


def _safe_split_table() -> np.ndarray:
    """Build a lookup table of byte pairs that the byte-level regex splits in any context."""
    can_split = np.zeros((256, 256), bool)
    for byte in range(ord("!"), ord("~") + 1):
        can_split[byte, list(b" .," if chr(byte).isalnum() else b" ")] = True
    # Split between a continuation byte and a space, unless that byte can end Unicode whitespace.
    can_split[0x80:0xC0, ord(" ")] = True
    can_split[[*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF], ord(" ")] = False
    return can_split


def _encode(text: str, tokenizer: Tokenizer) -> np.ndarray:
    # Unlike ``encode``, ``encode_batch_fast`` skips tracking token offsets.
    [encoding] = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return np.array(encoding.ids, TOKEN_DTYPE)


def _tokenize_words(words: pa.StringArray, tokenizer: Tokenizer) -> pa.ListArray:
    """Tokenize words concatenated at safe boundaries, then regroup ids per word by token length."""
    encoded = encode_utf8(words)
    raw = b"".join(encoded)
    offsets = lengths_to_offsets([len(word) for word in encoded])
    data = np.frombuffer(raw, np.uint8)
    boundaries = offsets[1:-1]
    unsafe_boundaries = boundaries[
        ~_safe_split_table()[data[boundaries - 1], data[boundaries]]
    ]
    split_points = np.union1d(
        [*offsets[::_WORDS_PER_CALL], len(raw)], unsafe_boundaries
    ).tolist()
    parts = [
        _encode(raw[start:end].decode(), tokenizer)
        for start, end in pairwise(split_points)
    ]
    ids = np.concatenate([np.zeros(0, TOKEN_DTYPE), *parts])

    # A byte-level token's string has one character per byte.
    unique_ids = np.flatnonzero(np.bincount(ids))
    n_bytes = np.zeros(ids.max(initial=0) + 1, np.int64)
    n_bytes[unique_ids] = [
        len(tokenizer.id_to_token(token_id)) for token_id in unique_ids.tolist()
    ]
    return to_list_array(
        np.searchsorted(lengths_to_offsets(n_bytes[ids]), offsets), ids
    )
