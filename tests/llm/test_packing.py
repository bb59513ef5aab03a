import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from helpside.llm.packing import (
    PackingConfig,
    Piece,
    merge_leftovers,
    pack_documents,
    pack_online,
    explode_pieces,
)
from helpside.llm.queries import PACKING_TOKENIZER, tokenizer_file
from helpside.llm.tokenizing import TOKEN_DTYPE, tokenize
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, generate_text


def documents(*lengths: int) -> list[Piece]:
    return [
        Piece(doc_id, n, 0, np.arange(n, dtype=TOKEN_DTYPE))
        for doc_id, n in enumerate(lengths)
    ]


def get_piece_lengths(windows) -> list[list[int]]:
    return [[len(piece.ids) for piece in window.pieces] for window in windows]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_full_text_encoding(name):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    whitespace = [chr(code) for code in range(0x3001) if chr(code).isspace()]
    parts = [
        *"ab1.,'!éß漢🙂\x00",
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    parts = 3 * parts + whitespace
    texts = ["".join(rng.choices(parts, k=length % 40)) for length in range(5000)]
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [ids.tolist() for ids in tokenize(pa.array(texts), tokenizer)] == expected
    assert [ids.tolist() for ids in tokenize(pa.array([""]), tokenizer)] == [[]]


def test_online_packing_uses_best_fit_and_evicts_fullest_window():
    config = PackingConfig(length=10, open_windows=2, max_padding=10)
    windows = list(pack_online(documents(5, 7, 2, 8, 25, 1), config))
    assert get_piece_lengths(windows) == [[7, 2], [10], [10], [5, 5], [8, 1]]
    assert [window.is_open for window in windows] == [False] * 4 + [True]


def test_window_exceeding_max_padding_is_filled_before_flush():
    config = PackingConfig(length=10, open_windows=2, max_padding=1)
    assert get_piece_lengths(pack_online(documents(6, 7, 6), config)) == [
        [7, 3],
        [6, 3],
    ]
    merged = merge_leftovers(
        documents(6, 6, 9, 6), PackingConfig(10, max_padding=1), is_last=True
    )
    assert get_piece_lengths(merged) == [[9], [6, 4], [2, 6]]


def test_packs_each_token_exactly_once_within_padding_limit(spark):
    path = tokenizer_file(PACKING_TOKENIZER)
    rows = [(i, generate_text(i, i % 90)) for i in range(300)] + EDGE_CASE_ROWS
    config = PackingConfig(length=128, open_windows=4, max_padding=6, merged_at_once=2)
    pieces = explode_pieces(
        pack_documents(make_corpus(spark, rows, 5), path, config)
    ).collect()

    expected = Counter()
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    assert expected == Counter(
        (piece.doc_id, piece.doc_tokens, *indexed_token)
        for piece in pieces
        for indexed_token in enumerate(
            np.frombuffer(piece.ids, TOKEN_DTYPE).tolist(), piece.start
        )
    )

    seq_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == seq_lengths[piece.sequence_id]
            and piece.length == len(piece.ids) // 4 > 0
        )
        seq_lengths[piece.sequence_id] += piece.length
    sizes = sorted(seq_lengths.values())
    assert (
        sorted(seq_lengths) == list(range(len(seq_lengths)))
        and 122 <= sizes[1]
        and sizes[-1] == 128
    )


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_documents(
            make_corpus(spark, []), tokenizer_file(PACKING_TOKENIZER)
        ).collect()
        == []
    )
