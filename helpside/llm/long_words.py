"""The Viterbi search of ``piece_lattice`` for words of any length.

A fold in Spark copies whole paths at every step, which is quadratic in the word length. Here each
position stores only a backpointer: the last piece of its best path. The lattice and costs are the same.
"""

from collections.abc import Iterator, Mapping
from math import inf

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from helpside.llm.piece_model import PieceModel


def encode_long_word(word: Column, model: PieceModel) -> Column:
    """Return the token ids of the lowest-cost path through the full lattice of a non-null ``word``."""
    vocab = model.pieces
    first_byte_id = model.first_byte_id
    search = _search_by_scores if model.is_unigram else _search_by_merges

    @arrow_udf("array<int>")
    def encode_batch(words: pa.Array) -> pa.Array:
        pieces = vocab["piece"].to_pylist()
        piece_to_id, costs = (
            dict(zip(pieces, vocab[name].to_pylist())) for name in ("id", "cost")
        )
        suffixes = {piece[start:] for piece in pieces for start in range(len(piece))}

        def encode_word(text: str) -> list[int]:
            backpointers = search(_iter_pieces_by_end(text, costs, suffixes), costs)
            end = len(text)
            token_ids = []
            while end:
                piece = backpointers[end]
                if piece in piece_to_id:
                    token_ids.append(piece_to_id[piece])
                else:
                    token_ids += [
                        first_byte_id + byte for byte in reversed(piece.encode())
                    ]
                end -= len(piece)
            return token_ids[::-1]

        return pa.array(map(encode_word, words.to_pylist()), pa.list_(pa.int32()))

    return encode_batch(word)


def _iter_pieces_by_end(
    text: str, costs: Mapping, suffixes: set[str]
) -> Iterator[list[str]]:
    """For each position, yield its character and all longer vocabulary pieces that end there."""
    for end, character in enumerate(text, 1):
        candidates, start = [character], end - 2
        while start >= 0 and (piece := text[start:end]) in suffixes:
            if piece in costs:
                candidates.append(piece)
            start -= 1
        yield candidates


def _search_by_scores(
    pieces_by_end: Iterator[list[str]], costs: Mapping[str, float]
) -> list[str]:
    """For each position, return the last piece of the path with the lowest total cost."""
    backpointers, best_costs = [""], [0.0]
    for candidates in pieces_by_end:
        path_costs = {
            piece: best_costs[-len(piece)] + costs.get(piece, 0.0)
            for piece in candidates[::-1]
        }
        backpointers.append(min(path_costs, key=path_costs.get))
        best_costs.append(path_costs[backpointers[-1]])
    return backpointers


def _search_by_merges(
    pieces_by_end: Iterator[list[str]], costs: Mapping[str, list[int]]
) -> list[str]:
    """For each position, return the last piece of the path with the smallest sorted merge list.

    The smaller of two lists is the one with the best merge that they do not share, so two paths
    only need to be traced back to where they diverge.
    """
    backpointers = [""]

    def has_lower_cost(candidate: str, current_best: str) -> bool:
        starts = [len(backpointers)] * 2
        merges = (set(), set())

        def backtrack(path: int, piece: str) -> None:
            starts[path] -= len(piece)
            merges[path].update(merge + starts[path] for merge in costs.get(piece, ()))

        backtrack(0, candidate)
        backtrack(1, current_best)
        while starts[0] != starts[1]:
            backtrack(starts.index(max(starts)), backpointers[max(starts)])
        return min(merges[0] ^ merges[1], default=inf) in merges[0]

    for best, *candidates in pieces_by_end:
        for piece in candidates:
            if has_lower_cost(piece, best):
                best = piece
        backpointers.append(best)
    return backpointers
