"""Load a SentencePiece model as a table of pieces and their costs."""

from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
import sentencepiece

# A merge is encoded as rank * MERGE_POSITIONS + the position of the boundary it removes.
MERGE_POSITIONS = 1 << 32

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_NORMALIZER_PROBE = "A  \N{LATIN SMALL LIGATURE FI}\t"


@dataclass(frozen=True)
class PieceModel:
    """The SentencePiece model data needed for encoding and decoding.

    Attributes:
        pieces: the ``piece``, ``id`` and ``cost`` of every piece that can be matched in a text.
        surfaces: the decoded bytes of each token, indexed by id.
        first_byte_id: the id of the piece for byte 0. The other bytes follow consecutively.
        is_unigram: whether costs are negated scores (unigram) rather than lists of merges (BPE).
    """

    pieces: pa.Table
    surfaces: list[bytes]
    first_byte_id: int
    is_unigram: bool


def load_piece_model(path: str) -> PieceModel:
    """Load a lossless unigram or BPE model. It must have byte fallback and no normalisation."""
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    first_byte_id = processor.piece_to_id("<0x00>")
    expected = f" {_NORMALIZER_PROBE}".replace(" ", _SPACE_MARK)
    if (
        not processor.is_byte(first_byte_id)
        or processor.normalize(_NORMALIZER_PROBE) != expected
    ):
        raise ValueError(
            f"{path} must have byte fallback, and add only a leading space to a text."
        )

    surfaces, id_by_piece = [], {}
    for piece_id in range(processor.get_piece_size()):
        piece = processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
        if processor.is_byte(piece_id):
            surfaces.append(bytes([piece_id - first_byte_id]))
        elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
            surfaces.append(processor.decode([piece_id]).encode())
        else:
            surfaces.append(piece.encode())
            if not processor.is_unused(piece_id):
                id_by_piece[piece] = piece_id

    costs = {
        piece: -processor.get_score(piece_id) for piece, piece_id in id_by_piece.items()
    }
    if not (is_unigram := _is_unigram(processor)):
        costs = _merge_histories(costs)
    piece_ids = pa.array([id_by_piece[piece] for piece in costs], pa.int32())
    table = pa.table(
        {"piece": list(costs), "id": piece_ids, "cost": list(costs.values())}
    )
    return PieceModel(table, surfaces, first_byte_id, is_unigram)


def _is_unigram(processor: sentencepiece.SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which other model types do not support."""
    try:
        return bool(processor.nbest_encode_as_ids("a", 2))
    except RuntimeError:
        return False


def _merge_histories(costs: dict[str, float]) -> dict[str, list[int]]:
    """Return the sequence of BPE merges that builds each piece, omitting unreachable pieces."""
    rank_by_cost = {cost: rank for rank, cost in enumerate(sorted(set(costs.values())))}
    ranks = {piece: rank_by_cost[cost] for piece, cost in costs.items()}
    histories = {}
    for piece in ranks:
        boundaries, merges = list(range(len(piece) + 1)), []
        while candidates := [
            ranks[piece[start:end]] * MERGE_POSITIONS + boundary
            for (start, boundary), end in zip(pairwise(boundaries), boundaries[2:])
            if piece[start:end] in ranks
        ]:
            merges.append(min(candidates))
            boundaries.remove(merges[-1] % MERGE_POSITIONS)
        if len(boundaries) == 2:
            histories[piece] = merges
    return histories
