"""Pack tokenised documents into fixed-length sequences using bounded-space online bin packing.

See Csirik and Johnson, "Bounded space on-line bin packing: best is better than first" (2001). Each
partition keeps a fixed number of bins open, places each piece in the best-fitting bin, and emits
the fullest bin when the piece fits in none. Most tokens are therefore never shuffled. Only the bins
still open at the end are shuffled: they are tree-merged a few partitions at a time.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import reduce
from itertools import batched
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    inline,
    lit,
    make_valid_utf8,
    substring,
)
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from helpside.llm.batches import release_memory
from helpside.llm.documents import text_or_empty
from helpside.llm.expressions import int_divide
from helpside.llm.scratch import store
from helpside.llm.tokenizing import TOKEN_DTYPE, tokenize

_WINDOWS_PER_BATCH = 256
_PIECE_TYPE = pa.struct(
    dict.fromkeys(["doc_id", "start", "length", "doc_tokens", "offset"], pa.int64())
)
_WINDOW_SCHEMA = pa.schema(
    {
        "packer": pa.int64(),
        "number": pa.int64(),
        "is_open": pa.bool_(),
        "pieces": pa.list_(_PIECE_TYPE),
        "ids": pa.binary(),
    }
)


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequence packing.

    Attributes:
        length: the maximum number of tokens per sequence.
        end_id: the id of the end token appended to every document.
        open_windows: the maximum number of open bins per task.
        max_padding: a bin evicted with more free space than this is first filled with the start of
            the piece that did not fit. Set it to ``length`` to split only overlong documents.
        merged_at_once: the merge fan-in, i.e. how many tasks' open bins one task merges.
    """

    length: int = 2048
    end_id: int = 1
    open_windows: int = 128
    max_padding: int = 32
    merged_at_once: int = 16

    def __post_init__(self):
        if (
            min(
                self.length,
                self.open_windows,
                self.max_padding + 1,
                self.merged_at_once - 1,
            )
            < 1
        ):
            raise ValueError(f"The settings leave no room to pack: {self}")


class Piece(NamedTuple):
    """A contiguous slice of a document's token ``ids``, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def split(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first ``length`` ids and the remainder."""
        tail = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), tail


@dataclass
class Bin:
    """A sequence being packed. It is open while more pieces may be added."""

    room: int
    pieces: list[Piece] = field(default_factory=list)
    is_open: bool = True

    def add(self, piece: Piece) -> None:
        """Append a copy of ``piece``, so that an open bin does not keep a larger array in memory."""
        self.pieces.append(piece._replace(ids=piece.ids.copy()))
        self.room -= len(piece.ids)


def pack_online(pieces: Iterable[Piece], config: PackingConfig) -> Iterator[Bin]:
    """Pack ``pieces`` by best fit, yielding bins as they close and then any that remain open."""
    by_free_space = attrgetter("room")
    open_bins: list[Bin] = []
    for piece in pieces:
        while len(piece.ids) > config.length:
            head, piece = piece.split(config.length)
            yield Bin(0, [head], is_open=False)
        if len(open_bins) == config.open_windows and open_bins[-1].room < len(
            piece.ids
        ):
            fullest_bin = open_bins.pop(0)
            if fullest_bin.room > config.max_padding:
                head, piece = piece.split(fullest_bin.room)
                fullest_bin.add(head)
            yield replace(fullest_bin, is_open=False)
        best_fit = bisect_left(open_bins, len(piece.ids), key=by_free_space)
        target_bin = (
            open_bins.pop(best_fit) if best_fit < len(open_bins) else Bin(config.length)
        )
        target_bin.add(piece)
        if target_bin.room:
            insort(open_bins, target_bin, key=by_free_space)
        else:
            yield replace(target_bin, is_open=False)
    yield from open_bins


def merge_leftovers(
    pieces: Iterable[Piece], config: PackingConfig, is_last: bool
) -> Iterator[Bin]:
    """Repack the pieces from open bins, longest first.

    The final merge repacks underfilled bins with only one bin open at a time, so that at most one
    sequence overall needs more than ``max_padding`` padding.
    """
    sorted_pieces = sorted(
        pieces, key=lambda piece: (-len(piece.ids), piece.doc_id or 0, piece.start)
    )
    pieces_to_repack = []
    for packed_bin in pack_online(sorted_pieces, config):
        if is_last and packed_bin.room > config.max_padding:
            pieces_to_repack += packed_bin.pieces
        else:
            yield packed_bin
    yield from pack_online(pieces_to_repack, replace(config, open_windows=1))


def pack_documents(
    docs: DataFrame, tokenizer_path: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return one row per sequence: a zero-based ``sequence_id``, ``pieces`` and unpadded ``ids``.

    ``ids`` are little-endian uint32 values. Each piece has its ``doc_id``, its ``start`` and
    ``length`` within the document's ``doc_tokens`` tokens, and its ``offset`` in the sequence. Every
    token is in exactly one piece; the piece's sequence depends on the partitioning of ``docs``.

    A null or empty text produces only the end token. Every row is packed, including duplicates and
    rows with a null id. Other input columns are ignored, and empty input gives no sequences.

    Args:
        tokenizer_path: path to a ``tokenizers`` JSON file. Only the driver needs access to it.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_bytes()
    )
    end_token = np.array([config.end_id], TOKEN_DTYPE)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        tokenizer = None
        for batch in batches:
            tokenizer = tokenizer or _load_tokenizer(tokenizer_broadcast.value)
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), tokenize(batch["text"], tokenizer)
            ):
                yield Piece(doc_id, len(ids) + 1, 0, np.concatenate([ids, end_token]))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = pack_online(tokenize_batches(batches), config)
        yield from _to_record_batches(bins, TaskContext.get().partitionId())
        release_memory()

    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    bins = store(texts.mapInArrow(pack_partition, from_arrow_schema(_WINDOW_SCHEMA)))
    max_packer_id = bins.agg(F.max("packer")).first()[0] or 1
    bins_by_level = []
    while max_packer_id:
        max_packer_id //= config.merged_at_once
        bins_by_level.append(bins.where(~col("is_open")))
        bins = store(
            _merge_level(bins.where("is_open"), config, is_last=not max_packer_id)
        )
    return _assign_sequence_ids([*bins_by_level, bins])


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode the output of ``pack_documents`` into one row per piece, with that piece's ``ids``."""
    exploded = sequences.select("sequence_id", "ids", inline("pieces"))
    byte_offset, n_bytes = (
        col(name).cast("int") * TOKEN_DTYPE.itemsize for name in ("offset", "length")
    )
    return exploded.withColumn("ids", substring("ids", byte_offset + 1, n_bytes))


def _load_tokenizer(tokenizer_json: bytes) -> Tokenizer:
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _merge_level(
    open_bins: DataFrame, config: PackingConfig, is_last: bool
) -> DataFrame:
    def iter_pieces(record: dict) -> Iterator[Piece]:
        ids = np.frombuffer(record["ids"], TOKEN_DTYPE)
        for piece in record["pieces"]:
            piece_tokens = ids[piece["offset"] :][: piece["length"]]
            yield Piece(
                piece["doc_id"], piece["doc_tokens"], piece["start"], piece_tokens
            )

    def merge_group(bins: pa.Table) -> pa.Table:
        pieces = [piece for record in bins.to_pylist() for piece in iter_pieces(record)]
        merged = merge_leftovers(pieces, config, is_last)
        return pa.Table.from_batches(
            _to_record_batches(merged, bins["packer"][0].as_py()), _WINDOW_SCHEMA
        )

    grouped = open_bins.withColumn(
        "packer", int_divide(col("packer"), config.merged_at_once)
    )
    return grouped.groupBy("packer").applyInArrow(
        merge_group, from_arrow_schema(_WINDOW_SCHEMA)
    )


def _to_record_batches(bins: Iterable[Bin], packer_id: int) -> Iterator[pa.RecordBatch]:
    def to_record(index: int, packed_bin: Bin) -> dict:
        pieces, offset = [], 0
        for piece in packed_bin.pieces:
            pieces.append(
                (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
            )
            offset += len(piece.ids)
        ids = b"".join(piece.ids for piece in packed_bin.pieces)
        return dict(
            zip(
                _WINDOW_SCHEMA.names,
                (packer_id, index, packed_bin.is_open, pieces, ids),
            )
        )

    for batch in batched(enumerate(bins), _WINDOWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(
            [to_record(*indexed_bin) for indexed_bin in batch], _WINDOW_SCHEMA
        )


def _assign_sequence_ids(bins_by_level: list[DataFrame]) -> DataFrame:
    """Assign consecutive sequence ids. The broadcast table has only one row per packing task."""
    level_dfs = (
        bins.withColumn("level", lit(level)) for level, bins in enumerate(bins_by_level)
    )
    sequences = reduce(DataFrame.union, level_dfs)
    running_total = F.sum("count").over(Window.orderBy("level", "packer"))
    counts = sequences.groupBy("level", "packer").count()
    offsets = counts.withColumn("first", running_total - col("count"))
    joined = sequences.join(broadcast(offsets), ["level", "packer"])
    return joined.select(
        (col("first") + col("number")).alias("sequence_id"), "pieces", "ids"
    )
