"""SentencePiece encoding via a join and a Viterbi fold, and decoding as a column expression.

Each word's substrings are joined with the vocabulary table. The matches are the edges of the word's
lattice, and a fold over them finds the minimum-cost path.

For a unigram model, the path cost is the sum of its negated scores. BPE scores are merge ranks and
cannot be meaningfully summed, so a BPE path's cost is the sorted list of merges that build its
pieces, compared lexicographically. BPE greedily applies the best remaining merge, so its result
has the smallest list, and the same fold reproduces its ids exactly.

Texts are split into words at boundaries that no piece can span. Each distinct word is segmented
once and reused across many documents. The documents themselves are dictionary-encoded, staged in a
bucketed table, and never shuffled.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_min,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    explode,
    first,
    flatten,
    get,
    inline,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)
from pyspark.sql.types import StructType

from helpside.distributed.joins import get_shuffle_partitions
from helpside.llm.batches import (
    encode_utf8,
    limit_arrow_batch_size,
    lengths_to_offsets,
    iter_chunks,
    to_list_array,
)
from helpside.llm.expressions import let
from helpside.llm.long_words import encode_long_word
from helpside.llm.piece_model import PieceModel
from helpside.llm.scratch import store, store_bucketed
from helpside.llm.words import dictionary_encode, dictionary_decode

# The fold is quadratic in word length, so longer words use a search with backpointers instead.
MAX_FOLD_WORD_BYTES = 512

# A block is a run of consecutive documents that share a dictionary and are decoded in one task.
BLOCK_BYTES = 48 << 20

# A block id packs the partition id (high bits) and the block's index in that partition (low bits).
_POSITION_BITS = 24
# Words are deduplicated per region of 2**10 tasks, which bounds each word's list of references.
_REGION_BITS = _POSITION_BITS + 10
# Length in characters of the suffix used to look up the longest piece that can end at a position.
_SUFFIX_LENGTH = 3
_SUFFIX_SCHEMA = pa.schema({"ending": pa.string(), "longest": pa.int32()})

# A path stores a *marker* (end position and id) per piece. Markers sort by end, after all merges.
_MARKER_BASE = 2**62
_ID_BITS = 32
_NO_PIECE = 2**_ID_BITS - 1


def encode(
    docs: DataFrame,
    model: PieceModel,
    keep: Sequence[str] = ("doc_id",),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize each row's full text and return the ``keep`` columns with the token ``ids``.

    The ids match the SentencePiece library's, except that a literal U+2581 uses byte fallback
    instead of being treated as a space, so the text still round-trips.

    Null or empty text produces no tokens. Null document ids and duplicate rows need no special
    handling, empty input gives empty output, and a ``keep`` column named ``ids`` is overwritten.

    Args:
        block_bytes: larger blocks shuffle fewer words but use more memory. Does not affect the ids.
    """
    keep = [name for name in keep if name.lower() != "ids"]
    prefixed = when(col("text") != "", concat(lit(" "), make_valid_utf8("text")))
    rows = docs.select(
        struct(*keep).alias("kept"), prefixed.otherwise("").alias("text")
    )
    blocks = store_bucketed(
        _dictionary_encode_blocks(rows, model, block_bytes), "block"
    )

    words = blocks.select(
        "block", "first_code", posexplode("new_words").alias("rank", "word")
    )
    ref = struct("block", (col("first_code") + col("rank")).alias("code"))
    # Words are small but expensive to segment, so partitions must not be coalesced by byte size.
    distinct_words = (
        words.select(
            "word", shiftright("block", _REGION_BITS).alias("region"), ref.alias("use")
        )
        .repartition(get_shuffle_partitions(docs.sparkSession), "word", "region")
        .groupBy("word", "region")
        .agg(collect_list("use").alias("uses"))
    )
    segmented = segment_words(distinct_words, model, key=["word", "region"])
    return _decode_blocks_to_ids(blocks, store(segmented.select(inline("uses"), "ids")))


def segment_words(
    words: DataFrame, model: PieceModel, key: Sequence[str] = ("word",)
) -> DataFrame:
    """Add the token ``ids`` of each non-empty ``word``. Rows must be unique on ``key``."""
    is_long = octet_length("word") > MAX_FOLD_WORD_BYTES
    long_words = words.where(is_long).withColumn(
        "ids", encode_long_word(col("word"), model)
    )
    return _segment_short_words(words.where(~is_long), model, key).unionByName(
        long_words
    )


def _segment_short_words(
    words: DataFrame, model: PieceModel, key: Sequence[str]
) -> DataFrame:
    pieces = words.sparkSession.createDataFrame(model.pieces)
    end, length = col("end"), col("length")
    # Only the vocabulary is broadcast. Out-of-vocabulary characters use byte fallback.
    edges = _candidate_substrings(words, model).join(broadcast(pieces), "piece", "left")
    edges = edges.where(col("id").isNotNull() | (length == 1))

    # Carry the non-key columns on each word's first edge only.
    non_key_cols = [name for name in words.columns if name not in key]
    edges = edges.withColumns(
        {name: when(end == 1, col(name)) for name in non_key_cols}
    )
    shifted_end = shiftleft(end.cast("long"), _ID_BITS)
    marker = (_MARKER_BASE + shifted_end + coalesce("id", lit(_NO_PIECE))).alias("mark")
    lattices = edges.groupBy(*key).agg(
        sort_array(collect_list(struct(end, length, marker, "cost"))).alias("edges"),
        *[first(name, ignorenulls=True).alias(name) for name in non_key_cols],
    )
    ids = _viterbi(col("word"), col("edges"), model)
    return lattices.select(*words.columns, ids.alias("ids"))


def decode(ids: Column, model: PieceModel) -> Column:
    """Decode token ``ids`` to text, returning null for null input.

    Control ids and out-of-vocabulary ids are skipped, and invalid UTF-8 bytes become U+FFFD.
    """
    # A piece may be a partial character, so bytes are concatenated as Latin-1 characters. Passing
    # Spark one delimited string to split is also much faster than passing a list.
    separator = chr(256)
    joined = separator.join(surface.decode("latin-1") for surface in model.surfaces)
    surfaces = split(lit(joined), separator)
    latin1_text = array_join(transform(ids, lambda number: get(surfaces, number)), "")

    def strip_leading_space(text: Column) -> Column:
        return when(text.startswith(" "), substr(text, lit(2))).otherwise(text)

    raw = F.encode(let(latin1_text, strip_leading_space), "ISO-8859-1")
    return make_valid_utf8(raw.cast("string"))


def _candidate_substrings(words: DataFrame, model: PieceModel) -> DataFrame:
    """Explode words into candidate ``piece`` rows with ``end`` and ``length`` in characters.

    Substring length is capped by the longest piece with the same suffix, which prunes most
    candidates. The suffix lookup table is no larger than the vocabulary.
    """
    by_length = sorted(model.pieces["piece"].to_pylist(), key=len)
    max_lengths = {
        piece[-_SUFFIX_LENGTH:]: len(piece)
        for piece in by_length
        if len(piece) >= _SUFFIX_LENGTH
    }
    table = pa.table(
        [list(max_lengths), list(max_lengths.values())], schema=_SUFFIX_SCHEMA
    )
    suffixes = words.sparkSession.createDataFrame(table)
    end, length = col("end"), col("length")
    length_limit = least(end, coalesce("longest", lit(_SUFFIX_LENGTH - 1)))
    return (
        words.withColumn("end", explode(sequence(lit(1), F.length("word"))))
        .withColumn(
            "ending", substring("word", end - _SUFFIX_LENGTH + 1, _SUFFIX_LENGTH)
        )
        .join(broadcast(suffixes), "ending", "left")
        .withColumn("length", explode(sequence(lit(1), length_limit)))
        .withColumn("piece", substring("word", end - length + 1, length))
    )


def _viterbi(word: Column, edges: Column, model: PieceModel) -> Column:
    """Return the token ids of the minimum-cost path, given edges sorted by end and length.

    Each fold step finds the best path to one position. Spark copies the accumulator at every step,
    so it holds only the paths that an edge can still extend, most recent first.
    """
    no_markers = array().cast("array<long>")
    if model.is_unigram:
        empty, extend = (
            struct(lit(0.0).alias("cost"), no_markers.alias("marks")),
            _add_score,
        )
    else:
        empty, extend = no_markers, _add_merges

    def find_best_path(max_edge_length: Column) -> Column:
        def step(paths: Column, in_edges: Column) -> Column:
            candidates = transform(
                in_edges, lambda edge: extend(paths[edge["length"] - 1], edge)
            )
            return F.slice(
                array_prepend(paths, array_min(candidates)), 1, max_edge_length
            )

        return aggregate(_group_edges_by_end(edges), array(empty), step)[0]

    def marker_to_ids(marker: Column) -> Column:
        piece_id = marker.bitwiseAND(_NO_PIECE)
        end = shiftright(marker - _MARKER_BASE, _ID_BITS).cast("int")
        fallback_ids = _byte_ids(substring(word, end, 1), model.first_byte_id)
        return when(piece_id == _NO_PIECE, fallback_ids).otherwise(
            array(piece_id.cast("int"))
        )

    path = let(array_max(edges["length"]), find_best_path)
    markers = (
        path["marks"]
        if model.is_unigram
        else F.filter(path, lambda x: x >= _MARKER_BASE)
    )
    return flatten(transform(markers, marker_to_ids))


def _group_edges_by_end(edges: Column) -> Column:
    """Group sorted edges by end position. Every group starts with an edge of length 1."""

    def split_groups(starts: Column) -> Column:
        def slice_group(start: Column, position: Column) -> Column:
            stop = coalesce(get(starts, position + 1), size(edges))
            return F.slice(edges, start + 1, stop - start)

        return transform(starts, slice_group)

    indices = sequence(lit(0), size(edges) - 1)
    return let(
        F.filter(indices, lambda number: edges[number]["length"] == 1), split_groups
    )


def _add_score(path: Column, edge: Column) -> Column:
    """Extend a unigram path, a struct of total ``cost`` and piece markers, by one edge."""
    cost = path["cost"] + coalesce(edge["cost"], lit(0.0))
    markers = array_append(path["marks"], edge["mark"])
    return struct(cost.alias("cost"), markers.alias("marks"))


def _add_merges(path: Column, edge: Column) -> Column:
    """Extend a BPE path, a sorted array of merges followed by piece markers, by one edge."""
    with_marker = array_append(path, edge["mark"])
    merges = transform(edge["cost"], lambda merge: merge + edge["end"] - edge["length"])
    # Spark does no codegen inside a lambda, where ``flatten`` is much faster than ``concat``.
    merged = sort_array(flatten(array(merges, with_marker)))
    return when(edge["length"] == 1, with_marker).otherwise(merged)


def _byte_ids(character: Column, first_byte_id: int) -> Column:
    def get_byte_id(position: Column) -> Column:
        hex_digits = F.hex(substring(character.cast("binary"), position, 1))
        return conv(hex_digits, 16, 10).cast("int") + first_byte_id

    return transform(sequence(lit(1), octet_length(character)), get_byte_id)


def _safe_split_table(model: PieceModel) -> np.ndarray:
    """Build a lookup table of byte pairs that span a character boundary and occur in no piece."""
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    # 0xFF never occurs in UTF-8, so it is a safe delimiter between pieces.
    piece_bytes = np.frombuffer(
        b"\xff".join(encode_utf8(model.pieces["piece"])), np.uint8
    )
    can_split[piece_bytes[:-1], piece_bytes[1:]] = False
    return can_split


class _BlockDictionary:
    """A block's word dictionary, built batch by batch to avoid buffering texts in memory."""

    def __init__(self, number: int):
        self.number = number
        self.n_bytes = 0
        self.words = pa.array([], pa.string())

    def add(self, batch: pa.RecordBatch, can_split: np.ndarray) -> pa.RecordBatch:
        """Dictionary-encode each text, returning its ``codes`` and the ``new_words`` it adds."""
        words, local_codes, offsets = dictionary_encode(batch["text"], can_split)
        n_existing = len(self.words)
        combined = pa.concat_arrays([self.words, words]).dictionary_encode()
        self.words = combined.dictionary
        self.n_bytes += batch.nbytes

        codes = combined.indices.to_numpy()[n_existing:][local_codes]
        dict_sizes = (
            np.maximum.accumulate(np.insert(codes, 0, n_existing - 1))[offsets] + 1
        )
        buffers = [
            None,
            pa.py_buffer((4 * offsets).astype(np.int32)),
            pa.py_buffer(codes),
        ]
        return pa.record_batch(
            {
                "kept": batch["kept"],
                "block": np.full(len(batch), self.number),
                "codes": pa.Array.from_buffers(pa.binary(), len(batch), buffers),
                "first_code": dict_sizes[:-1],
                "new_words": to_list_array(
                    dict_sizes - n_existing, self.words[n_existing:]
                ),
            }
        )


def _dictionary_encode_blocks(
    df: DataFrame, model: PieceModel, block_bytes: int
) -> DataFrame:
    """Split each partition's texts into blocks and dictionary-encode their words."""
    can_split = _safe_split_table(model)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _BlockDictionary(TaskContext.get().partitionId() << _POSITION_BITS)
        for batch in batches:
            if block.n_bytes + batch.nbytes > block_bytes:
                block = _BlockDictionary(block.number + 1)
            yield block.add(batch, can_split)

    limit_arrow_batch_size(df.sparkSession)
    fields = StructType.fromDDL(
        "block long, codes binary, first_code int, new_words array<string>"
    )
    return df.mapInArrow(encode_partition, StructType([df.schema["kept"], *fields]))


def _decode_blocks_to_ids(blocks: DataFrame, segmented_words: DataFrame) -> DataFrame:
    """Replace each block's dictionary codes with the token ids of the corresponding words."""

    def decode_block(block: pa.Table, words: pa.Table) -> pa.Table:
        entries = words.sort_by("code")["ids"].combine_chunks()
        encoded = block["codes"].combine_chunks()
        decoded = []
        for chunk in iter_chunks(encoded):
            buffers = encoded[chunk].to_pylist()
            offsets = lengths_to_offsets([len(buffer) // 4 for buffer in buffers])
            decoded.append(
                dictionary_decode(
                    entries, np.frombuffer(b"".join(buffers), np.int32), offsets
                )
            )
        return pa.table(
            {"kept": block["kept"], "ids": pa.chunked_array(decoded, entries.type)}
        )

    grouped_docs = blocks.select("block", "kept", "codes").groupBy("block")
    cogrouped = grouped_docs.cogroup(segmented_words.groupBy("block"))
    schema = StructType([blocks.schema["kept"], segmented_words.schema["ids"]])
    return cogrouped.applyInArrow(decode_block, schema).select("kept.*", "ids")
