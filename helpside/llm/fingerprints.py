"""Document fingerprints based on closed syncmers, implemented as native column expressions.

See Edgar, "Syncmers are more sensitive than minimizers for selecting conserved k-mers in biological
sequences" (2021). A k-mer (``k`` consecutive words) is a closed syncmer if its smallest s-mer is
the first or the last. Selection depends only on the k-mer itself, so an edit affects only the
anchors it overlaps, yet adjacent anchors never start more than ``k - s`` words apart.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_repeat,
    coalesce,
    col,
    flatten,
    get,
    least,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from helpside.llm.expressions import index_range, let

# Chinese and Japanese are written without spaces, so each of their characters counts as a word.
_WORD = r"[^\s\x{2E80}-\x{9FFF}]+|[\x{2E80}-\x{9FFF}]"


def extract_anchors(text: Column, k: int = 8, s: int = 2) -> Column:
    """Return the word ``position`` and ``hash`` of each closed syncmer in ``text``, in order.

    The text is padded with ``k - 1`` blank words at each end, so even a single word has anchors,
    and the first positions are negative. A null text, or one without words, has no anchors.
    """
    if not 0 < s < k - 1:
        raise ValueError("The inner length must lie between 1 and k - 2.")
    last_offset = k - s

    def hash_smers(word_hashes: Column) -> Column:
        smer_hashes = word_hashes
        for offset in range(1, s):
            smer_hashes = zip_with(
                smer_hashes,
                _shift_array(word_hashes, offset),
                lambda a, b: xxhash64(a, b),
            )
        return smer_hashes

    def select_syncmers(smer_hashes: Column) -> Column:
        def build_anchor(start: Column) -> Column:
            covering_hashes = [
                get(smer_hashes, start + offset)
                for offset in (*range(0, last_offset, s), last_offset)
            ]
            return struct(
                (start - (k - 1)).alias("position"),
                xxhash64(*covering_hashes).alias("hash"),
            )

        n_kmers = when(
            size(smer_hashes) > 2 * (k - 1), size(smer_hashes) - (k - 1)
        ).otherwise(0)
        kmer_starts = index_range(lit(0), n_kmers)
        edge_minima = _pairwise_min(smer_hashes, last_offset)
        window_minima = _sliding_minima(smer_hashes, last_offset + 1)
        is_closed = zip_with(edge_minima, window_minima, lambda a, b: a == b)
        syncmer_starts = let(
            is_closed,
            lambda flags: F.filter(kmer_starts, lambda start: get(flags, start)),
        )
        return transform(syncmer_starts, build_anchor)

    padding = array_repeat(lit(" "), k - 1)
    words = regexp_extract_all(coalesce(text, lit("")), lit(_WORD), 0)
    word_hashes = transform(
        flatten(array(padding, words, padding)), lambda word: xxhash64(word)
    )
    return let(let(word_hashes, hash_smers), select_syncmers)


def fingerprint(text: Column, k: int = 8, s: int = 2) -> Column:
    """Encode the anchors of ``text`` as a space-separated string of distinct hexadecimal values.

    Each value is ``k`` times the top 36 bits of the anchor's hash, plus its distance from the
    previous anchor. This encodes relative position, which is preserved when a passage is moved.
    """

    def serialize_anchors(anchors: Column) -> Column:
        def encode_anchor(anchor: Column, index: Column) -> Column:
            distance = anchor["position"] - coalesce(
                get(anchors, index - 1)["position"], lit(-k)
            )
            return shiftrightunsigned(anchor["hash"], 28) * k + distance

        codes = array_distinct(transform(anchors, encode_anchor))
        return array_join(transform(codes, lambda code: F.hex(code)), " ")

    return let(extract_anchors(text, k, s), serialize_anchors)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints, matching anchors on content and spacing.

    The result is 1 for equal fingerprints, including two empty ones, and 0 for disjoint ones.
    """

    def jaccard(pair: Column) -> Column:
        intersection = array_intersect(pair[0], pair[1])
        total_size = size(pair[0]) + size(pair[1])
        return let(size(intersection), lambda overlap: overlap / (total_size - overlap))

    return let(array(split(left, " "), split(right, " ")), jaccard)


def fingerprint_documents(docs: DataFrame, k: int = 8, s: int = 2) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed from each document's full text.

    Requires no shuffle and is linear in the text length. Equal texts get equal fingerprints
    regardless of id; null, empty and blank texts get the empty string.
    """
    return docs.withColumn("fingerprint", fingerprint(col("text"), k, s))


def _shift_array(values: Column, offset: int) -> Column:
    return F.slice(values, offset + 1, size(values))


def _pairwise_min(values: Column, offset: int) -> Column:
    """Return the minimum of ``values[i]`` and ``values[i + offset]`` for each index ``i``."""
    return zip_with(values, _shift_array(values, offset), lambda a, b: least(a, b))


def _sliding_minima(values: Column, width: int) -> Column:
    """Return the minimum of the ``width`` values starting at each index, by recursive doubling."""
    if width == 1:
        return values
    half_window_minima = _sliding_minima(values, (width + 1) // 2)
    return let(half_window_minima, lambda minima: _pairwise_min(minima, width // 2))
