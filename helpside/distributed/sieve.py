"""Bloom filters that let a join avoid shuffling rows that cannot match."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from helpside.distributed.joins import (
    Measured,
    get_broadcast_threshold,
    lookup_join,
    materialize_with_stats,
)
from helpside.workspace import pin

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4
_BYTES_PER_WORD = 24


def split_by_bloom_filter(
    df: DataFrame, table: Measured, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``keys`` may be in ``table`` and rows that cannot match.

    Key types must be the same on both sides. Each key sets a few bits in one 64-bit word. The Bloom
    filter is capped at the broadcast threshold, so more keys only raise the false positive rate.
    """
    return _build_bloom_filter(table, keys)(df)


def bloom_lookup_join(
    df: DataFrame, table: Measured, keys: Sequence[str], how: str
) -> DataFrame:
    """Run ``lookup_join`` on a scan with few matches, shuffling only the rows that may match."""
    if table.fits_broadcast:
        return lookup_join(df, table, keys, how)
    candidates, unmatched = split_by_bloom_filter(df, table, keys)
    joined = lookup_join(candidates, table, keys, how)
    keep_unmatched = how in ("left", "left_anti")
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if keep_unmatched
        else joined
    )


def exclude_keys(
    df: DataFrame, excluded: Measured, retained: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows whose keys are in ``excluded``. All other non-null keys must be in ``retained``.

    Having both key sets identifies the Bloom filter's few false positives. Only their rows need
    to be recovered with a join, which avoids shuffling the bulk of the excluded and retained rows.
    """
    bloom_filter = _build_bloom_filter(excluded, keys)
    candidates, unmatched = bloom_filter(df)
    false_positives = materialize_with_stats(bloom_filter(retained)[0])
    return unmatched.unionByName(
        bloom_lookup_join(candidates, false_positives, keys, "left_semi")
    )


def _build_bloom_filter(
    table: Measured, keys: Sequence[str]
) -> Callable[[DataFrame], tuple[DataFrame, DataFrame]]:
    keys_not_null = reduce(lambda acc, condition: acc & condition, map(isnotnull, keys))
    max_words = get_broadcast_threshold(table.rows.sparkSession) // _BYTES_PER_WORD
    n_words = min(table.n_rows // _KEYS_PER_WORD + 1, max_words)
    if n_words < 1:
        return lambda df: (df.where(keys_not_null), df.where(~keys_not_null))

    def hash_to_bit(salt: int) -> Column:
        return call_function(
            "shiftleft", lit(1).cast("bigint"), F.hash(*keys, lit(salt))
        )

    word_index = pmod(xxhash64(*keys), lit(n_words)).alias("_word")
    bitmask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit), map(hash_to_bit, range(_BITS_PER_KEY))
    )
    words = pin(table.rows.groupBy(word_index).agg(bit_or(bitmask).alias("_bits")))
    may_match = keys_not_null & col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)

    def split_rows(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        with_bits = df.select("*", word_index).join(broadcast(words), "_word", "left")
        candidates = with_bits.where(may_match)
        unmatched = with_bits.where(~may_match)
        return candidates.select(df.columns), unmatched.select(df.columns)

    return split_rows
