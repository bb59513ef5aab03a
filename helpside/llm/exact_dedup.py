"""Exact deduplication that resolves heavy hitters before the shuffle to avoid skew.

Texts are duplicates if they match after removing ASCII whitespace; null counts as empty. Each group
keeps the row with the most characters, breaking ties by smallest id (nulls last). If rows still
tie, exactly one is kept.

A Misra-Gries summary finds every digest that could overload a task. These are counted exactly and
their canonical entries are broadcast, so their rows are resolved map-side. All other digests are
shuffled, and none of them accounts for more than 1 / (``counters`` + 1) of the rows.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    isnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    nth_value,
    pmod,
    regexp_replace,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from helpside.distributed.joins import get_shuffle_partitions
from helpside.llm.documents import text_or_empty
from helpside.llm.expressions import int_divide
from helpside.llm.scratch import store

_COUNTERS_PER_PARTITION = 4
_MERGE_FAN_IN = 64


def mark_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    The full texts are read once and never shuffled. Other input columns are ignored, and an
    empty input returns no rows.

    Args:
        counters: the size of the Misra-Gries summary, which bounds the broadcast size. Defaults to
            a few per shuffle partition. Does not affect the results.
    """
    digests = _materialize_digests(docs)
    joined = digests.join(
        broadcast(_resolve_heavy_hitters(digests, counters)), "digest", "left"
    )
    digest_window = Window.partitionBy("digest")
    frequent = joined.where(col("winner").isNotNull())
    infrequent = joined.where(col("winner").isNull()).withColumns(
        {
            "group_size": count("*").over(digest_window),
            "winner": F.min("claim").over(digest_window),
        }
    )
    return frequent.unionByName(infrequent).select(
        "claim.merit.doc_id",
        col("winner.merit.doc_id").alias("keep_id"),
        "group_size",
        (col("claim.serial") == col("winner.serial")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` keeps, with all columns unchanged."""
    heavy_hitters = _resolve_heavy_hitters(_materialize_digests(docs), counters)
    hashed = docs.select(struct("*").alias("row"), _text_digest(), _dedup_priority())
    candidates = hashed.join(broadcast(heavy_hitters), "digest", "left").where(
        col("winner").isNull() | (col("merit") == col("winner.merit"))
    )
    # Spark also applies this window limit before the shuffle, pruning repeats of a canonical row.
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy("merit"))
    return (
        candidates.withColumn("place", row_number)
        .where(col("place") == 1)
        .select("row.*")
    )


def misra_gries(digests: DataFrame, n_rows: int, counters: int) -> DataFrame:
    """Return up to ``counters`` digests, including all with over 1 / (counters + 1) of the rows.

    Blocks of rows, consecutive by ``serial``, are summarised and the summaries merged in a tree, as
    in Agarwal et al., "Mergeable summaries" (2012). Each merge sums the counts, subtracts the
    (``counters`` + 1)-th largest from all of them, and drops those that are no longer positive.
    """
    block_size = _MERGE_FAN_IN * counters
    count_window = Window.partitionBy("block").orderBy(desc("count"))
    block_window = count_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    decrement = coalesce(nth_value("count", counters + 1).over(block_window), lit(0))

    def merge_summaries(summaries: DataFrame, block_id: Column) -> DataFrame:
        totals = summaries.groupBy(block_id.alias("block"), "digest").agg(
            F.sum("count").alias("count")
        )
        return totals.withColumn("count", col("count") - decrement).where(
            col("count") > 0
        )

    summaries = merge_summaries(
        digests.withColumn("count", lit(1)), int_divide(col("serial"), block_size)
    )
    n_blocks = max(2, math.ceil(n_rows / block_size))
    while n_blocks > 1:
        n_blocks = math.ceil(n_blocks / _MERGE_FAN_IN)
        summaries = merge_summaries(summaries, pmod(xxhash64("block"), lit(n_blocks)))
    return summaries.select("digest")


def _text_digest() -> Column:
    normalized_text = regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]", "")
    return unhex(sha2(normalized_text, 256)).alias("digest")


def _dedup_priority() -> Column:
    """Return the sort key within a duplicate group; the row with the smallest key is kept."""
    negated_length = (-length(text_or_empty())).alias("shortness")
    return struct(negated_length, isnull("doc_id").alias("lacks_id"), "doc_id").alias(
        "merit"
    )


def _materialize_digests(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``digest`` and sort key (``claim``) so that ``serial`` is stable."""
    sort_key = struct(_dedup_priority(), monotonically_increasing_id().alias("serial"))
    return store(docs.select(_text_digest(), sort_key.alias("claim")))


def _resolve_heavy_hitters(digests: DataFrame, counters: int | None) -> DataFrame:
    counters = counters or _COUNTERS_PER_PARTITION * get_shuffle_partitions(
        digests.sparkSession
    )
    n_rows = digests.count()
    candidates = misra_gries(digests.select("digest", "claim.serial"), n_rows, counters)
    exact_counts = (
        digests.join(broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(count("*").alias("group_size"), F.min("claim").alias("winner"))
    )
    return store(exact_counts.where(col("group_size") > n_rows // (counters + 1)))
