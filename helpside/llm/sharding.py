"""Deterministic shuffling into shards using a Feistel permutation of global row numbers.

See Black and Rogaway, "Ciphers with arbitrary finite domains" (2002).
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from helpside.distributed.joins import get_shuffle_partitions
from helpside.llm.expressions import let, int_divide
from helpside.llm.scratch import store

_FEISTEL_ROUNDS = 8
# Ranges are hashed to partitions, so using several per partition balances the load.
_RANGES_PER_PARTITION = 8
# A range exceeding this multiple of the mean row count is treated as skewed by a hot key.
_SKEW_FACTOR = 8


def permute(index: Column, size: int, seed: int = 0) -> Column:
    """Map ``index`` through a pseudo-random permutation of 0 to ``size`` - 1.

    The Feistel network permutes a near-square grid slightly larger than ``size`` and is reapplied
    while the result is out of range (cycle walking). No out-of-range value is visited twice, which
    gives an exact bound on the number of steps.
    """
    height = math.isqrt(size) + 1
    width = size // height + 1

    def apply_round(value: Column, round_number: Column) -> Column:
        left = int_divide(value, width)
        right = value % width
        round_hash = pmod(xxhash64(lit(seed), round_number, right), lit(height))
        return right * height + (left + round_hash) % height

    def apply_feistel(value: Column) -> Column:
        return aggregate(sequence(lit(1), lit(_FEISTEL_ROUNDS)), value, apply_round)

    def cycle_walk(step: Callable[[Column], Column]) -> Callable[[Column], Column]:
        def guarded_step(value: Column, _: Column) -> Column:
            return when(value < size, value).otherwise(step(value))

        iterations = sequence(lit(0), lit(math.isqrt(height * width - size)))
        return lambda x: when(x < size, x).otherwise(
            aggregate(iterations, x, guarded_step)
        )

    # Two short nested loops provide at least one step per out-of-range value.
    return let(apply_feistel(index.cast("long")), cycle_walk(cycle_walk(apply_feistel)))


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    seed: int = 0,
    key_cols: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns to ``docs``. Shard sizes differ by at most one row.

    Slots are contiguous from 0, in shuffled order. Assignments depend only on ``seed`` and the
    table's ``key_cols`` values, not on its partitioning. Every row gets a unique position, even
    with null, empty or long values; ties between equal keys are broken arbitrarily. Empty input
    gives empty output, and existing ``shard`` and ``slot`` columns are overwritten.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    numbered, n_rows = _number_rows(docs, key_cols)
    permuted = numbered.select(
        "row", permute(col("number"), n_rows, seed).alias("place")
    )
    row = col("row").withField("shard", (col("place") % n_shards).cast("int"))
    row = row.withField("slot", int_divide(col("place"), n_shards))
    return permuted.select(row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write rows from ``assign_shards`` to new folders ``shard=S/file_number=N``, in slot order."""
    with_file_number = sharded.withColumn(
        "file_number", int_divide(col("slot"), rows_per_file)
    )
    ordered = with_file_number.repartition("shard", "file_number")
    ordered = ordered.sortWithinPartitions("shard", "file_number", "slot")
    ordered.write.partitionBy("shard", "file_number").parquet(path)


def _number_rows(docs: DataFrame, key_cols: Sequence[str]) -> tuple[DataFrame, int]:
    """Return each ``row`` with its global ``number`` in key hash order, and the total row count.

    Rows are numbered within hash ranges. Only the per-range counts go through a single task and
    are broadcast, and their number depends on the shuffle partition count, not the data size.
    """
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    range_bits = (_RANGES_PER_PARTITION * n_partitions - 1).bit_length()
    rows = docs.select(struct("*").alias("row"), xxhash64(*key_cols).alias("hash"))
    rows = rows.withColumns(
        {"range": shiftright("hash", 64 - range_bits), "part": lit(0)}
    )
    sort_cols = [col("hash"), *(col("row")[name] for name in key_cols)]

    sizes = store(rows.groupBy("range", "part").count())
    counts = {row["range"]: row["count"] for row in sizes.collect()}
    n_rows = sum(counts.values())
    skew_threshold = _SKEW_FACTOR * (1 + (n_rows >> range_bits))
    if skewed_ranges := [
        range_id for range_id, count in counts.items() if count > skew_threshold
    ]:
        is_skewed = col("range").isin(skewed_ranges)
        skewed_rows = rows.where(is_skewed).withColumn(
            "serial", monotonically_increasing_id()
        )
        repartitioned = store(skewed_rows).repartitionByRange(
            n_partitions, *sort_cols, "serial"
        )
        parts = store(
            repartitioned.withColumn("part", spark_partition_id()).drop("serial")
        )
        rows = rows.where(~is_skewed).unionByName(parts)
        sizes = sizes.where(~is_skewed).unionByName(
            parts.groupBy("range", "part").count()
        )

    running_total = F.sum("count").over(Window.orderBy("range", "part"))
    offsets = sizes.select(
        "range", "part", (running_total - col("count")).alias("first")
    )
    local_index = (
        row_number().over(Window.partitionBy("range", "part").orderBy(*sort_cols)) - 1
    )
    numbered = rows.join(broadcast(offsets), ["range", "part"])
    return numbered.select("row", (col("first") + local_index).alias("number")), n_rows
