"""Skew-aware joins between a large fact table and a smaller lookup table."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from helpside.functions.measures import sum_columns, total
from helpside.workspace import pin

# Hot keys are detected by sampling. The sample affects only partitioning, never the join result.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 20
# A key is hot if its rows alone would fill this fraction of an average shuffle partition.
_HOT_KEY_SHARE = 0.1
# Salts hash to arbitrary partitions, so use several per partition to balance the load.
_SALTS_PER_PARTITION = 4
# Above this size per partition, use a sort-merge join, which can spill, instead of a hash join.
MAX_HASH_TABLE_BYTES = 64 << 20
# Target row count per aggregation task, chosen to keep its hash table small.
_ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class Measured:
    """A materialized DataFrame and its size, an upper bound once rows or columns are dropped."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    @property
    def fits_broadcast(self) -> bool:
        """Whether the data fits within the session's broadcast threshold."""
        return self.n_bytes <= get_broadcast_threshold(self.rows.sparkSession)

    def select(self, *columns: Column | str) -> "Measured":
        """Select or rename columns, keeping the size statistics."""
        return replace(self, rows=self.rows.select(*columns))

    def where(self, condition: Column) -> "Measured":
        """Filter rows, keeping the size statistics."""
        return replace(self, rows=self.rows.where(condition))


def materialize_with_stats(df: DataFrame) -> Measured:
    """Materialize ``df``, collecting its row count and in-memory size in the same pass."""
    variable_widths = [
        coalesce(octet_length(col(field.name).cast("string")), lit(0))
        for field in df.schema
        if isinstance(field.dataType, (StringType, ArrayType, MapType, StructType))
    ]
    row_bytes = sum_columns([lit(8 * (len(df.columns) + 1)), *variable_widths])
    stats = Observation()
    materialized = pin(
        df.observe(
            stats, F.count("*").alias("n_rows"), total(row_bytes).alias("n_bytes")
        )
    )
    return Measured(materialized, **stats.get)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Estimate the tasks needed to aggregate ``n_rows`` in memory, even at high key cardinality."""
    return max(spark.sparkContext.defaultParallelism, n_rows // _ROWS_PER_TASK)


def lookup_join(
    facts: DataFrame,
    lookup: Measured | DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_source: DataFrame | None = None,
    stable_order: bool = False,
) -> DataFrame:
    """Join possibly skewed ``facts`` with a ``lookup`` table that has few rows per key.

    The lookup table is broadcast if its measured size is within the broadcast threshold. Otherwise
    both sides are shuffled and hot keys are salted: their fact rows are spread over many tasks and
    their lookup rows are replicated to each of those tasks.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        key_source: a DataFrame with the same key distribution as ``facts`` that is cheaper to
            sample, such as the upstream scan.
        stable_order: whether a retried task reads the facts in the same order, as in a file
            scan. If so, hot keys are salted per row instead of per partition.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot do a {how} join.")
    if isinstance(lookup, DataFrame):
        lookup = materialize_with_stats(lookup)
    keys = list(keys)
    if lookup.fits_broadcast:
        return facts.join(broadcast(lookup.rows), keys, how)

    n_partitions = get_shuffle_partitions(facts.sparkSession)
    strategy = (
        "shuffle_hash"
        if lookup.n_bytes <= n_partitions * MAX_HASH_TABLE_BYTES
        else "merge"
    )
    key_hash = xxhash64(*[col(key).cast(facts.schema[key].dataType) for key in keys])
    hot_hashes = find_hot_keys(
        facts if key_source is None else key_source, key_hash, n_partitions
    )
    if not hot_hashes:
        return facts.join(lookup.rows.hint(strategy), keys, how)

    hot_keys_df = facts.sparkSession.createDataFrame(pa.table({"_hot": hot_hashes}))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        flagged = df.join(broadcast(hot_keys_df), key_hash == col("_hot"), "left")
        return flagged.withColumn("_salt", salt).drop("_hot")

    # Salting by position also spreads identical rows and is deterministic across task retries.
    position = monotonically_increasing_id() if stable_order else spark_partition_id()
    n_salts = when(isnull("_hot"), 1).otherwise(_SALTS_PER_PARTITION * n_partitions)
    replicated = add_salt(lookup.rows, explode(sequence(lit(0), n_salts - 1))).hint(
        strategy
    )
    return (
        add_salt(facts, position % n_salts)
        .join(replicated, [*keys, "_salt"], how)
        .drop("_salt")
    )


def aggregate_after_shuffle(
    df: DataFrame,
    keys: Sequence[str],
    secondary_keys: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Aggregate a scan by ``keys`` and ``secondary_keys`` when most groups have a single row.

    Map-side partial aggregation would fill each task's memory without shrinking the shuffle.
    Instead, rows are first repartitioned by ``keys`` into enough tasks for their count, with hot
    keys salted by ``secondary_keys``. This layout compresses well and keeps rows co-located for
    downstream operations on ``keys``.
    """
    spark = df.sparkSession
    key_hash = xxhash64(*keys)
    n_rows, hot_hashes = _sample_keys(df, key_hash, get_shuffle_partitions(spark))
    n_tasks = estimate_task_count(spark, n_rows)
    if hot_hashes:
        df = df.withColumn(
            "_salt", when(key_hash.isin(hot_hashes), F.hash(*secondary_keys))
        )
        keys = [*keys, "_salt"]
    grouped = df.repartition(n_tasks, *keys).groupBy(*keys, *secondary_keys)
    return grouped.agg(F.count("*").alias("_rows"), *aggregates).drop("_salt", "_rows")


def build_compact_key(
    lookup: DataFrame, group_cols: Sequence[str], name_col: str
) -> Callable[[str], Column]:
    """Return a function that builds a compact join key for a column of names found in ``lookup``.

    The key is the name's 64-bit hash if that is unique within every group, and the name itself
    otherwise. Provided all names appear in ``lookup``, a join within ``group_cols`` is exact either
    way. Nulls are preserved.
    """

    def hash_column(column: str) -> Column:
        return when(col(column).isNotNull(), xxhash64(column))

    hash_counts = lookup.groupBy(*group_cols, hash_column(name_col)).count()
    return hash_column if hash_counts.where(col("count") > 1).isEmpty() else col


def find_hot_keys(df: DataFrame, key: Column, n_partitions: int) -> list[int]:
    """Return all hot values of a non-null key. The threshold allows only a few per partition."""
    return _sample_keys(df, key, n_partitions)[1]


def _sample_keys(
    df: DataFrame, key: Column, n_partitions: int
) -> tuple[int, list[int]]:
    """Sample ``df`` and return its estimated row count and the hot values of ``key``."""
    grouped = df.select(key.alias("key")).sample(_SAMPLE_FRACTION, seed=0).rollup("key")
    ranked = grouped.count().orderBy(desc("count"), asc_nulls_first("key"))
    top_counts = ranked.limit(round(n_partitions / _HOT_KEY_SHARE) + 1).collect()
    if not top_counts:
        return 0, []
    (_, n_sampled), *key_counts = top_counts
    threshold = max(_MIN_SAMPLED_ROWS, _HOT_KEY_SHARE * n_sampled / n_partitions)
    hot_keys = [value for value, count in key_counts if count >= threshold]
    return round(n_sampled / _SAMPLE_FRACTION), hot_keys
