"""2D partitioning for pairs that are joined on one key and then aggregated by the other.

With hash partitioning on the join key, every task sees every aggregation key, so partial
aggregation barely reduces the row count. Instead, the pairs are partitioned into a grid: a *column*
holds a subset of the join keys, a *row* a subset of the aggregation keys, and each task processes
one *tile*. A lookup value is replicated once per grid row and each sum has one partial result per
grid column, regardless of the number of pairs.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from helpside.distributed.joins import (
    MAX_HASH_TABLE_BYTES,
    Measured,
    lookup_join,
    materialize_with_stats,
    build_compact_key,
)

# More grid rows reduce the aggregation state per task, but each adds a replica of the table.
_MOST_ROWS_FOR_MEMORY = 4


@dataclass(frozen=True)
class Parts:
    """Round-robin assignment of independent groups, such as seasons, to ``count`` grids."""

    groups: tuple[str, ...] = ()
    count: int = 1
    largest_share: float = 1.0

    @classmethod
    def of(cls, rows: DataFrame, group: str) -> "Parts":
        """Build the assignment from the low-cardinality string column ``group`` of ``rows``."""
        group_counts = rows.select(group).dropna().groupBy(group).count().collect()
        if not group_counts:
            return cls()
        groups, sizes = zip(*sorted(group_counts))
        n_parts = min(len(groups), rows.sparkSession.sparkContext.defaultParallelism)
        max_part_size = max(sum(sizes[part::n_parts]) for part in range(n_parts))
        return cls(groups, n_parts, max_part_size / sum(sizes))

    def number(self, group: str) -> Column:
        """Return the 0-based part index for the column ``group``."""
        known_groups = lit(list(self.groups)).cast("array<string>")
        return pmod(
            zeroifnull(array_position(known_groups, col(group))), lit(self.count)
        )


class TileGrid:
    """A grid with about one tile per core, or more if needed to bound each tile's hash table.

    Args:
        both_ends: whether a table of ``table_bytes`` is also joined on the aggregation key.
    """

    def __init__(
        self,
        spark: SparkSession,
        parts: Parts,
        table_bytes: int,
        both_ends: bool = False,
    ):
        target_tiles = max(
            2, round(spark.sparkContext.defaultParallelism / parts.count)
        )
        min_splits = ceil(table_bytes * parts.largest_share / MAX_HASH_TABLE_BYTES)
        min_rows = min_splits if both_ends else min(min_splits, _MOST_ROWS_FOR_MEMORY)
        self.n_columns = max(isqrt(target_tiles), min_splits)
        self.n_rows = max(ceil(target_tiles / self.n_columns), min_rows)
        self._n_tiles = parts.count * self.n_columns * self.n_rows

    def lay_out(
        self,
        pairs: DataFrame,
        part: Column,
        join_key: Column | str,
        agg_key: Column | str,
    ) -> DataFrame:
        """Add ``_tile`` to ``pairs`` and repartition to one partition per tile."""
        tile = self._tile(part, self._column(join_key), self._row(agg_key))
        return pairs.withColumn("_tile", tile).repartitionById(self._n_tiles, "_tile")

    def join(
        self,
        tiled: DataFrame,
        table: DataFrame,
        part: Column,
        keys: Sequence[str],
        how: str,
    ) -> DataFrame:
        """Join tiled pairs without reshuffling them. ``keys`` must end with the grid's join key."""
        replicas = self._copies(
            table, self.n_rows, part, self._column(keys[-1]), col("_copy")
        )
        return tiled.join(replicas, ["_tile", *keys], how)

    def join_across(
        self,
        tiled: DataFrame,
        table: DataFrame,
        part: Column,
        keys: Sequence[str],
        how: str,
    ) -> DataFrame:
        """Like ``join``, but ``keys`` must end with the aggregation key."""
        replicas = self._copies(
            table, self.n_columns, part, col("_copy"), self._row(keys[-1])
        )
        return tiled.join(replicas, ["_tile", *keys], how)

    def _copies(
        self,
        table: DataFrame,
        n_replicas: int,
        part: Column,
        column: Column,
        row: Column,
    ) -> DataFrame:
        replicas = table.withColumn(
            "_copy", explode(sequence(lit(0), lit(n_replicas - 1)))
        )
        tiled = replicas.withColumn("_tile", self._tile(part, column, row)).drop(
            "_copy"
        )
        return tiled.repartitionById(self._n_tiles, "_tile").hint("shuffle_hash")

    def _column(self, join_key: Column | str) -> Column:
        return pmod(xxhash64(join_key), lit(self.n_columns))

    def _row(self, agg_key: Column | str) -> Column:
        return pmod(F.hash(agg_key), lit(self.n_rows))

    def _tile(self, part: Column, column: Column, row: Column) -> Column:
        return ((part * self.n_columns + column) * self.n_rows + row).cast("int")


def tiled_lookup_join(
    pairs: DataFrame,
    table: Measured,
    group: str,
    join_key: str,
    agg_key: str,
    how: str = "inner",
) -> DataFrame:
    """Join on ``group`` and ``join_key`` ahead of an aggregation by ``group`` and ``agg_key``.

    ``table`` must have one row for every ``join_key`` value in a group's pairs. This allows the
    values to be shuffled as compact keys, which also fits more of the table into each tile.
    ``join_key`` is dropped from the result.
    """
    if table.fits_broadcast:
        return lookup_join(pairs, table, [group, join_key], how).drop(join_key)
    compact_key = build_compact_key(table.rows, [group], join_key)(join_key)
    table = materialize_with_stats(table.rows.withColumn(join_key, compact_key))
    # Adjacent rows mostly share the columns before the join key, so this order compresses best.
    other_cols = [
        name for name in pairs.columns if name not in (group, agg_key, join_key)
    ]
    pairs = pairs.select(group, agg_key, compact_key.alias(join_key), *other_cols)
    parts = Parts.of(table.rows, group)
    grid = TileGrid(pairs.sparkSession, parts, table.n_bytes)
    part = parts.number(group)
    tiled = grid.lay_out(pairs, part, join_key, agg_key)
    return grid.join(tiled, table.rows, part, [group, join_key], how).drop(
        "_tile", join_key
    )
