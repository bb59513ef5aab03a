"""Exact k-nearest-neighbour search in low dimensions, without an all-pairs comparison."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    conv,
    explode,
    floor,
    get,
    greatest,
    lit,
    log2,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from helpside.distributed.joins import lookup_join
from helpside.distributed.ordering import top_per_group
from helpside.functions.measures import sum_columns, round_score
from helpside.rules import SCORE_DECIMALS
from helpside.workspace import pin

# Pads the search radius to include points whose rounded distance ties at the boundary.
_ROUNDING_MARGIN = 2 * 10.0**-SCORE_DECIMALS


def nearest_neighbors(
    df: DataFrame, group_col: str, name_col: str, coordinates: Sequence[str], k: int
) -> DataFrame:
    """Find each row's ``k`` nearest other rows in its group, with ``place`` and ``distance``.

    Coordinates must be between 0 and 1, and names unique within a group. Ties are broken by name.
    Adjacent points on a space-filling curve give a radius guaranteed to contain a point's
    neighbours. Only the grid cells overlapping that radius are searched, and cell size scales with
    the radius, so dense and sparse regions cost about the same per point.
    """
    point_keys = [group_col, *coordinates]
    points = pin(df.select(*point_keys, name_col))
    # Among rows with identical coordinates, only the first k + 1 by name can be neighbours.
    candidates = top_per_group(points, point_keys, [name_col], k + 1)
    with_radius = pin(_with_search_radius(candidates, group_col, coordinates, k))
    candidate_pairs = _find_within_radius(with_radius, group_col, name_col, coordinates)
    neighbor_lists = (
        top_per_group(candidate_pairs, point_keys, ["distance", "neighbor"], k + 1)
        .groupBy(point_keys)
        .agg(
            sort_array(collect_list(struct("distance", "neighbor"))).alias("shortlist")
        )
    )
    without_self = F.filter(
        "shortlist", lambda entry: entry["neighbor"] != col(name_col)
    )
    neighbors = lookup_join(points, neighbor_lists, point_keys).select(
        group_col,
        name_col,
        posexplode(F.slice(without_self, 1, k)).alias("index", "entry"),
    )
    rank = (col("index") + 1).alias("place")
    return neighbors.select(
        group_col, name_col, rank, "entry.neighbor", "entry.distance"
    )


def _distance(coordinates: Sequence[str], other: Sequence[Column]) -> Column:
    deltas = [col(axis) - value for axis, value in zip(coordinates, other)]
    return sqrt(sum_columns(delta * delta for delta in deltas))


def _z_order_code(coordinates: Sequence[str]) -> dict[str, Column]:
    """Return the Z-order code as two longs; the second orders points that are very close."""
    dimensions = len(coordinates)
    bits = 60 // dimensions
    quantized = [floor(col(axis) * (4**bits - 1)) for axis in coordinates]

    def interleave(values: list[Column]) -> Column:
        # Parsing binary digits in base 2**n spaces them n bits apart.
        spread_bits = [
            conv(F.bin(value), 2**dimensions, 10).cast("long") for value in values
        ]
        return sum_columns(
            shiftleft(value, offset) for offset, value in enumerate(spread_bits)
        )

    return {
        "coarse": interleave([shiftright(value, bits) for value in quantized]),
        "fine": interleave([value % 2**bits for value in quantized]),
    }


def _with_search_radius(
    candidates: DataFrame, group_col: str, coordinates: Sequence[str], k: int
) -> DataFrame:
    """Add a ``radius`` containing ``k`` other points, and the grid ``level`` to search."""
    z_order = _z_order_code(coordinates)
    sort_cols = [*z_order, *coordinates]
    partitioned = (
        candidates.withColumns(z_order)
        .repartitionByRange(group_col, *sort_cols)
        .withColumn("stretch", spark_partition_id())
    )
    window = (
        Window.partitionBy(group_col, "stretch")
        .orderBy(*sort_cols)
        .rowsBetween(-3 * k, 3 * k)
    )
    distances = transform(
        "companions",
        lambda other: _distance(coordinates, [other[axis] for axis in coordinates]),
    )
    max_distance = lit(math.sqrt(len(coordinates)))
    radius = coalesce(get(sort_array(distances), k), max_distance) + _ROUNDING_MARGIN
    return (
        partitioned.withColumn(
            "companions", collect_list(struct(*coordinates)).over(window)
        )
        .select(*candidates.columns, radius.alias("radius"))
        .withColumn("level", floor(-log2(2 * col("radius"))).cast("int"))
    )


def _find_within_radius(
    candidates: DataFrame, group_col: str, name_col: str, coordinates: Sequence[str]
) -> DataFrame:
    """Pair each distinct point with every candidate within its radius, including self-matches."""
    cells_per_unit = F.pow(lit(2.0), "level")

    def to_cell_index(position: Column) -> Column:
        return floor(position * cells_per_unit)

    # Cells are at least as wide as the search diameter, so a search overlaps at most two per axis.
    queries = candidates.where(col("place") == 1)
    for axis in coordinates:
        low = col(axis) - col("radius")
        high = col(axis) + col("radius")
        cell_range = sequence(
            to_cell_index(greatest(low, lit(0.0))), to_cell_index(high)
        )
        queries = queries.withColumn(f"step_{axis}", explode(cell_range))
    cell = xxhash64("level", *[f"step_{axis}" for axis in coordinates]).alias("cell")
    queries = queries.select(group_col, *coordinates, "radius", cell)

    # Radii range from the rounding margin to the maximum distance, so there are under 32 levels.
    levels = [row.level for row in candidates.select("level").distinct().collect()]
    grid_index = candidates.withColumn(
        "level", explode(lit(levels).cast("array<int>"))
    ).select(
        group_col,
        xxhash64("level", *[to_cell_index(col(axis)) for axis in coordinates]).alias(
            "cell"
        ),
        col(name_col).alias("neighbor"),
        *[col(axis).alias(f"other_{axis}") for axis in coordinates],
    )
    distance = _distance(coordinates, [col(f"other_{axis}") for axis in coordinates])
    return (
        lookup_join(grid_index, queries, ["cell", group_col])
        .where(distance <= col("radius"))
        .select(
            group_col, *coordinates, "neighbor", round_score(distance).alias("distance")
        )
    )
