"""Exact set similarity self-join using prefix filtering.

See Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection" (2008), and
for the extended prefixes Wang, Li and Feng, "Can we beat the prefix filtering?" (2012).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from helpside.distributed.joins import (
    Measured,
    aggregate_after_shuffle,
    lookup_join,
    materialize_with_stats,
)
from helpside.workspace import pin

# Sets above this size are never collected into an array column.
_MAX_ARRAY_ITEMS = 10_000
# Prefixes are extended so that similar sets share this many prefix items.
_PREFIX_HITS = 4


def find_similar_sets(
    memberships: DataFrame,
    min_jaccard: float,
    min_size: int,
    max_array_items: int = _MAX_ARRAY_ITEMS,
) -> DataFrame:
    """Find pairs of sets in the same season with a Jaccard index of at least ``min_jaccard``.

    Args:
        memberships: Rows of ``season``, ``owner`` and ``item``. Duplicates are ignored.
        min_size: Minimum number of distinct items. Smaller sets are excluded.

    Returns:
        A DataFrame with columns ``season``, ``owner_a``, ``owner_b``, ``n_shared`` and
        ``jaccard``, where ``owner_a < owner_b``.
    """
    item_hash = xxhash64("season", "item").alias("item")
    deduplicated = pin(
        aggregate_after_shuffle(
            memberships.select("season", "owner", item_hash),
            ["season", "owner"],
            ["item"],
        )
    )
    set_sizes = deduplicated.groupBy("season", "owner").agg(count("*").alias("size"))
    owners = materialize_with_stats(
        set_sizes.where(col("size") >= min_size).withColumn(
            "id", monotonically_increasing_id()
        )
    )
    items = pin(
        lookup_join(deduplicated, owners, ["season", "owner"]).select(
            "id", "size", "item"
        )
    )

    is_oversized = col("size") > max_array_items
    overlaps = _overlaps_by_prefix(items.where(~is_oversized), min_jaccard)
    if not owners.rows.where(is_oversized).isEmpty():
        candidate_items = items.where(col("size") >= min_jaccard * max_array_items)
        overlaps = overlaps.unionByName(
            _overlaps_by_count(candidate_items, items.where(is_oversized))
        )

    union_size = col("small_size") + col("large_size") - col("n_shared")
    scored_pairs = overlaps.withColumn("jaccard", col("n_shared") / union_size)
    # Materialize before filtering, or Spark recomputes the set intersection for the predicate.
    similar_pairs = pin(scored_pairs).where(col("jaccard") >= min_jaccard)
    owner_pairs = lookup_join(
        similar_pairs,
        _prefix_columns(owners, "small", "id", "owner", "season"),
        ["small_id"],
    )
    owner_pairs = lookup_join(
        owner_pairs,
        _prefix_columns(owners, "large", "id", "owner"),
        ["large_id"],
        key_source=similar_pairs,
    )
    return owner_pairs.select(
        col("small_season").alias("season"),
        least("small_owner", "large_owner").alias("owner_a"),
        greatest("small_owner", "large_owner").alias("owner_b"),
        "n_shared",
        "jaccard",
    )


def _prefix_columns(rows: Measured, prefix: str, *columns: str) -> Measured:
    return rows.select(*[col(name).alias(f"{prefix}_{name}") for name in columns])


def _is_canonical_pair() -> Column:
    """Return a predicate that keeps each pair once: smaller set first, with ties broken by ID."""
    same_size = col("small_size") == col("large_size")
    return (col("small_size") < col("large_size")) | (
        same_size & (col("small_id") < col("large_id"))
    )


def _ceil_with_tolerance(value: Column) -> Column:
    """Round up, allowing a small tolerance for floating-point error."""
    return ceil(value - 1e-9)


def _overlaps_by_prefix(items: DataFrame, min_jaccard: float) -> DataFrame:
    """Compute the exact overlap of each candidate pair that passes the prefix filter.

    With each set sorted by ascending item frequency, similar sets must share several prefix
    items. Very frequent items sort last, so they generally produce no candidate pairs.
    """
    frequencies = items.groupBy("item").agg(count("*").alias("frequency"))
    items_by_frequency = sort_array(collect_list(struct("frequency", "item")))["item"]
    sets = materialize_with_stats(
        lookup_join(items, frequencies, ["item"])
        .groupBy("id", "size")
        .agg(items_by_frequency.alias("items"))
    )

    def explode_prefixes(side: str, min_overlap_ratio: float) -> DataFrame:
        prefix_length = (
            col("size")
            - _ceil_with_tolerance(min_overlap_ratio * col("size"))
            + _PREFIX_HITS
        ).cast("int")
        prefix_items = sets.rows.select(
            "*", posexplode(F.slice("items", 1, prefix_length)).alias("at", "item")
        )
        return prefix_items.select(
            "item",
            col("id").alias(f"{side}_id"),
            col("size").alias(f"{side}_size"),
            (col("size") - col("at")).alias(f"{side}_left"),
        )

    overlap_factor = min_jaccard / (1 + min_jaccard)
    min_overlap = _ceil_with_tolerance(
        overlap_factor * (col("small_size") + col("large_size"))
    )
    # At each of the first matches, both sets must have enough items left to reach min_overlap.
    positional_filter = least("small_left", "large_left") > min_overlap - _PREFIX_HITS
    candidates = pin(
        lookup_join(
            explode_prefixes("large", min_jaccard),
            explode_prefixes("small", 2 * overlap_factor),
            ["item"],
        )
        .where(
            _is_canonical_pair()
            & (col("small_size") >= min_overlap)
            & positional_filter
        )
        .groupBy(
            "small_id",
            "large_id",
            least(min_overlap, lit(_PREFIX_HITS)).alias("wanted"),
        )
        .count()
        .where(col("count") >= col("wanted"))
        .select("small_id", "large_id")
    )
    pairs = candidates
    for side in ("small", "large"):
        set_lookup = _prefix_columns(sets, side, "id", "size", "items")
        pairs = lookup_join(pairs, set_lookup, [f"{side}_id"], key_source=candidates)
    n_shared = size(array_intersect("small_items", "large_items")).cast("bigint")
    return pairs.withColumn("n_shared", n_shared).drop("small_items", "large_items")


def _overlaps_by_count(
    candidate_items: DataFrame, oversized_items: DataFrame
) -> DataFrame:
    """Count items shared between oversized sets and sets of comparable size by joining on item."""
    small = candidate_items.withColumnsRenamed({"id": "small_id", "size": "small_size"})
    large = oversized_items.withColumnsRenamed({"id": "large_id", "size": "large_size"})
    return (
        lookup_join(small, large, ["item"])
        .where(_is_canonical_pair())
        .groupBy("small_id", "large_id", "small_size", "large_size")
        .agg(count("*").alias("n_shared"))
    )
