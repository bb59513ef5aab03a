"""Running totals, ranks and medians over groups that are too large for one task.

A window partitioned by season would put a fifth of all players into one task. Instead, each group
is range-bucketed along the sort order. Each bucket is its own window partition, and only one
summary row per bucket goes through a window over the whole group. Results are exact.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    count,
    floor,
    get,
    greatest,
    least,
    lit,
    log1p,
    percentile_approx,
    posexplode,
    signum,
    try_divide,
    when,
)

from helpside.distributed.joins import lookup_join, materialize_with_stats
from helpside.functions.measures import round_score
from helpside.workspace import pin

# Buckets per unit of log(1 + score). Scores up to a billion produce at most 170,000 buckets.
_BUCKETS_PER_LOG_UNIT = 8192

# Quantiles stored per sketch; one less than a power of two, for the binary search.
_SKETCH_BITS = 8
_SKETCH_POINTS = 2**_SKETCH_BITS - 1
_SKETCH_ACCURACY = 2000


def score_bucket(score: Column) -> Column:
    """Map ``score`` to a non-decreasing bucket ID, on a log scale so outliers add few buckets."""
    return floor(signum(score) * log1p(F.abs(score)) * _BUCKETS_PER_LOG_UNIT)


def _running_aggregate(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    bucket: Column,
    value: Column,
    agg_func: Callable[[Column | str], Column],
) -> DataFrame:
    """Add ``agg_func`` over preceding buckets, preceding rows in the bucket, and the full group."""
    rows = rows.withColumn("_bucket", bucket)
    keys = [*group_cols, "_bucket"]
    preceding_frame = (Window.unboundedPreceding, -1)
    summary_window = Window.partitionBy(*group_cols).orderBy("_bucket")
    full_window = summary_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    summaries = rows.groupBy(keys).agg(agg_func(value).alias("_summary"))
    bucket_offsets = summaries.select(
        *keys,
        agg_func("_summary")
        .over(summary_window.rowsBetween(*preceding_frame))
        .alias("_carried"),
        agg_func("_summary").over(full_window).alias("_whole"),
    )
    bucket_window = (
        Window.partitionBy(keys).orderBy(*order_by).rowsBetween(*preceding_frame)
    )
    partial_aggs = rows.withColumn("_local", agg_func(value).over(bucket_window))
    return partial_aggs.join(bucket_offsets, keys).drop("_bucket")


def running_sum(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    bucket: Column,
    value: Column,
) -> DataFrame:
    """Add ``sum_before``, the sum of ``value`` over a group's preceding rows, and ``sum_overall``.

    ``order_by`` must be unique within a group, and ``bucket`` must be non-decreasing in that order.
    Group keys and buckets must not be null. ``rows`` is read twice, so materialize it with ``pin``
    if it is expensive to compute.
    """
    sum_before = coalesce("_carried", lit(0)) + coalesce("_local", lit(0))
    return _running_aggregate(rows, group_cols, order_by, bucket, value, F.sum).select(
        *rows.columns,
        sum_before.alias("sum_before"),
        col("_whole").alias("sum_overall"),
    )


def running_max(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    bucket: Column,
    value: Column,
) -> DataFrame:
    """Add ``max_before``, the maximum preceding ``value``. See ``running_sum`` for requirements."""
    return _running_aggregate(rows, group_cols, order_by, bucket, value, F.max).select(
        *rows.columns, greatest("_carried", "_local").alias("max_before")
    )


def _count_tie_groups(
    rows: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count the rows equal to and below each distinct value, per group and column index.

    Aggregating first collapses each value to a single row, however many rows share it.
    """
    values = rows.select(
        *group_cols, posexplode(array(*columns)).alias("_column", "_value")
    )
    value_counts = (
        values.where(col("_value").isNotNull())
        .groupBy(*group_cols, "_column", "_value")
        .agg(count("*").alias("_ties"))
    )
    bucket = score_bucket(col("_value"))
    return running_sum(
        value_counts, [*group_cols, "_column"], ["_value"], bucket, col("_ties")
    )


def percentile_ranks(
    rows: DataFrame, group_cols: Sequence[str], scores: Mapping[str, Column]
) -> DataFrame:
    """Add one column per entry of ``scores`` with the score's percentile rank within its group.

    The percentile is the ascending rank, ties sharing their mean rank, divided by the number of
    scores: 10, 20, 20 and 30 give 0.25, 0.625, 0.625 and 1. A null score has no rank and is not
    counted.
    """
    rounded = {f"_{name}": round_score(score) for name, score in scores.items()}
    scored = pin(rows.withColumns(rounded))
    mean_rank = col("sum_before") + (col("_ties") + 1) / 2
    ranks = materialize_with_stats(
        _count_tie_groups(scored, group_cols, list(rounded)).select(
            *group_cols,
            "_column",
            "_value",
            (mean_rank / col("sum_overall")).alias("_rank"),
        )
    )
    ranked = scored
    for index, (name, score_col) in enumerate(zip(scores, rounded)):
        rank_lookup = ranks.where(col("_column") == index).select(
            *group_cols, col("_value").alias(score_col), col("_rank").alias(name)
        )
        ranked = lookup_join(
            ranked, rank_lookup, [*group_cols, score_col], "left", key_source=scored
        )
    return ranked.select(*rows.columns, *scores)


def exact_medians(
    rows: DataFrame, group_cols: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Return one row per group with the medians of ``columns``, given as ``{output: source}``."""
    value_counts = _count_tie_groups(rows, group_cols, list(columns.values()))
    midpoint = col("sum_overall") / 2
    middle_values = value_counts.where(
        midpoint.between(col("sum_before"), col("sum_before") + col("_ties"))
    )
    return middle_values.groupBy(*group_cols).agg(
        *[
            avg(when(col("_column") == index, col("_value"))).alias(name)
            for index, name in enumerate(columns)
        ]
    )


def approx_percentile_ranks(
    rows: DataFrame, group_cols: Sequence[str], scores: Mapping[str, Column]
) -> DataFrame:
    """Estimate ``percentile_ranks`` within 0.005 from per-group quantile sketches, with no sort."""
    scored = pin(
        rows.withColumns({name: round_score(score) for name, score in scores.items()})
    )
    levels = lit([(point + 0.5) / _SKETCH_POINTS for point in range(_SKETCH_POINTS)])
    sketches = scored.groupBy(*group_cols).agg(
        *[
            percentile_approx(name, levels, _SKETCH_ACCURACY).alias(f"_{name}")
            for name in scores
        ],
        *[count(name).alias(f"_n_{name}") for name in scores],
    )

    def estimate_rank(name: str) -> Column:
        score, quantiles = col(name), col(f"_{name}")
        n_below = _count_leading(quantiles, lambda quantile: quantile < score)
        n_at_or_below = _count_leading(quantiles, lambda quantile: quantile <= score)
        rank = (n_below + n_at_or_below) / (2 * _SKETCH_POINTS) + try_divide(
            lit(0.5), f"_n_{name}"
        )
        return when(score.isNotNull(), least(rank, lit(1.0))).alias(name)

    return lookup_join(scored, sketches, group_cols).select(
        *rows.columns, *map(estimate_rank, scores)
    )


def _count_leading(quantiles: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the leading sorted ``quantiles`` that satisfy ``predicate``, using binary search."""
    return aggregate(
        lit([2**bit for bit in reversed(range(_SKETCH_BITS))]),
        lit(0),
        lambda acc, step: when(
            predicate(get(quantiles, acc + step - 1)), acc + step
        ).otherwise(acc),
    )


def top_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit in every task before the shuffle, so a large group is never shuffled
    to one task in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return rows.withColumn("place", row_number).where(col("place") <= limit)


def first_per_group(
    rows: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(rows, group_cols, order_by, 1).drop("place")
