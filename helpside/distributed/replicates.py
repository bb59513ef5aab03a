"""Rank values within hundreds of replicates at once, using histograms instead of sorts.

Each row stores its per-replicate values in an array. Ranking each replicate exactly would shuffle
hundreds of times the input row count. Instead, every task builds partial histograms, which are
merged and used to look up each value's rank. The size of the collected and broadcast data
depends only on the number of groups, replicates and bins.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    flatten,
    floor,
    get,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    transform,
    xxhash64,
)

# Rows sampled per group to choose the bin edges; the histograms then count all rows.
_SKETCH_SIZE = 512
# Values in the same bin are treated as ties, which shifts a rank by about 0.002.
_NUM_BIN_EDGES = 256


def rank_quantiles(df: DataFrame, id_col: str, levels: Sequence[float]) -> DataFrame:
    """Add ``quantiles`` of each row's percentile rank across replicates, at the given ``levels``.

    Args:
        df: materialized rows with a low-cardinality string ``group`` and equal-length ``values``.
        id_col: a column that is unique within a group.
    """
    sc = df.sparkSession.sparkContext
    broadcast_edges = sc.broadcast(_bin_edges(df, id_col))

    def assign_bins(
        groups: pa.Array, values: pa.Array
    ) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
        """Yield each group with its row mask and bin indices. Each edge has its own bin."""
        labels = groups.to_numpy(zero_copy_only=False)
        for group in set(labels):
            mask = labels == group
            group_values = values.flatten().to_numpy().reshape(len(labels), -1)[mask]
            edges = broadcast_edges.value[group]
            positions = edges.searchsorted(group_values)
            yield group, mask, 2 * positions + (
                edges.take(positions, mode="clip") == group_values
            )

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for group, _, bins in assign_bins(*batch.columns):
                n_bins = 2 * len(broadcast_edges.value[group]) + 1
                counts = [np.bincount(column, minlength=n_bins) for column in bins.T]
                totals[group] = totals.get(group, 0.0) + np.array(counts)
        for group, counts in totals.items():
            columns = [[group] * len(counts), np.arange(len(counts)), list(counts)]
            yield pa.record_batch(columns, ["group", "replicate", "counts"])

    # Histogram size is independent of a task's row count, so coalesce to one task per core.
    histograms = (
        df.select("group", "values")
        .coalesce(sc.defaultParallelism)
        .mapInArrow(
            build_histograms, "group string, replicate bigint, counts array<double>"
        )
        .groupBy("group", "replicate")
        .agg(Summarizer.sum(array_to_vector(col("counts"))).alias("counts"))
    )
    broadcast_ranks = sc.broadcast(
        {
            group: _mean_ranks(np.array([row.counts.toArray() for row in replicates]))
            for group, replicates in groupby(
                sorted(histograms.collect()), lambda row: row.group
            )
        }
    )

    @arrow_udf("array<double>")
    def compute_quantiles(groups: pa.Array, values: pa.Array) -> pa.Array:
        quantiles = np.empty((len(groups), len(levels)))
        for group, mask, bins in assign_bins(groups, values):
            group_ranks = broadcast_ranks.value[group][np.arange(bins.shape[1]), bins]
            quantiles[mask] = np.quantile(group_ranks, levels, axis=1).T
        return pa.array(quantiles.tolist(), pa.list_(pa.float64()))

    return df.withColumn("quantiles", compute_quantiles("group", "values"))


def _bin_edges(df: DataFrame, id_col: str) -> dict[str, np.ndarray]:
    """Compute approximately equal-frequency bin edges per group, independent of partitioning."""
    hashed = df.withColumn("draw", xxhash64(id_col))
    # Sample on the hash alone, so only the sampled rows' values are shuffled.
    buckets = hashed.groupBy("group", pmod("draw", lit(_SKETCH_SIZE)))
    sample_keys = buckets.agg(F.min("draw").alias("draw")).select("group", "draw")
    sample = hashed.join(broadcast(sample_keys), ["group", "draw"], "left_semi")
    pooled = sample.groupBy("group").agg(sort_array(flatten(collect_list("values"))))
    spacing = (size("values") - 1) / (_NUM_BIN_EDGES - 1)
    edges = transform(
        sequence(lit(0), lit(_NUM_BIN_EDGES - 1)),
        lambda index: get("values", floor(index * spacing).cast("int")),
    )
    group_edges = pooled.toDF("group", "values").select("group", edges).collect()
    return {group: np.unique(values) for group, values in group_edges}


def _mean_ranks(counts: np.ndarray) -> np.ndarray:
    """Convert counts per replicate and bin to each bin's mean percentile rank."""
    cumulative_counts = counts.cumsum(axis=1)
    return (cumulative_counts - (counts - 1) / 2) / cumulative_counts[:, -1:]
