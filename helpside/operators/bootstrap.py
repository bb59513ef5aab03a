"""Bootstrap confidence intervals for each defender's season ranks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from helpside.distributed.joins import (
    Measured,
    lookup_join,
    materialize_with_stats,
    get_shuffle_partitions,
    estimate_task_count,
)
from helpside.distributed.replicates import rank_quantiles
from helpside.functions.measures import height_band_index, meets_min_sample, tenths
from helpside.operators.league import League
from helpside.operators.profiles import get_matched_rows
from helpside.rules import BAND_NAMES, SCORE_DECIMALS, Rules
from helpside.schemas import DEFENDER_KEY, PLAYER_KEY
from helpside.workspace import pin

# Target number of possessions per chunk of a defender's rows. Each row has at least 0.1
# possessions, which bounds the chunk size.
_POSS_PER_CHUNK = 20_000
_RANK_COLUMNS = {"usage": "adj_usg_rank", "versatility": "versatility_score_rank"}


def compute_rank_intervals(
    league: League, replicates: int = 200, confidence: float = 0.9, seed: int = 0
) -> DataFrame:
    """Bootstrap usage and versatility rank intervals for every ranked, rostered defender.

    Each replicate resamples each defender's matched rows with replacement and re-ranks the season.
    Attacker usage and the set of ranked defenders are held fixed. Sampling depends only on the
    data and ``seed``, so task retries are deterministic.
    """
    n_chunks = ceil(col("poss_matched") / _POSS_PER_CHUNK).alias("n_chunks")
    qualified = league.ranked_defenders.where(meets_min_sample(league.rules))
    ranked = materialize_with_stats(
        qualified.select(*DEFENDER_KEY, *_RANK_COLUMNS.values(), n_chunks)
    )
    chunks = _allocate_chunk_draws(
        _build_chunks(league, ranked, seed), ranked, replicates, seed
    )
    sums = _compute_resampled_sums(chunks, replicates)
    exploded_scores = posexplode(_replicate_scores(league.rules)).alias(
        "score", "values"
    )
    scores = sums.select(*DEFENDER_KEY, exploded_scores)
    grouped = pin(scores.withColumn("group", concat_ws("/", "season", "score")))

    quantile_levels = [(1 - confidence) / 2, (1 + confidence) / 2]
    bounds = [
        F.max(when(col("score") == score_index, col("quantiles")[bound_index])).alias(
            f"{score}_{bound}"
        )
        for score_index, score in enumerate(_RANK_COLUMNS)
        for bound_index, bound in enumerate(("low", "high"))
    ]
    intervals = (
        rank_quantiles(grouped, "defense_player", quantile_levels)
        .groupBy(DEFENDER_KEY)
        .agg(*bounds)
    )
    columns = [
        name
        for s, rank in _RANK_COLUMNS.items()
        for name in (rank, f"{s}_low", f"{s}_high")
    ]
    return league.rostered(ranked.rows.join(intervals, DEFENDER_KEY)).select(
        *PLAYER_KEY, *columns
    )


def _build_chunks(league: League, ranked: Measured, seed: int) -> DataFrame:
    """Group ranked defenders' matched rows into sorted array chunks, each with its own ``seed``.

    With realistic data, each defender fits in one chunk. Skewed defenders are split so that no
    single task holds all their rows.
    """
    matched = get_matched_rows(
        league.raw_matchups, league.attackers, "adj_usg", "height_in"
    )
    band = coalesce(height_band_index(league.rules), lit(-1))
    value_cols = ["tenths", "adj_usg", "band"]
    projected = matched.select(
        *DEFENDER_KEY, tenths("poss").alias("tenths"), "adj_usg", band.alias("band")
    )
    defenders = ranked.rows.select(*DEFENDER_KEY, "n_chunks")
    split_defenders = defenders.where(col("n_chunks") > 1)
    chunk_id = pmod(xxhash64(*value_cols), coalesce("n_chunks", lit(1))).alias("chunk")
    chunk_key = [*DEFENDER_KEY, "chunk"]
    defender_chunks = defenders.withColumn(
        "chunk", explode(sequence(lit(0), col("n_chunks") - 1))
    )
    # Resampling is CPU-heavy for its input size, so fix the partition count to prevent coalescing.
    spark = matched.sparkSession
    n_partitions = max(
        get_shuffle_partitions(spark),
        estimate_task_count(spark, league.raw_matchups.count()),
    )
    n_rows = F.sum("count").alias("n_rows")
    return (
        lookup_join(
            projected,
            split_defenders,
            DEFENDER_KEY,
            "left",
            key_source=league.raw_matchups,
        )
        .select(*DEFENDER_KEY, chunk_id, *value_cols)
        .repartition(n_partitions, *chunk_key)
        .join(
            defender_chunks.repartition(n_partitions, *chunk_key).hint("shuffle_hash"),
            chunk_key,
        )
        .groupBy(*chunk_key, "n_chunks", *value_cols)
        .count()
        .groupBy(*chunk_key, "n_chunks")
        .agg(
            sort_array(collect_list(struct(*value_cols, "count"))).alias("rows"), n_rows
        )
        .withColumn("seed", xxhash64(lit(seed), *chunk_key))
        .drop("chunk")
    )


def _allocate_chunk_draws(
    chunks: DataFrame, ranked: Measured, replicates: int, seed: int
) -> DataFrame:
    """Add ``quotas``: each chunk's draw count per replicate, or null for single-chunk defenders.

    Quotas follow a multinomial distribution weighted by chunk size, so sampling uniformly within
    chunks is equivalent to sampling uniformly from all rows. Each chunk in turn takes a binomial
    share of the remaining draws, so a task only needs the chunk sizes.
    """
    is_split = col("n_chunks") > 1
    if ranked.rows.where(is_split).isEmpty():
        return chunks.withColumn("quotas", lit(None).cast("array<bigint>"))

    def allocate_quotas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows_left = 0
        for batch in batches:
            quotas = []
            for chunk in batch.to_pylist():
                if not rows_left:
                    rng = np.random.default_rng(chunk["own_seed"] % 2**64)
                    rows_left = chunk["in_all"]
                    draws_left = np.full(replicates, chunk["in_all"])
                quotas.append(rng.binomial(draws_left, chunk["n_rows"] / rows_left))
                rows_left = rows_left - chunk["n_rows"]
                draws_left = draws_left - quotas[-1]
            yield pa.record_batch({"seed": batch["seed"], "quotas": pa.array(quotas)})

    chunks = pin(chunks)
    sizes = chunks.where(is_split).select(
        "seed", "n_rows", xxhash64(lit(seed), *DEFENDER_KEY).alias("own_seed")
    )
    with_totals = sizes.withColumn(
        "in_all", F.sum("n_rows").over(Window.partitionBy("own_seed"))
    )
    sorted_sizes = with_totals.sortWithinPartitions("own_seed", "seed")
    chunk_quotas = sorted_sizes.mapInArrow(
        allocate_quotas, "seed long, quotas array<long>"
    )
    return chunks.join(chunk_quotas, "seed", "left")


def _compute_resampled_sums(chunks: DataFrame, replicates: int) -> DataFrame:
    """Sum possessions, weighted opponent usage and band possessions per defender and replicate."""
    n_bands = len(BAND_NAMES)

    @arrow_udf("array<double>")
    def resample(seeds: pa.Array, rows: pa.Array, quotas: pa.Array) -> pa.Array:
        poss, usage, band, counts = (
            field.to_numpy() for field in rows.flatten().flatten()
        )
        in_band = band[:, None] == np.arange(n_bands)
        metrics = poss[:, None] * np.column_stack([np.ones_like(poss), usage, in_band])
        offsets = rows.offsets.to_numpy() - rows.offsets[0].as_py()
        sums = []
        chunk_slices = map(slice, offsets, offsets[1:])
        for seed, chunk, quota in zip(
            seeds.to_numpy().view(np.uint64), chunk_slices, quotas.to_pylist()
        ):
            n_rows = counts[chunk].sum()
            rng = np.random.default_rng(seed)
            draw_counts = rng.multinomial(
                quota or n_rows, counts[chunk] / n_rows, replicates
            )
            sums.append((draw_counts.astype(float) @ metrics[chunk]).ravel())
        return _to_arrow_lists(np.array(sums))

    chunk_sums = chunks.select(
        *DEFENDER_KEY, "n_chunks", resample("seed", "rows", "quotas").alias("sums")
    )
    elementwise_sum = vector_to_array(Summarizer.sum(array_to_vector(col("sums"))))
    merged_sums = (
        chunk_sums.where(col("n_chunks") > 1).groupBy(DEFENDER_KEY).agg(elementwise_sum)
    )
    return chunk_sums.where(col("n_chunks") == 1).drop("n_chunks").union(merged_sums)


def _replicate_scores(rules: Rules) -> Column:
    """Compute each replicate's opponent usage and entropy from ``sums``, rounded for ranking."""
    n_sums = 2 + len(BAND_NAMES)
    smoothing = rules.entropy_smoothing

    @arrow_udf("array<array<double>>")
    def compute_scores(defender_sums: pa.Array) -> pa.Array:
        sums = (
            defender_sums.flatten().to_numpy().reshape(len(defender_sums), -1, n_sums)
        )
        means = sums[..., 1:] / sums[..., :1]
        usage, shares = means[..., 0], means[..., 1:]
        entropy = -(shares * np.log(shares + smoothing)).sum(axis=-1)
        return _to_arrow_lists(np.stack([usage, entropy], axis=1).round(SCORE_DECIMALS))

    return compute_scores("sums")


def _to_arrow_lists(values: np.ndarray) -> pa.Array:
    """Convert all axes but the first to nested Arrow lists, without per-element Python objects."""
    lists = pa.array(values.ravel())
    for length in reversed(values.shape[1:]):
        lists = pa.ListArray.from_arrays(np.arange(0, len(lists) + 1, length), lists)
    return lists
