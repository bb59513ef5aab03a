"""Approximate metrics from mergeable sketches, for when exact ones would need a large shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from helpside.distributed.ordering import approx_percentile_ranks
from helpside.functions.measures import height_band, total
from helpside.operators.league import League
from helpside.operators.profiles import SCORE_COLUMN_BY_RANK, mask_small_sample_scores
from helpside.operators.tables import join_player_columns, has_possessions
from helpside.schemas import DEFENDER_KEY, PAIR_KEY, PLAYER_KEY

# Each HyperLogLog sketch has 2**14 registers, for a standard error of 0.8%.
_SKETCH_LG_CONFIG_K = 14
# The sketches of all scan tasks are first merged in this many groups per season.
_MERGE_GROUPS = 64
_DISTINCT_COUNT_COLUMNS = {
    "n_attackers": ("offense_player",),
    "n_defenders": ("defense_player",),
    "n_pairs": ("defense_player", "offense_player"),
}

_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def estimate_distinct_counts(raw_matchups: DataFrame) -> DataFrame:
    """Count rows and estimate distinct attackers, defenders and pairs, per season and ``all``."""

    def build_sketch(columns: tuple[str, ...]) -> Column:
        all_non_null = concat(*columns).isNotNull()
        return hll_sketch_agg(
            when(all_non_null, xxhash64(*columns)), _SKETCH_LG_CONFIG_K
        )

    merge_aggs = [
        total("n_rows").alias("n_rows"),
        *[hll_union_agg(n).alias(n) for n in _DISTINCT_COUNT_COLUMNS],
    ]
    per_season = (
        raw_matchups.select(PAIR_KEY)
        .withColumn("part", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("season", "part")
        .agg(
            count("*").alias("n_rows"),
            *[
                build_sketch(_DISTINCT_COUNT_COLUMNS[n]).alias(n)
                for n in _DISTINCT_COUNT_COLUMNS
            ],
        )
        .groupBy("season")
        .agg(*merge_aggs)
    )
    overall = per_season.agg(lit("all").alias("season"), *merge_aggs)
    # Union each sketch with itself so that its estimate is independent of input order.
    return per_season.union(overall).withColumns(
        {
            name: hll_sketch_estimate(hll_union(name, name))
            for name in _DISTINCT_COUNT_COLUMNS
        }
    )


def estimate_possession_quantiles(league: League) -> DataFrame:
    """Estimate quantiles of possessions per matchup, by season and attacker height band."""
    players_with_height = league.roster.where(col("height_in").isNotNull())
    played_matchups = league.raw_matchups.where(has_possessions())
    quantiles = percentile_approx(
        col("poss").cast("double"), list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        join_player_columns(
            played_matchups,
            players_with_height,
            "offense_player",
            {"height_in": "height_in"},
        )
        .groupBy("season", height_band(league.rules).alias("height_band"))
        .agg(
            count("*").alias("n_rows"),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )


def estimate_defender_percentiles(league: League) -> DataFrame:
    """Estimate both published percentile ranks to within half a point."""
    scores = league.defenders.select(
        *DEFENDER_KEY, "poss_matched", *SCORE_COLUMN_BY_RANK.values()
    )
    ranked = approx_percentile_ranks(
        scores, ["season"], mask_small_sample_scores(scores, league.rules)
    )
    return league.rostered(ranked).select(
        *PLAYER_KEY, "poss_matched", *SCORE_COLUMN_BY_RANK
    )
