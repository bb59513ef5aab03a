"""Cross-season player metrics. Each window partition holds one row per season for one player."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_set,
    count,
    first,
    greatest,
    least,
    size,
    struct,
    when,
)

from helpside.functions.measures import tenths, total, total_poss
from helpside.functions.parsing import season_start_year
from helpside.operators.league import League
from helpside.operators.profiles import with_height_distribution
from helpside.operators.tables import has_distinct_players, has_possessions
from helpside.rules import BAND_POSS

_TRACKED_METRICS = ("poss_matched", "adj_usg_rank", "versatility_score_rank", "height")


def compare_consecutive_seasons(league: League) -> DataFrame:
    """Return each defender's metrics alongside those of the immediately preceding season."""
    seasons = (
        league.defender_profiles.groupBy("slug", "season")
        .agg(
            count("*").alias("n"),
            first(struct("player", "team", *_TRACKED_METRICS)).alias("now"),
        )
        .where(col("n") == 1)
    )
    prev_season_window = (
        Window.partitionBy("slug").orderBy(season_start_year()).rangeBetween(-1, -1)
    )
    with_previous = seasons.where(season_start_year().isNotNull()).withColumn(
        "before", first("now").over(prev_season_window)
    )
    return with_previous.where(col("before").isNotNull()).select(
        "slug",
        "season",
        "now.player",
        (col("now.team") != col("before.team")).alias("changed_team"),
        *[
            col(f"{period}.{name}").alias(f"{prefix}{name}")
            for name in _TRACKED_METRICS
            for period, prefix in (("now", ""), ("before", "prev_"))
        ],
    )


def build_career_profiles(league: League) -> DataFrame:
    """Compute each defender's career-to-date opponent usage and versatility for each season."""
    poss_cols = ["poss_matched", *BAND_POSS]
    seasons = (
        league.rostered(league.defenders)
        .groupBy("slug", "season")
        .agg(
            *[total_poss(name).alias(name) for name in poss_cols],
            F.sum(col("opp_usage") * col("poss_matched")).alias("usage_faced"),
        )
    )
    cumulative_window = Window.partitionBy("slug").orderBy("season")
    careers = seasons.select(
        "slug",
        "season",
        count("*").over(cumulative_window).alias("n_seasons"),
        F.sum("usage_faced").over(cumulative_window).alias("usage_faced"),
        *[
            (F.sum(tenths(name)).over(cumulative_window) / 10).alias(name)
            for name in poss_cols
        ],
    )
    return with_height_distribution(careers, league.rules).select(
        "slug",
        "season",
        "n_seasons",
        col("poss_matched").alias("career_poss"),
        (col("usage_faced") / col("poss_matched")).alias("opp_usage"),
        "entropy",
    )


def compute_rivalries(raw_matchups: DataFrame) -> DataFrame:
    """Compute all-season totals in both directions for player pairs who have guarded each other."""
    player_cols = ("offense_player", "defense_player")
    matchups = raw_matchups.where(
        has_possessions() & has_distinct_players()
    ).withColumns({"player_a": least(*player_cols), "player_b": greatest(*player_cols)})
    aggregates = [
        sum_fn(when(col("offense_player") == col(f"player_{side}"), col(name))).alias(
            f"{side}_{name}"
        )
        for side in "ab"
        for name, sum_fn in (("poss", total_poss), ("pts", total))
    ]
    seasons = collect_set("season")
    pairs = matchups.groupBy("player_a", "player_b").agg(
        *aggregates,
        size(seasons).cast("bigint").alias("n_seasons"),
        array_min(seasons).alias("first_season"),
        array_max(seasons).alias("last_season"),
    )
    return pairs.where((col("a_poss") > 0) & (col("b_poss") > 0))
