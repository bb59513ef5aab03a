"""Player metrics aggregated by team, height band and age."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    countDistinct,
    count_if,
    struct,
    try_divide,
    when,
)

from helpside.distributed.ordering import exact_medians, percentile_ranks
from helpside.functions.measures import (
    round_score,
    height_band,
    mask_small_sample,
    per_100,
    meets_min_sample,
    total,
    total_poss,
    weighted_mean,
)
from helpside.operators.league import League
from helpside.operators.profiles import get_matched_rows
from helpside.operators.tables import join_player_columns, compute_pair_totals
from helpside.schemas import DEFENDER_KEY
from helpside.workspace import pin


def aggregate_team_defense(league: League) -> DataFrame:
    """Aggregate versatility by team and find each team's defender with the highest opponent usage."""
    defenders = league.rostered(league.defenders).where(col("team").isNotNull())
    is_ranked = meets_min_sample(league.rules)
    # Rank is monotonic in score, so the top defender can be found without computing ranks.
    usage_sort_key = when(is_ranked, struct(-round_score("opp_usage"), "player"))
    teams = defenders.groupBy("season", "team").agg(
        count("*").alias("n_defenders"),
        count_if(is_ranked).alias("n_ranked"),
        total_poss("poss_matched").alias("poss_matched"),
        weighted_mean("opp_usage", "poss_matched").alias("opp_usage"),
        weighted_mean("entropy", "poss_matched").alias("entropy"),
        F.min(usage_sort_key)["player"].alias("stopper"),
    )
    score = mask_small_sample("entropy", league.rules)
    return percentile_ranks(teams, ["season"], {"versatility_rank": score})


def aggregate_team_head_to_head(league: League) -> DataFrame:
    """Aggregate scoring and shooting by season, defending team and attacking team."""
    matchups = league.raw_matchups
    player_teams = league.roster.where(col("team").isNotNull())
    pairs = compute_pair_totals(matchups, "pts", "tov", "fgm", "fg3m", "fga")
    for side in ("defense", "offense"):
        pairs = join_player_columns(
            pairs, player_teams, f"{side}_player", {f"{side}_team": "team"}, matchups
        )
    return pairs.groupBy("season", "defense_team", "offense_team").agg(
        count("*").alias("n_pairs"),
        total_poss().alias("poss"),
        total("pts").alias("pts"),
        total("tov").alias("tov"),
        per_100(total("pts"), total_poss()).alias("pts_per_100"),
        try_divide(total("fgm") + 0.5 * total("fg3m"), total("fga")).alias("efg"),
    )


def build_height_band_cube(league: League) -> DataFrame:
    """Cube matchups by season and both players' height bands; rolled-up dimensions are ``all``."""
    players_with_height = league.roster.where(col("height_in").isNotNull())
    # The cube expands each row eightfold, so pre-aggregate to four rows per defender.
    per_defender = (
        get_matched_rows(league.raw_matchups, players_with_height, "height_in")
        .groupBy(*DEFENDER_KEY, height_band(league.rules).alias("attacker_band"))
        .agg(
            count("*").alias("n_rows"),
            total_poss().alias("poss"),
            *[total(name).alias(name) for name in ("pts", "fg3a", "fga")],
        )
    )
    defenders = players_with_height.rows.select(
        "season",
        col("player").alias("defense_player"),
        height_band(league.rules).alias("defender_band"),
    )
    dimensions = ["season", "defender_band", "attacker_band"]
    return (
        per_defender.join(defenders, DEFENDER_KEY)
        .cube(*dimensions)
        .agg(
            total("n_rows").alias("n_rows"),
            countDistinct("defense_player").alias("n_defenders"),
            total_poss().alias("poss"),
            per_100(total("pts"), total_poss()).alias("pts_per_100"),
            try_divide(total("fg3a"), total("fga")).alias("three_share"),
        )
        .fillna("all", dimensions)
    )


def aggregate_defense_by_age(league: League) -> DataFrame:
    """Compute mean and median usage and versatility ranks by defender age and height band."""
    group_cols = ["age", "height_band"]
    defenders = league.regulars(league.ranked_defenders).select(
        "age",
        height_band(league.rules).alias("height_band"),
        col("adj_usg_rank").alias("usage_rank"),
        col("versatility_score_rank").alias("versatility_rank"),
    )
    valid_defenders = pin(defenders.dropna(subset=group_cols))
    rank_cols = ["usage_rank", "versatility_rank"]
    means = valid_defenders.groupBy(group_cols).agg(
        count("*").alias("n_player_seasons"),
        *[avg(rank).alias(f"mean_{rank}") for rank in rank_cols],
    )
    medians = exact_medians(
        valid_defenders, group_cols, {f"median_{rank}": rank for rank in rank_cols}
    )
    stat_cols = [f"{stat}_{rank}" for rank in rank_cols for stat in ("mean", "median")]
    return means.join(medians, group_cols).select(
        *group_cols, "n_player_seasons", *stat_cols
    )
