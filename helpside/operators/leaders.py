"""Leaderboards and comparisons between the players of a season."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from helpside.distributed.joins import lookup_join
from helpside.distributed.neighbors import nearest_neighbors
from helpside.distributed.ordering import running_max, score_bucket, top_per_group
from helpside.functions.measures import (
    round_score,
    height_band,
    per_100,
    meets_min_sample,
    total_poss,
)
from helpside.operators.league import League
from helpside.operators.tables import has_possessions, compute_pair_totals
from helpside.rules import BAND_FREQS
from helpside.schemas import ATTACKER_KEY, PAIR_KEY, PLAYER_KEY
from helpside.workspace import pin


def rank_toughest_assignments(league: League, top_n: int = 10) -> DataFrame:
    """Return the top defenders by opponent usage, per season and defender height band."""
    defenders = (
        league.regulars(league.defenders)
        .where(col("height_in").isNotNull())
        .withColumn("height_band", height_band(league.rules))
    )
    order_by = [round_score("opp_usage").desc(), "player"]
    return top_per_group(defenders, ["season", "height_band"], order_by, top_n).select(
        "season", "height_band", "place", "player", "team", "opp_usage", "poss_matched"
    )


def find_primary_defenders(raw_matchups: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each attacker's most frequent defenders per season, and the scoring against them."""
    pairs = compute_pair_totals(raw_matchups, "pts")
    top_defenders = top_per_group(
        pairs, ATTACKER_KEY, [desc("poss"), "defense_player"], top_n
    )
    valid_matchups = raw_matchups.where(has_possessions()).dropna(subset=PAIR_KEY)
    attacker_totals = valid_matchups.groupBy(ATTACKER_KEY).agg(
        total_poss().alias("overall")
    )
    return top_defenders.join(attacker_totals, ATTACKER_KEY).select(
        *ATTACKER_KEY,
        "place",
        "defense_player",
        "poss",
        (col("poss") / col("overall")).alias("share"),
        per_100("pts").alias("pts_per_100"),
    )


def compute_two_way_load(league: League) -> DataFrame:
    """Return own and opponent usage for players with the minimum sample on offense and defense.

    ``on_frontier`` flags the Pareto frontier: no player with equal own usage has higher opponent
    usage, and all players with higher own usage have lower opponent usage. Computing it as a
    running maximum avoids pairwise comparisons.
    """
    offense = league.attackers.rows.where(col("poss") >= league.rules.min_poss)
    defense = league.defenders.where(meets_min_sample(league.rules))
    two_way = offense.join(
        defense.withColumnRenamed("defense_player", "player"), PLAYER_KEY
    ).select(
        *PLAYER_KEY,
        col("poss").alias("off_poss"),
        col("poss_matched").alias("def_poss"),
        col("adj_usg").alias("own_usage"),
        "opp_usage",
    )
    players = pin(
        two_way.withColumns(
            {"carried": round_score("own_usage"), "faced": round_score("opp_usage")}
        )
    )
    usage_levels = players.groupBy("season", "carried").agg(
        F.max("faced").alias("faced")
    )
    with_running_max = running_max(
        usage_levels,
        ["season"],
        [desc("carried")],
        -score_bucket(col("carried")),
        col("faced"),
    )
    is_pareto_optimal = col("max_before").isNull() | (col("faced") > col("max_before"))
    frontier = with_running_max.where(is_pareto_optimal).select(
        *usage_levels.columns, lit(True).alias("found")
    )
    return lookup_join(players, frontier, usage_levels.columns, "left").select(
        *two_way.columns, col("found").isNotNull().alias("on_frontier")
    )


def similar_defenders(league: League, top_n: int = 5) -> DataFrame:
    """Find each ranked defender's same-season nearest neighbors by opponent height distribution."""
    defenders = league.regulars(league.height_mixes)
    return nearest_neighbors(defenders, "season", "player", BAND_FREQS, top_n)
