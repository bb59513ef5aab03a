"""Queries for leaderboards, team and age rollups, careers, and the matchup graph."""

from pyspark.sql import DataFrame, SparkSession

from helpside.operators import careers, leaders, network, rollups
from helpside.operators.league import League
from helpside.sources.inputs import read_table


def toughest_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten defenders by opponent usage per season and height band."""
    return leaders.rank_toughest_assignments(League.load(spark, data_dir))


def primary_defenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attacker's top three defenders by possessions per season."""
    return leaders.find_primary_defenders(read_table(spark, data_dir, "raw_matchups"))


def two_way_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's own usage and opponent usage, flagging those on the Pareto frontier."""
    return leaders.compute_two_way_load(League.load(spark, data_dir))


def similar_defenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ranked defender's five nearest neighbors by opponent height distribution."""
    return leaders.similar_defenders(League.load(spark, data_dir))


def team_defense_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate defender metrics by team, with each team's top defender by opponent usage."""
    return rollups.aggregate_team_defense(League.load(spark, data_dir))


def team_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate matchups by team pair, with scoring and shooting rates."""
    return rollups.aggregate_team_head_to_head(League.load(spark, data_dir))


def height_band_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate possessions and scoring by defender and attacker height band, with all subtotals."""
    return rollups.build_height_band_cube(League.load(spark, data_dir))


def defense_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize assignment difficulty and versatility by defender age and height band."""
    return rollups.aggregate_defense_by_age(League.load(spark, data_dir))


def season_over_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each defender's metrics across consecutive seasons."""
    return careers.compare_consecutive_seasons(League.load(spark, data_dir))


def career_defender_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each defender's career-to-date opponent usage and versatility after every season."""
    return careers.build_career_profiles(League.load(spark, data_dir))


def career_rivalries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute career totals in both directions for each pair of players who guarded each other."""
    return careers.compute_rivalries(read_table(spark, data_dir, "raw_matchups"))


def shared_opponent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of comparable defenders by the Jaccard similarity of the attackers they guarded."""
    return network.find_shared_opponent_pairs(
        read_table(spark, data_dir, "raw_matchups")
    )


def comparison_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each season's players into connected components linked by high-possession matchups."""
    return network.comparison_pools(read_table(spark, data_dir, "raw_matchups"))


def opponent_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute opponent-adjusted points per 100 possessions for every attacker and defender."""
    return network.compute_adjusted_ratings(read_table(spark, data_dir, "raw_matchups"))


def attacker_attention_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the defensive attention each player draws using weighted PageRank."""
    return network.compute_attention_rank(read_table(spark, data_dir, "raw_matchups"))
