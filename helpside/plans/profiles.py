"""Intermediate metrics for the stats table and per-defender opponent profiles."""

from pyspark.sql import DataFrame, SparkSession

from helpside.operators import opponents, profiles
from helpside.operators.league import League
from helpside.rules import BAND_FREQS
from helpside.schemas import DEFENDER_KEY
from helpside.sources.inputs import read_table


def offense_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the ten offensive measures per attacker and season."""
    return profiles.compute_offense_totals(League.load(spark, data_dir).matchups)


def attacker_usage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rostered attacker's adjusted usage and size per season."""
    league = League.load(spark, data_dir)
    return profiles.build_attacker_profiles(league.matchups, league.players)


def enriched_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matchups that have possessions, enriched with attacker usage, size and height band."""
    league = League.load(spark, data_dir)
    return profiles.enrich_matchups(league.matchups, league.attackers)


def usage_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each defender's mean opponent usage and its percentile within the season."""
    defenders = League.load(spark, data_dir).defenders
    return profiles.rank_defenders(
        defenders.select(*DEFENDER_KEY, "poss_matched", "opp_usage")
    )


def versatility_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each defender's opponent height distribution, entropy and entropy percentile."""
    height_distributions = League.load(spark, data_dir).height_mixes
    columns = [*DEFENDER_KEY, "poss_matched", *BAND_FREQS, "entropy"]
    return profiles.rank_defenders(height_distributions.select(columns))


def defender_possession_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each defender's matched possession share and why any stats row or rank is missing."""
    return opponents.compute_possession_coverage(League.load(spark, data_dir))


def opponent_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize opponent height and weight per defender, and how often the opponent was taller."""
    return opponents.compute_size_profile(League.load(spark, data_dir))


def usage_rank_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the usage percentile under two formulas and three minimum sample sizes."""
    return opponents.compute_rank_sensitivity(League.load(spark, data_dir))


def usage_tier_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each defender's possessions by attacker usage quartile."""
    return opponents.compute_tier_exposure(League.load(spark, data_dir))


def defender_points_vs_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each defender's points allowed with the same attackers' scoring against others."""
    return opponents.compute_points_vs_expected(
        read_table(spark, data_dir, "raw_matchups")
    )
