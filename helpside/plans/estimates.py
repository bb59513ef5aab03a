"""Sketch-based approximate aggregates and bootstrap confidence intervals."""

from pyspark.sql import DataFrame, SparkSession

from helpside.operators import estimates
from helpside.operators.bootstrap import compute_rank_intervals
from helpside.operators.league import League
from helpside.sources.inputs import read_table


def approx_distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of attackers, defenders and pairs, per season and overall."""
    return estimates.estimate_distinct_counts(
        read_table(spark, data_dir, "raw_matchups")
    )


def approx_possession_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of possessions per matchup, by season and attacker height band."""
    return estimates.estimate_possession_quantiles(League.load(spark, data_dir))


def approx_defender_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate both season percentiles to within half a point without sorting the defenders."""
    return estimates.estimate_defender_percentiles(League.load(spark, data_dir))


def rank_bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 90% bootstrap confidence intervals for each defender's two percentile ranks."""
    return compute_rank_intervals(League.load(spark, data_dir))
