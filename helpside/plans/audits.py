"""Data quality checks on the raw tables, to review before publishing a season."""

from pyspark.sql import DataFrame, SparkSession

from helpside.jobs.validate import validate_matchups
from helpside.operators import quality
from helpside.operators.league import League
from helpside.operators.name_repair import (
    fuzzy_match_attacker_names,
    with_repaired_names,
)
from helpside.sources.inputs import read_table
from helpside.sources.warehouse import Warehouse


def _read_raw_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "raw_roster"), read_table(
        spark, data_dir, "raw_matchups"
    )


def ingest_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows in each roster and defender file."""
    return quality.count_rows_per_file(*_read_raw_tables(spark, data_dir))


def short_capture_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored defender files with fewer than 50 rows, which may need to be refetched."""
    return quality.find_short_files(read_table(spark, data_dir, "raw_matchups"))


def misfiled_defender_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored files whose rows exactly duplicate those of another defender's file."""
    return quality.find_duplicate_files(read_table(spark, data_dir, "raw_matchups"))


def matchup_row_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the rows that fail box score validation."""
    raw_matchups = read_table(spark, data_dir, "raw_matchups")
    return (
        validate_matchups(Warehouse.scratch(spark), raw_matchups)
        .read()
        .drop("saved_at")
    )


def roster_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names with conflicting roster entries in a season and count the affected matchups."""
    return quality.compute_conflict_impact(*_read_raw_tables(spark, data_dir))


def unrostered_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmatched names dropped by roster joins, with their possession totals."""
    return quality.find_unrostered_names(*_read_raw_tables(spark, data_dir))


def season_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored, pending, suspiciously short and orphaned defender files per season."""
    return quality.compute_season_completeness(*_read_raw_tables(spark, data_dir))


def attacker_name_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match misspelled attacker names to the roster."""
    return fuzzy_match_attacker_names(*_read_raw_tables(spark, data_dir))


def repaired_defender_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stats table after replacing misspelled attacker names with roster names."""
    raw_roster, raw_matchups = _read_raw_tables(spark, data_dir)
    return League(raw_roster, with_repaired_names(raw_roster, raw_matchups)).stats
