"""Publish the players, matchups and stats tables from typed raw tables or raw CSV folders."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from helpside.jobs.aggregate import aggregate_files, load_files
from helpside.jobs.publish import (
    publish_matchups,
    publish_players,
    publish_raw_csv,
    publish_stats,
    publish_tables,
)
from helpside.operators.csv_files import DEFENDER, ROSTER, STRAY, audit_files
from helpside.schemas import PAGE_SCHEMA
from helpside.sources.inputs import read_documents, read_table
from helpside.sources.warehouse import Warehouse


def players_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the players table, with one row per roster row."""
    warehouse = Warehouse.scratch(spark)
    publish_players(warehouse, read_table(spark, data_dir, "raw_roster"))
    return warehouse.players.read()


def matchups_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the matchups table, with one row per raw matchup row."""
    warehouse = Warehouse.scratch(spark)
    publish_matchups(warehouse, read_table(spark, data_dir, "raw_matchups"))
    return warehouse.matchups.read()


def defender_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each defender's opponent usage, versatility and opponent size stats."""
    warehouse = Warehouse.scratch(spark)
    raw_roster = read_table(spark, data_dir, "raw_roster")
    publish_stats(warehouse, raw_roster, read_table(spark, data_dir, "raw_matchups"))
    return warehouse.stats.read()


def export_season_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all three tables as CSV and return a summary of each season's files."""
    warehouse = Warehouse.scratch(spark, as_csv=True)
    raw_roster = read_table(spark, data_dir, "raw_roster")
    publish_tables(warehouse, raw_roster, read_table(spark, data_dir, "raw_matchups"))
    summaries = [
        table.contents().select(lit(name).alias("table_name"), "*")
        for name, table in warehouse.published.items()
    ]
    return reduce(DataFrame.union, summaries)


def export_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both raw tables as CSV and return the union of the rows read back."""
    raw_tables = [
        read_table(spark, data_dir, name) for name in ("raw_roster", "raw_matchups")
    ]
    rosters, defender_files = publish_raw_csv(Warehouse.scratch(spark), *raw_tables)

    def tag_rows(
        df: DataFrame, kind: str, slug_col: str, player_col: str, *extra_cols: str
    ) -> DataFrame:
        id_cols = col(slug_col).alias("slug"), col(player_col).alias("player")
        return df.select(lit(kind).alias("kind"), "season", *id_cols, *extra_cols)

    roster_rows = tag_rows(rosters.read(), "roster", *rosters.headers)
    matchup_rows = tag_rows(
        defender_files.read(),
        "defender",
        "defender_slug",
        "defense_player",
        *PAGE_SCHEMA
    )
    return roster_rows.unionByName(matchup_rows, allowMissingColumns=True)


def sink_season_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the players table as CSV and return the rows read back."""
    warehouse = Warehouse.scratch(spark, as_csv=True)
    publish_players(warehouse, read_table(spark, data_dir, "raw_roster"))
    return warehouse.players.read()


def aggregate_season_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw CSV folders as CSV tables and return the stats that were written."""
    warehouse = Warehouse.scratch(spark, as_csv=True)
    aggregate_files(warehouse, read_documents(spark, data_dir, "csv_files"))
    return warehouse.stats.read()


def scan_roster_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of all roster files, typed and tagged with their season."""
    files = read_documents(spark, data_dir, "csv_files")
    return load_files(Warehouse.scratch(spark), files, kinds=(ROSTER,)).roster


def scan_matchup_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of all defender files into one typed DataFrame."""
    files = read_documents(spark, data_dir, "csv_files")
    return load_files(Warehouse.scratch(spark), files, kinds=(DEFENDER, STRAY)).matchups


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw file's kind, status and counts of valid and invalid rows."""
    return audit_files(read_documents(spark, data_dir, "csv_files"))
