"""Individual pipeline steps that return inputs alongside outputs, for tracing a metric's lineage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode_outer

from helpside.distributed.joins import lookup_join
from helpside.functions import measures, parsing
from helpside.operators import captures, pages, profiles, tables
from helpside.operators.csv_files import classify_files
from helpside.operators.league import League
from helpside.plans.scraping import BASE_URL
from helpside.rules import BAND_FREQS, BAND_POSS
from helpside.schemas import (
    DEFENDER_KEY,
    DEFENDER_ROW_SCHEMA,
    PAIR_KEY,
    PLAYER_KEY,
    RAW_ROSTER_SCHEMA,
)
from helpside.sources.inputs import read_documents, read_table
from helpside.workspace import materialize_as_parquet

_PAGE_ROW = ["capture_id", "row_no"]


def _explode_table_cells(
    spark: SparkSession, data_dir: str, column: str, alias: str
) -> DataFrame:
    rows_df = pages.table_rows(read_documents(spark, data_dir, "captures"))
    exploded_df = rows_df.select(
        *_PAGE_ROW, posexplode_outer(column).alias("position", alias)
    )
    return exploded_df.where(col("position").isNotNull())


def _compute_weighted_opponent_mean(
    league: League, column: str, alias: str
) -> DataFrame:
    matched_df = profiles.get_matched_rows(league.raw_matchups, league.roster, column)
    return matched_df.groupBy(DEFENDER_KEY).agg(
        measures.weighted_mean(column).alias(alias)
    )


def _parse_roster_fields(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    raw_fields_df = pages.extract_roster_fields(
        read_documents(spark, data_dir, "captures")
    )
    numeric_exprs = pages.parse_roster_numbers()
    return raw_fields_df.select(
        *_PAGE_ROW,
        *[col(column).alias(f"{column}_text") for column in columns],
        *[numeric_exprs[column].alias(column) for column in columns],
    )


def cell_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cleaned text of each table cell in the captured pages."""
    return _explode_table_cells(spark, data_dir, "cells", "text")


def cell_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract cell values from the captured pages, emitting both href and text for linked cells."""
    return _explode_table_cells(spark, data_dir, "cell_values", "value")


def slug_from_href(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each roster row's player link and the slug parsed from it."""
    return _parse_roster_fields(spark, data_dir, "player_url")


def height_to_inches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each roster row's height as raw text and in inches."""
    return _parse_roster_fields(spark, data_dir, "height")


def parse_integer_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each roster row's age and weight as raw text and as integers."""
    return _parse_roster_fields(spark, data_dir, "age", "weight")


def drop_malformed_roster_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all captured roster pages and drop malformed rows."""
    records_df = materialize_as_parquet(
        pages.parse_roster_records(read_documents(spark, data_dir, "captures"))
    )
    return records_df.where(col("status") == "ok").select(
        *_PAGE_ROW, *RAW_ROSTER_SCHEMA
    )


def tag_defender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of each usable defender page, enriched with the defender's name."""
    captures_df = read_documents(spark, data_dir, "captures")
    parsed_df = materialize_as_parquet(pages.parse_defender_pages(captures_df))
    validated_df = captures.validate_defender_pages(
        parsed_df,
        materialize_as_parquet(pages.parse_roster_records(captures_df, "run_id")),
    )
    usable_df = validated_df.where(col("status") == "usable")
    enriched_df = lookup_join(pages.page_rows(parsed_df), usable_df, ["capture_id"])
    return enriched_df.select(*_PAGE_ROW, *DEFENDER_ROW_SCHEMA)


def pending_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rostered players with no stored defender file."""
    league = League.load(spark, data_dir)
    return captures.find_pending_players(league.raw_roster, league.raw_matchups)


def page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all roster and player URLs that a full refresh would fetch."""
    league = League.load(spark, data_dir)
    return captures.work_list(
        league.raw_roster, league.raw_matchups, BASE_URL, from_scratch=True
    )


def tag_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each raw file's season, kind and defender slug from its path."""
    files_df = classify_files(read_table(spark, data_dir, "csv_files"))
    return files_df.select("file_path", "season", "kind", "defender_slug")


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the raw roster columns to their published names, keeping ``division_id``."""
    return read_table(spark, data_dir, "raw_roster").withColumnsRenamed(
        tables.PLAYER_COLUMN_RENAMES
    )


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster used in metric joins: published columns for unambiguous player names."""
    return League.load(spark, data_dir).players


def clock_to_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each matchup's duration as the raw clock string and in seconds."""
    secs = parsing.clock_to_seconds(col("matchup_min")).alias("secs")
    return read_table(spark, data_dir, "raw_matchups").select(
        *PAIR_KEY, "matchup_min", secs
    )


def two_point_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each matchup's field goals with derived two-point makes and attempts."""
    matchups_df = read_table(spark, data_dir, "raw_matchups")
    shots_df = matchups_df.select(*PAIR_KEY, "fgm", "fga", "fg3m", "fg3a")
    return shots_df.withColumns(measures.two_point_split())


def filter_positive_poss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matchups with a positive possession count."""
    return League.load(spark, data_dir).matchups.where(tables.has_possessions())


def height_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rostered player's height and height band."""
    band = measures.height_band().alias("height_band")
    return League.load(spark, data_dir).players.select(*PLAYER_KEY, "height_in", band)


def adjusted_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return adjusted usage and its input totals for all attackers, including unrostered ones."""
    totals_df = profiles.compute_offense_totals(League.load(spark, data_dir).matchups)
    return totals_df.withColumn("adj_usg", measures.adjusted_usage())


def join_roster_offense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join each attacker's season totals to the roster."""
    league = League.load(spark, data_dir)
    totals_df = profiles.compute_offense_totals(league.matchups)
    return profiles.join_roster(totals_df, league.players, "offense_player")


def join_offense_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rostered attacker's usage, height and weight, used to enrich matchup rows."""
    league = League.load(spark, data_dir)
    attackers_df = profiles.build_attacker_profiles(league.matchups, league.players)
    return attackers_df.select(*PLAYER_KEY, "adj_usg", "height_in", "weight_lb")


def join_matchup_opponent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join matchups to rostered attackers' profiles, without filtering on possessions."""
    league = League.load(spark, data_dir)
    joined_df = profiles.join_attacker_profiles(league.matchups, league.attackers)
    return joined_df.select(*PAIR_KEY, "poss", "adj_usg", "height_in", "weight_lb")


def defense_possessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each defender's possessions against all opponents."""
    return profiles.sum_defense_possessions(read_table(spark, data_dir, "raw_matchups"))


def join_roster_defense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join each defender's total possessions to the roster."""
    league = League.load(spark, data_dir)
    return league.rostered(profiles.sum_defense_possessions(league.raw_matchups))


def matched_possessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each defender's possessions against rostered attackers."""
    return League.load(spark, data_dir).height_mixes.select(
        *DEFENDER_KEY, "poss_matched"
    )


def band_possessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each defender's possessions by opponent height band."""
    return League.load(spark, data_dir).height_mixes.select(*DEFENDER_KEY, *BAND_POSS)


def band_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of each defender's matched possessions in each height band."""
    return League.load(spark, data_dir).height_mixes.select(*DEFENDER_KEY, *BAND_FREQS)


def join_band_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each defender's possessions per band, matched total and band frequencies."""
    return League.load(spark, data_dir).height_mixes.drop("entropy")


def versatility_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entropy of each defender's height band frequencies."""
    return League.load(spark, data_dir).height_mixes.select(*DEFENDER_KEY, "entropy")


def weighted_opponent_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the possession-weighted mean usage of each defender's opponents."""
    return League.load(spark, data_dir).defenders.select(*DEFENDER_KEY, "opp_usage")


def weighted_opponent_height(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the possession-weighted mean height of each defender's opponents."""
    return _compute_weighted_opponent_mean(
        League.load(spark, data_dir), "height_in", "height"
    )


def weighted_opponent_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the possession-weighted mean weight of each defender's opponents."""
    return _compute_weighted_opponent_mean(
        League.load(spark, data_dir), "weight_lb", "weight"
    )


def mask_small_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each defender's two ranking scores, set to null below the minimum sample size."""
    masked_scores = [
        measures.mask_small_sample(score).alias(score)
        for score in profiles.SCORE_COLUMN_BY_RANK.values()
    ]
    return League.load(spark, data_dir).defenders.select(
        *DEFENDER_KEY, "poss_matched", *masked_scores
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all defenders' metrics and ranks, dropping the unpublished raw scores."""
    return League.load(spark, data_dir).ranked_defenders.drop(
        *profiles.SCORE_COLUMN_BY_RANK.values()
    )


def join_defender_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rostered defender's full profile: metrics, scores, ranks and roster attributes."""
    return League.load(spark, data_dir).defender_profiles
