"""Test the physical plans of expensive queries, which small changes can silently regress."""

import re

import pytest
from pyspark.sql import DataFrame

from helpside import League
from helpside.operators.csv_files import classify_files
from helpside.plans import profiles, publishing, scraping
from helpside.sources.inputs import filter_by_seasons, read_raw_folders
from tests.building import NEXT_SEASON, SEASON
from tests.comparing import get_physical_plan


def get_scanned_columns(df: DataFrame, table_name: str) -> set[str]:
    scan = re.search(
        rf"Location: .*{table_name}.*\n(?:.+\n)*?ReadSchema: struct<(.*)>",
        get_physical_plan(df),
    )
    return set(re.findall(r"(\w+):", scan[1]))


def test_usage_scans_only_required_columns(spark, data_dir):
    usage_df = profiles.attacker_usage_profile(spark, data_dir)
    required_columns = {"season", "offense_player", "poss", "fga", "fg3a", "fta", "tov"}
    assert get_scanned_columns(usage_df, "raw_matchups") == required_columns


def test_defender_metrics_use_single_pruned_scan_without_python_udfs(
    spark, data_dir, either_join
):
    defenders_df = League.load(spark, data_dir).defenders
    required_columns = {"season", "offense_player", "defense_player", "poss"}
    assert get_scanned_columns(defenders_df, "raw_matchups") == required_columns
    assert get_physical_plan(defenders_df).count("ReadSchema") == 1
    assert not re.search(
        "Python|Cartesian|NestedLoop|Window", get_physical_plan(defenders_df)
    )


@pytest.mark.parametrize(
    "query",
    [
        scraping.html_table_rows,
        scraping.html_roster_records,
        scraping.html_matchup_table,
    ],
)
def test_page_is_split_into_cells_once(spark, data_dir, query):
    plan = get_physical_plan(query(spark, data_dir))
    assert plan.count("(?is)<table") == plan.count("(?is)<td") == 1


def test_file_is_split_into_lines_once(spark, data_dir):
    assert (
        get_physical_plan(publishing.csv_file_audit(spark, data_dir)).count(
            "StartsWith(file_text"
        )
        == 1
    )


def test_season_filter_prunes_input_files(spark, tmp_path):
    for season, n_files in ((SEASON, 1), (NEXT_SEASON, 100)):
        (tmp_path / season).mkdir()
        for i in range(n_files):
            (tmp_path / season / f"{i}.csv").write_text("text")
    filtered_df = filter_by_seasons(
        classify_files(read_raw_folders(spark, str(tmp_path))), SEASON
    )
    assert filtered_df.rdd.getNumPartitions() == 1
