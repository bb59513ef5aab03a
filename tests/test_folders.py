"""Tests for loading raw CSV folders from disk. The malformed files are synthetic."""

import os
from pathlib import Path

import pytest

from helpside import Warehouse
from helpside.cli import main
from helpside.jobs.aggregate import aggregate_folders
from helpside.plans.publishing_sql import AGGREGATE_SEASON_FOLDERS
from helpside.schemas import DEFENDER_FILE_FIELDS
from helpside.sources.inputs import stream_raw_folders
from helpside.streaming.files import append_csv_files
from tests.building import (
    NEXT_SEASON,
    SEASON,
    render_csv,
    render_defender_csv,
    make_roster_row,
    make_matchup_row,
    render_roster_csv,
)
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.odd_league import generate_edge_case_tables
from tests.stopping import stopped_at

ROSTER_CSV = render_roster_csv(make_roster_row("Ann", 1), make_roster_row("Bo, Jr.", 2))


def make_possessions_csv(*possessions: float) -> str:
    return render_defender_csv(
        *[make_matchup_row("Bo, Jr.", "Ann", poss) for poss in possessions]
    )


def write(root: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
    return str(root)


@pytest.fixture
def raw(tmp_path) -> Path:
    return tmp_path / "raw"


def test_stats_from_disk_match_stats_from_csv_files_table(
    spark, odd_dir, raw, warehouse
):
    files = {
        file["file_path"]: file["file_text"]
        for file in generate_edge_case_tables()["csv_files"]
    }
    published = aggregate_folders(spark, write(raw, files), warehouse.root)
    assert_matches_sql(published.stats.read(), AGGREGATE_SEASON_FOLDERS, odd_dir)


def test_invalid_files_and_rows_are_quarantined_with_reason(spark, raw, warehouse):
    files = {
        "list.csv": ROSTER_CSV + "3,Cy,AAA,25,6-7,200\n",
        "1.csv": make_possessions_csv(4, 5).replace(",5.0,", ",tbd,") + "cut,1",
        "2.csv": render_csv(
            DEFENDER_FILE_FIELDS[:-1], [make_matchup_row("Ann", "Bo, Jr.")]
        ),
        "3.csv": "\r\n",
        "1_copy.csv": make_possessions_csv(50),
        "4.csv": "",
        "_2.csv": make_possessions_csv(50),
        ".2.csv.bak": make_possessions_csv(50),
        "_old/5.csv": make_possessions_csv(50),
    }
    published = aggregate_folders(spark, write(raw / SEASON, files), warehouse.root)
    assert_rows_equal(
        published.stats.read().select("player", "poss_total"), [("Ann", 4.0)]
    )
    quarantine = published.load("quarantine/csv_files").collect()
    assert {
        (Path(row.file_path).name, row.line_no, row.reason) for row in quarantine
    } == {
        ("list.csv", 3, "bad_height"),
        ("1.csv", 2, "bad_poss"),
        ("1.csv", 3, "field_count"),
        ("2.csv", None, "bad_header"),
        ("3.csv", None, "empty"),
        ("1_copy.csv", None, "stray_file"),
        ("4.csv", None, "empty"),
        ("_2.csv", None, "stray_file"),
        (".2.csv.bak", None, "stray_file"),
        ("5.csv", None, "hidden"),
    }


def test_rerun_after_failure_overwrites_only_requested_season(
    spark, raw, warehouse, capsys
):
    def write_season_files(poss: float) -> None:
        for season in (SEASON, NEXT_SEASON):
            write(
                raw / season,
                {"list.csv": ROSTER_CSV, "1.csv": make_possessions_csv(poss)},
            )

    command = ["aggregate", str(raw), warehouse.root]
    stats = Warehouse(spark, warehouse.root, as_csv=True).stats
    write_season_files(1)
    main(command)
    write_season_files(2)
    with stopped_at("stats"):
        main([*command, "--season", SEASON])
    assert_rows_equal(
        stats.read().select("season", "poss_total"), [(SEASON, 1.0), (NEXT_SEASON, 1.0)]
    )
    main([*command, "--season", SEASON])
    assert_rows_equal(
        stats.read().select("season", "poss_total"), [(SEASON, 2.0), (NEXT_SEASON, 1.0)]
    )
    assert stats.folders()[SEASON] in capsys.readouterr().out


def test_stream_processes_each_file_exactly_once_regardless_of_age(
    spark, raw, warehouse
):
    def run_stream() -> list[float]:
        rows = append_csv_files(
            warehouse, stream_raw_folders(spark, str(raw))
        ).collect()
        return sorted(float(row.poss) for row in rows)

    write(raw / SEASON, {"list.csv": ROSTER_CSV, "1.csv": make_possessions_csv(1, 1)})
    assert run_stream() == [1, 1]
    write(
        raw / NEXT_SEASON,
        {"2.csv": make_possessions_csv(2) + "cut,1", "notes.txt": "later"},
    )
    os.utime(raw / NEXT_SEASON / "2.csv", (1, 1))
    with stopped_at("quarantine"):
        run_stream()
    assert run_stream() == run_stream() == [1, 1, 2]
    assert warehouse.load("streams/csv_files/matchups").count() == 3
    assert warehouse.load("streams/csv_files/quarantine").count() == 1
