"""End-to-end tests that run CLI commands in sequence against a single warehouse."""

from pathlib import Path

import pytest

from helpside import Warehouse
from helpside.cli import main
from tests.building import (
    SEASON,
    batch,
    capture,
    render_defender_page,
    entry,
    write_input_tables,
    make_roster_row,
    make_matchup_row,
    render_roster_page,
)
from tests.comparing import assert_rows_equal


@pytest.fixture
def inputs(spark, tmp_path) -> str:
    players = [
        make_roster_row(name, slug)
        for slug, name in enumerate(["Ann", "Bo", "Cy"], start=1)
    ]
    pages = [
        capture(slug, slug, render_defender_page(entry("Cy", 10 * slug)))
        for slug in (1, 2)
    ]
    return write_input_tables(
        tmp_path / "input",
        raw_matchups=[make_matchup_row("Cy", "Ann", 1, pts=5)],
        captures=[capture(0, None, render_roster_page(*players)), *pages],
        matchup_batches=[batch(1, 2, 60, [entry("Cy", 30)], defense_player="Bo")],
    )


def totals(warehouse: Warehouse) -> dict[str, float]:
    return dict(warehouse.stats.read().select("player", "poss_total").collect())


def test_import_resume_and_refresh(inputs, warehouse):
    main(["import", inputs, warehouse.root])
    main(["run", inputs, warehouse.root, "first", "--resume"])
    assert totals(warehouse) == {"Ann": 1, "Bo": 20}
    main(["refresh", inputs, warehouse.root])
    assert totals(warehouse) == {"Ann": 1, "Bo": 30}
    main(["work-list", warehouse.root, "https://stats.example", "--resume"])
    pending_df = warehouse.load("work_list").select("kind", "page_id")
    assert_rows_equal(pending_df, [("roster", 1), ("defender", 3)])


def test_commands_preserve_defenders_and_compaction_does_not_republish(
    inputs, warehouse, capsys
):
    main(["import", inputs, warehouse.root])
    main(["run", inputs, warehouse.root, "first"])
    main(
        [
            "stream",
            "stream_defender_stats",
            inputs,
            warehouse.root,
            "--files-per-batch",
            "1",
        ]
    )
    assert totals(warehouse) == {"Ann": 10, "Bo": 30}
    published_dirs = warehouse.stats.folders()
    main(["compact", warehouse.root])
    main(["refresh", inputs, warehouse.root])
    assert capsys.readouterr().out.endswith("Rebuilt: nothing\n")
    assert warehouse.stats.folders() == published_dirs


def test_stats_stream_runs_initial_import_even_if_another_job_wrote_first(
    inputs, warehouse
):
    main(["stream", "stream_replace_defender_files", inputs, warehouse.root])
    main(["stream", "stream_defender_stats", inputs, warehouse.root])
    lineage_df = warehouse.defender_files.read().select("defender_slug", "batch_id")
    assert_rows_equal(lineage_df, [(1, None), (2, 1)])


def test_export_raw_uses_source_headers(inputs, warehouse, capsys):
    main(["import", inputs, warehouse.root])
    main(["export-raw", warehouse.root, "--season", SEASON])
    [file] = Path(capsys.readouterr().out.split()[-1].removeprefix("file:")).glob(
        "*.csv"
    )
    assert file.read_text().splitlines() == [
        "OFF_PLAYER,GP,MATCHUP MIN,PARTIAL  POSS,PTS,TEAMPTS,AST,TOV,BLK,FGM,FGA,FG%,3PM,3PA,3P%,"
        "FTM,FTA,SFL,DEF_PLAYER,SEASON,DEF_SLUG",
        f"Cy,0,1:00,1.0,5,0,0,0,0,0,0,0.0,0,0,0.0,0,0,0,Ann,{SEASON},1",
    ]
    assert_rows_equal(
        warehouse.load("csv/raw_matchups").select("season", "pts"), [(SEASON, 5)]
    )


def test_work_list_for_new_season_contains_only_roster_page(warehouse):
    main(
        [
            "work-list",
            warehouse.root,
            "https://a.example",
            "--season",
            SEASON,
            "--division",
            "7",
        ]
    )
    url_path = (
        f"/stats/players/bio/?Season={SEASON}&SeasonType=Regular%20Season&Division=7"
    )
    assert_rows_equal(
        warehouse.load("work_list"),
        [("roster", SEASON, 7, f"https://a.example{url_path}")],
    )


def test_validate_ingest_compact_and_publish(spark, inputs, warehouse, capsys):
    main(["import", inputs, warehouse.root])
    main(["validate", warehouse.root])
    assert capsys.readouterr().out.split() == [SEASON, "wrong_points", "1"]
    main(["ingest", inputs, warehouse.root, "--season", SEASON])
    main(["compact", warehouse.root])
    assert len(capsys.readouterr().out.split()) == 4
    main(["publish", warehouse.root, "--csv"])
    assert totals(Warehouse(spark, warehouse.root, as_csv=True)) == {
        "Ann": 10,
        "Bo": 20,
    }


def test_replay_and_stream_write_to_same_table(inputs, warehouse):
    main(["replay", inputs, warehouse.root])
    main(["stream", "stream_replace_defender_files", inputs, warehouse.root])
    lineage_df = warehouse.defender_files.read().select(
        "defender_slug", "capture_id", "batch_id"
    )
    assert_rows_equal(lineage_df, [(1, 1, None), (2, None, 1)])


def test_query_writes_result_to_parquet(spark, inputs, tmp_path):
    main(["query", "short_capture_audit", inputs, "--output", str(tmp_path / "result")])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "result")).select("n_rows"), [(1,)]
    )
