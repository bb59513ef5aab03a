"""Test audits and change feeds on small synthetic inputs with hand-computed expected results."""

import pytest

from helpside.jobs.consolidate import SOURCES, consolidate
from helpside.plans import audits, scraping
from tests.building import (
    NEXT_SEASON,
    SEASON,
    at,
    batch,
    capture,
    render_defender_csv,
    render_defender_page,
    entry,
    write_input_tables,
    make_roster_row,
    make_matchup_row,
    make_raw_file_row,
    render_roster_page,
)
from tests.comparing import assert_rows_equal
from tests.stopping import stopped_at

SECONDS_PER_DAY = 86_400
ANN = make_roster_row("Ann", 1)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_input_tables(tmp_path, **tables))


def test_capture_is_partial_when_another_capture_or_stored_file_has_more_rows(run):
    capture_specs = [(1, 7, 1), (2, 7, 2), (3, 7, 0), (4, 8, 2), (5, 9, 1)]
    captures = [
        capture(n, slug, render_defender_page(*[entry("Ann")] * row_count))
        for n, slug, row_count in capture_specs
    ]
    actual_df = run(
        scraping.partial_capture_audit,
        captures=[*captures, capture(6, 7, None)],
        raw_matchups=[make_matchup_row("Ann", "Bo", defender_slug=8)] * 3,
    )
    assert_rows_equal(
        actual_df.drop("season"),
        [(1, 7, 1, 2, False), (3, 7, 0, 2, True), (4, 8, 2, 3, True)],
    )


def test_roster_page_audit_reports_status_of_every_capture(run):
    invalid_row = make_roster_row("Bo", 2, weight=None)
    captures = [
        capture(1, None, render_roster_page(ANN)),
        capture(2, None, render_roster_page(ANN, ANN, invalid_row)),
        capture(3, None, render_roster_page(invalid_row)),
        capture(4, None, "<p>No table today</p>", division_id=2),
        capture(5, None, None, division_id=3),
    ]
    stored_roster = [{**ANN, "division_id": 2}]
    actual_df = run(
        scraping.roster_page_audit, captures=captures, raw_roster=stored_roster
    )
    expected = [
        (1, "ok", 1, 0, False, "refreshed"),
        (2, "ok", 2, 1, True, "refreshed"),
        (3, "no_records", 0, 1, False, "refreshed"),
        (4, "no_table", 0, 0, False, "kept"),
        (5, "no_html", 0, 0, False, "missing"),
    ]
    assert_rows_equal(actual_df.drop("run_id", "season", "division_id"), expected)


def test_roster_change_feed_emits_inserts_updates_and_deletes(run):
    stored_roster = [
        ANN,
        ANN,
        make_roster_row("Bo", 2, age=None),
        make_roster_row("Cy", 3),
    ]
    stored_roster.append(make_roster_row("Far", 9, division_id=2))
    page = render_roster_page(
        ANN, make_roster_row("Bo", 2, team="BBB"), make_roster_row("Di", 4)
    )
    actual_df = run(
        scraping.roster_change_feed,
        raw_roster=stored_roster,
        captures=[capture(1, None, page)],
    )
    expected = [(2, "update", "team,age"), (3, "delete", None), (4, "insert", None)]
    assert_rows_equal(actual_df.drop("season", "division_id"), expected)


def test_consolidate_keeps_latest_version_regardless_of_load_order(tmp_path, warehouse):
    matchup = make_matchup_row("Ann", "Bo")
    players = [make_roster_row(f"p{slug}", slug) for slug in range(1, 5)]
    pages = [
        capture(n, n, render_defender_page(entry("Ann")), fetched_at=at(n // 4))
        for n in range(1, 5)
    ]
    data_dir = write_input_tables(
        tmp_path / "input",
        raw_matchups=[
            matchup,
            {**matchup, "saved_at": at(-9)},
            {**matchup, "defender_slug": 4},
        ],
        csv_files=[
            make_raw_file_row(
                f"d{n}/{SEASON}/{n // 2}.csv", render_defender_csv(matchup)
            )
            for n in (2, 4, 5)
        ],
        matchup_batches=[batch(n, min(n, 3), 0, [entry("Ann")]) for n in (1, 2, 9, 10)],
        captures=[capture(0, None, render_roster_page(*players)), *pages],
    )
    with stopped_at("consolidated"):
        consolidate(warehouse, data_dir, ["batch"])
    consolidate(warehouse, data_dir, [*SOURCES[::-1], "batch"])
    expected = [
        *[(1, "store", None, at(0))] * 2,
        (2, "csv", f"d5/{SEASON}/2.csv", at(0)),
        (3, "batch", "10", at(0)),
        (4, "page", "4", at(1)),
    ]
    consolidated_df = warehouse.load("raw/consolidated")
    assert_rows_equal(
        consolidated_df.select("defender_slug", "source", "origin", "saved_at"),
        expected,
    )


def test_ingest_row_counts_include_duplicates_and_nulls(run):
    matchups = [
        make_matchup_row(name, "Bo", defender_slug=7)
        for name in ("Ann", "Ann", "ann", None)
    ]
    actual_df = run(
        audits.ingest_row_counts, raw_roster=[ANN, ANN], raw_matchups=matchups
    )
    assert_rows_equal(
        actual_df, [("roster", SEASON, 1, 2, 1), ("defender", SEASON, 7, 4, 2)]
    )


def test_roster_name_conflicts_report_affected_matchups(run):
    roster = [ANN, ANN, make_roster_row("Bo", 2), make_roster_row("Bo", 3)]
    roster += [make_roster_row("Cy", 4), make_roster_row("Cy", 4, None)]
    matchups = [make_matchup_row("Bo", "Ann", 1.5)] * 2 + [
        make_matchup_row("Ann", "Bo", None)
    ]
    actual_df = run(
        audits.roster_name_conflicts, raw_roster=roster, raw_matchups=matchups
    )
    expected = [
        ("Bo", "namesakes", 2, 2, 2, 1, 3.0, 0.0),
        ("Cy", "same_player", 2, 1, 0, 0, 0.0, 0.0),
    ]
    assert_rows_equal(actual_df.drop("season"), expected)


def test_unrostered_players_reference_only_prior_roster_seasons(run):
    roster = [
        ANN,
        make_roster_row("Bo", 2, season=NEXT_SEASON),
        make_roster_row("Bo", 3, season=NEXT_SEASON),
    ]
    matchups = [
        make_matchup_row("Ann", "Bo", 2, season=season)
        for season in (SEASON, NEXT_SEASON, NEXT_SEASON)
    ]
    actual_df = run(audits.unrostered_players, raw_roster=roster, raw_matchups=matchups)
    expected = [
        (SEASON, "defender", "Bo", 1, 2.0, None),
        (NEXT_SEASON, "attacker", "Ann", 2, 4.0, SEASON),
    ]
    assert_rows_equal(actual_df, expected)


def test_season_completeness_matches_on_slug_with_fifty_row_minimum(run):
    row_counts = {1: 50, 2: 49, 9: 1}
    matchups = [
        make_matchup_row("Ann", "Bo", defender_slug=slug)
        for slug in row_counts
        for _ in range(row_counts[slug])
    ]
    actual_df = run(
        audits.season_completeness,
        raw_roster=[make_roster_row("Ann", slug) for slug in (1, 1, 2, 3, 4)],
        raw_matchups=[*matchups, make_matchup_row("Ann", "Bo", season=NEXT_SEASON)],
    )
    assert_rows_equal(
        actual_df, [(SEASON, 4, 2, 2, 1, 1, 0.5), (NEXT_SEASON, 0, 0, 0, 0, 1, None)]
    )
