"""Tests for ingesting captured pages and batches into the warehouse. Malformed pages are synthetic."""

import pytest

from helpside import Warehouse
from helpside.jobs.ingest import ingest, ingest_and_publish, replay
from helpside.jobs.refresh import merge_batches, refresh_stats, select_newer_rows
from helpside.operators.pages import (
    page_rows,
    parse_defender_pages,
    parse_roster_records,
)
from helpside.schemas import ROSTER_FILE_SCHEMA
from tests.building import (
    NEXT_SEASON,
    SEASON,
    at,
    batch,
    capture,
    render_defender_page,
    entry,
    render_html_table,
    make_roster_row,
    make_matchup_row,
    render_roster_page,
    table,
)
from tests.comparing import assert_rows_equal, get_physical_plan
from tests.stopping import stopped_at

PLAYERS = [
    make_roster_row(name, slug)
    for slug, name in enumerate(["Ann", "Bo", "Cy", "Di"], start=1)
]
STORED_MATCHUPS = [
    make_matchup_row("Cy", "Ann", 1, defender_slug=1),
    make_matchup_row("Di", "Ann", 1, defender_slug=1),
    make_matchup_row("Ann", "Cy", 3, defender_slug=3),
]


def page(poss: float) -> str:
    return render_defender_page(entry("Di", poss))


CAPTURES = [
    capture(
        1,
        None,
        render_roster_page(*PLAYERS, make_roster_row("No weight", 5, weight=None)),
    ),
    capture(2, None, "<p>Busy</p>", division_id=2),
    capture(3, 1, None),
    capture(4, 1, page(10), attempt=2),
    capture(5, 1, page(99), attempt=3),
    capture(6, 2, page(20)),
    capture(7, 3, None, attempt=10),
    capture(8, 3, page(99), attempt=11),
    capture(9, 4, render_defender_page()),
    capture(10, 5, page(99)),
]


@pytest.fixture
def stocked(spark, warehouse) -> Warehouse:
    rosters = [
        make_roster_row("Gone", 8),
        make_roster_row("Elsewhere", 9, division_id=2),
    ]
    warehouse.import_rosters(table(spark, "raw_roster", rosters))
    warehouse.import_defender_files(table(spark, "raw_matchups", STORED_MATCHUPS))
    return warehouse


def read_stored_possessions(warehouse: Warehouse) -> list[tuple]:
    rows = warehouse.defender_files.read().collect()
    return sorted((row.defender_slug, float(row.poss)) for row in rows)


def test_roster_records_report_validation_status(spark):
    link_cells = ['<a href="/p/42/">Al <b>O&#39;Dea</b></a>', '<a href="/t/">AAA</a>']
    valid_row = [*link_cells, " ", 25, "6-7<br>", 210]
    invalid_cells = {
        "bad_link": (0, "<a>Al</a>"),
        "bad_age": (3, 6.5),
        "bad_height": (4, "201 cm"),
    }
    invalid_cells |= {"bad_weight": (5, ""), "short_row": (1, "unlinked")}
    rows = [
        valid_row,
        *[
            valid_row[:i] + [text] + valid_row[i + 1 :]
            for i, text in invalid_cells.values()
        ],
    ]
    html = render_html_table(["Player"], rows) + render_html_table(
        ["Second table"], [valid_row]
    )
    records = parse_roster_records(table(spark, "captures", [capture(1, None, html)]))
    invalid_records = [(status, *[None] * 6) for status in invalid_cells]
    expected = [("ok", 42, "Al O'Dea", "AAA", 25, 79, 210), *invalid_records]
    assert_rows_equal(records.select("status", *ROSTER_FILE_SCHEMA), expected)


def test_defender_columns_are_resolved_by_header(spark):
    tables = [
        render_html_table(
            ["PTS", "Extra", "MATCH<br>UP"],
            [[2, "x", "Al"], [2, "Bo"], ["-", "", "Cy"]],
        ),
        render_html_table(["MATCHUP", "PTS", "P TS"], [["Al", 1, 1]]),
        render_html_table(["NAME", "PTS"], [["Al", 1]]),
    ]
    captures = table(
        spark, "captures", [capture(n, 1, html) for n, html in enumerate(tables)]
    )
    parsed = page_rows(parse_defender_pages(captures))
    actual = parsed.select("row_no", "offense_player", "pts", "gp")
    assert_rows_equal(actual, [(2, "Al", 2, None), (4, "Cy", None, None)])


def test_large_page_is_parsed_without_truncation(spark):
    rows = [[f'<a title="{"x" * 50}"><b>Player</b> {n}</a>', n] for n in range(20_000)]
    html = f"<script>{'0, ' * 100_000}</script>{render_html_table(['MATCHUP', 'PTS'], rows)}"
    actual = page_rows(
        parse_defender_pages(table(spark, "captures", [capture(1, 1, html)]))
    )
    assert_rows_equal(
        actual.select("offense_player", "pts"), [(f"Player {n}", n) for _, n in rows]
    )


def test_full_refresh_overwrites_files_unless_fetch_failed(spark, stocked):
    for _ in range(2):
        ingest(stocked, table(spark, "captures", CAPTURES), from_scratch=True)
        assert read_stored_possessions(stocked) == [(1, 10), (2, 20), (3, 3)]
    names = ["Ann", "Bo", "Cy", "Di", "Elsewhere"]
    assert_rows_equal(stocked.raw_roster().select("player"), zip(names))
    quarantined_pages = stocked.load("quarantine/pages").select(
        "defender_slug", "status"
    )
    assert_rows_equal(
        quarantined_pages, [(3, "gave_up"), (4, "no_rows"), (5, "not_on_roster")]
    )
    assert_rows_equal(
        stocked.load("quarantine/roster_rows").select("status"), [("bad_weight",)]
    )
    quarantined_rosters = stocked.load("quarantine/roster_pages").select(
        "capture_id", "status"
    )
    assert_rows_equal(quarantined_rosters, [(2, "no_table")])
    saved_pages = stocked.load("reports/saved_pages").select("capture_id", "n_rows")
    assert_rows_equal(saved_pages, [(4, 1), (6, 1)])


def test_incremental_run_adds_only_missing_defenders_after_failure(spark, stocked):
    captures = table(spark, "captures", CAPTURES)
    before = read_stored_possessions(stocked)
    with stopped_at("defender_files"):
        ingest(stocked, captures, from_scratch=False)
    assert read_stored_possessions(stocked) == before
    ingest(stocked, captures, from_scratch=False)
    assert read_stored_possessions(stocked) == sorted([*before, (2, 20)])
    assert_rows_equal(
        stocked.load("reports/skipped_defenders").select("defender_slug"), [(1,)]
    )
    assert stocked.raw_roster().count() == 5


def test_read_after_incremental_run_requires_no_shuffle(spark, stocked, no_broadcasts):
    ingest(stocked, table(spark, "captures", CAPTURES), from_scratch=False)
    assert "Exchange" not in get_physical_plan(stocked.defender_files.read())


def test_select_newer_rows_scans_only_index_files(spark, stocked):
    incoming = table(spark, "matchup_batches", [batch(1, 1, 5, [entry("Di")])])
    files = select_newer_rows(stocked.defender_files, incoming).inputFiles()
    assert files and all("/_index/" in path for path in files)


def test_max_attempts_is_configurable(spark, stocked):
    ingest(stocked, table(spark, "captures", CAPTURES), max_attempts=11)
    assert read_stored_possessions(stocked) == [(1, 10), (2, 20), (3, 99)]


def test_other_seasons_are_not_ingested(spark, stocked):
    before = read_stored_possessions(stocked)
    ingest(stocked, table(spark, "captures", CAPTURES), seasons=[NEXT_SEASON])
    assert (
        read_stored_possessions(stocked) == before and stocked.raw_roster().count() == 2
    )


def test_replay_respects_load_mode_of_each_run(spark, stocked):
    modes = {1: False, 2: True, 3: False}
    runs = [
        {
            "run_id": n,
            "division_id": 1,
            "season": SEASON,
            "from_scratch": mode,
            "started_at": at(0),
        }
        for n, mode in modes.items()
    ]
    captures = [
        capture(
            10 * run + n,
            slug,
            page(run) if slug else render_roster_page(*PLAYERS),
            run_id=run,
        )
        for run in (1, 2, 3, 4)
        for n, slug in enumerate([None, 1, 2, 4] if run > 2 else [None, 1, 2])
    ]
    plan = replay(
        stocked, table(spark, "captures", captures), table(spark, "scrape_runs", runs)
    )
    writes = plan.select("defender_slug", "run_id", "n_writes")
    assert_rows_equal(writes, [(1, 2, 1), (2, 2, 2), (4, 3, 1)])
    assert read_stored_possessions(stocked) == [(1, 2), (2, 2), (3, 3), (4, 3)]


def test_failed_run_resumes_after_last_completed_stage(spark, stocked):
    captures = table(spark, "captures", CAPTURES)
    with stopped_at("stats"):
        ingest_and_publish(stocked, captures, "monday")
    commits_before = stocked.defender_files.commits()
    ingest_and_publish(stocked, captures, "monday")
    assert stocked.defender_files.commits() == commits_before
    totals = stocked.stats.read().select("player", "poss_total")
    assert_rows_equal(totals, [("Ann", 10.0), ("Bo", 20.0), ("Cy", 3.0)])


def test_merge_upserts_newer_batches_and_reports_unapplied_batches(spark, stocked):
    batches = [
        batch(1, 1, 5, [entry("Di", 98)] * 3),
        batch(2, 1, 5, [entry("Di", 10)]),
        batch(3, 1, 9, []),
        batch(4, 2, -5, [entry("Di", 20)]),
        batch(5, 3, 0, [entry("Di", 99)]),
    ]
    incoming = table(spark, "matchup_batches", batches * 2)
    merge_batches(stocked, incoming)
    unapplied = stocked.load("reports/unapplied_batches").select("batch_id", "reason")
    assert_rows_equal(unapplied, [(1, "stale"), (3, "empty"), (5, "stale")])
    merge_batches(stocked, incoming)
    assert read_stored_possessions(stocked) == [(1, 10), (2, 20), (3, 3)]


def test_refresh_rebuilds_only_changed_seasons_and_recovers_from_failure(
    spark, warehouse
):
    def make_two_season_table(name: str, rows: list[dict]):
        return table(
            spark, name, rows + [{**row, "season": NEXT_SEASON} for row in rows]
        )

    roster = make_two_season_table("raw_roster", PLAYERS)
    warehouse.import_defender_files(
        make_two_season_table("raw_matchups", STORED_MATCHUPS[:1])
    )
    assert refresh_stats(warehouse, roster) == [SEASON, NEXT_SEASON]
    unchanged_partition = warehouse.stats.folders()[NEXT_SEASON]
    merge_batches(
        warehouse, table(spark, "matchup_batches", [batch(1, 1, 5, [entry("Ghost")])])
    )
    with stopped_at("stats"):
        refresh_stats(warehouse, roster)
    assert refresh_stats(warehouse, roster) == [SEASON]
    assert refresh_stats(warehouse, roster) == []
    assert warehouse.stats.folders()[NEXT_SEASON] == unchanged_partition
    assert_rows_equal(
        warehouse.stats.read().select("season", "player"), [(NEXT_SEASON, "Ann")]
    )
