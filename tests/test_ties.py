"""Test exact ties and near-duplicate rows, edge cases that random data rarely covers."""

from helpside.jobs.ingest import ingest
from helpside.operators.csv_files import audit_files
from helpside.operators.leaders import rank_toughest_assignments, compute_two_way_load
from helpside.operators.quality import find_duplicate_files
from helpside.operators.rollups import aggregate_team_defense
from helpside.schemas import ROSTER_FILE_FIELDS, Field
from tests.building import (
    capture,
    render_csv,
    render_defender_page,
    entry,
    make_league,
    make_roster_row,
    make_matchup_row,
    make_raw_file_row,
    render_roster_page,
    table,
)
from tests.comparing import assert_rows_equal


def test_two_way_pareto_frontier_keeps_ties_and_excludes_dominated_players(spark):
    shots_and_opponent = {
        "Twin": (30, "Star"),
        "Other twin": (30, "Star"),
        "Shoots less": (20, "Star"),
        "Guards less": (30, "Role player"),
    }
    rows = [make_matchup_row("Star", None, 1, fga=90)]
    for name, (shots, opponent) in shots_and_opponent.items():
        rows += [
            make_matchup_row(name, None, 100, fga=shots),
            make_matchup_row(opponent, name, 100),
        ]
    roster = [
        make_roster_row(name, 1)
        for name in [*shots_and_opponent, "Star", "Role player"]
    ]
    actual_df = compute_two_way_load(make_league(spark, roster, rows)).select(
        "player", "on_frontier"
    )
    assert_rows_equal(actual_df, zip(shots_and_opponent, [True, True, False, False]))


def test_tied_defenders_are_ordered_by_code_point(spark):
    names = [
        "Al",
        "Zed",
        "al",
        "Ünal",
        "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
        "\N{GRINNING FACE}",
    ]
    roster = [make_roster_row(name, 1) for name in ["Star", *names]]
    league = make_league(
        spark,
        roster,
        [make_matchup_row("Star", name, 100, fga=9) for name in reversed(names)],
    )
    assert aggregate_team_defense(league).first().stopper == "Al"
    assert_rows_equal(
        rank_toughest_assignments(league).select("place", "player"),
        enumerate(names, start=1),
    )


def test_duplicate_roster_entries_in_run_resolve_to_first_listed_name(spark, warehouse):
    captures = [
        capture(
            1,
            None,
            render_roster_page(
                make_roster_row("First", 7), make_roster_row("Second row", 7)
            ),
        ),
        capture(2, None, render_roster_page(make_roster_row("Second page", 7))),
        capture(3, 7, render_defender_page(entry("Ann"))),
    ]
    ingest(warehouse, table(spark, "captures", captures))
    assert_rows_equal(
        warehouse.defender_files.read().select("defense_player"), [("First",)]
    )


def test_duplicate_header_column_is_rejected_only_if_required(spark):
    note_field = Field("note", "string", "note")
    extra_fields_by_status = {
        "bad_header": ROSTER_FILE_FIELDS[:1],
        "ok": (note_field, note_field),
    }
    files = [
        make_raw_file_row(
            f"{status}/list.csv",
            render_csv(ROSTER_FILE_FIELDS + extra_fields, [make_roster_row("Ann", 1)]),
        )
        for status, extra_fields in extra_fields_by_status.items()
    ]
    actual_df = audit_files(table(spark, "csv_files", files)).select("season", "status")
    assert_rows_equal(actual_df, zip(extra_fields_by_status, extra_fields_by_status))


def test_files_with_swapped_null_and_value_are_not_duplicates(spark):
    stats_by_slug = {1: (None, 4), 2: (4, None), 3: (None, 4)}
    rows = [
        make_matchup_row("Ann", "Bo", defender_slug=slug, ast=ast, tov=tov)
        for slug, (ast, tov) in stats_by_slug.items()
    ]
    actual_df = find_duplicate_files(table(spark, "raw_matchups", rows * 3))
    assert_rows_equal(actual_df.select("defender_slug", "group_slug"), [(1, 1), (3, 1)])


def test_detects_duplicate_files_with_one_or_two_rows(spark):
    files = {
        1: ["Ann"],
        2: ["Ann"],
        3: ["Ann", "Cy"],
        4: ["Cy", "Ann"],
        5: ["Ann", "Ann"],
    }
    rows = [
        make_matchup_row(name, "Bo", defender_slug=slug)
        for slug in files
        for name in files[slug]
    ]
    actual_df = find_duplicate_files(table(spark, "raw_matchups", rows)).drop("season")
    assert_rows_equal(
        actual_df, [(1, 1, 1, 2), (2, 1, 1, 2), (3, 2, 3, 2), (4, 2, 3, 2)]
    )
