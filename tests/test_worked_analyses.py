"""Check analyses of small leagues against hand-calculated results. All data is synthetic."""

import math

import pytest

from helpside.plans import analysis, profiles
from tests.building import (
    NEXT_SEASON,
    SEASON,
    write_input_tables,
    make_roster_row,
    make_matchup_row,
)
from tests.comparing import assert_rows_equal

ROSTER = [
    make_roster_row("Ann", 1, 75, weight=180),
    make_roster_row("Bo", 2, 78, weight=200, team="BBB"),
    make_roster_row("Cy", 3, 82, weight=240, team="BBB"),
    make_roster_row("Di", 4, 79, weight=220),
]
# Usage is 1 for Ann, 2 for Bo, 3 for Cy and 4 for Di; plays per possession 0.1, 0.2, 0.15 and 0.4.
ROWS = [
    make_matchup_row("Ann", "Bo", 60, fga=10, pts=12),
    make_matchup_row("Ann", "Cy", 40, pts=4),
    make_matchup_row("Bo", "Ann", 100, fga=20, fgm=10, fg3a=8, fg3m=4, pts=30),
    make_matchup_row("Cy", "Ann", 100, fga=60, pts=20),
    make_matchup_row("Cy", "Bo", 300, pts=30),
    make_matchup_row("Di", "Bo", 40, fga=40, pts=8),
    make_matchup_row("Di", "Cy", 60, pts=6),
]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, roster=ROSTER, rows=ROWS):
        return query(
            spark, write_input_tables(tmp_path, raw_roster=roster, raw_matchups=rows)
        )

    return run_query


def test_coverage_reports_first_reason_for_missing_rank(run):
    rows = [
        make_matchup_row("Bo", "Ann", 100),
        make_matchup_row("Ghost", "Ann", 25),
        make_matchup_row("Ann", "Bo", 99.9),
        make_matchup_row("Ann", "Cy", 0),
        make_matchup_row("Ann", "Ghost", 5),
    ]
    expected = [
        ("Ann", 125.0, 100.0, 0.8, "ranked"),
        ("Bo", 99.9, 99.9, 1.0, "small_sample"),
        ("Cy", 0.0, 0.0, None, "no_matched_rows"),
        ("Di", 0.0, 0.0, None, "no_rows"),
        ("Ghost", 5.0, 5.0, 1.0, "unrostered"),
    ]
    assert_rows_equal(
        run(profiles.defender_possession_coverage, rows=rows).drop("season"), expected
    )


def test_weighted_median_height_uses_lower_value_on_even_split(run):
    expected = [
        ("Ann", 200.0, 80.0, 220.0, 78, 1.0),
        ("Bo", 400.0, 80.65, 229.0, 82, 0.85),
        ("Cy", 100.0, 77.4, 204.0, 79, 0.0),
    ]
    assert_rows_equal(run(profiles.opponent_size_profile).drop("season"), expected)


def test_ranks_for_each_usage_formula_and_possession_threshold(run):
    baseline_ranks = {"Ann": 1 / 3, "Bo": 2.5 / 3, "Cy": 2.5 / 3}
    usage = {
        "adjusted": {"Ann": 2.5, "Bo": 2.8, "Cy": 2.8},
        "rate": {"Ann": 0.175, "Bo": 0.1675, "Cy": 0.28},
    }
    rate_ranks = {"Ann": 2 / 3, "Bo": 1 / 3, "Cy": 1.0}
    ranks = {
        ("adjusted", 50): baseline_ranks,
        ("adjusted", 100): baseline_ranks,
        ("adjusted", 200): {"Ann": 0.5, "Bo": 1.0},
        ("rate", 50): rate_ranks,
        ("rate", 100): rate_ranks,
        ("rate", 200): {"Ann": 1.0, "Bo": 0.5},
    }
    expected = [
        (formula, min_poss, name, usage[formula][name], rank, baseline_ranks[name])
        for (formula, min_poss), ranks_by_name in ranks.items()
        for name, rank in ranks_by_name.items()
    ]
    assert_rows_equal(run(profiles.usage_rank_sensitivity).drop("season"), expected)


def test_rank_on_tier_boundary_is_assigned_to_lower_tier(run):
    expected = [
        ("Ann", 2, 100.0, 1, 0.5),
        ("Ann", 3, 100.0, 1, 0.5),
        ("Bo", 1, 60.0, 1, 0.15),
        ("Bo", 3, 300.0, 1, 0.75),
        ("Bo", 4, 40.0, 1, 0.1),
        ("Cy", 1, 40.0, 1, 0.4),
        ("Cy", 4, 60.0, 1, 0.6),
    ]
    assert_rows_equal(run(profiles.usage_tier_exposure).drop("season"), expected)


def test_expected_points_use_only_other_defenders(run):
    expected = [
        ("Ann", 100.0, 20, 10.0, 2.0),
        ("Bo", 400.0, 50, 70.0, 5 / 7),
        ("Cy", 100.0, 10, 20.0, 0.5),
    ]
    assert_rows_equal(
        run(profiles.defender_points_vs_expected).drop("season"), expected
    )


def test_primary_defenders_break_ties_by_code_point_and_compute_share_of_total(run):
    rows = [make_matchup_row("Ann", name, 20, pts=5) for name in ("al", "Zed", "Bo")]
    rows += [make_matchup_row("Ann", "Cy", 20, pts=None)] * 2 + [
        make_matchup_row("Ann", None, 50)
    ]
    expected = [
        (1, "Cy", 40.0, 0.4, 0.0),
        (2, "Bo", 20.0, 0.2, 25.0),
        (3, "Zed", 20.0, 0.2, 25.0),
    ]
    assert_rows_equal(
        run(analysis.primary_defenders, rows=rows).drop("season", "offense_player"),
        expected,
    )


def test_head_to_head_includes_same_team_matchups(run):
    expected = [
        ("AAA", "BBB", 2, 200.0, 50, 0, 25.0, 0.15),
        ("BBB", "AAA", 4, 200.0, 30, 0, 15.0, 0.0),
        ("BBB", "BBB", 1, 300.0, 30, 0, 10.0, None),
    ]
    assert_rows_equal(run(analysis.team_head_to_head).drop("season"), expected)


def test_cube_includes_all_subtotals_and_counts_distinct_defenders(run):
    attacker_band_stats = [
        ("lte78", 1, 1, 100.0, 30.0, 0.4),
        ("gte82", 1, 1, 100.0, 20.0, 0.0),
        ("all", 2, 1, 200.0, 25.0, 0.1),
    ]
    expected = [
        (season, band, *stats)
        for season in (SEASON, "all")
        for band in ("lte75", "all")
        for stats in attacker_band_stats
    ]
    assert_rows_equal(run(analysis.height_band_cube, rows=ROWS[2:4]), expected)


def test_median_rank_averages_middle_values_for_even_count(run):
    roster = [
        make_roster_row(f"p{n}", n, age=30 if n == 4 else 25) for n in range(1, 6)
    ]
    rows = [make_matchup_row(f"p{n}", f"p{n}", 100, fga=n) for n in range(1, 6)]
    expected = [
        (25, "lte78", 4, 0.55, 0.5, 0.6, 0.6),
        (30, "lte78", 1, 0.8, 0.8, 0.6, 0.6),
    ]
    assert_rows_equal(run(analysis.defense_by_age, roster, rows), expected)


def test_joins_only_consecutive_seasons_by_slug(run):
    roster = [make_roster_row("Anna", 1, 70, season=NEXT_SEASON, team="CCC")]
    roster.append(make_roster_row("Bo", 2, season="2003-04"))
    rows = [
        make_matchup_row("Anna", "Anna", 5, season=NEXT_SEASON),
        make_matchup_row("Bo", "Bo", season="2003-04"),
    ]
    expected = [
        (1, NEXT_SEASON, "Anna", True, 5.0, 200.0, None, 1 / 3, None, 2 / 3, 70.0, 80.0)
    ]
    assert_rows_equal(
        run(analysis.season_over_season, ROSTER + roster, ROWS + rows), expected
    )


def test_career_profile_weights_opponents_by_per_season_usage(run):
    roster = ROSTER + [{**player, "season": NEXT_SEASON} for player in ROSTER]
    rows = [
        make_matchup_row("Bo", "Ann", 4, fga=2),
        make_matchup_row("Cy", "Ann", 4, fga=6, season=NEXT_SEASON),
    ]
    expected = [
        (1, SEASON, 1, 4.0, 1.0, -math.log(1.0001)),
        (1, NEXT_SEASON, 2, 8.0, 2.0, -math.log(0.5001)),
    ]
    assert_rows_equal(run(analysis.career_defender_profile, roster, rows), expected)


def test_rivalry_requires_both_directions_but_can_span_seasons(run):
    rows = [
        make_matchup_row("al", "Zed", 2, pts=3),
        make_matchup_row("Zed", "al", 5, pts=None, season=NEXT_SEASON),
        make_matchup_row("al", "Bo", 1),
        make_matchup_row("Bo", "al", 0),
        make_matchup_row("al", "al", 1),
    ]
    expected = [("Zed", "al", 5.0, 0, 2.0, 3, 2, SEASON, NEXT_SEASON)]
    assert_rows_equal(run(analysis.career_rivalries, rows=rows), expected)
