"""Tests for the stats table, using a synthetic season with hand-calculated expected values."""

import pytest
from pyspark.sql.functions import col

from helpside import League, Rules
from helpside.rules import BAND_FREQS, BAND_POSS
from tests.building import (
    NEXT_SEASON,
    SEASON,
    make_league,
    make_roster_row,
    make_matchup_row,
    table,
)
from tests.comparing import assert_rows_equal

SIZES = {
    "Ann": (75, 180),
    "Bo": (78, 200),
    "Cy": (81, 220),
    "Di": (82, 250),
    "Ed": (76, 190),
    "Flo": (79, 210),
    "Gus": (84, 260),
}
ROSTER = [
    make_roster_row(name, slug, height, weight=weight)
    for slug, (name, (height, weight)) in enumerate(SIZES.items())
]
ROWS = [
    make_matchup_row(
        attacker, defender, poss, fga=fg2a + fg3a, fg3a=fg3a, fta=fta, tov=tov
    )
    for attacker, defender, poss, fg2a, fg3a, fta, tov in [
        ("Bo", "Ann", 25.0, 3, 1, 2, 1),
        ("Cy", "Ann", 25.0, 2, 2, 0, 0),
        ("Di", "Ann", 25.0, 5, 0, 4, 1),
        ("Ed", "Ann", 25.0, 1, 1, 0, 0),
        ("Gus", "Ann", 0.0, 0, 0, 0, 1),
        ("Ghost", "Ann", 10.0, 2, 0, 0, 0),
        ("Ann", "Bo", 60.0, 8, 6, 5, 2),
        ("Di", "Bo", 60.0, 6, 0, 2, 1),
        ("Ann", "Cy", 60.0, 7, 5, 0, 3),
        ("Di", "Cy", 60.0, 4, 1, 0, 0),
        ("Flo", "Di", 99.9, 9, 3, 4, 2),
        ("Ann", "Di", 0.0, 1, 0, 0, 0),
        ("Bo", "Ed", 0.0, 0, 0, 0, 0),
        ("Ann", "Flo", 30.0, 4, 2, 0, 1),
        ("Bo", "Flo", 30.0, 2, 2, 1, 0),
        ("Cy", "Flo", 30.0, 3, 0, 2, 1),
        ("Di", "Flo", 30.0, 2, 0, 0, 0),
        ("Di", "Zed", 150.0, 12, 1, 4, 3),
    ]
]
RANK_COLUMNS = ["adj_usg_rank", "versatility_score_rank"]


@pytest.fixture(scope="module")
def season(spark) -> League:
    return make_league(spark, ROSTER, ROWS)


def test_usage_counts_plays_in_rows_without_possessions(season):
    expected_usage = {"Ann": 3.363966, "Bo": 1.391549, "Cy": 1.197379, "Di": 2.240989}
    expected_usage |= {"Ed": 0.4, "Flo": 1.576789, "Gus": None}
    assert_rows_equal(
        season.attackers.rows.select("player", "adj_usg"), expected_usage.items(), 1e-6
    )


def test_unrostered_attackers_count_only_toward_total_possessions(season):
    assert_rows_equal(
        season.stats.select(
            "player", "poss_total", "poss_matched", *BAND_POSS, "height", "weight"
        ),
        [
            ("Ann", 110.0, 100.0, 0.0, 50.0, 25.0, 25.0, 79.25, 215.0),
            ("Bo", 120.0, 120.0, 60.0, 0.0, 0.0, 60.0, 78.5, 215.0),
            ("Cy", 120.0, 120.0, 60.0, 0.0, 0.0, 60.0, 78.5, 215.0),
            ("Di", 99.9, 99.9, 0.0, 0.0, 99.9, 0.0, 79.0, 210.0),
            ("Flo", 120.0, 120.0, 30.0, 30.0, 30.0, 30.0, 79.0, 212.5),
        ],
    )


def test_ranks_average_ties_exclude_small_samples_and_include_unrostered_defenders(
    season,
):
    assert_rows_equal(
        season.defender_profiles.select(
            "player", "opp_usage", "entropy", *RANK_COLUMNS
        ),
        [
            ("Ann", 1.307479, 1.039421, 0.2, 0.8),
            ("Bo", 2.802477, 0.692947, 0.9, 0.5),
            ("Cy", 2.802477, 0.692947, 0.9, 0.5),
            ("Di", 1.576789, -0.0001, None, None),
            ("Flo", 2.048471, 1.385894, 0.4, 1.0),
        ],
        1e-6,
    )


def test_stats_are_independent_of_other_seasons_and_partitioning(spark, season):
    roster = ROSTER + [{**row, "season": NEXT_SEASON, "height": 70} for row in ROSTER]
    league = make_league(
        spark, roster, ROWS + [{**row, "season": NEXT_SEASON} for row in ROWS[5:]]
    )
    repartitioned = League(
        league.raw_roster.repartition(3), league.raw_matchups.repartition(5)
    )
    assert_rows_equal(repartitioned.stats.where(col("season") == SEASON), season.stats)


def test_fractional_possessions_sum_exactly_to_minimum_sample(spark):
    stats = make_league(
        spark, ROSTER, [make_matchup_row("Bo", "Ann", 0.1)] * 1000
    ).stats
    assert stats.select("poss_matched", *RANK_COLUMNS).first() == (100.0, 1.0, 1.0)


def test_null_height_is_excluded_from_bands_and_propagates_to_mean(spark):
    roster = [*ROSTER, make_roster_row("Hal", 9, height=None, weight=220)]
    stats = make_league(
        spark,
        roster,
        [make_matchup_row("Bo", "Ann", 30), make_matchup_row("Hal", "Ann", 10)],
    ).stats
    assert stats.select(*BAND_FREQS, "height", "weight").first() == (
        0,
        0.75,
        0,
        0,
        None,
        205,
    )


def test_rules_are_configurable(spark):
    rules = Rules(
        free_throw_weight=0.5, usage_exponent=1.0, min_poss=20, entropy_smoothing=1.0
    )
    league = make_league(
        spark, ROSTER, [make_matchup_row("Bo", "Ann", 20, fga=3, fta=4)], rules
    )
    actual = league.defender_profiles.select("opp_usage", "entropy", *RANK_COLUMNS)
    assert_rows_equal(actual, [(0.25, -0.693147, 1.0, 1.0)], 1e-6)


def test_band_limits_are_configurable(spark):
    rows = [
        make_matchup_row(name, "Gus", 10) for name in ("Ann", "Ed", "Bo", "Flo", "Cy")
    ]
    stats = make_league(spark, ROSTER, rows, Rules(band_limits=(74, 76, 78))).stats
    assert stats.select(*BAND_POSS).first() == (0, 20, 10, 20)


def test_shares_and_ranks_are_within_bounds(spark, data_dir):
    for row in League.load(spark, data_dir).stats.collect():
        assert 0 < row.poss_matched <= row.poss_total
        assert all(
            (row[rank_col] is None) == (row.poss_matched < 100)
            for rank_col in RANK_COLUMNS
        )
        assert all(
            0 < row[rank_col] <= 1
            for rank_col in RANK_COLUMNS
            if row[rank_col] is not None
        )
        if row.height is not None:
            assert sum(row[freq_col] for freq_col in BAND_FREQS) == pytest.approx(1)
