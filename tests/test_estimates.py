"""Tests that sketches and bootstrap intervals stay within their error bounds."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, lit, repeat, when

from helpside import League
from helpside.operators.bootstrap import compute_rank_intervals
from helpside.operators.estimates import estimate_distinct_counts
from helpside.operators.profiles import enrich_matchups
from helpside.plans import estimates
from helpside.rules import BAND_NAMES
from tests.building import make_league, make_roster_row, make_matchup_row
from tests.comparing import assert_rows_equal

BOUND_COLUMNS = ["usage_low", "usage_high", "versatility_low", "versatility_high"]


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    row_id = col("id")
    df = spark.range(200_000).select(
        (row_id % 2).cast("string").alias("season"),
        when(row_id % 50 > 0, F.hex(row_id % 90_001)).alias("offense_player"),
        repeat(lit("d"), (row_id % 7).cast("int")).alias("defense_player"),
    )
    exact = df.rollup("season").agg(
        count("*"),
        countDistinct("offense_player"),
        countDistinct("defense_player"),
        countDistinct("offense_player", "defense_player"),
    )
    actual = {
        season: counts for season, *counts in estimate_distinct_counts(df).collect()
    }
    for season, *counts in exact.fillna("all").collect():
        assert actual[season][0] == counts[0]
        assert actual[season][1:] == pytest.approx(counts[1:], rel=0.03)
    with_duplicates = estimate_distinct_counts(df.union(df).repartition(3))
    assert_rows_equal(
        with_duplicates.drop("n_rows"),
        estimate_distinct_counts(df.coalesce(1)).drop("n_rows"),
    )


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_approx_quantiles_are_input_values_within_rank_error(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    league = League.load(spark, input_dir)
    matchups = enrich_matchups(league.matchups, league.attackers).toPandas()
    groups = matchups.poss.astype(float).groupby(
        [matchups.season, matchups.height_band]
    )
    actual = estimates.approx_possession_quantiles(spark, input_dir).collect()
    assert len(actual) == groups.ngroups
    for season, band, n_rows, *quantiles in actual:
        poss = groups.get_group((season, band))
        assert n_rows == len(poss) and quantiles == sorted(quantiles)
        for probability, value in zip((0.25, 0.5, 0.75, 0.9, 0.99), quantiles):
            assert value in poss.values
            assert (
                (poss < value).mean() - 0.005
                <= probability
                <= (poss <= value).mean() + 0.005
            )


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_approx_percentiles_are_within_half_a_percentage_point(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    actual = estimates.approx_defender_percentiles(spark, input_dir)
    assert_rows_equal(
        actual, League.load(spark, input_dir).stats.select(actual.columns), 0.005
    )


def compute_expected_bootstrap_bounds(
    matchups: pd.DataFrame, replicates: int = 1000
) -> pd.DataFrame:
    """Compute reference bounds for one season, resampling all rows and ranking each replicate exactly."""
    rng = np.random.default_rng(1)
    usage, entropy = {}, {}
    for defender, rows in matchups.groupby("defense_player"):
        if rows.poss.sum() >= 100:
            sample_indices = rng.integers(len(rows), size=(replicates, len(rows)))
            weights = rows.poss.to_numpy(float)[sample_indices]
            weights /= weights.sum(axis=1, keepdims=True)
            usage[defender] = (weights * rows.adj_usg.to_numpy()[sample_indices]).sum(
                axis=1
            )
            band_masks = [
                (rows.height_band == band).to_numpy()[sample_indices]
                for band in BAND_NAMES
            ]
            shares = (weights * band_masks).sum(axis=2)
            entropy[defender] = -(shares * np.log(shares + 0.0001)).sum(axis=0)
    ranks = [
        pd.DataFrame(scores).round(9).rank(axis=1, pct=True)
        for scores in (usage, entropy)
    ]
    return (
        pd.concat([rank.quantile([0.05, 0.95]) for rank in ranks])
        .set_axis(BOUND_COLUMNS)
        .T
    )


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_intervals_match_reference_bootstrap(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    league = League.load(spark, input_dir)
    intervals = estimates.rank_bootstrap_intervals(spark, input_dir)
    point_estimates = intervals.drop(*BOUND_COLUMNS)
    assert_rows_equal(
        point_estimates, league.stats.select(point_estimates.columns).dropna()
    )

    actual = intervals.toPandas().set_index(["season", "player"])[BOUND_COLUMNS]
    matchups = enrich_matchups(league.matchups, league.attackers).toPandas()
    by_season = matchups.groupby("season")
    expected = pd.concat(
        {season: compute_expected_bootstrap_bounds(rows) for season, rows in by_season}
    )
    assert (
        (actual - expected.loc[actual.index]).abs() <= 0.1
    ).to_numpy().mean() >= 0.95
    lower = actual[BOUND_COLUMNS[::2]].to_numpy()
    upper = actual[BOUND_COLUMNS[1::2]].to_numpy()
    assert ((0 < lower) & (lower <= upper) & (upper <= 1)).all()


def test_intervals_are_deterministic_with_multi_chunk_defender(spark):
    roster = [make_roster_row(f"p{n}", n, 72 + n) for n in range(12)]
    rows = [
        make_matchup_row(f"p{n}", "p0", 30 + n + k, fga=n)
        for n in range(12)
        for k in range(10)
    ] * 20
    rows += [
        make_matchup_row(f"p{n}", f"p{d}", 60, fga=d)
        for d in range(1, 9)
        for n in range(d, d + 4)
    ]
    league = make_league(spark, roster, rows)
    baseline = compute_rank_intervals(league).collect()
    repartitioned = League(league.raw_roster, league.raw_matchups.repartition(5))
    assert len(baseline) == 9
    assert_rows_equal(
        compute_rank_intervals(repartitioned), map(tuple, baseline), tolerance=0
    )


@pytest.mark.parametrize("n_rows", [2, 30])
def test_multi_chunk_defender_is_resampled_from_all_rows(spark, n_rows):
    roster = [make_roster_row(f"p{n}", n) for n in range(41)]
    rows = [make_matchup_row(f"p{n}", f"p{n}", 100, fga=10 * n) for n in range(1, 40)]
    # The multi-chunk defender (p0) faces attackers with usage near 0 and 40; all others lie in between.
    shots = round(40 * (30_000 * n_rows / 2) ** 0.5 / (n_rows / 2))
    rows += [
        make_matchup_row(f"p{n % 2 * 40}", "p0", 30_000 + n, fga=n % 2 * shots)
        for n in range(n_rows)
    ]
    league = make_league(spark, roster, rows)
    actual = (
        compute_rank_intervals(league, replicates=1000).where("player = 'p0'").first()
    )
    expected = compute_expected_bootstrap_bounds(
        enrich_matchups(league.matchups, league.attackers).toPandas()
    )
    assert [actual[name] for name in BOUND_COLUMNS] == pytest.approx(
        list(expected.loc["p0"]), abs=0.05
    )
    assert actual.usage_high - actual.usage_low > 0.2


def test_single_row_defenders_have_zero_width_intervals(spark):
    roster = [make_roster_row(f"p{n}", n, None if n == 1 else 70 + n) for n in range(5)]
    rows = [
        make_matchup_row(f"p{n}", f"p{n - 1}", 100, fga=min(n, 3)) for n in range(1, 5)
    ]
    for row in compute_rank_intervals(make_league(spark, roster, rows)).collect():
        assert row.usage_low == row.adj_usg_rank == row.usage_high
        assert row.versatility_low == row.versatility_score_rank == row.versatility_high
