"""Tests that the models outperform naive baselines on held-out seasons without data leakage."""

import numpy as np
import pytest

from helpside import League
from helpside.jobs.learn import backtest
from helpside.models import partial_files, versatility
from helpside.models.archetypes import defender_archetypes
from helpside.sources.inputs import read_table
from tests.building import (
    batch,
    entry,
    make_league,
    make_roster_row,
    make_matchup_row,
    table,
)
from tests.comparing import assert_rows_equal


def mean_squared_error(actual, predicted) -> float:
    return ((actual - predicted) ** 2).mean()


def test_next_rank_comes_from_immediately_following_season(spark, odd_dir):
    league = League.load(spark, odd_dir)
    ranked_rows = (
        league.stats.select("season", "player", "versatility_score_rank")
        .dropna()
        .collect()
    )
    ranks = {(int(season[:4]), player): rank for season, player, rank in ranked_rows}
    expected = [
        (*row, ranks.get((int(row.season[:4]) + 1, row.player))) for row in ranked_rows
    ]
    actual = versatility.examples(league).select(
        "season", "player", "current_rank", "next_rank"
    )
    assert_rows_equal(actual, expected)


def test_partial_file_auc_meets_threshold_and_matches_report(
    spark, data_dir, warehouse
):
    examples = partial_files.build_training_examples(
        read_table(spark, data_dir, "matchup_batches")
    )
    predictions = backtest(
        warehouse, "partial", partial_files, examples, "2010-11"
    ).toPandas()

    def compute_roc_auc(rows) -> float:
        positives, negatives = (
            rows.score[rows.is_partial.eq(label)].to_numpy() for label in (True, False)
        )
        return float((np.sign(positives[:, None] - negatives).mean() + 1) / 2)

    assert (
        predictions.score.between(0, 1).all() and compute_roc_auc(predictions) >= 0.75
    )
    reported = warehouse.load("models/partial/errors").select(
        "season", "area_under_roc"
    )
    by_season = predictions.groupby("season")
    assert_rows_equal(
        reported, [(season, compute_roc_auc(rows)) for season, rows in by_season]
    )


def test_file_is_labeled_partial_below_90_percent_of_max_row_count(spark):
    sizes = {1: (7, 10), 2: (7, 9), 3: (7, 8), 4: (8, 3), 5: (8, 0)}
    batches = [
        batch(n, slug, 0, [entry("Ann", None)] * size)
        for n, (slug, size) in sizes.items()
    ]
    actual = partial_files.build_training_examples(
        table(spark, "matchup_batches", batches * 2)
    )
    assert_rows_equal(
        actual.select("batch_id", "is_partial"),
        enumerate([False, False, True, None], 1),
    )


@pytest.mark.parametrize("tall_poss", [[0, 5000], [0, 0.1, 0.2, 0.3, 5000]])
def test_distinct_band_distributions_get_separate_archetypes_up_to_cluster_limit(
    spark, tall_poss
):
    defenders = {f"d{n}": poss for n, poss in enumerate(tall_poss * 3 + [0] * 40)}
    roster = [
        make_roster_row("Short", 1, 70),
        make_roster_row("Tall", 2, 85),
        *[make_roster_row(d, 3) for d in defenders],
    ]
    rows = [make_matchup_row("Short", name, 5000) for name in defenders]
    rows += [make_matchup_row("Tall", name, poss) for name, poss in defenders.items()]
    actual = defender_archetypes(make_league(spark, roster, rows))
    expected = [
        (name, tall_poss.index(poss) + 1, 0.0) for name, poss in defenders.items()
    ]
    assert_rows_equal(
        actual.defenders.select("player", "archetype", "distance"), expected
    )
    assert sorted(row.n_defenders for row in actual.centres.collect())[-2:] == [3, 43]
