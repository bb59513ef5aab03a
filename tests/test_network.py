"""Compare the iterative ratings with direct solutions of their linear systems."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from helpside.distributed.linear import (
    ConvergenceError,
    SparseMatrix,
    solve_fixed_point,
)
from helpside.operators.network import compute_adjusted_ratings, compute_attention_rank
from tests.building import NEXT_SEASON, SEASON, make_matchup_row, table
from tests.comparing import assert_rows_equal

INVALID_MATCHUPS = [
    make_matchup_row("p1", "p1", 9),
    make_matchup_row(None, "p1"),
    make_matchup_row("p1", None),
    make_matchup_row("idle", "p1", 0),
]


def make_network_matchups(season: str) -> list[dict]:
    """Build a matchup graph: a dense core, one outlier edge, an offense-only hub and a chain."""
    rng = random.Random(season)
    pairs = [tuple(f"p{n}" for n in rng.sample(range(15), 2)) for _ in range(80)]
    pairs += [("star", f"p{n}") for n in range(15)]
    pairs += [(f"p{n}", f"p{n + 1}") for n in range(14, 19)]
    rows = [
        make_matchup_row(
            *pair, rng.uniform(0.1, 90), pts=rng.randrange(30), season=season
        )
        for pair in pairs
    ]
    return [
        *rows,
        make_matchup_row("p3", "p4", 10_000_000, pts=3_000_000, season=season),
    ]


def solve_page_rank(season: str) -> list[tuple]:
    rows = make_network_matchups(season)
    players = sorted(
        {row[role] for row in rows for role in ("offense_player", "defense_player")}
    )
    weights = np.zeros((len(players), len(players)))
    for row in rows:
        edge = players.index(row["offense_player"]), players.index(
            row["defense_player"]
        )
        weights[edge] += float(row["poss"])
    transitions = np.where(weights.any(axis=0), weights, 1.0)
    system = np.eye(len(players)) - 0.85 * transitions / transitions.sum(axis=0)
    scores = np.linalg.solve(system, np.full(len(players), 0.15)).tolist()
    n_defenders = (weights > 0).sum(axis=1).tolist()
    return [(season, *row) for row in zip(players, scores, n_defenders)]


def solve_ridge(season: str) -> list[tuple]:
    rows = make_network_matchups(season)
    effect_pairs = [
        {("attacker", row["offense_player"]), ("defender", row["defense_player"])}
        for row in rows
    ]
    effects = sorted(set().union(*effect_pairs))
    design = np.array(
        [[effect in pair for effect in effects] for pair in effect_pairs], dtype=float
    )
    poss, pts = (
        np.array([float(row[name]) for row in rows]) for name in ("poss", "pts")
    )
    mean = 100 * pts.sum() / poss.sum()
    system = design.T @ (design * poss[:, None]) + 100 * np.eye(len(effects))
    ratings = mean + np.linalg.solve(system, design.T @ (100 * pts - mean * poss))
    results = zip(effects, (design.T @ poss).tolist(), ratings.tolist())
    return [
        (season, *effect, total_poss, rating) for effect, total_poss, rating in results
    ]


def test_attention_rank(spark, either_join):
    matchups_df = table(
        spark,
        "raw_matchups",
        make_network_matchups(SEASON)
        + make_network_matchups(NEXT_SEASON)
        + INVALID_MATCHUPS,
    )
    assert_rows_equal(
        compute_attention_rank(matchups_df),
        solve_page_rank(SEASON) + solve_page_rank(NEXT_SEASON),
        1e-6,
    )


def test_adjusted_ratings(spark, either_join):
    invalid_rows = [*INVALID_MATCHUPS, make_matchup_row("p1", "p2", 50, pts=None)]
    matchups_df = table(
        spark,
        "raw_matchups",
        make_network_matchups(SEASON)
        + make_network_matchups(NEXT_SEASON)
        + invalid_rows,
    )
    assert_rows_equal(
        compute_adjusted_ratings(matchups_df),
        solve_ridge(SEASON) + solve_ridge(NEXT_SEASON),
        1e-6,
    )


def test_splitting_skewed_source_counts_each_entry_once(spark, no_broadcasts):
    source = when(col("id") < 10_000, 0).otherwise(col("id")).alias("source")
    target = (col("id") % 100).alias("target")
    entries_df = spark.range(10_100).select(source, target, lit(0.5).alias("weight"))
    vector_df = spark.range(10_100).select(
        col("id").alias("node"), lit(2.0).alias("value")
    )
    with SparseMatrix(entries_df, n_nodes=10_100, n_entries=1_000_000) as matrix:
        assert_rows_equal(
            matrix.times(vector_df), [(node, 101.0) for node in range(100)]
        )


def test_fixed_point_solver_raises_if_not_converged(spark):
    constant_df = spark.sql("SELECT 1L AS node, 1D AS value, 1D AS importance")
    with pytest.raises(ConvergenceError):
        solve_fixed_point(
            constant_df, lambda df: df, lit(1e-9), steps_per_cycle=1, max_cycles=2
        )
