"""Check k-NN, set similarity, connected components and name repair against brute-force results."""

import math
import random
from itertools import combinations, product

import pytest

from helpside.distributed.components import connected_components
from helpside.distributed.neighbors import nearest_neighbors
from helpside.distributed.set_similarity import find_similar_sets
from helpside.operators.name_repair import fuzzy_match_attacker_names
from helpside.plans.audits import repaired_defender_stats
from tests.building import (
    NEXT_SEASON,
    SEASON,
    write_input_tables,
    make_league,
    make_roster_row,
    make_matchup_row,
    table,
)
from tests.comparing import assert_rows_equal


def test_nearest_neighbors(spark, either_join):
    rng = random.Random(0)
    skewed_points = [
        *[(0.25, 0.25, 0.25, 0.25)] * 100,
        *[tuple(0.6 + rng.random() * 1e-5 for _ in range(4)) for _ in range(80)],
        *[tuple(rng.random() for _ in range(4)) for _ in range(80)],
        *product((0.0, 0.5, 1.0), repeat=4),
    ]
    groups = {
        "crowd": skewed_points,
        "pair": [(0.0,) * 4, (1.0,) * 4],
        "lone": [(0.5,) * 4],
    }
    rows = [
        (group, f"p{n}", *point)
        for group in groups
        for n, point in enumerate(groups[group])
    ]
    expected = []
    for group, name, *point in rows:
        candidates = [row for row in rows if row[0] == group and row[1] != name]
        nearest = sorted(
            (round(math.dist(point, row[2:]), 9), row[1]) for row in candidates
        )[:5]
        expected += [
            (group, name, rank, neighbor, distance)
            for rank, (distance, neighbor) in enumerate(nearest, start=1)
        ]
    points_df = spark.createDataFrame(rows, ["group", "name", *"wxyz"])
    assert_rows_equal(
        nearest_neighbors(points_df, "group", "name", list("wxyz"), 5), expected
    )


@pytest.mark.parametrize("max_array_items", [1000, 12])
def test_similar_sets(spark, max_array_items):
    rng = random.Random(0)
    sets = {
        f"s{n}": {-1, *rng.sample(range(40), rng.randrange(2, 25))} for n in range(80)
    }
    sets |= {
        "copy": sets["s0"],
        "inner": set(range(100, 106)),
        "outer": set(range(100, 120)),
    }
    expected = []
    for a, b in combinations(sorted(name for name in sets if len(sets[name]) >= 5), 2):
        n_shared = len(sets[a] & sets[b])
        if (jaccard := n_shared / len(sets[a] | sets[b])) >= 0.3:
            expected.append((SEASON, a, b, n_shared, jaccard))
    rows = [(SEASON, name, item) for name in sets for item in sets[name]]
    rows += rows[:50] + [(NEXT_SEASON, "later", item) for item in sets["s0"]]
    members_df = spark.createDataFrame(rows, "season string, owner string, item int")
    assert (SEASON, "inner", "outer", 6, 0.3) in expected
    assert_rows_equal(find_similar_sets(members_df, 0.3, 5, max_array_items), expected)


def test_compares_sets_above_and_below_array_size_limit(spark):
    sizes = {"a": 9000, "b": 10_000, "c": 10_001, "d": 30_000}
    owners_df = spark.createDataFrame(
        [(SEASON, *pair) for pair in sizes.items()], ["s", "o", "size"]
    )
    members_df = owners_df.selectExpr(
        "s AS season", "o AS owner", "explode(sequence(1, size)) AS item"
    )
    expected = [
        (SEASON, a, b, sizes[a], sizes[a] / sizes[b]) for a, b in combinations(sizes, 2)
    ]
    assert_rows_equal(find_similar_sets(members_df, 0.3, 20), expected)


def test_connected_components_of_chain_star_and_pair(spark, either_join):
    chain_edges = [(n, n + 1) for n in range(299)]
    star_edges = [(300, n) for n in range(301, 500)]
    edges_df = spark.createDataFrame(
        [*chain_edges, *star_edges, (500, 501), (501, 500)], ["a", "b"]
    )
    components = {}
    for node, component in connected_components(edges_df).collect():
        components.setdefault(component, []).append(node)
    assert all(component in nodes for component, nodes in components.items())
    assert sorted(map(sorted, components.values())) == [
        [*range(300)],
        [*range(300, 500)],
        [500, 501],
    ]


def edit_distance(left: str, right: str) -> int:
    if not left or not right:
        return len(left + right)
    if left[0] == right[0]:
        return edit_distance(left[1:], right[1:])
    return 1 + min(
        edit_distance(left[1:], right),
        edit_distance(left, right[1:]),
        edit_distance(left[1:], right[1:]),
    )


def test_name_repair(spark):
    rng = random.Random(0)
    alphabet = "abBé \N{GRINNING FACE}"

    def generate_names(count: int) -> set[str]:
        return {
            "".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(count)
        }

    def normalize(name: str) -> str:
        return " ".join(name.lower().replace("é", "e").split())

    roster_names = generate_names(60)
    attackers = generate_names(200)
    expected = []
    for attacker in attackers - roster_names:
        distances = {
            name: edit_distance(normalize(attacker), normalize(name))
            for name in roster_names
        }
        min_distance = min(distances.values())
        closest = [
            name for name in roster_names if distances[name] == min_distance <= 1
        ]
        match = closest[0] if len(closest) == 1 else None
        expected.append(
            (SEASON, attacker, match, min_distance if closest else None, len(closest))
        )
    roster = [make_roster_row(name, 1) for name in [*roster_names, *roster_names, None]]
    roster += [make_roster_row(name, 1, season=NEXT_SEASON) for name in attackers]
    matchups_df = table(
        spark,
        "raw_matchups",
        [make_matchup_row(name, "Ann") for name in [*attackers, None]],
    )
    assert_rows_equal(
        fuzzy_match_attacker_names(table(spark, "raw_roster", roster), matchups_df),
        expected,
    )


def test_repaired_stats_match_stats_from_correctly_spelled_names(spark, tmp_path):
    roster = [
        make_roster_row("Ann", 1),
        make_roster_row("Zoë Ünal", 2, 83),
        make_roster_row("Bob", 3),
        make_roster_row("Bot", 4),
    ]

    def make_matchups(*attackers: str | None) -> list[dict]:
        return [
            make_matchup_row(name, "Ann", 40, fga=n) for n, name in enumerate(attackers)
        ]

    misspelled_rows = make_matchups("ZOE UNAL", "Zoë Ünall", "Bob", "Bo", None)
    input_dir = write_input_tables(
        tmp_path, raw_roster=roster, raw_matchups=misspelled_rows
    )
    actual_df = repaired_defender_stats(spark, input_dir)
    assert_rows_equal(
        actual_df,
        make_league(
            spark, roster, make_matchups("Zoë Ünal", "Zoë Ünal", "Bob", "Bo", None)
        ).stats,
    )
