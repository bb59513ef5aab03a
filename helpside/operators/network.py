"""Per-season graph analyses, with edges from defenders to the attackers they guarded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sqrt,
    try_divide,
    when,
)

from helpside.distributed.components import connected_components
from helpside.distributed.joins import (
    Measured,
    lookup_join,
    materialize_with_stats,
    build_compact_key,
)
from helpside.distributed.linear import BlockLayout, SparseMatrix, solve_fixed_point
from helpside.distributed.set_similarity import find_similar_sets
from helpside.distributed.tiles import Parts
from helpside.functions.measures import per_100, total, total_poss
from helpside.operators.tables import (
    join_player_columns,
    has_distinct_players,
    unpivot_roles,
    has_possessions,
    compute_pair_totals,
)
from helpside.schemas import PLAYER_KEY
from helpside.workspace import run_concurrently, pin

_BLOCKS = BlockLayout(bits=3)


def _filter_valid_matchups(raw_matchups: DataFrame) -> DataFrame:
    return raw_matchups.where(has_possessions() & has_distinct_players())


def _assign_node_ids(players: DataFrame) -> Measured:
    """Assign each row a ``node`` ID, so that iterations join on integers rather than names."""
    return materialize_with_stats(
        players.withColumn("node", monotonically_increasing_id())
    )


def _assign_node_ids_by_season(
    players: DataFrame, *sort_columns: str
) -> tuple[Measured, Parts]:
    """Like ``_assign_node_ids``, but each block number encodes its season's part of the matrix.

    Players who also share ``sort_columns`` values get consecutive IDs, which keeps blocks dense.
    """
    nodes = _assign_node_ids(players.sortWithinPartitions("season", *sort_columns))
    parts = Parts.of(nodes.rows, "season")
    block_id = _BLOCKS.number("node") * parts.count + parts.number("season")
    node_id = block_id * _BLOCKS.size + _BLOCKS.slot("node")
    return nodes.select(*players.columns, node_id.alias("node")), parts


def _build_edges(
    matchups: DataFrame, defenders: Measured, attackers: Measured
) -> DataFrame:
    """Build one defender-to-attacker edge per pair, with total possessions as its ``weight``."""
    compact_key = build_compact_key(attackers.rows, ["season"], "player")
    matchups = matchups.withColumn("offense_player", compact_key("offense_player"))
    attackers = attackers.select(
        "season", compact_key("player").alias("player"), "node"
    )
    edges = compute_pair_totals(matchups)
    edges = join_player_columns(
        edges, defenders, "defense_player", {"source": "node"}, matchups
    )
    edges = join_player_columns(
        edges, attackers, "offense_player", {"target": "node"}, matchups
    )
    return edges.select("source", "target", col("poss").alias("weight"))


def _build_node_vector(players: Measured, value: Column) -> DataFrame:
    return players.rows.select("node", value.alias("value"))


def compute_attention_rank(
    raw_matchups: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Score the defensive attention each player draws, as weighted PageRank with mean 1.

    Dangling nodes (players who guard nobody) distribute their score uniformly, which only scales
    the solution. So the system is solved without that term and normalized per season afterwards.
    """
    matchups = _filter_valid_matchups(raw_matchups)
    defensive_poss = when(col("role") == "defender", col("poss"))
    players, parts = _assign_node_ids_by_season(
        unpivot_roles(matchups, "poss")
        .groupBy(PLAYER_KEY)
        .agg(total_poss(defensive_poss).alias("load"))
    )
    edges = materialize_with_stats(_build_edges(matchups, players, players))
    in_degrees = edges.rows.groupBy(col("target").alias("node")).agg(
        count("*").alias("n_defenders")
    )
    scales = {"source": _build_node_vector(players, try_divide(lit(damping), "load"))}
    with SparseMatrix(
        edges.rows, players.n_rows, edges.n_rows, parts, _BLOCKS, scales
    ) as matrix:
        incoming_shares = matrix.times(
            _build_node_vector(players, try_divide(lit(1.0), lit(damping)))
        )
        incoming_stats = in_degrees.join(
            incoming_shares.withColumnRenamed("value", "drawn"), "node", "left"
        )
        nodes = pin(players.rows.join(incoming_stats, "node", "left").fillna(0))
        importance = (1 / (1 + col("drawn"))).alias("importance")
        teleport = nodes.select("node", lit(1 - damping).alias("value"), importance)
        scaled_tolerance = tolerance * (1 + F.abs("value"))
        solution = solve_fixed_point(
            teleport,
            matrix.forward,
            scaled_tolerance,
            steps_per_cycle=12,
            blocks=_BLOCKS,
        )
    scores = nodes.join(solution, "node")
    season_means = scores.groupBy("season").agg(avg("value").alias("mean"))
    return lookup_join(scores, season_means, ["season"], key_source=nodes).select(
        *PLAYER_KEY, (col("value") / col("mean")).alias("score"), "n_defenders"
    )


def compute_adjusted_ratings(
    raw_matchups: DataFrame, penalty: float = 100.0, tolerance: float = 1e-5
) -> DataFrame:
    """Compute opponent-adjusted points per 100 possessions for each attacker and defender.

    This is a ridge regression with one effect per player and role. At the optimum, each effect is
    the player's surplus over the season mean, minus what the opponents' effects explain, divided by
    possessions plus ``penalty``. Substituting the attackers' equations into the defenders' gives a
    fixed-point problem in the defenders alone. Each rating's error is at most ``tolerance``.
    """
    matchups = _filter_valid_matchups(raw_matchups).where(col("pts").isNotNull())
    player_totals = pin(
        unpivot_roles(matchups, "poss", "pts")
        .groupBy("season", "role", "player")
        .agg(total_poss().alias("poss"), total("pts").alias("pts"))
    )
    season_means = player_totals.groupBy("season").agg(
        per_100(total("pts"), total_poss()).alias("mean")
    )
    # Expressing each effect in units of its player's ``scale`` lets both directions share a matrix.
    surplus = 100 * col("pts") - col("mean") * col("poss")
    scale = 1 / sqrt(col("poss") + penalty)
    players, parts = _assign_node_ids_by_season(
        lookup_join(player_totals, season_means, ["season"]), "role"
    )
    defenders = players.where(col("role") == "defender")
    attackers = players.where(col("role") == "attacker")
    edges = _build_edges(matchups, defenders, attackers)
    scales = {
        "source": _build_node_vector(defenders, scale),
        "target": _build_node_vector(attackers, -scale),
    }
    # The equations are diagonally dominant by ``penalty``, which turns residuals into error bounds.
    unadjusted = defenders.rows.select(
        "node",
        (surplus * scale).alias("value"),
        lit(1.0).alias("importance"),
        (tolerance * penalty * scale).alias("allowed"),
    )
    with SparseMatrix(
        edges, players.n_rows, players.n_rows, parts, _BLOCKS, scales
    ) as matrix:
        correction = matrix.backward(
            _BLOCKS.pack(_build_node_vector(attackers, surplus * scale))
        )
        defense_effects = solve_fixed_point(
            unadjusted.unionByName(
                _BLOCKS.unpack(correction), allowMissingColumns=True
            ),
            lambda packed: matrix.backward(matrix.forward(packed)),
            col("allowed"),
            blocks=_BLOCKS,
        )
        offense_correction = pin(matrix.times(defense_effects))
    unadjusted_offense = when(col("role") == "attacker", surplus * scale).otherwise(0)
    rating = col("mean") + (unadjusted_offense + col("value")) * scale
    return players.rows.join(defense_effects.union(offense_correction), "node").select(
        "season", "role", "player", "poss", rating.alias("rating")
    )


def comparison_pools(raw_matchups: DataFrame, min_link_poss: float = 20.0) -> DataFrame:
    """Group players into connected components, each named after its alphabetically first player.

    Two players are linked if their matchups total at least ``min_link_poss`` possessions.
    """
    matchups = _filter_valid_matchups(raw_matchups)
    player_columns = ("offense_player", "defense_player")
    pairs = matchups.groupBy(
        "season",
        least(*player_columns).alias("player_a"),
        greatest(*player_columns).alias("player_b"),
    ).agg(total_poss().alias("poss"))
    players, linked_pairs = run_concurrently(
        matchups.sparkSession,
        lambda: _assign_node_ids(unpivot_roles(matchups).select(PLAYER_KEY).distinct()),
        lambda: pin(pairs.where(col("poss") >= min_link_poss)),
    )
    edges = linked_pairs
    for endpoint in "ab":
        edges = join_player_columns(
            edges, players, f"player_{endpoint}", {endpoint: "node"}, linked_pairs
        )
    labelled = players.rows.join(connected_components(edges), "node", "left")
    members = pin(
        labelled.select(*PLAYER_KEY, coalesce("component", "node").alias("component"))
    )
    pools = members.groupBy("component").agg(
        F.min("player").alias("pool"), count("*").alias("pool_size")
    )
    return lookup_join(members, pools, ["component"]).select(
        *PLAYER_KEY, "pool", "pool_size"
    )


def find_shared_opponent_pairs(
    raw_matchups: DataFrame, min_jaccard: float = 0.3, min_attackers: int = 20
) -> DataFrame:
    """Find same-season defender pairs whose attacker sets meet the Jaccard similarity threshold."""
    members = _filter_valid_matchups(raw_matchups).select(
        "season",
        col("defense_player").alias("owner"),
        col("offense_player").alias("item"),
    )
    pairs = find_similar_sets(members, min_jaccard, min_attackers)
    return pairs.withColumnsRenamed({"owner_a": "defender_a", "owner_b": "defender_b"})
