"""Build the players and matchups tables from raw data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack, struct

from helpside.distributed.joins import Measured, aggregate_after_shuffle, lookup_join
from helpside.functions.measures import total, total_poss, two_point_split
from helpside.functions.parsing import clock_to_seconds
from helpside.schemas import (
    DEFENDER_KEY,
    MATCHUPS_SCHEMA,
    PAIR_KEY,
    PLAYER_KEY,
    PLAYERS_SCHEMA,
)

PLAYER_COLUMN_RENAMES = {
    "player_url": "slug",
    "height": "height_in",
    "weight": "weight_lb",
}


def build_players_table(raw_roster: DataFrame) -> DataFrame:
    """Convert raw roster rows to the published players schema."""
    return raw_roster.withColumnsRenamed(PLAYER_COLUMN_RENAMES).select(*PLAYERS_SCHEMA)


def build_matchups_table(raw_matchups: DataFrame) -> DataFrame:
    """Convert raw matchups to the published schema, deriving time in seconds and two-point stats."""
    derived_cols = {"secs": clock_to_seconds(col("matchup_min")), **two_point_split()}
    return raw_matchups.withColumns(derived_cols).select(*MATCHUPS_SCHEMA)


def get_rostered_players(raw_roster: DataFrame) -> DataFrame:
    """Return the players whose name has exactly one distinct roster row in a season.

    Matchup rows identify players by name only. A name with conflicting roster rows would cause
    fan-out in every join, so it is treated as unrostered.
    """
    attributes = struct(
        *[name for name in raw_roster.columns if name not in PLAYER_KEY]
    )
    attribute_bounds = (
        raw_roster.where(col("player").isNotNull())
        .groupBy(PLAYER_KEY)
        .agg(F.min(attributes).alias("first"), F.max(attributes).alias("last"))
    )
    unambiguous = attribute_bounds.where(col("first") == col("last"))
    return build_players_table(unambiguous.select(*PLAYER_KEY, "first.*"))


def has_possessions() -> Column:
    """Check whether a matchup row has any possessions, regardless of matchup time."""
    return col("poss") > 0


def has_distinct_players() -> Column:
    """Check whether a matchup row's defender and attacker are different players."""
    return col("defense_player") != col("offense_player")


def join_player_columns(
    df: DataFrame,
    players: Measured,
    player_col: str,
    column_mapping: Mapping[str, str],
    key_source: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join the player columns in ``column_mapping`` (``{alias: source}``) on season and ``player_col``.

    ``players`` has one row per season and player. See ``lookup_join`` for the last two arguments.
    """
    aliased_cols = [col(source).alias(name) for name, source in column_mapping.items()]
    player_lookup = players.select(
        "season", col("player").alias(player_col), *aliased_cols
    )
    return lookup_join(df, player_lookup, ["season", player_col], how, key_source)


def compute_pair_totals(raw_matchups: DataFrame, *measures: str) -> DataFrame:
    """Sum ``poss`` and ``measures`` by season, defender and attacker over rows with possessions.

    The result is partitioned by defender, so join defender columns before attacker columns.
    """
    valid_rows = raw_matchups.where(has_possessions()).dropna(subset=PAIR_KEY)
    agg_exprs = [
        total_poss().alias("poss"),
        *[total(name).alias(name) for name in measures],
    ]
    return aggregate_after_shuffle(
        valid_rows, DEFENDER_KEY, ["offense_player"], *agg_exprs
    )


def unpivot_roles(matchups: DataFrame, *columns: Column | str) -> DataFrame:
    """Unpivot each matchup into an attacker row and a defender row, with ``role`` and ``player``."""
    roles = stack(
        lit(2), lit("attacker"), "offense_player", lit("defender"), "defense_player"
    )
    unpivoted = matchups.select("season", roles.alias("role", "player"), *columns)
    return unpivoted.where(col("player").isNotNull())
