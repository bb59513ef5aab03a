"""Season profiles: usage per attacker and opponent metrics per defender.

A *matched* row has possessions, a rostered attacker and a non-null defender. All defender metrics
are sums over matched rows, so they are computed in a single aggregation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from helpside.distributed.joins import Measured
from helpside.distributed.ordering import percentile_ranks
from helpside.distributed.tiles import tiled_lookup_join
from helpside.functions.measures import (
    adjusted_usage,
    band_frequencies,
    band_possessions,
    height_band,
    mask_small_sample,
    plays,
    total,
    total_poss,
    versatility_entropy,
    weighted_mean,
)
from helpside.operators.tables import join_player_columns, has_possessions
from helpside.rules import DEFAULT_RULES, Rules
from helpside.schemas import (
    ATTACKER_KEY,
    DEFENDER_KEY,
    MATCHUPS_SCHEMA,
    PAIR_KEY,
    PLAYER_KEY,
)

_MEASURES = [name for name in MATCHUPS_SCHEMA if name not in PAIR_KEY]
_PROFILE_COLUMNS = ("adj_usg", "height_in", "weight_lb")

# Maps each published rank column to its underlying score column.
SCORE_COLUMN_BY_RANK = {
    "adj_usg_rank": "opp_usage",
    "versatility_score_rank": "entropy",
}


def compute_offense_totals(matchups: DataFrame) -> DataFrame:
    """Compute attacker season totals, including rows without possessions as they can have shots."""
    agg_exprs = [
        (total_poss() if name == "poss" else total(name)).alias(name)
        for name in _MEASURES
    ]
    return (
        matchups.where(col("offense_player").isNotNull())
        .groupBy(ATTACKER_KEY)
        .agg(*agg_exprs)
    )


def sum_defense_possessions(matchups: DataFrame) -> DataFrame:
    """Sum each defender's possessions against all attackers, rostered or not."""
    defender_rows = matchups.where(col("defense_player").isNotNull())
    return defender_rows.groupBy(DEFENDER_KEY).agg(total_poss().alias("poss_total"))


def join_roster(
    player_stats: DataFrame, players: DataFrame, player_col: str, how: str = "inner"
) -> DataFrame:
    """Join rows that are unique per season and ``player_col`` to that player's roster entry."""
    return player_stats.withColumnRenamed(player_col, "player").join(
        players, PLAYER_KEY, how
    )


def named_attackers(
    matchups: DataFrame, players: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return all attackers with a non-null name. Usage and size are null unless ``rostered``."""
    rostered_players = players.withColumn("rostered", lit(True))
    return join_roster(
        compute_offense_totals(matchups), rostered_players, "offense_player", "left"
    ).select(
        *PLAYER_KEY,
        "team",
        "poss",
        plays(rules).alias("plays"),
        when(col("rostered"), adjusted_usage(rules)).alias("adj_usg"),
        "height_in",
        "weight_lb",
        "rostered",
    )


def filter_rostered(attackers: DataFrame) -> DataFrame:
    """Filter the output of ``named_attackers`` to rostered players."""
    return attackers.where("rostered").drop("rostered")


def build_attacker_profiles(
    matchups: DataFrame, players: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build a usage and size profile for every rostered attacker."""
    return filter_rostered(named_attackers(matchups, players, rules))


def join_attacker_profiles(matchups: DataFrame, attackers: Measured) -> DataFrame:
    """Add the attacker's season usage and size to each row."""
    column_mapping = {name: name for name in _PROFILE_COLUMNS}
    return join_player_columns(matchups, attackers, "offense_player", column_mapping)


def enrich_matchups(
    matchups: DataFrame, attackers: Measured, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return rows with possessions and a rostered attacker, enriched with the attacker's profile."""
    enriched = join_attacker_profiles(matchups.where(has_possessions()), attackers)
    band = height_band(rules).alias("height_band")
    return enriched.select(*MATCHUPS_SCHEMA, "adj_usg", "height_in", "weight_lb", band)


def get_matched_rows(
    matchups: DataFrame, attackers: Measured, *columns: str
) -> DataFrame:
    """Return matched rows with ``columns`` from ``attackers`` (one row per rostered attacker)."""
    valid_rows = matchups.where(has_possessions() & col("defense_player").isNotNull())
    return join_player_columns(
        valid_rows, attackers, "offense_player", {name: name for name in columns}
    )


def compute_band_totals(matched: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sum each defender's matched possessions, by attacker height band and overall."""
    return matched.groupBy(DEFENDER_KEY).agg(
        *band_possessions("poss", rules), total_poss().alias("poss_matched")
    )


def with_height_distribution(
    totals: DataFrame, rules: Rules = DEFAULT_RULES, total_col: str = "poss_matched"
) -> DataFrame:
    """Add height band shares and their ``entropy`` to per-band possession totals."""
    shares = totals.withColumns(band_frequencies(total_col))
    return shares.withColumn("entropy", versatility_entropy(rules))


def compute_defender_metrics(
    matchups: DataFrame, attackers: Measured, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute unranked metrics per non-null defender; ``poss_matched`` is 0 without matched rows.

    ``attackers`` must be the output of ``named_attackers`` for the same ``matchups``.
    """
    defender_rows = matchups.where(col("defense_player").isNotNull())
    attacker_lookup = attackers.select(
        "season", col("player").alias("offense_player"), *_PROFILE_COLUMNS
    )
    # Use a left join so the overall total and the matched sums are computed in the same pass.
    joined = tiled_lookup_join(
        defender_rows, attacker_lookup, *ATTACKER_KEY, "defense_player", "left"
    ).withColumn(
        "matched", when(has_possessions() & col("adj_usg").isNotNull(), col("poss"))
    )
    metrics = joined.groupBy(DEFENDER_KEY).agg(
        total_poss().alias("poss_total"),
        total_poss("matched").alias("poss_matched"),
        *band_possessions("matched", rules),
        weighted_mean("adj_usg", "matched").alias("opp_usage"),
        weighted_mean("height_in", "matched").alias("height"),
        weighted_mean("weight_lb", "matched").alias("weight"),
    )
    return with_height_distribution(metrics, rules)


def mask_small_sample_scores(
    metrics: DataFrame, rules: Rules = DEFAULT_RULES
) -> dict[str, Column]:
    """Map rank names to the scores present in ``metrics``, set to null for small samples."""
    return {
        rank_col: mask_small_sample(score_col, rules)
        for rank_col, score_col in SCORE_COLUMN_BY_RANK.items()
        if score_col in metrics.columns
    }


def rank_defenders(metrics: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the season percentile rank of each score present in ``metrics``.

    Ranks cover every defender with enough possessions, so call this before joining the roster.
    """
    return percentile_ranks(
        metrics, ["season"], mask_small_sample_scores(metrics, rules)
    )
