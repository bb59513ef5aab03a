"""Fuzzy matching of attacker names that have no exact match in the roster."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    levenshtein,
    lit,
    when,
    zeroifnull,
)

from helpside.distributed.joins import (
    lookup_join,
    materialize_with_stats,
    get_shuffle_partitions,
)
from helpside.distributed.ordering import first_per_group
from helpside.distributed.sieve import bloom_lookup_join
from helpside.functions.names import index_signatures, fold_name, search_signatures
from helpside.schemas import ATTACKER_KEY, PLAYER_KEY
from helpside.workspace import pin


def fuzzy_match_attacker_names(
    raw_roster: DataFrame, raw_matchups: DataFrame
) -> DataFrame:
    """Match each unrostered attacker to roster names within edit distance 1 after normalization.

    ``matched_player`` is set when exactly one name is closest. Names are joined on shared edit
    signatures, so the cost scales with the number of names rather than the number of pairs.
    """
    attackers = raw_matchups.select("season", col("offense_player").alias("player"))
    all_names = attackers.withColumn("listed", lit(False)).union(
        raw_roster.select(*PLAYER_KEY, lit(True))
    )
    distinct_names = (
        all_names.dropna().groupBy(PLAYER_KEY).agg(bool_or("listed").alias("listed"))
    )
    normalized_names = pin(
        distinct_names.withColumn("folded", fold_name(col("player")))
    )
    unmatched = normalized_names.where(~col("listed"))
    best_matches = _find_closest_names(unmatched, normalized_names.where("listed"))
    return lookup_join(unmatched, best_matches, ["season", "folded"], "left").select(
        "season",
        col("player").alias("offense_player"),
        when(col("n_candidates") == 1, col("spelling")).alias("matched_player"),
        "distance",
        zeroifnull("n_candidates").alias("n_candidates"),
    )


def with_repaired_names(raw_roster: DataFrame, raw_matchups: DataFrame) -> DataFrame:
    """Replace attacker names with the roster spelling wherever there is a unique best match."""
    matches = fuzzy_match_attacker_names(raw_roster, raw_matchups)
    corrections = materialize_with_stats(
        matches.select(*ATTACKER_KEY, "matched_player").dropna()
    )
    repaired = bloom_lookup_join(
        raw_matchups, corrections, ATTACKER_KEY, "left"
    ).withColumn("offense_player", coalesce("matched_player", "offense_player"))
    return repaired.select(raw_matchups.columns)


def _find_closest_names(unmatched: DataFrame, roster_names: DataFrame) -> DataFrame:
    """Find the closest roster names by edit distance, per season and normalized unmatched name."""
    candidates = roster_names.select(
        "season", "player", col("folded").alias("candidate")
    )

    def explode_signatures(
        names: DataFrame, column: str, signatures: Column
    ) -> DataFrame:
        # Each name explodes into dozens of rows, so keep this small input from being coalesced.
        n_partitions = get_shuffle_partitions(names.sparkSession)
        distinct_names = (
            names.select("season", column)
            .repartition(n_partitions, "season", column)
            .distinct()
        )
        return distinct_names.withColumn("key", explode(signatures))

    signature_index = explode_signatures(
        candidates, "candidate", index_signatures(col("candidate"))
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it might broadcast.
    near_matches = (
        explode_signatures(unmatched, "folded", search_signatures(col("folded")))
        .hint("merge")
        .join(signature_index, ["key", "season"])
        .select("season", "folded", "candidate")
        .distinct()
        .withColumn("distance", levenshtein("folded", "candidate"))
        .where(col("distance") <= 1)
    )
    by_distance = (
        lookup_join(candidates, near_matches, ["season", "candidate"])
        .groupBy("season", "folded", "distance")
        .agg(count("*").alias("n_candidates"), F.min("player").alias("spelling"))
    )
    return first_per_group(by_distance, ["season", "folded"], ["distance"])
