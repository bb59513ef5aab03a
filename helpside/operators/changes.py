"""Diffs of the defender files, rosters and ranks before and after a refresh."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from helpside.distributed.joins import lookup_join
from helpside.functions.measures import total, total_poss
from helpside.operators.batches import (
    explode_file_entries,
    filter_newer_batches,
    file_version_aggregates,
)
from helpside.schemas import (
    FILE_KEY,
    FILE_LINEAGE_SCHEMA,
    PLAYER_KEY,
    ROSTER_KEY,
    with_lineage_columns,
)
from helpside.workspace import pin

_ROSTER_FIELDS = ["player", "team", "age", "height", "weight"]
_RANK_FIELDS = ["poss_matched", "adj_usg_rank", "versatility_score_rank"]


def _change_type(in_old: Column, in_new: Column, is_changed: Column) -> Column:
    return when(~in_old, "insert").when(~in_new, "delete").when(is_changed, "update")


def _old_and_new_columns(fields: list[str]) -> list[Column]:
    return [
        col(side)[name].alias(f"{side}_{name}")
        for name in fields
        for side in ("old", "new")
    ]


def diff_matchups(raw_matchups: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes in ``batches``, per defender file and attacker."""
    versions = (
        with_lineage_columns(raw_matchups, FILE_LINEAGE_SCHEMA)
        .groupBy(FILE_KEY)
        .agg(*file_version_aggregates())
    )
    columns = [*FILE_KEY, "offense_player", "poss", "pts"]
    new = pin(
        explode_file_entries(filter_newer_batches(batches, versions)).select(columns)
    )
    refreshed_keys = new.select(FILE_KEY).distinct()
    old = lookup_join(
        raw_matchups.select(columns), refreshed_keys, FILE_KEY, "left_semi"
    )

    combined = old.withColumn("side", lit("old")).unionByName(
        new.withColumn("side", lit("new"))
    )

    def aggregate_side(side: str) -> Column:
        on_side = col("side") == side
        totals = struct(
            count_if(on_side).alias("rows"),
            total_poss(when(on_side, col("poss"))).alias("poss"),
            total(when(on_side, col("pts"))).alias("pts"),
        )
        return when(bool_or(on_side), totals).alias(side)

    attacker_totals = (
        combined.where(col("offense_player").isNotNull())
        .groupBy(*FILE_KEY, "offense_player")
        .agg(aggregate_side("old"), aggregate_side("new"))
    )
    change_type = _change_type(
        isnotnull("old"), isnotnull("new"), col("old") != col("new")
    )
    return attacker_totals.select(
        *FILE_KEY,
        "offense_player",
        change_type.alias("change_type"),
        *_old_and_new_columns(["rows", "poss", "pts"]),
    ).where(col("change_type").isNotNull())


def diff_rosters(raw_roster: DataFrame, new_rosters: DataFrame) -> DataFrame:
    """Return the players inserted, updated or deleted in the rosters that ``new_rosters`` replace.

    A player may have several rows. A field has changed if one of its values is on one side only.
    """
    key = [*ROSTER_KEY, "player_url"]
    new = new_rosters.select(*key, *_ROSTER_FIELDS, lit(True).alias("is_new"))
    old = lookup_join(
        raw_roster, new.select(ROSTER_KEY).distinct(), ROSTER_KEY, "left_semi"
    )
    combined = new.unionByName(
        old.select(*key, *_ROSTER_FIELDS, lit(False).alias("is_new"))
    )

    string_columns = [col(name).cast("string").alias(name) for name in _ROSTER_FIELDS]
    field_values = (
        combined.unpivot([*key, "is_new"], string_columns, "field", "value")
        .groupBy(*key, "field", "value")
        .agg(bool_or(~col("is_new")).alias("in_old"), bool_or("is_new").alias("in_new"))
    )
    is_changed = col("in_old") != col("in_new")
    changed_fields = [
        when(bool_or(is_changed & (col("field") == name)), name)
        for name in _ROSTER_FIELDS
    ]
    change_type = _change_type(
        bool_or("in_old"), bool_or("in_new"), bool_or(is_changed)
    )
    player_changes = field_values.groupBy(key).agg(
        change_type.alias("change_type"),
        when(change_type == "update", concat_ws(",", *changed_fields)).alias(
            "changed_fields"
        ),
    )
    return player_changes.where(col("change_type").isNotNull())


def diff_ranks(old_stats: DataFrame, new_stats: DataFrame) -> DataFrame:
    """Return the old and new sample size and ranks of every player in either stats table."""
    old, new = (
        stats.select(*PLAYER_KEY, struct(*_RANK_FIELDS).alias(side))
        for side, stats in (("old", old_stats), ("new", new_stats))
    )
    presence = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("both")
    )
    return old.join(new, PLAYER_KEY, "full").select(
        *PLAYER_KEY, presence.alias("presence"), *_old_and_new_columns(_RANK_FIELDS)
    )
