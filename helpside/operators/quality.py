"""Data quality and completeness reports for the raw tables. None of them modifies the data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    countDistinct,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    split,
    try_divide,
    when,
)

from helpside.distributed.joins import lookup_join
from helpside.functions.hashing import row_hash
from helpside.functions.measures import total, total_poss
from helpside.functions.parsing import is_clock
from helpside.operators.tables import unpivot_roles
from helpside.rules import MIN_FILE_ROWS
from helpside.schemas import FILE_KEY, PAGE_SCHEMA, PLAYER_KEY
from helpside.workspace import pin

_REQUIRED_MEASURES = (
    "poss",
    "pts",
    "ast",
    "tov",
    "fgm",
    "fga",
    "fg3m",
    "fg3a",
    "ftm",
    "fta",
)


def has_bad_clock() -> Column:
    """Check whether a row's matchup time is missing or malformed."""
    return ~is_clock(col("matchup_min"))


def _box_score_violations() -> dict[str, Column]:
    pts, fgm, fga, fg3m, fg3a, ftm, fta = map(
        col, ("pts", "fgm", "fga", "fg3m", "fg3a", "ftm", "fta")
    )
    return {
        "no_name": isnull("offense_player") | isnull("defense_player"),
        "bad_clock": has_bad_clock(),
        "no_value": greatest(*map(isnull, _REQUIRED_MEASURES)),
        "makes_over_attempts": (fgm > fga) | (fg3m > fg3a) | (ftm > fta),
        "threes_over_total": (fg3m > fgm) | (fg3a > fga),
        "wrong_points": pts != 2 * fgm + fg3m + ftm,
        "self_pair": col("offense_player") == col("defense_player"),
    }


def validate_rows(raw_matchups: DataFrame) -> DataFrame:
    """Add ``reasons``, a comma-separated list of violated box-score rules (empty if valid)."""
    violations = [
        when(condition, rule) for rule, condition in _box_score_violations().items()
    ]
    return raw_matchups.withColumn("reasons", concat_ws(",", *violations))


def count_rule_violations(quarantined: DataFrame) -> DataFrame:
    """Count the rows that violate each rule per season."""
    violations = quarantined.select(
        "season", explode(split("reasons", ",")).alias("rule")
    )
    return violations.groupBy("season", "rule").agg(count("*").alias("n_rows"))


def find_name_conflicts(raw_roster: DataFrame) -> DataFrame:
    """Find player names with more than one distinct roster entry in a season."""
    entry_counts = (
        raw_roster.where(col("player").isNotNull())
        .distinct()
        .groupBy(PLAYER_KEY)
        .agg(
            count("*").alias("n_entries"), countDistinct("player_url").alias("n_slugs")
        )
    )
    kind = when(col("n_slugs") > 1, "namesakes").otherwise("same_player").alias("kind")
    return entry_counts.where(col("n_entries") > 1).select(
        *PLAYER_KEY, kind, "n_entries", "n_slugs"
    )


def aggregate_by_role(raw_matchups: DataFrame) -> DataFrame:
    """Aggregate row counts and possessions per player on offense and defense in a single scan."""
    role_filters = {
        "attack": col("role") == "attacker",
        "defense": col("role") == "defender",
    }
    return (
        unpivot_roles(raw_matchups, "poss")
        .groupBy(PLAYER_KEY)
        .agg(
            *[
                count_if(condition).alias(f"{side}_rows")
                for side, condition in role_filters.items()
            ],
            *[
                total_poss(when(condition, col("poss"))).alias(f"{side}_poss")
                for side, condition in role_filters.items()
            ],
        )
    )


def compute_conflict_impact(
    raw_roster: DataFrame, raw_matchups: DataFrame
) -> DataFrame:
    """Extend ``find_name_conflicts`` with the rows and possessions each excludes from the metrics."""
    conflicts = find_name_conflicts(raw_roster)
    return conflicts.join(aggregate_by_role(raw_matchups), PLAYER_KEY, "left").fillna(0)


def find_unrostered_names(raw_roster: DataFrame, raw_matchups: DataFrame) -> DataFrame:
    """Find matchup players missing from the season's roster, with their last prior roster season."""
    player_totals = (
        unpivot_roles(raw_matchups, "poss")
        .groupBy("season", "role", "player")
        .agg(count("*").alias("n_rows"), total_poss().alias("poss"))
    )
    roster_seasons = raw_roster.groupBy("player").agg(
        collect_set("season").alias("seasons")
    )
    is_rostered = coalesce(array_contains("seasons", col("season")), lit(False))
    prior_seasons = F.filter("seasons", lambda season: season < col("season"))
    unrostered = player_totals.join(roster_seasons, "player", "left").where(
        ~is_rostered
    )
    return unrostered.select(
        *player_totals.columns, array_max(prior_seasons).alias("last_listed")
    )


def _count_file_rows(
    df: DataFrame, kind: str, file_id_col: str, name_col: str
) -> DataFrame:
    counts = df.groupBy("season", col(file_id_col).alias("file_id")).agg(
        count("*").alias("n_rows"), countDistinct(name_col).alias("n_names")
    )
    return counts.select(lit(kind).alias("kind"), "*")


def count_rows_per_file(raw_roster: DataFrame, raw_matchups: DataFrame) -> DataFrame:
    """Count the rows and distinct player names in each stored roster and defender file."""
    roster_counts = _count_file_rows(raw_roster, "roster", "division_id", "player")
    return roster_counts.union(
        _count_file_rows(raw_matchups, "defender", "defender_slug", "offense_player")
    )


def find_short_files(
    raw_matchups: DataFrame, min_rows: int = MIN_FILE_ROWS
) -> DataFrame:
    """Find defender files with fewer than ``min_rows`` rows, as candidates for refetching."""
    # Group by defender name first so the full scan can use a hash aggregation.
    partial_totals = raw_matchups.groupBy(*FILE_KEY, "defense_player").agg(
        count("*").alias("n_rows"),
        total_poss().alias("poss"),
        F.max("saved_at").alias("saved"),
    )
    files = partial_totals.groupBy(FILE_KEY).agg(
        F.min("defense_player").alias("defense_player"),
        total("n_rows").alias("n_rows"),
        total_poss().alias("poss_total"),
        F.max("saved").alias("saved_at"),
    )
    return files.where(col("n_rows") < min_rows)


def find_duplicate_files(raw_matchups: DataFrame) -> DataFrame:
    """Find files with the same rows as another defender's file in the same season.

    This happens when the browser still shows the previous player's page. Duplicates share a
    ``group_slug``, their minimum slug. Use ``n_rows`` to spot files short enough to match by chance.
    """
    # Summing row hashes gives an order-independent checksum without collecting a file's rows.
    hash_col = row_hash(PAGE_SCHEMA).cast("decimal(20,0)")
    checksums = pin(
        raw_matchups.groupBy(FILE_KEY).agg(
            count("*").alias("n_rows"), F.sum(hash_col).alias("content")
        )
    )
    content_key = ["season", "n_rows", "content"]
    groups = checksums.groupBy(content_key).agg(
        F.min("defender_slug").alias("group_slug"), count("*").alias("n_files")
    )
    duplicates = lookup_join(checksums, groups.where(col("n_files") > 1), content_key)
    return duplicates.select(*FILE_KEY, "n_rows", "group_slug", "n_files")


def compute_season_completeness(
    raw_roster: DataFrame, raw_matchups: DataFrame, min_rows: int = MIN_FILE_ROWS
) -> DataFrame:
    """Count rostered players with a stored, missing or short defender file per season."""
    roster_slugs = raw_roster.select(
        "season", col("player_url").alias("defender_slug")
    ).distinct()
    files = raw_matchups.groupBy(FILE_KEY).count()
    slugs = roster_slugs.withColumn("listed", lit(True)).join(files, FILE_KEY, "full")
    is_rostered = isnotnull("listed")
    is_stored = isnotnull("count")
    season_counts = slugs.groupBy("season").agg(
        count_if(is_rostered).alias("n_listed"),
        count_if(is_rostered & is_stored).alias("n_stored"),
        count_if(~is_stored).alias("n_pending"),
        count_if(is_rostered & (col("count") < min_rows)).alias("n_short"),
        count_if(~is_rostered).alias("n_orphans"),
    )
    return season_counts.withColumn("stored_share", try_divide("n_stored", "n_listed"))
