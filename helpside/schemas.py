"""Schemas and CSV header mappings for the input and published tables."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

Schema = Mapping[str, str]


class Field(NamedTuple):
    """A column's name, data type and CSV header."""

    name: str
    dtype: str
    header: str


def schema_from_fields(fields: tuple[Field, ...]) -> dict[str, str]:
    """Build a mapping of column names to data types from ``fields``."""
    return {field.name: field.dtype for field in fields}


def to_ddl(schema: Schema) -> str:
    """Format ``schema`` as a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the columns in ``schema`` in order and cast them to their declared types."""
    return df.select(
        *[col(name).cast(dtype).alias(name) for name, dtype in schema.items()]
    )


def with_lineage_columns(df: DataFrame, lineage_schema: Schema) -> DataFrame:
    """Add any ``lineage_schema`` columns missing from ``df`` as typed nulls."""
    missing_columns = [name for name in lineage_schema if name not in df.columns]
    return df.withColumns(
        {name: lit(None).cast(lineage_schema[name]) for name in missing_columns}
    )


# Defender page columns. The double space in "PARTIAL  POSS" is intentional.
PAGE_FIELDS = (
    Field("offense_player", "string", "OFF_PLAYER"),
    Field("gp", "bigint", "GP"),
    Field("matchup_min", "string", "MATCHUP MIN"),
    Field("poss", "decimal(12,1)", "PARTIAL  POSS"),
    Field("pts", "bigint", "PTS"),
    Field("team_pts", "bigint", "TEAMPTS"),
    Field("ast", "bigint", "AST"),
    Field("tov", "bigint", "TOV"),
    Field("blk", "bigint", "BLK"),
    Field("fgm", "bigint", "FGM"),
    Field("fga", "bigint", "FGA"),
    Field("fg_pct", "double", "FG%"),
    Field("fg3m", "bigint", "3PM"),
    Field("fg3a", "bigint", "3PA"),
    Field("fg3_pct", "double", "3P%"),
    Field("ftm", "bigint", "FTM"),
    Field("fta", "bigint", "FTA"),
    Field("sfl", "bigint", "SFL"),
)

# The two file types in a raw season directory.
DEFENDER_FILE_FIELDS = (
    *PAGE_FIELDS,
    Field("defense_player", "string", "DEF_PLAYER"),
    Field("stated_season", "string", "SEASON"),
)
ROSTER_FILE_FIELDS = (
    Field("player_url", "bigint", "player_url"),
    Field("player", "string", "player"),
    Field("team", "string", "team"),
    Field("age", "int", "age"),
    Field("height", "int", "height"),
    Field("weight", "int", "weight"),
)

# The export combines all of a season's defender files, so each row includes its source file's slug.
RAW_EXPORT_FIELDS = (
    *PAGE_FIELDS,
    Field("defense_player", "string", "DEF_PLAYER"),
    Field("season", "string", "SEASON"),
    Field("defender_slug", "bigint", "DEF_SLUG"),
)

# The three published tables.
PLAYERS_FIELDS = (
    Field("player", "string", "player"),
    Field("slug", "bigint", "slug"),
    Field("season", "string", "season"),
    Field("team", "string", "team"),
    Field("age", "int", "age"),
    Field("height_in", "int", "height_in"),
    Field("weight_lb", "int", "weight_lb"),
)
MATCHUPS_FIELDS = (
    Field("offense_player", "string", "offense_player"),
    Field("defense_player", "string", "defense_player"),
    Field("season", "string", "SEASON"),
    Field("secs", "bigint", "SECS"),
    Field("poss", "decimal(12,1)", "POSS"),
    Field("fg2m", "bigint", "2PM"),
    Field("fg2a", "bigint", "2PA"),
    Field("fg3m", "bigint", "3PM"),
    Field("fg3a", "bigint", "3PA"),
    Field("ftm", "bigint", "FTM"),
    Field("fta", "bigint", "FTA"),
    Field("ast", "bigint", "AST"),
    Field("tov", "bigint", "TOV"),
)
STATS_FIELDS = (
    Field("player", "string", "player"),
    Field("season", "string", "season"),
    Field("poss_total", "double", "POSS"),
    Field("adj_usg_rank", "double", "adj_usg_rank"),
    Field("freq_gte82", "double", "freq_gte82"),
    Field("freq_lte78", "double", "freq_lte78"),
    Field("freq_lte81", "double", "freq_lte81"),
    Field("freq_lte75", "double", "freq_lte75"),
    Field("poss_lte78", "double", "poss_lte78"),
    Field("poss_lte81", "double", "poss_lte81"),
    Field("poss_lte75", "double", "poss_lte75"),
    Field("poss_gte82", "double", "poss_gte82"),
    Field("poss_matched", "double", "poss"),
    Field("versatility_score_rank", "double", "versatility_score_rank"),
    Field("height", "double", "height"),
    Field("weight", "double", "weight"),
)

PAGE_SCHEMA = schema_from_fields(PAGE_FIELDS)
ROSTER_FILE_SCHEMA = schema_from_fields(ROSTER_FILE_FIELDS)
PLAYERS_SCHEMA = schema_from_fields(PLAYERS_FIELDS)
MATCHUPS_SCHEMA = schema_from_fields(MATCHUPS_FIELDS)
STATS_SCHEMA = schema_from_fields(STATS_FIELDS)

FILE_KEY = ["season", "defender_slug"]
ROSTER_KEY = ["season", "division_id"]
PLAYER_KEY = ["season", "player"]
ATTACKER_KEY = ["season", "offense_player"]
DEFENDER_KEY = ["season", "defense_player"]
PAIR_KEY = ["season", "defense_player", "offense_player"]

DEFENDER_ROW_SCHEMA = {
    "season": "string",
    "defender_slug": "bigint",
    "defense_player": "string",
    **PAGE_SCHEMA,
}

RAW_MATCHUPS_SCHEMA = {**DEFENDER_ROW_SCHEMA, "saved_at": "timestamp"}
# Raw columns not used by the published tables or their reports.
UNPUBLISHED_COLUMNS = (
    "gp",
    "pts",
    "team_pts",
    "blk",
    "fg_pct",
    "fg3_pct",
    "sfl",
    "saved_at",
)
RAW_ROSTER_SCHEMA = {**ROSTER_FILE_SCHEMA, "season": "string", "division_id": "bigint"}
MATCHUP_BATCHES_SCHEMA = {
    "batch_id": "bigint",
    "defender_slug": "bigint",
    "season": "string",
    "defense_player": "string",
    "saved_at": "timestamp",
    "arrived_at": "timestamp",
    "entries": f"array<struct<{to_ddl(PAGE_SCHEMA)}>>",
}
CAPTURES_SCHEMA = {
    "capture_id": "bigint",
    "run_id": "bigint",
    "division_id": "bigint",
    "season": "string",
    "slug": "bigint",
    "attempt": "int",
    "url": "string",
    "html": "string",
    "fetched_at": "timestamp",
}
CSV_FILES_SCHEMA = {
    "file_path": "string",
    "file_text": "string",
    "modified_at": "timestamp",
}
SCRAPE_RUNS_SCHEMA = {
    "run_id": "bigint",
    "division_id": "bigint",
    "season": "string",
    "from_scratch": "boolean",
    "started_at": "timestamp",
}
SCRAPE_LOGS_SCHEMA = {"run_id": "bigint", "line_no": "int", "log_line": "string"}

# Lineage columns identify a stored row's source capture or batch. They are null for imported rows.
ROSTER_LINEAGE_SCHEMA = {"capture_id": "bigint"}
FILE_LINEAGE_SCHEMA = {"capture_id": "bigint", "batch_id": "bigint", "entry_no": "int"}
ROSTER_STORE_SCHEMA = {**RAW_ROSTER_SCHEMA, **ROSTER_LINEAGE_SCHEMA}
DEFENDER_STORE_SCHEMA = {**RAW_MATCHUPS_SCHEMA, **FILE_LINEAGE_SCHEMA}
FILE_VERSION_COLUMNS = ["saved_at", "batch_id"]

# Defender files consolidated across all sources. ``origin`` identifies the copy within its source.
CONSOLIDATED_SCHEMA = {**RAW_MATCHUPS_SCHEMA, "source": "string", "origin": "string"}
COPY_VERSION_COLUMNS = ["saved_at", "source", "origin"]

LOG_FILE_KEY = ["season", "file_path"]
