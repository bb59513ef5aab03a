"""DuckDB reference SQL for the publishing queries."""

from helpside.plans.shared_sql import (
    CSV_FOLDER_CTES,
    LEAGUE_CTES,
    LINE_COLUMNS,
    MATCHUP_COLUMNS,
    PLAYER_COLUMNS,
    build_league_ctes,
)
from helpside.schemas import MATCHUPS_FIELDS, PLAYERS_FIELDS, STATS_FIELDS, Field


def _csv_summary_sql(table_name: str, source: str, fields: tuple[Field, ...]) -> str:
    empty_count_sql = " + ".join(
        f"(coalesce({field.name}::VARCHAR, '') = '')::INT" for field in fields
    )
    return f"""
SELECT '{table_name}' AS table_name, season, '{",".join(field.header for field in fields)}' AS header,
       count(*) AS n_rows, sum({empty_count_sql})::BIGINT AS n_empty
FROM {source} GROUP BY season"""


PLAYERS_TABLE = f"SELECT {PLAYER_COLUMNS} FROM raw_roster"

MATCHUPS_TABLE = f"WITH {LEAGUE_CTES} SELECT {MATCHUP_COLUMNS} FROM matchups"

DEFENDER_STATS = f"WITH {LEAGUE_CTES} SELECT * FROM stats"

EXPORT_SEASON_CSV = f"""
WITH {LEAGUE_CTES}
{_csv_summary_sql("players", f"({PLAYERS_TABLE})", PLAYERS_FIELDS)} UNION ALL
{_csv_summary_sql("matchups", "matchups", MATCHUPS_FIELDS)} UNION ALL
{_csv_summary_sql("stats", "stats", STATS_FIELDS)}"""

SINK_SEASON_CSV = f"""
SELECT * REPLACE (nullif(player, '') AS player, nullif(team, '') AS team) FROM ({PLAYERS_TABLE})"""

AGGREGATE_SEASON_FOLDERS = f"""
WITH {CSV_FOLDER_CTES},
listed AS (
    SELECT player_url, player, team, age, height, weight, season FROM roster_lines WHERE good),
loaded AS (SELECT {LINE_COLUMNS} FROM defender_lines WHERE good),
{build_league_ctes("listed", "loaded")}
SELECT * FROM stats"""

SCAN_ROSTER_CSV = f"""
WITH {CSV_FOLDER_CTES}
SELECT player_url, player, team, age, height, weight, season, file_path
FROM roster_lines WHERE good"""

SCAN_MATCHUP_DIR = f"""
WITH {CSV_FOLDER_CTES} SELECT {LINE_COLUMNS}, file_path FROM defender_lines WHERE good"""

CSV_FILE_AUDIT = f"""
WITH {CSV_FOLDER_CTES},
checked AS (
    SELECT file_path, header, accepted FROM roster_files
    UNION ALL SELECT file_path, header, accepted FROM defender_files),
data_lines AS (
    SELECT file_path, good FROM roster_lines UNION ALL SELECT file_path, good FROM defender_lines)
SELECT file_path, season, kind,
       CASE WHEN kind = 'stray' THEN 'ignored' WHEN header IS NULL THEN 'empty'
            WHEN accepted THEN 'ok' ELSE 'bad_header' END AS status,
       count(*) FILTER (good) AS good_lines, count(*) FILTER (NOT good) AS bad_lines
FROM files LEFT JOIN checked USING (file_path) LEFT JOIN data_lines USING (file_path)
GROUP BY ALL"""

EXPORT_RAW_CSV = """
SELECT 'roster' AS kind, season, player_url AS slug, nullif(player, '') AS player,
       nullif(team, '') AS team, age, height, weight
FROM raw_roster
UNION ALL BY NAME
SELECT 'defender' AS kind, season, defender_slug AS slug, nullif(defense_player, '') AS player,
       nullif(offense_player, '') AS offense_player, gp, nullif(matchup_min, '') AS matchup_min,
       poss, pts, team_pts, ast, tov, blk, fgm, fga, fg_pct, fg3m, fg3a, fg3_pct, ftm, fta, sfl
FROM raw_matchups"""
