"""DuckDB reference SQL for the audit queries."""

from helpside.plans.shared_sql import LINE_COLUMNS, SECS
from helpside.schemas import PAGE_SCHEMA

_ROLES_CTE = """
roles AS (
    SELECT season, role, player, count(*) AS n_rows, coalesce(sum(poss), 0)::DOUBLE AS poss
    FROM (SELECT season, 'attacker' AS role, offense_player AS player, poss FROM raw_matchups
          UNION ALL SELECT season, 'defender', defense_player, poss FROM raw_matchups)
    WHERE player IS NOT NULL GROUP BY season, role, player)"""

INGEST_ROW_COUNTS = """
SELECT 'roster' AS kind, season, division_id AS file_id, count(*) AS n_rows,
       count(DISTINCT player) AS n_names
FROM raw_roster GROUP BY season, division_id
UNION ALL
SELECT 'defender', season, defender_slug, count(*), count(DISTINCT offense_player)
FROM raw_matchups GROUP BY season, defender_slug"""

SHORT_CAPTURE_AUDIT = """
SELECT season, defender_slug, min(defense_player) AS defense_player, count(*) AS n_rows,
       coalesce(sum(poss), 0)::DOUBLE AS poss_total, max(saved_at) AS saved_at
FROM raw_matchups GROUP BY season, defender_slug HAVING count(*) < 50"""

MISFILED_DEFENDER_FILES = f"""
WITH files AS (
    SELECT season, defender_slug, count(*) AS n_rows,
           list_sort(list(struct_pack({", ".join(PAGE_SCHEMA)}))) AS lines
    FROM raw_matchups GROUP BY ALL)
SELECT season, defender_slug, n_rows, min(defender_slug) OVER same AS group_slug,
       count(*) OVER same AS n_files
FROM files WINDOW same AS (PARTITION BY season, lines) QUALIFY n_files > 1"""

MATCHUP_ROW_VALIDATION = f"""
SELECT {LINE_COLUMNS}, concat_ws(',',
    CASE WHEN offense_player IS NULL OR defense_player IS NULL THEN 'no_name' END,
    CASE WHEN {SECS} IS NULL THEN 'bad_clock' END,
    CASE WHEN poss + pts + ast + tov + fgm + fga + fg3m + fg3a + ftm + fta IS NULL
         THEN 'no_value' END,
    CASE WHEN fgm > fga OR fg3m > fg3a OR ftm > fta THEN 'makes_over_attempts' END,
    CASE WHEN fg3m > fgm OR fg3a > fga THEN 'threes_over_total' END,
    CASE WHEN pts <> 2 * fgm + fg3m + ftm THEN 'wrong_points' END,
    CASE WHEN offense_player = defense_player THEN 'self_pair' END) AS reasons
FROM raw_matchups WHERE reasons <> ''"""

ROSTER_NAME_CONFLICTS = f"""
WITH {_ROLES_CTE},
conflicts AS (
    SELECT season, player, count(*) AS n_entries, count(DISTINCT player_url) AS n_slugs
    FROM (SELECT DISTINCT * FROM raw_roster) WHERE player IS NOT NULL
    GROUP BY ALL HAVING count(*) > 1)
SELECT season, player, CASE WHEN n_slugs > 1 THEN 'namesakes' ELSE 'same_player' END AS kind,
       n_entries, n_slugs, coalesce(a.n_rows, 0) AS attack_rows,
       coalesce(d.n_rows, 0) AS defense_rows, coalesce(a.poss, 0) AS attack_poss,
       coalesce(d.poss, 0) AS defense_poss
FROM conflicts
LEFT JOIN (FROM roles WHERE role = 'attacker') a USING (season, player)
LEFT JOIN (FROM roles WHERE role = 'defender') d USING (season, player)"""

UNROSTERED_PLAYERS = f"""
WITH {_ROLES_CTE}
SELECT *, (SELECT max(r.season) FROM raw_roster r
           WHERE r.player = roles.player AND r.season < roles.season) AS last_listed
FROM roles ANTI JOIN raw_roster USING (season, player)"""

SEASON_COMPLETENESS = """
WITH listed AS (
    SELECT DISTINCT season, player_url AS defender_slug, true AS is_listed FROM raw_roster),
files AS (SELECT season, defender_slug, count(*) AS n_rows FROM raw_matchups GROUP BY ALL)
SELECT season, count(is_listed) AS n_listed, count(n_rows) FILTER (is_listed) AS n_stored,
       n_listed - n_stored AS n_pending, count(is_listed) FILTER (n_rows < 50) AS n_short,
       count(*) - n_listed AS n_orphans, n_stored / nullif(n_listed, 0) AS stored_share
FROM listed FULL JOIN files USING (season, defender_slug) GROUP BY season"""
