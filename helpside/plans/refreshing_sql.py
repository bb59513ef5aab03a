"""DuckDB reference SQL for the refresh queries."""

from helpside.plans.shared_sql import (
    CSV_FOLDER_CTES,
    BATCH_CTES,
    LEAGUE_CTES,
    LINE_COLUMNS,
    SAVED_PAGE_CTES,
    build_league_ctes,
)

UNION_MATCHUP_BATCHES = f"""
WITH {BATCH_CTES}
SELECT * EXCLUDE (entry_no) FROM batch_lines UNION ALL BY NAME SELECT * FROM raw_matchups"""

SINK_RAW_MATCHUPS = f"WITH {BATCH_CTES} SELECT * EXCLUDE (entry_no) FROM newest_lines"

REPLACE_DEFENDER_FILES = f"WITH {BATCH_CTES} SELECT * FROM merged"

REFRESH_CHANGED_SEASONS = f"""
WITH {BATCH_CTES},
old_stats AS (WITH {LEAGUE_CTES} SELECT * FROM stats),
new_stats AS (WITH {build_league_ctes(rows="merged")} SELECT * FROM stats)
SELECT season, player,
       CASE WHEN o.player IS NULL THEN 'added' WHEN n.player IS NULL THEN 'removed'
            ELSE 'both' END AS presence,
       o.poss_matched AS old_poss_matched, n.poss_matched AS new_poss_matched,
       o.adj_usg_rank AS old_adj_usg_rank, n.adj_usg_rank AS new_adj_usg_rank,
       o.versatility_score_rank AS old_versatility_score_rank,
       n.versatility_score_rank AS new_versatility_score_rank
FROM old_stats o FULL JOIN new_stats n USING (season, player)
WHERE season IN (SELECT season FROM applied)"""

REFRESH_CHANGE_FEED = f"""
WITH {BATCH_CTES},
sides AS (
    SELECT side, season, defender_slug, offense_player, count(*) AS n_rows,
           coalesce(sum(poss), 0)::DOUBLE AS poss, coalesce(sum(pts), 0)::BIGINT AS pts
    FROM (SELECT 'new' AS side, * FROM applied UNION ALL BY NAME
          SELECT 'old' AS side, * FROM raw_matchups
          SEMI JOIN applied USING (season, defender_slug))
    WHERE offense_player IS NOT NULL GROUP BY side, season, defender_slug, offense_player)
SELECT season, defender_slug, offense_player,
       CASE WHEN o.side IS NULL THEN 'insert' WHEN n.side IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       o.n_rows AS old_rows, n.n_rows AS new_rows, o.poss AS old_poss, n.poss AS new_poss,
       o.pts AS old_pts, n.pts AS new_pts
FROM (FROM sides WHERE side = 'old') o
FULL JOIN (FROM sides WHERE side = 'new') n USING (season, defender_slug, offense_player)
WHERE change_type <> 'update' OR o.n_rows <> n.n_rows OR o.poss <> n.poss OR o.pts <> n.pts"""

FILE_VERSION_HISTORY = f"""
WITH {BATCH_CTES},
compared AS (
    SELECT *, list_sort(entries) IS DISTINCT FROM lag(list_sort(entries)) OVER (
        PARTITION BY season, defender_slug ORDER BY saved_at, batch_id) AS opens
    FROM batches WHERE len(entries) > 0),
numbered AS (
    SELECT *, (count(*) FILTER (opens) OVER (
        PARTITION BY season, defender_slug ORDER BY saved_at, batch_id))::INT AS version_no
    FROM compared),
openers AS (
    SELECT *, count(*) OVER (PARTITION BY season, defender_slug, version_no) AS n_batches
    FROM numbered QUALIFY opens)
SELECT season, defender_slug, version_no, batch_id, saved_at AS valid_from,
       lead(saved_at) OVER (PARTITION BY season, defender_slug ORDER BY version_no) AS valid_to,
       len(entries) AS n_rows, n_batches
FROM openers"""

DEFENDER_RANK_HISTORY = f"""
WITH {BATCH_CTES},
copies AS (
    SELECT *, epoch_ms(epoch_us(saved_at) // 1000)::DATE AS saved_on FROM (
        SELECT * EXCLUDE (entry_no) FROM batch_lines UNION ALL BY NAME
        SELECT * REPLACE (max(saved_at) OVER (PARTITION BY season, defender_slug) AS saved_at)
        FROM raw_matchups)),
dates AS (SELECT DISTINCT season, saved_on AS as_of, season || saved_on AS state FROM copies),
listed AS (
    SELECT r.* REPLACE (state AS season) FROM raw_roster r JOIN dates d ON d.season = r.season),
stores AS (
    SELECT c.* REPLACE (state AS season)
    FROM copies c JOIN dates d ON d.season = c.season AND saved_on <= as_of
    QUALIFY rank() OVER (
        PARTITION BY state, defender_slug ORDER BY saved_at DESC, batch_id DESC NULLS FIRST) = 1),
{build_league_ctes("listed", "stores")}
SELECT d.season, as_of, player, poss_matched, adj_usg_rank, versatility_score_rank
FROM stats JOIN dates d ON state = stats.season"""

CONSOLIDATE_DEFENDER_FILES = f"""
WITH copies AS (
    SELECT {LINE_COLUMNS}, max(saved_at) OVER (PARTITION BY season, defender_slug) AS saved_at,
           'store' AS source, NULL::VARCHAR AS origin
    FROM raw_matchups
    UNION ALL (
        WITH {CSV_FOLDER_CTES}
        SELECT {LINE_COLUMNS}, f.modified_at, 'csv', file_path
        FROM defender_lines JOIN csv_files f USING (file_path) WHERE good)
    UNION ALL (
        WITH {BATCH_CTES}
        SELECT {LINE_COLUMNS}, saved_at, 'batch', batch_id::VARCHAR FROM batch_lines)
    UNION ALL (
        WITH {SAVED_PAGE_CTES}
        SELECT {LINE_COLUMNS}, fetched_at, 'page', capture_id::VARCHAR
        FROM usable JOIN page_lines USING (capture_id, season)))
SELECT * FROM copies QUALIFY rank() OVER (
    PARTITION BY season, defender_slug
    ORDER BY saved_at DESC, list_position(['store', 'csv', 'batch', 'page'], source),
             try_cast(origin AS BIGINT) DESC, origin DESC) = 1"""
