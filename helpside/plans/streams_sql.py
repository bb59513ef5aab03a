"""DuckDB reference queries for the final results of the streaming jobs."""

from helpside.plans.shared_sql import (
    BAND_POSS_COLUMNS,
    CSV_FOLDER_CTES,
    BATCH_CTES,
    HAS_TABLE,
    LEAGUE_CTES,
    LINE_COLUMNS,
    LOG_EVENT_CTES,
    MATCHUP_COLUMNS,
    SAVED_PAGE_CTES,
    build_league_ctes,
)

INCREMENTAL_MATCHUP_INGEST = f"""
WITH {CSV_FOLDER_CTES},
loaded AS (SELECT {LINE_COLUMNS} FROM defender_lines WHERE good),
{build_league_ctes(rows="loaded")}
SELECT {MATCHUP_COLUMNS} FROM matchups"""

STREAM_REPLACE_DEFENDER_FILES = f"""
WITH {BATCH_CTES} SELECT {LINE_COLUMNS}, entry_no, batch_id FROM newest_lines"""

STREAM_DEFENDER_STATS = (
    f"WITH {BATCH_CTES}, {build_league_ctes(rows='merged')} SELECT * FROM stats"
)

STREAM_ATTACKER_USAGE = f"""
WITH {BATCH_CTES}, {build_league_ctes(rows="newest_lines")},
mentions AS (
    SELECT season, offense_player, count(DISTINCT batch_id) AS n_files
    FROM newest_lines GROUP BY ALL)
SELECT season, offense_player, n_files, poss, fg2a + fg3a + tov + 0.44::DOUBLE * fta AS plays,
       plays / sqrt(nullif(poss, 0)) AS adj_usg
FROM offense JOIN mentions USING (season, offense_player)"""

STREAM_BAND_POSSESSIONS = f"""
WITH {LEAGUE_CTES}
SELECT season, defense_player, {BAND_POSS_COLUMNS}, poss_matched, poss_matched >= 100 AS qualified
FROM faced"""

STREAM_PAGE_INGEST = f"""
WITH {SAVED_PAGE_CTES},
sizes AS (
    SELECT capture_id, count(*) AS n_rows, coalesce(sum(poss), 0)::DOUBLE AS poss_total
    FROM page_lines GROUP BY ALL),
copies AS (
    SELECT * FROM picks JOIN sizes USING (capture_id) QUALIFY row_number() OVER (
        PARTITION BY season, slug ORDER BY fetched_at DESC, capture_id DESC) = 1),
tried AS (
    SELECT season, slug, count(DISTINCT run_id) AS n_runs,
           count(DISTINCT (run_id, attempt)) AS n_attempts
    FROM captures WHERE slug IS NOT NULL GROUP BY ALL)
SELECT season, slug, capture_id, n_rows, poss_total, n_runs, n_attempts
FROM tried LEFT JOIN copies USING (season, slug)"""

STREAM_FETCH_HEALTH = f"""
SELECT to_timestamp((floor(epoch(fetched_at) / 900) - steps_back) * 900) AS window_start, season,
       count(*) AS n_captures, count(*) - count(html) AS n_lost,
       count(html) FILTER (NOT {HAS_TABLE}) AS n_no_table,
       (n_lost + n_no_table) / n_captures AS failure_rate
FROM captures, range(4) r(steps_back) GROUP BY window_start, season"""

STREAM_FAILURE_BURSTS = f"""
WITH failures AS (
    SELECT run_id, slug, fetched_at,
           epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (
               PARTITION BY run_id ORDER BY fetched_at) > 60000000 AS after_pause
    FROM captures WHERE NOT {HAS_TABLE}),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY run_id ORDER BY fetched_at) AS burst
    FROM failures)
SELECT run_id, min(fetched_at) AS first_at, max(fetched_at) AS last_at, count(*) AS n_failures,
       count(DISTINCT slug) AS n_players
FROM numbered GROUP BY run_id, burst HAVING count(*) >= 3"""

STREAM_UNCONFIRMED_PAGES = f"""
WITH {LOG_EVENT_CTES}
SELECT capture_id, run_id, season, slug, fetched_at FROM captures c
WHERE slug IS NOT NULL AND {HAS_TABLE} AND NOT EXISTS (
    SELECT 1 FROM log_events e
    WHERE kind = 'saved' AND e.run_id = c.run_id AND e.slug = c.slug
      AND epoch_us(logged_at) - epoch_us(fetched_at) BETWEEN 0 AND 60000000)"""

STREAM_DELIVERY_LAG = f"""
WITH {BATCH_CTES},
lags AS (SELECT *, (epoch_us(arrived_at) - epoch_us(saved_at)) / 1000000 AS secs FROM batches)
SELECT season, (saved_at AT TIME ZONE 'UTC')::DATE AS saved_date, count(*) AS n_batches,
       count(*) FILTER (len(entries) = 0) AS n_empty, count(*) FILTER (secs > 3600) AS n_late,
       sum(len(entries))::BIGINT AS n_entries, max(secs) AS max_lag_secs
FROM lags GROUP BY ALL"""
