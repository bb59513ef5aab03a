"""DuckDB reference SQL for the scraping queries."""

from helpside.plans.shared_sql import (
    HAS_TABLE,
    LINE_COLUMNS,
    LOG_EVENT_CTES,
    SAVED_PAGE_CTES,
    build_league_ctes,
)
from helpside.schemas import ROSTER_FILE_SCHEMA

_REFRESHED_CTES = f"""
latest_pages AS (
    SELECT * FROM usable QUALIFY row_number() OVER (
        PARTITION BY season, defender_slug ORDER BY fetched_at DESC, capture_id DESC) = 1),
latest_lines AS (
    SELECT {LINE_COLUMNS}, capture_id FROM latest_pages JOIN page_lines USING (capture_id, season)),
refreshed AS (
    SELECT * FROM latest_lines UNION ALL
    SELECT {LINE_COLUMNS}, NULL FROM raw_matchups
    ANTI JOIN latest_pages USING (season, defender_slug))"""

ALL_ADDRESSES = """
SELECT DISTINCT 'roster' AS kind, season, division_id AS page_id,
       'https://stats.example/stats/players/bio/?Season=' || season
       || '&SeasonType=Regular%20Season&Division=' || division_id AS url
FROM raw_roster
UNION ALL
SELECT DISTINCT 'defender', season, player_url,
       'https://stats.example/stats/player/' || player_url || '/head-to-head/?Season=' || season
       || '&SeasonType=Regular%20Season'
FROM raw_roster"""

HTML_TABLE_ROWS = f"WITH {SAVED_PAGE_CTES} SELECT * FROM table_rows"

HTML_ROSTER_RECORDS = f"""
WITH {SAVED_PAGE_CTES}
SELECT capture_id, row_no, season, division_id, status,
       {", ".join(f"CASE WHEN status = 'ok' THEN {name} END AS {name}" for name in ROSTER_FILE_SCHEMA)}
FROM roster_fields"""

HTML_MATCHUP_TABLE = f"WITH {SAVED_PAGE_CTES} SELECT * FROM page_lines"

FIRST_SUCCESSFUL_CAPTURE = f"""
WITH {SAVED_PAGE_CTES},
tried AS (
    SELECT run_id, season, slug, max(attempt) AS last_attempt,
           count(DISTINCT attempt) AS n_attempts
    FROM captures WHERE slug IS NOT NULL GROUP BY ALL)
SELECT run_id, season, slug,
       CASE WHEN capture_id IS NOT NULL THEN 'ok' WHEN last_attempt >= 10 THEN 'gave_up'
            ELSE 'open' END AS status,
       capture_id, attempt, n_attempts
FROM tried LEFT JOIN picks USING (run_id, season, slug)"""

PARTIAL_CAPTURE_AUDIT = f"""
WITH {SAVED_PAGE_CTES},
sizes AS (
    SELECT capture_id, season, slug, fetched_at,
           (SELECT count(*) FROM table_rows t
            WHERE t.capture_id = c.capture_id AND len(cells) > 0) AS n_rows,
           (SELECT count(*) FROM raw_matchups r
            WHERE r.season = c.season AND r.defender_slug = c.slug) AS n_stored
    FROM captures c WHERE slug IS NOT NULL AND {HAS_TABLE})
SELECT capture_id, season, slug, n_rows,
       greatest(max(n_rows) OVER (PARTITION BY season, slug), n_stored) AS best_rows,
       row_number() OVER (
           PARTITION BY season, slug ORDER BY fetched_at DESC, capture_id DESC) = 1 AS is_latest
FROM sizes QUALIFY n_rows < best_rows"""

FETCH_WORK_LIST = f"""
SELECT * FROM ({ALL_ADDRESSES}) a
WHERE kind = 'roster' OR NOT EXISTS (
    SELECT 1 FROM raw_matchups r WHERE r.season = a.season AND r.defender_slug = a.page_id)"""

REFETCH_WORK_LIST = f"""
WITH {SAVED_PAGE_CTES},
sizes AS (SELECT capture_id, count(*) AS n_shown FROM table_rows WHERE len(cells) > 0 GROUP BY ALL),
longest AS (
    SELECT season, slug, max(n_shown) AS n_shown FROM sizes JOIN captures USING (capture_id)
    GROUP BY season, slug),
files AS (SELECT season, defender_slug AS slug, count(*) AS n_rows FROM raw_matchups GROUP BY ALL)
SELECT season, slug, n_rows,
       CASE WHEN n_rows < n_shown THEN 'longer_copy' ELSE 'short' END AS reason,
       'https://stats.example/stats/player/' || slug || '/head-to-head/?Season=' || season
       || '&SeasonType=Regular%20Season' AS url
FROM files LEFT JOIN longest USING (season, slug) WHERE n_rows < n_shown OR n_rows < 50"""

ROSTER_CHANGE_FEED = f"""
WITH {SAVED_PAGE_CTES},
sides AS (
    SELECT side, season, division_id, player_url,
           list_sort(list(DISTINCT player)) AS player, list_sort(list(DISTINCT team)) AS team,
           list_sort(list(DISTINCT age)) AS age, list_sort(list(DISTINCT height)) AS height,
           list_sort(list(DISTINCT weight)) AS weight
    FROM (SELECT 'old' AS side, * FROM raw_roster
          UNION ALL BY NAME SELECT 'new' AS side, * FROM roster_store)
    GROUP BY side, season, division_id, player_url)
SELECT season, division_id, player_url,
       CASE WHEN o.side IS NULL THEN 'insert' WHEN n.side IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       CASE WHEN change_type = 'update' THEN concat_ws(',',
           CASE WHEN o.player IS DISTINCT FROM n.player THEN 'player' END,
           CASE WHEN o.team IS DISTINCT FROM n.team THEN 'team' END,
           CASE WHEN o.age IS DISTINCT FROM n.age THEN 'age' END,
           CASE WHEN o.height IS DISTINCT FROM n.height THEN 'height' END,
           CASE WHEN o.weight IS DISTINCT FROM n.weight THEN 'weight' END) END AS changed_fields
FROM (FROM sides WHERE side = 'old') o
FULL JOIN (FROM sides WHERE side = 'new') n USING (season, division_id, player_url)
WHERE changed_fields IS DISTINCT FROM ''"""

INGEST_ROSTER_PAGES = f"WITH {SAVED_PAGE_CTES} SELECT * FROM roster_store"

SINK_RAW_ROSTER = f"WITH {SAVED_PAGE_CTES} SELECT * FROM new_rosters"

INGEST_CAPTURES = (
    f"WITH {SAVED_PAGE_CTES}, {_REFRESHED_CTES} SELECT * FROM latest_lines"
)

INGEST_FULL_REFRESH = (
    f"WITH {SAVED_PAGE_CTES}, {_REFRESHED_CTES} SELECT * FROM refreshed"
)

INGEST_RESUME = f"""
WITH {SAVED_PAGE_CTES},
added AS (
    SELECT * FROM usable ANTI JOIN raw_matchups USING (season, defender_slug)
    QUALIFY row_number() OVER (
        PARTITION BY season, defender_slug ORDER BY fetched_at, capture_id) = 1)
SELECT {LINE_COLUMNS}, capture_id FROM added JOIN page_lines USING (capture_id, season)
UNION ALL SELECT {LINE_COLUMNS}, NULL FROM raw_matchups"""

REPLAY_SCRAPE_RUNS = f"""
WITH {SAVED_PAGE_CTES},
initial AS (
    SELECT season, defender_slug, count(*) AS n_rows, coalesce(sum(poss), 0)::DOUBLE AS poss_total
    FROM raw_matchups GROUP BY ALL),
written AS (
    SELECT u.* FROM usable u
    LEFT JOIN initial USING (season, defender_slug) LEFT JOIN scrape_runs USING (run_id)
    QUALIFY from_scratch OR (n_rows IS NULL AND row_number() OVER (
        PARTITION BY u.season, defender_slug ORDER BY fetched_at, capture_id) = 1)),
last_written AS (
    SELECT season, defender_slug, capture_id, run_id,
           count(*) OVER (PARTITION BY season, defender_slug) AS n_writes
    FROM written QUALIFY row_number() OVER (
        PARTITION BY season, defender_slug ORDER BY fetched_at DESC, capture_id DESC) = 1)
SELECT w.*, count(*) AS n_rows, coalesce(sum(poss), 0)::DOUBLE AS poss_total
FROM last_written w JOIN page_lines USING (capture_id) GROUP BY ALL
UNION ALL
SELECT season, defender_slug, NULL, NULL, 0, n_rows, poss_total
FROM initial ANTI JOIN last_written USING (season, defender_slug)"""

PAGES_TO_DEFENDER_STATS = f"""
WITH {SAVED_PAGE_CTES}, {_REFRESHED_CTES},
listed AS (SELECT * EXCLUDE (capture_id) FROM roster_store),
{build_league_ctes("listed", "refreshed")}
SELECT * FROM stats"""

PARSE_SCRAPE_LOGS = f"WITH {LOG_EVENT_CTES} SELECT * FROM log_events"

SCRAPE_RUN_SUMMARY = f"""
WITH {LOG_EVENT_CTES}
SELECT run_id, season, from_scratch,
       arg_min(n_rows, line_no) FILTER (kind = 'roster') AS roster_rows,
       count(*) FILTER (kind = 'saved') AS n_saved,
       count(*) FILTER (kind = 'skipped') AS n_skipped,
       count(*) FILTER (kind = 'error') AS n_errors,
       count(*) FILTER (kind = 'gave_up') AS n_gave_up,
       coalesce(sum(n_rows) FILTER (kind = 'saved'), 0)::BIGINT AS rows_saved,
       coalesce(n_saved + n_skipped + n_gave_up >= roster_rows, false) AS finished,
       (epoch_ms(max(logged_at)) - epoch_ms(min(logged_at))) / 1000 AS elapsed_secs,
       rows_saved / nullif(elapsed_secs, 0) AS rows_per_sec
FROM scrape_runs LEFT JOIN log_events USING (run_id) GROUP BY run_id, season, from_scratch"""

ROSTER_PAGE_AUDIT = f"""
WITH {SAVED_PAGE_CTES},
counted AS (
    SELECT *, (SELECT count(*) FROM records r WHERE r.capture_id = c.capture_id) AS n_records,
           (SELECT count(*) FROM roster_fields r WHERE r.capture_id = c.capture_id) AS n_rows
    FROM captures c WHERE slug IS NULL)
SELECT capture_id, run_id, season, division_id,
       CASE WHEN html IS NULL THEN 'no_html' WHEN NOT {HAS_TABLE} THEN 'no_table'
            WHEN n_records = 0 THEN 'no_records' ELSE 'ok' END AS status,
       n_records, n_rows - n_records AS n_dropped,
       capture_id IN (SELECT capture_id FROM new_rosters) AS is_applied,
       CASE WHEN bool_or(n_records > 0) OVER (PARTITION BY season, division_id) THEN 'refreshed'
            WHEN is_stored THEN 'kept' ELSE 'missing' END AS roster_state
FROM counted LEFT JOIN (SELECT DISTINCT season, division_id, true AS is_stored FROM raw_roster)
    USING (season, division_id)"""

SCRAPE_ERROR_CAUSES = f"""
WITH RECURSIVE {LOG_EVENT_CTES},
pieces(run_id, line_no, piece_no, piece) AS (
    SELECT run_id, line_no, line_no, trim(detail, ' ') FROM log_events WHERE kind = 'error'
    UNION
    SELECT p.run_id, p.line_no, l.line_no, trim(log_line, ' ')
    FROM pieces p JOIN scrape_logs l ON l.run_id = p.run_id AND l.line_no = piece_no + 1
    WHERE NOT regexp_matches(log_line, '^(INFO|ERROR)')),
texts AS (
    SELECT run_id, line_no,
           coalesce(string_agg(nullif(piece, ''), ' ' ORDER BY piece_no), '') AS whole
    FROM pieces GROUP BY ALL),
costed AS (
    SELECT *, epoch_ms(logged_at) - lag(epoch_ms(logged_at) IGNORE NULLS) OVER (
                  PARTITION BY run_id ORDER BY line_no) AS cost_ms,
           max(line_no) FILTER (kind = 'saved') OVER (PARTITION BY run_id, player) AS last_save
    FROM log_events)
SELECT epoch_ms(epoch_ms(logged_at))::DATE AS error_date,
       regexp_replace(whole, '[0-9]+', '#', 'g') AS cause, count(*) AS n_errors,
       count(DISTINCT run_id) AS n_runs, count(*) FILTER (last_save > line_no) AS n_recovered,
       sum(greatest(cost_ms, 0)) / 1000 AS lost_secs
FROM costed JOIN texts USING (run_id, line_no) GROUP BY error_date, cause"""
