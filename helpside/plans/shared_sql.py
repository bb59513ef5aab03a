"""Shared DuckDB SQL expressions and CTEs for the reference queries.

These implement the definitions as directly as possible, using full-season windows and all-pairs
joins, so that they share no optimizations with the Spark code they validate.
"""

from helpside.schemas import (
    DEFENDER_FILE_FIELDS,
    DEFENDER_ROW_SCHEMA,
    MATCHUPS_SCHEMA,
    PAGE_FIELDS,
    ROSTER_FILE_FIELDS,
    STATS_SCHEMA,
    Field,
)

LINE_COLUMNS = ", ".join(DEFENDER_ROW_SCHEMA)
MATCHUP_COLUMNS = ", ".join(MATCHUPS_SCHEMA)
PLAYER_COLUMNS = "player, player_url AS slug, season, team, age, height AS height_in, weight AS weight_lb"
BAND_POSS_COLUMNS = "poss_lte75, poss_lte78, poss_lte81, poss_gte82"
BAND_FREQ_COLUMNS = "freq_lte75, freq_lte78, freq_lte81, freq_gte82"

HAS_TABLE = r"coalesce(regexp_matches(html, '(?i)<table[\s>]'), false)"
SECS = """CASE WHEN regexp_full_match(matchup_min, '(?s) *[0-9]{1,9} *: *[0-9]{1,9} *(:.*)?')
    THEN 60 * split_part(matchup_min, ':', 1)::BIGINT + split_part(matchup_min, ':', 2)::BIGINT
    END"""
ENTROPY = """-(freq_lte75 * ln(freq_lte75 + 0.0001) + freq_lte78 * ln(freq_lte78 + 0.0001)
    + freq_lte81 * ln(freq_lte81 + 0.0001) + freq_gte82 * ln(freq_gte82 + 0.0001))"""
BAND_SUMS = """
    coalesce(sum(poss) FILTER (height_in <= 75), 0)::DOUBLE AS poss_lte75,
    coalesce(sum(poss) FILTER (height_in BETWEEN 76 AND 78), 0)::DOUBLE AS poss_lte78,
    coalesce(sum(poss) FILTER (height_in BETWEEN 79 AND 81), 0)::DOUBLE AS poss_lte81,
    coalesce(sum(poss) FILTER (height_in >= 82), 0)::DOUBLE AS poss_gte82"""
BAND_SHARES = """
    poss_lte75 / poss_matched AS freq_lte75, poss_lte78 / poss_matched AS freq_lte78,
    poss_lte81 / poss_matched AS freq_lte81, poss_gte82 / poss_matched AS freq_gte82"""


def band(height_column: str) -> str:
    """Return a CASE expression that maps a height column to its height band."""
    return f"""CASE WHEN {height_column} <= 75 THEN 'lte75' WHEN {height_column} <= 78 THEN 'lte78'
        WHEN {height_column} <= 81 THEN 'lte81' WHEN {height_column} >= 82 THEN 'gte82' END"""


def sums(*columns: str) -> str:
    """Return a BIGINT sum expression for each column, coalescing null sums to 0."""
    return ", ".join(
        f"coalesce(sum({column}), 0)::BIGINT AS {column}" for column in columns
    )


def percentile(
    score: str, partition_by: str = "season", among: str = "poss_matched >= 100"
) -> str:
    """Return percentile rank SQL: the rounded score's average rank divided by the ranked row count."""
    window_spec = f"PARTITION BY {partition_by}, {among}"
    return f"""CASE WHEN {among} THEN
        (rank() OVER ({window_spec} ORDER BY round({score}, 9))
         + (count(*) OVER ({window_spec}, round({score}, 9)) - 1) / 2) / count(*) OVER ({window_spec}) END"""


def build_league_ctes(
    roster_table: str = "raw_roster", rows: str = "raw_matchups"
) -> str:
    """Build the CTEs for every pipeline stage from the raw tables to ``stats``."""
    return f"""
players AS (
    SELECT {PLAYER_COLUMNS} FROM (SELECT DISTINCT * FROM {roster_table}) WHERE player IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY season, player) = 1),
matchups AS (SELECT *, {SECS} AS secs, fgm - fg3m AS fg2m, fga - fg3a AS fg2a FROM {rows}),
offense AS (
    SELECT season, offense_player, {sums("secs")}, coalesce(sum(poss), 0)::DOUBLE AS poss,
           {sums("fg2m", "fg2a", "fg3m", "fg3a", "ftm", "fta", "ast", "tov")}
    FROM matchups WHERE offense_player IS NOT NULL GROUP BY season, offense_player),
attackers AS (
    SELECT p.season, player, team, poss, fg2a + fg3a + tov + 0.44::DOUBLE * fta AS plays,
           CASE WHEN poss > 0 THEN plays / sqrt(poss) END AS adj_usg, height_in, weight_lb
    FROM offense o JOIN players p ON p.season = o.season AND player = offense_player),
with_attacker AS (
    SELECT m.*, adj_usg, height_in, weight_lb
    FROM matchups m JOIN attackers a ON a.season = m.season AND player = offense_player),
matched AS (SELECT * FROM with_attacker WHERE poss > 0 AND defense_player IS NOT NULL),
defense AS (
    SELECT season, defense_player, coalesce(sum(poss), 0)::DOUBLE AS poss_total
    FROM matchups WHERE defense_player IS NOT NULL GROUP BY season, defense_player),
faced AS (
    SELECT season, defense_player, sum(poss)::DOUBLE AS poss_matched, {BAND_SUMS},
           sum(adj_usg * poss) / sum(poss) AS opp_usage,
           CASE WHEN count(height_in) = count(*)
                THEN sum(height_in * poss) / sum(poss) END::DOUBLE AS height,
           CASE WHEN count(weight_lb) = count(*)
                THEN sum(weight_lb * poss) / sum(poss) END::DOUBLE AS weight
    FROM matched GROUP BY season, defense_player),
defenders AS (
    SELECT *, {BAND_SHARES}, {ENTROPY} AS entropy
    FROM defense JOIN faced USING (season, defense_player)),
ranked AS (
    SELECT *, {percentile("opp_usage")} AS adj_usg_rank,
           {percentile("entropy")} AS versatility_score_rank
    FROM defenders),
profiles AS (
    SELECT * FROM (SELECT * RENAME (defense_player AS player) FROM ranked)
    JOIN players USING (season, player)),
stats AS (SELECT {", ".join(STATS_SCHEMA)} FROM profiles)"""


LEAGUE_CTES = build_league_ctes()


def _try_cast_sql(expr: str, dtype: str) -> str:
    if dtype == "string":
        return expr
    scale_checks = {
        "double": "true",
        "decimal(12,1)": rf"NOT regexp_matches({expr}, '\.[0-9]0*[1-9]')",
    }
    scale_check = scale_checks.get(dtype, rf"NOT regexp_matches({expr}, '\.0*[1-9]')")
    return rf"""CASE WHEN regexp_full_match({expr}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
        AND {scale_check} THEN TRY_CAST(trim({expr}, ' ') AS {dtype}) END"""


def _build_csv_ctes(kind: str, fields: tuple[Field, ...]) -> str:
    raw_exprs = {
        f: f"nullif(fields[list_position(header, '{f.header}')], '')" for f in fields
    }
    return f"""
{kind}_files AS (
    SELECT *, list_bool_and([len(list_filter(header, lambda name: name = wanted)) = 1
                             FOR wanted IN {[f.header for f in fields]}]) AS accepted
    FROM split_files WHERE kind = '{kind}'),
{kind}_lines AS (
    SELECT file_path, season, defender_slug,
           {", ".join(f"{_try_cast_sql(raw_exprs[f], f.dtype)} AS {f.name}" for f in fields)},
           len(fields) = len(header)
           {" ".join(f"AND ({raw_exprs[f]} IS NULL OR {f.name} IS NOT NULL)" for f in fields)} AS good
    FROM (SELECT * EXCLUDE (lines), unnest(lines[2:]) AS fields
          FROM {kind}_files WHERE accepted))"""


CSV_FOLDER_CTES = rf"""
files AS (
    SELECT *, string_split(file_path, '/')[-1] AS file_name,
           string_split(file_path, '/')[-2] AS season,
           CASE WHEN file_name = 'list.csv' THEN 'roster'
                WHEN regexp_full_match(file_name, '[0-9]{{1,18}}\.csv') THEN 'defender'
                ELSE 'stray' END AS kind,
           CASE WHEN kind = 'defender' THEN file_name[:-5]::BIGINT END AS defender_slug
    FROM csv_files),
split_files AS (
    SELECT file_path, season, kind, defender_slug,
           [[CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
             FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
            FOR line IN regexp_split_to_array(regexp_replace(file_text, '^\x{{FEFF}}', ''), '\r?\n')
            IF line <> ''] AS lines,
           lines[1] AS header
    FROM files),
{_build_csv_ctes("roster", ROSTER_FILE_FIELDS)},
{_build_csv_ctes("defender", DEFENDER_FILE_FIELDS)}"""


def _parse_digits_sql(expr: str, max_digits: int, dtype: str = "INT") -> str:
    return f"""CASE WHEN regexp_full_match({expr}, ' *[0-9]{{1,{max_digits}}} *')
        THEN trim({expr})::{dtype} END"""


def _page_column_sql(field: Field) -> str:
    header = (
        "MATCHUP" if field.name == "offense_player" else field.header.replace(" ", "")
    )
    cell_expr = f"cells[list_position(headers, '{header}')]"
    return f"{_try_cast_sql(cell_expr, field.dtype)} AS {field.name}"


_WHITESPACE_PATTERN = r"[\pZ\t-\r\x{85}]"
_ENTITY_OR_TEXT_PATTERN = "&(?:amp|lt|gt|quot|nbsp|#[0-9]+|#[xX][0-9a-fA-F]+);|[^&]+|&"

SAVED_PAGE_CTES = rf"""
page_rows AS (
    SELECT capture_id, generate_subscripts(trs, 1)::INT AS row_no, unnest(trs) AS tr
    FROM (SELECT capture_id,
                 regexp_extract_all(regexp_extract(html, '(?is)<table[\s>].*?</table\s*>'),
                                    '(?is)<tr[\s>].*?</tr\s*>') AS trs
          FROM captures)),
raw_cells AS (
    SELECT capture_id, row_no, generate_subscripts(found, 1) AS cell_no, unnest(found) AS cell
    FROM (SELECT *, regexp_extract_all(tr, '(?is)<t[dh][\s>].*?</t[dh]\s*>') AS found
          FROM page_rows)),
decoded_cells AS (
    SELECT *, [array_to_string(
        [CASE WHEN token = '&amp;' THEN '&' WHEN token = '&lt;' THEN '<'
              WHEN token = '&gt;' THEN '>' WHEN token = '&quot;' THEN '"'
              WHEN token = '&nbsp;' THEN chr(160)
              WHEN token ILIKE '&#x%' THEN chr(('0x' || token[4:-2])::INT)
              WHEN token LIKE '&#%' THEN chr(token[3:-2]::INT) ELSE token END
         FOR token IN regexp_extract_all(piece, '{_ENTITY_OR_TEXT_PATTERN}')], '')
        FOR piece IN regexp_split_to_array(cell, '<[^>]*>') IF piece <> ''] AS pieces
    FROM raw_cells),
page_cells AS (
    SELECT capture_id, row_no, cell_no, cell ILIKE '<td%' AS is_data,
           nullif(array_to_string(
               [regexp_replace(piece, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g') FOR piece IN pieces
                IF NOT regexp_full_match(piece, '{_WHITESPACE_PATTERN}*')], ' '), '') AS content,
           regexp_extract(cell, '(?is)<a(\s[^>]*)?>') AS link,
           regexp_extract_all(link, '(?i)\shref="([^"]*)"', 1)[1] AS href
    FROM decoded_cells),
table_rows AS (
    SELECT capture_id, row_no,
           coalesce(list(content ORDER BY cell_no) FILTER (is_data), []) AS cells,
           coalesce(flatten(list(CASE WHEN link <> '' THEN [href, content] ELSE [content] END
                                 ORDER BY cell_no) FILTER (is_data)), []) AS cell_values
    FROM page_rows LEFT JOIN page_cells USING (capture_id, row_no) GROUP BY capture_id, row_no),
roster_fields AS (
    SELECT capture_id, row_no, season, division_id, run_id, fetched_at, cell_values,
           {_parse_digits_sql("string_split(cell_values[1], '/')[-2]", 18, "BIGINT")} AS player_url,
           cell_values[2] AS player, cell_values[4] AS team, {_parse_digits_sql("cell_values[6]", 6)} AS age,
           12 * {_parse_digits_sql("string_split(cell_values[7], '-')[1]", 6)}
              + {_parse_digits_sql("string_split(cell_values[7], '-')[2]", 6)} AS height,
           {_parse_digits_sql("cell_values[8]", 6)} AS weight,
           CASE WHEN len(cell_values) < 8 THEN 'short_row' WHEN player_url IS NULL THEN 'bad_link'
                WHEN age IS NULL THEN 'bad_age' WHEN height IS NULL THEN 'bad_height'
                WHEN weight IS NULL THEN 'bad_weight' ELSE 'ok' END AS status
    FROM table_rows JOIN captures USING (capture_id) WHERE slug IS NULL AND len(cells) > 0),
records AS (SELECT * FROM roster_fields WHERE status = 'ok'),
new_rosters AS (
    SELECT player_url, player, team, age, height, weight, season, division_id, capture_id
    FROM records QUALIFY rank() OVER (
        PARTITION BY season, division_id ORDER BY fetched_at DESC, capture_id DESC) = 1),
roster_store AS (
    SELECT * FROM new_rosters UNION ALL BY NAME
    SELECT * FROM raw_roster ANTI JOIN new_rosters USING (season, division_id)),
page_headers AS (
    SELECT capture_id, list(regexp_replace(coalesce(content, ''), '{_WHITESPACE_PATTERN}', '', 'g')
                            ORDER BY row_no, cell_no) AS headers
    FROM page_cells WHERE NOT is_data GROUP BY capture_id),
page_lines AS (
    SELECT capture_id, row_no, season, slug, {", ".join(map(_page_column_sql, PAGE_FIELDS))}
    FROM table_rows JOIN page_headers USING (capture_id) JOIN captures USING (capture_id)
    WHERE slug IS NOT NULL AND list_contains(headers, 'MATCHUP')
      AND list_unique(headers) = len(headers) AND len(cells) = len(headers)),
picks AS (
    SELECT capture_id, run_id, season, slug, attempt, fetched_at FROM captures
    WHERE slug IS NOT NULL AND attempt <= 10 AND {HAS_TABLE}
    QUALIFY row_number() OVER (PARTITION BY run_id, season, slug ORDER BY attempt, capture_id) = 1),
usable AS (
    SELECT p.capture_id, p.run_id, p.season, p.slug AS defender_slug, p.fetched_at,
           r.player AS defense_player
    FROM picks p
    JOIN records r ON r.run_id = p.run_id AND r.season = p.season AND r.player_url = p.slug
    WHERE p.capture_id IN (SELECT capture_id FROM page_lines)
    QUALIFY row_number() OVER (PARTITION BY p.capture_id ORDER BY r.capture_id, r.row_no) = 1)"""

BATCH_CTES = f"""
batches AS (SELECT DISTINCT ON (batch_id) * FROM matchup_batches),
batch_lines AS (
    SELECT {LINE_COLUMNS}, saved_at, batch_id, entry_no
    FROM (SELECT * EXCLUDE (entries), generate_subscripts(entries, 1)::INT AS entry_no,
                 unnest(entries, recursive := true)
          FROM batches)),
newest_lines AS (
    SELECT * FROM batch_lines QUALIFY rank() OVER (
        PARTITION BY season, defender_slug ORDER BY saved_at DESC, batch_id DESC) = 1),
applied AS (
    SELECT * EXCLUDE (entry_no) FROM newest_lines n WHERE NOT EXISTS (
        SELECT 1 FROM raw_matchups r
        WHERE r.season = n.season AND r.defender_slug = n.defender_slug
          AND r.saved_at >= n.saved_at)),
merged AS (
    SELECT * FROM applied UNION ALL BY NAME
    SELECT * FROM raw_matchups ANTI JOIN applied USING (season, defender_slug))"""

_NUMBER_PATTERN = "[0-9]{1,18}"
_LOG_LINE_PATTERN = (
    r"(?s)^(INFO|ERROR) : (\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}) : (.*)$"
)
_ROSTER_MESSAGE_PATTERN = rf"^Bio = \(({_NUMBER_PATTERN}), {_NUMBER_PATTERN}\)$"
_SAVED_MESSAGE_PATTERN = rf"(?s)^SUCCESS : (.+) = \(({_NUMBER_PATTERN}), {_NUMBER_PATTERN}\)(?: = ({_NUMBER_PATTERN})\.csv)?$"
_SKIPPED_MESSAGE_PATTERN = (
    rf"(?s)^SUCCESS : (.+) - ({_NUMBER_PATTERN})\.csv already exists$"
)
_ERROR_MESSAGE_PATTERN = "(?s)^(.+?) = (.+)$"

LOG_EVENT_CTES = f"""
log_lines AS (
    SELECT run_id, line_no,
           try_strptime(regexp_extract(log_line, '{_LOG_LINE_PATTERN}', 2), '%Y-%m-%d %H:%M:%S,%g')
               AT TIME ZONE 'UTC' AS logged_at,
           CASE WHEN logged_at IS NOT NULL THEN split_part(log_line, ' ', 1) END AS level,
           regexp_extract(log_line, '{_LOG_LINE_PATTERN}', 3) AS message,
           CASE WHEN logged_at IS NULL THEN 'unparsed'
                WHEN regexp_matches(message, '{_ROSTER_MESSAGE_PATTERN}') THEN 'roster'
                WHEN regexp_matches(message, '{_SAVED_MESSAGE_PATTERN}') THEN 'saved'
                WHEN regexp_matches(message, '{_SKIPPED_MESSAGE_PATTERN}') THEN 'skipped'
                WHEN message = 'Trying again...' THEN 'retry'
                WHEN message LIKE 'Unable to parse _%' THEN 'gave_up'
                WHEN level = 'ERROR' AND regexp_matches(message, '{_ERROR_MESSAGE_PATTERN}') THEN 'error'
                ELSE 'other' END AS kind
    FROM (SELECT DISTINCT * FROM scrape_logs)),
log_events AS (
    SELECT run_id, line_no, level, logged_at, kind,
           CASE kind WHEN 'saved' THEN regexp_extract(message, '{_SAVED_MESSAGE_PATTERN}', 1)
                     WHEN 'skipped' THEN regexp_extract(message, '{_SKIPPED_MESSAGE_PATTERN}', 1)
                     WHEN 'gave_up' THEN message[17:]
                     WHEN 'error' THEN regexp_extract(message, '{_ERROR_MESSAGE_PATTERN}', 1) END AS player,
           CASE kind WHEN 'saved' THEN nullif(regexp_extract(message, '{_SAVED_MESSAGE_PATTERN}', 3), '')
                     WHEN 'skipped' THEN regexp_extract(message, '{_SKIPPED_MESSAGE_PATTERN}', 2)
                     END::BIGINT AS slug,
           CASE kind WHEN 'roster' THEN regexp_extract(message, '{_ROSTER_MESSAGE_PATTERN}', 1)
                     WHEN 'saved' THEN regexp_extract(message, '{_SAVED_MESSAGE_PATTERN}', 2)
                     END::BIGINT AS n_rows,
           CASE kind WHEN 'error' THEN regexp_extract(message, '{_ERROR_MESSAGE_PATTERN}', 2) END AS detail
    FROM log_lines)"""
