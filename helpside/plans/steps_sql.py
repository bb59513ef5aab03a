"""DuckDB reference queries for the individual pipeline steps."""

from helpside.plans.scraping_sql import ALL_ADDRESSES
from helpside.plans.shared_sql import (
    BAND_FREQ_COLUMNS,
    BAND_POSS_COLUMNS,
    CSV_FOLDER_CTES,
    LEAGUE_CTES,
    LINE_COLUMNS,
    MATCHUP_COLUMNS,
    SAVED_PAGE_CTES,
    band,
)

_PAIR_KEY_COLUMNS = "season, defense_player, offense_player"


def _select_from_defenders(columns: str) -> str:
    return f"WITH {LEAGUE_CTES} SELECT season, defense_player, {columns} FROM defenders"


def _select_from_roster_fields(columns: str) -> str:
    return f"WITH {SAVED_PAGE_CTES} SELECT capture_id, row_no, {columns} FROM roster_fields"


CELL_TEXT = f"""
WITH {SAVED_PAGE_CTES}
SELECT capture_id, row_no, generate_subscripts(cells, 1)::INT - 1 AS position, unnest(cells) AS text
FROM table_rows"""

CELL_LINKS = f"""
WITH {SAVED_PAGE_CTES}
SELECT capture_id, row_no, generate_subscripts(cell_values, 1)::INT - 1 AS position,
       unnest(cell_values) AS value
FROM table_rows"""

SLUG_FROM_HREF = _select_from_roster_fields(
    "cell_values[1] AS player_url_text, player_url"
)

HEIGHT_TO_INCHES = _select_from_roster_fields("cell_values[7] AS height_text, height")

PARSE_INTEGER_FIELDS = _select_from_roster_fields(
    "cell_values[6] AS age_text, cell_values[8] AS weight_text, age, weight"
)

DROP_MALFORMED_ROSTER_ROWS = f"""
WITH {SAVED_PAGE_CTES}
SELECT capture_id, row_no, player_url, player, team, age, height, weight, season, division_id
FROM records"""

TAG_DEFENDER = f"""
WITH {SAVED_PAGE_CTES}
SELECT capture_id, row_no, {LINE_COLUMNS} FROM usable JOIN page_lines USING (capture_id, season)"""

PENDING_PLAYERS = """
SELECT season, player_url AS slug FROM raw_roster
EXCEPT SELECT season, defender_slug FROM raw_matchups"""

PAGE_URLS = ALL_ADDRESSES

TAG_SEASON = (
    f"WITH {CSV_FOLDER_CTES} SELECT file_path, season, kind, defender_slug FROM files"
)

RENAME_COLUMNS = """
SELECT player_url AS slug, player, team, age, height AS height_in, weight AS weight_lb, season,
       division_id
FROM raw_roster"""

SELECT_COLUMNS = f"WITH {LEAGUE_CTES} SELECT * FROM players"

CLOCK_TO_SECONDS = (
    f"WITH {LEAGUE_CTES} SELECT {_PAIR_KEY_COLUMNS}, matchup_min, secs FROM matchups"
)

TWO_POINT_SPLIT = f"WITH {LEAGUE_CTES} SELECT {_PAIR_KEY_COLUMNS}, fgm, fga, fg3m, fg3a, fg2m, fg2a FROM matchups"

FILTER_POSITIVE_POSS = (
    f"WITH {LEAGUE_CTES} SELECT {MATCHUP_COLUMNS} FROM matchups WHERE poss > 0"
)

HEIGHT_BAND = f"""
WITH {LEAGUE_CTES} SELECT season, player, height_in, {band("height_in")} AS height_band FROM players"""

ADJUSTED_USAGE = f"""
WITH {LEAGUE_CTES}
SELECT *, (fg2a + fg3a + tov + 0.44::DOUBLE * fta) / sqrt(nullif(poss, 0)) AS adj_usg
FROM offense"""

JOIN_ROSTER_OFFENSE = f"""
WITH {LEAGUE_CTES}
SELECT * FROM (SELECT * RENAME (offense_player AS player) FROM offense)
JOIN players USING (season, player)"""

JOIN_OFFENSE_SIZE = f"""
WITH {LEAGUE_CTES} SELECT season, player, adj_usg, height_in, weight_lb FROM attackers"""

JOIN_MATCHUP_OPPONENT = f"""
WITH {LEAGUE_CTES} SELECT {_PAIR_KEY_COLUMNS}, poss, adj_usg, height_in, weight_lb FROM with_attacker"""

DEFENSE_POSSESSIONS = f"WITH {LEAGUE_CTES} SELECT * FROM defense"

JOIN_ROSTER_DEFENSE = f"""
WITH {LEAGUE_CTES}
SELECT * FROM (SELECT * RENAME (defense_player AS player) FROM defense)
JOIN players USING (season, player)"""

MATCHED_POSSESSIONS = _select_from_defenders("poss_matched")

BAND_POSSESSIONS = _select_from_defenders(BAND_POSS_COLUMNS)

BAND_FREQUENCIES = _select_from_defenders(BAND_FREQ_COLUMNS)

JOIN_BAND_METRICS = _select_from_defenders(
    f"{BAND_POSS_COLUMNS}, poss_matched, {BAND_FREQ_COLUMNS}"
)

VERSATILITY_ENTROPY = _select_from_defenders("entropy")

WEIGHTED_OPPONENT_USAGE = _select_from_defenders("opp_usage")

WEIGHTED_OPPONENT_HEIGHT = _select_from_defenders("height")

WEIGHTED_OPPONENT_WEIGHT = _select_from_defenders("weight")

MASK_SMALL_SAMPLE = _select_from_defenders(
    """poss_matched, CASE WHEN poss_matched >= 100 THEN opp_usage END AS opp_usage,
    CASE WHEN poss_matched >= 100 THEN entropy END AS entropy"""
)

DROP_COLUMNS = f"WITH {LEAGUE_CTES} SELECT * EXCLUDE (opp_usage, entropy) FROM ranked"

JOIN_DEFENDER_METRICS = f"WITH {LEAGUE_CTES} SELECT * FROM profiles"
