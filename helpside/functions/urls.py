"""URLs of the regular-season pages for a fetcher to download."""

from pyspark.sql import Column
from pyspark.sql.functions import format_string, lit

_ROSTER_URL_TEMPLATE = (
    "%s/stats/players/bio/?Season=%s&SeasonType=Regular%%20Season&Division=%s"
)
_DEFENDER_URL_TEMPLATE = (
    "%s/stats/player/%s/head-to-head/?Season=%s&SeasonType=Regular%%20Season"
)


def roster_url(base_url: str, season_col: str, division_id_col: str) -> Column:
    """Build the URL of the page that lists a division's players."""
    return format_string(
        _ROSTER_URL_TEMPLATE, lit(base_url), season_col, division_id_col
    )


def defender_url(base_url: str, season_col: str, slug_col: str) -> Column:
    """Build the URL of the page that lists a defender's matchups."""
    return format_string(_DEFENDER_URL_TEMPLATE, lit(base_url), slug_col, season_col)
