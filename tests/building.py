"""Builders for small test input tables. All names, statistics and pages are synthetic."""

import csv
import io
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from html import escape
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from helpside.operators.league import League
from helpside.rules import DEFAULT_RULES, Rules
from helpside.schemas import (
    DEFENDER_FILE_FIELDS,
    PAGE_SCHEMA,
    PAGE_FIELDS,
    ROSTER_FILE_FIELDS,
    Field,
)
from helpside.sources.inputs import INPUT_TABLES

SEASON = "2001-02"
NEXT_SEASON = "2002-03"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "decimal(12,1)": pa.decimal128(12, 1),
    "timestamp": pa.timestamp("us", "UTC"),
}
_ENTRIES_ARROW_TYPE = pa.list_(
    pa.struct([(name, _ARROW_TYPES[dtype]) for name, dtype in PAGE_SCHEMA.items()])
)


def at(seconds: float) -> datetime:
    return datetime(2011, 11, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def make_roster_row(
    player: str | None, slug: int, height: int | None = 78, **overrides
) -> dict:
    defaults = {
        "team": "AAA",
        "age": 25,
        "weight": 200,
        "season": SEASON,
        "division_id": 1,
    }
    return {
        **defaults,
        "player_url": slug,
        "player": player,
        "height": height,
        **overrides,
    }


def entry(attacker: str | None, poss: float | None = 1.0, **overrides) -> dict:
    defaults = {
        name: 0.0 if dtype == "double" else 0 for name, dtype in PAGE_SCHEMA.items()
    }
    decimal_poss = None if poss is None else Decimal(f"{poss:.1f}")
    return {
        **defaults,
        "offense_player": attacker,
        "matchup_min": "1:00",
        "poss": decimal_poss,
        **overrides,
    }


def make_matchup_row(
    attacker: str | None, defender: str | None, poss: float | None = 1, **overrides
) -> dict:
    defaults = {
        "season": SEASON,
        "defender_slug": 1,
        "defense_player": defender,
        "saved_at": at(0),
    }
    return {**defaults, **entry(attacker, poss, **overrides)}


def batch(
    batch_id: int, slug: int, saved_secs: float, entries: Sequence[dict], **overrides
) -> dict:
    return {
        "batch_id": batch_id,
        "defender_slug": slug,
        "season": SEASON,
        "defense_player": f"Defender {slug}",
        "saved_at": at(saved_secs),
        "arrived_at": at(saved_secs + 1),
        "entries": list(entries),
        **overrides,
    }


def capture(capture_id: int, slug: int | None, html: str | None, **overrides) -> dict:
    return {
        "capture_id": capture_id,
        "run_id": 1,
        "division_id": 1,
        "season": SEASON,
        "slug": slug,
        "attempt": 1,
        "url": "https://stats.example/",
        "html": html,
        "fetched_at": at(capture_id),
        **overrides,
    }


def make_raw_file_row(path: str, text: str) -> dict:
    return {"file_path": path, "file_text": text, "modified_at": at(0)}


def log_line(
    line_no: int, seconds: float, message: str, level: str = "INFO", **overrides
) -> dict:
    timestamp = f"{at(seconds):%Y-%m-%d %H:%M:%S,%f}"[:-3]
    return {
        "run_id": 1,
        "line_no": line_no,
        "log_line": f"{level} : {timestamp} : {message}",
        **overrides,
    }


def render_html_table(headers: Sequence[str], rows: Iterable[Sequence[object]]) -> str:
    def render_row(tag: str, cells: Sequence[object]) -> str:
        return f"<tr>{''.join(f'<{tag}>{cell}</{tag}>' for cell in cells)}</tr>\n"

    body = "".join(render_row("td", cells) for cells in rows)
    return f"<p>Figures</p><table><thead>{render_row('th', headers)}</thead><tbody>{body}</tbody></table>"


def _format_cell(value: object) -> str:
    return "" if value is None else escape(str(value))


def roster_cells(player: dict) -> list[str]:
    height = player["height"] and "{}-{}".format(*divmod(player["height"], 12))
    return [
        f'<a href="/stats/player/{player["player_url"]}/">{_format_cell(player["player"])}</a>',
        f'<a href="/stats/team/7/">{_format_cell(player["team"])}</a>',
        *map(_format_cell, (None, player["age"], height, player["weight"], "School")),
    ]


def render_roster_page(*players: dict) -> str:
    headers = ["Player", "Team", "", "Age", "Height", "Weight", "School"]
    return render_html_table(headers, map(roster_cells, players))


def render_defender_page(*entries: dict, fields: Sequence[Field] = PAGE_FIELDS) -> str:
    headers = [field.header.replace("OFF_PLAYER", "MATCHUP") for field in fields]
    return render_html_table(
        headers,
        ([_format_cell(row[field.name]) for field in fields] for row in entries),
    )


def render_csv(
    fields: Sequence[Field], rows: Iterable[dict], line_terminator: str = "\n"
) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_terminator)
    writer.writerow(field.header for field in fields)
    writer.writerows(
        [row.get(field.name, row["season"]) for field in fields] for row in rows
    )
    return buffer.getvalue()


def render_roster_csv(*players: dict) -> str:
    return render_csv(ROSTER_FILE_FIELDS, players)


def render_defender_csv(*rows: dict) -> str:
    return render_csv(DEFENDER_FILE_FIELDS, rows)


def _to_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    arrow_fields = [
        (column, _ARROW_TYPES.get(dtype, _ENTRIES_ARROW_TYPE))
        for column, dtype in INPUT_TABLES[table_name].items()
    ]
    return pa.Table.from_pylist(list(rows), pa.schema(arrow_fields))


def table(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` with the schema of the input table ``table_name``."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows))


def make_league(
    spark: SparkSession,
    roster: Iterable[dict],
    matchups: Iterable[dict],
    rules: Rules = DEFAULT_RULES,
) -> League:
    return League(
        table(spark, "raw_roster", roster),
        table(spark, "raw_matchups", matchups),
        rules,
    )


def write_input_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Append a Parquet file to each given input table in ``data_dir``.

    Other input tables are created empty if they do not exist yet.
    """
    for table_name in INPUT_TABLES:
        table_dir = data_dir / f"{table_name}.parquet"
        if table_name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
            pq.write_table(
                _to_arrow_table(table_name, tables.get(table_name, [])), part_path
            )
    return str(data_dir)
