"""Parse the CSV files in raw season folders into typed rows, and quarantine invalid input."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    coalesce,
    col,
    count,
    get,
    isnull,
    lit,
    nullif,
    posexplode_outer,
    regexp_extract,
    size,
    struct,
    transform,
    when,
)

from helpside.functions.csv_text import (
    csv_fields,
    csv_lines,
    header_positions,
    has_required_columns_once,
)
from helpside.functions.parsing import all_castable, path_segment, typed
from helpside.schemas import (
    DEFENDER_FILE_FIELDS,
    DEFENDER_ROW_SCHEMA,
    ROSTER_FILE_FIELDS,
    ROSTER_FILE_SCHEMA,
)
from helpside.sources.inputs import Seasons, filter_by_seasons
from helpside.workspace import materialize_as_parquet

ROSTER = "roster"
DEFENDER = "defender"
STRAY = "stray"
ALL_KINDS = (ROSTER, DEFENDER, STRAY)

QUARANTINE_SCHEMA = {
    "season": "string",
    "file_path": "string",
    "line_no": "int",
    "reason": "string",
    "bad_line": "string",
}

_ROSTER_FILE_NAME = "list.csv"
_DEFENDER_FILE_NAME = r"\A([0-9]{1,18})\.csv\z"
_FIELDS_BY_KIND = {ROSTER: ROSTER_FILE_FIELDS, DEFENDER: DEFENDER_FILE_FIELDS}
_FILE_COLUMNS = ["file_path", "season", "kind", "status"]


class FolderScan(NamedTuple):
    """Valid roster and matchup rows, plus quarantined files and lines with a rejection reason."""

    roster: DataFrame
    matchups: DataFrame
    quarantine: DataFrame


def classify_files(files: DataFrame) -> DataFrame:
    """Derive ``season``, ``kind`` and, for defender files, ``defender_slug`` from the file path."""
    file_name = path_segment(col("file_path"), 1)
    kind = (
        when(file_name == _ROSTER_FILE_NAME, ROSTER)
        .when(file_name.rlike(_DEFENDER_FILE_NAME), DEFENDER)
        .otherwise(STRAY)
    )
    slug = regexp_extract(file_name, _DEFENDER_FILE_NAME, 1).try_cast("bigint")
    season = path_segment(col("file_path"), 2)
    return files.withColumns({"season": season, "kind": kind, "defender_slug": slug})


def _column_by_file_kind(build_column: Callable[[list[str]], Column]) -> Column:
    """Apply ``build_column`` to the required headers for each row's file kind."""
    return coalesce(
        *[
            when(col("kind") == kind, build_column([field.header for field in fields]))
            for kind, fields in _FIELDS_BY_KIND.items()
        ]
    )


def _validate_headers(classified_files: DataFrame) -> DataFrame:
    """Return each file's ``status``, data ``lines`` and required column positions."""
    header = col("header")
    with_header = classified_files.withColumn(
        "lines",
        when(col("kind") != STRAY, array_remove(csv_lines(col("file_text")), "")),
    ).withColumn("header", csv_fields(get("lines", 0)))
    status = (
        when(col("kind") == STRAY, "ignored")
        .when(isnull("file_text"), "hidden")
        .when(header.isNull(), "empty")
        .when(
            _column_by_file_kind(
                lambda required: has_required_columns_once(header, required)
            ),
            "ok",
        )
        .otherwise("bad_header")
    )
    return with_header.withColumn("status", status).select(
        *_FILE_COLUMNS,
        "defender_slug",
        size(header).alias("n_fields"),
        _column_by_file_kind(lambda required: header_positions(header, required)).alias(
            "positions"
        ),
        when(col("status") == "ok", F.slice("lines", 2, size("lines"))).alias("lines"),
    )


def _parse_line(kind: str) -> Column:
    """Parse a line into a struct of typed fields, or null if its file is not of ``kind``.

    Nearly all lines pass a single match and are cast directly. The rest are validated per field.
    """
    fields = _FIELDS_BY_KIND[kind]

    def to_struct(raw_values: Column, parse: Callable[[Column, str], Column]) -> Column:
        values = [
            parse(get(raw_values, i), f.dtype).alias(f.name)
            for i, f in enumerate(fields)
        ]
        return struct(*values)

    is_castable = all_castable(col("texts"), [field.dtype for field in fields])
    direct_cast = to_struct(col("texts"), lambda text, dtype: text.try_cast(dtype))
    # The lambda keeps these checks out of a single generated method too large to JIT-compile.
    validated = transform(
        array("texts"), lambda raw_values: to_struct(raw_values, typed)
    )[0]
    return when(
        col("kind") == kind, when(is_castable, direct_cast).otherwise(validated)
    )


def parse_files(classified_files: DataFrame) -> DataFrame:
    """Return one row per data line, or one with a null ``line_no`` for a file that yields none.

    Each row has the typed columns for its file kind, and a ``defect`` if the line is invalid.
    ``line_no`` is the 1-based position among the file's data lines.
    """
    lines = _validate_headers(classified_files).select(
        *_FILE_COLUMNS,
        "defender_slug",
        "n_fields",
        "positions",
        posexplode_outer("lines").alias("index", "line"),
    )
    ordered_values = transform(
        "positions", lambda pos: nullif(get("fields", pos), lit(""))
    )
    parsed = (
        lines.withColumn("fields", csv_fields(col("line")))
        .withColumn("texts", ordered_values)
        .withColumns({kind: _parse_line(kind) for kind in _FIELDS_BY_KIND})
    )
    cast_errors = [
        when(
            (col("kind") == kind)
            & col(kind)[field.name].isNull()
            & get("texts", position).isNotNull(),
            f"bad_{field.name}",
        )
        for kind, fields in _FIELDS_BY_KIND.items()
        for position, field in enumerate(fields)
        if field.dtype != "string"
    ]
    field_count_error = when(array_size("fields") != col("n_fields"), "field_count")
    return parsed.withColumn(
        "defect", coalesce(field_count_error, *cast_errors)
    ).select(
        *_FILE_COLUMNS,
        "defender_slug",
        (col("index") + 1).alias("line_no"),
        "defect",
        when(col("defect").isNotNull(), col("line")).alias("bad_line"),
        *[f"{kind}.*" for kind in _FIELDS_BY_KIND],
    )


def scan_files(
    files: DataFrame, seasons: Seasons = None, kinds: tuple[str, ...] = ALL_KINDS
) -> FolderScan:
    """Parse the files matching ``seasons`` and ``kinds`` once, into valid and quarantined rows."""
    selected_files = filter_by_seasons(classify_files(files), seasons).where(
        col("kind").isin(*kinds)
    )
    parsed = materialize_as_parquet(parse_files(selected_files))
    valid_rows = parsed.where(col("line_no").isNotNull() & col("defect").isNull())
    reason = (
        when(col("kind") == STRAY, "stray_file")
        .when(col("status") != "ok", col("status"))
        .otherwise(col("defect"))
    )
    quarantine = parsed.withColumn("reason", reason).select(*QUARANTINE_SCHEMA)
    return FolderScan(
        roster=valid_rows.where(col("kind") == ROSTER).select(
            *ROSTER_FILE_SCHEMA, "season", "file_path"
        ),
        matchups=valid_rows.where(col("kind") == DEFENDER).select(
            *DEFENDER_ROW_SCHEMA, "file_path"
        ),
        quarantine=quarantine.where(col("reason").isNotNull()),
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file's kind, status and counts of valid and invalid lines."""
    n_invalid = count("defect")
    return (
        parse_files(classify_files(files))
        .groupBy(_FILE_COLUMNS)
        .agg(
            (count("line_no") - n_invalid).alias("good_lines"),
            n_invalid.alias("bad_lines"),
        )
    )
