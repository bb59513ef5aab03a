"""Parse captured HTML pages into rows and typed records, without shuffling the pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_remove,
    coalesce,
    col,
    explode,
    get,
    inline_outer,
    isnull,
    lit,
    posexplode,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)

from helpside.functions.csv_text import header_positions
from helpside.functions.markup import (
    WHITE_SPACE,
    cell_text,
    extract_cell_texts,
    cell_values,
    extract_elements,
    extract_first_table,
    has_element,
)
from helpside.functions.measures import tenths
from helpside.functions.parsing import digits, height_to_inches, slug_from_href, typed
from helpside.schemas import PAGE_SCHEMA, PAGE_FIELDS, ROSTER_FILE_SCHEMA

# Index of each field in a roster row's values. A cell with a link contributes two values.
ROSTER_POSITIONS = {
    "player_url": 0,
    "player": 1,
    "team": 3,
    "age": 5,
    "height": 6,
    "weight": 7,
}

# Required roster fields, mapped to the status assigned when the field is missing or invalid.
_ROSTER_ERROR_CODES = {
    "player_url": "bad_link",
    "age": "bad_age",
    "height": "bad_height",
    "weight": "bad_weight",
}

# Line breaks in headers vary between pages, so headers are compared with whitespace removed.
_ATTACKER_HEADER = "MATCHUP"
_PAGE_HEADERS = [
    _ATTACKER_HEADER,
    *[field.header.replace(" ", "") for field in PAGE_FIELDS[1:]],
]


def roster_pages(captures: DataFrame) -> DataFrame:
    """Filter captures to roster pages."""
    return captures.where(col("slug").isNull())


def filter_defender_pages(captures: DataFrame) -> DataFrame:
    """Filter captures to defender pages."""
    return captures.where(col("slug").isNotNull())


def contains_table() -> Column:
    """Check whether a capture's HTML contains a table, regardless of its contents."""
    return has_element(col("html"), "table")


def count_body_rows() -> Column:
    """Count the rows with ``td`` cells in a capture's first table."""
    rows = extract_elements(extract_first_table(col("html")), "tr")
    return size(F.filter(rows, lambda row: has_element(row, "td"))).cast("bigint")


def table_rows(captures: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each capture's first table into one row per ``tr``, with cell texts and values."""
    rows = captures.select(
        "capture_id",
        *passthrough_cols,
        posexplode(extract_elements(extract_first_table(col("html")), "tr")).alias(
            "index", "row"
        ),
    )
    cells = rows.withColumn("raw", extract_elements(col("row"), "td")).withColumn(
        "cells", transform("raw", cell_text)
    )
    return cells.select(
        "capture_id",
        (col("index") + 1).alias("row_no"),
        *passthrough_cols,
        "cells",
        cell_values(col("raw"), col("cells")).alias("cell_values"),
    )


def extract_roster_fields(captures: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Extract the six roster fields as strings, plus the ``values`` array, from each data row."""
    rows = table_rows(
        roster_pages(captures), "season", "division_id", *passthrough_cols
    )
    # Drop header rows with explode; a filter would make Spark parse every row twice.
    non_empty_values = array_remove(array("cell_values"), array().cast("array<string>"))
    base_cols = ["capture_id", "row_no", "season", "division_id", *passthrough_cols]
    return rows.select(*base_cols, explode(non_empty_values).alias("values")).select(
        *base_cols,
        "values",
        *[
            get("values", position).alias(name)
            for name, position in ROSTER_POSITIONS.items()
        ],
    )


def parse_roster_numbers() -> dict[str, Column]:
    """Return expressions that parse the slug and numeric fields from ``extract_roster_fields``."""
    return {
        "player_url": slug_from_href(col("player_url")),
        "age": digits(col("age"), at_most=6),
        "height": height_to_inches(col("height")),
        "weight": digits(col("weight"), at_most=6),
    }


def parse_roster_records(captures: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse roster rows into typed records with a ``status`` of ``ok`` or the first error code.

    Invalid rows have null fields and keep their raw values in ``bad_values``.
    """
    status = coalesce(
        when(size("values") <= max(ROSTER_POSITIONS.values()), "short_row"),
        *[
            when(isnull(name), error_code)
            for name, error_code in _ROSTER_ERROR_CODES.items()
        ],
        lit("ok"),
    )
    parsed = extract_roster_fields(captures, *passthrough_cols).withColumns(
        parse_roster_numbers()
    )
    return parsed.withColumn("status", status).select(
        "capture_id",
        "row_no",
        "season",
        "division_id",
        "status",
        *[
            when(col("status") == "ok", col(name)).alias(name)
            for name in ROSTER_FILE_SCHEMA
        ],
        when(col("status") != "ok", col("values")).alias("bad_values"),
        *passthrough_cols,
    )


def _parse_entry(row: Column) -> Column:
    fields = [
        typed(get(row["cells"], get("positions", index)), field.dtype).alias(field.name)
        for index, field in enumerate(PAGE_FIELDS)
    ]
    return struct(row["row_no"].alias("row_no"), *fields)


def parse_defender_pages(captures: DataFrame) -> DataFrame:
    """Parse each defender capture into one row with ``has_table``, typed ``entries`` and ``n_rows``.

    Columns are resolved by header. A table with no attacker column or with duplicate headers
    yields no entries. Rows whose cell count differs from the header count are dropped.
    """
    headers = transform(
        extract_cell_texts(col("table"), "th"),
        lambda text: regexp_replace(coalesce(text, lit("")), WHITE_SPACE, ""),
    )
    tables = (
        filter_defender_pages(captures)
        .withColumns(
            {"has_table": contains_table(), "table": extract_first_table(col("html"))}
        )
        .withColumn("headers", headers)
        .withColumn("positions", header_positions(col("headers"), _PAGE_HEADERS))
    )
    has_valid_headers = array_contains("headers", _ATTACKER_HEADER) & (
        array_distinct("headers") == col("headers")
    )
    rows = transform(
        extract_elements(when(has_valid_headers, col("table")).otherwise(""), "tr"),
        lambda row, index: struct(
            (index + 1).alias("row_no"), extract_cell_texts(row).alias("cells")
        ),
    )
    valid_rows = F.filter(rows, lambda row: size(row["cells"]) == size("headers"))
    passthrough_cols = [
        name for name in captures.columns if name not in ("html", "url")
    ]
    pages = tables.select(
        *passthrough_cols,
        "has_table",
        transform(valid_rows, _parse_entry).alias("entries"),
    )
    return pages.withColumn("n_rows", size("entries").cast("bigint"))


def page_rows(pages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode parsed pages into one row per entry."""
    # For an inner explode Spark adds a size check that would parse every page a second time.
    rows = pages.select("capture_id", *passthrough_cols, inline_outer("entries"))
    return rows.where(col("row_no").isNotNull()).select(
        "capture_id", "row_no", *passthrough_cols, *PAGE_SCHEMA
    )


def sum_entry_possessions(entries_col: str = "entries") -> Column:
    """Return the exact sum of possessions across a page's or batch's entries."""
    return (
        aggregate(
            entries_col,
            lit(0.0),
            lambda acc, entry: acc + coalesce(tenths(entry["poss"]), lit(0.0)),
        )
        / 10
    )
