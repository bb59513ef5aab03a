"""Split CSV text into lines and fields.

Spark's CSV reader binds columns by position and uses one header for all files. Raw files differ
in column order and must each be validated against their own header, so they are parsed here.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    substr,
    transform,
    when,
)

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_QUOTED = r'"(?:[^"]++|"")*+"'


def csv_lines(text: Column) -> Column:
    """Split a file into lines, keeping empty ones and stripping line endings and any BOM."""
    without_bom = when(
        text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    return split(replace(without_bom, lit("\r\n"), lit("\n")), "\n")


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.rlike(rf"\A{_QUOTED}\z"), unquoted).otherwise(field)


def csv_fields(line: Column) -> Column:
    """Split a line into fields, handling standard CSV double-quoting."""
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_QUOTED}|[^,]*),"), 1
    )
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def header_positions(header: Column, required_cols: list[str]) -> Column:
    """Return the 0-based index of each required column in ``header``, or -1 if it is missing."""
    return transform(
        lit(required_cols), lambda name: (array_position(header, name) - 1).cast("int")
    )


def has_required_columns_once(header: Column, required_cols: list[str]) -> Column:
    """Check whether every required column occurs exactly once in ``header``."""
    return sort_array(F.filter(header, lambda name: name.isin(required_cols))) == lit(
        sorted(required_cols)
    )
