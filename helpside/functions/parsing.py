"""Parse strings into typed values. Malformed input returns null and never fails a job."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    lit,
    split,
    substring_index,
    try_element_at,
    when,
)

# Accepted formats for each numeric type. Spark's built-in casts would also accept exponents and
# "NaN", and would round off digits that don't fit.
_INTEGER_PATTERN = r"[0-9]+(?:\.0*)?"
_NUMBER_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "decimal(12,1)": r"[0-9]*\.[0-9]0*|[0-9]+\.?",
    "double": r"[0-9]{0,308}\.[0-9]+|[0-9]{1,308}\.?",
}
# The common formats, plus the empty string. For these, a plain cast is equivalent to ``typed``.
_CASTABLE_PATTERNS = {
    "string": r"[^\n]*+",
    "int": r"[0-9]*+",
    "bigint": r"[0-9]*+",
    "decimal(12,1)": r"[0-9]*+(?:\.[0-9])?",
    "double": r"[0-9]{0,308}+(?:\.[0-9]++)?",
}


def typed(text: Column, dtype: str) -> Column:
    """Cast ``text`` to ``dtype``. Numbers must use plain notation and fit the type without loss."""
    if dtype == "string":
        return text
    pattern = _NUMBER_PATTERNS[dtype]
    number = substring_index(text, ".", 1) if pattern == _INTEGER_PATTERN else text
    return when(text.rlike(rf"\A *[+-]?(?:{pattern}) *\z"), number.try_cast(dtype))


def all_castable(texts: Column, dtypes: Sequence[str]) -> Column:
    """Check with one regex match that ``try_cast`` is equivalent to ``typed`` for all ``texts``."""
    pattern = r"\n".join(_CASTABLE_PATTERNS[dtype] for dtype in dtypes)
    return array_join(texts, "\n", "").rlike(rf"\A{pattern}\z")


def digits(text: Column, at_most: int, dtype: str = "int") -> Column:
    """Parse an unsigned integer of up to ``at_most`` digits, ignoring surrounding spaces."""
    return when(text.rlike(rf"\A *[0-9]{{1,{at_most}}} *\z"), text.try_cast(dtype))


def _starts_with_two_numbers(text: Column, separator: str, at_most: int) -> Column:
    number_pattern = rf" *[0-9]{{1,{at_most}}} *"
    return text.rlike(
        rf"\A{number_pattern}{separator}{number_pattern}(?:{separator}|\z)"
    )


def _to_smaller_unit(text: Column, separator: str, factor: int, dtype: str) -> Column:
    major = substring_index(text, separator, 1)
    minor = substring_index(substring_index(text, separator, 2), separator, -1)
    return factor * major.try_cast(dtype) + minor.try_cast(dtype)


def is_clock(clock: Column) -> Column:
    """Check whether ``clock`` starts with minutes and seconds; false for null."""
    return clock.isNotNull() & _starts_with_two_numbers(clock, ":", at_most=9)


def clock_to_seconds(clock: Column) -> Column:
    """Convert a clock to seconds, e.g. ``'1:34'`` to 94. Any further fields are ignored."""
    return when(is_clock(clock), _to_smaller_unit(clock, ":", 60, "bigint"))


def height_to_inches(height: Column) -> Column:
    """Convert a feet-inches height to inches, e.g. ``'6-7'`` to 79."""
    is_valid = _starts_with_two_numbers(height, "-", at_most=6)
    return when(is_valid, _to_smaller_unit(height, "-", 12, "int"))


def path_segment(path: Column, from_end: int) -> Column:
    """Return the segment of a slash-separated path at index ``from_end``, where 1 is the last."""
    return try_element_at(split(path, "/"), lit(-from_end))


def slug_from_href(href: Column) -> Column:
    """The player's number in a link: ``'/stats/player/42/'`` as 42."""
    return digits(path_segment(href, 2), at_most=18, dtype="bigint")


def season_start_year(season_col: str = "season") -> Column:
    """Extract a season's start year, e.g. 2009 from ``'2009-10'``."""
    return substring_index(season_col, "-", 1).try_cast("int")
