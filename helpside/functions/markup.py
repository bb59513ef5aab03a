"""Extract tables, cells and links from saved HTML using regular expressions that run in the JVM.

Only flat tables are supported: ``table``, ``tr``, ``th`` and ``td`` tags must be closed and not
nested in a tag of the same name, cells must have no spans, and attributes must be double-quoted.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    decode,
    flatten,
    get,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    unhex,
    when,
    zip_with,
)

WHITE_SPACE = r"\p{IsWhite_Space}"

# Named entities used by the pages. The ampersand maps to a numeric entity, which is resolved
# last, to avoid double-decoding the text after it.
_NAMED_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&nbsp;": "\N{NO-BREAK SPACE}",
    "&amp;": "&#38;",
}
_NUMERIC_ENTITY = r"&#(?:0*([0-9]{1,7})|[xX]0*([0-9a-fA-F]{1,6}));"
_REPLACEMENT_CHARACTER = 0xFFFD

_TRIMMED_TEXT = rf"(?!{WHITE_SPACE})[^<&]++(?<!{WHITE_SPACE})"
_WRAPPING = r"(?:<[^>]*+>|\s|&nbsp;)*+"
_BARE_TEXT = rf"\A{_TRIMMED_TEXT}\z"
_WRAPPED_TEXT = rf"\A{_WRAPPING}({_TRIMMED_TEXT}){_WRAPPING}\z"


def _opening_tag_pattern(tag: str) -> str:
    return rf"(?is)<{tag}(?:\s[^>]*)?>"


def _element_pattern(tag: str) -> str:
    """Build a regex that captures an element's inner HTML without backtracking."""
    return rf"{_opening_tag_pattern(tag)}([^<]*+(?:<(?!/{tag}[\s>])[^<]*+)*+)"


def has_element(html: Column, tag: str) -> Column:
    """Check whether ``html`` contains a ``tag`` element; false for null."""
    return coalesce(html.rlike(_opening_tag_pattern(tag)), lit(False))


def extract_first_table(html: Column) -> Column:
    """Return the inner HTML of the first table, or an empty string if there is none."""
    return regexp_extract(html, _element_pattern("table"), 1)


def extract_elements(html: Column, tag: str) -> Column:
    """Return the inner HTML of every ``tag`` element, in document order."""
    return regexp_extract_all(html, lit(_element_pattern(tag)), 1)


def _decode_code_point(code_point: Column) -> Column:
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    code_unit = lpad(
        F.hex(when(is_valid, code_point).otherwise(_REPLACEMENT_CHARACTER)), 8, "0"
    )
    return decode(unhex(concat(lit("0000FEFF"), code_unit)), "UTF-32")


def _decode_leading_entity(piece: Column) -> Column:
    pattern = rf"\A{_NUMERIC_ENTITY}"
    code_point = coalesce(
        conv(regexp_extract(piece, pattern, 1), 10, 10),
        conv(regexp_extract(piece, pattern, 2), 16, 10),
    ).cast("int")
    decoded = concat(_decode_code_point(code_point), regexp_replace(piece, pattern, ""))
    return when(piece.rlike(pattern), decoded).otherwise(piece)


def decode_entities(text: Column) -> Column:
    """Decode each HTML entity in ``text`` once; invalid code points become U+FFFD."""
    replaced = text
    for entity, replacement in _NAMED_ENTITIES.items():
        replaced = replace(replaced, lit(entity), lit(replacement))
    decoded = array_join(
        transform(split(replaced, "(?=&#)"), _decode_leading_entity), ""
    )
    return when(text.contains("&"), decoded).otherwise(text)


def _trim(text: Column) -> Column:
    return regexp_replace(text, rf"\A{WHITE_SPACE}+|{WHITE_SPACE}+\z", "")


def cell_text(cell: Column) -> Column:
    """Return a cell's trimmed text nodes joined by single spaces, or null if it has no text."""
    text_nodes = regexp_extract_all(cell, lit(r"(?:<[^>]*>)*+(<?[^<]*)"), 1)
    cleaned_nodes = transform(text_nodes, lambda piece: _trim(decode_entities(piece)))
    joined = aggregate(
        cleaned_nodes,
        lit(None).cast("string"),
        lambda acc, piece: when(piece != "", concat_ws(" ", acc, piece)).otherwise(acc),
    )
    # Fast path: nearly all cells contain a single number or name, optionally wrapped in tags.
    return (
        when(cell.rlike(_BARE_TEXT), cell)
        .when(cell.rlike(_WRAPPED_TEXT), regexp_extract(cell, _WRAPPED_TEXT, 1))
        .otherwise(joined)
    )


def extract_cell_texts(row: Column, tag: str = "td") -> Column:
    """Return the text of each cell in a table row."""
    return transform(extract_elements(row, tag), cell_text)


def first_href(cell: Column) -> Column:
    """Return the ``href`` of a cell's first link, or null if the link or attribute is missing."""
    link = regexp_extract(cell, _opening_tag_pattern("a"), 0)
    href_pattern = r'(?i)\A(?:[^"]*+"[^"]*+")*?[^"]*\shref\s*=\s*"([^"]*)"'
    return decode_entities(get(regexp_extract_all(link, lit(href_pattern), 1), 0))


def cell_values(cells: Column, texts: Column) -> Column:
    """Return the ``texts`` of raw ``cells``, inserting a linked cell's ``href`` before its text."""

    def extract_values(cell: Column, text: Column) -> Column:
        href_and_text = array(first_href(cell), text)
        return when(has_element(cell, "a"), href_and_text).otherwise(array(text))

    return flatten(zip_with(cells, texts, extract_values))
