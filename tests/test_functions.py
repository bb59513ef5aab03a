"""Tests for the text parsing functions. The malformed inputs are synthetic."""

import csv
import io
import random
from html.parser import HTMLParser

import pytest
from pyspark.sql.functions import array, col, explode, lit

from helpside.functions import markup, parsing
from helpside.functions.csv_text import csv_fields, csv_lines
from helpside.functions.names import fold_name


@pytest.fixture
def check(spark):
    def assert_cases(column_fn, cases: dict) -> None:
        df = spark.range(1).select(explode(lit(list(cases))).alias("text"))
        assert dict(df.select("text", column_fn(col("text"))).collect()) == cases

    return assert_cases


def test_clock_to_seconds(check):
    valid = {
        "1:34": 94,
        " 1 : 34 ": 94,
        "1:34:xx": 94,
        "125:75": 7575,
        "999999999:0": 59999999940,
    }
    invalid = [
        "1.34",
        "1:",
        ":5",
        "-1:30",
        "1:34\n",
        "1:3 4",
        "1234567890:00",
        "١:٣٤",
        "",
        None,
    ]
    check(parsing.clock_to_seconds, valid | dict.fromkeys(invalid))


def test_height_to_inches(check):
    valid = {"6-7": 79, "7 - 0": 84, "5-11-x": 71}
    check(
        parsing.height_to_inches,
        valid | dict.fromkeys(["201 cm", "6-", "6.5-1", "6", None]),
    )


def test_slug_requires_trailing_slash(check):
    invalid = ["/stats/player/42", "/stats/player/al/", "42", f"/{'9' * 19}/", None]
    check(
        parsing.slug_from_href,
        {"/stats/player/42/": 42, "7/": 7} | dict.fromkeys(invalid),
    )


@pytest.mark.parametrize(
    ("dtype", "good", "bad"),
    [
        (
            "int",
            {" 7 ": 7, "-3": -3, "+3": 3, "5.0": 5},
            ["6.5", "2147483648", "1e2", "6-7", "7\n"],
        ),
        ("bigint", {"2147483648": 2147483648}, ["9" * 20, "-", "", "0x1"]),
        (
            "decimal(12,1)",
            {"4.5": 4.5, "4": 4, ".5": 0.5, "4.50": 4.5},
            ["4.55", "1" * 12, "."],
        ),
        (
            "double",
            {"33.25": 33.25, " 100 ": 100},
            ["NaN", "Infinity", "1d", "9" * 400],
        ),
    ],
)
def test_numbers_must_use_decimal_notation_and_fit_dtype(check, dtype, good, bad):
    check(lambda text: parsing.typed(text, dtype), good | dict.fromkeys(bad))


@pytest.mark.parametrize("dtype", ["int", "bigint", "decimal(12,1)", "double"])
def test_all_castable_accepts_only_lossless_casts(spark, dtype):
    rng = random.Random(0)
    texts = {
        "".join(rng.choices("0159. -e\n", k=rng.randint(0, 5))) for _ in range(3000)
    }
    texts |= {"7", "9" * 12, "9" * 20, "9" * 308, "9" * 400, "NaN", None}
    text = col("text")
    castable = spark.createDataFrame(zip(texts), "text string").where(
        parsing.all_castable(array(lit("Al, Jr."), text), ["string", dtype])
    )
    rows = castable.select(
        text, text.try_cast(dtype), parsing.typed(text, dtype)
    ).collect()
    assert {"7", None} < {row[0] for row in rows}
    assert all(cast_value == parsed_value for _, cast_value, parsed_value in rows)


def test_cell_text(check):
    cases = {
        "Al  Dea": "Al  Dea",
        "Al <b>O&#39;Dea</b>": "Al O'Dea",
        "6-7<br>": "6-7",
        "a<br/>b": "a b",
        "\n <span>4</span>&nbsp;": "4",
        "\N{EM SPACE}a\nb\N{NO-BREAK SPACE}": "a\nb",
        "a&nbsp;b": "a\N{NO-BREAK SPACE}b",
        "&lt;b&gt;&quot;": '<b>"',
        "&amp;lt; &amp;#39; &#38;amp;": "&lt; &#39; &amp;",
        "&#xFC;&#X00fc;&#128512;": "üü\N{GRINNING FACE}",
        "&#xD800;&#0;": "\N{REPLACEMENT CHARACTER}" * 2,
        "A&T &#; &copy;": "A&T &#; &copy;",
    }
    check(markup.cell_text, cases | dict.fromkeys(["", " ", "&#32;<b>&nbsp;</b>"]))


def test_cell_text_matches_stdlib_html_parser(check):
    def parse_with_stdlib(cell: str) -> str | None:
        parser, text_nodes = HTMLParser(), []
        parser.handle_data = text_nodes.append
        parser.feed(f"<td>{cell}</td>")
        return " ".join(filter(None, map(str.strip, text_nodes))) or None

    tags = ["<b>", "</b>", "<br>", '<SPAN class="c">']
    whitespace = [" ", "\n", "&nbsp;", "&#32;", "\N{NO-BREAK SPACE}", "\N{THIN SPACE}"]
    texts = ["Al", "é", "7", "&amp;", "lt;", "#39;", "&lt;", "&gt;", "&#x416;"]
    rng = random.Random(0)
    cells = [
        "".join(rng.choices(tags + whitespace + texts, k=rng.randrange(7)))
        for _ in range(1000)
    ]
    check(markup.cell_text, {cell: parse_with_stdlib(cell) for cell in cells})


def test_first_href(check):
    cases = {
        '<a href="/1/">x</a><a href="/2/">y</a>': "/1/",
        '<A title=" href=" data-href="no" HREF = "/?a&amp;b">': "/?a&b",
        '<a href="">': "",
    }
    missing_href = ['<a>x</a><a href="/2/">y</a>', '<abbr href="/1/">', "plain"]
    check(markup.first_href, cases | dict.fromkeys(missing_href))


def test_has_element_matches_only_full_tag_name(check):
    with_table = dict.fromkeys(["<table></table>", '<TABLE\nid="t"></TABLE>'], True)
    without_table = dict.fromkeys(
        ['<div class="table">table</div>', "<tablet>", None], False
    )
    check(lambda html: markup.has_element(html, "table"), with_table | without_table)


def test_csv_lines(check):
    check(csv_lines, {"\N{BYTE ORDER MARK}a\r\n\nb": ["a", "", "b"], "a\n": ["a", ""]})


def test_csv_fields_round_trips_standard_quoting(check):
    rng = random.Random(0)
    cases = {}
    for _ in range(300):
        fields = ["".join(rng.choices('a,"\\ é', k=rng.randrange(5))) for _ in range(3)]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(fields)
        cases[buffer.getvalue()] = fields
    check(csv_fields, cases)


def test_fold_name_normalizes_case_accents_and_whitespace(check):
    spellings = ["Zoë Ünal", " ZOE   UNAL ", "Zoe\N{COMBINING DIAERESIS} Unal"]
    check(
        fold_name,
        dict.fromkeys(spellings, "zoe unal") | {"Юрий": "юрии", "Ø": "ø", None: None},
    )
