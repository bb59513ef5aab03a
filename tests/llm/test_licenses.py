import random
import re

import pyarrow as pa
import pytest

from helpside.llm import queries
from helpside.llm.license_templates import TEMPLATES
from helpside.llm.licenses import Automaton, LicenseScanner, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_corpus,
    preserves_extra_columns,
)

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# The copyright holder in this license is fictional.
BSD_LICENSE_TEXT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:
 * Redistributions of source code must retain the above copyright notice, this list of conditions
   and the following disclaimer.
 * Redistributions in binary form must reproduce the above copyright notice, this list of conditions
   and the following disclaimer in the documentation and/or other materials provided with the
   distribution.
 * Neither the name of Example Widgets Ltd. nor the names of its contributors may be used to endorse
   or promote products derived from this software without specific prior written permission.
This software is provided by Example Widgets "as is"."""


def detect_license_labels(text: str) -> list[str]:
    [result] = LicenseScanner(TEMPLATES).scan(pa.array([text])).to_pylist()
    return sorted({match["label"] for match in result["licenses"]})


def test_automaton_matches_equivalent_regex():
    automaton = Automaton(
        "a <<beginOptional>> b <<beginOptional>> c <<endOptional>> a <<endOptional>>"
        "<<var;name=any;words=1-3>> c <<var;words=0-1>> b <<beginOptional>> a a <<endOptional>>"
    )
    rng = random.Random(0)
    pattern = re.compile("a(bc?a)?.{1,3}c.?b(aa)?")
    for _ in range(3000):
        text = "".join(rng.choices("abc", k=rng.randint(0, 13)))
        match_lengths = [n for n in range(len(text) + 1) if pattern.fullmatch(text[:n])]
        assert automaton.longest_match(map(str.encode, text)) == max(
            match_lengths, default=0
        )


@pytest.mark.parametrize(
    "markup", ["<<var>>", "a <<beginOptional>>", "a <<endOptional>>", "a <<b>>"]
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        Automaton(markup)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (BSD_LICENSE_TEXT, ["bsd-3-clause"]),
        (
            re.sub(r"(?s) \* Neither.*permission\.", "", BSD_LICENSE_TEXT),
            ["bsd-2-clause"],
        ),
        (BSD_LICENSE_TEXT.replace("must retain", "may retain"), []),
        (BSD_LICENSE_TEXT.replace("Example Widgets Ltd.", ""), []),
        ("Licensed under the Apache License, Version 2.0.", ["apache", "apache-2.0"]),
        ("APACHE LICENSE 2.0", ["apache", "apache-2.0"]),
        ("Apache License, Version 1.1", ["apache"]),
        (
            "CC BY-NC 4.0. All rights reserved.",
            ["all-rights-reserved", "cc-by", "cc-by-nc-4.0"],
        ),
        ("the GNU General Public License, version 3.", ["gpl", "gpl-3.0"]),
        ("Submit license fees", []),
    ],
)
def test_allows_differences_only_in_variable_and_optional_regions(text, expected):
    assert detect_license_labels(text) == expected


def test_license_mentions_match_brute_force_search(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        *PHRASES,
        "CC",
        "By",
        "MIT",
        "license",
        "GNU general",
        "licenseé",
        "4",
        "apache_",
    ]
    texts = [
        "".join(
            fragment + rng.choice(" -\n.")
            for fragment in rng.choices(fragments, k=n % 9)
        )
        for n in range(300)
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    make_corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    def compute_expected_row(doc_id: int | None, text: str | None) -> dict:
        lowercase_text = (text or "").encode().lower().decode()
        tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_text)
        labels_by_position = {
            start: label
            for phrase, label in PHRASES.items()
            for start in range(len(tokens))
            if tokens[start : start + phrase.count(" ") + 1] == phrase.split()
        }
        return {
            "doc_id": doc_id,
            "n_words": len(tokens),
            "n_base": len(labels_by_position),
            "first_word": min(labels_by_position, default=None),
            "last_word": max(labels_by_position, default=None),
            "base_labels": ",".join(sorted(set(labels_by_position.values()))),
        }

    actual = queries.license_mentions(spark, str(tmp_path)).collect()
    expected = [compute_expected_row(*row) for row in rows]
    assert to_multiset(actual, *expected[0]) == to_multiset(expected, *expected[0])
    assert all((0 < row.score < 1) == bool(row.labels) for row in actual)


def test_preserves_extra_columns_and_handles_empty_input(spark):
    assert preserves_extra_columns(
        scan_licenses(make_corpus(spark, EDGE_CASE_ROWS)).collect(),
        "n_words",
        "licenses",
    )
    assert scan_licenses(make_corpus(spark, [])).collect() == []
