import random
import zlib
from collections import Counter

import pytest

from helpside.llm.line_dedup import remove_repeated_lines
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    Rows,
    to_multiset,
    make_corpus,
    preserves_extra_columns,
)


def remove_lines_reference(rows: Rows, min_lines: int) -> Counter:
    documents = {row for row in rows if None not in row}
    seen_windows, results = set(), {}
    for doc_id, text in sorted(
        documents, key=lambda row: (row[0], zlib.crc32(row[1].encode()))
    ):
        lines = text.split("\n")
        stripped_lines = [line.strip(" \t\v\f\r") for line in lines]
        non_blank_indices = [
            index for index, content in enumerate(stripped_lines) if content
        ]
        removed_indices = set()
        for start in range(len(non_blank_indices) - min_lines + 1):
            window_indices = non_blank_indices[start : start + min_lines]
            window = tuple(stripped_lines[index] for index in window_indices)
            if window in seen_windows:
                removed_indices.update(range(window_indices[0], window_indices[-1] + 1))
            seen_windows.add(window)
        cleaned_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        results[doc_id, text] = (doc_id, cleaned_text, len(removed_indices))
    return Counter(results.get(row, (*row, 0)) for row in rows)


@pytest.mark.parametrize("min_lines", [1, 3, 4])
def test_matches_brute_force_when_every_line_is_frequent(spark, min_lines):
    rng = random.Random(min_lines)
    lines = ["a", "b", "c", "d", " a\r", "e\t", "", "f", "g"]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randint(1, 25)))) for n in range(120)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        rows[50],
        (None, rows[0][1]),
        (2**62 + 2, EDGE_CASE_ROWS[-2][1]),
    ]
    cleaned_rows = remove_repeated_lines(make_corpus(spark, rows), min_lines).collect()
    assert to_multiset(
        cleaned_rows, "doc_id", "text", "removed_lines"
    ) == remove_lines_reference(rows, min_lines)
    assert preserves_extra_columns(cleaned_rows, "removed_lines")


def test_removes_entire_long_repeated_run_and_keeps_short_run(spark):
    rows = [(1, "a\nb\nc\nd\ne\nf"), (2, "x\nb\nc\n\nd\ne\ny\na\nb")]
    first, second = sorted(remove_repeated_lines(make_corpus(spark, rows)).collect())
    assert (first.text, first.removed_runs) == (rows[0][1], [])
    assert (second.text, second.removed_runs) == ("x\ny\na\nb", [(1, 5)])


def test_handles_empty_input(spark):
    assert remove_repeated_lines(make_corpus(spark, [])).collect() == []
