from functools import reduce
from itertools import pairwise

import pytest
from pyspark.sql.functions import lit, xxhash64

from helpside.llm.fingerprints import (
    extract_anchors,
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    preserves_extra_columns,
    generate_text,
    uses_python_udf,
    words,
)


def compute_anchors(spark, text: str, k: int = 8, s: int = 2) -> list:
    return spark.range(1).select(extract_anchors(lit(text), k, s)).first()[0]


@pytest.mark.parametrize(("k", "s"), [(8, 2), (5, 1), (9, 4)])
def test_anchors_are_closed_syncmers(spark, k, s):
    tokens = words(0, 200) + ["same"] * 12 + words(1, 20)
    padded = [" "] * (k - 1) + tokens + [" "] * (k - 1)
    sgrams_df = spark.createDataFrame(
        [padded[start : start + s] for start in range(len(padded) - s + 1)]
    )
    hash_expr = reduce(xxhash64, map(xxhash64, sgrams_df.columns))
    sgram_hashes = [row[0] for row in sgrams_df.select(hash_expr).collect()]
    expected = [
        start - (k - 1)
        for start in range(len(padded) - k + 1)
        if min(sgram_hashes[start : start + k - s + 1])
        in (sgram_hashes[start], sgram_hashes[start + k - s])
    ]
    assert [
        anchor.position for anchor in compute_anchors(spark, " ".join(tokens), k, s)
    ] == expected
    assert max(b - a for a, b in pairwise([-k, *expected])) <= k - s


def test_passage_anchors_are_context_independent(spark):
    standalone_anchors = compute_anchors(spark, generate_text("passage", 60))
    embedded_anchors = compute_anchors(
        spark,
        f"{generate_text(1, 33)} {generate_text('passage', 60)} {generate_text(2, 9)}",
    )
    interior_anchors = [
        (pos, value) for pos, value in standalone_anchors if 0 <= pos <= 52
    ]
    assert (
        interior_anchors
        and [(pos - 33, value) for pos, value in embedded_anchors if 33 <= pos <= 85]
        == interior_anchors
    )


def test_similarity_reflects_text_overlap(spark):
    head = generate_text(0, 400)
    tail = generate_text(1, 200)
    cjk_text = "".join(map(chr, range(0x4E00, 0x5000)))
    cases = {
        (head, head): 1,
        ("", " "): 1,
        (head, ""): 0,
        (head, tail): 0,
        (f"{head} {tail}", f"{tail} {head}"): pytest.approx(0.95, abs=0.05),
        (f"{head} {tail}", f"{head} {generate_text(2, 200)}"): pytest.approx(
            0.5, abs=0.06
        ),
        (cjk_text, cjk_text[:256]): pytest.approx(0.5, abs=0.06),
    }
    pairs_df = spark.createDataFrame(list(cases), "a string, b string")
    actual = pairs_df.select(
        "a",
        "b",
        fingerprint_similarity(fingerprint(pairs_df.a), fingerprint(pairs_df.b)),
    ).collect()
    assert {(a, b): similarity for a, b, similarity in actual} == cases


def test_handles_edge_cases_and_empty_input(spark):
    fingerprinted_df = fingerprint_documents(make_corpus(spark, EDGE_CASE_ROWS))
    rows = fingerprinted_df.collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and preserves_extra_columns(
        rows, "fingerprint"
    )
    assert not uses_python_udf(fingerprinted_df)
    pairs = {((row.text or "").strip(), row.fingerprint) for row in rows}
    assert ("", "") in pairs and len(pairs) == len(dict(pairs)) == len(
        set(dict(pairs).values())
    )
    assert fingerprint_documents(make_corpus(spark, [])).collect() == []
