import hashlib
import random
from collections import Counter, defaultdict

import pytest

from helpside.llm import queries, queries_sql
from helpside.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    misra_gries,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_corpus,
    preserves_extra_columns,
    uses_python_udf,
    run_reference_sql,
)

ROWS = [
    *[(i, "a hot" + " " * (i % 3) + "text") for i in range(150)],
    *[(2, "a hot  text")] * 3,
    (None, "a hot  text"),
    *[(200 + i, f"rare {i // 2}") for i in range(100)],
    (400, "A hot text"),
    (401, "a hot text"),
    *EDGE_CASE_ROWS,
]


def compute_expected_groups() -> dict[str, list]:
    groups = defaultdict(list)
    for row in sorted(
        ROWS, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0])
    ):
        groups[
            hashlib.sha256(b"".join((row[1] or "").encode().split())).hexdigest()
        ].append(row)
    return groups


@pytest.mark.parametrize("counters", [2, 1000])
def test_marked_duplicates_match_reference_regardless_of_heavy_hitters(spark, counters):
    marked_df = mark_exact_duplicates(make_corpus(spark, ROWS), counters)
    assert Counter(map(tuple, marked_df.collect())) == Counter(
        (doc_id, group[0][0], len(group), rank == 0, digest)
        for digest, group in compute_expected_groups().items()
        for rank, (doc_id, _) in enumerate(group)
    )
    assert not uses_python_udf(marked_df)


def test_keeps_one_complete_row_per_duplicate_group(spark):
    deduplicated_rows = drop_exact_duplicates(make_corpus(spark, ROWS)).collect()
    assert to_multiset(deduplicated_rows, "doc_id", "text") == Counter(
        group[0] for group in compute_expected_groups().values()
    )
    assert preserves_extra_columns(deduplicated_rows)


def test_misra_gries_finds_all_heavy_hitters_within_counter_limit(spark):
    values = [-1] * 8001 + [-2] * 8001 + list(range(23_998))
    random.Random(0).shuffle(values)
    digests_df = spark.createDataFrame(enumerate(values), "serial long, digest long")
    candidates = [
        row.digest for row in misra_gries(digests_df, len(values), counters=4).collect()
    ]
    assert {-1, -2} <= set(candidates) and len(candidates) <= 4


def test_handles_empty_input(spark):
    assert mark_exact_duplicates(make_corpus(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_dir):
    rows = queries.exact_duplicate_groups(spark, data_dir).collect()
    assert Counter(map(tuple, rows)) == run_reference_sql(
        queries_sql.EXACT_DUPLICATE_GROUPS, data_dir
    )
