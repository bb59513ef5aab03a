import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from helpside.llm import near_dedup, queries, queries_sql
from helpside.llm.near_dedup import NearDedupConfig, group_near_duplicates
from helpside.llm.signatures import match_threshold, merge_skip, minhash, shingle_sets
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    Rows,
    to_multiset,
    make_corpus,
    generate_text,
    split_words,
    run_reference_sql,
    words,
)


def compute_shingles(text: str | None) -> set:
    tokens = split_words(text)
    return {tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4))} - {()}


def compute_expected_groups(rows: Rows, threshold_pct: int) -> Counter:
    shingles = [compute_shingles(text) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    eligible_indices = [
        i for i, row in enumerate(rows) if row[0] is not None and shingles[i]
    ]
    for a, b in combinations(eligible_indices, 2):
        overlap = len(shingles[a] & shingles[b])
        if 100 * overlap >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    component_ids = [min(rows[member][0] for member in group) for group in groups]
    return Counter(
        (doc_id, len(doc_shingles), component_id, doc_id == component_id)
        for (doc_id, _), doc_shingles, component_id in zip(
            rows, shingles, component_ids
        )
    )


def generate_near_duplicates(seed: int, size: int, chain_edits: bool) -> list[str]:
    """Generate texts by editing a few words of the first (any earlier one if ``chain_edits``)."""
    rng = random.Random(seed)
    variants = [words(seed, 150)]
    while len(variants) < size:
        tokens = list(rng.choice(variants) if chain_edits else variants[0])
        for _ in range(rng.randint(1, 4)):
            pos = rng.randrange(len(tokens))
            tokens[pos : pos + rng.randint(0, 2)] = words(
                rng.random(), rng.randint(0, 1)
            )
        variants.append(tokens)
    return [" ".join(tokens) for tokens in variants]


@pytest.mark.parametrize("crowd", [2, 24])
def test_groups_match_brute_force_regardless_of_posting_list_threshold(spark, crowd):
    texts = [
        *generate_near_duplicates(1, 120, True),
        *generate_near_duplicates(2, 80, False),
        *generate_near_duplicates(3, 6, True),
    ]
    # Boundary case: sharing 85 of 100 shingles meets the threshold, but 84 does not.
    texts += [
        generate_text("edge", 104),
        generate_text("edge", 89),
        generate_text("miss", 104),
        generate_text("miss", 88),
    ]
    texts += [
        "Two  WORDS",
        "two\nwords",
        "two words more",
        "É",
        "é",
        generate_text("nameless", 60),
    ]
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    grouped = group_near_duplicates(
        make_corpus(spark, rows), NearDedupConfig(0.85, crowd=crowd)
    ).collect()
    assert to_multiset(
        grouped, "doc_id", "n_shingles", "component_id", "kept"
    ) == compute_expected_groups(rows, 85)


def generate_templated_pages(*cluster_sizes: int) -> list[str]:
    """Generate clusters that share 80% of their words, too few to meet the similarity threshold."""
    rng, texts = random.Random(0), []
    for cluster_id, size in enumerate(cluster_sizes):
        for _ in range(size):
            tokens = words("template", 240) + words(("body", cluster_id), 60)
            tokens[rng.randrange(len(tokens))] = f"edit{len(texts)}"
            texts.append(" ".join(tokens))
    return texts


@pytest.mark.parametrize(
    "texts",
    [
        generate_near_duplicates(4, 600, False),
        generate_templated_pages(300, 200, 150, 100),
    ],
    ids=["one family", "families of one template"],
)
def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch, texts):
    pair_counts = []
    original_confirm = near_dedup._confirm

    def confirm_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirm(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_confirm", confirm_spy)
    rows = list(enumerate(texts))
    grouped = group_near_duplicates(make_corpus(spark, rows)).collect()
    assert to_multiset(
        grouped, "doc_id", "n_shingles", "component_id", "kept"
    ) == compute_expected_groups(rows, 80)
    assert sum(pair_counts) < 20 * len(rows)


def test_cluster_is_linked_through_most_central_member(spark, monkeypatch):
    # Each variant has two synthetic edits, so it matches only the original text.
    rng, texts = random.Random(0), []
    for i in range(200):
        tokens = words("original", 150)
        for pos in (rng.randrange(5, 70), rng.randrange(80, 145)):
            tokens[pos] = f"edit{i}"
        texts.append(" ".join(tokens))
    rows = list(enumerate([*texts, " ".join(words("original", 150))]))
    build_postings = near_dedup._post_prefixes
    find_pairs = near_dedup._pairs_across_clans
    candidate_dfs = []

    def build_postings_with_suboptimal_hub(signatures_df, config):
        postings_df = build_postings(signatures_df, config)
        best_node = postings_df.agg(F.max("hub")["node"]).first()[0]
        other_node = signatures_df.where(col("node") != best_node).first().node
        return postings_df.withColumn(
            "hub", col("hub").withField("node", lit(other_node).cast("long"))
        )

    def find_pairs_spy(*args):
        candidate_dfs.append(find_pairs(*args).localCheckpoint())
        return candidate_dfs[-1]

    monkeypatch.setattr(
        near_dedup, "_post_prefixes", build_postings_with_suboptimal_hub
    )
    monkeypatch.setattr(near_dedup, "_pairs_across_clans", find_pairs_spy)
    grouped = group_near_duplicates(
        make_corpus(spark, rows), NearDedupConfig(0.85)
    ).collect()
    assert to_multiset(
        grouped, "doc_id", "n_shingles", "component_id", "kept"
    ) == compute_expected_groups(rows, 85)
    assert candidate_dfs[0].count() < len(rows)


def test_minhash_collision_rate_estimates_jaccard_similarity():
    texts = pa.array(
        [generate_text(0, 204), generate_text(0, 104), generate_text(1, 99)]
    )
    signatures = minhash(*shingle_sets(texts, 5), 4096)
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(0.5, abs=0.03)
    assert not np.isin(signatures[0], signatures[2]).any()


def test_match_threshold_bounds_false_negative_rate():
    # With 4 hashes at similarity 0.5, P(no matches) = 1/16 and P(at most one match) = 5/16.
    assert [match_threshold(4, 0.5, rate) for rate in (0.01, 0.1, 0.4)] == [0, 1, 2]
    assert match_threshold(64, 1.0, 1e-6) == 64
    with pytest.raises(ValueError):
        NearDedupConfig(0.05)


@pytest.mark.parametrize("threshold", [1, 3, 6])
def test_merge_skip_matches_naive_counting(threshold):
    rng = random.Random(threshold)
    for _ in range(200):
        sizes = [rng.randint(0, 20) for _ in range(rng.randint(0, 9))]
        lists = [sorted(rng.sample(range(30), size)) for size in sizes]
        counts = Counter(value for values in lists for value in values)
        assert merge_skip(lists, threshold) == sorted(
            v for v in counts if counts[v] >= threshold
        )


def test_query_matches_reference_sql(spark, data_dir):
    rows = queries.near_duplicate_groups(spark, data_dir).collect()
    assert Counter(map(tuple, rows)) == run_reference_sql(
        queries_sql.NEAR_DUPLICATE_GROUPS, data_dir
    )
