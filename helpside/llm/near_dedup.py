"""Detect near duplicates using an inverted index on MinHash signature coordinates.

1. Documents with identical shingle sets are collapsed into one *node*.
2. Each node is indexed by every (coordinate, value) pair of its signature. Two nodes with enough
   collisions must co-occur in the shortest posting lists of both, their *prefixes*. Only those
   lists are merged, skipping entries that cannot reach the required count.
3. Collisions are counted on the signatures of the resulting candidate pairs. Pairs that reach the
   match threshold are verified against their full shingle sets.
4. A posting list too long to merge is *hot*, and its *hub* is the member with the highest total
   token frequency. A node is compared with its top-ranked hub, falling back to the hub it collides
   with most. Signatures cannot identify the member closest to a cluster's common text, so the node
   is also compared with the most central members according to the full shingle sets.
5. The edges found so far are grouped into connected components. Remaining edges between nodes in
   hot lists are found exactly, by prefix filtering on their full sets. Only pairs from different
   components are checked, and each match merges their components.

The cost of a near-duplicate cluster is therefore proportional to its size rather than its number of
pairs, even if it shares most of its text with other clusters.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
)

from helpside.distributed.components import connected_components
from helpside.llm.batches import to_list_array, map_chunks
from helpside.llm.documents import (
    KEY,
    attach_results,
    join_by_key,
    key_columns,
    select_keyed_texts,
    text_or_empty,
)
from helpside.llm.expressions import int_divide
from helpside.llm.scratch import join_summary, store, stores_result
from helpside.llm.signatures import (
    match_threshold,
    merge_skip,
    minhash,
    set_digests,
    shingle_sets,
)

# Prefixes are sized so that a similar pair has at least this many collisions within them.
_PREFIX_COLLISIONS = 3

_TOKENS = pa.list_(pa.int64())
_SKETCHES = pa.schema(
    {
        "doc_id": pa.int64(),
        "version": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "tokens": _TOKENS,
    }
)
_SETS = pa.schema({"node": pa.int64(), "tokens": _TOKENS})


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    Attributes:
        similarity: the minimum Jaccard similarity for two shingle sets to match.
        shingle_words: the number of words per shingle.
        coordinates: the MinHash signature length.
        miss_rate: the probability that a pair at exactly ``similarity`` misses the match threshold.
        crowd: the length at which a posting list is treated as hot. Affects performance only.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    coordinates: int = 64
    miss_rate: float = 1e-6
    crowd: int = 24

    def __post_init__(self):
        if not 0 < self.similarity <= 1 or self.collisions < _PREFIX_COLLISIONS:
            raise ValueError(
                "The similarity must be at most 1, and high enough for the signature."
            )

    @property
    def collisions(self) -> int:
        """The match threshold: the minimum number of coordinates on which a pair must agree."""
        return match_threshold(self.coordinates, self.similarity, self.miss_rate)

    def largest_union(self, overlap: Column) -> Column:
        """Return the maximum union size of similar sets with this overlap, using exact arithmetic."""
        ratio = Fraction(self.similarity).limit_denominator(10_000)
        return int_divide(overlap.cast("long") * ratio.denominator, ratio.numerator)


@stores_result
def group_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return the key, ``n_shingles``, ``component_id`` and ``kept`` flag for every row.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with too few words forms
    a single shingle. ``component_id`` is the smallest id in the connected component, and that
    document is kept. If different texts share that id, only one of them is kept.

    Rows with a null id or a null, empty or blank text never match and are always kept. Rows with
    the same id and text get the same result. Other input columns are ignored, and empty input
    gives empty output.
    """
    sketches = store(_compute_sketches(docs, config))
    is_eligible = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    nodes = store(
        sketches.where(is_eligible)
        .groupBy("digest")
        .agg(F.min(struct(*KEY, "n_shingles", "tokens")).alias("first"))
        .select("digest", "first.*", monotonically_increasing_id().alias("node"))
    )
    components = _find_components(docs, nodes, config)
    members = store(
        nodes.join(components, "node", "left").select(
            "digest",
            struct(*KEY).alias("own"),
            coalesce("component", "node").alias("group"),
        )
    )
    canonical_keys = members.groupBy("group").agg(F.min("own").alias("head"))
    canonical_by_digest = join_summary(members, canonical_keys, "group").select(
        "digest", "head"
    )
    canonical_key = when(is_eligible, col("head")).otherwise(struct(*KEY))
    return join_summary(sketches, canonical_by_digest, "digest", "left").select(
        *KEY,
        "n_shingles",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == struct(*KEY)).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` keeps, with all columns unchanged."""
    duplicates = group_near_duplicates(docs, config).where(~col("kept"))
    flagged = attach_results(docs, duplicates.select(*KEY, "kept").distinct())
    return flagged.where(col("kept").isNull()).select("row.*")


def _compute_sketches(docs: DataFrame, config: NearDedupConfig) -> DataFrame:
    shingle_words = config.shingle_words
    coordinates = config.coordinates

    def sketch_batch(batch: pa.RecordBatch) -> dict:
        shingles, bounds = shingle_sets(batch["text"], shingle_words)
        signatures = minhash(shingles, bounds, coordinates).ravel().view(np.int64)
        return {
            "doc_id": batch["doc_id"],
            "version": batch["version"],
            "n_shingles": np.diff(bounds),
            "digest": set_digests(shingles, bounds),
            "tokens": to_list_array(coordinates * np.arange(len(bounds)), signatures),
        }

    return map_chunks(
        docs.select(*key_columns(), text_or_empty()), sketch_batch, _SKETCHES
    )


def _find_components(
    docs: DataFrame, nodes: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Return the connected ``component`` of every ``node`` that has a near duplicate."""
    signatures = nodes.select("node", "tokens")
    postings = store(_post_prefixes(signatures, config))
    is_hot = col("length") >= config.crowd
    hot_nodes = store(
        postings.where(is_hot).groupBy("node").agg(F.max("hub")["node"].alias("hub"))
    )
    hub_pairs = hot_nodes.select(col("node").alias("a"), col("hub").alias("b")).where(
        "a != b"
    )
    candidates = store(
        _merge_posting_lists(postings.where(~is_hot)).union(hub_pairs).distinct()
    )
    above_threshold = _compute_overlaps(candidates, signatures).where(
        col("overlap") >= config.collisions
    )
    signature_matches = store(above_threshold.select("a", "b"))

    matched_nodes = signature_matches.select(explode(array("a", "b")).alias("node"))
    nodes_to_verify = nodes.join(
        matched_nodes.union(hot_nodes.select("node")).distinct(), "node", "left_semi"
    )
    shingles = store(_compute_shingle_sets(docs, nodes_to_verify, config.shingle_words))
    edges = store(_confirm(signature_matches, shingles, config))
    if hot_nodes.isEmpty():
        return connected_components(edges)

    rejected_pairs = hub_pairs.join(edges, ["a", "b"], "left_anti")
    fallback_pairs = _find_closest_hubs(
        rejected_pairs, postings.where(is_hot), signatures, config
    )
    entries = store(
        _build_prefix_postings(shingles.join(hot_nodes, "node", "left_semi"), config)
    )
    extra_candidates = store(
        fallback_pairs.union(_pair_with_central_members(entries)).distinct()
    )
    components = store(
        connected_components(edges.union(_confirm(extra_candidates, shingles, config)))
    )
    cross_edges = store(
        _confirm(store(_pairs_across_clans(entries, components)), shingles, config)
    )
    return (
        components
        if cross_edges.isEmpty()
        else connected_components(cross_edges.union(components))
    )


def _find_closest_hubs(
    rejected_pairs: DataFrame,
    hot_postings: DataFrame,
    signatures: DataFrame,
    config: NearDedupConfig,
) -> DataFrame:
    """For each node ``a`` that did not match its hub ``b``, find the other hub with most collisions.

    A hub has the highest typicality in its list, so within a cluster these edges lead to one member.
    """
    hub_pairs = hot_postings.select(
        col("node").alias("a"), col("hub.node").alias("b")
    ).where("a != b")
    candidates = (
        hub_pairs.join(rejected_pairs.toDF("a", "tried"), "a")
        .where("b != tried")
        .drop("tried")
    )
    overlaps = _compute_overlaps(store(candidates.distinct()), signatures)
    signature_matches = overlaps.where(col("overlap") >= config.collisions)
    return signature_matches.groupBy("a").agg(
        F.max(struct("overlap", "b"))["b"].alias("b")
    )


def _order_tokens_by_rarity(token_sets: DataFrame) -> DataFrame:
    """Rank each ``token`` that a ``node`` shares with another, in one global order, rarest first.

    ``remaining`` counts the node's tokens from this one onwards. It bounds the overlap with any node
    whose first common token is this one. ``typicality`` is the total frequency of the shared tokens.
    """
    postings = token_sets.select("node", explode("tokens").alias("token"))
    shared = join_summary(
        postings, postings.groupBy("token").count().where("count > 1"), "token"
    )
    sorted_tokens = sort_array(collect_list(struct("count", "token"))).alias("lists")
    tokens_by_node = shared.groupBy("node").agg(sorted_tokens)
    ranked = tokens_by_node.select(
        "node",
        F.size("lists").alias("n_shared"),
        aggregate("lists.count", lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "typicality"
        ),
        "lists.token",
    ).select(
        "node", "n_shared", "typicality", posexplode("token").alias("rank", "token")
    )
    return ranked.withColumn("remaining", col("n_shared") - col("rank"))


def _post_prefixes(signatures: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Build postings for signature prefixes, each with its posting list's ``length`` and ``hub``."""
    in_prefix = col("remaining") > config.collisions - _PREFIX_COLLISIONS
    prefixes = _order_tokens_by_rarity(signatures).where(in_prefix)
    entries = store(prefixes.select("token", "typicality", "node"))
    token_stats = entries.groupBy("token").agg(
        count("*").alias("length"), F.max(struct("typicality", "node")).alias("hub")
    )
    return join_summary(
        entries.drop("typicality"), token_stats.where("length > 1"), "token"
    )


def _merge_posting_lists(postings: DataFrame) -> DataFrame:
    """Find pairs that co-occur in enough short lists. A node's lists are few and short by design."""

    @arrow_udf("array<long>")
    def find_candidates(lists_by_node: pa.Array) -> pa.Array:
        merged = [
            merge_skip(lists.as_py(), _PREFIX_COLLISIONS) for lists in lists_by_node
        ]
        return pa.array(merged, _TOKENS)

    posting_lists = postings.groupBy("token").agg(
        sort_array(collect_list("node")).alias("members")
    )
    probes = posting_lists.select(
        "members", posexplode("members").alias("rank", "a")
    ).where("rank > 0")
    preceding_members = collect_list(F.slice("members", 1, col("rank"))).alias(
        "earlier"
    )
    grouped = probes.groupBy("a").agg(preceding_members)
    return grouped.select("a", explode(find_candidates("earlier")).alias("b"))


def _compute_shingle_sets(
    docs: DataFrame, nodes: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute shingle sets for ``nodes`` only. Storing them all would take twice the corpus size."""

    def shingle_batch(batch: pa.RecordBatch) -> dict:
        shingles, bounds = shingle_sets(batch["text"], shingle_words)
        return {
            "node": batch["node"],
            "tokens": to_list_array(bounds, shingles.view(np.int64)),
        }

    texts = join_by_key(
        select_keyed_texts(docs), nodes.select(*KEY, "node")
    ).dropDuplicates(KEY)
    return map_chunks(texts.select("node", "text"), shingle_batch, _SETS)


def _compute_overlaps(pairs: DataFrame, token_sets: DataFrame) -> DataFrame:
    """Compute each pair's ``overlap`` and summed ``sizes``. Hubs are in ``b``, which is joined last."""
    for side in "ab":
        pairs = pairs.join(token_sets.toDF(side, f"tokens_{side}").hint("merge"), side)
    return pairs.select(
        "a",
        "b",
        F.size(array_intersect("tokens_a", "tokens_b")).alias("overlap"),
        (F.size("tokens_a") + F.size("tokens_b")).alias("sizes"),
    )


def _confirm(
    pairs: DataFrame, shingles: DataFrame, config: NearDedupConfig
) -> DataFrame:
    overlap = col("overlap")
    is_similar = col("sizes") - overlap <= config.largest_union(overlap)
    return _compute_overlaps(pairs, shingles).where(is_similar).select("a", "b")


def _build_prefix_postings(shingles: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Build postings such that any two similar shingle sets share at least one posting list.

    This is the prefix and positional filter of Xiao et al., "Efficient similarity joins for near
    duplicate detection" (2008). An entry's ``reach`` is the size of the largest set that it could
    match.
    """
    size = col("n_shingles")
    remaining = col("remaining")
    max_union = config.largest_union(remaining)
    sizes = shingles.select("node", F.size("tokens").alias("n_shingles"))
    prefixes = (
        _order_tokens_by_rarity(shingles).join(sizes, "node").where(size <= max_union)
    )
    max_match_size = (max_union + remaining - size).alias("reach")
    return prefixes.select("token", "node", "typicality", size, max_match_size)


def _pair_with_central_members(entries: DataFrame) -> DataFrame:
    """Pair each node ``a`` in a posting list with the member ``b`` whose shingles are most common."""
    size = col("n_shingles")
    member = struct(
        (col("typicality") / size).alias("centrality"), "node", size, "reach"
    )
    centres = entries.groupBy("token").agg(F.max(member).alias("centre"))
    can_match = (size <= col("centre.reach")) & (
        col("centre.n_shingles") <= col("reach")
    )
    candidates = join_summary(entries, centres, "token").where(can_match)
    return candidates.select(
        col("node").alias("a"), col("centre.node").alias("b")
    ).where("a != b")


def _pairs_across_clans(prefixes: DataFrame, components: DataFrame) -> DataFrame:
    """Return all candidate pairs of nodes from hot lists that are not yet in the same component.

    Each posting list is probed only by nodes outside the component of its highest-typicality member.
    """
    size = col("n_shingles")
    component = coalesce("component", "node").alias("clan")
    entries = store(
        prefixes.join(components, "node", "left").select(*prefixes.columns, component)
    )
    token_stats = entries.groupBy("token").agg(
        max_by("clan", "typicality").alias("main"),
        F.min(size).alias("smallest"),
        F.max("reach").alias("farthest"),
    )
    can_match = (col("reach") >= col("smallest")) & (size <= col("farthest"))
    is_main = (col("clan") == col("main")).alias("is_main")
    entry = struct("node", "clan", size, "reach", is_main).alias("b")
    candidates = store(
        join_summary(entries, token_stats, "token")
        .where(can_match)
        .select("token", entry)
    )

    probes = candidates.where(~col("b.is_main")).withColumnRenamed("b", "a")
    pairs = probes.join(candidates.hint("merge"), "token").where(
        (col("a.clan") != col("b.clan"))
        & (col("b.is_main") | (col("a.node") > col("b.node")))
        & (col("a.n_shingles") <= col("b.reach"))
        & (col("b.n_shingles") <= col("a.reach"))
    )
    return pairs.select(col("a.node").alias("a"), col("b.node").alias("b")).distinct()
