"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from helpside.distributed.joins import Measured, lookup_join, materialize_with_stats
from helpside.workspace import pin, materialize_as_parquet

# Pointer jumps per round. Each replaces a node's leader with that leader's leader, saving rounds.
_POINTER_JUMPS = 2
# At this size (1.6 MB of edges), further rounds of a dozen shuffles each are not worth the cost.
_LOCAL_MERGE_MAX_EDGES = 100_000


def connected_components(
    edges: DataFrame, max_local_edges: int = _LOCAL_MERGE_MAX_EDGES
) -> DataFrame:
    """Label each ``node`` with its ``component``, given undirected edges of ids ``a`` and ``b``.

    Each round merges every node into a pseudo-random nearby node. The graph shrinks by a constant
    factor per round, so even a long chain takes only O(log n) rounds. Once at most
    ``max_local_edges`` edges remain, a single task merges them. Node ids are integers, and each
    label is the id of one of the component's nodes.
    """
    leader_maps: list[Measured] = []
    remaining = pin(edges.select("a", "b"))
    while remaining.count() > max_local_edges:
        leader_maps.append(_choose_leaders(remaining, seed=len(leader_maps)))
        # A checkpoint would inherit the joins' size estimate, whose digit count multiplies every
        # round until query planning stalls. Writing Parquet resets the estimate to the actual size.
        remaining = materialize_as_parquet(_contract_edges(remaining, leader_maps[-1]))

    # Propagate labels in reverse order, so each join has only as many rows as its round had nodes.
    local_labels = (
        remaining.dropna()
        .repartition(1)
        .mapInArrow(_local_union_find, "node long, component long")
    )
    labels = materialize_with_stats(local_labels)
    for leader_map in reversed(leader_maps):
        labels = replace(
            leader_map, rows=_relabel_nodes(leader_map.rows, labels, leader_map.rows)
        )
    return labels.rows


def _local_union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union each root with its smallest adjacent root until no edge spans two components."""
    edge_arrays = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    if not edge_arrays:
        return
    nodes, edges = np.unique(
        np.concatenate(edge_arrays).astype(np.int64), return_inverse=True
    )
    edges = edges.reshape(-1, 2)
    roots = np.arange(len(nodes))
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
    yield pa.record_batch({"node": nodes, "component": nodes[roots]})


def _choose_leaders(edges: DataFrame, seed: int) -> Measured:
    def node_hash(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    edge_leader = when(node_hash("a") <= node_hash("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        edge_leader.alias("offer"), explode(array("a", "b")).alias("node")
    )
    best_candidate = min_by("offer", node_hash("offer")).alias("component")
    initial_leaders = materialize_with_stats(
        candidates.groupBy("node").agg(best_candidate)
    )
    leaders = initial_leaders.rows
    for _ in range(_POINTER_JUMPS):
        leaders = _relabel_nodes(leaders, initial_leaders, initial_leaders.rows)
    return replace(initial_leaders, rows=pin(leaders))


def _relabel_nodes(
    labels: DataFrame, leaders: Measured, key_source: DataFrame
) -> DataFrame:
    """Replace each label with its leader, if any. The row count and byte size are unchanged."""
    leader_lookup = leaders.select(
        col("node").alias("component"), col("component").alias("leader")
    )
    joined = lookup_join(labels, leader_lookup, ["component"], "left", key_source)
    return joined.select("node", coalesce("leader", "component").alias("component"))


def _contract_edges(edges: DataFrame, leaders: Measured) -> DataFrame:
    joined = edges
    for endpoint in "ab":
        lookup = leaders.select(
            col("node").alias(endpoint), col("component").alias(f"leader_{endpoint}")
        )
        joined = lookup_join(joined, lookup, [endpoint], key_source=edges)
    leader_cols = ("leader_a", "leader_b")
    return (
        joined.where(col("leader_a") != col("leader_b"))
        .select(least(*leader_cols).alias("a"), greatest(*leader_cols).alias("b"))
        .distinct()
    )
