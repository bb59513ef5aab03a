"""Large sparse linear systems. A vector is a DataFrame with ``node`` and ``value`` columns."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    expr,
    first,
    get,
    lit,
    pmod,
    posexplode,
    shiftright,
    transform,
    zeroifnull,
)

from helpside.distributed.tiles import TileGrid, Parts
from helpside.functions.measures import sum_columns, total
from helpside.workspace import pin

_BYTES_PER_VALUE = 8
_BYTES_PER_BLOCK = 16


class ConvergenceError(RuntimeError):
    """Raised when a solver hits its iteration limit before reaching its tolerance."""


@dataclass(frozen=True)
class BlockLayout:
    """The *packed* vector layout: one row per ``block`` of ``2 ** bits`` consecutive nodes.

    All other columns are arrays, with null for missing nodes. With contiguous node ids, each value
    takes little more than its eight bytes in a shuffle or a hash table.
    """

    bits: int = 0

    @property
    def size(self) -> int:
        """The number of nodes per block."""
        return 1 << self.bits

    def number(self, node_col: str) -> Column:
        """Return the block index of ``node_col``."""
        return shiftright(col(node_col).cast("long"), self.bits)

    def slot(self, node_col: str) -> Column:
        """Return the offset of ``node_col`` within its block."""
        return col(node_col).bitwiseAND(self.size - 1).cast("int")

    def sums(self, node_col: str, value_col: str) -> Column:
        """Return an expression that aggregates a block's rows into an array of per-node sums."""
        slot_expr = f"({node_col} & {self.size - 1})"
        sum_exprs = [
            f"sum(if({slot_expr} = {slot}, {value_col}, NULL))"
            for slot in range(self.size)
        ]
        return expr(f"array({', '.join(sum_exprs)})")

    def pack(self, vector: DataFrame) -> DataFrame:
        """Pack all columns into blocks, summing rows that share a node."""
        arrays = [
            self.sums("node", name).alias(name)
            for name in vector.columns
            if name != "node"
        ]
        return vector.groupBy(self.number("node").alias("block")).agg(*arrays)

    def unpack(self, packed: DataFrame) -> DataFrame:
        """Explode blocks into one row per node with a non-null ``value``."""
        array_cols = [name for name in packed.columns if name != "block"]
        exploded = packed.select(
            "block", posexplode(arrays_zip(*array_cols)).alias("slot", "cells")
        )
        node = (col("block") * self.size + col("slot")).alias("node")
        return exploded.select(node, "cells.*").where(col("value").isNotNull())


class SparseMatrix:
    """A matrix of (``source``, ``target``, ``weight``) entries, tiled once for repeated products.

    Multiplying by the matrix or its transpose never shuffles the entries, only a few rows per
    block. Use it as a context manager to unpersist its cache on exit.

    Args:
        n_entries: the approximate entry count; must be 0 only if the matrix is empty.
        parts: independent groups of blocks, assigned by block index modulo ``parts.count``. No
            entry may connect two parts.
        scales: maps ``source`` or ``target`` to a vector whose value at that endpoint multiplies
            each weight. Scaling happens after tiling, so the factors are not shuffled with the
            entries.
    """

    def __init__(
        self,
        entries: DataFrame,
        n_nodes: int,
        n_entries: int,
        parts: Parts = Parts(),
        blocks: BlockLayout = BlockLayout(),
        scales: Mapping[str, DataFrame] | None = None,
    ):
        n_bytes = n_nodes * _BYTES_PER_VALUE + n_nodes // blocks.size * _BYTES_PER_BLOCK
        self._grid = TileGrid(entries.sparkSession, parts, n_bytes, both_ends=True)
        self._blocks = blocks
        self._n_parts = lit(parts.count)
        source_block = blocks.number("source")
        target_block = blocks.number("target")
        tiled = self._grid.lay_out(
            entries, pmod(source_block, self._n_parts), source_block, target_block
        )
        for endpoint, scale in (scales or {}).items():
            tiled = self._terms(tiled, blocks.pack(scale), endpoint)
        self._entries = tiled.persist()
        if n_entries:
            # Until the cache is populated, Spark doesn't know its partitioning and would reshuffle.
            self._entries.count()

    def __enter__(self) -> "SparseMatrix":
        return self

    def __exit__(self, *_) -> None:
        self._entries.unpersist()

    def times(self, vector: DataFrame) -> DataFrame:
        """Multiply the matrix by ``vector``, summing weight times source value for each target."""
        return self._blocks.unpack(
            self.forward(self._blocks.pack(vector.select("node", "value")))
        )

    def forward(self, packed: DataFrame) -> DataFrame:
        """Compute the same product as ``times``, with packed input and output."""
        terms = self._terms(self._entries, packed, "source")
        return self._sums(terms, "target", self._grid.n_columns)

    def backward(self, packed: DataFrame) -> DataFrame:
        """Multiply the transpose by a packed vector, mapping target values to per-source sums."""
        terms = self._terms(self._entries, packed, "target")
        return self._sums(terms, "source", self._grid.n_rows)

    def _terms(self, tiled: DataFrame, packed: DataFrame, endpoint: str) -> DataFrame:
        """Multiply each entry's weight by the vector's value at its ``endpoint``."""
        join = self._grid.join if endpoint == "source" else self._grid.join_across
        keyed = tiled.withColumn("block", self._blocks.number(endpoint))
        joined = join(keyed, packed, pmod("block", self._n_parts), ["block"], "inner")
        term = col("weight") * get("value", self._blocks.slot(endpoint))
        return joined.select("_tile", "source", "target", term.alias("weight"))

    def _sums(self, terms: DataFrame, endpoint: str, n_splits: int) -> DataFrame:
        # With a single split, all terms of a block are already co-located in one tile.
        tile_keys = ["_tile"] if n_splits == 1 else []
        grouped = terms.groupBy(
            *tile_keys, self._blocks.number(endpoint).alias("block")
        )
        return grouped.agg(self._blocks.sums(endpoint, "weight").alias("value")).drop(
            "_tile"
        )


def solve_fixed_point(
    constant: DataFrame,
    operator: Callable[[DataFrame], DataFrame],
    tolerance: Column,
    steps_per_cycle: int = 8,
    max_cycles: int = 200,
    blocks: BlockLayout = BlockLayout(),
) -> DataFrame:
    """Solve ``x = constant + operator(x)`` for ``x``, where the operator is a linear contraction.

    Each cycle applies the operator a few times and then takes the combination of those steps that
    minimises the residual (restarted GMRES). This needs several times fewer passes over the matrix
    than plain fixed-point iteration, and only a small Gram matrix is collected to the driver.

    Args:
        constant: a vector covering every node, with an ``importance`` column that weights its
            squared residual. The weights affect only convergence speed. Rows that share a node
            are summed.
        operator: takes and returns vectors packed in the ``blocks`` layout.
        tolerance: the maximum residual per node, as an expression over its ``value`` and the other
            columns of ``constant``.
    """
    initial = constant.withColumn("r0", col("value")).withColumn("value", lit(0.0))
    state = pin(blocks.pack(initial))

    def max_scaled_residual() -> float:
        return (
            blocks.unpack(state).agg(F.max(F.abs("r0") / tolerance)).first()[0] or 0.0
        )

    residual_ratio = max_scaled_residual()
    n_steps = steps_per_cycle
    for _ in range(max_cycles):
        if residual_ratio <= 1:
            solution = (col("value") + col("r0")).alias("value")
            return blocks.unpack(state).select("node", solution)
        state = _run_cycle(state, operator, n_steps, blocks)
        prev_ratio = residual_ratio
        residual_ratio = max_scaled_residual()
        n_steps = _estimate_steps(
            residual_ratio,
            (residual_ratio / prev_ratio) ** (1 / n_steps),
            steps_per_cycle,
        )
    raise ConvergenceError(
        f"A residual of {residual_ratio:.3g} times the tolerance is left."
    )


def _estimate_steps(residual_ratio: float, rate: float, max_steps: int) -> int:
    """Return the steps to converge at the last cycle's ``rate``, plus one, up to ``max_steps``."""
    return next(
        (
            steps + 1
            for steps in range(1, max_steps)
            if residual_ratio * rate**steps <= 1
        ),
        max_steps,
    )


def _run_cycle(
    state: DataFrame,
    operator: Callable[[DataFrame], DataFrame],
    n_steps: int,
    blocks: BlockLayout,
) -> DataFrame:
    """Run one GMRES cycle, updating each node's ``value`` and residual ``r0``."""
    steps = _iterate_residuals(state, operator, n_steps)
    residual_cols = [f"r{step}" for step in range(n_steps + 1)]
    residuals = [zeroifnull(name) for name in residual_cols]
    weights = _solve_step_weights(
        _gram_matrix(
            blocks.unpack(steps), [residuals[0], *_residual_differences(residuals)]
        )
    )

    def residuals_at(slot: Column) -> list[Column]:
        return [coalesce(get(name, slot), lit(0.0)) for name in residual_cols]

    def weighted_sum(terms: list[Column]) -> Column:
        return sum_columns(weight * term for weight, term in zip(weights, terms))

    next_value = transform(
        "value", lambda value, slot: value + weighted_sum(residuals_at(slot))
    )
    next_residual = transform(
        "r0",
        lambda residual, slot: residual
        - weighted_sum(_residual_differences(residuals_at(slot))),
    )
    return steps.withColumns({"value": next_value, "r0": next_residual}).drop(
        *residual_cols[1:]
    )


def _residual_differences(residuals: list[Column]) -> list[Column]:
    return [before - after for before, after in pairwise(residuals)]


def _iterate_residuals(
    state: DataFrame, operator: Callable[[DataFrame], DataFrame], n_steps: int
) -> DataFrame:
    """Add columns ``r1``, ``r2``, etc. holding the residual after each fixed-point iteration."""
    dfs = [state]
    residual = state.select("block", col("r0").alias("value"))
    for step in range(1, n_steps + 1):
        residual = pin(operator(residual))
        dfs.append(residual.withColumnRenamed("value", f"r{step}"))
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
    array_cols = [name for name in unioned.columns if name != "block"]
    arrays = [first(name, ignorenulls=True).alias(name) for name in array_cols]
    return pin(unioned.groupBy("block").agg(*arrays))


def _gram_matrix(df: DataFrame, vectors: list[Column]) -> np.ndarray:
    index_pairs = list(combinations_with_replacement(range(len(vectors)), 2))
    products = [
        total(col("importance") * vectors[i] * vectors[j]) for i, j in index_pairs
    ]
    gram = np.zeros((len(vectors), len(vectors)))
    for (i, j), product in zip(index_pairs, df.agg(*products).first()):
        gram[i, j] = gram[j, i] = product
    return gram


def _solve_step_weights(gram: np.ndarray) -> list[float]:
    """Return least-squares step weights, or unit weights (plain iteration) if progress stalls."""
    scale = np.sqrt(np.diag(gram)[1:])
    scale[scale == 0] = 1
    normal_matrix = gram[1:, 1:] / np.outer(scale, scale)
    weights = (
        np.linalg.lstsq(normal_matrix, gram[0, 1:] / scale, rcond=1e-14)[0] / scale
    )
    stalled = weights @ gram[0, 1:] < 0.001 * gram[0, 0]
    return [1.0] * len(weights) if stalled else weights.tolist()
