"""Metric formulas and the aggregates they are built from."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lit,
    log,
    rint,
    try_divide,
    when,
)

from helpside.rules import (
    BAND_FREQS,
    BAND_NAMES,
    BAND_POSS,
    DEFAULT_RULES,
    SCORE_DECIMALS,
    Rules,
)


def _column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of ``columns``."""
    return reduce(operator.add, columns)


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 instead of null if there are none."""
    return coalesce(F.sum(value), lit(0))


def tenths(poss: Column | str) -> Column:
    """Convert possessions to a whole number of tenths.

    Whole numbers sum exactly in any order, so thresholds and ties never depend on
    partitioning, and they are much cheaper to add than wide decimals.
    """
    return rint(_column(poss).cast("double") * 10)


def total_poss(poss: Column | str = "poss") -> Column:
    """Return the exact sum of possessions as a double."""
    return total(tenths(poss)) / 10


def weighted_mean(value: Column | str, poss: Column | str = "poss") -> Column:
    """Return the possession-weighted mean of rows with a weight, or null if any lacks a value."""
    weight = tenths(poss)
    weighted = _column(value) * weight
    is_complete = count(weighted) == count(weight)
    return when(is_complete, try_divide(F.sum(weighted), F.sum(weight)))


def per_100(amount: Column | str, poss: Column | str = "poss") -> Column:
    """Return ``amount`` per 100 possessions, or null if there are no possessions."""
    return try_divide(100.0 * _column(amount), _column(poss))


def two_point_split() -> dict[str, Column]:
    """Derive two-point makes and attempts; the raw field-goal counts include threes."""
    return {"fg2m": col("fgm") - col("fg3m"), "fg2a": col("fga") - col("fg3a")}


def plays(rules: Rules = DEFAULT_RULES) -> Column:
    """Estimate the possessions that the attacker ended with a shot, a turnover or free throws."""
    return col("fg2a") + col("fg3a") + col("tov") + rules.free_throw_weight * col("fta")


def adjusted_usage(rules: Rules = DEFAULT_RULES) -> Column:
    """Compute usage from an attacker's season totals; null if there are no possessions."""
    poss = col("poss")
    return when(poss > 0, plays(rules) / F.pow(poss, rules.usage_exponent))


def height_band_index(rules: Rules = DEFAULT_RULES) -> Column:
    """Return the 0-based band index of ``height_in``, shortest first; null if height is unknown."""
    return sum_columns(
        (col("height_in") > limit).cast("int") for limit in rules.band_limits
    )


def height_band(rules: Rules = DEFAULT_RULES) -> Column:
    """Return the band name for ``height_in``."""
    return get(lit(list(BAND_NAMES)), height_band_index(rules))


def band_possessions(poss: str = "poss", rules: Rules = DEFAULT_RULES) -> list[Column]:
    """Sum possessions per band of ``height_in``, excluding unknown heights."""
    band = height_band_index(rules)
    return [
        total_poss(when(band == index, col(poss))).alias(name)
        for index, name in enumerate(BAND_POSS)
    ]


def band_frequencies(total_col: str) -> dict[str, Column]:
    """Return each band's possessions as a share of ``total_col``."""
    return {
        freq_col: try_divide(tenths(poss_col), tenths(total_col))
        for freq_col, poss_col in zip(BAND_FREQS, BAND_POSS)
    }


def versatility_entropy(rules: Rules = DEFAULT_RULES) -> Column:
    """Compute smoothed Shannon entropy of the band shares; highest for an even mix of heights."""
    shares = map(col, BAND_FREQS)
    return 0.0 - sum_columns(
        share * log(share + rules.entropy_smoothing) for share in shares
    )


def meets_min_sample(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether ``poss_matched`` meets the minimum sample size."""
    return col("poss_matched") >= rules.min_poss


def mask_small_sample(score: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Return ``score``, or null if it is based on too few possessions to be ranked."""
    return when(meets_min_sample(rules), _column(score))


def round_score(score: Column | str) -> Column:
    """Round ``score`` to the precision used for sorting and detecting ties."""
    return F.round(score, SCORE_DECIMALS)
