"""Constants that define the metrics and the ingestion policy."""

from dataclasses import dataclass

# Height bands from shortest to tallest, named after their default bounds in inches.
BAND_NAMES = ("lte75", "lte78", "lte81", "gte82")
BAND_POSS = tuple(f"poss_{name}" for name in BAND_NAMES)
BAND_FREQS = tuple(f"freq_{name}" for name in BAND_NAMES)

# Scores are compared at this precision so that floating-point summation order cannot break ties.
SCORE_DECIMALS = 9

# Maximum number of fetch attempts per page.
MAX_ATTEMPTS = 10

# A defender file with fewer rows may come from a partially loaded page.
MIN_FILE_ROWS = 50


@dataclass(frozen=True)
class Rules:
    """Parameters of the defender metrics.

    Attributes:
        free_throw_weight: the fraction of a play counted for each free-throw attempt.
        usage_exponent: the exponent in ``usage = plays / possessions ** exponent``. 1 gives the
            per-possession rate; the default also rewards volume.
        min_poss: the minimum matched possessions required for a defender to be ranked.
        band_limits: the inclusive upper bound in inches of each height band except the last.
            Changing the bounds does not change the band names or the published column names.
        entropy_smoothing: the epsilon added inside the logarithm to avoid log(0) for empty bands.
    """

    free_throw_weight: float = 0.44
    usage_exponent: float = 0.5
    min_poss: float = 100.0
    band_limits: tuple[int, int, int] = (75, 78, 81)
    entropy_smoothing: float = 0.0001


DEFAULT_RULES = Rules()
