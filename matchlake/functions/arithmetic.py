"""Ratios, rounding and number formatting."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlake.functions.columns import ColumnOrName, as_column


def zero_guard(divisor: ColumnOrName) -> Column:
    """Replace 0 with 1. Unlike ``greatest``, this preserves nulls and negative values."""
    divisor = as_column(divisor)
    return F.when(divisor == 0, 1).otherwise(divisor)


def round_scaled(value: ColumnOrName, decimals: int) -> Column:
    """Scale the double, round half to even and scale back, so that 23/40 gives 0.57.

    This matches NumPy. Spark's ``round`` and ``bround`` use the value's decimal representation
    instead, and give different results on some ties.
    """
    scale = 10**decimals
    return F.rint(as_column(value) * scale) / scale


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``(numerator / denominator) * 100``, unrounded, or null if ``denominator`` is 0."""
    return F.try_divide(numerator, denominator) * 100


def kda_ratio(takedowns: ColumnOrName, deaths: ColumnOrName) -> Column:
    """Return takedowns (kills plus assists) per death, treating zero deaths as one."""
    return as_column(takedowns) / zero_guard(deaths)


def match_kda(
    kills: ColumnOrName, deaths: ColumnOrName, assists: ColumnOrName
) -> Column:
    """Return one game's KDA rounded to two decimals, summing as doubles to avoid overflow."""
    takedowns = as_column(kills).cast("double") + as_column(assists)
    return round_scaled(kda_ratio(takedowns, deaths), 2)


def two_decimals(value: ColumnOrName) -> Column:
    """Format with a decimal point and exactly two decimals in any locale, never as ``-0.00``."""
    return round_scaled(value, 2).cast("decimal(38,2)").cast("string")


def varies(value: ColumnOrName) -> Column:
    """Return an aggregate that checks for at least two distinct values.

    Variance is unreliable here: merging partitions introduces rounding error even for a constant.
    """
    return F.min(value) < F.max(value)


def weighted_sum(weights: Sequence[float], terms: Sequence[ColumnOrName]) -> Column:
    """Return the sum of each term multiplied by its weight."""
    return sum(
        float(weight) * as_column(term)
        for weight, term in zip(weights, terms, strict=True)
    )


def logistic(log_odds: ColumnOrName) -> Column:
    """Convert ``log_odds`` to a probability strictly between 0 and 1."""
    # Above about 36, the result rounds to 1 in double precision.
    clamped = F.least(F.greatest(log_odds, F.lit(-35.0)), F.lit(35.0))
    return 1 / (1 + F.exp(-clamped))
