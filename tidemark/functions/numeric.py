"""Numeric column expressions: rounding, exact thresholds and report formatting."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column, digits: int) -> Column:
    """Round to ``digits`` places, ties to even, as ``rint(x * 10^d) / 10^d``.

    Rounding the scaled double with ``rint`` gives the same answer in every engine that
    follows IEEE arithmetic, unlike decimal-string rounding of the unscaled value.
    """
    scale = F.lit(float(10**digits))
    return F.rint(col * scale) / scale


def exact_fraction(value: float | str | Fraction) -> tuple[int, int]:
    """Numerator and denominator of a threshold read as the decimal it was written as.

    ``0.28`` becomes 7/25, so comparisons such as ``7/25 >= 0.28`` hold exactly.
    """
    if isinstance(value, Fraction):
        frac = value
    else:
        frac = Fraction(str(value))
    return frac.numerator, frac.denominator


def decimal_text(col: Column, digits: int) -> Column:
    """Print a number rounded to ``digits`` places without trailing zeros, keeping one decimal.

    ``0.5`` prints as ``0.5``, ``1`` as ``1.0`` and ``0.0005`` as ``0.0005``; no exponent is used. With no
    digits there is no decimal either: ``100`` prints as ``100``.
    """
    fixed = F.format_string(f"%.{digits}f", round_half_even(col, digits))
    if digits == 0:
        return fixed
    stripped = F.regexp_replace(fixed, "0+$", "")
    return F.regexp_replace(stripped, r"\.$", ".0")


def percent_text(rate: Column, digits: int = 2) -> Column:
    """Show a rate as a percentage with a fixed number of decimals: ``0.5`` is ``50.00%``."""
    return F.format_string(f"%.{digits}f%%", round_half_even(rate * F.lit(100.0), digits))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, null when the denominator is zero or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def step_score(col: Column, upper_bounds: list[float], scores: list[int], otherwise: int) -> Column:
    """Step function with inclusive upper bounds: the first ``col <= bound`` picks its score."""
    expr = None
    for bound, score in zip(upper_bounds, scores, strict=True):
        expr = (F.when(col <= bound, score) if expr is None else expr.when(col <= bound, score))
    return (expr.otherwise(otherwise) if expr is not None else F.lit(otherwise)).cast("int")


def log_likelihood_ratio(both: Column, first: Column, second: Column, total: Column) -> Column:
    """Dunning's ratio for two events: how far the count of both together is from chance.

    ``first`` and ``second`` count each event, ``total`` all trials; all are doubles.
    """
    cells = [(both, first * second), (first - both, first * (total - second)), (second - both, (total - first) * second),
             (total - first - second + both, (total - first) * (total - second))]
    terms = [F.when(observed > 0, observed * F.log(observed * total / expected)).otherwise(0.0) for observed, expected in cells]
    return 2 * (terms[0] + terms[1] + terms[2] + terms[3])
