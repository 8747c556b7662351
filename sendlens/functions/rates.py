"""Exact rate arithmetic.

Rates are percentages of two counts, rounded half away from zero.  Doing this in floating
point would round ties such as 1/128 = 0.78125 % the wrong way now and then, so the
division runs in decimal: ``100*n`` and ``d`` as ``decimal(18,0)`` divide to
``decimal(37,19)``.  Nineteen places are more than enough for a single exact rounding:
a false tie would need the quotient to sit within 10^-19 of a half, which cannot happen
for a divisor below 10^18.  The result is returned as a double holding the rounded value.

Division by zero yields NULL (``nullif``), so the same code works with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(18,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _nonzero(d: Column) -> Column:
    return F.nullif(d, F.lit(0))


def pct(numerator, denominator, scale: int) -> Column:
    """100 * numerator / denominator rounded half away from zero to ``scale`` places."""
    n = (_col(numerator).cast("bigint") * F.lit(100)).cast(_EXACT)
    d = _nonzero(_col(denominator).cast("bigint")).cast(_EXACT)
    return F.round(n / d, scale).cast("double")


def per(numerator, denominator) -> Column:
    """numerator / denominator rounded half away from zero to a whole number (bigint)."""
    n = _col(numerator).cast(_EXACT)
    d = _nonzero(_col(denominator).cast("bigint")).cast(_EXACT)
    return F.round(n / d, 0).cast("bigint")


def ratio(numerator, denominator) -> Column:
    """Unrounded numerator / denominator as a double; the key for rankings."""
    return _col(numerator).cast("double") / _nonzero(_col(denominator).cast("double"))


def emails_per_opp(sends="sends", opportunities="opportunities") -> Column:
    """Sends per opportunity to 0 places; NULL without opportunities."""
    return per(sends, opportunities)
