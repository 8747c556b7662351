"""Display text for report tables: thousands separators, fixed places, a dash for NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DASH = "—"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_text(value) -> Column:
    """A whole number with ',' between thousands; '—' for NULL."""
    return F.coalesce(F.format_number(_col(value).cast("bigint"), 0), F.lit(DASH))


def rate_text(value, scale: int) -> Column:
    """A rounded rate with all its places (trailing zeros kept); '—' for NULL.

    The double is first cast to a decimal of exactly ``scale`` places, so the text shows the
    rounded value itself and never a binary artefact.
    """
    exact = _col(value).cast(f"decimal(20,{scale})")
    return F.coalesce(F.format_number(exact, scale), F.lit(DASH))


def labelled(prefix: str, text: Column, suffix: str = "%") -> Column:
    return F.concat(F.lit(prefix), text, F.lit(suffix))
