"""Derived price measures and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def discount_ratio(actual: Column | str, selling: Column | str) -> Column:
    """``(actual - selling) / actual``; NULL for a zero list price or NULL input.

    A mark-up (selling above list) gives a negative ratio.
    """
    a, s = _col(actual), _col(selling)
    return F.try_divide(a - s, a)


def is_discounted(ratio: Column | str) -> Column:
    """Ratio above zero; NULL when the ratio is NULL."""
    return _col(ratio) > F.lit(0.0)


def round_metric(c: Column | str, places: int = 2) -> Column:
    """Round a double to ``places`` decimals, halves away from zero."""
    return F.round(_col(c), places)
