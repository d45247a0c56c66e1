"""Lenient parsers for the crawled text cells.

All parsers are native Spark expressions and are safe under ANSI mode: bad
input becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Flag texts that mean "true" after lower-casing (no trimming).
TRUTHY_TOKENS = ("true", "1", "yes", "y")

# Crawl time as shown on the product page: day first, two-digit fields, UTC.
CRAWL_TIME_FORMAT = "dd/MM/yyyy, HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str) -> Column:
    """Delete every character except digits and '.', then read a double.

    This deliberately removes characters rather than extracting a number:
    ``'Rs. 499'`` gives 0.499, ``'-5'`` gives 5 and ``'4.5 out of 5'`` gives
    4.55.  An empty remainder or one that is not a number (``'1.2.3'``,
    ``'.'``) gives NULL.
    """
    return F.regexp_replace(_col(c), r"[^0-9.]", "").try_cast("double")


def parse_price(c: Column | str) -> Column:
    """Price text (thousands commas, currency prefixes) as a double."""
    return parse_number(c)


def parse_rating(c: Column | str) -> Column:
    """Rating text as a double; the value is not clamped to 0..5."""
    return parse_number(c)


def discount_pct(c: Column | str) -> Column:
    """Numeric discount from text such as ``'35% off'``."""
    return parse_number(c)


def parse_flag(c: Column | str, truthy: tuple[str, ...] = TRUTHY_TOKENS) -> Column:
    """True when the lower-cased, untrimmed text is a truthy token.

    Other text is false and NULL stays NULL.
    """
    return F.lower(_col(c)).isin(*truthy)


def parse_timestamp(c: Column | str, fmt: str) -> Column:
    """Strict timestamp parse in the session time zone; NULL when it does not fit."""
    return F.try_to_timestamp(_col(c), F.lit(fmt))


def parse_crawl_time(c: Column | str) -> Column:
    """Crawl time in ``dd/MM/yyyy, HH:mm:ss`` (UTC session); anything else is NULL."""
    return parse_timestamp(c, CRAWL_TIME_FORMAT)


def first_price(c: Column | str) -> Column:
    """The first number in a price text, thousands commas dropped: 1499 for ``'Rs. 1,499'`` and ``'1,499-1,999'``."""
    return F.replace(F.regexp_extract(_col(c), r"[0-9][0-9,]*(\.[0-9]+)?", 0), F.lit(",")).try_cast("double")
