"""Column-level functions: lenient parsers, key normalisation and measures."""

from strata.functions.parsing import (
    parse_number,
    parse_price,
    parse_rating,
    parse_flag,
    parse_timestamp,
    parse_crawl_time,
    discount_pct,
    first_price,
    TRUTHY_TOKENS,
    CRAWL_TIME_FORMAT,
)
from strata.functions.text import (
    normalize_key,
    blank_to_null,
    is_blank,
    header_name,
    snake_header_name,
    repair_garbled,
    sanitize_text,
)
from strata.functions.attributes import parse_attributes
from strata.functions.measures import discount_ratio, is_discounted, round_metric

__all__ = [
    "parse_number",
    "parse_price",
    "parse_rating",
    "parse_flag",
    "parse_timestamp",
    "parse_crawl_time",
    "discount_pct",
    "first_price",
    "TRUTHY_TOKENS",
    "CRAWL_TIME_FORMAT",
    "normalize_key",
    "blank_to_null",
    "is_blank",
    "header_name",
    "snake_header_name",
    "repair_garbled",
    "sanitize_text",
    "parse_attributes",
    "discount_ratio",
    "is_discounted",
    "round_metric",
]
