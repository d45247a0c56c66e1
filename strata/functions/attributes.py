"""Parsing of the JSON ``product_details`` attribute text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ATTRIBUTE_MAP = "map<string,string>"


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def attributes_sql(column: str) -> str:
    """SQL expression parsing ``column`` into ``map<string,string>`` (see :func:`parse_attributes`).

    Each parse is bound once to a lambda variable through a one-element
    ``transform``, so the text is parsed at most twice per row (array, then
    object) however often the result is inspected.
    """
    c = _quoted(column)
    first_object = (
        f"get(transform(array(from_json({c}, 'array<{ATTRIBUTE_MAP}>')), "
        f"a -> CASE WHEN size(a) > 0 AND NOT exists(a, x -> x IS NULL) THEN get(a, 0) END), 0)"
    )
    parsed = f"coalesce({first_object}, from_json({c}, '{ATTRIBUTE_MAP}'))"
    last_value_per_key = (
        "m -> CASE WHEN size(array_distinct(map_keys(m))) = size(m) THEN m "
        "ELSE map_from_entries(filter(map_entries(m), "
        "(e, i) -> size(m) - array_position(reverse(map_keys(m)), e.key) = i)) END"
    )
    return (
        f"CASE WHEN {c} IS NULL OR length(trim({c})) = 0 THEN NULL "
        f"ELSE get(transform(array({parsed}), {last_value_per_key}), 0) END"
    )


def parse_attributes(column: str) -> Column:
    """``product_details`` text (a column name) as ``map<string,string>``.

    * NULL or space-only text gives NULL.
    * A non-empty JSON array whose elements are all objects gives its first
      object; an empty array, or one holding a non-object or null, gives NULL.
    * A JSON object gives itself.
    * Anything else (truncated text, scalars) gives NULL.

    Single-quoted JSON is accepted.  String values are kept, ``null`` gives
    NULL and other values give their compact JSON text.  A repeated key keeps
    its last value.
    """
    return F.expr(attributes_sql(column))
