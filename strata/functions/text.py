"""Text helpers: key normalisation, blank handling, header names, garbled and invalid text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_key(c: Column | str) -> Column:
    """Lower case after trimming space characters only.

    Tabs and no-break spaces are kept, a blank value becomes ``''`` and NULL
    stays NULL, so the key matches what a plain ``lower(trim(x))`` gives.
    """
    return F.lower(F.trim(_col(c)))


def is_blank(c: Column | str) -> Column:
    """NULL, empty or space-only text."""
    c = _col(c)
    return c.isNull() | (F.length(F.trim(c)) == 0)


def blank_to_null(c: Column | str) -> Column:
    """NULL for NULL, empty or space-only text; the text itself otherwise."""
    c = _col(c)
    return F.when(~is_blank(c), c)


def header_name(c: Column | str) -> Column:
    """Header normalisation: trim surrounding spaces and lower-case."""
    return F.lower(F.trim(_col(c)))


def snake_header_name(c: Column | str) -> Column:
    """As :func:`header_name`, and every inner space becomes ``_``."""
    return F.replace(header_name(c), F.lit(" "), F.lit("_"))


def repair_garbled(c: Column | str) -> Column:
    """Text whose UTF-8 bytes were read as ISO-8859-1, read again as UTF-8; any other text as it is.

    Such text has characters from U+0080 to U+00FF, none beyond, and those taken
    as bytes are valid UTF-8.  It is mended once: text that was garbled twice is
    still garbled once afterwards.
    """
    c = _col(c)
    latin = c.rlike("[\u0080-\u00ff]") & ~c.rlike("[^\u0000-\u00ff]")
    mended = F.encode(c, "ISO-8859-1").cast("string")  # the same bytes
    return F.when(latin, F.when(F.is_valid_utf8(mended), mended).otherwise(c)).otherwise(c)


def sanitize_text(df: DataFrame) -> DataFrame:
    """Drop what is not valid UTF-8 from every string column.

    Spark strings decoded from a single-byte charset are always valid, so this
    only changes text that came from casting raw bytes.  Other columns pass
    through unchanged.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            c = F.when(F.is_valid_utf8(c), c).otherwise(
                F.replace(F.make_valid_utf8(c), F.lit("�"), F.lit(""))
            )
        cols.append(c.alias(field.name))
    return df.select(*cols)
