"""Uploaded CSV exports: files held as binary cells, parsed with Spark expressions.

Each export row carries one whole CSV file.  The file is decoded, split into
records with a quote-aware pattern (quoted fields may hold commas, doubled
quotes and line breaks; records end at an unquoted LF or CRLF; blank lines
are skipped), and every record is split into fields.  Cells are then bound by
the file's *own* header, so files with reordered, missing, extra or
differently spelled columns all land on the same crawl columns.

Parsing stays inside the JVM (regular expressions and higher-order array
functions); each file is handled by the task that reads its row, so files
are parsed in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata import schemas
from strata.functions import sanitize_text

# A cell is quoted only if it starts with a quote; elsewhere quotes are text.  A
# quoted cell may hold separators and line breaks, and runs to the end of the file
# if it isn't closed.  A lone carriage return is text.  Repeats are possessive, so
# long cells need no stack.
_TEXT = r"(?:[^,\r\n]|\r(?!\n))"
_CELL = rf'(?:"[^"]*+(?:""[^"]*+)*+(?:"|\z){_TEXT}*+|(?!"){_TEXT}++)?+'
RECORD_PATTERN = rf"(?:(?![\r\n])|\r(?!\n))(?!\z){_CELL}(?:,{_CELL})*+"

# One field, preceded by its separator (records are prefixed with a comma):
# a closed quoted field, a quoted field left open at the end, or plain text.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|"[^"]*+(?:""[^"]*+)*+\z|[^,]*)'

# A field whose opening quote is closed at its end.
CLOSED_QUOTED = r'^"[^"]*+(?:""[^"]*+)*+"$'


def split_records(text: Column) -> Column:
    """Array of the CSV records of a decoded file, header first."""
    return F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0)


def split_fields(record: Column) -> Column:
    """Array of the raw (still quoted) fields of one record."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Field text without its surrounding quotes, doubled quotes made single."""
    closed = field.rlike(CLOSED_QUOTED)
    opened = field.startswith('"')
    body = (
        F.when(closed, F.substring(field, 2, F.length(field) - 2))
        .when(opened, F.substring(field, 2, F.length(field)))
    )
    return F.when(opened, F.replace(body, F.lit('""'), F.lit('"'))).otherwise(field)


def cell(field: Column) -> Column:
    """Cell value: unquoted text, NULL when empty; surrounding spaces are kept."""
    return F.nullif(unquote(field), F.lit(""))


def column_name(raw_header: Column) -> Column:
    """Normalised header: trim spaces, lower-case, inner spaces become ``_``."""
    return F.replace(F.lower(F.trim(raw_header)), F.lit(" "), F.lit("_"))


def parsed_files(
    files: DataFrame,
    encoding: str = "ISO-8859-1",
    content: str = "content",
    key: str = "file_id",
) -> DataFrame:
    """Per file: its key, raw header fields, normalised names and data records.

    Columns: ``key``, ``raw_header`` (array), ``names`` (array),
    ``records`` (array of record texts without the header).
    """
    text = F.decode(F.col(content), encoding)
    recs = files.select(F.col(key), split_records(text).alias("__recs"))
    header = F.transform(split_fields(F.get(F.col("__recs"), 0)), unquote)
    return recs.select(
        key,
        header.alias("raw_header"),
        F.transform(header, column_name).alias("names"),
        F.slice(F.col("__recs"), 2, F.greatest(F.size("__recs") - 1, F.lit(0))).alias("records"),
    )


def header_map(files: DataFrame, encoding: str = "ISO-8859-1") -> DataFrame:
    """One row per header field: position, raw text, normalised name, known, collides."""
    parsed = parsed_files(files, encoding)
    fields = parsed.select("file_id", F.posexplode("raw_header").alias("__pos", "raw_header"))
    named = fields.select(
        "file_id",
        (F.col("__pos") + 1).cast("int").alias("position"),
        F.coalesce(F.col("raw_header"), F.lit("")).alias("raw_header"),
        column_name(F.coalesce(F.col("raw_header"), F.lit(""))).alias("column_name"),
    )
    known = F.col("column_name").isin(*schemas.RAW_COLUMNS)
    same = Window.partitionBy("file_id", "column_name")
    return named.select(
        "file_id", "position", "raw_header", "column_name",
        known.alias("known"),
        (F.count(F.lit(1)).over(same) > 1).alias("collides"),
    )


def _bind(names: Column, fields: Column, column: str) -> Column:
    pos = F.array_position(names, F.lit(column)).cast("int")
    return cell(F.get(fields, pos - 1))


def scan_exports(
    files: DataFrame,
    encoding: str = "ISO-8859-1",
    columns: list[str] | None = None,
) -> DataFrame:
    """Every data record of every export as string cells bound by its file's header.

    One row per record: ``file_id``, ``record_no`` (1-based among the file's
    data records) and the crawl columns.  A column the header lacks is NULL,
    unknown columns are dropped, missing trailing fields are NULL, extra
    fields are ignored, and an empty field is NULL.  A file whose header has
    two fields normalising to the same crawl column fails the scan; to go on
    without such files, see :func:`sound_files`.
    """
    columns = columns or schemas.RAW_COLUMNS
    parsed = parsed_files(files, encoding)
    clash = _collide(F.filter(F.col("names"), lambda n: n.isin(*columns)))
    message = F.concat(
        F.lit("export file "), F.col("file_id").cast("string"), F.lit(": header names collide after normalisation")
    )
    checked = parsed.withColumn("names", F.when(clash, F.raise_error(message)).otherwise(F.col("names")))
    return _records(checked, columns)


def _collide(names: Column) -> Column:
    return F.size(F.array_distinct(names)) != F.size(names)


def _records(parsed: DataFrame, columns: list[str]) -> DataFrame:
    recs = parsed.select("file_id", "names", F.posexplode("records").alias("__pos", "__rec"))
    fields = recs.select("file_id", "names", "__pos", split_fields(F.col("__rec")).alias("__fields"))
    out = fields.select(
        "file_id",
        (F.col("__pos") + 1).cast("bigint").alias("record_no"),
        *[_bind(F.col("names"), F.col("__fields"), c).alias(c) for c in columns],
    )
    return sanitize_text(out)


def sound_files(files: DataFrame, encoding: str = "ISO-8859-1") -> tuple[DataFrame, DataFrame]:
    """The files that can be loaded, and a report of the others.

    A file is rejected whole if two of its header fields have the same
    normalised name: file_id, names (the colliding ones).  Only headers are
    compared, and the files themselves stay where they are.
    """
    names = parsed_files(files, encoding).select("file_id", "names")
    repeated = F.filter(
        F.array_distinct("names"), lambda n: F.size(F.filter(F.col("names"), lambda m: m == n)) > 1
    )
    rejected = names.where(_collide(F.col("names"))).select("file_id", repeated.alias("names"))
    return files.join(rejected, "file_id", "left_anti"), rejected


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """The files of a folder: file_id (the file's name) and content.

    Spark leaves out files of no bytes.  Each file is one value, so it should
    be well under 2 GB.
    """
    files = spark.read.format("binaryFile").load(path)
    return files.select(F.substring_index("path", "/", -1).alias("file_id"), "content")


def malformed_records(files: DataFrame, encoding: str = "ISO-8859-1") -> DataFrame:
    """Records whose field count differs from their file's header field count."""
    parsed = parsed_files(files, encoding)
    recs = parsed.select(
        "file_id",
        F.size("raw_header").cast("int").alias("expected"),
        F.posexplode("records").alias("__pos", "__rec"),
    )
    counted = recs.select(
        "file_id",
        (F.col("__pos") + 1).cast("bigint").alias("record_no"),
        F.size(split_fields(F.col("__rec"))).cast("int").alias("fields"),
        "expected",
    )
    return counted.where(F.col("fields") != F.col("expected"))


def _csv_line(cells: Column) -> Column:
    """A line of CSV: text cells quoted, so spaces and line breaks survive, and NULL cells empty."""
    quoted = F.transform(cells, lambda c: F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"')))
    return F.array_join(quoted, ",", "")


def transcode_files(files: DataFrame, path: str, encoding: str = "ISO-8859-1") -> None:
    """Rewrite each file as UTF-8 CSV with its own columns under snake-case names.

    A column without a name, such as an index, is left out.  Missing fields are
    empty and surplus ones dropped.  A file with a header only gives a file with
    a header only, and an empty one none.

    Files lie in ``layout=<digest of the header>/file_id=<id>``, so those with
    the same columns in the same order lie together, as external tables need it.
    """
    parsed = parsed_files(files, encoding)
    kept = F.filter(F.sequence(F.lit(0), F.size("names") - 1), lambda i: F.get(F.col("names"), i) != "")
    laid = parsed.where(F.size("names") > 0).select("file_id", "names", "records", kept.alias("kept"))
    header = F.transform("kept", lambda i: F.get(F.col("names"), i))
    cells = F.transform("kept", lambda i: cell(F.get(F.col("fields"), i)))
    headed = laid.where(F.size("kept") > 0).select(
        "file_id", header.alias("header"), "kept", F.posexplode_outer("records").alias("at", "record")
    )
    layout = F.md5(F.to_json("header")).alias("layout")
    rows = headed.withColumn("fields", split_fields(F.col("record"))).select(
        layout, "file_id", "at", "header", F.when(F.col("record").isNotNull(), _csv_line(cells)).alias("line")
    )
    first = F.coalesce(F.col("at"), F.lit(0)) == 0
    lines = F.when(first, F.concat_ws("\n", _csv_line(F.col("header")), "line")).otherwise(F.col("line"))
    (
        rows.select("layout", "file_id", "at", lines.alias("value"))
        .repartition("file_id")
        .sortWithinPartitions("layout", "file_id", "at")
        .drop("at")
        .write.mode("overwrite")
        .partitionBy("layout", "file_id")
        .text(path)
    )


def read_transcoded(spark: SparkSession, path: str) -> DataFrame:
    """The records of files written by :func:`transcode_files`, as :func:`scan_exports` gives them."""
    files = spark.read.format("binaryFile").load(path)
    return scan_exports(files.select(F.col("file_id").cast("bigint"), "content"), "UTF-8")
