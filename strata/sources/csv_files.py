"""Raw CSV files on storage: the crawl export reader and UTF-8 transcoding.

These read landed CSV *files* (as opposed to :mod:`strata.sources.exports`,
which parses files held as binary table cells).  A multi-line CSV file is
read by one task, so parallelism comes from the number of files.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import sanitize_text
from strata.operators.projection import snake_case_headers

# Charset aliases the JVM reader rejects, mapped to their canonical names.
CHARSET_ALIASES = {"latin1": "ISO-8859-1", "latin-1": "ISO-8859-1", "iso8859-1": "ISO-8859-1", "utf8": "UTF-8"}


def canonical_charset(encoding: str | None, default: str = "ISO-8859-1") -> str:
    if not encoding:
        return default
    return CHARSET_ALIASES.get(encoding.strip().lower(), encoding.strip())


def files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files under ``path``, those with the same header line together."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        # Rises within a split, and a file's first line is in its first split.
        F.monotonically_increasing_id().alias("line"),
        F.rtrim("value").alias("header"),
    )
    headers = lines.where("start = 0").groupBy("file").agg(F.min_by("header", "line").alias("header"))
    groups = headers.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files"))
    return [[unquote(f) for f in r.files] for r in groups.orderBy(F.col("files")[0]).collect()]


def read_raw_csv(
    spark: SparkSession,
    path: str,
    encoding: str = "ISO-8859-1",
    multiline: bool = True,
) -> DataFrame:
    """Crawl CSV files under ``path``: header row, ``"`` quoting and escaping, all cells strings.

    Quoted fields may span lines (``multiline``).  Surrounding spaces in
    cells are kept.  Headers are taken as written; normalise them with
    :func:`strata.operators.projection.normalize_headers`.  Each file's cells
    belong to the columns of its own header line, and columns that it lacks are
    NULL.
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", multiline)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", canonical_charset(encoding))
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
    )
    groups = files_by_header(spark, path)
    if len(groups) < 2:
        return reader.csv(path)
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), [reader.csv(files) for files in groups]
    )


def write_utf8_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV with a header; quotes doubled, surrounding spaces kept, no index column."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def transcode_csv(spark: SparkSession, src: str, dst: str, src_encoding: str = "ISO-8859-1") -> DataFrame:
    """Re-encode CSV files to UTF-8 with snake-case headers; cells stay text.

    Returns the rows as written (snake-case columns) so callers can check them.
    """
    rows = sanitize_text(snake_case_headers(read_raw_csv(spark, src, src_encoding)))
    write_utf8_csv(rows, dst)
    return rows
