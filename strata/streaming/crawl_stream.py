"""Streaming crawl jobs: daily crawl volume and the current product table.

Both read crawl records as a file stream and write through ``foreachBatch``
with writes that are safe to replay: Spark's checkpoint records which
micro-batches committed, and a batch replayed after a failure rewrites the
same partitions with the same content.  Late records (crawled days before
their file landed) simply count for their own crawl day or merge by their
own crawl time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from strata.functions import normalize_key, parse_crawl_time
from strata.plans import snapshots
from strata.plans.layers import type_raw
from strata.sources import runs

VOLUME_SCHEMA = "crawl_date date, category_norm string, pid string, records long"


def read_crawl_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Crawl records arriving as Parquet files under ``path`` (a folder or glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


# ---------------------------------------------------------------------------
# Crawl volume per crawl day and category.
# ---------------------------------------------------------------------------


def crawl_volume_rows(stream: DataFrame) -> DataFrame:
    """Timed rows of the stream: crawl day, normalised category and pid."""
    ts = parse_crawl_time("crawled_at")
    return stream.select(
        F.to_date(ts).alias("crawl_date"),
        normalize_key("category").alias("category_norm"),
        F.col("pid"),
    ).where(F.col("crawl_date").isNotNull())


def start_crawl_volume(
    stream: DataFrame,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Count records and products per crawl day and category, however late they arrive.

    A micro-batch adds how many records each product has per day and category,
    as the run of its batch id (see :mod:`strata.sources.runs`).  It costs what
    its own rows do, and a replay replaces its run, so nothing is counted twice.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        counted = _add_up(batch.withColumn("records", F.lit(1)))
        runs.write_run(counted, f"{out_path}/counts", batch_id, _add_up)

    writer = crawl_volume_rows(stream).writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _add_up(counts: DataFrame) -> DataFrame:
    return counts.groupBy("crawl_date", "category_norm", "pid").agg(F.sum("records").alias("records"))


def read_crawl_volume(spark: SparkSession, out_path: str) -> DataFrame:
    """The totals of all micro-batches so far."""
    # Declared, as batches without readable crawl times leave no file to infer from.
    counts = _add_up(runs.read_runs(spark, f"{out_path}/counts", VOLUME_SCHEMA))
    return counts.groupBy("crawl_date", "category_norm").agg(
        F.sum("records").alias("records"), F.count("pid").alias("products")
    )


# ---------------------------------------------------------------------------
# Current product table.
# ---------------------------------------------------------------------------


def start_current_products(
    stream: DataFrame,
    landing: DataFrame,
    table_path: str,
    checkpoint: str,
    buckets: int = 64,
    available_now: bool = True,
) -> StreamingQuery:
    """Upsert the current product table from each micro-batch of crawl records.

    Records are joined to their file's run date (a stream-static join),
    typed, reduced per pid within the batch, and merged into the table as the
    upsert of the batch's id.  The merge is max/min based, so repeated rows,
    re-delivered files, late rows and replayed batches change nothing beyond
    the true latest state.
    """
    files = landing.select("batch_id", "run_date")
    typed = type_raw(stream.join(files, "batch_id"), F.col("run_date"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = snapshots.current_products(batch, file_col="batch_id")
        snapshots.upsert_current(incoming, table_path, batch_id, buckets, file_col="batch_id")

    writer = typed.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_current_products(spark: SparkSession, table_path: str) -> DataFrame:
    return snapshots.read_current(spark, table_path)


# Reference SQL (DuckDB dialect) for the final crawl volume over ``crawl_records``.
def _crawl_volume_sql() -> str:
    from strata.plans.layers import TYPED_RAW_SQL

    return f"""
SELECT CAST(crawled_ts AS DATE) AS crawl_date, lower(trim(category, ' ')) AS category_norm,
  count(*) AS records, count(DISTINCT pid) AS products
FROM ({TYPED_RAW_SQL}) t WHERE crawled_ts IS NOT NULL GROUP BY 1, 2
"""


CRAWL_VOLUME_SQL = _crawl_volume_sql()
