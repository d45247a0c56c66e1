"""Readers for the landed tables and for written layers."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schemas


def table_path(root: str, name: str) -> str:
    """Location of a landed table stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def table_glob(root: str, name: str) -> str:
    """A glob matching exactly the table ``name`` (file or folder), for file-stream sources.

    Streaming file sources take folders or glob patterns, not single files;
    a one-character class keeps the pattern exact.
    """
    return f"{root.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one landed Parquet table; column pruning and filters reach the scan.

    The landed tables' schemas are declared, so the scan binds columns by name
    without reading file footers on the driver.
    """
    schema = schemas.LANDED_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(root, name))


def read_if_present(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The dataset at ``path``, or None if nothing is there.

    Any other failure is raised: taking it for a missing dataset would let a
    merge overwrite what is stored.
    """
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_crawl_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crawl_records")


def read_landing_batches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landing_batches")


def read_export_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "export_files")


def read_layer(
    spark: SparkSession,
    path: str,
    ingestion_date: dt.date | str | None = None,
) -> DataFrame:
    """Scan a written layer.

    For a dataset partitioned by ``ingestion_date`` the column is recovered
    from the directory names; passing a date prunes the scan to that one
    partition directory.
    """
    df = spark.read.parquet(path)
    if ingestion_date is not None:
        df = df.where(F.col("ingestion_date") == F.lit(ingestion_date).cast("date"))
    return df
