"""Catalogue registration: databases and external tables over written datasets.

Tables are created idempotently over existing locations (``CREATE ... IF NOT
EXISTS``), so re-registering is harmless, and queries can then name them.
Registering a release finds its datasets and infers their schemas, dates as
partitions; after the next release, doing so again points the tables to it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.exports import parsed_files
from strata.sources.releases import Releases


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _lit(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, db: str, location: str | None = None) -> None:
    """Create ``db`` if absent; ``location`` pins its folder (else the warehouse default)."""
    loc = f" LOCATION {_lit(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(db)}{loc}")


def register_parquet_table(
    spark: SparkSession,
    db: str,
    name: str,
    path: str,
    partition_by: Sequence[str] = (),
) -> str:
    """Create an external Parquet table over ``path`` if absent and make its partitions visible."""
    full = f"{_q(db)}.{_q(name)}"
    parts = f" PARTITIONED BY ({', '.join(_q(c) for c in partition_by)})" if partition_by else ""
    if partition_by:
        schema = spark.read.parquet(path).schema
        cols = ", ".join(f"{_q(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {full} ({cols}) USING parquet{parts} LOCATION {_lit(path)}")
        spark.catalog.recoverPartitions(f"{db}.{name}")
    else:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {full} USING parquet LOCATION {_lit(path)}")
    return f"{db}.{name}"


def register_csv_table(spark: SparkSession, db: str, name: str, path: str, columns: Sequence[str]) -> str:
    """One name for the records of CSV files that differ in their columns.

    ``path`` holds files as :func:`strata.sources.exports.transcode_files` lays
    them out.  A CSV table takes cells by position, so each header found gets an
    external table of its own, ``<name>_<layout>``, and ``<name>`` is a view of
    them all with the given ``columns``, text as written; a file's missing
    columns are NULL.  Dropping view and tables leaves the files.
    """
    full = f"{_q(db)}.{_q(name)}"
    # Files of a layout have the same header, so one of each is read.
    files = spark.read.format("binaryFile").load(path)
    first = files.groupBy("layout").agg(F.min("path").alias("path")).collect()
    headed = spark.read.format("binaryFile").load([unquote(row.path) for row in first]) if first else files
    named_files = headed.select(F.regexp_extract("path", "/layout=([^/]+)/", 1).alias("file_id"), "content")
    parts = []
    for layout, fields in parsed_files(named_files, "UTF-8").select("file_id", "raw_header").collect():
        table = f"{_q(db)}.{_q(f'{name}_{layout}')}"
        # Names that aren't asked for may repeat.
        named = [field if field in columns else f"other_{i}" for i, field in enumerate(fields)]
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({', '.join(f'{_q(c)} STRING' for c in named)}) USING csv OPTIONS ("
            "header 'true', multiLine 'true', recursiveFileLookup 'true', quote '\"', escape '\"', encoding 'UTF-8') "
            f"LOCATION {_lit(f'{path}/layout={layout}')}"
        )
        cells = [_q(c) if c in named else f"CAST(NULL AS STRING) AS {_q(c)}" for c in columns]
        parts.append(f"SELECT {', '.join(cells)} FROM {table}")
    none = f"SELECT {', '.join(f'CAST(NULL AS STRING) AS {_q(c)}' for c in columns)} WHERE false"
    spark.sql(f"CREATE OR REPLACE VIEW {full} AS {' UNION ALL '.join(parts) or none}")
    return f"{db}.{name}"


def table_counts(spark: SparkSession, tables: Mapping[str, str]) -> DataFrame:
    """``(table_name, row_count)`` for each table, read by its registered name."""
    parts = [
        spark.table(full).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(short).alias("table_name"), "row_count"
        )
        for short, full in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _register_dates(spark: SparkSession, full: str, folders: Mapping) -> None:
    """Make the partitions of a dated table the given ones: a folder for each date."""
    spec = lambda day: f"PARTITION (ingestion_date = DATE {_lit(str(day))})"
    parts = " ".join(f"{spec(day)} LOCATION {_lit(path)}" for day, path in folders.items())
    spark.sql(f"ALTER TABLE {full} ADD IF NOT EXISTS {parts}")
    for day, path in folders.items():
        spark.sql(f"ALTER TABLE {full} {spec(day)} SET LOCATION {_lit(path)}")
    for row in spark.sql(f"SHOW PARTITIONS {full}").collect():
        day = row.partition.split("=", 1)[1]
        if day not in {str(own) for own in folders}:
            spark.sql(f"ALTER TABLE {full} DROP IF EXISTS {spec(day)}")


def register_release(spark: SparkSession, db: str, releases: Releases) -> dict[str, str]:
    """An external table over each dataset of the latest release, by the dataset's name."""
    tables = {}
    for dataset, own in releases.release().datasets.items():
        if not own:
            continue
        full, folders = f"{_q(db)}.{_q(dataset)}", {day: releases.folder(dataset, v, day) for day, v in own.items()}
        if None in folders:
            register_parquet_table(spark, db, dataset, folders[None])
            spark.sql(f"ALTER TABLE {full} SET LOCATION {_lit(folders[None])}")
        else:
            schema = releases.read_folders(dataset, own).schema
            cols = ", ".join(f"{_q(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {full} ({cols}) USING parquet PARTITIONED BY (ingestion_date) "
                f"LOCATION {_lit(f'{releases.root}/{dataset}')}"
            )
            _register_dates(spark, full, folders)
        spark.catalog.refreshTable(full)
        tables[dataset] = f"{db}.{dataset}"
    return tables


def describe_table(spark: SparkSession, table: str, short_name: str) -> DataFrame:
    """``(table_name, column_name, data_type, is_partition)`` from the catalogue."""
    cols = spark.catalog.listColumns(table)
    rows = [(short_name, c.name, c.dataType, bool(c.isPartition)) for c in cols]
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string, is_partition boolean")
