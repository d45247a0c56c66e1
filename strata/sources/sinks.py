"""Layer writers: dated snapshots, full replacement, appends and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compact(df: DataFrame, num_files: int | None = None) -> DataFrame:
    """Control the number of output files.

    With ``num_files`` the rows are spread evenly over that many tasks.
    Without it, adaptive execution rebalances the output into partitions of
    its advisory size, so file sizes follow the data instead of a fixed count.
    """
    if num_files is not None:
        return df.repartition(num_files)
    return df.hint("rebalance")


def write_snapshot(
    df: DataFrame,
    path: str,
    partition_by: str | list[str] = "ingestion_date",
    rebalance: bool = True,
) -> None:
    """Write Parquet partitioned by date, replacing only the partitions present in ``df``.

    Dynamic partition overwrite is set on this write only, so other dates of
    the dataset survive a rerun.  With ``rebalance`` the rows are first
    clustered by the partition column (large dates are split adaptively),
    so each task writes few partition directories.
    """
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    if rebalance:
        df = df.hint("rebalance", *cols)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )


def write_replace(df: DataFrame, path: str, num_files: int | None = None) -> None:
    """Overwrite a whole dataset."""
    compact(df, num_files).write.mode("overwrite").parquet(path)


def write_append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a dataset (metric history, progress logs)."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def compact_partitions(
    df: DataFrame,
    path: str,
    partition_by: str = "ingestion_date",
    max_files: int = 4,
    spread_by: str | None = None,
) -> None:
    """Rewrite a partitioned dataset with at most ``max_files`` files per partition.

    Rows are hash-distributed on (partition value, bucket) where the bucket is
    a hash of ``spread_by`` (or of the whole row) modulo ``max_files``: every
    (partition, bucket) pair lands in exactly one task, so a partition gets at
    most ``max_files`` files while a large partition is still written by up to
    ``max_files`` tasks in parallel.  ``path`` should be a folder that nobody
    reads yet (see :mod:`strata.sources.releases`): while a partition is
    replaced, readers may find it empty.
    """
    key = F.col(spread_by) if spread_by else F.struct(*[F.col(f"`{c}`") for c in df.columns])
    bucket = F.pmod(F.xxhash64(key), F.lit(max_files))
    spread = df.repartition(F.col(partition_by), bucket)
    (
        spread.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", 0)
        .partitionBy(partition_by)
        .parquet(path)
    )
