"""Datasets in versioned folders, and one pointer that says which of them count.

A run writes to folders of its own, ``<root>/<dataset>/version=<run>``, dated
datasets with a sub-folder for each ``ingestion_date``.  Readers see nothing of
it until the run publishes a release: the list of folders that make up every
dataset, written as one small file.  So they find all datasets as one run left
them, never a mix and never a part of a write.  Published folders are not
changed or removed, and an earlier release can be brought back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources import sinks
from strata.sources.tables import read_if_present

_LOG_SCHEMA = "number long, base long, dataset string, ingestion_date date, version string"

#: The version of a dataset's folder for each of its dates; None stands for a dataset without dates.
Folders = Mapping[dt.date | None, str]


class ReleaseConflict(RuntimeError):
    """Raised when another run has published since this one began."""


@dataclass(frozen=True)
class Release:
    """What readers see: for every dataset, its folders.  Number 0 is an empty store."""

    number: int = 0
    base: int = 0  # the release that this one was built on, and that undoing it brings back
    datasets: Mapping[str, Folders] = field(default_factory=dict)


class Releases:
    """The releases under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def release(self, number: int | None = None) -> Release:
        """The latest release, or the one with a given number."""
        log = read_if_present(self.spark, f"{self.root}/_releases", _LOG_SCHEMA)
        if log is None or number == 0:
            return Release()
        if number is None:
            number = log.agg(F.max("number")).first()[0]
        datasets: dict[str, dict] = {}
        base = 0
        for row in log.where(F.col("number") == number).collect():  # a row for each folder
            base = row.base
            if row.dataset is not None:
                datasets.setdefault(row.dataset, {})[row.ingestion_date] = row.version
        return Release(number, base, datasets)

    def folder(self, dataset: str, version: str, day: dt.date | None = None) -> str:
        return f"{self.root}/{dataset}/version={version}" + (f"/ingestion_date={day}" if day else "")

    def write(self, df: DataFrame, dataset: str, version: str, dated: bool = False) -> None:
        """Write a dataset, or some of its dates, to this version's folder; readers don't see it yet."""
        (sinks.write_snapshot if dated else sinks.write_replace)(df, self.folder(dataset, version))

    def _files(self, paths: list[str]) -> DataFrame:
        """The date of every data file under some folders, from a listing; no file is read."""
        files = self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(paths)
        return files.select(F.regexp_extract("path", "/ingestion_date=([^/]+)/", 1).cast("date").alias("day"))

    def written(self, dataset: str, version: str) -> dict[dt.date | None, str]:
        """The dates that this version's folder has rows of."""
        days = self._files([self.folder(dataset, version)]).distinct().collect()
        return {row.day: version for row in days}

    def read_folders(self, dataset: str, folders: Folders) -> DataFrame | None:
        """The rows of some folders of a dataset, or None if there are none."""
        if not folders:
            return None
        paths = [self.folder(dataset, version, day) for day, version in folders.items()]
        return self.spark.read.option("basePath", f"{self.root}/{dataset}").parquet(*paths).drop("version")

    def read(self, dataset: str, release: Release | None = None) -> DataFrame | None:
        """A dataset as released (latest release by default), or None if it isn't part of it."""
        return self.read_folders(dataset, (release or self.release()).datasets.get(dataset, {}))

    def publish(self, datasets: Mapping[str, Folders], since: Release, base: int | None = None) -> Release:
        """Make ``datasets`` what readers see, in place of the release ``since``.

        ``base`` is the release that :meth:`undo` goes back to, ``since`` unless given.
        """
        if self.release().number != since.number:
            raise ReleaseConflict(f"release {since.number} of {self.root} has been replaced by another run")
        new = Release(since.number + 1, since.number if base is None else base, datasets)
        rows = [(new.number, new.base, name, day, v) for name, own in datasets.items() for day, v in own.items()]
        log = self.spark.createDataFrame(rows or [(new.number, new.base, None, None, None)], _LOG_SCHEMA)
        # One task, so one file, which appears as a whole.
        log.coalesce(1).write.mode("append").parquet(f"{self.root}/_releases")
        return new

    def undo(self) -> Release:
        """Bring back the release that the latest one was built on, all datasets together."""
        latest = self.release()
        before = self.release(latest.base)
        return self.publish(before.datasets, since=latest, base=before.base)

    def compact(self, dataset: str, version: str, max_files: int = 4, spread_by: str | None = "pid") -> list[dt.date]:
        """Rewrite the dates of a dataset that have more than ``max_files`` files; returns them.

        They are chosen from a listing of the files.  The rewritten dates go to
        a folder of their own and replace the old ones in one step.
        """
        latest = self.release()
        folders = latest.datasets.get(dataset, {})
        if not folders:
            return []
        files = self._files([self.folder(dataset, own, day) for day, own in folders.items()])
        full = files.groupBy("day").count().where(F.col("count") > max_files)
        days = sorted(row.day for row in full.collect())
        if days:
            rows = self.read_folders(dataset, {day: folders[day] for day in days})
            sinks.compact_partitions(rows, self.folder(dataset, version), "ingestion_date", max_files, spread_by)
            compacted = {**folders, **dict.fromkeys(days, version)}
            self.publish({**latest.datasets, dataset: compacted}, since=latest, base=latest.base)
        return days
