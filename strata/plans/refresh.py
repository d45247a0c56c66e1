"""The full refresh: raw -> bronze -> (quality gate) -> silver -> gold, resumable.

One Spark application runs the stages in order and stops at the first failure.
It writes to folders of its own, and readers go on seeing the previous release
until all datasets are complete; one pointer then switches them together
(:mod:`strata.sources.releases`).

Each completed stage is appended to a stage log next to the datasets; calling
:func:`refresh` again with the same run date resumes the unfinished attempt at
its first incomplete stage and reuses that attempt's clock, so a restarted run
writes exactly what an uninterrupted one would.  If another run has published in
between, what the attempt has written is out of date, and it starts anew.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.clock import run_date, run_time
from strata.operators import quality
from strata.plans import checks, layers
from strata.sources.releases import Release, Releases
from strata.sources.tables import read_if_present

GOLD_DATASETS = ["gold_brand_summary", "gold_category_summary", "gold_brand_category_summary"]
STAGES = ["bronze", "gate", "silver", "gold_levels", *GOLD_DATASETS]
DONE = "done"
REJECTED = "rejected"


class RefreshStopped(RuntimeError):
    """Raised when a run is asked to stop after a given stage."""


@dataclass
class RefreshResult:
    """What a refresh has published, and the check rows if it was gated."""

    releases: Releases
    release: Release
    attempt: str
    now: dt.datetime
    checks: DataFrame | None = None

    def read(self, dataset: str) -> DataFrame | None:
        """A dataset as this refresh left it: bronze, silver or one of :data:`GOLD_DATASETS`."""
        return self.releases.read(dataset, self.release)


_LOG_SCHEMA = "attempt string, as_of date, now timestamp, release long, stage string, completed_at timestamp"


def report_path(root: str) -> str:
    """The quality report of the last gated run under ``root``."""
    return f"{root}/quality/report"


def metrics_path(root: str) -> str:
    """The pass metrics of all gated runs under ``root``."""
    return f"{root}/quality/metrics"


def stage_log(spark: SparkSession, root: str) -> DataFrame | None:
    """The stage log under ``root``, if any: one row per completed stage of each attempt."""
    return read_if_present(spark, f"{root}/_refresh_log", _LOG_SCHEMA)


def _unfinished(spark: SparkSession, root: str, as_of: dt.date, release: int):
    """The latest unfinished attempt for ``as_of`` that began from ``release``: id, clock, stages."""
    log = stage_log(spark, root)
    if log is None:
        return None
    attempts = (
        log.where((F.col("as_of") == F.lit(as_of)) & (F.col("release") == release))
        .groupBy("attempt")
        .agg(F.max("completed_at").alias("last"), F.first("now").alias("now"), F.collect_set("stage").alias("stages"))
        .where(~F.arrays_overlap("stages", F.array(F.lit(DONE), F.lit(REJECTED))))
    )
    return attempts.orderBy(F.desc("last")).first()


def refresh(
    spark: SparkSession,
    raw: DataFrame,
    root: str,
    as_of: dt.date | str | None = None,
    now: dt.datetime | str | None = None,
    gate: bool = False,
    stop_after: str | None = None,
    resume: bool = True,
) -> RefreshResult:
    """Run raw to gold for one run date, stopping at the first failing stage.

    * bronze: the run date's snapshot; other dates are kept, and so is this
      one's earlier snapshot if the new one has no rows.
    * gate (only with ``gate=True``): the bronze quality suite on the snapshot
      just written; the report and pass metric are published, then
      :class:`strata.operators.quality.QualityGateError` is raised on FAIL.
      Readers keep the previous release, the date's accepted snapshot included.
    * silver: rebuilt in full from every bronze date.
    * gold: the three summaries aggregated once into a staged table, then
      written from it.
    * All datasets are published together.

    With ``resume`` an unfinished attempt for the same run date continues at
    its first incomplete stage with its original clock.  A failed gate ends the
    attempt: the next call starts anew.  ``stop_after`` interrupts the run
    after the named stage (for controlled restarts).
    """
    root, as_of = root.rstrip("/"), run_date(as_of)
    releases = Releases(spark, root)
    before = releases.release()
    found = _unfinished(spark, root, as_of, before.number) if resume else None
    attempt = found.attempt if found else uuid.uuid4().hex[:12]
    completed = set(found.stages) if found else set()
    clock = run_time(found.now if found else now)

    def record(stage: str) -> None:
        row = [(attempt, as_of, clock, before.number, stage, dt.datetime.now(dt.timezone.utc))]
        spark.createDataFrame(row, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/_refresh_log")

    def finish(stage: str) -> None:
        record(stage)
        if stop_after == stage:
            raise RefreshStopped(f"stopped after stage {stage!r}")

    snapshot = layers.to_bronze(raw, as_of)
    if "bronze" not in completed:
        releases.write(snapshot, "bronze", attempt, dated=True)
        finish("bronze")
    own = releases.written("bronze", attempt)  # nothing for a date without rows
    empty = spark.createDataFrame([], snapshot.schema)

    checked = None
    if gate:
        checked = checks.bronze_checks(releases.read_folders("bronze", own) if own else empty)
    if gate and "gate" not in completed:
        try:
            checked = quality.publish_and_enforce(spark, checked, report_path(root), metrics_path(root), clock)
        except quality.QualityGateError:
            record(REJECTED)
            raise
        finish("gate")

    bronze = {**before.datasets.get("bronze", {}), **own}
    if "silver" not in completed:
        rows = releases.read_folders("bronze", bronze) if bronze else empty
        releases.write(layers.to_silver(rows, clock), "silver", attempt)
        finish("silver")

    staged = f"{root}/_staging/{attempt}/gold_levels"
    if "gold_levels" not in completed:
        silver = releases.read_folders("silver", {None: attempt})
        layers.gold_levels(silver, clock).write.mode("overwrite").parquet(staged)
        finish("gold_levels")

    split = layers.split_gold_levels(spark.read.parquet(staged))
    for dataset in GOLD_DATASETS:
        if dataset not in completed:
            releases.write(split[dataset.removeprefix("gold_")], dataset, attempt)
            finish(dataset)

    whole = {dataset: {None: attempt} for dataset in ["silver", *GOLD_DATASETS]}
    release = releases.publish({"bronze": bronze, **whole}, since=before)
    record(DONE)
    return RefreshResult(releases, release, attempt, clock, checked)


# Reference SQL (DuckDB dialect): row counts of the registered layer tables.
def _layer_counts_sql() -> str:
    from strata.plans.layers import (
        BRONZE_SQL,
        GOLD_BRAND_CATEGORY_SUMMARY_SQL,
        GOLD_BRAND_SUMMARY_SQL,
        GOLD_CATEGORY_SUMMARY_SQL,
    )

    parts = [
        ("raw_data", "SELECT * FROM crawl_records"),
        ("bronze", BRONZE_SQL),
        ("silver", BRONZE_SQL),
        ("gold_brand_summary", GOLD_BRAND_SUMMARY_SQL),
        ("gold_category_summary", GOLD_CATEGORY_SUMMARY_SQL),
        ("gold_brand_category_summary", GOLD_BRAND_CATEGORY_SUMMARY_SQL),
    ]
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql}) t" for name, sql in parts
    )


LAYER_TABLE_COUNTS_SQL = _layer_counts_sql()
