"""Session settings and shared work folders.

Jobs that write datasets place them under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``), never under a machine-local temp folder, so
any executor can read what another wrote and work survives a lost executor.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

_STATE = {"local_dir": None}

# Session settings the jobs are designed for at cluster scale: adaptive
# execution re-plans joins and partition counts from measured sizes, splits
# skewed join and rebalance partitions, and coalesces small ones; the
# broadcast threshold is the only size cap under which a join side is
# broadcast.  ``spark.sql.shuffle.partitions`` should be sized so one
# partition stays near the advisory size at full data volume.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def apply_settings(builder, settings: dict[str, str] | None = None):
    """Apply :data:`SCALE_SETTINGS` (or ``settings``) to a ``SparkSession.builder``."""
    for key, value in (settings or SCALE_SETTINGS).items():
        builder = builder.config(key, value)
    return builder


def use_utc(spark: SparkSession) -> None:
    """Crawl times are UTC: parse and render timestamps in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only when the setting is absent (a local session, as in tests) is a
    private folder created and registered as the checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    registered = spark.sparkContext.getCheckpointDir()
    if configured and not registered:
        # Named in the settings but not yet registered with the context.
        spark.sparkContext.setCheckpointDir(configured)
    configured = configured or registered
    if configured:
        return str(configured).rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if _STATE["local_dir"] is None:
        _STATE["local_dir"] = tempfile.mkdtemp(prefix="strata-")
    spark.sparkContext.setCheckpointDir(_STATE["local_dir"])
    return _STATE["local_dir"]


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/strata/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def changed_settings(spark: SparkSession, settings: dict[str, str | int]) -> Iterator[None]:
    """Within it, the session has these settings; then it gets its own ones back."""
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def freed_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Within it, Spark removes the shuffle files of a query as soon as the query ends.

    For jobs that write or checkpoint one step after another.  Otherwise the files
    of all steps stay until the driver happens to collect its garbage.
    """
    return changed_settings(spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"})


class WorkTables:
    """Tables that one run of a job writes to a folder of its own, and drops when it is done with them."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark, self._folder, self._names = spark, run_dir(spark, name), set()

    def write(self, table: DataFrame, name: str) -> DataFrame:
        """The table, written and read again."""
        table.write.parquet(f"{self._folder}/{name}")
        self._names.add(name)
        return self._spark.read.schema(table.schema).parquet(f"{self._folder}/{name}")

    def drop(self, *names: str) -> None:
        """Delete tables that this run wrote."""
        for name in names:
            self._names.remove(name)
            path = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{name}")
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
