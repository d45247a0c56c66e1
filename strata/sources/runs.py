"""Tables that grow by runs: a write adds its own rows, and readers combine them.

Every few writes, the runs since then are merged into a larger one, and every
few of those into a still larger one.  So a write costs what it adds, each row
is rewritten a few times only, and readers meet few runs however many writes
there were.  Writes are numbered from 0.  One that is repeated replaces its run,
so it changes nothing.  A run is whole or absent for readers.  Merged runs stay
where they are, unread.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources import sinks
from strata.sources.tables import read_if_present

#: How many runs of one size are merged into a larger one.
MERGED = 8


def _writes_in(run: int) -> int:
    """How many writes a run holds: its own and those right before it."""
    writes = 1
    while (run + 1) % (writes * MERGED) == 0:
        writes *= MERGED
    return writes


def live_runs(first: int, last: int) -> list[int]:
    """The runs that together hold the writes from ``first`` to ``last``."""
    found = []
    while last >= first:
        found.append(last)
        last -= _writes_in(last)
    return found


def write_run(rows: DataFrame, path: str, number: int, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Add the rows of a write; ``merge`` combines rows of several runs."""
    earlier = live_runs(number + 1 - _writes_in(number), number - 1)
    stored = read_if_present(rows.sparkSession, path, _schema(rows)) if earlier else None
    if stored is not None:
        rows = merge(stored.where(F.col("run").isin(earlier)).drop("run").unionByName(rows))
    sinks.write_snapshot(rows.withColumn("run", F.lit(number)), path, partition_by="run", rebalance=False)


def _schema(rows: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in [*rows.dtypes, ("run", "int")])


def read_runs(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """The rows of all runs that count, not yet combined."""
    table = (spark.read.schema(f"{schema}, run int") if schema else spark.read).parquet(path)
    numbers = [int(n) for file in table.inputFiles() for n in re.findall(r"/run=(\d+)/", file)]
    return table.where(F.col("run").isin(live_runs(0, max(numbers, default=-1)))).drop("run")
