"""Keep one row per key: the latest by an explicit order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
) -> DataFrame:
    """One whole row per key (NULL keys form one group), the first by ``order_by``.

    Planned as ``row_number() = 1`` over a window, which Spark executes with a
    partial group limit before the shuffle: each map task forwards at most one
    row per key, so a key holding a large share of the input (a featured
    product, the NULL key) never reaches one reducer as a whole.
    """
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order_by)
    rn = "__strata_rn"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def dedupe_any(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One arbitrary row per key, when no order matters."""
    return df.dropDuplicates(list(keys))
