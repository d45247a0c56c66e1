"""Ordered per-key history: value versions, status changes, latest-state merge.

Per-key ordered windows are split into (key, time chunk) windows so a key
holding a large share of the records is spread over many tasks; the state
carried across chunk boundaries comes from a small per-chunk summary whose
per-key window is bounded by the number of chunks, not the number of records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_versions(
    df: DataFrame,
    key: str,
    ts: str,
    value: str,
    order_extra: Sequence[str] = (),
    chunk_seconds: int = 60,
) -> DataFrame:
    """Periods during which ``value`` stayed the same, per ``key``.

    Records are ordered by (``ts``, *order_extra, ``value``) within a key.  A
    version starts at the key's first record and wherever the value differs
    from the previous record's.  Output: key, version (from 1), valid_from
    (first record's ts), valid_to (next version's valid_from, NULL for the
    last), value, records, start (the first record's whole order).

    Records are windowed per (key, ``chunk_seconds`` time chunk): the value
    changes inside a chunk and their running count come from that window.  A
    per-chunk summary (first and last value, inner changes; one row per key
    and chunk) supplies, through a per-key window over chunks, whether a
    chunk opens a version and how many versions precede it.  Versions are
    then an aggregation on (key, version number) with map-side combining, and
    ``valid_to`` an equi-join on (key, version number + 1): no step holds all
    records of one key.
    """
    order_cols = [ts, *order_extra, value]
    chunk = F.floor(F.unix_micros(F.col(ts)) / F.lit(chunk_seconds * 1_000_000)).cast("bigint")
    recs = df.select(key, *order_cols).withColumn("__chunk", chunk)

    in_chunk = Window.partitionBy(key, "__chunk").orderBy(*[F.col(c).asc() for c in order_cols])
    recs = recs.withColumn(
        "__inner", F.coalesce((F.col(value) != F.lag(value).over(in_chunk)).cast("int"), F.lit(0))
    ).withColumn(
        "__local", F.sum("__inner").over(in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )

    order_struct = F.struct(*[F.col(c) for c in order_cols])
    chunks = recs.groupBy(key, "__chunk").agg(
        F.min_by(F.col(value), order_struct).alias("__first"),
        F.max_by(F.col(value), order_struct).alias("__last"),
        F.sum("__inner").alias("__inner_n"),
    )
    by_chunk = Window.partitionBy(key).orderBy("__chunk")
    carry = F.lag("__last").over(by_chunk)
    chunks = chunks.withColumn(
        "__head", (carry.isNull() | (F.col("__first") != carry)).cast("int")
    ).withColumn(
        "__offset",
        F.coalesce(
            F.sum(F.col("__head") + F.col("__inner_n")).over(
                by_chunk.rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    )
    numbered = recs.join(chunks.select(key, "__chunk", "__head", "__offset"), [key, "__chunk"]).withColumn(
        "__version", F.col("__offset") + F.col("__head") + F.col("__local")
    )

    versions = numbered.groupBy(key, "__version").agg(
        F.min(F.col(ts)).alias("valid_from"),
        F.min(order_struct).alias("start"),
        F.min_by(F.col(value), order_struct).alias(value),
        F.count(F.lit(1)).alias("records"),
    )
    nxt = versions.select(
        F.col(key).alias("__k"),
        (F.col("__version") - 1).alias("__v"),
        F.col("valid_from").alias("valid_to"),
    )
    out = versions.join(
        nxt,
        (versions[key] == nxt["__k"]) & (versions["__version"] == nxt["__v"]),
        "left",
    )
    return out.select(
        key, versions["__version"].alias("version"), "valid_from", "valid_to", value, "records", "start"
    )


def status_changes(
    df: DataFrame,
    key: str,
    order: str,
    status: str,
) -> DataFrame:
    """Rows whose ``status`` differs from the key's previous row (by ``order``).

    Output: key, order value, previous order value (``previous_<order>`` is
    returned as ``previous_date`` for date orders by the caller), new status.
    Intended for per-key sequences bounded by the number of snapshots.
    """
    w = Window.partitionBy(key).orderBy(order)
    prev = df.select(key, order, status).withColumns(
        {"__prev_status": F.lag(status).over(w), "__prev_order": F.lag(order).over(w)}
    )
    changed = prev.where(F.col("__prev_order").isNotNull() & (F.col(status) != F.col("__prev_status")))
    return changed.select(key, order, F.col("__prev_order").alias("previous"), status)


def latest_state(
    df: DataFrame,
    key: str,
    latest_by: Sequence[str],
    keep: Sequence[str],
    seen: str,
) -> DataFrame:
    """Per key: the ``keep`` columns of its latest row, and its first and last ``seen`` value.

    "Latest" is the greatest (``latest_by``) tuple, comparing field by field
    with NULL as the smallest value, i.e. each field descending, NULLs last.
    All three measures are one aggregation that combines on the map side, so
    merging snapshots in any grouping or order, or merging one twice, gives
    the same state.
    """
    pick = F.max_by(F.struct(*[F.col(c) for c in keep]), F.struct(*[F.col(c) for c in latest_by]))
    out = df.groupBy(key).agg(
        pick.alias("__latest"),
        F.min(seen).alias("first_seen"),
        F.max(seen).alias("last_seen"),
    )
    return out.select(key, *[F.col("__latest")[c].alias(c) for c in keep], "first_seen", "last_seen")
