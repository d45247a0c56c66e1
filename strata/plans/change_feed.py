"""What each daily snapshot added or changed in the current product table.

The feed is a dated dataset, so a copy elsewhere can take only the dates it
lacks.  Beside it lies each product's latest record; new dates are compared with
that, not with the history, and both are published together, so a run that stops
half-way leaves nothing behind and can run again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import normalize_key
from strata.plans.snapshots import CURRENT_ORDER
from strata.sources.releases import Releases

#: The columns whose changes are reported.
TRACKED = CURRENT_ORDER[2:]
FEED_SCHEMA = (
    "ingestion_date date, pid string, change string, changed_columns array<string>, title string, "
    "brand_norm string, category_norm string, actual_price_num double, selling_price_num double, "
    "average_rating_num double, out_of_stock_bool boolean"
)


def product_changes(snapshots: DataFrame, latest: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The feed rows of some snapshot dates, and each product's latest record after them.

    ``latest`` holds the records before those dates.  A record replaces an
    earlier one by the current product table's order.  A product's window has
    one row for each date, however often it was crawled.
    """
    record = F.struct(*CURRENT_ORDER).alias("record")
    rows = (
        snapshots.where(F.col("pid").isNotNull())
        .withColumns({"brand_norm": normalize_key("brand"), "category_norm": normalize_key("category")})
        .select("ingestion_date", "pid", record)
    )
    if latest is not None:
        rows = rows.unionByName(latest.withColumn("ingestion_date", F.lit(None).cast("date")))
    by_date = Window.partitionBy("pid").orderBy(F.col("ingestion_date").asc_nulls_first())
    merged = rows.withColumn("now", F.max("record").over(by_date)).withColumn("before", F.lag("now").over(by_date))
    differs = lambda c: ~F.col("now")[c].eqNullSafe(F.col("before")[c])
    changed = F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in TRACKED]))
    is_new = F.col("before").isNull()
    feed = (
        merged.where(F.col("ingestion_date").isNotNull())
        .withColumn("changed_columns", F.when(is_new, F.array().cast("array<string>")).otherwise(changed))
        .where(is_new | (F.size("changed_columns") > 0))
        .withColumn("change", F.when(is_new, "insert").otherwise("update"))
        .select("ingestion_date", "pid", "change", "changed_columns", *[F.col("now")[c].alias(c) for c in TRACKED])
    )
    return feed, rows.groupBy("pid").agg(F.max("record").alias("record"))


def extend_change_feed(releases: Releases, snapshots: DataFrame, dates: list[dt.date]) -> list[dt.date]:
    """Add those of ``dates`` to the feed that come after all it has; returns them.

    Changes follow from the order of dates, so an earlier date that was run
    again needs a new feed.
    """
    before = releases.release()
    latest = releases.read("latest", before)
    last = latest.select("compared").first() if latest is not None else None
    new = sorted(day for day in set(dates) if last is None or day > last.compared)
    if not new:
        return []
    run = uuid.uuid4().hex[:12]
    rows = snapshots.where(F.col("ingestion_date").isin(new))
    feed, merged = product_changes(rows, None if latest is None else latest.drop("compared"))
    releases.write(feed, "feed", run, dated=True)
    releases.write(merged.withColumn("compared", F.lit(new[-1])), "latest", run)
    folders = {**before.datasets.get("feed", {}), **releases.written("feed", run)}
    releases.publish({"feed": folders, "latest": {None: run}}, since=before)
    return new


def read_change_feed(releases: Releases) -> DataFrame:
    """The whole feed; it has no rows before the first snapshot."""
    found = releases.read("feed")
    if found is None:
        return releases.spark.createDataFrame([], FEED_SCHEMA)
    return found.select("ingestion_date", "pid", "change", "changed_columns", *TRACKED)


def _product_changes_sql() -> str:
    """Every date's current table, compared with that of the date before (DuckDB dialect)."""
    from strata.plans.layers import DAILY_BRONZE_SQL

    tracked = ", ".join(TRACKED)
    changed = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in TRACKED)
    order = ", ".join(f"l.{c} DESC NULLS LAST" for c in CURRENT_ORDER)
    return f"""
WITH b AS (
  SELECT *, lower(trim(brand, ' ')) AS brand_norm, lower(trim(category, ' ')) AS category_norm
  FROM ({DAILY_BRONZE_SQL}) x WHERE pid IS NOT NULL
), s AS (
  SELECT d.ingestion_date, l.* EXCLUDE (ingestion_date),
    row_number() OVER (PARTITION BY d.pid, d.ingestion_date ORDER BY {order}) AS rn
  FROM b d JOIN b l ON l.pid = d.pid AND l.ingestion_date <= d.ingestion_date
), c AS (
  SELECT ingestion_date, pid, row_number() OVER w = 1 AS is_new,
    list_filter([{changed}], lambda x: x IS NOT NULL) AS changed, {tracked}
  FROM s WHERE rn = 1 WINDOW w AS (PARTITION BY pid ORDER BY ingestion_date)
)
SELECT ingestion_date, pid, CASE WHEN is_new THEN 'insert' ELSE 'update' END AS change,
  CASE WHEN is_new THEN [] ELSE changed END AS changed_columns, {tracked}
FROM c WHERE is_new OR len(changed) > 0
"""


PRODUCT_CHANGES_SQL = _product_changes_sql()
