"""Uploaded export records beside what the crawler had last seen of the same products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import normalize_key
from strata.plans.layers import type_raw

COMPARED = [
    "brand_norm", "category_norm", "actual_price_num", "selling_price_num", "average_rating_num", "out_of_stock_bool",
]


def _dated(records: DataFrame, ids: list[str]) -> DataFrame:
    """Typed records with a product and a crawl time: pid, crawled_ts, ``ids`` and the compared columns."""
    typed = type_raw(records).dropna(subset=["pid", "crawled_ts"])
    keys = {"brand_norm": normalize_key("brand"), "category_norm": normalize_key("category")}
    return typed.withColumns(keys).select("pid", "crawled_ts", *ids, *COMPARED)


def last_seen(uploads: DataFrame, crawl: DataFrame) -> DataFrame:
    """Each upload as ``upload``, with the latest crawl record of its pid up to its time as ``seen``, if any.

    A record of the upload's own hour is found in a window over that hour, and
    otherwise the latest of the hours before: no task sorts all records of one
    product.
    """
    rows = (
        uploads.select("pid", "crawled_ts", F.struct(*uploads.columns).alias("upload"))
        .unionByName(
            crawl.select("pid", "crawled_ts", F.struct("crawled_ts", "_id", "batch_id", *COMPARED).alias("seen")),
            allowMissingColumns=True,
        )
        .withColumn("hour", F.date_trunc("hour", "crawled_ts"))
    )
    until = Window.partitionBy("pid", "hour").orderBy("crawled_ts")  # records of the same time included
    before = Window.partitionBy("pid").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("pid", "hour").agg(F.max("seen").alias("last"))
    return (
        rows.withColumn("within", F.max("seen").over(until))
        .where(F.col("upload").isNotNull())
        .join(hours.select("pid", "hour", F.max("last").over(before).alias("earlier")), ["pid", "hour"])
        .select("upload", F.coalesce("within", "earlier").alias("seen"))
    )


def upload_differences(exports: DataFrame, crawl: DataFrame) -> DataFrame:
    """Per uploaded record, the names of the columns that differ from what the crawler had last seen by then.

    Uploads without a pid or crawl time are left out; those of products not
    crawled by then have NULL differences.
    """
    # Read several times below, so the files are parsed once.
    uploads = _dated(exports, ["file_id", "record_no"]).checkpoint()
    known = _dated(crawl, ["_id", "batch_id"]).join(uploads.select("pid").distinct(), "pid", "left_semi")
    differs = [F.when(~F.col(f"upload.{c}").eqNullSafe(F.col(f"seen.{c}")), F.lit(c)) for c in COMPARED]
    return last_seen(uploads, known).select(
        *[f"upload.{c}" for c in ("file_id", "record_no", "pid", "crawled_ts", "selling_price_num")],
        F.col("seen.crawled_ts").alias("seen_ts"),
        F.col("seen.selling_price_num").alias("seen_price"),
        F.when(F.col("seen").isNotNull(), F.array_compact(F.array(*differs))).alias("differences"),
    )
