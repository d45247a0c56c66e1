"""Reports on how selling prices move: repricing sellers, advertised discounts, price indexes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import discount_pct, normalize_key
from strata.operators.history import value_versions
from strata.plans.layers import TYPED_RAW_SQL, silver_sql, type_raw
from strata.plans.suspect_prices import SUSPECT_PRICES_SQL, is_suspect, price_records, usual_prices

#: How far back the lowest earlier price counts, in hours.
REFERENCE_HOURS = 30 * 24
_HOUR = 3_600_000_000  # microseconds


def _week(ts: str) -> Column:
    """The Monday of a time's week."""
    return F.date_trunc("week", ts).cast("date")


def seller_price_changes(crawl: DataFrame) -> DataFrame:
    """Per seller and week: products seen, and those whose selling price changed in that week.

    A price changes where it differs from the one before it that the same
    seller asked for the same product, in whatever week that was.  Records
    without a seller, product, crawl time or readable price are left out.
    """
    columns = ["seller", "pid", "crawled_ts", "_id", "selling_price_num"]
    known = type_raw(crawl).select(*columns).dropna(subset=[c for c in columns if c != "_id"]).distinct()
    offers = known.withColumn("offer", F.struct("seller", "pid"))
    versions = value_versions(offers, "offer", "crawled_ts", "selling_price_num", ["_id"])
    seen = offers.select("offer", _week("crawled_ts").alias("week_start"), F.lit(False).alias("changed"))
    changes = versions.where("version > 1").select("offer", _week("valid_from"), F.lit(True))
    # One row per product and week before the sellers' rows meet, so a large seller fills no task.
    weekly = seen.union(changes).groupBy("offer", "week_start").agg(F.max("changed").alias("changed"))
    return (
        weekly.groupBy("offer.seller", "week_start")
        .agg(F.count("*").alias("products"), F.count_if("changed").alias("changed_products"))
        .withColumn("changed_share", F.col("changed_products") / F.col("products"))
    )


def trusted_prices(crawl: DataFrame) -> DataFrame:
    """Typed records with a product, a crawl time and a selling price that isn't suspect.

    The usual prices are one row per product; adaptive execution splits a
    product with a large share of all records in the join with them.
    """
    typed = type_raw(crawl).dropna(subset=["pid", "crawled_ts", "selling_price_num"])
    usual = usual_prices(price_records(crawl, ["selling_price"])).select("pid", "usual_price")
    return typed.join(usual, "pid").where(~is_suspect("selling_price_num")).drop("usual_price")


def lowest_before(prices: DataFrame) -> DataFrame:
    """For each pid and crawl time, the lowest selling price of the 30 days before that time.

    The 30 days are the earlier part of the time's own hour, the whole hours
    before it, and the later part of the hour 30 days ago.  Both parts come from
    windows over single hours, where old prices take part again 30 days later, and whole
    hours count as one price each: no task sorts all records of one product.
    """
    at = F.unix_micros("crawled_ts")
    points = prices.groupBy("pid", at.alias("at")).agg(F.min("selling_price_num").alias("price"))
    hour = F.floor(F.col("at") / _HOUR)
    none = F.lit(None).cast("double")
    both = points.select("pid", "at", "price", none.alias("old")).union(
        points.select("pid", F.col("at") + REFERENCE_HOURS * _HOUR, none, "price")
    )
    within = Window.partitionBy("pid", "hour").orderBy("at")
    parts = (
        both.withColumn("hour", hour)
        .withColumns(
            {
                "earlier": F.min("price").over(within.rangeBetween(Window.unboundedPreceding, -1)),
                "edge": F.min("old").over(within.rangeBetween(0, Window.unboundedFollowing)),
            }
        )
        .where(F.col("price").isNotNull())
    )
    past = Window.partitionBy("pid").orderBy("hour").rangeBetween(1 - REFERENCE_HOURS, -1)
    hours = (
        points.groupBy("pid", hour.alias("hour"))
        .agg(F.min("price").alias("lowest"))
        .select("pid", "hour", F.min("lowest").over(past).alias("between"))
    )
    return parts.join(hours, ["pid", "hour"]).select(
        "pid",
        F.timestamp_micros("at").alias("crawled_ts"),
        F.least("earlier", "between", "edge").alias("lowest_before"),
    )


def discount_audit(crawl: DataFrame) -> DataFrame:
    """Advertised discounts beside what the price fell from the lowest of the 30 days before.

    ``real_discount`` is negative if the price rose, and NULL without an
    earlier price or if that was 0.  Suspect prices take no part.
    """
    columns = ["pid", "_id", "crawled_ts", "selling_price", "discount", "selling_price_num"]
    # Read several times below, so the usual prices are worked out once.
    prices = trusted_prices(crawl).select(*columns).distinct().checkpoint()
    advertised = prices.withColumn("claimed_discount", discount_pct("discount") / 100).where("claimed_discount > 0")
    lowest = F.col("lowest_before")
    return (
        advertised.join(lowest_before(prices), ["pid", "crawled_ts"])
        .select(*advertised.columns, "lowest_before")
        .withColumn("real_discount", F.when(lowest != 0, (lowest - F.col("selling_price_num")) / lowest))
        .withColumn("genuine", F.col("real_discount") > 0)
    )


def category_price_index(crawl: DataFrame) -> DataFrame:
    """Weekly price index of each normalised category, from products priced in adjacent weeks.

    A product's price of a week is its latest, and its category that of its latest record
    with one.  ``price_change`` is the geometric mean of the products' price ratios to the week
    before; the index starts at 100 and stays where no product has both prices.
    """
    latest = [F.col("crawled_ts"), F.col("_id"), F.col("batch_id")]
    category = normalize_key("category")
    weekly = (
        trusted_prices(crawl)
        .where("selling_price_num > 0")
        .groupBy("pid", _week("crawled_ts").alias("week_start"))
        .agg(
            F.max_by("selling_price_num", F.struct(*latest)).alias("price"),
            F.max(F.when(category != "", F.struct(*latest, category.alias("category_norm")))).alias("last"),
        )
    )
    product = Window.partitionBy("pid")
    by_week = product.orderBy("week_start")
    follows = F.lag("week_start").over(by_week) == F.date_sub("week_start", 7)
    ratios = weekly.select(
        F.max("last").over(product)["category_norm"].alias("category_norm"),
        "week_start",
        F.when(follows, F.ln("price") - F.ln(F.lag("price").over(by_week))).alias("log_ratio"),
    )
    changes = (
        ratios.where(F.col("category_norm").isNotNull())
        .groupBy("category_norm", "week_start")
        .agg(F.count("log_ratio").alias("matched_products"), F.avg("log_ratio").alias("log_change"))
    )
    so_far = Window.partitionBy("category_norm").orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select(
        "category_norm",
        "week_start",
        "matched_products",
        F.exp("log_change").alias("price_change"),
        (100 * F.exp(F.coalesce(F.sum("log_change").over(so_far), F.lit(0.0)))).alias("price_index"),
    )


# Reference SQL (DuckDB dialect) over the landed table ``crawl_records``.
SELLER_PRICE_CHANGES_SQL = f"""
WITH r AS (
  SELECT DISTINCT seller, pid, crawled_ts, _id, selling_price_num FROM ({TYPED_RAW_SQL}) t
  WHERE seller IS NOT NULL AND pid IS NOT NULL AND crawled_ts IS NOT NULL AND selling_price_num IS NOT NULL
), c AS (
  SELECT *, selling_price_num <> lag(selling_price_num) OVER (
    PARTITION BY seller, pid ORDER BY crawled_ts, _id, selling_price_num) AS changed
  FROM r
)
SELECT seller, CAST(date_trunc('week', crawled_ts) AS DATE) AS week_start, count(DISTINCT pid) AS products,
  count(DISTINCT CASE WHEN changed THEN pid END) AS changed_products,
  count(DISTINCT CASE WHEN changed THEN pid END) / count(DISTINCT pid) AS changed_share
FROM c GROUP BY ALL
"""

_TRUSTED_SQL = f"""
SELECT t.* FROM ({silver_sql(TYPED_RAW_SQL)}) t
WHERE pid IS NOT NULL AND crawled_ts IS NOT NULL AND selling_price_num IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM ({SUSPECT_PRICES_SQL}) s
  WHERE s.price_column = 'selling_price' AND s.pid = t.pid AND s._id = t._id AND s.price_text = t.selling_price)
"""

DISCOUNT_AUDIT_SQL = f"""
WITH k AS MATERIALIZED ({_TRUSTED_SQL}), a AS (
  SELECT DISTINCT pid, _id, crawled_ts, selling_price, discount, selling_price_num, discount_pct / 100 AS claimed
  FROM k WHERE discount_pct > 0
), l AS (
  SELECT a.*, (
    SELECT min(k.selling_price_num) FROM k WHERE k.pid = a.pid AND k.crawled_ts < a.crawled_ts
      AND k.crawled_ts >= a.crawled_ts - INTERVAL 720 HOUR) AS lowest
  FROM a
)
SELECT *, CASE WHEN lowest <> 0 THEN (lowest - selling_price_num) / lowest END AS real_discount,
  CASE WHEN lowest <> 0 THEN (lowest - selling_price_num) / lowest END > 0 AS genuine
FROM l
"""

CATEGORY_PRICE_INDEX_SQL = f"""
WITH RECURSIVE k AS MATERIALIZED (
  SELECT *, CAST(date_trunc('week', crawled_ts) AS DATE) AS week FROM ({_TRUSTED_SQL}) t WHERE selling_price_num > 0
), p AS (
  SELECT pid, week, selling_price_num AS price FROM k
  QUALIFY row_number() OVER (PARTITION BY pid, week ORDER BY crawled_ts DESC, _id DESC, batch_id DESC) = 1
), c AS (
  SELECT pid, category_norm FROM k WHERE category_norm <> ''
  QUALIFY row_number() OVER (PARTITION BY pid ORDER BY crawled_ts DESC, _id DESC, batch_id DESC) = 1
), w AS MATERIALIZED (
  SELECT category_norm, p.week, count(o.price) AS matched, exp(avg(ln(p.price / o.price))) AS change,
    row_number() OVER (PARTITION BY category_norm ORDER BY p.week) AS n
  FROM p JOIN c ON p.pid = c.pid LEFT JOIN p o ON o.pid = p.pid AND o.week = p.week - 7
  GROUP BY category_norm, p.week
), i AS (
  SELECT *, 100.0::DOUBLE AS price_index FROM w WHERE n = 1
  UNION ALL
  SELECT w.*, i.price_index * coalesce(w.change, 1) FROM i JOIN w ON w.category_norm = i.category_norm AND w.n = i.n + 1
)
SELECT category_norm, week AS week_start, matched, change, price_index FROM i
"""
