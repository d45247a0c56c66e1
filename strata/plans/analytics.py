"""Analytic queries over silver and gold, and the declared narrow views.

The pricing and stock questions group on the *raw* brand and category text,
exactly as stored (case and spaces significant), while the gold layer groups
on the normalised keys; both are kept because analysts use both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import schemas
from strata.functions import round_metric
from strata.operators.aggregates import conditional_count, sort_by_metric, top_k
from strata.operators.projection import conform
from strata.plans.layers import (
    BRONZE_SQL,
    GOLD_BRAND_CATEGORY_SUMMARY_SQL,
    GOLD_BRAND_SUMMARY_SQL,
    SILVER_SQL,
)


def bronze_view(bronze: DataFrame) -> DataFrame:
    """The declared narrow, typed view of bronze (date as yyyy-MM-dd text)."""
    return conform(bronze, schemas.BRONZE_VIEW)


def silver_view(silver: DataFrame) -> DataFrame:
    """The declared narrow view of silver, exposing ``discount_pct`` as ``discount``."""
    return conform(silver, schemas.SILVER_VIEW)


def gold_brand_view(gold_brand: DataFrame) -> DataFrame:
    """The declared brand view: percent discount, selling price as ``avg_price``."""
    return conform(gold_brand, schemas.GOLD_BRAND_VIEW)


def top_brands_by_count(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` raw brands with the most silver rows; NULL brand excluded."""
    counts = (
        silver.where(F.col("brand").isNotNull())
        .groupBy("brand")
        .agg(F.count(F.lit(1)).alias("total_products"))
    )
    return top_k(counts, "total_products", k, ["brand"])


def category_discount(silver_v: DataFrame) -> DataFrame:
    """Mean numeric discount and selling price per raw category, rounded, by discount."""
    out = silver_v.groupBy("category").agg(
        round_metric(F.avg("discount")).alias("avg_discount"),
        round_metric(F.avg("selling_price_num")).alias("avg_selling_price"),
    )
    return sort_by_metric(out, "avg_discount", ["category"])


def price_vs_discount(silver_v: DataFrame) -> DataFrame:
    """Mean list and selling price (unrounded) and rounded mean discount per (category, brand)."""
    return silver_v.groupBy("category", "brand").agg(
        F.avg("actual_price_num").alias("avg_actual"),
        F.avg("selling_price_num").alias("avg_selling"),
        round_metric(F.avg("discount")).alias("avg_discount"),
    )


def brand_performance(gold_brand_v: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` best-rated brands of the gold brand view, no minimum size."""
    cols = gold_brand_v.select("brand", "total_products", "avg_discount", "avg_rating", "avg_price")
    return top_k(cols, "avg_rating", k, ["brand"])


def out_of_stock_rate(silver: DataFrame) -> DataFrame:
    """Percentage of rows out of stock per raw category (NULL flag = in stock), highest first."""
    out = silver.groupBy("category").agg(
        (conditional_count(F.col("out_of_stock_bool")) * F.lit(100.0) / F.count(F.lit(1))).alias(
            "out_of_stock_rate"
        )
    )
    return sort_by_metric(out, "out_of_stock_rate", ["category"])


def top_brands_by_price(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` raw brands (NULL included) with the highest mean selling price."""
    out = silver.groupBy("brand").agg(F.avg("selling_price_num").alias("avg_price"))
    return top_k(out, "avg_price", k, ["brand"])


def category_distribution(gold_pair: DataFrame) -> DataFrame:
    """Products and brand rows per normalised category, from the brand-by-category gold."""
    out = gold_pair.groupBy("category_norm").agg(
        F.sum("total_products").cast("bigint").alias("total_products"),
        F.count(F.lit(1)).alias("n_brands"),
    )
    out = out.withColumnRenamed("category_norm", "category")
    return sort_by_metric(out, "total_products", ["category"])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the queries above, over the landed tables.
# ---------------------------------------------------------------------------

BRONZE_VIEW_SQL = f"""
SELECT pid, title, brand, category, sub_category, actual_price_num, selling_price_num,
  average_rating_num, out_of_stock_bool, strftime(ingestion_date, '%Y-%m-%d') AS ingestion_date
FROM ({BRONZE_SQL}) b
"""

SILVER_VIEW_SQL = f"""
SELECT pid, title, brand, category, sub_category, actual_price_num, selling_price_num,
  discount_pct AS discount, average_rating_num, out_of_stock_bool, seller,
  strftime(ingestion_date, '%Y-%m-%d') AS ingestion_date
FROM ({SILVER_SQL}) s
"""

GOLD_BRAND_VIEW_SQL = f"""
SELECT brand_norm AS brand, CAST(total_products AS INTEGER) AS total_products,
  100.0 * avg_discount_ratio AS avg_discount, avg_rating, avg_selling_price AS avg_price,
  last_ingestion
FROM ({GOLD_BRAND_SUMMARY_SQL}) g
"""

TOP_BRANDS_BY_COUNT_SQL = f"""
SELECT brand, count(*) AS total_products FROM ({SILVER_SQL}) s
WHERE brand IS NOT NULL GROUP BY brand
ORDER BY total_products DESC, brand ASC LIMIT 10
"""

CATEGORY_DISCOUNT_SQL = f"""
SELECT category, round(avg(discount), 2) AS avg_discount,
  round(avg(selling_price_num), 2) AS avg_selling_price
FROM ({SILVER_VIEW_SQL}) v GROUP BY category
ORDER BY round(avg_discount, 9) DESC NULLS LAST, category ASC NULLS LAST
"""

PRICE_VS_DISCOUNT_SQL = f"""
SELECT category, brand, avg(actual_price_num) AS avg_actual,
  avg(selling_price_num) AS avg_selling, round(avg(discount), 2) AS avg_discount
FROM ({SILVER_VIEW_SQL}) v GROUP BY category, brand
"""

BRAND_PERFORMANCE_SQL = f"""
SELECT brand, total_products, avg_discount, avg_rating, avg_price
FROM ({GOLD_BRAND_VIEW_SQL}) g
ORDER BY round(avg_rating, 9) DESC NULLS LAST, brand ASC NULLS LAST LIMIT 15
"""

OUT_OF_STOCK_RATE_SQL = f"""
SELECT category,
  count(CASE WHEN out_of_stock_bool THEN 1 END) * 100.0 / count(*) AS out_of_stock_rate
FROM ({SILVER_SQL}) s GROUP BY category
ORDER BY round(out_of_stock_rate, 9) DESC, category ASC NULLS LAST
"""

TOP_BRANDS_BY_PRICE_SQL = f"""
SELECT brand, avg(selling_price_num) AS avg_price FROM ({SILVER_SQL}) s
GROUP BY brand ORDER BY round(avg_price, 9) DESC NULLS LAST, brand ASC NULLS LAST LIMIT 10
"""

CATEGORY_DISTRIBUTION_SQL = f"""
SELECT category_norm AS category, CAST(sum(total_products) AS BIGINT) AS total_products,
  count(*) AS n_brands
FROM ({GOLD_BRAND_CATEGORY_SUMMARY_SQL}) p GROUP BY category_norm
ORDER BY total_products DESC, category ASC NULLS LAST
"""
