"""Catalogue reports: attributes, brand spellings, parse failures, approximate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import is_blank, normalize_key, parse_attributes, parse_number
from strata.plans.layers import type_raw


def product_attributes(silver: DataFrame) -> DataFrame:
    """One row per (pid, attribute) from ``details_map``; NULL or empty maps give nothing."""
    return silver.select("pid", F.explode("details_map").alias("attr_key", "attr_value"))


def attribute_key_counts(attributes: DataFrame) -> DataFrame:
    """Per attribute key: rows carrying it, distinct non-NULL values and NULL values."""
    return attributes.groupBy("attr_key").agg(
        F.count(F.lit(1)).alias("products"),
        F.count_distinct("attr_value").alias("distinct_values"),
        F.count_if(F.col("attr_value").isNull()).alias("null_values"),
    )


def brand_spelling_variants(crawl: DataFrame) -> DataFrame:
    """Per normalised brand: distinct raw spellings, crawl rows and the most common spelling.

    Ties for the most common spelling go to the smallest text.  Counting per
    (normalised, raw) pair first keeps every group to one row per spelling.
    """
    pairs = (
        crawl.where(F.col("brand").isNotNull())
        .groupBy(normalize_key("brand").alias("brand_norm"), "brand")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return pairs.groupBy("brand_norm").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("n").cast("bigint").alias("rows"),
        F.min_by("brand", F.struct(-F.col("n"), F.col("brand"))).alias("top_spelling"),
    )


# Parsed raw columns and the parser applied to each.
PARSED_COLUMNS = [
    ("actual_price", "actual_price_num"),
    ("selling_price", "selling_price_num"),
    ("average_rating", "average_rating_num"),
    ("discount", "discount_pct"),
    ("crawled_at", "crawled_ts"),
    ("product_details", "details_map"),
]


def parse_failure_profile(crawl: DataFrame) -> DataFrame:
    """Per parsed column: non-blank values and those the lenient parser turns into NULL.

    All twelve counts come from one scan; the result is unpivoted into one row
    per column.
    """
    typed = type_raw(crawl).withColumns(
        {"discount_pct": parse_number("discount"), "details_map": parse_attributes("product_details")}
    )
    aggs = []
    for raw, parsed in PARSED_COLUMNS:
        filled = ~is_blank(raw)
        aggs.append(F.count_if(filled).alias(f"{raw}__nb"))
        aggs.append(F.count_if(filled & F.col(parsed).isNull()).alias(f"{raw}__un"))
    counts = typed.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(raw).alias("column_name"),
                F.col(f"{raw}__nb").alias("non_blank"),
                F.col(f"{raw}__un").alias("unparsed"),
            )
            for raw, _ in PARSED_COLUMNS
        ]
    )
    return counts.select(F.inline(rows))


def approx_distinct_products_per_brand(crawl: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL pids per normalised brand.

    Sketches merge on the map side, so a brand holding most rows costs one
    small sketch per task.
    """
    return crawl.groupBy(normalize_key("brand").alias("brand_norm")).agg(
        F.approx_count_distinct("pid", rsd).cast("double").alias("approx_products")
    )


def approx_price_quantiles_by_category(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of selling price per normalised category.

    ``percentile_approx`` keeps a mergeable quantile summary per group with
    rank error at most n / ``accuracy``.
    """
    priced = silver.where(F.col("selling_price_num").isNotNull())
    q = F.percentile_approx("selling_price_num", [0.5, 0.9], accuracy)
    out = priced.groupBy("category_norm").agg(q.alias("__q"), F.count(F.lit(1)).alias("n"))
    return out.select("category_norm", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"), "n")


def attribute_coverage_by_category(silver: DataFrame) -> DataFrame:
    """Share of each normalised category's products that carry each attribute key.

    ``products`` counts silver rows of the category, ``with_key`` those whose
    attributes hold the key; ``coverage`` is their ratio.  Keys are counted
    per category and key first, so a frequent key never gathers in one task.
    """
    per_category = silver.groupBy("category_norm").agg(F.count(F.lit(1)).alias("products"))
    keyed = silver.select("category_norm", F.explode(F.map_keys("details_map")).alias("attr_key"))
    per_key = keyed.groupBy("category_norm", "attr_key").agg(F.count(F.lit(1)).alias("with_key"))
    joined = per_key.join(per_category, per_key["category_norm"].eqNullSafe(per_category["category_norm"]))
    return joined.select(
        per_key["category_norm"], "attr_key", "with_key", "products",
        (F.col("with_key") / F.col("products")).alias("coverage"),
    )


def seller_summary(silver: DataFrame) -> DataFrame:
    """Per raw seller (NULL a group): products, mean prices, rating and discount, stock-out share, brands."""
    return silver.groupBy("seller").agg(
        F.count(F.lit(1)).alias("products"),
        F.avg("selling_price_num").alias("avg_selling_price"),
        F.avg("average_rating_num").alias("avg_rating"),
        F.avg("discount_ratio").alias("avg_discount_ratio"),
        (F.count_if(F.coalesce(F.col("out_of_stock_bool"), F.lit(False))) * F.lit(100.0) / F.count(F.lit(1))).alias(
            "out_of_stock_rate"
        ),
        F.count_distinct("brand_norm").alias("brands"),
    )


def category_price_bands(silver: DataFrame, band_width: float = 500.0) -> DataFrame:
    """Products and mean discount per (normalised category, list-price band).

    ``band_low`` is the list price rounded down to a multiple of ``band_width``
    (NULL when the list price is unknown).
    """
    band = (F.floor(F.col("actual_price_num") / F.lit(band_width)) * F.lit(band_width)).cast("double")
    return silver.groupBy("category_norm", band.alias("band_low")).agg(
        F.count(F.lit(1)).alias("products"),
        F.avg("selling_price_num").alias("avg_selling_price"),
        F.avg("discount_ratio").alias("avg_discount_ratio"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

BRAND_SPELLING_VARIANTS_SQL = """
WITH p AS (
  SELECT lower(trim(brand, ' ')) AS brand_norm, brand, count(*) AS n
  FROM crawl_records WHERE brand IS NOT NULL GROUP BY ALL
)
SELECT brand_norm, count(*) AS spellings, sum(n)::BIGINT AS "rows",
  arg_min(brand, (-n, brand)) AS top_spelling
FROM p GROUP BY brand_norm
"""

EXACT_DISTINCT_PRODUCTS_PER_BRAND_SQL = """
SELECT lower(trim(brand, ' ')) AS brand_norm, count(DISTINCT pid)::DOUBLE AS approx_products
FROM crawl_records GROUP BY 1
"""


def _silver_reports_sql() -> tuple[str, str]:
    from strata.plans.layers import SILVER_SQL

    seller = f"""
SELECT seller, count(*) AS products, avg(selling_price_num) AS avg_selling_price,
  avg(average_rating_num) AS avg_rating, avg(discount_ratio) AS avg_discount_ratio,
  count(CASE WHEN out_of_stock_bool THEN 1 END) * 100.0 / count(*) AS out_of_stock_rate,
  count(DISTINCT brand_norm) AS brands
FROM ({SILVER_SQL}) s GROUP BY seller
"""
    bands = f"""
SELECT category_norm, CAST(floor(actual_price_num / 500.0) * 500.0 AS DOUBLE) AS band_low,
  count(*) AS products, avg(selling_price_num) AS avg_selling_price,
  avg(discount_ratio) AS avg_discount_ratio
FROM ({SILVER_SQL}) s GROUP BY 1, 2
"""
    return seller, bands


SELLER_SUMMARY_SQL, CATEGORY_PRICE_BANDS_SQL = _silver_reports_sql()
