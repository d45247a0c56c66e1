"""Prices far from the product's usual one, such as misread price texts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import parse_price
from strata.plans.layers import TYPED_RAW_SQL

PRICE_COLUMNS = ["actual_price", "selling_price"]
#: How many times the usual price, or what part of it, is suspect.
FACTOR = 10
#: Prices are first counted in ranges, this many between a price and its double.
RANGES = 256


def price_records(crawl: DataFrame, columns: Sequence[str] = PRICE_COLUMNS) -> DataFrame:
    """pid, _id, price_column, price_text and price of every readable price, repeats once."""
    texts = F.inline(F.array(*[F.struct(F.lit(c).alias("price_column"), F.col(c).alias("price_text")) for c in columns]))
    rows = crawl.where(F.col("pid").isNotNull()).select("pid", "_id", texts).distinct()
    return rows.withColumn("price", parse_price("price_text")).where(F.col("price").isNotNull())


def usual_prices(prices: DataFrame) -> DataFrame:
    """The median price of each (pid, price_column), the higher of two middle ones, exact.

    Equal prices are counted before they are sorted.  Of a product's prices only
    those in the range that holds the median are sorted; the other ranges count
    as a number each.  So a product with a large share of all rows fills no task.
    """
    keys = ["pid", "price_column"]
    span = F.coalesce(F.floor(F.log2("price") * RANGES), F.lit(-(2**40)))  # 0 has no logarithm
    counts = prices.withColumn("span", span).groupBy(*keys, "span", "price").agg(F.count("*").alias("n"))
    whole = Window.partitionBy(*keys)
    running = lambda by: F.sum("n").over(whole.orderBy(by).rowsBetween(Window.unboundedPreceding, 0))
    middle = (
        counts.groupBy(*keys, "span")
        .agg(F.sum("n").alias("n"))
        .withColumns({"upto": running("span"), "half": F.floor(F.sum("n").over(whole) / 2)})
        .where((F.col("upto") > F.col("half")) & (F.col("upto") - F.col("n") <= F.col("half")))
        .select(*keys, "span", (F.col("half") - F.col("upto") + F.col("n")).alias("place"))
    )
    return (
        counts.join(middle, [*keys, "span"])
        .withColumn("upto", running("price"))
        .where((F.col("upto") > F.col("place")) & (F.col("upto") - F.col("n") <= F.col("place")))
        .select(*keys, F.col("price").alias("usual_price"))
    )


def is_suspect(price: str) -> Column:
    """Whether a price is over ten times ``usual_price``, or under a tenth of it."""
    return (F.col(price) > FACTOR * F.col("usual_price")) | (F.col(price) * FACTOR < F.col("usual_price"))


def suspect_prices(crawl: DataFrame) -> DataFrame:
    """Prices over ten times the product's usual price, or under a tenth of it.

    The usual prices are a small side; adaptive execution splits a product with
    a large share of all records in the join with them.
    """
    prices = price_records(crawl)
    return prices.join(usual_prices(prices), ["pid", "price_column"]).where(is_suspect("price")).select(
        "pid", "_id", "price_column", "price_text", "price", "usual_price"
    )


# Reference SQL (DuckDB dialect) over the landed table ``crawl_records``.
SUSPECT_PRICES_SQL = f"""
WITH t AS ({TYPED_RAW_SQL}), r AS (
  SELECT DISTINCT pid, _id, 'actual_price' AS price_column, actual_price AS price_text, actual_price_num AS price FROM t
  UNION ALL SELECT DISTINCT pid, _id, 'selling_price', selling_price, selling_price_num FROM t
), k AS (
  SELECT *, row_number() OVER (PARTITION BY pid, price_column ORDER BY price) - 1 AS place,
    count(*) OVER (PARTITION BY pid, price_column) AS n
  FROM r WHERE pid IS NOT NULL AND price IS NOT NULL
), u AS (
  SELECT pid, price_column, price AS usual_price FROM k WHERE place = n // 2
)
SELECT k.pid, _id, k.price_column, price_text, price, usual_price
FROM k JOIN u ON k.pid = u.pid AND k.price_column = u.price_column
WHERE price > 10 * usual_price OR price * 10 < usual_price
"""
