"""The bronze quality suite as plans: on bronze, on raw records, and row-level violations."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators import quality
from strata.plans.layers import BRONZE_SQL, TYPED_RAW_SQL, type_raw

CHECK_COLUMNS = ["check", "observed", "passed"]
VIOLATION_COLUMNS = ["pid", "_id", "check", "actual_price_num", "selling_price_num", "average_rating_num"]


def bronze_checks(bronze: DataFrame) -> DataFrame:
    """(check, observed, passed, check_pos) for the four bronze rules, in one scan."""
    return quality.run_checks(bronze, quality.bronze_suite())


def raw_checks(crawl: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """The same rules on typed raw records before deduplication (true counts)."""
    return quality.run_checks(type_raw(crawl, as_of), quality.bronze_suite()).select(*CHECK_COLUMNS)


def violations(bronze: DataFrame) -> DataFrame:
    """One row per (bronze row, broken row-level rule)."""
    cols = ["pid", "_id", "actual_price_num", "selling_price_num", "average_rating_num"]
    return quality.violating_rows(bronze, quality.bronze_suite(), cols).select(*VIOLATION_COLUMNS)


def clean_rows(bronze: DataFrame) -> DataFrame:
    """Bronze rows that break no row-level rule."""
    return quality.passing_rows(bronze, quality.bronze_suite())


def layer_consistency(bronze: DataFrame, silver: DataFrame, gold: dict[str, DataFrame]) -> DataFrame:
    """(check, expected, observed, passed): whether stored layers agree and come from one run.

    Every dataset is counted where it is stored, and each count is one row
    before they are compared.
    """
    count = lambda df, name, value: df.agg(F.coalesce(value, F.lit(0)).cast("long").alias("n")).withColumn("of", F.lit(name))
    products = silver.groupBy("ingestion_date", "pid").agg(F.count("*").alias("rows"))
    times = reduce(DataFrame.union, [df.select("etl_updated_ts") for df in gold.values()])
    counts = [
        count(bronze, "bronze", F.count("*")),
        count(products, "silver", F.sum("rows")),
        count(products, "repeated", F.count_if(F.col("rows") > 1)),
        count(times, "times", F.count_distinct("etl_updated_ts")),
        *[count(df, name, F.sum("total_products")) for name, df in gold.items()],
    ]
    n = lambda name: F.max(F.when(F.col("of") == name, F.col("n")))
    compared = {"silver_rows": (n("bronze"), n("silver"))}
    compared |= {name.removeprefix("gold_").replace("summary", "products"): (n("silver"), n(name)) for name in gold}
    compared |= {"repeated_products": (F.lit(0), n("repeated")), "gold_run_times": (F.lit(1), n("times"))}
    rows = [
        F.struct(F.lit(name).alias("check"), expected.cast("long").alias("expected"), observed.alias("observed"))
        for name, (expected, observed) in compared.items()
    ]
    found = reduce(DataFrame.union, counts).agg(F.array(*rows).alias("rows")).select(F.inline("rows"))
    return found.withColumn("passed", F.col("expected") == F.col("observed"))


def _checks_sql(source: str) -> str:
    return f"""
WITH c AS (
  SELECT count(*) AS n,
    count(CASE WHEN pid IS NULL THEN 1 END) AS null_pid,
    count(CASE WHEN selling_price_num <= 0 OR actual_price_num <= 0 THEN 1 END) AS bad_price,
    count(CASE WHEN average_rating_num < 0 OR average_rating_num > 5 THEN 1 END) AS bad_rating
  FROM ({source}) s
)
SELECT 'row_count_min_100' AS "check", n AS observed, n >= 100 AS passed FROM c
UNION ALL SELECT 'no_null_pid', null_pid, null_pid = 0 FROM c
UNION ALL SELECT 'positive_prices', bad_price, bad_price = 0 FROM c
UNION ALL SELECT 'rating_range_0_5', bad_rating, bad_rating = 0 FROM c
"""


BRONZE_QUALITY_CHECKS_SQL = _checks_sql(BRONZE_SQL)
RAW_QUALITY_CHECKS_SQL = _checks_sql(TYPED_RAW_SQL)

BRONZE_VIOLATING_ROWS_SQL = f"""
WITH b AS ({BRONZE_SQL})
SELECT pid, _id, 'no_null_pid' AS "check", actual_price_num, selling_price_num, average_rating_num
FROM b WHERE pid IS NULL
UNION ALL
SELECT pid, _id, 'positive_prices', actual_price_num, selling_price_num, average_rating_num
FROM b WHERE selling_price_num <= 0 OR actual_price_num <= 0
UNION ALL
SELECT pid, _id, 'rating_range_0_5', actual_price_num, selling_price_num, average_rating_num
FROM b WHERE average_rating_num < 0 OR average_rating_num > 5
"""

DQ_PASS_METRIC_SQL = f"""
SELECT 'BronzeDQPass' AS metric, CASE WHEN bool_and(passed) THEN 1.0 ELSE 0.0 END AS value,
  TIMESTAMP '2024-06-01 00:00:00' AS ts
FROM ({BRONZE_QUALITY_CHECKS_SQL}) r
"""
