"""The layer transforms: raw -> bronze -> silver -> gold.

Each function is a pure DataFrame -> DataFrame step; reading and writing are
left to the caller (see :mod:`strata.plans.refresh`), so the same logic serves
a one-off query, the daily snapshot job and the incremental variants.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata import schemas
from strata.clock import run_date, run_time
from strata.functions import (
    discount_pct,
    discount_ratio,
    is_discounted,
    normalize_key,
    parse_attributes,
    parse_crawl_time,
    parse_flag,
    parse_price,
    parse_rating,
)
from strata.operators.aggregates import conditional_count
from strata.operators.dedupe import latest_per_key
from strata.operators.projection import normalize_headers, require_columns, select_present

# Landed-file id: settles ties left after crawl time and record id.  Records
# equal in record id and file are copies, so the choice is deterministic
# without comparing (and shuffling) the wide text columns.
_FILE_TIE_BREAK = "batch_id"


def type_raw(raw: DataFrame, ingestion_date: Column | dt.date | str | None = None) -> DataFrame:
    """Add the typed twins of the raw text cells and the ingestion date.

    ``ingestion_date`` is a date (the run date; today when omitted) or a
    column, e.g. the landing run date of each record's file.
    """
    df = normalize_headers(raw)
    require_columns(df, schemas.BRONZE_REQUIRED, "raw_to_bronze")
    if not isinstance(ingestion_date, Column):
        ingestion_date = F.lit(run_date(ingestion_date))
    return df.withColumns(
        {
            "actual_price_num": parse_price("actual_price"),
            "selling_price_num": parse_price("selling_price"),
            "average_rating_num": parse_rating("average_rating"),
            "out_of_stock_bool": parse_flag("out_of_stock"),
            "crawled_ts": parse_crawl_time("crawled_at"),
            "ingestion_date": ingestion_date.cast("date"),
        }
    )


def latest_record_order(df: DataFrame, tie_break: Sequence[Column] = ()) -> list[Column]:
    """Latest crawl first (NULL time last), then the greatest record id.

    ``tie_break`` columns come next, then the landed file id when present
    (the later file wins), so the choice never depends on input order.
    """
    order = [F.col("crawled_ts").desc_nulls_last()]
    if "_id" in df.columns:
        order.append(F.col("_id").desc_nulls_last())
    order += list(tie_break)
    if _FILE_TIE_BREAK in df.columns:
        order.append(F.col(_FILE_TIE_BREAK).desc_nulls_last())
    return order


def to_bronze(
    raw: DataFrame,
    as_of: Column | dt.date | str | None = None,
    tie_break: Sequence[Column] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Raw crawl cells to a bronze snapshot: one latest row per (ingestion_date, pid).

    ``pid`` is compared exactly and all NULL pids form one group.  Columns are
    pruned to the bronze list (absent optional columns are skipped), plus any
    ``keep`` columns.
    """
    typed = type_raw(raw, as_of)
    kept = latest_per_key(typed, ["ingestion_date", "pid"], latest_record_order(typed, tie_break))
    return select_present(kept, schemas.BRONZE_COLUMNS + list(keep))


def merge_bronze(kept: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge typed bronze rows that carry ``batch_id``: one latest row per (ingestion_date, pid).

    Both inputs are already typed (bronze columns plus ``batch_id``); the
    same order as :func:`to_bronze` decides, so merging rows in any grouping
    gives the snapshot of all of them.
    """
    both = kept.unionByName(incoming.select(*kept.columns))
    return latest_per_key(both, ["ingestion_date", "pid"], latest_record_order(both))


def to_silver(bronze: DataFrame, now: dt.datetime | str | None = None) -> DataFrame:
    """Bronze plus normalised keys, parsed attributes, discount measures and the audit time.

    A narrow projection: no shuffle, and the row count equals bronze's.
    """
    require_columns(bronze, schemas.SILVER_REQUIRED, "bronze_to_silver")
    ratio = discount_ratio("actual_price_num", "selling_price_num")
    return bronze.withColumns(
        {
            "brand_norm": normalize_key("brand"),
            "category_norm": normalize_key("category"),
            "details_map": parse_attributes("product_details"),
            "discount_ratio": ratio,
            "is_discounted": is_discounted(ratio),
            "etl_updated_ts": F.lit(run_time(now)),
            "discount_pct": discount_pct("discount") if "discount" in bronze.columns else F.lit(None).cast("double"),
        }
    )


def _brand_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_products"),
        F.avg("selling_price_num").alias("avg_selling_price"),
        F.avg("actual_price_num").alias("avg_actual_price"),
        F.avg("average_rating_num").alias("avg_rating"),
        F.avg("discount_ratio").alias("avg_discount_ratio"),
        conditional_count(F.col("is_discounted")).alias("num_discounted_products"),
        F.date_format(F.max("ingestion_date"), "yyyy-MM-dd").alias("last_ingestion"),
    ]


def _category_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_products"),
        F.avg("selling_price_num").alias("avg_selling_price"),
        F.avg("average_rating_num").alias("avg_rating"),
        F.avg("discount_ratio").alias("avg_discount_ratio"),
    ]


def brand_summary(silver: DataFrame, now: dt.datetime | str | None = None) -> DataFrame:
    """Brand KPIs per ``brand_norm`` (NULL and '' are groups of their own)."""
    out = silver.groupBy("brand_norm").agg(*_brand_measures())
    return out.withColumn("etl_updated_ts", F.lit(run_time(now))).select(*schemas.GOLD_BRAND_COLUMNS)


def category_summary(silver: DataFrame, now: dt.datetime | str | None = None) -> DataFrame:
    """Category KPIs per ``category_norm``."""
    out = silver.groupBy("category_norm").agg(*_category_measures())
    return out.withColumn("etl_updated_ts", F.lit(run_time(now))).select(*schemas.GOLD_CATEGORY_COLUMNS)


def brand_category_summary(silver: DataFrame, now: dt.datetime | str | None = None) -> DataFrame:
    """KPIs per observed (brand_norm, category_norm) pair, in long form."""
    out = silver.groupBy("brand_norm", "category_norm").agg(*_category_measures())
    return out.withColumn("etl_updated_ts", F.lit(run_time(now))).select(
        *schemas.GOLD_BRAND_CATEGORY_COLUMNS
    )


GOLD_LEVEL_COLUMNS = [
    "level", "brand_norm", "category_norm", "total_products", "avg_selling_price",
    "avg_actual_price", "avg_rating", "avg_discount_ratio", "num_discounted_products",
    "last_ingestion", "etl_updated_ts",
]


def gold_levels(silver: DataFrame, now: dt.datetime | str | None = None) -> DataFrame:
    """All three gold summaries from one scan and one shuffle, tagged by ``level``.

    Grouping sets aggregate brand, category and the pair together; the
    grouping id tells a NULL key of a level apart from the key a level lacks.
    Brand-only measures are NULL on the other levels.
    """
    gid = F.grouping_id("brand_norm", "category_norm")
    agg = silver.groupingSets(
        [["brand_norm"], ["category_norm"], ["brand_norm", "category_norm"]],
        "brand_norm",
        "category_norm",
    ).agg(*_brand_measures(), gid.alias("gid"))
    level = (
        F.when(F.col("gid") == 1, F.lit("brand"))
        .when(F.col("gid") == 2, F.lit("category"))
        .otherwise(F.lit("brand_category"))
    )
    is_brand = F.col("gid") == 1
    return agg.select(
        level.alias("level"),
        "brand_norm",
        "category_norm",
        "total_products",
        "avg_selling_price",
        F.when(is_brand, F.col("avg_actual_price")).alias("avg_actual_price"),
        "avg_rating",
        "avg_discount_ratio",
        F.when(is_brand, F.col("num_discounted_products")).alias("num_discounted_products"),
        F.when(is_brand, F.col("last_ingestion")).alias("last_ingestion"),
        F.lit(run_time(now)).alias("etl_updated_ts"),
    )


def to_gold(silver: DataFrame, now: dt.datetime | str | None = None) -> dict[str, DataFrame]:
    """The three gold datasets, each stamped with the same run time, from one aggregation."""
    return split_gold_levels(gold_levels(silver, now))


def split_gold_levels(levels: DataFrame) -> dict[str, DataFrame]:
    """The three gold datasets from :func:`gold_levels` output."""
    return {
        "brand_summary": levels.where(F.col("level") == "brand").select(*schemas.GOLD_BRAND_COLUMNS),
        "category_summary": levels.where(F.col("level") == "category").select(
            *schemas.GOLD_CATEGORY_COLUMNS
        ),
        "brand_category_summary": levels.where(F.col("level") == "brand_category").select(
            *schemas.GOLD_BRAND_CATEGORY_COLUMNS
        ),
    }


def with_run_date(crawl: DataFrame, landing: DataFrame) -> DataFrame:
    """Attach each record's landing ``run_date``; records of unknown files are dropped.

    A plain inner join on ``batch_id``: Spark broadcasts the landing side only
    while its measured size stays under ``spark.sql.autoBroadcastJoinThreshold``
    (adaptive execution re-checks it at run time) and shuffles both sides
    otherwise, since the file list grows with the data.
    """
    files = landing.select("batch_id", "run_date")
    return crawl.join(files, "batch_id", "inner")


def daily_bronze(
    crawl: DataFrame,
    landing: DataFrame,
    tie_break: Sequence[Column] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """One bronze snapshot per run date from the records of that date's files.

    Re-delivered and late files count for the run date they were landed for.
    One row per (ingestion_date, pid).
    """
    joined = with_run_date(crawl, landing)
    return to_bronze(joined, F.col("run_date"), tie_break, keep)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating the same rules over the landed tables
# registered as views ``crawl_records`` and ``landing_batches``.  Tests compare
# the DataFrame jobs with these.  ``details_map`` is left out: JSON object
# semantics differ between engines and are covered by unit tests instead.
# ---------------------------------------------------------------------------


def _num_sql(c: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_replace({c}, '[^0-9.]', '', 'g'), '') AS DOUBLE)"


_CRAWL_TS_SQL = (
    "CASE WHEN regexp_full_match(crawled_at, "
    "'[0-9]{2}/[0-9]{2}/[0-9]{4}, [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(crawled_at, '%d/%m/%Y, %H:%M:%S') END"
)

TYPED_RAW_SQL = f"""
SELECT *,
  {_num_sql('actual_price')} AS actual_price_num,
  {_num_sql('selling_price')} AS selling_price_num,
  {_num_sql('average_rating')} AS average_rating_num,
  lower(out_of_stock) IN ('true', '1', 'yes', 'y') AS out_of_stock_bool,
  {_CRAWL_TS_SQL} AS crawled_ts
FROM crawl_records
"""

_BRONZE_SELECT = """
  _id, pid, title, brand, category, sub_category, actual_price, selling_price,
  description, discount, average_rating, average_rating_num, out_of_stock,
  out_of_stock_bool, seller, product_details, crawled_at, crawled_ts, url, images,
  actual_price_num, selling_price_num, ingestion_date
"""

_LATEST_ORDER_SQL = "crawled_ts DESC NULLS LAST, _id DESC NULLS LAST, batch_id DESC NULLS LAST"

BRONZE_SQL = f"""
SELECT {_BRONZE_SELECT} FROM (
  SELECT *, DATE '2024-06-01' AS ingestion_date,
    row_number() OVER (PARTITION BY pid ORDER BY {_LATEST_ORDER_SQL}) AS rn
  FROM ({TYPED_RAW_SQL}) t
) WHERE rn = 1
"""

DAILY_BRONZE_SQL = f"""
SELECT {_BRONZE_SELECT} FROM (
  SELECT *, row_number() OVER (PARTITION BY ingestion_date, pid ORDER BY {_LATEST_ORDER_SQL}) AS rn
  FROM (
    SELECT t.*, l.run_date AS ingestion_date
    FROM ({TYPED_RAW_SQL}) t JOIN landing_batches l ON t.batch_id = l.batch_id
  ) j
) WHERE rn = 1
"""


def silver_sql(bronze_sql: str) -> str:
    """Silver columns (without ``details_map``) over a bronze query."""
    return f"""
SELECT b.*,
  lower(trim(brand, ' ')) AS brand_norm,
  lower(trim(category, ' ')) AS category_norm,
  CASE WHEN actual_price_num <> 0 THEN (actual_price_num - selling_price_num) / actual_price_num END
    AS discount_ratio,
  CASE WHEN actual_price_num <> 0 THEN (actual_price_num - selling_price_num) / actual_price_num END > 0
    AS is_discounted,
  TIMESTAMP '2024-06-01 00:00:00' AS etl_updated_ts,
  {_num_sql('discount')} AS discount_pct
FROM ({bronze_sql}) b
"""


SILVER_SQL = silver_sql(BRONZE_SQL)
DAILY_SILVER_SQL = silver_sql(DAILY_BRONZE_SQL)


def brand_summary_sql(silver: str) -> str:
    return f"""
SELECT brand_norm, count(*) AS total_products,
  avg(selling_price_num) AS avg_selling_price, avg(actual_price_num) AS avg_actual_price,
  avg(average_rating_num) AS avg_rating, avg(discount_ratio) AS avg_discount_ratio,
  count(CASE WHEN is_discounted THEN 1 END) AS num_discounted_products,
  TIMESTAMP '2024-06-01 00:00:00' AS etl_updated_ts,
  strftime(max(ingestion_date), '%Y-%m-%d') AS last_ingestion
FROM ({silver}) s GROUP BY brand_norm
"""


GOLD_BRAND_SUMMARY_SQL = brand_summary_sql(SILVER_SQL)

GOLD_CATEGORY_SUMMARY_SQL = f"""
SELECT category_norm, count(*) AS total_products,
  avg(selling_price_num) AS avg_selling_price, avg(average_rating_num) AS avg_rating,
  avg(discount_ratio) AS avg_discount_ratio, TIMESTAMP '2024-06-01 00:00:00' AS etl_updated_ts
FROM ({SILVER_SQL}) s GROUP BY category_norm
"""

GOLD_BRAND_CATEGORY_SUMMARY_SQL = f"""
SELECT brand_norm, category_norm, count(*) AS total_products,
  avg(selling_price_num) AS avg_selling_price, avg(average_rating_num) AS avg_rating,
  avg(discount_ratio) AS avg_discount_ratio, TIMESTAMP '2024-06-01 00:00:00' AS etl_updated_ts
FROM ({SILVER_SQL}) s GROUP BY brand_norm, category_norm
"""

GOLD_LEVELS_SQL = f"""
SELECT 'brand' AS level, brand_norm, NULL::VARCHAR AS category_norm, total_products,
  avg_selling_price, avg_actual_price, avg_rating, avg_discount_ratio,
  num_discounted_products, last_ingestion, etl_updated_ts
FROM ({GOLD_BRAND_SUMMARY_SQL}) b
UNION ALL
SELECT 'category', NULL, category_norm, total_products, avg_selling_price, NULL,
  avg_rating, avg_discount_ratio, NULL, NULL, etl_updated_ts
FROM ({GOLD_CATEGORY_SUMMARY_SQL}) c
UNION ALL
SELECT 'brand_category', brand_norm, category_norm, total_products, avg_selling_price, NULL,
  avg_rating, avg_discount_ratio, NULL, NULL, etl_updated_ts
FROM ({GOLD_BRAND_CATEGORY_SUMMARY_SQL}) p
"""

SNAPSHOT_GOLD_BRAND_SQL = brand_summary_sql(DAILY_SILVER_SQL)
