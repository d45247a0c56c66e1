"""Daily snapshot analytics: per-date KPIs, quality history, reconciliation, product history.

The daily job builds one bronze snapshot per run date from the files landed
for that date (:func:`strata.plans.layers.daily_bronze`); everything here
reads that layer, its silver, or the raw records joined to their files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.clock import run_time
from strata.functions import normalize_key
from strata.operators.aggregates import conditional_count
from strata.operators.history import latest_state, status_changes, value_versions
from strata.operators.quality import bronze_suite, run_checks
from strata.sources import runs, sinks
from strata.sources.tables import read_if_present
from strata.plans.layers import (
    DAILY_BRONZE_SQL,
    DAILY_SILVER_SQL,
    TYPED_RAW_SQL,
    type_raw,
    with_run_date,
)

DAILY_BRAND_COLUMNS = [
    "ingestion_date", "brand_norm", "total_products", "avg_selling_price", "avg_actual_price",
    "avg_rating", "avg_discount_ratio", "num_discounted_products",
]


def daily_brand_kpis(silver: DataFrame) -> DataFrame:
    """Brand KPIs per (ingestion_date, brand_norm)."""
    return silver.groupBy("ingestion_date", "brand_norm").agg(
        F.count(F.lit(1)).alias("total_products"),
        F.avg("selling_price_num").alias("avg_selling_price"),
        F.avg("actual_price_num").alias("avg_actual_price"),
        F.avg("average_rating_num").alias("avg_rating"),
        F.avg("discount_ratio").alias("avg_discount_ratio"),
        conditional_count(F.col("is_discounted")).alias("num_discounted_products"),
    )


def daily_category_kpis(silver: DataFrame) -> DataFrame:
    """Category KPIs per (ingestion_date, category_norm)."""
    return silver.groupBy("ingestion_date", "category_norm").agg(
        F.count(F.lit(1)).alias("total_products"),
        F.avg("selling_price_num").alias("avg_selling_price"),
        F.avg("average_rating_num").alias("avg_rating"),
        F.avg("discount_ratio").alias("avg_discount_ratio"),
    )


def daily_out_of_stock_rate(silver: DataFrame) -> DataFrame:
    """Out-of-stock share per (ingestion_date, category_norm); a NULL flag is in stock."""
    out = silver.groupBy("ingestion_date", "category_norm").agg(
        F.count(F.lit(1)).alias("products"),
        conditional_count(F.col("out_of_stock_bool")).alias("out_of_stock"),
    )
    return out.withColumn("out_of_stock_rate", F.col("out_of_stock") * F.lit(100.0) / F.col("products"))


def daily_quality(bronze: DataFrame) -> DataFrame:
    """The bronze suite per snapshot date, with ``day_passed`` for the date's verdict."""
    res = run_checks(bronze, bronze_suite(), group_by=["ingestion_date"])
    day = Window.partitionBy("ingestion_date")
    return res.select(
        "ingestion_date", "check", "observed", "passed",
        F.bool_and("passed").over(day).alias("day_passed"),
    )


def daily_pass_metrics(daily: DataFrame, now: dt.datetime | str | None = None) -> DataFrame:
    """One BronzeDQPass value per snapshot date."""
    return (
        daily.groupBy("ingestion_date")
        .agg(F.bool_and("passed").alias("ok"))
        .select(
            F.lit("BronzeDQPass").alias("metric"),
            F.when(F.col("ok"), F.lit(1.0)).otherwise(F.lit(0.0)).alias("value"),
            F.lit(run_time(now)).alias("ts"),
            "ingestion_date",
        )
    )


def batch_quality(crawl: DataFrame, landing: DataFrame) -> DataFrame:
    """Per landed file: rows, NULL pids, bad prices, bad ratings and a pass flag.

    Raw records are typed but not deduplicated.  Files without records report
    zero rows and fail.  Each count is a sum over the file's own records, so
    reading files together or one at a time gives the same figures.
    """
    typed = type_raw(crawl)
    per_file = typed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        conditional_count(F.col("pid").isNull()).alias("null_pid"),
        conditional_count(
            (F.col("selling_price_num") <= 0) | (F.col("actual_price_num") <= 0)
        ).alias("bad_price"),
        conditional_count(
            (F.col("average_rating_num") < 0) | (F.col("average_rating_num") > 5)
        ).alias("bad_rating"),
    )
    out = landing.select("batch_id").join(per_file, "batch_id", "left")
    out = out.fillna(0, ["rows", "null_pid", "bad_price", "bad_rating"])
    return out.withColumn(
        "passed",
        (F.col("rows") >= 1)
        & (F.col("null_pid") == 0)
        & (F.col("bad_price") == 0)
        & (F.col("bad_rating") == 0),
    ).select("batch_id", "rows", "null_pid", "bad_price", "bad_rating", "passed")


def duplicate_records(crawl: DataFrame, landing: DataFrame) -> DataFrame:
    """Per landed file: records, repeated records and whether it re-delivers an earlier file.

    Repeats are equal in every column.  Two hashes of a record stand for its
    columns, so no wide one is shuffled.  A re-delivery is a file whose name
    landed earlier (landing time, then smaller batch id).
    """
    # Hashes skip nulls, so where those are is hashed too.
    cells = [*crawl.columns, *[F.isnull(c) for c in crawl.columns]]
    distinct_rows = crawl.groupBy(
        "batch_id", F.xxhash64(*cells).alias("__hash"), F.xxhash64(F.lit(1), *cells).alias("__other")
    ).agg(F.count(F.lit(1)).alias("__n"))
    per_file = distinct_rows.groupBy("batch_id").agg(
        F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("__distinct")
    )
    order = Window.partitionBy("file_name").orderBy("landed_at", "batch_id")
    files = landing.select(
        "batch_id", "file_name", (F.row_number().over(order) > 1).alias("redelivery")
    )
    out = files.join(per_file, "batch_id", "left")
    return out.select(
        "batch_id",
        "file_name",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("rows") - F.col("__distinct"), F.lit(0)).cast("bigint").alias("repeated_rows"),
        "redelivery",
    )


def ingest_reconciliation(crawl: DataFrame, landing: DataFrame, bronze: DataFrame) -> DataFrame:
    """Per run date: raw records, NULL-pid records, distinct pids and bronze rows kept."""
    joined = with_run_date(crawl.select("batch_id", "pid"), landing)
    per_pid = joined.groupBy("run_date", "pid").agg(F.count(F.lit(1)).alias("__n"))
    raw = per_pid.groupBy("run_date").agg(
        F.sum("__n").cast("bigint").alias("raw_rows"),
        F.coalesce(F.sum(F.when(F.col("pid").isNull(), F.col("__n"))), F.lit(0)).cast("bigint").alias(
            "null_pid_rows"
        ),
        F.count(F.col("pid")).alias("distinct_pids"),
    )
    kept = bronze.groupBy(F.col("ingestion_date").alias("run_date")).agg(
        F.count(F.lit(1)).alias("bronze_rows")
    )
    out = raw.join(kept, "run_date", "left")
    return out.select(
        "run_date", "raw_rows", "null_pid_rows", "distinct_pids",
        F.coalesce(F.col("bronze_rows"), F.lit(0)).alias("bronze_rows"),
    )


def stock_changes(bronze: DataFrame) -> DataFrame:
    """Snapshot dates on which a product's stock flag changed from its previous appearance."""
    rows = bronze.where(F.col("pid").isNotNull() & F.col("out_of_stock_bool").isNotNull())
    out = status_changes(rows, "pid", "ingestion_date", "out_of_stock_bool")
    return out.select("pid", "ingestion_date", F.col("previous").alias("previous_date"), "out_of_stock_bool")


CURRENT_PRODUCT_COLUMNS = [
    "_id", "title", "brand_norm", "category_norm", "actual_price_num", "selling_price_num",
    "discount_ratio", "average_rating_num", "out_of_stock_bool", "crawled_ts",
]

# Latest-record order for the current-state table: crawl time, record id, then
# the kept values themselves, so every merge path makes the same choice.
CURRENT_ORDER = [
    "crawled_ts", "_id", "title", "brand_norm", "category_norm", "actual_price_num",
    "selling_price_num", "average_rating_num", "out_of_stock_bool",
]


def _current_order(columns: list[str], file_col: str | None) -> list[str]:
    order = CURRENT_ORDER[:2]
    if file_col and file_col in columns:
        order.append(file_col)
    return order + CURRENT_ORDER[2:]


def current_products(snapshots: DataFrame, file_col: str | None = None) -> DataFrame:
    """Current state per non-NULL pid from dated bronze snapshots (or raw records).

    The latest record overall (crawl time, then record id) supplies the
    values, with brand/category keys and discount ratio derived as in
    silver; ``first_seen``/``last_seen`` are the least and greatest snapshot
    dates holding the pid.  With ``file_col`` (raw records carrying their
    landed file id) ties on crawl time and record id go to the later file, as
    in the daily snapshot, and the file id is kept for later merges.
    Order-independent and idempotent, so it serves as the merge of any set
    of snapshot dates.
    """
    rows = snapshots.where(F.col("pid").isNotNull()).withColumns(
        {
            "brand_norm": normalize_key("brand"),
            "category_norm": normalize_key("category"),
            "discount_ratio": F.try_divide(
                F.col("actual_price_num") - F.col("selling_price_num"), F.col("actual_price_num")
            ),
        }
    )
    keep = CURRENT_PRODUCT_COLUMNS + ([file_col] if file_col else [])
    out = latest_state(rows, "pid", _current_order(rows.columns, file_col), keep, "ingestion_date")
    return out.select("pid", *keep, "first_seen", "last_seen")


def combine_current(*states: DataFrame, file_col: str | None = None) -> DataFrame:
    """Merge current-state tables: per pid the latest row wins and seen dates widen.

    A row replaces another when its crawl is later (a NULL time never wins
    over a set one) or equal with a greater record id.  The merge is a max/min
    aggregation, so it is associative, commutative and idempotent: merging
    a date twice, or in any order, gives the same table.
    """
    keep = CURRENT_PRODUCT_COLUMNS + ([file_col] if file_col else [])
    both = states[0].select("pid", *keep, "first_seen", "last_seen")
    for other in states[1:]:
        both = both.unionByName(other.select(*both.columns))
    order = _current_order(both.columns, file_col)
    pick = F.max_by(F.struct(*[F.col(c) for c in keep]), F.struct(*[F.col(c) for c in order]))
    out = both.groupBy("pid").agg(
        pick.alias("__latest"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )
    return out.select("pid", *[F.col("__latest")[c].alias(c) for c in keep], "first_seen", "last_seen")


def merge_current(current: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Upsert dated bronze rows (one or more snapshots) into a current-state table."""
    return combine_current(current, current_products(snapshot))


def priced_records(crawl: DataFrame) -> DataFrame:
    """Records with a pid, a crawl time and a selling price, those equal in these and the record id once."""
    columns = ["pid", "crawled_ts", "_id", "selling_price_num"]
    return type_raw(crawl).select(*columns).dropna(subset=["pid", "crawled_ts", "selling_price_num"]).distinct()


def _versions(records: DataFrame, chunk_seconds: int) -> DataFrame:
    return value_versions(records, "pid", "crawled_ts", "selling_price_num", ["_id"], chunk_seconds)


def price_versions(crawl: DataFrame, chunk_seconds: int = 60) -> DataFrame:
    """Numbered selling-price versions per product over the full crawl history."""
    return _versions(priced_records(crawl), chunk_seconds)


def price_history(crawl: DataFrame, chunk_seconds: int = 60) -> DataFrame:
    """When each product had which selling price: its versions without their numbers."""
    return price_versions(crawl, chunk_seconds).drop("version", "start")


def pid_bucket(buckets: int) -> Column:
    """Hash bucket of ``pid``: the unit a product-keyed table is rewritten in."""
    return F.pmod(F.xxhash64("pid"), F.lit(buckets)).cast("int")


def upsert_current(
    incoming: DataFrame,
    table_path: str,
    number: int,
    buckets: int = 64,
    file_col: str | None = None,
) -> None:
    """Merge current-state rows into the current product table at ``table_path``.

    Upserts are numbered from 0.  Each adds its rows as a run (see
    :mod:`strata.sources.runs`) of at most ``buckets`` files, so it costs what it
    brings and not what the table holds.  Runs are combined by
    :func:`combine_current`, so merging the same rows again changes nothing.
    """
    merge = lambda rows: combine_current(rows, file_col=file_col).coalesce(buckets)
    runs.write_run(incoming.coalesce(buckets), table_path, number, merge)


def read_current(spark, table_path: str) -> DataFrame:
    """The current product table: the latest row of each product over all upserts."""
    rows = runs.read_runs(spark, table_path)
    table = combine_current(rows, file_col="batch_id" if "batch_id" in rows.columns else None)
    return table.select("pid", *CURRENT_PRODUCT_COLUMNS, "first_seen", "last_seen")


def extend_price_history(
    spark,
    crawl: DataFrame,
    new_batches: DataFrame,
    history_path: str,
    buckets: int = 64,
    chunk_seconds: int = 60,
) -> None:
    """Extend the price-history table with the records of newly landed files.

    ``crawl`` holds the records landed so far, ``new_batches`` (a frame of
    ``batch_id``) names the new files.  A product without new records keeps its
    periods as they are.  For the others, periods that began before the one
    around the earliest new record stay, and only the records from that one on
    are read again, so late records are spliced in where they belong.

    The table is partitioned by a hash bucket of pid, and buckets with a changed
    product are replaced by a dynamic partition overwrite.
    """
    order = F.struct("crawled_ts", "_id", "selling_price_num")
    records = priced_records(crawl)
    fresh = priced_records(crawl.join(new_batches.select("batch_id"), "batch_id", "left_semi"))
    touched = fresh.groupBy("pid").agg(F.min(order).alias("earliest")).checkpoint()
    stored = read_if_present(spark, history_path)
    if stored is None:
        merged = _versions(records.join(touched, "pid", "left_semi"), chunk_seconds).drop("version")
    else:
        # At most ``buckets`` numbers; as literals they prune the scan.
        numbers = [r[0] for r in touched.select(pid_bucket(buckets)).distinct().collect()]
        periods = stored.where(F.col("bucket").isin(numbers)).drop("bucket").join(touched, "pid", "left")
        since = F.max(F.when(F.col("start") <= F.col("earliest"), F.col("start"))).alias("since")
        since = periods.where("earliest IS NOT NULL").groupBy("pid").agg(since)
        resumed = touched.join(since, "pid", "left").select("pid", "since").checkpoint()
        again = records.join(resumed, "pid").where(F.col("since").isNull() | (order >= F.col("since")))
        spliced = _versions(again.drop("since"), chunk_seconds).drop("version")
        kept = periods.join(resumed, "pid", "left").where(
            F.col("earliest").isNull() | (F.col("start") < F.col("since"))
        )
        merged = kept.select(*spliced.columns).unionByName(spliced)
    # Written from a checkpoint, so no file is read while it is replaced.
    sinks.write_snapshot(merged.withColumn("bucket", pid_bucket(buckets)).checkpoint(), history_path, "bucket")


def brand_price_changes(crawl: DataFrame, versions: DataFrame) -> DataFrame:
    """Per normalised brand and day: products whose selling price changed, and the changes.

    A change is a price version that follows an earlier version of the same
    product; its day is the UTC date it started.  A product's brand is the
    normalised brand of its latest record (crawl time, record id, landed file).
    """
    typed = type_raw(crawl).where(F.col("pid").isNotNull())
    latest = F.max_by(
        F.col("brand"), F.struct(F.col("crawled_ts"), F.col("_id"), F.col("batch_id"))
    )
    brands = typed.groupBy("pid").agg(latest.alias("brand")).select("pid", normalize_key("brand").alias("brand_norm"))
    # One row per product and day before the join, however often its price changed.
    daily = (
        versions.where("version > 1")
        .groupBy("pid", F.to_date("valid_from").alias("change_date"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return daily.join(brands, "pid").groupBy("brand_norm", "change_date").agg(
        F.count(F.lit(1)).alias("products"), F.sum("n").alias("changes")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the landed tables ``crawl_records`` and
# ``landing_batches``; tests compare the DataFrame versions with these.
# ---------------------------------------------------------------------------

DAILY_BRAND_KPIS_SQL = f"""
SELECT ingestion_date, brand_norm, count(*) AS total_products,
  avg(selling_price_num) AS avg_selling_price, avg(actual_price_num) AS avg_actual_price,
  avg(average_rating_num) AS avg_rating, avg(discount_ratio) AS avg_discount_ratio,
  count(CASE WHEN is_discounted THEN 1 END) AS num_discounted_products
FROM ({DAILY_SILVER_SQL}) s GROUP BY ingestion_date, brand_norm
"""

DAILY_CATEGORY_KPIS_SQL = f"""
SELECT ingestion_date, category_norm, count(*) AS total_products,
  avg(selling_price_num) AS avg_selling_price, avg(average_rating_num) AS avg_rating,
  avg(discount_ratio) AS avg_discount_ratio
FROM ({DAILY_SILVER_SQL}) s GROUP BY ingestion_date, category_norm
"""

DAILY_OUT_OF_STOCK_RATE_SQL = f"""
SELECT ingestion_date, category_norm, count(*) AS products,
  count(CASE WHEN out_of_stock_bool THEN 1 END) AS out_of_stock,
  count(CASE WHEN out_of_stock_bool THEN 1 END) * 100.0 / count(*) AS out_of_stock_rate
FROM ({DAILY_SILVER_SQL}) s GROUP BY ingestion_date, category_norm
"""

DAILY_QUALITY_METRICS_SQL = f"""
WITH c AS (
  SELECT ingestion_date, count(*) AS n,
    count(CASE WHEN pid IS NULL THEN 1 END) AS null_pid,
    count(CASE WHEN selling_price_num <= 0 OR actual_price_num <= 0 THEN 1 END) AS bad_price,
    count(CASE WHEN average_rating_num < 0 OR average_rating_num > 5 THEN 1 END) AS bad_rating
  FROM ({DAILY_BRONZE_SQL}) b GROUP BY ingestion_date
), r AS (
  SELECT ingestion_date, 'row_count_min_100' AS "check", n AS observed, n >= 100 AS passed FROM c
  UNION ALL SELECT ingestion_date, 'no_null_pid', null_pid, null_pid = 0 FROM c
  UNION ALL SELECT ingestion_date, 'positive_prices', bad_price, bad_price = 0 FROM c
  UNION ALL SELECT ingestion_date, 'rating_range_0_5', bad_rating, bad_rating = 0 FROM c
)
SELECT ingestion_date, "check", observed, passed,
  bool_and(passed) OVER (PARTITION BY ingestion_date) AS day_passed
FROM r
"""

BATCH_QUALITY_CHECKS_SQL = f"""
WITH t AS ({TYPED_RAW_SQL}), c AS (
  SELECT batch_id, count(*) AS n,
    count(CASE WHEN pid IS NULL THEN 1 END) AS null_pid,
    count(CASE WHEN selling_price_num <= 0 OR actual_price_num <= 0 THEN 1 END) AS bad_price,
    count(CASE WHEN average_rating_num < 0 OR average_rating_num > 5 THEN 1 END) AS bad_rating
  FROM t GROUP BY batch_id
)
SELECT l.batch_id, coalesce(n, 0) AS "rows", coalesce(null_pid, 0) AS null_pid,
  coalesce(bad_price, 0) AS bad_price, coalesce(bad_rating, 0) AS bad_rating,
  coalesce(n, 0) >= 1 AND coalesce(null_pid, 0) = 0 AND coalesce(bad_price, 0) = 0
    AND coalesce(bad_rating, 0) = 0 AS passed
FROM landing_batches l LEFT JOIN c ON l.batch_id = c.batch_id
"""

DUPLICATE_RECORD_REPORT_SQL = """
WITH c AS (
  SELECT batch_id, count(*) AS n FROM crawl_records GROUP BY batch_id
), d AS (
  SELECT batch_id, count(*) AS k FROM (SELECT DISTINCT * FROM crawl_records) GROUP BY batch_id
)
SELECT l.batch_id, l.file_name, coalesce(c.n, 0) AS "rows",
  coalesce(c.n - d.k, 0) AS repeated_rows,
  EXISTS (SELECT 1 FROM landing_batches e WHERE e.file_name = l.file_name
          AND (e.landed_at < l.landed_at OR (e.landed_at = l.landed_at AND e.batch_id < l.batch_id)))
    AS redelivery
FROM landing_batches l LEFT JOIN c ON l.batch_id = c.batch_id LEFT JOIN d ON l.batch_id = d.batch_id
"""

INGEST_ROW_RECONCILIATION_SQL = f"""
WITH r AS (
  SELECT l.run_date, count(*) AS raw_rows, count(CASE WHEN c.pid IS NULL THEN 1 END) AS null_pid_rows,
    count(DISTINCT c.pid) AS distinct_pids
  FROM crawl_records c JOIN landing_batches l ON c.batch_id = l.batch_id GROUP BY l.run_date
), b AS (
  SELECT ingestion_date, count(*) AS bronze_rows FROM ({DAILY_BRONZE_SQL}) x GROUP BY ingestion_date
)
SELECT r.run_date, raw_rows, null_pid_rows, distinct_pids, coalesce(bronze_rows, 0) AS bronze_rows
FROM r LEFT JOIN b ON r.run_date = b.ingestion_date
"""

STOCK_STATUS_CHANGES_SQL = f"""
SELECT pid, ingestion_date, previous_date, out_of_stock_bool FROM (
  SELECT pid, ingestion_date, out_of_stock_bool,
    lag(ingestion_date) OVER (PARTITION BY pid ORDER BY ingestion_date) AS previous_date,
    lag(out_of_stock_bool) OVER (PARTITION BY pid ORDER BY ingestion_date) AS prev_flag
  FROM ({DAILY_BRONZE_SQL}) b WHERE pid IS NOT NULL AND out_of_stock_bool IS NOT NULL
) WHERE previous_date IS NOT NULL AND out_of_stock_bool <> prev_flag
"""

PRICE_HISTORY_SQL = f"""
WITH r AS (
  SELECT DISTINCT pid, crawled_ts, _id, selling_price_num FROM ({TYPED_RAW_SQL}) t
  WHERE pid IS NOT NULL AND crawled_ts IS NOT NULL AND selling_price_num IS NOT NULL
), s AS (
  SELECT *, CASE WHEN lag(selling_price_num) OVER w IS NULL
                   OR lag(selling_price_num) OVER w <> selling_price_num THEN 1 ELSE 0 END AS st
  FROM r WINDOW w AS (PARTITION BY pid ORDER BY crawled_ts, _id, selling_price_num)
), v AS (
  SELECT *, sum(st) OVER (PARTITION BY pid ORDER BY crawled_ts, _id, selling_price_num
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ver
  FROM s
), g AS (
  SELECT pid, ver, min(crawled_ts) AS valid_from, arg_min(selling_price_num, crawled_ts) AS price,
    count(*) AS records
  FROM v GROUP BY pid, ver
)
SELECT pid, valid_from, lead(valid_from) OVER (PARTITION BY pid ORDER BY ver) AS valid_to,
  price AS selling_price_num, records
FROM g
"""

CURRENT_PRODUCTS_SQL = f"""
WITH b AS (
  SELECT *, lower(trim(brand, ' ')) AS brand_norm, lower(trim(category, ' ')) AS category_norm,
    CASE WHEN actual_price_num <> 0 THEN (actual_price_num - selling_price_num) / actual_price_num END
      AS discount_ratio
  FROM ({DAILY_BRONZE_SQL}) x WHERE pid IS NOT NULL
), s AS (
  SELECT pid, min(ingestion_date) AS first_seen, max(ingestion_date) AS last_seen FROM b GROUP BY pid
), l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY pid ORDER BY crawled_ts DESC NULLS LAST,
      _id DESC NULLS LAST, title DESC NULLS LAST, brand_norm DESC NULLS LAST,
      category_norm DESC NULLS LAST, actual_price_num DESC NULLS LAST,
      selling_price_num DESC NULLS LAST, average_rating_num DESC NULLS LAST,
      out_of_stock_bool DESC NULLS LAST) AS rn
    FROM b
  ) WHERE rn = 1
)
SELECT l.pid, _id, title, brand_norm, category_norm, actual_price_num, selling_price_num,
  discount_ratio, average_rating_num, out_of_stock_bool, crawled_ts, first_seen, last_seen
FROM l JOIN s ON l.pid = s.pid
"""

BRAND_PRICE_CHANGES_SQL = f"""
WITH h AS ({PRICE_HISTORY_SQL}),
v AS (
  SELECT *, row_number() OVER (PARTITION BY pid ORDER BY valid_from, valid_to NULLS LAST) AS version FROM h
),
b AS (
  SELECT pid, lower(trim(brand, ' ')) AS brand_norm FROM (
    SELECT pid, brand, row_number() OVER (PARTITION BY pid ORDER BY crawled_ts DESC NULLS LAST,
      _id DESC NULLS LAST, batch_id DESC NULLS LAST) AS rn
    FROM ({TYPED_RAW_SQL}) t WHERE pid IS NOT NULL
  ) WHERE rn = 1
)
SELECT b.brand_norm, CAST(v.valid_from AS DATE) AS change_date, count(DISTINCT v.pid) AS products,
  count(*) AS changes
FROM v JOIN b ON v.pid = b.pid
WHERE v.version > 1
GROUP BY 1, 2
"""
