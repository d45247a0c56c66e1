"""Daily snapshot queries against their reference SQL, on real and odd tables."""

import os

import pytest

from strata import jobs
from strata.plans import layers, snapshots
from tests.oracle import assert_same

CASES = [
    ("bronze_daily_snapshots", layers.DAILY_BRONZE_SQL),
    ("snapshot_gold_brand", layers.SNAPSHOT_GOLD_BRAND_SQL),
    ("daily_brand_kpis", snapshots.DAILY_BRAND_KPIS_SQL),
    ("daily_category_kpis", snapshots.DAILY_CATEGORY_KPIS_SQL),
    ("daily_out_of_stock_rate", snapshots.DAILY_OUT_OF_STOCK_RATE_SQL),
    ("daily_quality_metrics", snapshots.DAILY_QUALITY_METRICS_SQL),
    ("batch_quality_checks", snapshots.BATCH_QUALITY_CHECKS_SQL),
    ("duplicate_record_report", snapshots.DUPLICATE_RECORD_REPORT_SQL),
    ("ingest_row_reconciliation", snapshots.INGEST_ROW_RECONCILIATION_SQL),
    ("stock_status_changes", snapshots.STOCK_STATUS_CHANGES_SQL),
    ("price_history", snapshots.PRICE_HISTORY_SQL),
    ("current_products_upsert", snapshots.CURRENT_PRODUCTS_SQL),
    ("brand_price_changes", snapshots.BRAND_PRICE_CHANGES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, name, sql):
    root = os.path.join(data_root, scale)
    assert_same(getattr(jobs, name)(spark, root), root, sql)


def test_only_records_equal_in_every_column_are_repeats(spark):
    rows = [
        (1, "a", "x", None), (1, "a", "x", None),  # repeated
        (1, "a", None, "x"), (1, "a", "y", None),
        (1, None, "x", "y"), (1, None, "x", "z"),
        (2, "a", "x", None),
    ]
    crawl = spark.createDataFrame(rows, "batch_id long, _id string, title string, brand string")
    landing = spark.createDataFrame([(1, "f", 1), (2, "g", 2)], "batch_id long, file_name string, landed_at long")
    found = {r.batch_id: (r["rows"], r.repeated_rows) for r in snapshots.duplicate_records(crawl, landing).collect()}
    assert found == {1: (6, 1), 2: (1, 0)}


def test_price_history_extends_across_runs(spark, data_root):
    import tempfile

    from pyspark.sql import functions as F

    from strata.sources.tables import read_crawl_records, read_landing_batches

    root = os.path.join(data_root, "odd")
    crawl, landing = read_crawl_records(spark, root), read_landing_batches(spark, root)
    path = os.path.join(tempfile.mkdtemp(prefix="strata-history-"), "history")
    files = landing.orderBy("landed_at", "batch_id").select("batch_id").collect()
    first = spark.createDataFrame([tuple(r) for r in files[:3]], "batch_id bigint")
    rest = crawl.select("batch_id").distinct().join(first, "batch_id", "left_anti")
    snapshots.extend_price_history(spark, crawl.join(first, "batch_id", "left_semi"), first, path, buckets=4)
    before = spark.read.parquet(path).count()
    snapshots.extend_price_history(spark, crawl, rest, path, buckets=4)
    out = spark.read.parquet(path).select("pid", "valid_from", "valid_to", "selling_price_num", "records")
    assert before > 0 and out.where(F.col("bucket").isNull() if "bucket" in out.columns else F.lit(False)).count() == 0
    assert_same(out, root, snapshots.PRICE_HISTORY_SQL)


def test_new_records_are_spliced_into_stored_periods(spark, tmp_path):
    time = lambda day: f"{day:02d}/03/2024, 10:00:00"
    record = lambda pid, n, day, price, file: (pid, f"r{n:02d}", time(day), str(price), file)
    old = [record("a", i, i, price, 1) for i, price in enumerate([5, 5, 7, 7, 7, 9], 1)] + [record("b", 50, 1, 3, 1)]
    late = [record("a", 20, 4, 8, 2), record("a", 21, 4, 7, 2), record("c", 30, 2, 4, 2)]
    schema = "pid string, _id string, crawled_at string, selling_price string, batch_id long"
    crawl = lambda rows: spark.createDataFrame(rows, schema).selectExpr(
        "*", "'' AS actual_price", "'' AS average_rating", "'' AS out_of_stock"
    )
    file = lambda n: spark.createDataFrame([(n,)], "batch_id long")
    path = f"{tmp_path}/history"
    snapshots.extend_price_history(spark, crawl(old), file(1), path, buckets=2)
    # Records from before the period that the late ones fall into aren't needed.
    snapshots.extend_price_history(spark, crawl(old[2:6] + late), file(2), path, buckets=2)
    found = spark.read.parquet(path).select("pid", "valid_from", "valid_to", "selling_price_num", "records")
    want = snapshots.price_history(crawl(old + late)).select(*found.columns)
    assert sorted(map(str, found.collect())) == sorted(map(str, want.collect()))
    assert [r.records for r in found.where("pid = 'a'").orderBy("valid_from", "valid_to").collect()] == [2, 2, 1, 2, 1]


@pytest.mark.parametrize("chunk_seconds", [1, 3600 * 24 * 400])
def test_price_history_any_chunk_size(spark, data_root, chunk_seconds):
    from strata.sources.tables import read_crawl_records

    root = os.path.join(data_root, "odd")
    out = snapshots.price_history(read_crawl_records(spark, root), chunk_seconds)
    assert_same(out, root, snapshots.PRICE_HISTORY_SQL)
