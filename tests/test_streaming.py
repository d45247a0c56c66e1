"""Streaming jobs: final results equal the batch answers, across a stop and restart."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from strata import jobs
from strata.plans import snapshots
from strata.sources import runs
from strata.sources.tables import read_crawl_records, read_landing_batches
from strata.streaming import crawl_stream
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "odd")


def test_stream_jobs_match_reference(spark, root):
    assert_same(jobs.stream_crawl_volume(spark, root), root, crawl_stream.CRAWL_VOLUME_SQL)
    assert_same(jobs.stream_current_products(spark, root), root, snapshots.CURRENT_PRODUCTS_SQL)


def test_first_batch_without_readable_times(spark, root):
    # Made-up crawl times that no format covers.
    crawl = read_crawl_records(spark, root).limit(5).withColumn("crawled_at", F.lit("unknown"))
    base = tempfile.mkdtemp(prefix="strata-stream-")
    crawl.write.parquet(f"{base}/landing")
    stream = crawl_stream.read_crawl_stream(spark, f"{base}/landing", crawl.schema)
    crawl_stream.start_crawl_volume(stream, f"{base}/volume", f"{base}/checkpoint").awaitTermination()
    assert crawl_stream.read_crawl_volume(spark, f"{base}/volume").count() == 0


def _land(spark, crawl, batch_ids, folder):
    # Lays the real crawl records out as landed files, one file per batch, for the stream.
    for b in batch_ids:
        crawl.where(F.col("batch_id") == b).coalesce(1).write.mode("append").parquet(folder)


def test_restart_resumes_without_loss_or_double_count(spark, root):
    crawl = read_crawl_records(spark, root)
    landing = read_landing_batches(spark, root)
    order = [r[0] for r in landing.orderBy("landed_at", "batch_id").select("batch_id").collect()]
    base = tempfile.mkdtemp(prefix="strata-stream-")
    folder = f"{base}/landing"
    _land(spark, crawl, order[:4], folder)
    for wave in (order[4:], []):
        stream = crawl_stream.read_crawl_stream(spark, folder, crawl.schema, max_files_per_trigger=2)
        crawl_stream.start_crawl_volume(stream, f"{base}/volume", f"{base}/ck_volume").awaitTermination()
        stream = crawl_stream.read_crawl_stream(spark, folder, crawl.schema, max_files_per_trigger=2)
        crawl_stream.start_current_products(
            stream, landing, f"{base}/current", f"{base}/ck_current", buckets=8
        ).awaitTermination()
        _land(spark, crawl, wave, folder)
    assert_same(crawl_stream.read_crawl_volume(spark, f"{base}/volume"), root, crawl_stream.CRAWL_VOLUME_SQL)
    assert_same(
        crawl_stream.read_current_products(spark, f"{base}/current"), root, snapshots.CURRENT_PRODUCTS_SQL
    )


def test_micro_batches_add_runs_that_are_merged_now_and_then(spark, root):
    crawl, landing = read_crawl_records(spark, root), read_landing_batches(spark, root)
    base = tempfile.mkdtemp(prefix="strata-stream-")
    crawl.repartition(11, "_id").write.parquet(f"{base}/landing")
    stream = lambda: crawl_stream.read_crawl_stream(spark, f"{base}/landing", crawl.schema, max_files_per_trigger=1)
    crawl_stream.start_crawl_volume(stream(), f"{base}/volume", f"{base}/ck_volume").awaitTermination()
    crawl_stream.start_current_products(stream(), landing, f"{base}/current", f"{base}/ck_current").awaitTermination()
    assert_same(crawl_stream.read_crawl_volume(spark, f"{base}/volume"), root, crawl_stream.CRAWL_VOLUME_SQL)
    current = crawl_stream.read_current_products(spark, f"{base}/current")
    assert_same(current, root, snapshots.CURRENT_PRODUCTS_SQL)
    # The second batch added its own products only; the eighth merged those of all before it.
    pids = lambda run: spark.read.parquet(f"{base}/current/run={run}").select("pid")
    brought = landing.join(spark.read.parquet(f"{base}/landing"), "batch_id").select("pid").dropna().distinct().count()
    assert pids(1).count() < pids(7).count() <= brought
    assert pids(7).distinct().count() == pids(7).count()


def test_live_runs_hold_every_write_once():
    assert runs.live_runs(0, 6) == [6, 5, 4, 3, 2, 1, 0]
    assert runs.live_runs(0, 7) == [7]
    assert runs.live_runs(0, 73) == [73, 72, 71, 63]
    assert runs.live_runs(0, -1) == []
