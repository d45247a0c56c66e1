"""Incremental jobs equal their all-at-once counterparts, whatever the stops and reruns."""

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from strata import jobs, schemas
from strata.plans import layers
from strata.sources.releases import Releases
from strata.sources.tables import read_crawl_records, read_landing_batches
from tests.oracle import assert_same

NOW = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
SILVER_NO_MAP = [c for c in schemas.SILVER_COLUMNS if c != "details_map"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


def test_incremental_bronze_equals_daily(spark, root):
    assert_same(jobs.bronze_incremental_restart(spark, root), root, layers.DAILY_BRONZE_SQL)


def test_incremental_gold_equals_snapshot_gold(spark, root):
    assert_same(jobs.incremental_gold_brand(spark, root), root, layers.SNAPSHOT_GOLD_BRAND_SQL)


def test_silver_all_snapshots_equals_daily_silver(spark, root):
    got = jobs.silver_all_snapshots(spark, root).select(*SILVER_NO_MAP)
    assert_same(got, root, f"SELECT {', '.join(SILVER_NO_MAP)} FROM ({layers.DAILY_SILVER_SQL}) s")


def test_compaction_bounds_files_and_keeps_rows(spark, root):
    assert_same(jobs.compact_layer(spark, root), root, layers.DAILY_BRONZE_SQL)


def test_compaction_rewrites_only_dates_with_many_files(spark, root):
    releases = Releases(spark, tempfile.mkdtemp(prefix="strata-compact-"))
    daily = layers.daily_bronze(read_crawl_records(spark, root), read_landing_batches(spark, root))
    days = sorted(r[0] for r in daily.select("ingestion_date").distinct().collect())[:3]
    some = daily.where(F.col("ingestion_date").isin(days)).checkpoint()
    spread = some.repartition(6)
    spread.where(F.col("ingestion_date") == days[0]).write.partitionBy("ingestion_date").parquet(releases.folder("bronze", "a"))
    releases.write(some.where(F.col("ingestion_date") != days[0]), "bronze", "b", dated=True)
    folders = releases.written("bronze", "a") | releases.written("bronze", "b")
    releases.publish({"bronze": folders}, since=releases.release())
    reader = releases.read("bronze")  # began before the compaction
    assert releases.compact("bronze", "c", max_files=4) == days[:1]
    assert releases.release().datasets["bronze"] == {**folders, days[0]: "c"}
    assert len(glob.glob(releases.folder("bronze", "c", days[0]) + "/*.parquet")) <= 4
    assert sorted(map(str, reader.collect())) == sorted(map(str, releases.read("bronze").collect()))
    assert releases.compact("bronze", "d", max_files=4) == []
