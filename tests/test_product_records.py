"""Product master, restated prices and checked uploads, on real and odd tables and small cases."""

import os

import pytest
from pyspark.sql import functions as F

from strata import jobs
from strata.functions import first_price
from strata.plans import layers, product_master, restatement, upload_check
from strata.session import run_dir, shared_dir, use_utc
from strata.sources.exports import scan_exports
from strata.sources.releases import Releases
from strata.sources.tables import read_crawl_records, read_export_files, read_landing_batches
from tests.oracle import assert_same

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_master_matches_reference_sql(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    assert_same(jobs.product_master(spark, root), root, product_master.PRODUCT_MASTER_SQL)


def test_product_keys(spark):
    cases = [
        (" ab1 ", "x?pid=other", "AB1", False),
        ("  ", "http://x/p?a=1&pid=ab1&pid=zz#pid=yy", "AB1", True),
        (None, "http://x/p?pid=%20é b", "%20é B", True),
        (None, "http://x/p?xpid=1", None, True),
        (None, "http://x/p#?pid=1", None, True),
        ("", "http://x/p?pid=&pid=2", None, True),  # the first one counts, and it is blank
        (None, None, None, True),
    ]
    rows = spark.createDataFrame([c[:2] for c in cases], "pid string, url string")
    found = product_master.identified(rows).collect()
    assert [(r.product_id, r.recovered) for r in found] == [c[2:] for c in cases]


def test_master_and_quarantine_share_out_all_records(spark, data_root):
    use_utc(spark)
    crawl = read_crawl_records(spark, os.path.join(data_root, "odd"))
    again = crawl.unionByName(crawl.withColumn("batch_id", F.col("batch_id") + 1000))
    once, twice = (product_master.product_master(c) for c in (crawl, again))
    assert once.exceptAll(twice).count() == twice.exceptAll(once).count() == 0
    keyed = product_master.identified(crawl).where("product_id IS NOT NULL").count()
    assert keyed + product_master.without_key(crawl).count() == crawl.count()


def test_first_price(spark):
    cases = {
        "Rs. 1,499": 1499.0, "1,499-1,999": 1499.0, "9.50.2": 9.5, "7.": 7.0, ".5": 5.0, "-3": 3.0, "free": None, "": None,
        None: None,
    }
    rows = spark.createDataFrame([(c,) for c in cases], "price string")
    assert [r[0] for r in rows.select(first_price("price")).collect()] == [*cases.values()]


@pytest.mark.parametrize("scale", SCALES)
def test_restatement_matches_reference_sql(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    assert_same(jobs.restate_prices(spark, root), root, restatement.RESTATEMENT_SQL)


def test_restated_layers_equal_a_rebuild(spark, data_root):
    use_utc(spark)
    root = os.path.join(data_root, "odd")
    bronze = layers.daily_bronze(read_crawl_records(spark, root), read_landing_batches(spark, root))
    releases = Releases(spark, run_dir(spark, "restatement-test"))
    releases.write(bronze, "bronze", "a", dated=True)
    days = releases.written("bronze", "a")
    silver = layers.to_silver(releases.read_folders("bronze", days), jobs.NOW)
    releases.write(silver, "silver", "a")
    gold = layers.to_gold(silver, jobs.NOW)
    for name, rows in gold.items():
        releases.write(rows, f"gold_{name}", "a")
    whole = {name: {None: "a"} for name in ["silver", *(f"gold_{n}" for n in gold)]}
    first = releases.publish({"bronze": days, **whole}, since=releases.release())

    effect = restatement.restate_prices(releases, "b").agg(F.sum("restated_rows")).first()[0]
    assert effect > 0
    assert releases.release().number == first.number + 1
    expected = layers.to_silver(restatement.restated(releases.read("bronze", first)), jobs.NOW)
    stored = releases.read("silver").select(*expected.columns).drop("details_map")
    assert stored.exceptAll(expected.drop("details_map")).count() == 0
    assert stored.count() == expected.count()
    for name, rows in layers.to_gold(expected, jobs.NOW).items():
        places = {c: F.round(c, 6) for c, kind in rows.dtypes if kind == "double"}
        found = releases.read(f"gold_{name}").select(*rows.columns).withColumns(places)
        assert found.exceptAll(rows.withColumns(places)).count() == 0
        assert found.count() == rows.count()

    again = restatement.restate_prices(releases, "c").agg(F.sum("restated_rows")).first()[0]
    assert again == 0
    assert releases.release().number == first.number + 1


@pytest.mark.parametrize("scale", SCALES)
def test_uploads_are_compared_with_the_last_record_before(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    found = {(r.file_id, r.record_no): r for r in jobs.upload_crawl_check(spark, root).collect()}
    uploads = upload_check._dated(scan_exports(read_export_files(spark, root)), ["file_id", "record_no"]).collect()
    crawled = {}
    for r in upload_check._dated(read_crawl_records(spark, root), ["_id", "batch_id"]).collect():
        crawled.setdefault(r.pid, []).append(r)
    assert len(found) == len(uploads) > 0
    for up in uploads:
        before = [r for r in crawled.get(up.pid, []) if r.crawled_ts <= up.crawled_ts]
        seen = max(before, key=lambda r: (r.crawled_ts, r._id, r.batch_id), default=None)
        row = found[up.file_id, up.record_no]
        assert (row.pid, row.crawled_ts, row.selling_price_num) == (up.pid, up.crawled_ts, up.selling_price_num)
        if seen is None:
            assert row.seen_ts is row.seen_price is row.differences is None
        else:
            assert (row.seen_ts, row.seen_price) == (seen.crawled_ts, seen.selling_price_num)
            assert row.differences == [c for c in upload_check.COMPARED if up[c] != seen[c]]


def test_uploads_look_back_over_hours(spark):
    use_utc(spark)
    shared_dir(spark)
    compared = ", ".join(f"{c} string" for c in upload_check.COMPARED)
    crawl = spark.sql("""SELECT * FROM VALUES ('p', TIMESTAMP '2024-01-01 10:00:00', 'a', 1L),
        ('p', TIMESTAMP '2024-01-01 10:30:00', 'b', 1L), ('p', TIMESTAMP '2024-01-01 10:30:00', 'c', 1L),
        ('p', TIMESTAMP '2024-01-03 00:00:00', 'd', 1L) AS t(pid, crawled_ts, _id, batch_id)""")
    uploads = spark.sql("""SELECT * FROM VALUES (1L, 'p', TIMESTAMP '2024-01-01 09:59:59'),
        (2L, 'p', TIMESTAMP '2024-01-01 10:10:00'), (3L, 'p', TIMESTAMP '2024-01-01 10:30:00'),
        (4L, 'p', TIMESTAMP '2024-01-02 10:00:00'), (5L, 'q', TIMESTAMP '2024-01-02 10:00:00') AS t(file_id, pid, crawled_ts)""")
    none = {c.split()[0]: F.lit(None).cast("string") for c in compared.split(", ")}
    found = upload_check.last_seen(uploads.withColumns(none), crawl.withColumns(none))
    assert {r.upload.file_id: r.seen and r.seen._id for r in found.collect()} == {1: None, 2: "a", 3: "c", 4: "c", 5: None}
