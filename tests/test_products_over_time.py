"""Change feed, star schema, suspect prices and mended text, on real and odd tables."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from strata import jobs
from strata.functions import repair_garbled
from strata.plans import change_feed, star_schema, suspect_prices
from strata.sources.releases import Releases
from strata.sources.tables import read_crawl_records
from tests.oracle import assert_same


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


def _comparable(df):
    """Lists as text, as the comparison sorts rows."""
    return df.withColumn("changed_columns", F.array_join("changed_columns", ","))


def test_change_feed_matches_reference_and_current_products(spark, root):
    feed = jobs.product_change_feed(spark, root).checkpoint()
    sql = change_feed.PRODUCT_CHANGES_SQL
    assert_same(_comparable(feed), root, f"SELECT * REPLACE (array_to_string(changed_columns, ',') AS changed_columns) FROM ({sql})")
    tracked = F.struct(*change_feed.TRACKED)
    last = feed.groupBy("pid").agg(F.max_by(tracked, "ingestion_date").alias("v")).select("pid", "v.*")
    current = jobs.current_products_upsert(spark, root).select(*last.columns)
    assert last.exceptAll(current).count() == current.exceptAll(last).count() == 0


def test_new_dates_only_add_rows_to_the_feed(spark, data_root):
    bronze = jobs.bronze_daily_snapshots(spark, os.path.join(data_root, "odd"))
    dates = sorted(r[0] for r in bronze.select("ingestion_date").distinct().collect())
    releases = Releases(spark, tempfile.mkdtemp(prefix="strata-feed-"))
    assert change_feed.read_change_feed(releases).count() == 0
    assert change_feed.extend_change_feed(releases, bronze, dates[:2]) == dates[:2]
    before = releases.release().datasets["feed"]
    assert change_feed.extend_change_feed(releases, bronze, dates[:4]) == dates[2:4]
    assert before.items() <= releases.release().datasets["feed"].items()
    assert change_feed.extend_change_feed(releases, bronze, dates[:4]) == []


def test_star_schema_keeps_every_silver_row(spark, root):
    star = jobs.gold_star_schema(spark, root)
    keys = [key for key, _ in star_schema.DIMENSIONS.values()]
    assert_same(star.drop(*keys), root, star_schema.STAR_ROWS_SQL)
    for key, member in star_schema.DIMENSIONS.values():
        pairs = star.select(key, member).distinct()
        assert pairs.count() == pairs.select(key).distinct().count() == pairs.select(member).distinct().count()
        assert pairs.where(F.col(key).isNull()).count() == 0


def test_members_keep_their_keys(spark):
    members = lambda *names: spark.createDataFrame([(n,) for n in names], "brand string")
    first = star_schema.number_members(members("a", None, "", "a"), "brand", "key").checkpoint()
    then = star_schema.number_members(members("b", None, "c", "a"), "brand", "key", first).checkpoint()
    keys = {r.brand: r.key for r in then.collect()}
    assert keys.items() >= {r.brand: r.key for r in first.collect()}.items()
    assert len(keys) == len(set(keys.values())) == then.count() == 5


def test_suspect_prices_match_reference(spark, root):
    assert_same(jobs.suspect_prices(spark, root), root, suspect_prices.SUSPECT_PRICES_SQL)


def test_repeated_files_change_no_usual_price(spark, data_root):
    crawl = read_crawl_records(spark, os.path.join(data_root, "odd"))
    again = crawl.unionByName(crawl.withColumn("batch_id", F.col("batch_id") + 1000))
    once, twice = (suspect_prices.suspect_prices(c) for c in (crawl, again))
    assert once.exceptAll(twice).count() == twice.exceptAll(once).count() == 0


def test_usual_price_is_the_higher_middle_one(spark):
    rows = [("p", str(i), price) for i, price in enumerate(["0", "0", "1", "1.001", "500", "9" * 400])]
    rows += [("q", "1", "7"), ("r", "1", "1"), ("r", "2", "30"), (None, "1", "5"), ("s", "1", "n/a")]
    crawl = spark.createDataFrame([(*r, None) for r in rows], "pid string, _id string, selling_price string, actual_price string")
    found = suspect_prices.usual_prices(suspect_prices.price_records(crawl)).collect()
    assert {r.pid: r.usual_price for r in found} == {"p": 1.001, "q": 7.0, "r": 30.0}
    assert {(r.pid, r.price) for r in suspect_prices.suspect_prices(crawl).collect()} == {
        ("p", 0.0), ("p", 500.0), ("p", float("inf")), ("r", 1.0),
    }


def mend(text):
    """Brute force: the text's characters as bytes, if those are UTF-8."""
    if text is None or text.isascii():
        return text
    try:
        return text.encode("latin-1").decode("utf-8")
    except UnicodeError:
        return text


def test_garbled_text_is_mended_once(spark, data_root):
    # Garbled texts made up for this test.
    texts = ["cafÃ©", "café", "â\x82¹ 499", "Ã\x83Â©", "Ã© €", "Ã", "é", "plain", "", " ", None, "\x80", "Ã©" * 50_000]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(repair_garbled("t")).collect()
    assert [r[0] for r in found] == [mend(t) for t in texts] and found[3][0] == "Ã©"
    root = os.path.join(data_root, "odd")
    crawl = [tuple(r) for r in read_crawl_records(spark, root).collect()]
    mended = [tuple(map(mend, row[:-1])) for row in crawl]
    want = [(*new, row[-1], sum(a != b for a, b in zip(new, row))) for new, row in zip(mended, crawl)]
    got = [tuple(r) for r in jobs.repair_garbled_text(spark, root).collect()]
    assert sorted(got, key=str) == sorted(want, key=str) and any(row[-1] for row in got)
