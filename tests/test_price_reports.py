"""Repricing sellers, audited discounts and price indexes, on real and odd tables and small cases."""

import os

import pytest
from pyspark.sql import functions as F

from strata import jobs
from strata.plans import price_reports
from strata.session import shared_dir, use_utc
from strata.sources.tables import read_crawl_records
from tests.oracle import assert_same

CASES = [
    ("seller_price_changes", price_reports.SELLER_PRICE_CHANGES_SQL),
    ("discount_audit", price_reports.DISCOUNT_AUDIT_SQL),
    ("category_price_index", price_reports.CATEGORY_PRICE_INDEX_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, name, sql):
    root = os.path.join(data_root, scale)
    assert_same(getattr(jobs, name)(spark, root), root, sql)


@pytest.mark.parametrize("name", ["seller_price_changes", "discount_audit"])
def test_repeated_files_change_nothing(spark, data_root, name):
    use_utc(spark)
    shared_dir(spark)
    crawl = read_crawl_records(spark, os.path.join(data_root, "odd"))
    again = crawl.unionByName(crawl.withColumn("batch_id", F.col("batch_id") + 1000))
    once, twice = (getattr(price_reports, name)(c) for c in (crawl, again))
    assert once.exceptAll(twice).count() == twice.exceptAll(once).count() == 0


def crawl_of(spark, rows):
    """Records from (pid, crawled_at, selling_price, discount, category, seller)."""
    use_utc(spark)
    shared_dir(spark)
    columns = ["pid", "crawled_at", "selling_price", "discount", "category", "seller"]
    others = ["title", "brand", "sub_category", "actual_price", "description", "average_rating", "out_of_stock",
              "product_details", "url", "images"]
    named = [(str(i), 1, *r) for i, r in enumerate(rows)]
    schema = "_id string, batch_id long, " + ", ".join(f"{c} string" for c in columns)
    return spark.createDataFrame(named, schema).withColumns({c: F.lit(None).cast("string") for c in others})


def test_lowest_price_of_exactly_thirty_days(spark):
    rows = [
        ("p", "01/03/2024, 10:20:00", "50", None),
        ("p", "01/03/2024, 10:40:00", "60", None),
        ("p", "15/03/2024, 00:00:00", "90", "0% off"),
        ("p", "31/03/2024, 10:20:00", "55", "10% off"),  # the first price is 30 days old
        ("p", "31/03/2024, 10:20:01", "54", "10% off"),  # and now older
        ("p", "31/03/2024, 10:40:01", "70", "10% off"),
        ("q", "31/03/2024, 10:20:00", "5", "10% off"),
        ("z", "30/03/2024, 10:20:00", "0", None),
        ("z", "31/03/2024, 10:20:00", "0", "10% off"),
        (None, "31/03/2024, 10:20:00", "5", "10% off"),
    ]
    found = price_reports.discount_audit(crawl_of(spark, [(*r, None, None) for r in rows])).collect()
    assert {(r.pid, r.selling_price): (r.lowest_before, r.genuine) for r in found} == {
        ("p", "55"): (50.0, False), ("p", "54"): (55.0, True), ("p", "70"): (54.0, False),
        ("q", "5"): (None, None), ("z", "0"): (0.0, None),
    }


def test_index_follows_the_same_products(spark):
    rows = [
        ("p", "01/01/2024, 10:00:00", "10", " Shoes"), ("p", "08/01/2024, 10:00:00", "20", ""),
        ("q", "08/01/2024, 10:00:00", "900", "shoes"),  # new and dear, but no price change
        ("q", "22/01/2024, 10:00:00", "100", "shoes"),  # no price the week before
        ("p", "29/01/2024, 10:00:00", "20", None), ("q", "29/01/2024, 10:00:00", "200", "shoes"),
        ("r", "29/01/2024, 10:00:00", "5", None),
    ]
    crawl = crawl_of(spark, [(p, at, price, None, category, None) for p, at, price, category in rows])
    found = price_reports.category_price_index(crawl).orderBy("week_start").collect()
    assert [(r.category_norm, r.matched_products, round(r.price_index, 6)) for r in found] == [
        ("shoes", 0, 100.0), ("shoes", 1, 200.0), ("shoes", 0, 200.0), ("shoes", 1, 400.0),
    ]


def test_sellers_are_compared_with_their_own_prices(spark):
    rows = [
        ("p", "01/01/2024, 10:00:00", "10", "a"), ("p", "02/01/2024, 10:00:00", "11", "b"),
        ("p", "09/01/2024, 10:00:00", "10", "a"), ("q", "09/01/2024, 10:00:00", "1", "a"),
        ("p", "16/01/2024, 10:00:00", "12", "a"), ("p", "16/01/2024, 10:00:00", "12", None),
    ]
    crawl = crawl_of(spark, [(p, at, price, None, None, seller) for p, at, price, seller in rows])
    found = price_reports.seller_price_changes(crawl).orderBy("seller", "week_start").collect()
    assert [(r.seller, r.products, r.changed_products) for r in found] == [
        ("a", 1, 0), ("a", 2, 0), ("a", 1, 1), ("b", 1, 0),
    ]
