"""Generic operators on small hand-made frames."""

from pyspark.sql import functions as F

from strata import schemas
from strata.operators.aggregates import count_rows, group_summary, top_k
from strata.operators.projection import conform, filter_null, filter_out_of_range
from strata.plans import snapshots


def test_filters(spark):
    df = spark.createDataFrame([(1, 0.0, 6.0), (2, None, 5.1), (3, 1.0, None), (4, None, None)],
                               "k int, a double, b double")
    assert [r.k for r in filter_out_of_range(df, ["a", "b"], 0.5, 5.0).orderBy("k").collect()] == [1, 2]
    assert [r.k for r in filter_null(df, "a", keep=False).orderBy("k").collect()] == [2, 4]
    assert count_rows(df, F.col("a") > 0).first()[0] == 1
    assert count_rows(df).first()[0] == 4


def test_group_summary_and_top_k(spark):
    df = spark.createDataFrame([("x", 1.0), ("x", None), (None, 3.0), ("y", 2.0), ("y", 2.0)], "g string, v double")
    out = {r.g: (r.total_products, r.mean_v) for r in group_summary(df, ["g"], {"mean_v": "v"}).collect()}
    assert out == {"x": (2, 1.0), None: (1, 3.0), "y": (2, 2.0)}
    ranked = top_k(group_summary(df, ["g"], {"mean_v": "v"}), "total_products", 2, ["g"]).collect()
    assert [r.g for r in ranked] == ["x", "y"]


def test_price_changes_within_a_second_count(spark):
    # Made-up records: two prices at the same second, then a third one.
    rows = [("r1", "100"), ("r2", "90"), ("r3", "80")]
    times = ["02/03/2024, 10:00:00", "02/03/2024, 10:00:00", "03/03/2024, 10:00:00"]
    columns = dict.fromkeys(schemas.RAW_COLUMNS)
    crawl = spark.createDataFrame(
        [
            {**columns, "_id": i, "pid": "P1", "brand": "B", "selling_price": p, "crawled_at": t, "batch_id": 1}
            for (i, p), t in zip(rows, times)
        ],
        schemas.CRAWL_RECORDS_SCHEMA,
    )
    found = snapshots.brand_price_changes(crawl, snapshots.price_versions(crawl)).orderBy("change_date")
    assert [(str(r.change_date), r.products, r.changes) for r in found.collect()] == [
        ("2024-03-02", 1, 1),
        ("2024-03-03", 1, 1),
    ]


def test_conform_casts_and_renames(spark):
    df = spark.createDataFrame([("7", "2024-01-02")], "n string, d string")
    out = conform(df, [("count", "n", "int"), ("day", "to_date(d)", "string")]).first()
    assert (out["count"], out["day"]) == (7, "2024-01-02")
