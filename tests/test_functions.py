"""Column functions on hand-made edge cases, with ANSI mode on and off."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions import (
    discount_pct,
    discount_ratio,
    is_discounted,
    normalize_key,
    parse_attributes,
    parse_crawl_time,
    parse_flag,
    parse_number,
    round_metric,
    sanitize_text,
)
from strata.operators.dedupe import latest_per_key
from strata.operators.projection import (
    ColumnCollisionError,
    MissingColumnsError,
    normalize_headers,
    select_present,
    snake_case_headers,
)
from strata.plans import layers


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def spark_mode(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", old)


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn("x")).collect()]


def test_parse_number(spark_mode):
    vals = ["2,999", "₹1,299.50", "5.", "0", "-5", "Rs. 499", "1e3", "4.5 out of 5", "499-999",
            "1.2.3", ".", "abc", "", None]
    want = [2999.0, 1299.5, 5.0, 0.0, 5.0, 0.499, 13.0, 4.55, 499999.0, None, None, None, None, None]
    assert one_col(spark_mode, vals, parse_number) == want
    assert one_col(spark_mode, ["40% off", "12.5%", "off"], discount_pct) == [40.0, 12.5, None]


def test_parse_flag(spark_mode):
    vals = ["TRUE", "Y", "yes", "1", "no", "1.0", "", " true", None]
    assert one_col(spark_mode, vals, parse_flag) == [True, True, True, True, False, False, False, False, None]


def test_parse_crawl_time(spark_mode):
    vals = ["10/02/2021, 20:11:51", "1/2/2021, 20:11:51", "31/02/2021, 00:00:00",
            "2021-02-10 20:11:51", "10/02/2021, 20:11:51 UTC", "", "unknown"]
    got = one_col(spark_mode, vals, parse_crawl_time)
    assert got == [dt.datetime(2021, 2, 10, 20, 11, 51)] + [None] * 6


def test_parse_attributes(spark_mode):
    # Made-up attribute texts covering arrays, objects, bad JSON and repeats.
    vals = ['[{"a":"1"},{"b":"2"}]', '{"a":"1","b":"2"}', "[{'a': 'x'}]", "{}", "[{}]",
            '{"a":1,"b":{"c": 2},"d":null}', "[]", "[1,2]", '[null,{"a":"1"}]', '[{"a":"1"},3]',
            "{'a': None}", "{bad", " ", None, '{"a":"1","a":"2","b":"3"}']
    got = one_col(spark_mode, vals, parse_attributes)
    assert got[:6] == [{"a": "1"}, {"a": "1", "b": "2"}, {"a": "x"}, {}, {}, {"a": "1", "b": '{"c":2}', "d": None}]
    assert got[6:14] == [None] * 8
    assert got[14] == {"a": "2", "b": "3"}


def test_normalize_key(spark_mode):
    vals = ["  ACME  ", "   ", "\tAcme", " Acme", None]
    assert one_col(spark_mode, vals, normalize_key) == ["acme", "", "\tacme", " acme", None]


def test_discount_measures(spark_mode):
    df = spark_mode.createDataFrame(
        [(100.0, 60.0), (100.0, 100.0), (100.0, 120.0), (100.0, 0.0), (0.0, 10.0), (None, 5.0)],
        "a double, s double",
    )
    got = df.select(discount_ratio("a", "s").alias("r")).select("r", is_discounted("r")).collect()
    assert [(None if r is None else round(r, 6), d) for r, d in got] == [
        (0.4, True), (0.0, False), (-0.2, False), (1.0, True), (None, None), (None, None)]


def test_round_half_away(spark_mode):
    assert one_col(spark_mode, [45.125, -2.345, 1.0], lambda c: round_metric(c, 2), "double") == [45.13, -2.35, 1.0]


def test_sanitize_text(spark_mode):
    # Made-up bytes: 0xE9 alone is not valid UTF-8.
    df = spark_mode.createDataFrame([(bytearray(b"A\xe9"), "café", 1)], "b binary, t string, n int")
    out = sanitize_text(df.select(F.col("b").cast("string").alias("b"), "t", "n")).first()
    assert (out.b, out.t, out.n) == ("A", "café", 1)


def test_headers(spark):
    df = spark.createDataFrame([(1, 2, 3)], "` Sub Category ` int, `a.b` int, `X` int")
    assert normalize_headers(df).columns == ["sub category", "a.b", "x"]
    assert snake_case_headers(df).columns == ["sub_category", "a.b", "x"]
    clash = spark.createDataFrame([(1, 2)], "`Brand` int, ` brand` int")
    with pytest.raises(ColumnCollisionError):
        normalize_headers(clash)
    assert select_present(df.toDF("a", "b", "c"), ["c", "zz", "a"]).columns == ["c", "a"]


def test_bronze_requires_columns(spark):
    raw = spark.createDataFrame([("1",)], "pid string")
    with pytest.raises(MissingColumnsError, match="actual_price"):
        layers.to_bronze(raw, "2024-01-01")


def test_latest_per_key(spark):
    rows = [("p", "2024-01-02", "a"), ("p", "2024-01-03", "a"), ("p", None, "z"),
            ("q", "2024-01-01", "b"), ("q", "2024-01-01", "c"),
            (None, "2024-01-01", "x"), (None, "2024-01-02", "y"), (None, None, "z")]
    df = spark.createDataFrame(rows, "k string, t string, i string").withColumn("t", F.to_date("t"))
    out = latest_per_key(df, ["k"], [F.col("t").desc_nulls_last(), F.col("i").desc_nulls_last()])
    got = sorted((r.k or "", str(r.t), r.i) for r in out.collect())
    assert got == [("", "2024-01-02", "y"), ("p", "2024-01-03", "a"), ("q", "2024-01-01", "c")]
