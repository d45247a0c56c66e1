"""Raw CSV files: reading awkward content, transcoding round trip, and a rerun of one date."""

import os
import tempfile

from strata.operators.projection import normalize_headers
from strata.plans import layers
from strata.sources import csv_files, exports, sinks
from strata.sources.catalog import create_database, register_csv_table


def write_latin1_file(folder):
    # Made-up crawl export: Latin-1 byte, quoted comma, doubled quotes, embedded newline, short and long rows.
    text = (
        b'_id,Pid,Brand,Sub Category,Description,Actual Price\r\n'
        b'a1,P1,Caf\xe9,Tops,"a, b ""c""\nline two",100\r\n'
        b'a2,P2,B2\r\n'
        b'a3,P3,B3,Tops,d,200,extra\r\n'
    )
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "part-0.csv"), "wb") as fh:
        fh.write(text)


def test_read_awkward_csv(spark):
    src = os.path.join(tempfile.mkdtemp(prefix="strata-csv-"), "raw")
    write_latin1_file(src)
    df = normalize_headers(csv_files.read_raw_csv(spark, src, "latin1"))
    rows = {r["pid"]: r for r in df.collect()}
    assert df.columns == ["_id", "pid", "brand", "sub category", "description", "actual price"]
    assert rows["P1"]["brand"] == "Café"
    assert rows["P1"]["description"] == 'a, b "c"\nline two'
    assert rows["P2"]["description"] is None
    assert rows["P3"]["actual price"] == "200"


def test_each_file_has_its_own_column_order(spark):
    folder = tempfile.mkdtemp(prefix="strata-csv-")
    # Made-up exports; the last one has a header only.
    for name, text in [("a b", "pid,brand,category\nP1,Acme,Jeans\n"), ("b", "pid,category,brand\r\nP2,Tops,Bolt\r\n"), ("c", "pid,seller\n")]:
        with open(f"{folder}/{name}.csv", "w", encoding="latin-1", newline="") as file:
            file.write(text)
    rows = csv_files.read_raw_csv(spark, folder).orderBy("pid")
    assert rows.columns == ["pid", "brand", "category", "seller"]
    assert [tuple(r) for r in rows.collect()] == [("P1", "Acme", "Jeans", None), ("P2", "Bolt", "Tops", None)]


def test_transcode_round_trip(spark):
    base = tempfile.mkdtemp(prefix="strata-csv-")
    write_latin1_file(f"{base}/raw")
    written = csv_files.transcode_csv(spark, f"{base}/raw", f"{base}/utf8", "ISO-8859-1")
    back = csv_files.read_raw_csv(spark, f"{base}/utf8", "UTF-8")
    assert back.columns == ["_id", "pid", "brand", "sub_category", "description", "actual_price"]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, written.collect()), key=str)


def test_register_csv_table(spark):
    base = tempfile.mkdtemp(prefix="strata-csv-")
    write_latin1_file(f"{base}/raw")
    exports.transcode_files(exports.read_folder(spark, f"{base}/raw"), f"{base}/utf8")
    create_database(spark, "csv_raw_test", f"{base}/wh")
    for _ in range(2):
        register_csv_table(spark, "csv_raw_test", "raw_data", f"{base}/utf8", ["pid", "brand"])
    assert spark.table("csv_raw_test.raw_data").count() == 3
    assert {tuple(r) for r in spark.table("csv_raw_test.raw_data").collect()} == {("P1", "Café"), ("P2", "B2"), ("P3", "B3")}


def test_rerun_replaces_only_its_date(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="strata-snap-"), "bronze")
    df = spark.createDataFrame([(1, "2024-01-01"), (2, "2024-01-01"), (3, "2024-01-01"),
                                (4, "2024-01-02"), (5, "2024-01-02")], "v int, d string")
    df = df.selectExpr("v", "to_date(d) AS ingestion_date")
    sinks.write_snapshot(df, path)
    sinks.write_snapshot(df.where("v = 5"), path)
    counts = dict(spark.read.parquet(path).groupBy("ingestion_date").count().collect())
    assert sorted(counts.values()) == [1, 3]


def test_bronze_from_csv_without_images(spark):
    src = os.path.join(tempfile.mkdtemp(prefix="strata-csv-"), "raw")
    os.makedirs(src)
    with open(os.path.join(src, "a.csv"), "w", encoding="latin-1") as fh:
        # Made-up rows without an images column.
        fh.write("pid,actual_price,selling_price,average_rating,out_of_stock,crawled_at,brand\n")
        fh.write('P1,"1,000",800,4.1,no,"10/02/2021, 20:11:51",A\n')
        fh.write('P1,"1,000",700,4.1,no,"11/02/2021, 20:11:51",A\n')
    bronze = layers.to_bronze(csv_files.read_raw_csv(spark, src), "2024-01-01")
    rows = bronze.collect()
    assert "images" not in bronze.columns and len(rows) == 1 and rows[0]["selling_price_num"] == 700.0
