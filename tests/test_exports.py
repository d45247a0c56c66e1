"""CSV export parsing against Python's csv module, plus round trips and awkward files."""

import csv
import io
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from strata import jobs, schemas
from strata.sources import catalog, exports


def brute_force_scan(path):
    """Reference parse of every export file with the standard library csv reader."""
    pdf = pd.read_parquet(path)
    out = []
    for fid, content in zip(pdf.file_id, pdf.content):
        rows = [r for r in csv.reader(io.StringIO(bytes(content).decode("latin-1"), newline=""), strict=False) if r]
        hdr = [h.strip(" ").lower().replace(" ", "_") for h in rows[0]]
        for i, r in enumerate(rows[1:], 1):
            rec = [int(fid), i]
            for c in schemas.RAW_COLUMNS:
                j = hdr.index(c) if c in hdr else None
                v = r[j] if j is not None and j < len(r) else None
                rec.append(v if v != "" else None)
            out.append(tuple(rec))
    return sorted(out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scan_matches_csv_module(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    got = sorted(tuple(r) for r in jobs.export_csv_scan(spark, root).collect())
    assert got == brute_force_scan(os.path.join(root, "export_files.parquet"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_transcode_round_trip(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    back = sorted(tuple(r) for r in jobs.transcode_exports(spark, root).collect())
    assert back == sorted(tuple(r) for r in jobs.export_csv_scan(spark, root).collect())


def awkward_files(spark):
    # Made-up export files for the test: Latin-1 bytes, quoting, short and long rows.
    f1 = (
        b'_id, Pid ,Brand,"Sub Category",Description\r\n'
        b'a1,P1,Caf\xe9,Tops,"line one\r\nline two, with ""quotes"""\r\n'
        b'\r\n'
        b'a2,P2,,Tops\r\n'
        b'a3,P3,B3,Tops,desc,extra1,extra2\r\n'
        b'a4,P4," spaced ",Tops,"unterminated'
    )
    f2 = b',pid,brand\n0,Q1,X\n1,Q2,Y\n,pid,brand\n'
    return spark.createDataFrame([(1, f1), (2, f2)], "file_id bigint, content binary")


def test_awkward_file(spark):
    rows = {(r.file_id, r.record_no): r for r in exports.scan_exports(awkward_files(spark)).collect()}
    assert len(rows) == 7
    r = rows[(1, 1)]
    assert r.brand == "Café" and r.sub_category == "Tops"
    assert r.description == 'line one\r\nline two, with "quotes"'
    assert rows[(1, 2)].brand is None and rows[(1, 2)].description is None
    assert rows[(1, 3)].description == "desc"
    assert rows[(1, 4)].brand == " spaced " and rows[(1, 4)].description == "unterminated"
    assert rows[(2, 1)].pid == "Q1" and rows[(2, 1)]._id is None
    assert rows[(2, 3)].pid == "pid"  # a repeated header line is an ordinary record
    bad = {(r.file_id, r.record_no): (r.fields, r.expected) for r in exports.malformed_records(awkward_files(spark)).collect()}
    assert bad == {(1, 2): (4, 5), (1, 3): (7, 5)}


def test_header_map(spark):
    hm = exports.header_map(awkward_files(spark)).orderBy("file_id", "position").collect()
    first = [(r.position, r.raw_header, r.column_name, r.known) for r in hm if r.file_id == 1]
    assert first[1] == (2, " Pid ", "pid", True)
    assert first[3] == (4, "Sub Category", "sub_category", True)
    assert [r.column_name for r in hm if r.file_id == 2][0] == ""


def test_colliding_header_fails(spark):
    # Made-up file whose two header fields normalise to the same column.
    df = spark.createDataFrame([(9, b"pid,PID \nx,y\n")], "file_id bigint, content binary")
    with pytest.raises(Exception, match="collide"):
        exports.scan_exports(df).collect()
    assert exports.header_map(df).where(F.col("collides")).count() == 2


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_export_to_bronze_matches_brute_force(spark, data_root, scale):
    import duckdb

    from strata.plans.layers import _CRAWL_TS_SQL, _num_sql

    root = os.path.join(data_root, scale)
    rows = brute_force_scan(os.path.join(root, "export_files.parquet"))
    cols = ["file_id", "record_no"] + schemas.RAW_COLUMNS
    con = duckdb.connect()
    con.execute("CREATE TABLE scan (" + ", ".join(
        f'"{c}" BIGINT' if c in ("file_id", "record_no") else f'"{c}" VARCHAR' for c in cols) + ")")
    con.executemany(f"INSERT INTO scan VALUES ({', '.join('?' for _ in cols)})", rows)
    want = con.execute(f"""
        SELECT _id, pid, actual_price, {_num_sql('actual_price')} AS a, {_num_sql('selling_price')} AS s,
               {_num_sql('average_rating')} AS r, lower(out_of_stock) IN ('true','1','yes','y') AS o,
               {_CRAWL_TS_SQL} AS ts
        FROM (SELECT *, row_number() OVER (PARTITION BY pid ORDER BY {_CRAWL_TS_SQL} DESC NULLS LAST,
                     _id DESC NULLS LAST, file_id DESC, record_no DESC) AS rn FROM scan) WHERE rn = 1
    """).fetchall()
    got = jobs.export_to_bronze(spark, root).select(
        "_id", "pid", "actual_price", "actual_price_num", "selling_price_num", "average_rating_num",
        "out_of_stock_bool", "crawled_ts",
    ).collect()

    def key(r):
        return tuple((x is None, str(x)) for x in r)

    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)


def test_records_with_many_quotes_and_lone_returns(spark):
    cell = '"' + '""' * 50_000 + '"'
    text = f"pid,brand\r\nP1,a\rb\nP2,{cell}"
    row = spark.createDataFrame([(text,)], "t string").select(exports.split_records(F.col("t")).alias("r"))
    records = row.first().r
    assert records == ["pid,brand", "P1,a\rb", f"P2,{cell}"]
    fields = row.select(exports.split_fields(F.col("r")[2]).alias("f")).first().f
    assert len(fields) == 2


def test_a_quote_inside_a_cell_is_text(spark):
    text = 'pid,title\nP1,12" belt\nP2,"a ""b"", c"\n"P3",plain "x\n\n,\n'
    row = spark.createDataFrame([(text,)], "t string").select(exports.split_records(F.col("t")).alias("r"))
    assert row.first().r == ["pid,title", 'P1,12" belt', 'P2,"a ""b"", c"', '"P3",plain "x', ","]


def made_up_files(spark):
    """Files with other column orders, an index, unknown and colliding columns, no rows, and nothing."""
    files = {
        1: b"_id,pid,brand,category\na,P1,B1,C1\nb,P2, B2 ,\n",
        2: b"Category,Brand,pid,Note,_id\nC3,B3,P1,hi,c\n",
        3: b",pid,Title\n0,P4,\"two\nlines, \"\"q\"\"\"\n1,P5\n2,P6,t,x\n",
        4: b"pid,title\n",
        5: b"",
        6: b"pid, PID\nx,y\n",
    }
    return spark.createDataFrame(list(files.items()), "file_id bigint, content binary")


def test_files_with_rows_headers_or_nothing_are_transcoded(spark, tmp_path):
    files = made_up_files(spark).where("file_id < 6")
    exports.transcode_files(files, f"{tmp_path}/utf8")
    written = {p.parent.name: p.read_text() for p in (tmp_path / "utf8").rglob("part-*")}
    assert written["file_id=2"] == '"category","brand","pid","note","_id"\n"C3","B3","P1","hi","c"\n'
    assert written["file_id=3"] == '"pid","title"\n"P4","two\nlines, ""q"""\n"P5",\n"P6","t"\n'
    assert written["file_id=4"] == '"pid","title"\n' and len(written) == 4
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(exports.read_transcoded(spark, f"{tmp_path}/utf8")) == rows(exports.scan_exports(files))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_external_table_holds_every_record(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    found = jobs.external_csv_table(spark, root)
    want = jobs.export_csv_scan(spark, root).select(*found.columns)
    key = lambda r: tuple(x or "" for x in r)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(map(tuple, want.collect()), key=key)


def test_dropping_the_external_table_leaves_the_files(spark, tmp_path):
    exports.transcode_files(made_up_files(spark).where("file_id < 6"), f"{tmp_path}/utf8")
    catalog.create_database(spark, "drop_csv", f"{tmp_path}/db")
    table = catalog.register_csv_table(spark, "drop_csv", "t", f"{tmp_path}/utf8", ["pid", "brand", "title"])
    assert {tuple(r) for r in spark.table(table).collect()} == {
        ("P1", "B1", None), ("P2", " B2 ", None), ("P1", "B3", None),
        ("P4", None, 'two\nlines, "q"'), ("P5", None, None), ("P6", None, "t"),
    }
    spark.sql("DROP DATABASE drop_csv CASCADE")
    assert len(list((tmp_path / "utf8").rglob("part-*"))) == 4


def test_folder_with_a_colliding_header_loads_the_other_files(spark, tmp_path):
    for file_id, content in made_up_files(spark).collect():
        (tmp_path / f"{file_id}.csv").write_bytes(content)
    sound, rejected = exports.sound_files(exports.read_folder(spark, str(tmp_path)))
    assert [tuple(r) for r in rejected.collect()] == [("6.csv", ["pid"])]
    # The file of no bytes has nothing to load and isn't listed.
    assert {r.file_id for r in sound.select("file_id").collect()} == {"1.csv", "2.csv", "3.csv", "4.csv"}
    bronze = {r.pid: r for r in jobs.raw_folder_to_bronze(spark, str(tmp_path)).collect()}
    assert set(bronze) == {"P1", "P2", "P4", "P5", "P6"} and bronze["P1"].brand == "B3"
