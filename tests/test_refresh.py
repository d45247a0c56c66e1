"""Full refresh: stage order, reruns, resume, the quality gate, registration and discovery."""

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from strata import jobs, schemas
from strata.operators.quality import QualityGateError
from strata.plans import checks, layers
from strata.plans import refresh as rf
from strata.sources import catalog
from strata.sources.releases import ReleaseConflict, Releases
from strata.sources.tables import read_crawl_records, read_if_present
from tests.oracle import assert_same

NOW = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.01")


def test_full_refresh_matches_reference(spark, root):
    assert_same(jobs.full_refresh(spark, root), root, layers.GOLD_BRAND_SUMMARY_SQL)


def test_resume_matches_uninterrupted(spark, root):
    assert_same(jobs.refresh_resume(spark, root), root, layers.GOLD_BRAND_SUMMARY_SQL)


def _clean(raw):
    """The records that pass the quality suite."""
    typed = layers.type_raw(raw, "2024-06-01")
    ids = checks.clean_rows(typed).where(F.col("pid").isNotNull()).select("_id", "batch_id")
    return raw.join(ids, ["_id", "batch_id"], "left_semi")


def _dates(df):
    return {str(r[0]): r[1] for r in df.groupBy("ingestion_date").count().collect()}


def _stored(releases):
    release = releases.release()
    return {name: _rows(releases.read(name, release)) for name in ["bronze", *rf.GOLD_DATASETS]}


def test_rerun_and_resume_leave_datasets_equal(spark, root):
    base = tempfile.mkdtemp(prefix="strata-refresh-")
    raw = read_crawl_records(spark, root)
    with pytest.raises(rf.RefreshStopped):
        rf.refresh(spark, raw, base, "2024-06-01", NOW, stop_after="gold_category_summary")
    assert Releases(spark, base).release().number == 0  # nothing to see yet
    # The resumed attempt keeps its first clock even if another is passed.
    res = rf.refresh(spark, raw, base, "2024-06-01", "2030-01-01T00:00:00")
    assert res.now == NOW
    before = _stored(res.releases)
    assert all(r.passed for r in checks.layer_consistency(
        res.read("bronze"), res.read("silver"), {n: res.read(n) for n in rf.GOLD_DATASETS}).collect())
    rf.refresh(spark, raw, base, "2024-06-01", NOW)
    assert _stored(res.releases) == before


def test_resuming_after_another_run_starts_anew(spark, root):
    base = tempfile.mkdtemp(prefix="strata-refresh-")
    raw = read_crawl_records(spark, root)
    with pytest.raises(rf.RefreshStopped):
        rf.refresh(spark, raw, base, "2024-06-01", NOW, stop_after="gold_brand_summary")
    other = rf.refresh(spark, raw, base, "2024-06-02", NOW)
    res = rf.refresh(spark, raw, base, "2024-06-01", NOW)
    totals = {n: res.read(n).agg(F.sum("total_products")).first()[0] for n in rf.GOLD_DATASETS}
    assert set(totals.values()) == {2 * other.read("silver").count()} == {res.read("silver").count()}


def test_two_runs_at_once_do_not_overwrite_each_other(spark, root):
    releases = Releases(spark, tempfile.mkdtemp(prefix="strata-releases-"))
    start = releases.release()
    releases.publish({}, since=start)
    with pytest.raises(ReleaseConflict):
        releases.publish({}, since=start)


def test_gate_fails_before_silver(spark, root):
    base = tempfile.mkdtemp(prefix="strata-gate-")
    with pytest.raises(QualityGateError) as failed:
        rf.refresh(spark, read_crawl_records(spark, root), base, "2024-06-01", NOW, gate=True)
    assert Releases(spark, base).release().number == 0 and not os.path.exists(f"{base}/silver")
    assert spark.read.parquet(rf.metrics_path(base)).first()["value"] == 0.0
    assert "FAIL" in spark.read.text(rf.report_path(base), wholetext=True).first()[0]
    assert {r["check"] for r in failed.value.results.collect()} == {
        "row_count_min_100", "no_null_pid", "positive_prices", "rating_range_0_5",
    }


def test_rejected_rerun_keeps_the_published_day(spark, root):
    base = tempfile.mkdtemp(prefix="strata-gate-")
    raw = read_crawl_records(spark, root)
    clean = _clean(raw)
    first = rf.refresh(spark, clean, base, "2024-06-01", NOW, gate=True)
    assert all(r["passed"] for r in first.checks.collect())
    assert spark.read.parquet(rf.metrics_path(base)).first()["value"] == 1.0
    published = _stored(first.releases)
    with pytest.raises(QualityGateError):
        rf.refresh(spark, raw, base, "2024-06-01", NOW, gate=True)
    assert _stored(first.releases) == published
    second = rf.refresh(spark, clean, base, "2024-06-02", NOW, gate=True)
    days = _dates(second.read("silver"))
    assert days["2024-06-01"] == days["2024-06-02"] == first.read("silver").count()


def test_an_input_without_rows_leaves_the_stored_day(spark, root):
    base = tempfile.mkdtemp(prefix="strata-refresh-")
    raw = read_crawl_records(spark, root)
    assert rf.refresh(spark, raw.limit(0), base, "2024-06-01", NOW).read("gold_brand_summary").count() == 0
    days = _dates(rf.refresh(spark, raw, base, "2024-06-01", NOW).read("silver"))
    assert _dates(rf.refresh(spark, raw.limit(0), base, "2024-06-01", NOW).read("silver")) == days


def test_undone_refresh_can_run_again(spark, root):
    base = tempfile.mkdtemp(prefix="strata-undo-")
    raw = read_crawl_records(spark, root)
    releases = rf.refresh(spark, raw.limit(300), base, "2024-06-01", NOW).releases
    first = _stored(releases)
    rf.refresh(spark, raw, base, "2024-06-01", NOW)
    second = _stored(releases)
    releases.undo()
    assert _stored(releases) == first != second
    rf.refresh(spark, raw, base, "2024-06-01", NOW)
    assert _stored(releases) == second
    releases.undo()
    releases.undo()
    assert releases.read("silver") is None


def test_rollback_leaves_the_first_refresh(spark, root):
    early = "batch_id IN (SELECT batch_id FROM landing_batches WHERE run_date <= DATE '2024-04-15')"
    sql = layers.GOLD_BRAND_SUMMARY_SQL.replace("FROM crawl_records", f"FROM crawl_records WHERE {early}")
    assert_same(jobs.rollback_refresh(spark, root), root, sql.replace("2024-06-01", "2024-05-31"))


def test_lost_rows_fail_the_audit(spark, root):
    found = {r.check: r for r in jobs.layer_consistency_audit(spark, root).collect()}
    assert len(found) == 6 and all(r.passed for r in found.values())
    res = rf.refresh(spark, read_crawl_records(spark, root), tempfile.mkdtemp(prefix="strata-audit-"), "2024-06-01", NOW)
    gold = {name: res.read(name) for name in rf.GOLD_DATASETS}
    gold["gold_category_summary"] = gold["gold_category_summary"].limit(1)
    audit = checks.layer_consistency(res.read("bronze"), res.read("silver"), gold)
    assert [r.check for r in audit.collect() if not r.passed] == ["category_products"]


def test_gated_refresh_job_reports_checks(spark, root):
    assert_same(jobs.gated_refresh(spark, root), root, checks.BRONZE_QUALITY_CHECKS_SQL)


def test_register_counts(spark, root):
    assert_same(jobs.register_layer_tables(spark, root), root, rf.LAYER_TABLE_COUNTS_SQL)


def test_discovered_schemas(spark, root):
    got = {(r.table_name, r.column_name): (r.data_type, r.is_partition)
           for r in jobs.discover_layer_schemas(spark, root).collect()}
    silver = spark.range(1)  # keeps the session warm between jobs
    assert silver is not None
    tables = {t for t, _ in got}
    assert tables == {"bronze", "silver", "gold_brand_summary", "gold_category_summary",
                      "gold_brand_category_summary"}
    assert [c for (t, c) in got if t == "gold_brand_summary"] == schemas.GOLD_BRAND_COLUMNS
    assert got[("bronze", "ingestion_date")] == ("date", True)
    assert got[("silver", "details_map")] == ("map<string,string>", False)
    assert got[("silver", "crawled_ts")] == ("timestamp", False)
    assert [k for k, (_, part) in got.items() if part] == [("bronze", "ingestion_date")]


def test_stage_log_records_one_attempt(spark, root):
    base = tempfile.mkdtemp(prefix="strata-log-")
    raw = read_crawl_records(spark, root)
    with pytest.raises(rf.RefreshStopped):
        rf.refresh(spark, raw, base, "2024-06-01", NOW, stop_after="silver")
    rf.refresh(spark, raw, base, "2024-06-01", NOW)
    log = rf.stage_log(spark, base).orderBy("completed_at").collect()
    assert len({r.attempt for r in log}) == 1
    assert [r.stage for r in log] == [
        "bronze", "silver", "gold_levels", "gold_brand_summary", "gold_category_summary",
        "gold_brand_category_summary", "done",
    ]


def test_registered_tables_follow_the_next_release(spark, root):
    base = tempfile.mkdtemp(prefix="strata-tables-")
    raw = read_crawl_records(spark, root)
    db = "follow_" + uuid.uuid4().hex[:8]
    catalog.create_database(spark, db, f"{base}/warehouse")
    for day in ("2024-06-01", "2024-06-02", "2024-06-02"):
        res = rf.refresh(spark, raw, base, day, NOW)
        tables = catalog.register_release(spark, db, res.releases)
        assert _dates(spark.table(tables["bronze"])) == _dates(res.read("bronze"))
        assert spark.table(tables["silver"]).count() == res.read("silver").count()
    res.releases.undo()
    res.releases.undo()
    tables = catalog.register_release(spark, db, res.releases)
    assert set(_dates(spark.table(tables["bronze"]))) == {"2024-06-01"}


def test_only_a_missing_path_counts_as_no_table(spark, tmp_path):
    assert read_if_present(spark, f"{tmp_path}/none") is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_bytes(b"not parquet")
    with pytest.raises(Exception):
        read_if_present(spark, f"{tmp_path}/broken")
