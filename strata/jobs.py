"""Published queries: one ``(spark, root) -> DataFrame`` callable each.

``root`` is the folder holding the landed tables (``crawl_records``,
``landing_batches``, ``export_files``) as ``<root>/<name>.parquet``.  Each
callable wires the library's functions to those tables with the run clock
pinned to :data:`AS_OF` / :data:`NOW`, so results are reproducible.  Jobs whose
purpose includes writing a dataset write it under a fresh folder of the
shared checkpoint location and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schemas
from strata.clock import UTC
from strata.functions import repair_garbled
from strata.operators import quality
from strata.plans import suspect_prices as suspects
from strata.plans import product_master as master
from strata.plans import (
    analytics,
    change_feed,
    checks,
    incremental,
    layers,
    price_reports,
    refresh,
    reports,
    restatement,
    snapshots,
    star_schema,
    upload_check,
)
from strata.session import run_dir, shared_dir, use_utc
from strata.sources import catalog, exports, sinks
from strata.sources.releases import Releases
from strata.sources.tables import (
    read_crawl_records,
    read_export_files,
    read_landing_batches,
    read_layer,
    table_glob,
    table_path,
)
from strata.streaming import crawl_stream

# The run date and audit time that the published queries are pinned to.
AS_OF = dt.date(2024, 6, 1)
NOW = dt.datetime(2024, 6, 1, 0, 0, 0, tzinfo=UTC)


def _silver(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return layers.to_silver(layers.to_bronze(read_crawl_records(spark, root), AS_OF), NOW)


def _bronze(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return layers.to_bronze(read_crawl_records(spark, root), AS_OF)


def raw_to_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Bronze snapshot of all crawl records for the run date, written and read back."""
    bronze = _bronze(spark, root)
    path = f"{run_dir(spark, 'raw_to_bronze')}/bronze"
    sinks.write_snapshot(bronze, path)
    return read_layer(spark, path, AS_OF)


def bronze_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver over every bronze date, written in full and read back."""
    bronze = _bronze(spark, root)
    base = run_dir(spark, "bronze_to_silver")
    sinks.write_snapshot(bronze, f"{base}/bronze")
    silver = layers.to_silver(read_layer(spark, f"{base}/bronze"), NOW)
    sinks.write_replace(silver, f"{base}/silver")
    return spark.read.parquet(f"{base}/silver")


def silver_to_gold(spark: SparkSession, root: str) -> DataFrame:
    """The three gold summaries from one aggregation, written, and returned tagged by level."""
    levels = layers.gold_levels(_silver(spark, root), NOW)
    base = run_dir(spark, "silver_to_gold")
    levels.write.mode("overwrite").parquet(f"{base}/_levels")
    staged = spark.read.parquet(f"{base}/_levels")
    for name, df in layers.split_gold_levels(staged).items():
        sinks.write_replace(df, f"{base}/{name}")
    return staged.select(*layers.GOLD_LEVEL_COLUMNS)


def gold_brand_summary(spark: SparkSession, root: str) -> DataFrame:
    """Brand KPIs per normalised brand from silver, written as the gold brand dataset and read back."""
    out = layers.brand_summary(_silver(spark, root), NOW)
    path = f"{run_dir(spark, 'gold_brand_summary')}/brand_summary"
    sinks.write_replace(out, path)
    return spark.read.parquet(path)


def gold_category_summary(spark: SparkSession, root: str) -> DataFrame:
    """Category KPIs per normalised category from silver, written and read back."""
    out = layers.category_summary(_silver(spark, root), NOW)
    path = f"{run_dir(spark, 'gold_category_summary')}/category_summary"
    sinks.write_replace(out, path)
    return spark.read.parquet(path)


def gold_brand_category_summary(spark: SparkSession, root: str) -> DataFrame:
    """KPIs per observed (brand, category) pair in long form, written and read back."""
    out = layers.brand_category_summary(_silver(spark, root), NOW)
    path = f"{run_dir(spark, 'gold_brand_category_summary')}/brand_category_summary"
    sinks.write_replace(out, path)
    return spark.read.parquet(path)


def bronze_view(spark: SparkSession, root: str) -> DataFrame:
    """The declared narrow, typed view of bronze."""
    return analytics.bronze_view(_bronze(spark, root))


def silver_view(spark: SparkSession, root: str) -> DataFrame:
    """The declared narrow view of silver, with the numeric discount the analytic queries use."""
    return analytics.silver_view(_silver(spark, root))


def gold_brand_view(spark: SparkSession, root: str) -> DataFrame:
    """The declared brand view over the gold brand summary (percent discount, price as avg_price)."""
    return analytics.gold_brand_view(layers.brand_summary(_silver(spark, root), NOW))


def top_brands_by_count(spark: SparkSession, root: str) -> DataFrame:
    """The ten raw brands with the most silver rows, NULL brand excluded."""
    return analytics.top_brands_by_count(_silver(spark, root))


def category_discount(spark: SparkSession, root: str) -> DataFrame:
    """Mean discount and selling price per raw category, rounded to two places, highest discount first."""
    return analytics.category_discount(analytics.silver_view(_silver(spark, root)))


def price_vs_discount(spark: SparkSession, root: str) -> DataFrame:
    """Mean list and selling price and rounded mean discount per raw (category, brand) pair."""
    return analytics.price_vs_discount(analytics.silver_view(_silver(spark, root)))


def brand_performance(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen best-rated brands of the gold brand view, with no minimum product count."""
    gold = analytics.gold_brand_view(layers.brand_summary(_silver(spark, root), NOW))
    return analytics.brand_performance(gold)


def out_of_stock_rate(spark: SparkSession, root: str) -> DataFrame:
    """Percentage of silver rows out of stock per raw category, highest first."""
    return analytics.out_of_stock_rate(_silver(spark, root))


def top_brands_by_price(spark: SparkSession, root: str) -> DataFrame:
    """The ten raw brands (NULL included) with the highest mean selling price."""
    return analytics.top_brands_by_price(_silver(spark, root))


def category_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Products and brand rows per normalised category from the brand-by-category gold, largest first."""
    pair = layers.brand_category_summary(_silver(spark, root), NOW)
    return analytics.category_distribution(pair)


# ---------------------------------------------------------------------------
# Daily snapshots: one bronze snapshot per run date from the files landed for it.
# ---------------------------------------------------------------------------


def _daily_bronze(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return layers.daily_bronze(read_crawl_records(spark, root), read_landing_batches(spark, root))


def _daily_silver(spark: SparkSession, root: str) -> DataFrame:
    return layers.to_silver(_daily_bronze(spark, root), NOW)


def _written_daily_bronze(spark: SparkSession, root: str, name: str) -> tuple[str, DataFrame]:
    path = f"{run_dir(spark, name)}/bronze"
    sinks.write_snapshot(_daily_bronze(spark, root), path)
    return path, read_layer(spark, path)


def bronze_daily_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Every run date's bronze snapshot, written partitioned by date and read back."""
    use_utc(spark)
    path = f"{run_dir(spark, 'bronze_daily_snapshots')}/bronze"
    crawl, landing = read_crawl_records(spark, root), read_landing_batches(spark, root)
    incremental.update_daily_snapshots(spark, crawl, landing, path)
    return read_layer(spark, path)


def silver_for_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Silver of the latest run date's snapshot only, from the files landed for that date."""
    use_utc(spark)
    landing = read_landing_batches(spark, root)
    latest = landing.agg(F.max("run_date")).first()[0]
    files = landing.where(F.col("run_date") == latest)
    path = f"{run_dir(spark, 'silver_for_snapshot')}/bronze"
    sinks.write_snapshot(layers.daily_bronze(read_crawl_records(spark, root), files), path)
    return layers.to_silver(read_layer(spark, path, latest), NOW)


def snapshot_gold_brand(spark: SparkSession, root: str) -> DataFrame:
    """Brand KPIs over all daily snapshots: a product counts once per date it appears."""
    return layers.brand_summary(_daily_silver(spark, root), NOW)


def daily_brand_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Brand KPIs per snapshot date, written partitioned by date and read back."""
    out = snapshots.daily_brand_kpis(_daily_silver(spark, root))
    path = f"{run_dir(spark, 'daily_brand_kpis')}/daily_brand_kpis"
    sinks.write_snapshot(out, path)
    return read_layer(spark, path).select(*snapshots.DAILY_BRAND_COLUMNS)


def daily_category_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Category KPIs per snapshot date, written partitioned by date and read back."""
    out = snapshots.daily_category_kpis(_daily_silver(spark, root))
    path = f"{run_dir(spark, 'daily_category_kpis')}/daily_category_kpis"
    sinks.write_snapshot(out, path)
    return read_layer(spark, path).select(
        "ingestion_date", "category_norm", "total_products", "avg_selling_price", "avg_rating",
        "avg_discount_ratio",
    )


def daily_out_of_stock_rate(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-stock percentage per normalised category and snapshot date."""
    return snapshots.daily_out_of_stock_rate(_daily_silver(spark, root))


def daily_quality_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The bronze suite per snapshot date; appends one pass metric per date."""
    results = snapshots.daily_quality(_daily_bronze(spark, root))
    path = f"{run_dir(spark, 'daily_quality_metrics')}"
    results.write.mode("overwrite").parquet(f"{path}/results")
    written = spark.read.parquet(f"{path}/results")
    sinks.write_append(snapshots.daily_pass_metrics(written, NOW), f"{path}/metrics")
    return written


def batch_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: rows, missing keys, bad prices, bad ratings and a pass flag.

    The first thousand files are checked in one run and the others in the next.
    """
    use_utc(spark)
    path = f"{run_dir(spark, 'batch_quality_checks')}/results"
    crawl, landing = read_crawl_records(spark, root), read_landing_batches(spark, root)
    incremental.check_landed_files(spark, crawl, landing, path, max_steps=1)
    incremental.check_landed_files(spark, crawl, landing, path)
    return spark.read.parquet(path)


def duplicate_record_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: records, exact repeats, and whether it re-delivers an earlier file."""
    return snapshots.duplicate_records(read_crawl_records(spark, root), read_landing_batches(spark, root))


def ingest_row_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per run date: raw records, NULL-pid records, distinct pids and bronze rows kept."""
    crawl, landing = read_crawl_records(spark, root), read_landing_batches(spark, root)
    return snapshots.ingest_reconciliation(crawl, landing, _daily_bronze(spark, root))


def stock_status_changes(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot dates on which a product's stock flag changed from its previous appearance."""
    return snapshots.stock_changes(_daily_bronze(spark, root))


def price_history(spark: SparkSession, root: str) -> DataFrame:
    """Selling-price versions per product, kept as a table that later runs extend.

    This run extends an empty history table with every landed file; a later
    run naming its new files recomputes only their products, from the earliest
    new record on (:func:`strata.plans.snapshots.extend_price_history`).
    """
    use_utc(spark)
    crawl = read_crawl_records(spark, root)
    path = f"{run_dir(spark, 'price_history')}/price_history"
    snapshots.extend_price_history(spark, crawl, crawl.select("batch_id").distinct(), path, buckets=16)
    return spark.read.parquet(path).select("pid", "valid_from", "valid_to", "selling_price_num", "records")


def brand_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per normalised brand and day: products whose selling price changed, from the price history."""
    use_utc(spark)
    crawl = read_crawl_records(spark, root)
    return snapshots.brand_price_changes(crawl, snapshots.price_versions(crawl))


def current_products_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Current product table upserted from the daily snapshots in date order.

    The earlier half of the snapshot dates is merged first, then the rest,
    then the latest date again (which changes nothing).
    """
    path, bronze = _written_daily_bronze(spark, root, "current_products_upsert")
    table = path.rsplit("/", 1)[0] + "/current"
    dates = [r[0] for r in bronze.select("ingestion_date").distinct().orderBy("ingestion_date").collect()]
    half = len(dates) // 2
    for number, group in enumerate((dates[:half], dates[half:], dates[-1:])):
        rows = bronze.where(F.col("ingestion_date").isin(group))
        snapshots.upsert_current(snapshots.current_products(rows), table, number, buckets=16)
    return snapshots.read_current(spark, table)


def product_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """What each daily snapshot added or changed in the current product table.

    The earlier half of the dates makes the feed, the others extend it.
    """
    _, bronze = _written_daily_bronze(spark, root, "product_change_feed")
    releases = Releases(spark, run_dir(spark, "product_change_feed"))
    dates = sorted(r[0] for r in bronze.select("ingestion_date").distinct().collect())
    for group in (dates[: len(dates) // 2], dates):
        change_feed.extend_change_feed(releases, bronze, group)
    return change_feed.read_change_feed(releases)


def gold_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Daily product snapshots as facts with product, brand, category and seller dimensions, read through them."""
    _, bronze = _written_daily_bronze(spark, root, "gold_star_schema")
    releases = Releases(spark, run_dir(spark, "gold_star_schema"))
    star_schema.build_star_schema(releases, layers.to_silver(bronze, NOW), snapshots.current_products(bronze))
    return star_schema.read_star(releases)


def suspect_prices(spark: SparkSession, root: str) -> DataFrame:
    """Prices far from the product's usual price, written to a quarantine dataset and read back."""
    path = f"{run_dir(spark, 'suspect_prices')}/quarantine"
    suspects.suspect_prices(read_crawl_records(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def seller_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per seller and week: the share of its products whose selling price changed."""
    use_utc(spark)
    return price_reports.seller_price_changes(read_crawl_records(spark, root))


def discount_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every advertised discount against the product's lowest price of the 30 days before."""
    use_utc(spark)
    shared_dir(spark)
    return price_reports.discount_audit(read_crawl_records(spark, root))


def category_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Weekly price index per category that follows the same products from week to week."""
    use_utc(spark)
    return price_reports.category_price_index(read_crawl_records(spark, root))


def product_master(spark: SparkSession, root: str) -> DataFrame:
    """One master record per real product; records without any product key go to a quarantine dataset."""
    use_utc(spark)
    crawl = read_crawl_records(spark, root)
    base = run_dir(spark, "product_master")
    master.without_key(crawl).write.parquet(f"{base}/quarantine")
    master.product_master(crawl).write.parquet(f"{base}/products")
    return spark.read.parquet(f"{base}/products")


def restate_prices(spark: SparkSession, root: str) -> DataFrame:
    """The stored daily layers with prices read by their first number; returns the effect per brand."""
    use_utc(spark)
    releases = Releases(spark, run_dir(spark, "restate_prices"))
    releases.write(_daily_bronze(spark, root), "bronze", "daily", dated=True)
    bronze = releases.written("bronze", "daily")
    if not bronze:  # no file has landed
        return restatement.restatement_effect(_daily_silver(spark, root))
    releases.write(layers.to_silver(releases.read_folders("bronze", bronze), NOW), "silver", "daily", dated=True)
    silver = releases.read_folders("silver", bronze)
    releases.write(layers.brand_summary(silver, NOW), "gold_brand_summary", "daily")
    stored = {"bronze": bronze, "silver": bronze, "gold_brand_summary": {None: "daily"}}
    releases.publish(stored, since=releases.release())
    return restatement.restate_prices(releases, "restated")


def repair_garbled_text(spark: SparkSession, root: str) -> DataFrame:
    """Crawl records with text mended that was read in the wrong encoding, written as input for bronze."""
    crawl = read_crawl_records(spark, root)
    mended = crawl.select("*", *[repair_garbled(c).alias(f"{c}__mended") for c in schemas.RAW_COLUMNS])
    changed = [(~F.col(c).eqNullSafe(F.col(f"{c}__mended"))).cast("int") for c in schemas.RAW_COLUMNS]
    path = f"{run_dir(spark, 'repair_garbled_text')}/crawl_records"
    mended.select(
        *[F.col(f"{c}__mended").alias(c) for c in schemas.RAW_COLUMNS],
        "batch_id",
        reduce(lambda a, b: a + b, changed).alias("repaired_cells"),
    ).write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# Quality suite and reports.
# ---------------------------------------------------------------------------

CHECK_COLUMNS = checks.CHECK_COLUMNS


def _bronze_checks(spark: SparkSession, root: str) -> DataFrame:
    return checks.bronze_checks(_bronze(spark, root))


def bronze_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """The four bronze rules with observed counts; publishes the report and pass metric.

    The returned rows are the evaluation that was published.  Failing the job
    on a FAIL verdict is the gate's role (:func:`strata.plans.refresh.refresh`
    with ``gate=True``).
    """
    base = run_dir(spark, "bronze_quality_checks")
    results = _bronze_checks(spark, root)
    results.write.mode("overwrite").parquet(f"{base}/results")
    frozen = spark.read.parquet(f"{base}/results")
    quality.write_report(quality.render_report(frozen), f"{base}/report")
    sinks.write_append(quality.pass_metric(frozen, NOW), f"{base}/metrics")
    return frozen.select(*CHECK_COLUMNS)


def raw_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """The four rules on typed raw records before deduplication (true counts)."""
    use_utc(spark)
    return checks.raw_checks(read_crawl_records(spark, root), AS_OF)


def bronze_violating_rows(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows breaking a row rule, one row per broken rule; writes quarantine and clean sets."""
    bronze = _bronze(spark, root)
    base = run_dir(spark, "bronze_violating_rows")
    checks.violations(bronze).write.mode("overwrite").parquet(f"{base}/quarantine")
    checks.clean_rows(bronze).write.mode("overwrite").parquet(f"{base}/clean")
    return spark.read.parquet(f"{base}/quarantine")


def dq_report_html(spark: SparkSession, root: str) -> DataFrame:
    """The HTML verdict report, written as one text file (replacing the last) and read back."""
    report = quality.render_report(_bronze_checks(spark, root))
    path = f"{run_dir(spark, 'dq_report_html')}/report"
    quality.write_report(report, path)
    return spark.read.text(path, wholetext=True).withColumnRenamed("value", "html")


def dq_pass_metric(spark: SparkSession, root: str) -> DataFrame:
    """The BronzeDQPass metric row, appended to the metric history and read back."""
    metric = quality.pass_metric(_bronze_checks(spark, root), NOW)
    path = f"{run_dir(spark, 'dq_pass_metric')}/metrics"
    sinks.write_append(metric, path)
    return spark.read.parquet(path)


def product_attributes(spark: SparkSession, root: str) -> DataFrame:
    """One row per product and parsed attribute."""
    return reports.product_attributes(_silver(spark, root))


def attribute_key_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per attribute key: products carrying it, distinct values and NULL values."""
    return reports.attribute_key_counts(reports.product_attributes(_silver(spark, root)))


def brand_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Raw brand spellings per normalised brand, with the most common spelling."""
    return reports.brand_spelling_variants(read_crawl_records(spark, root))


def parse_failure_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per parsed raw column: non-blank values and those the lenient parsers turn into NULL."""
    use_utc(spark)
    return reports.parse_failure_profile(read_crawl_records(spark, root))


def approx_distinct_products_per_brand(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct products per normalised brand over the whole crawl history."""
    return reports.approx_distinct_products_per_brand(read_crawl_records(spark, root))


def attribute_coverage_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Share of each category's products carrying each attribute key, to find gaps in product details."""
    return reports.attribute_coverage_by_category(_silver(spark, root))


def seller_summary(spark: SparkSession, root: str) -> DataFrame:
    """KPIs per seller, to rank sellers the way brands are ranked."""
    return reports.seller_summary(_silver(spark, root))


def category_price_bands(spark: SparkSession, root: str) -> DataFrame:
    """Products and discount per normalised category and 500-wide list-price band."""
    return reports.category_price_bands(_silver(spark, root))


def approx_price_quantiles_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of selling price per normalised category."""
    return reports.approx_price_quantiles_by_category(_silver(spark, root))


# ---------------------------------------------------------------------------
# Uploaded CSV exports.
# ---------------------------------------------------------------------------


def export_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every export record as string cells, bound by its own file's header."""
    return exports.scan_exports(read_export_files(spark, root))


def export_header_map(spark: SparkSession, root: str) -> DataFrame:
    """Each export file's header fields with normalised names, known-column and collision flags."""
    return exports.header_map(read_export_files(spark, root))


def export_malformed_records(spark: SparkSession, root: str) -> DataFrame:
    """Records with the wrong field count, written to a quarantine dataset and read back."""
    bad = exports.malformed_records(read_export_files(spark, root))
    path = f"{run_dir(spark, 'export_malformed_records')}/quarantine"
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _exports_bronze(files: DataFrame) -> DataFrame:
    """Ties on crawl time and record id go to the later file, then the later record."""
    later = [F.col("file_id").desc(), F.col("record_no").desc()]
    return layers.to_bronze(exports.scan_exports(files), AS_OF, tie_break=later)


def export_to_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Bronze snapshot for the run date from all export records, written and read back."""
    use_utc(spark)
    path = f"{run_dir(spark, 'export_to_bronze')}/bronze"
    sinks.write_snapshot(_exports_bronze(read_export_files(spark, root)), path)
    return read_layer(spark, path, AS_OF)


def raw_folder_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze snapshot for the run date from a folder of raw CSV files; files that can't be read are reported.

    File names decide ties as file ids do elsewhere.  ``rejected`` beside the
    snapshot lists each file whose header names collide.
    """
    use_utc(spark)
    sound, rejected = exports.sound_files(exports.read_folder(spark, folder))
    base = run_dir(spark, "raw_folder_to_bronze")
    rejected.write.parquet(f"{base}/rejected")
    bronze = _exports_bronze(sound)
    sinks.write_snapshot(bronze, f"{base}/bronze")
    return spark.read.schema(bronze.schema).parquet(f"{base}/bronze").where(F.col("ingestion_date") == F.lit(AS_OF))


def upload_crawl_check(spark: SparkSession, root: str) -> DataFrame:
    """Every uploaded record compared with what the crawler had last seen of its product by then."""
    use_utc(spark)
    shared_dir(spark)
    uploads = exports.scan_exports(read_export_files(spark, root))
    return upload_check.upload_differences(uploads, read_crawl_records(spark, root))


def transcode_exports(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite each export as UTF-8 CSV with snake-case headers; return the files read back."""
    path = f"{run_dir(spark, 'transcode_exports')}/utf8"
    exports.transcode_files(read_export_files(spark, root), path)
    return exports.read_transcoded(spark, path)


def external_csv_table(spark: SparkSession, root: str) -> DataFrame:
    """Every record of the rewritten CSV files, read by name from external tables over them."""
    base = run_dir(spark, "external_csv_table")
    exports.transcode_files(read_export_files(spark, root), f"{base}/utf8")
    db = "csv_" + base.rsplit("-", 1)[-1]
    columns = [c for c in schemas.RAW_COLUMNS if c != "_id"]
    for _ in range(2):  # registering again changes nothing
        catalog.create_database(spark, db, f"{base}/_warehouse/{db}.db")
        table = catalog.register_csv_table(spark, db, "raw_csv", f"{base}/utf8", columns)
    return spark.table(table)


# ---------------------------------------------------------------------------
# Full refresh, quality gate, resume and catalogue registration.
# ---------------------------------------------------------------------------


def _gold_brand_rows(result: refresh.RefreshResult) -> DataFrame:
    return result.read("gold_brand_summary").select(*schemas.GOLD_BRAND_COLUMNS)


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Raw to gold for the run date on a fresh layer root; returns the gold brand rows."""
    use_utc(spark)
    result = refresh.refresh(spark, read_crawl_records(spark, root), run_dir(spark, "full_refresh"), AS_OF, NOW)
    return _gold_brand_rows(result)


def gated_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh gated by the bronze quality suite; returns the check rows it evaluated.

    On a failing suite the report and a 0.0 pass metric are published and the
    run stops before silver; the check rows are still returned.
    """
    use_utc(spark)
    base = run_dir(spark, "gated_refresh")
    try:
        result = refresh.refresh(spark, read_crawl_records(spark, root), base, AS_OF, NOW, gate=True)
        checked = result.checks
    except quality.QualityGateError as failed:
        checked = failed.results
    return checked.select(*CHECK_COLUMNS)


def refresh_resume(spark: SparkSession, root: str) -> DataFrame:
    """A refresh interrupted after silver and again after the first gold dataset, then resumed."""
    use_utc(spark)
    base = run_dir(spark, "refresh_resume")
    raw = read_crawl_records(spark, root)
    for stop in ("silver", "gold_brand_summary"):
        try:
            refresh.refresh(spark, raw, base, AS_OF, NOW, stop_after=stop)
        except refresh.RefreshStopped:
            pass
    result = refresh.refresh(spark, raw, base, AS_OF)
    return _gold_brand_rows(result)


def rollback_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Two refreshes, the second of them undone; returns the gold brand rows that stand then.

    The first has the records of run dates up to 15 April 2024, the second all.
    """
    use_utc(spark)
    base = run_dir(spark, "rollback_refresh")
    crawl, landing = read_crawl_records(spark, root), read_landing_batches(spark, root)
    early = landing.where(F.col("run_date") <= F.lit(dt.date(2024, 4, 15))).select("batch_id")
    day = dt.timedelta(days=1)
    refresh.refresh(spark, crawl.join(early, "batch_id", "left_semi"), base, AS_OF - day, NOW - day)
    result = refresh.refresh(spark, crawl, base, AS_OF, NOW)
    before = result.releases.undo()
    return result.releases.read("gold_brand_summary", before).select(*schemas.GOLD_BRAND_COLUMNS)


def _refreshed_layers(spark: SparkSession, root: str, name: str) -> refresh.RefreshResult:
    use_utc(spark)
    return refresh.refresh(spark, read_crawl_records(spark, root), run_dir(spark, name), AS_OF, NOW)


def layer_consistency_audit(spark: SparkSession, root: str) -> DataFrame:
    """Whether the bronze, silver and gold datasets that a refresh has stored agree, a row for each check."""
    result = _refreshed_layers(spark, root, "layer_consistency_audit")
    return checks.layer_consistency(
        result.read("bronze"), result.read("silver"), {name: result.read(name) for name in refresh.GOLD_DATASETS}
    )


def register_layer_tables(spark: SparkSession, root: str) -> DataFrame:
    """Register raw, bronze, silver and gold in one database (twice, to show idempotence); count by name."""
    releases = _refreshed_layers(spark, root, "register_layer_tables").releases
    db = "lakehouse_" + releases.root.rsplit("-", 1)[-1]
    tables = {}
    for _ in range(2):
        catalog.create_database(spark, db, f"{releases.root}/_warehouse/{db}.db")
        raw = catalog.register_parquet_table(spark, db, "raw_data", table_path(root, "crawl_records"))
        tables = {"raw_data": raw, **catalog.register_release(spark, db, releases)}
    return catalog.table_counts(spark, tables)


def discover_layer_schemas(spark: SparkSession, root: str) -> DataFrame:
    """Find every dataset that a refresh has left, register it, and list its columns."""
    releases = _refreshed_layers(spark, root, "discover_layer_schemas").releases
    db = "discovered_" + releases.root.rsplit("-", 1)[-1]
    catalog.create_database(spark, db, f"{releases.root}/_warehouse/{db}.db")
    tables = catalog.register_release(spark, db, releases)
    return reduce(DataFrame.unionByName, [catalog.describe_table(spark, full, name) for name, full in tables.items()])


# ---------------------------------------------------------------------------
# Incremental maintenance.
# ---------------------------------------------------------------------------


def bronze_incremental_restart(spark: SparkSession, root: str) -> DataFrame:
    """File-by-file bronze ingest, stopped twice and restarted; returns the final bronze."""
    use_utc(spark)
    crawl, landing = read_crawl_records(spark, root), read_landing_batches(spark, root)
    base = run_dir(spark, "bronze_incremental_restart")
    bronze, progress = f"{base}/bronze", f"{base}/_progress"
    incremental.ingest_landed_files(spark, crawl, landing, bronze, progress, max_files=2)
    incremental.ingest_landed_files(spark, crawl, landing, bronze, progress, max_files=3)
    incremental.ingest_landed_files(spark, crawl, landing, bronze, progress)
    return read_layer(spark, bronze).select(*schemas.BRONZE_COLUMNS)


def silver_all_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Date-partitioned silver over all daily snapshots, built in two incremental passes."""
    path, _ = _written_daily_bronze(spark, root, "silver_all_snapshots")
    silver = path.rsplit("/", 1)[0] + "/silver"
    incremental.update_silver(spark, path, silver, NOW)
    incremental.update_silver(spark, path, silver, NOW)
    return read_layer(spark, silver).select(*schemas.SILVER_COLUMNS)


def incremental_gold_brand(spark: SparkSession, root: str) -> DataFrame:
    """Brand KPIs kept current by folding each snapshot date into a running state."""
    path, _ = _written_daily_bronze(spark, root, "incremental_gold_brand")
    base = path.rsplit("/", 1)[0]
    silver, state, gold = f"{base}/silver", f"{base}/brand_state", f"{base}/brand_summary"
    incremental.update_silver(spark, path, silver, NOW)
    incremental.update_brand_summary(spark, silver, state, gold, NOW)
    return spark.read.parquet(gold)


def compact_layer(spark: SparkSession, root: str) -> DataFrame:
    """The daily bronze layer, its dates with more than four files rewritten into four at most."""
    releases = Releases(spark, run_dir(spark, "compact_layer"))
    releases.write(_daily_bronze(spark, root), "bronze", "daily", dated=True)
    releases.publish({"bronze": releases.written("bronze", "daily")}, since=releases.release())
    releases.compact("bronze", "compacted", max_files=4)
    return releases.read("bronze").select(*schemas.BRONZE_COLUMNS)


# ---------------------------------------------------------------------------
# Streaming.
# ---------------------------------------------------------------------------


def _crawl_stream(spark: SparkSession, root: str) -> DataFrame:
    schema = read_crawl_records(spark, root).schema
    return crawl_stream.read_crawl_stream(spark, table_glob(root, "crawl_records"), schema, 1)


def stream_crawl_volume(spark: SparkSession, root: str) -> DataFrame:
    """Crawl volume per day and category from the crawl records read as a stream (run, then restarted)."""
    use_utc(spark)
    base = run_dir(spark, "stream_crawl_volume")
    for _ in range(2):
        crawl_stream.start_crawl_volume(_crawl_stream(spark, root), base, f"{base}/_checkpoint").awaitTermination()
    return crawl_stream.read_crawl_volume(spark, base)


def stream_current_products(spark: SparkSession, root: str) -> DataFrame:
    """The current product table kept by a stream over the crawl records (run, then restarted)."""
    use_utc(spark)
    base = run_dir(spark, "stream_current_products")
    landing = read_landing_batches(spark, root)
    for _ in range(2):
        crawl_stream.start_current_products(
            _crawl_stream(spark, root), landing, f"{base}/current", f"{base}/_checkpoint"
        ).awaitTermination()
    return crawl_stream.read_current_products(spark, f"{base}/current")
