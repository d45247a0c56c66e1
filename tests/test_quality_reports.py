"""Quality suite and catalogue reports against reference SQL or exact brute-force answers."""

import math
import os

import pytest

from strata import jobs
from strata.plans import checks, reports
from tests.oracle import assert_same, duck

CASES = [
    ("bronze_quality_checks", checks.BRONZE_QUALITY_CHECKS_SQL),
    ("raw_quality_checks", checks.RAW_QUALITY_CHECKS_SQL),
    ("bronze_violating_rows", checks.BRONZE_VIOLATING_ROWS_SQL),
    ("dq_pass_metric", checks.DQ_PASS_METRIC_SQL),
    ("brand_spelling_variants", reports.BRAND_SPELLING_VARIANTS_SQL),
    ("seller_summary", reports.SELLER_SUMMARY_SQL),
    ("category_price_bands", reports.CATEGORY_PRICE_BANDS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, name, sql):
    root = os.path.join(data_root, scale)
    assert_same(getattr(jobs, name)(spark, root), root, sql)


def test_report_lists_checks_in_order(spark, data_root):
    html = jobs.dq_report_html(spark, os.path.join(data_root, "sf0.01")).first()["html"]
    assert "Bronze DQ Report" in html and "FAIL" in html and "red" in html
    names = ["row_count_min_100", "no_null_pid", "positive_prices", "rating_range_0_5"]
    positions = [html.index(n) for n in names]
    assert positions == sorted(positions)
    assert html.count("<tr><td>") == 4


def test_approx_distinct_within_bounds(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    got = {r[0]: r[1] for r in jobs.approx_distinct_products_per_brand(spark, root).collect()}
    exact = dict(duck(root).execute(reports.EXACT_DISTINCT_PRODUCTS_PER_BRAND_SQL).fetchall())
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.1 * v, (k, got[k], v)


def test_price_quantiles_rank_error(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    silver = jobs.silver_view(spark, root)
    values = {}
    for cat, price in (
        jobs._silver(spark, root).select("category_norm", "selling_price_num").collect()
    ):
        if price is not None:
            values.setdefault(cat, []).append(price)
    rows = jobs.approx_price_quantiles_by_category(spark, root).collect()
    assert silver is not None and len(rows) == len(values)
    for cat, p50, p90, n in rows:
        vals = sorted(values[cat])
        assert n == len(vals)
        for q, got in ((0.5, p50), (0.9, p90)):
            want_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(r - want_rank) for r in ranks) <= 0.01 * n + 1e-9


def test_parse_failure_profile_counts(spark, data_root):
    root = os.path.join(data_root, "odd")
    prof = {r[0]: (r[1], r[2]) for r in jobs.parse_failure_profile(spark, root).collect()}
    assert list(prof) == [
        "actual_price", "selling_price", "average_rating", "discount", "crawled_at", "product_details",
    ]
    con = duck(root)
    for col in ["actual_price", "selling_price", "average_rating", "discount"]:
        nb, un = con.execute(
            f"SELECT count(*), count(CASE WHEN TRY_CAST(NULLIF(regexp_replace({col}, '[^0-9.]', '', 'g'), '')"
            f" AS DOUBLE) IS NULL THEN 1 END) FROM crawl_records WHERE length(trim({col}, ' ')) > 0"
        ).fetchone()
        assert prof[col] == (nb, un), col


def test_attribute_counts_agree_with_attributes(spark, data_root):
    root = os.path.join(data_root, "odd")
    attrs = jobs.product_attributes(spark, root).collect()
    counts = {r[0]: r[1:] for r in jobs.attribute_key_counts(spark, root).collect()}
    want = {}
    for _, k, v in attrs:
        n, vals, nulls = want.get(k, (0, set(), 0))
        want[k] = (n + 1, vals | ({v} if v is not None else set()), nulls + (v is None))
    assert {k: (n, len(vals), nulls) for k, (n, vals, nulls) in want.items()} == counts


def test_attribute_coverage_matches_attributes(spark, data_root):
    root = os.path.join(data_root, "odd")
    silver = jobs._silver(spark, root).select("category_norm", "details_map").collect()
    products, with_key = {}, {}
    for cat, attrs in silver:
        products[cat] = products.get(cat, 0) + 1
        for k in (attrs or {}):
            with_key[(cat, k)] = with_key.get((cat, k), 0) + 1
    got = {(r.category_norm, r.attr_key): (r.with_key, r.products, r.coverage)
           for r in jobs.attribute_coverage_by_category(spark, root).collect()}
    assert set(got) == set(with_key)
    for (cat, k), n in with_key.items():
        assert got[(cat, k)][:2] == (n, products[cat])
        assert math.isclose(got[(cat, k)][2], n / products[cat])
