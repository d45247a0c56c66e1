"""Layer jobs and analytic queries against their reference SQL, on real and odd tables."""

import os

import pytest

from strata import jobs
from strata.plans import analytics, layers
from tests.oracle import assert_same

CASES = [
    ("raw_to_bronze", layers.BRONZE_SQL, False),
    ("silver_to_gold", layers.GOLD_LEVELS_SQL, False),
    ("gold_brand_summary", layers.GOLD_BRAND_SUMMARY_SQL, False),
    ("gold_category_summary", layers.GOLD_CATEGORY_SUMMARY_SQL, False),
    ("gold_brand_category_summary", layers.GOLD_BRAND_CATEGORY_SUMMARY_SQL, False),
    ("bronze_view", analytics.BRONZE_VIEW_SQL, False),
    ("silver_view", analytics.SILVER_VIEW_SQL, False),
    ("gold_brand_view", analytics.GOLD_BRAND_VIEW_SQL, False),
    ("top_brands_by_count", analytics.TOP_BRANDS_BY_COUNT_SQL, True),
    ("category_discount", analytics.CATEGORY_DISCOUNT_SQL, True),
    ("price_vs_discount", analytics.PRICE_VS_DISCOUNT_SQL, False),
    ("brand_performance", analytics.BRAND_PERFORMANCE_SQL, True),
    ("out_of_stock_rate", analytics.OUT_OF_STOCK_RATE_SQL, True),
    ("top_brands_by_price", analytics.TOP_BRANDS_BY_PRICE_SQL, True),
    ("category_distribution", analytics.CATEGORY_DISTRIBUTION_SQL, True),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, name, sql, ordered):
    root = os.path.join(data_root, scale)
    assert_same(getattr(jobs, name)(spark, root), root, sql, ordered)
