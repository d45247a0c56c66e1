"""Restating stored prices after a correction of how price texts are read.

The layers keep the text of every price beside its number, so the history can
be read again without the landed files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import discount_ratio, first_price, is_discounted
from strata.plans import layers
from strata.plans.layers import DAILY_SILVER_SQL
from strata.sources.releases import Releases

PRICES = ["actual_price", "selling_price"]

#: How each gold dataset follows from silver, and its keys.
_GOLD = {
    "gold_brand_summary": (layers.brand_summary, ["brand_norm"]),
    "gold_category_summary": (layers.category_summary, ["category_norm"]),
    "gold_brand_category_summary": (layers.brand_category_summary, ["brand_norm", "category_norm"]),
}


def restated(rows: DataFrame, read_price: Callable[[str], Column] = first_price) -> DataFrame:
    """Bronze or silver rows with both price numbers, and what silver derives from them, worked out again."""
    again = rows.withColumns({f"{c}_num": read_price(c) for c in PRICES})
    if "discount_ratio" not in rows.columns:
        return again
    again = again.withColumn("discount_ratio", discount_ratio("actual_price_num", "selling_price_num"))
    return again.withColumn("is_discounted", is_discounted("discount_ratio"))


def _changed(read_price: Callable[[str], Column]) -> Column:
    actual, selling = (~F.col(f"{c}_num").eqNullSafe(read_price(c)) for c in PRICES)
    return actual | selling


def restatement_effect(silver: DataFrame, read_price: Callable[[str], Column] = first_price) -> DataFrame:
    """Per normalised brand: silver rows, those whose prices change, and mean price and discount before and after."""
    ratio = discount_ratio(*[read_price(c) for c in PRICES])
    return silver.groupBy("brand_norm").agg(
        F.count("*").alias("snapshot_rows"),
        F.count_if(_changed(read_price)).alias("restated_rows"),
        F.avg("selling_price_num").alias("old_avg_selling_price"),
        F.avg(read_price("selling_price")).alias("new_avg_selling_price"),
        F.avg("discount_ratio").alias("old_avg_discount_ratio"),
        F.avg(ratio).alias("new_avg_discount_ratio"),
    )


def restate_prices(
    releases: Releases, version: str, read_price: Callable[[str], Column] = first_price
) -> DataFrame:
    """Restate bronze, silver and the gold summaries of the latest release; returns the effect per brand.

    Only folders with a changed row are written anew, under ``version``, and
    one release then replaces them together, so that no reader sees old and new
    prices mixed.  Where nothing changes, nothing is published.  Run times
    stay as they were.
    """
    before = releases.release()
    datasets = dict(before.datasets)
    for layer in ("bronze", "silver"):
        rows, folders = releases.read(layer, before), datasets.get(layer, {})
        if rows is None:
            continue
        dated = None not in folders
        changed = rows.where(_changed(read_price))
        days = [row[0] for row in changed.select("ingestion_date").distinct().collect()]
        if days:
            again = {day: folders[day] for day in days} if dated else folders
            releases.write(restated(releases.read_folders(layer, again), read_price), layer, version, dated)
            datasets[layer] = {**folders, **dict.fromkeys(again, version)}

    silver = releases.read_folders("silver", datasets.get("silver", {}))
    if datasets.get("silver") != before.datasets.get("silver"):
        for name, (summarise, keys) in _GOLD.items():
            stored = releases.read(name, before)
            if stored is not None:
                new = summarise(silver).drop("etl_updated_ts").alias("new")
                same = [F.col(f"new.{k}").eqNullSafe(F.col(f"old.{k}")) for k in keys]
                times = stored.select(*keys, "etl_updated_ts").alias("old")
                kept = [F.col("old.etl_updated_ts") if c == "etl_updated_ts" else F.col(f"new.{c}") for c in stored.columns]
                releases.write(new.join(times, same).select(*kept), name, version)
                datasets[name] = {None: version}
    if datasets != before.datasets:
        releases.publish(datasets, since=before)
    return restatement_effect(releases.read("silver", before), read_price)


# Reference SQL (DuckDB dialect) over the landed tables.
def _first_price_sql(c: str) -> str:
    return rf"TRY_CAST(replace(regexp_extract({c}, '[0-9][0-9,]*(\.[0-9]+)?'), ',', '') AS DOUBLE)"


RESTATEMENT_SQL = f"""
WITH s AS (
  SELECT *, {_first_price_sql('actual_price')} AS actual, {_first_price_sql('selling_price')} AS selling
  FROM ({DAILY_SILVER_SQL}) t
)
SELECT brand_norm, count(*) AS snapshot_rows,
  count(*) FILTER (actual IS DISTINCT FROM actual_price_num OR selling IS DISTINCT FROM selling_price_num)
    AS restated_rows,
  avg(selling_price_num) AS old_avg_selling_price, avg(selling) AS new_avg_selling_price,
  avg(discount_ratio) AS old_avg_discount_ratio,
  avg(CASE WHEN actual <> 0 THEN (actual - selling) / actual END) AS new_avg_discount_ratio
FROM s GROUP BY brand_norm
"""
