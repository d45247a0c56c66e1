"""A star schema over silver: four dimensions around a fact table of daily product snapshots.

A member gets its key once.  New members are numbered where they are, each
partition in a range of its own above all earlier keys, so no global sort is
needed and stored facts stay valid as dimensions grow.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import shared_dir
from strata.sources.releases import Releases

#: Each dimension's key, and the silver column whose values are its members.
DIMENSIONS = {
    "product": ("product_key", "pid"),
    "brand": ("brand_key", "brand_norm"),
    "category": ("category_key", "category_norm"),
    "seller": ("seller_key", "seller"),
}
MEASURES = ["actual_price_num", "selling_price_num", "discount_ratio", "average_rating_num", "out_of_stock_bool"]
STAR_COLUMNS = [
    "ingestion_date", *[key for key, _ in DIMENSIONS.values()],
    "pid", "title", "brand_norm", "category_norm", "seller", *MEASURES,
]


def number_members(members: DataFrame, member: str, key: str, stored: DataFrame | None = None) -> DataFrame:
    """(key, member) for every distinct member, NULL being one; those in ``stored`` keep their keys.

    Keys depend on how rows are spread, so checkpoint or write the result before using it.
    """
    found, start = members.select(member).distinct(), 0
    if stored is not None:
        known = stored.select(F.col(member).alias("known"))
        found = found.join(known, F.col(member).eqNullSafe(F.col("known")), "left_anti")
        start = (stored.agg(F.max(key)).first()[0] or 0) + 1
    new = found.select((F.monotonically_increasing_id() + F.lit(start)).alias(key), member)
    return new if stored is None else stored.select(key, member).unionByName(new)


def _with_key(facts: DataFrame, dimension: DataFrame, member: str, key: str) -> DataFrame:
    """Replace a member by its key; NULL finds the NULL member."""
    members = dimension.select(key, F.col(member).alias("known"))
    return facts.join(members, F.col(member).eqNullSafe(F.col("known"))).drop("known", member)


def build_star_schema(releases: Releases, silver: DataFrame, products: DataFrame) -> None:
    """Write the dimensions and the fact table from silver, and publish them together.

    ``products`` gives each product's current title.
    """
    before, run = releases.release(), uuid.uuid4().hex[:12]
    shared_dir(releases.spark)  # registers the folder that checkpoint() writes to
    facts = silver.select("ingestion_date", *[member for _, member in DIMENSIONS.values()], *MEASURES)
    for name, (key, member) in DIMENSIONS.items():
        dimension = number_members(silver, member, key, releases.read(name, before)).checkpoint()
        if name == "product":
            dimension = dimension.join(products.select("pid", "title"), "pid", "left")
        releases.write(dimension, name, run)
        facts = _with_key(facts, releases.read_folders(name, {None: run}), member, key)
    releases.write(facts, "fact", run)
    releases.publish({name: {None: run} for name in [*DIMENSIONS, "fact"]}, since=before)


def read_star(releases: Releases) -> DataFrame:
    """Every fact row with its keys and what the dimensions hold for them."""
    release = releases.release()
    rows = releases.read("fact", release)
    for name, (key, _) in DIMENSIONS.items():
        rows = rows.join(releases.read(name, release), key)
    return rows.select(*STAR_COLUMNS)


def _star_rows_sql() -> str:
    """The fact rows without their keys (DuckDB dialect)."""
    from strata.plans.layers import DAILY_SILVER_SQL
    from strata.plans.snapshots import CURRENT_PRODUCTS_SQL

    return f"""
SELECT s.ingestion_date, s.pid, p.title, s.brand_norm, s.category_norm, s.seller,
  {', '.join(f's.{m}' for m in MEASURES)}
FROM ({DAILY_SILVER_SQL}) s LEFT JOIN ({CURRENT_PRODUCTS_SQL}) p ON s.pid = p.pid
"""


STAR_ROWS_SQL = _star_rows_sql()
