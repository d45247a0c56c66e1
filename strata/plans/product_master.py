"""One master record per real product, from records whose keys are misspelt or missing."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import blank_to_null
from strata.plans.layers import TYPED_RAW_SQL, type_raw

TEXTS = ["title", "brand", "category", "sub_category", "seller"]
VALUES = ["actual_price_num", "selling_price_num", "average_rating_num", "out_of_stock_bool"]

#: The first parameter named pid in an address's query.
PID_PARAMETER = r"^[^?#]*\?(?:[^#]*?&)??pid=([^&#]*)"


def _key(text: Column) -> Column:
    """A product key without outer spaces, a-z in upper case; NULL if nothing is left."""
    return blank_to_null(F.translate(F.trim(text), ascii_lowercase, ascii_uppercase))


def identified(crawl: DataFrame) -> DataFrame:
    """Crawl records with ``product_id``, from pid or else the page's address; ``recovered`` tells the latter."""
    own = _key(F.col("pid"))
    return crawl.withColumns(
        {
            "product_id": F.coalesce(own, _key(F.regexp_extract("url", PID_PARAMETER, 1))),
            "recovered": own.isNull(),
        }
    )


def product_master(crawl: DataFrame) -> DataFrame:
    """Per product, the newest value of each column that has one, and how many records its address recovered.

    Newest is by crawl time, then record id, then landed file.  Maxima are
    combined before the shuffle, so no task takes all records of a product.
    """
    found = identified(crawl).where(F.col("product_id").isNotNull())
    newest = F.struct("crawled_ts", "_id", "batch_id")
    filled = {**{c: blank_to_null(c) for c in TEXTS}, **{c: F.col(c) for c in VALUES}}
    master = (
        type_raw(found)
        .groupBy("product_id")
        .agg(*[F.max_by(c, F.when(value.isNotNull(), newest)).alias(c) for c, value in filled.items()])
    )
    recovered = found.where("recovered").groupBy("product_id").agg(F.count_distinct("_id").alias("recovered_records"))
    return master.join(recovered, "product_id", "left").fillna(0, ["recovered_records"])


def without_key(crawl: DataFrame) -> DataFrame:
    """The crawl records that neither pid nor the page's address gives a product for."""
    return identified(crawl).where(F.col("product_id").isNull()).select(*crawl.columns)


# Reference SQL (DuckDB dialect) over the landed table ``crawl_records``.
def _key_sql(text: str) -> str:
    return f"NULLIF(translate(trim({text}, ' '), '{ascii_lowercase}', '{ascii_uppercase}'), '')"


def _newest_sql(column: str, known: str) -> str:
    order = "crawled_ts DESC NULLS LAST, _id DESC, batch_id DESC"
    return f"first({column} ORDER BY {order}) FILTER ({known}) AS {column}"


PRODUCT_MASTER_SQL = f"""
WITH k AS (
  SELECT *, {_key_sql('pid')} AS own, {_key_sql(f"regexp_extract(url, '{PID_PARAMETER}', 1)")} AS other
  FROM ({TYPED_RAW_SQL}) t
)
SELECT coalesce(own, other) AS product_id,
  {", ".join(_newest_sql(c, f"trim({c}, ' ') <> ''") for c in TEXTS)},
  {", ".join(_newest_sql(c, f"{c} IS NOT NULL") for c in VALUES)},
  count(DISTINCT _id) FILTER (own IS NULL) AS recovered_records
FROM k WHERE coalesce(own, other) IS NOT NULL GROUP BY ALL
"""
