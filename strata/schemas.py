"""Column lists of the catalogue layers and the declared narrow views."""

from __future__ import annotations

# The crawl columns of a raw catalogue record, in landed-file order.
RAW_COLUMNS = [
    "_id", "pid", "title", "brand", "category", "sub_category",
    "actual_price", "selling_price", "description", "discount",
    "average_rating", "out_of_stock", "seller", "product_details",
    "crawled_at", "url", "images",
]

# Raw columns the bronze job cannot do without.
BRONZE_REQUIRED = [
    "pid", "actual_price", "selling_price", "average_rating", "out_of_stock", "crawled_at",
]

# Raw columns the silver job needs in addition.
SILVER_REQUIRED = ["brand", "category", "product_details"]

# Bronze column order: raw text beside its typed twin, run date last.
BRONZE_COLUMNS = [
    "_id", "pid", "title", "brand", "category", "sub_category",
    "actual_price", "selling_price", "description", "discount",
    "average_rating", "average_rating_num", "out_of_stock", "out_of_stock_bool",
    "seller", "product_details", "crawled_at", "crawled_ts",
    "url", "images",
    "actual_price_num", "selling_price_num", "ingestion_date",
]

# Columns silver adds to bronze, in order.
SILVER_EXTRA_COLUMNS = [
    "brand_norm", "category_norm", "details_map", "discount_ratio",
    "is_discounted", "etl_updated_ts", "discount_pct",
]

SILVER_COLUMNS = BRONZE_COLUMNS + SILVER_EXTRA_COLUMNS

GOLD_BRAND_COLUMNS = [
    "brand_norm", "total_products", "avg_selling_price", "avg_actual_price",
    "avg_rating", "avg_discount_ratio", "num_discounted_products",
    "etl_updated_ts", "last_ingestion",
]

GOLD_CATEGORY_COLUMNS = [
    "category_norm", "total_products", "avg_selling_price", "avg_rating",
    "avg_discount_ratio", "etl_updated_ts",
]

GOLD_BRAND_CATEGORY_COLUMNS = ["brand_norm"] + GOLD_CATEGORY_COLUMNS

# Declared narrow views: (output name, source expression in SQL, type).
BRONZE_VIEW = [
    ("pid", "pid", "string"),
    ("title", "title", "string"),
    ("brand", "brand", "string"),
    ("category", "category", "string"),
    ("sub_category", "sub_category", "string"),
    ("actual_price_num", "actual_price_num", "double"),
    ("selling_price_num", "selling_price_num", "double"),
    ("average_rating_num", "average_rating_num", "double"),
    ("out_of_stock_bool", "out_of_stock_bool", "boolean"),
    ("ingestion_date", "date_format(ingestion_date, 'yyyy-MM-dd')", "string"),
]

SILVER_VIEW = [
    ("pid", "pid", "string"),
    ("title", "title", "string"),
    ("brand", "brand", "string"),
    ("category", "category", "string"),
    ("sub_category", "sub_category", "string"),
    ("actual_price_num", "actual_price_num", "double"),
    ("selling_price_num", "selling_price_num", "double"),
    ("discount", "discount_pct", "double"),
    ("average_rating_num", "average_rating_num", "double"),
    ("out_of_stock_bool", "out_of_stock_bool", "boolean"),
    ("seller", "seller", "string"),
    ("ingestion_date", "date_format(ingestion_date, 'yyyy-MM-dd')", "string"),
]

GOLD_BRAND_VIEW = [
    ("brand", "brand_norm", "string"),
    ("total_products", "total_products", "int"),
    ("avg_discount", "100.0D * avg_discount_ratio", "double"),
    ("avg_rating", "avg_rating", "double"),
    ("avg_price", "avg_selling_price", "double"),
    ("last_ingestion", "last_ingestion", "string"),
]


# Schemas of the landed tables, declared so scans skip footer inference.
CRAWL_RECORDS_SCHEMA = ", ".join(f"{c} string" for c in RAW_COLUMNS) + ", batch_id bigint"
LANDING_BATCHES_SCHEMA = (
    "batch_id bigint, file_name string, crawler string, landed_at timestamp, run_date date, encoding string"
)
EXPORT_FILES_SCHEMA = (
    "file_id bigint, file_name string, declared_encoding string, uploaded_at timestamp, content binary"
)
LANDED_SCHEMAS = {
    "crawl_records": CRAWL_RECORDS_SCHEMA,
    "landing_batches": LANDING_BATCHES_SCHEMA,
    "export_files": EXPORT_FILES_SCHEMA,
}
