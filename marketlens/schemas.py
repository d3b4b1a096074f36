"""Declared schemas of the marketplace tables and of the collected API responses.

The declared constraints (keys, not-null columns, text lengths) are kept here as data so that the ingest jobs and the
quality checks read one definition. Spark's Parquet tables do not enforce keys or lengths, so every constraint is
checked by a job instead.
"""

from __future__ import annotations

from pyspark.sql import types as T

CLIENT = T.StructType(
    [
        T.StructField("client_id", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("cellphone", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("birth_date", T.DateType()),
    ]
)

CATEGORY = T.StructType(
    [
        T.StructField("category_id", T.LongType()),
        T.StructField("category_name", T.StringType()),
    ]
)

ITEM = T.StructType(
    [
        T.StructField("datetime_ref", T.TimestampNTZType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("seller_id", T.StringType()),
        T.StructField("published_at", T.TimestampNTZType()),
        T.StructField("price", T.DecimalType(10, 2)),
        T.StructField("category_id", T.StringType()),
        T.StructField("condition", T.StringType()),
        T.StructField("shipping", T.StringType()),
    ]
)

TRANSACTIONS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("buyer_id", T.StringType()),
        T.StructField("seller_id", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("category_id", T.StringType()),
        T.StructField("condition", T.StringType()),
        T.StructField("shipping", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.LongType()),
    ]
)

TERMS = T.StructType(
    [
        T.StructField("term_no", T.LongType()),
        T.StructField("term", T.StringType()),
    ]
)

SEARCH_PAGES = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("page_offset", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("payload", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

ITEM_RESPONSES = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("payload", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

BATCH_RESPONSES = T.StructType(
    [
        T.StructField("batch_no", T.LongType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("payload", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "client": CLIENT,
    "category": CATEGORY,
    "item": ITEM,
    "transactions": TRANSACTIONS,
    "terms": TERMS,
    "search_pages": SEARCH_PAGES,
    "item_responses": ITEM_RESPONSES,
    "batch_responses": BATCH_RESPONSES,
}

# Primary keys as declared in the table definitions.
PRIMARY_KEYS: dict[str, list[str]] = {
    "client": ["client_id"],
    "category": ["category_id"],
    "item": ["datetime_ref", "item_id", "seller_id"],
    "transactions": ["order_id"],
}

# Columns declared NOT NULL, apart from the key columns, which the key checks cover.
NOT_NULL: dict[str, list[str]] = {
    "client": ["email", "name", "birth_date"],
    "category": ["category_name"],
    "item": ["datetime_ref", "item_id", "seller_id", "published_at", "price", "category_id", "condition", "shipping"],
    "transactions": [
        "buyer_id",
        "seller_id",
        "created_at",
        "item_id",
        "category_id",
        "condition",
        "shipping",
        "price",
        "quantity",
    ],
}

# Declared text lengths: VARCHAR(n) limits, counted in Unicode code points.
MAX_LENGTH: dict[str, dict[str, int]] = {
    "client": {"client_id": 50, "email": 100, "name": 100, "cellphone": 20, "address": 255},
    "item": {"item_id": 50, "seller_id": 100, "category_id": 50, "condition": 50, "shipping": 100},
    "transactions": {
        "order_id": 50,
        "buyer_id": 100,
        "seller_id": 100,
        "item_id": 255,
        "category_id": 255,
        "condition": 255,
        "shipping": 255,
    },
}

# Columns declared UNIQUE besides the primary keys.
UNIQUE: dict[str, list[str]] = {
    "client": ["email"],
    "category": ["category_name"],
}

# Page size of the search API: a page holds at most this many results.
SEARCH_PAGE_SIZE = 50
# Default number of listings kept per search term.
DEFAULT_CAP = 50
# Number of ids sent in one multi-listing lookup.
DETAIL_BATCH_SIZE = 20
