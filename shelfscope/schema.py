"""The store's data model: six tables and one summary view.

Column names follow the store's own schema (``grupo`` = group, ``nome`` =
name, ``data`` = review date, ``pai`` = parent, ``id_custumer`` = customer,
spelled that way).  Ids are BIGINT.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRODUCT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("asin", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("grupo", T.StringType()),
    T.StructField("salesrank", T.IntegerType()),
    T.StructField("active", T.BooleanType()),
])

CATEGORY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("nome", T.StringType()),
])

REVIEW = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("id_product", T.LongType()),
    T.StructField("data", T.DateType()),
    T.StructField("id_custumer", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("votes", T.IntegerType()),
    T.StructField("helpful", T.IntegerType()),
])

PRODUCT_SIMILAR = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("id_product", T.LongType()),
    T.StructField("asin_similar", T.StringType()),
])

CATEGORY_HIERARCHY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("id_category", T.LongType()),
    T.StructField("id_category_pai", T.LongType()),
])

CATEGORY_PRODUCT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("id_product", T.LongType()),
    T.StructField("id_category", T.LongType()),
])

META_DUMP = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.BinaryType()),
])

# Tables in load order: parents before the tables that reference them.
TABLES = {
    "product": PRODUCT,
    "category": CATEGORY,
    "review": REVIEW,
    "product_similar": PRODUCT_SIMILAR,
    "category_hierarchy": CATEGORY_HIERARCHY,
    "category_product": CATEGORY_PRODUCT,
}

# Column defaults applied when an insert leaves the column out.
DEFAULTS = {
    "product": {"active": True},
    "review": {"votes": 0, "helpful": 0},
}

# Required (NOT NULL) columns per table.
REQUIRED = {
    "product": ["id", "asin"],
    "category": ["id", "nome"],
    "review": ["id", "id_product", "data", "id_custumer"],
    "product_similar": ["id", "id_product", "asin_similar"],
    "category_hierarchy": ["id", "id_category", "id_category_pai"],
    "category_product": ["id", "id_product", "id_category"],
}

# Text length limits in characters: VARCHAR(20) and VARCHAR(255).
LENGTH_LIMITS = {
    ("product", "asin"): 20,
    ("product_similar", "asin_similar"): 20,
    ("review", "id_custumer"): 255,
}

# Primary keys and unique constraints, by their constraint names.
UNIQUE_KEYS = [
    ("product", "product_pkey", ["id"]),
    ("product", "product_asin_key", ["asin"]),
    ("category", "category_pkey", ["id"]),
    ("review", "review_pkey", ["id"]),
    ("product_similar", "product_similar_pkey", ["id"]),
    ("category_hierarchy", "category_hierarchy_pkey", ["id"]),
    ("category_product", "category_product_pkey", ["id"]),
    ("product_similar", "par_unico_similar", ["id_product", "asin_similar"]),
    ("category_hierarchy", "uk_category_hierarquia", ["id_category", "id_category_pai"]),
    ("category_product", "par_unico_category", ["id_product", "id_category"]),
]

# Foreign keys: (table, constraint name, column, referenced table, referenced column).
FOREIGN_KEYS = [
    ("review", "review_id_product_fkey", "id_product", "product", "id"),
    ("product_similar", "product_similar_id_product_fkey", "id_product", "product", "id"),
    ("product_similar", "product_similar_asin_similar_fkey", "asin_similar", "product", "asin"),
    ("category_hierarchy", "category_hierarchy_id_category_fkey", "id_category", "category", "id"),
    ("category_hierarchy", "category_hierarchy_id_category_pai_fkey", "id_category_pai", "category", "id"),
    ("category_product", "category_product_id_product_fkey", "id_product", "product", "id"),
    ("category_product", "category_product_id_category_fkey", "id_category", "category", "id"),
]


def ddl(schema: T.StructType) -> str:
    """Spark DDL column list for a table schema."""
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)
