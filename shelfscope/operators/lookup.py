"""Keyed reads of the store, and the sorted layout that makes them cheap.

A lookup is an equality filter that Spark pushes into the Parquet scan.
``write_keyed`` range-partitions and sorts a table by its key before
writing, so each file and row group covers a narrow key range and the
pushed filter skips almost all of them by their min/max statistics; a
Parquet bloom filter on a text column does the same for exact-text keys,
whose values are not clustered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.sources.delimited import read_delimited


def _value(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def lookup_by_id(product: DataFrame, value) -> DataFrame:
    """Every product row whose id equals ``value`` (repeats included)."""
    return product.where(F.col("id") == _value(value).cast("long"))


def lookup_by_asin(product: DataFrame, asin) -> DataFrame:
    """Every product row whose ASIN equals ``asin`` exactly."""
    return product.where(F.col("asin") == _value(asin))


def lookup_by_title(product: DataFrame, title) -> DataFrame:
    """Every product row whose title equals ``title`` exactly; NULL titles never match."""
    return product.where(F.col("title") == _value(title))


def lookup_by_ids(product: DataFrame, ids: DataFrame, column: str | None = None) -> DataFrame:
    """Product rows whose id is in a (possibly very long) list of ids, each stored row once.

    The list is a DataFrame: it is de-duplicated with a partial aggregate
    and applied as a semi-join, which broadcasts it when adaptive execution
    measures it small and shuffles both sides on the id otherwise.
    """
    col = column or ids.columns[0]
    keys = ids.select(F.col(col).cast("long").alias("id")).where(F.col("id").isNotNull()).distinct()
    return product.join(keys, "id", "left_semi")


def reviews_of_product(review: DataFrame, id_product) -> DataFrame:
    """Every review row of one product id, as stored."""
    return review.where(F.col("id_product") == _value(id_product).cast("long"))


def reviews_in_date_range(review: DataFrame, start, end) -> DataFrame:
    """Every review row with start <= data <= end (late arrivals included)."""
    return review.where(F.col("data").between(_value(start).cast("date"), _value(end).cast("date")))


def products_in_rank_range(product: DataFrame, low: int, high: int) -> DataFrame:
    """Every product row with low <= salesrank <= high; NULL ranks never match."""
    return product.where(F.col("salesrank").between(F.lit(low), F.lit(high)))


def write_keyed(df: DataFrame, path: str, key: str, bloom_columns: tuple[str, ...] = (),
                partitions: int | None = None) -> None:
    """Write ``df`` sorted by ``key`` so that key lookups skip files and row groups."""
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    writer = df.repartitionByRange(n, F.col(key)).sortWithinPartitions(key).write.mode("overwrite")
    for c in bloom_columns:
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
    writer.parquet(path)


def load_keyed_csv(spark: SparkSession, path: str, schema: T.StructType, key: str, table_path: str,
                   bloom_columns: tuple[str, ...] = ()) -> DataFrame:
    """Load headed CSV files into a key-sorted Parquet table and return the stored table.

    Every record is kept as it is: NULL (an empty field) and '' ("") stay apart, and
    quoted text keeps its line breaks, blanks and quotes.
    """
    write_keyed(read_delimited(spark, path, schema), table_path, key, bloom_columns)
    return spark.read.parquet(table_path)


# Reference SQL (DuckDB dialect); parameters are chosen as the ready-made jobs choose them.
_MOST_REVIEWED_SQL = """
SELECT r.id_product, p.asin, p.title
FROM (SELECT id_product, count(*) AS n FROM review GROUP BY id_product) r
JOIN product p ON p.id = r.id_product
ORDER BY r.n DESC, r.id_product, p.asin NULLS LAST, p.title NULLS LAST
LIMIT 1
"""

REVIEWS_OF_PRODUCT_SQL = f"SELECT * FROM review WHERE id_product = (SELECT id_product FROM ({_MOST_REVIEWED_SQL}))"
REVIEWS_IN_DATE_RANGE_SQL = "SELECT * FROM review WHERE data BETWEEN DATE '2003-01-01' AND DATE '2003-12-31'"
PRODUCTS_IN_RANK_RANGE_SQL = "SELECT * FROM product WHERE salesrank BETWEEN 1 AND 1000"
LOOKUP_BY_ID_SQL = f"SELECT * FROM product WHERE id = (SELECT id_product FROM ({_MOST_REVIEWED_SQL}))"
LOOKUP_BY_IDS_SQL = "SELECT * FROM product WHERE id IN (SELECT id_product FROM review)"
LOOKUP_BY_TITLE_SQL = f"SELECT * FROM product WHERE title = (SELECT coalesce(title, '') FROM ({_MOST_REVIEWED_SQL}))"
LOOKUP_BY_ASIN_SQL = f"SELECT * FROM product WHERE asin = (SELECT asin FROM ({_MOST_REVIEWED_SQL}))"
LOAD_KEYED_CSV_SQL = "SELECT * FROM product"
