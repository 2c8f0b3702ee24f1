"""Reading the store's tables (stored as Parquet) into typed DataFrames."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope import schema


def conform(df: DataFrame, struct: T.StructType) -> DataFrame:
    """Project ``df`` onto ``struct``: its columns, in order, with its types.

    Casts that already match are no-ops, so the projection costs nothing and
    still lets Parquet prune every column a query does not read.
    """
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in struct.fields])


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One table from ``<base>/<name>.parquet`` (a file or a folder of files)."""
    df = spark.read.parquet(os.path.join(base, f"{name}.parquet"))
    struct = schema.TABLES.get(name) or (schema.META_DUMP if name == "meta_dump" else None)
    return conform(df, struct) if struct is not None else df


@dataclass
class Store:
    """The six store tables as DataFrames."""

    product: DataFrame
    category: DataFrame
    review: DataFrame
    product_similar: DataFrame
    category_hierarchy: DataFrame
    category_product: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def register(self, prefix: str = "") -> None:
        """Register every table as a temporary view, for SQL users."""
        for name in schema.TABLES:
            self.table(name).createOrReplaceTempView(prefix + name)


def read_store(spark: SparkSession, base: str) -> Store:
    """The six store tables found below ``base``."""
    return Store(**{name: read_table(spark, base, name) for name in schema.TABLES})


def read_meta_dump(spark: SparkSession, base: str) -> DataFrame:
    """The raw dump, one row per line: file, line_no, line (bytes)."""
    return read_table(spark, base, "meta_dump")


def create_catalog(spark: SparkSession, database: str, base: str) -> DataFrame:
    """Create ``database`` with the six tables over the store folder ``base`` and the summary view, where missing.

    The tables are external Parquet tables with the store's schema, so SQL users can
    query them by name, and nothing is copied.  The view ``total_avg_reviews`` gives the
    mean rating and review count per reviewed product.

    Returns one row per table and view: table_name, kind, columns and the rows it
    gives when read by name.  Another run changes nothing.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, struct in schema.TABLES.items():
        location = os.path.join(base, f"{name}.parquet").replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({schema.ddl(struct)}) "
                  f"USING parquet LOCATION '{location}'")
    spark.sql(f"CREATE OR REPLACE VIEW {database}.total_avg_reviews AS "
              f"SELECT id_product, avg(CAST(rating AS DOUBLE)) AS avg_rating, count(1) AS total_reviews "
              f"FROM {database}.review GROUP BY id_product")
    found = []
    for entry in spark.catalog.listTables(database):
        df = spark.table(f"{database}.{entry.name}")
        kind = "view" if entry.tableType == "VIEW" else "table"
        if not entry.isTemporary:
            found.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(entry.name).alias("table_name"), F.lit(kind).alias("kind"),
                F.lit(",".join(c.lower() for c in df.columns)).alias("columns"), "rows"))
    return reduce(DataFrame.union, found)


def read_catalog_store(spark: SparkSession, database: str) -> Store:
    """The six tables of a store registered in the catalog by ``create_catalog``."""
    return Store(**{name: spark.table(f"{database}.{name}") for name in schema.TABLES})
