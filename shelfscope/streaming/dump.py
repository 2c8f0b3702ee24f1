"""Loading dump files as they arrive, keeping the six store tables current.

The raw dump (file, line_no, line) is read as a Structured Streaming file
source; each micro-batch holds whole dump files, arriving in file-name
order.  ``foreachBatch`` parses the batch with the same jobs as a full load
and writes what it adds under ``<out>/<table>/batch=<id>``:

* product, review, quarantined records: every parsed row, appended;
* category and category_product: only keys no earlier batch stored, so
  the first name seen wins;
* category_hierarchy: a fresh snapshot per batch (the table is bounded by
  the number of categories), so the parent seen last wins;
* product_similar: links resolved against every product loaded so far;
  links still dangling wait in a ``pending`` snapshot and resolve when a
  later file delivers their product.

A batch reads only the folders of earlier batches and overwrites its own,
so a batch replayed after a stop writes the same rows once: together with
the stream checkpoint, nothing is lost or written twice.  Surrogate ids
pack (batch, file within the batch, line, position) and never collide.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql import functions as F

from shelfscope import schema
from shelfscope.operators import keys
from shelfscope.plans import load
from shelfscope.session import path_exists
from shelfscope.sources import dump as D
from shelfscope.sources.tables import Store, conform

FILES_PER_BATCH_BITS = 6
FILES_PER_BATCH = 1 << FILES_PER_BATCH_BITS


def dump_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """A stream of raw dump lines from the Parquet files arriving in ``source_dir``.

    Files that wait together are parsed together, as a batch costs about the same for one small
    file as for many.  The checkpoint still lists every file that was taken.
    """
    return (spark.readStream.schema(schema.META_DUMP)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source_dir))


def _earlier_with_batch(spark, out_dir, name, batch_id, struct) -> DataFrame:
    """Rows written by batches before ``batch_id`` (none when nothing was written yet)."""
    full = T.StructType(list(struct.fields) + [T.StructField("batch", T.LongType())])
    path = os.path.join(out_dir, name)
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path).where(F.col("batch") < batch_id)


PENDING = T.StructType([
    T.StructField("id_product", T.LongType()),
    T.StructField("asin_similar", T.StringType()),
    T.StructField("at", T.StructType([
        T.StructField("file_no", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("pos", T.LongType())])),
])
HIERARCHY_SNAPSHOT = T.StructType(list(schema.CATEGORY_HIERARCHY.fields) + [
    T.StructField("at", PENDING["at"].dataType)])
QUARANTINE = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("record_line", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("n_lines", T.IntegerType()),
])


def process_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Parse one micro-batch of whole dump files and write what it adds to the store."""
    spark = batch.sparkSession

    def earlier(name, struct):
        return _earlier_with_batch(spark, out_dir, name, batch_id, struct).drop("batch")

    # File numbers are unique across batches: the batch id, then the file's rank inside it.
    too_many = F.raise_error(F.lit(f"a batch may hold {FILES_PER_BATCH} files; lower max_files_per_trigger")).cast("long")
    ranks = keys.file_ranks(batch).withColumn(
        "file_no", F.when(F.col("file_no") < FILES_PER_BATCH, F.col("file_no") + F.lit(batch_id * FILES_PER_BATCH)).otherwise(too_many))
    t = load.parse_tables(batch, ranks=ranks).persist()
    candidates = None
    try:
        stored_products = earlier("product", schema.PRODUCT)
        all_products = stored_products.select("id", "asin").unionByName(t.products.select("id", "asin"))
        candidates = (t.similar.select("id_product", "asin_similar", "at")
                      .unionByName(_latest(spark, out_dir, "pending", batch_id, PENDING)))
        candidates = candidates.groupBy("id_product", "asin_similar").agg(F.min("at").alias("at"))
        candidates = keys.insert_missing(earlier("product_similar", schema.PRODUCT_SIMILAR), candidates,
                                         ["id_product", "asin_similar"]).persist(StorageLevel.MEMORY_AND_DISK)
        resolved = load.resolve_against(candidates, all_products)
        pending = candidates.join(resolved.select("id_product", "asin_similar"),
                                  ["id_product", "asin_similar"], "left_anti")
        hierarchy = (t.hierarchy.select("id_category", "id_category_pai",
                                        "at")
                     .unionByName(_latest(spark, out_dir, "category_hierarchy", batch_id, HIERARCHY_SNAPSHOT)
                                  .select("id_category", "id_category_pai", "at"))
                     .groupBy("id_category").agg(F.max(F.struct("at", "id_category_pai")).alias("m"))
                     .select("id_category", F.col("m.id_category_pai").alias("id_category_pai"),
                             F.col("m.at").alias("at")))
        links = keys.insert_missing(earlier("category_product", schema.CATEGORY_PRODUCT), t.category_links,
                                    ["id_product", "id_category"])
        out = {
            "product": conform(t.products, schema.PRODUCT),
            "category": conform(keys.insert_missing(earlier("category", schema.CATEGORY), t.categories, ["id"]),
                                schema.CATEGORY),
            "review": conform(keys.assign_ids(t.reviews, t.ranks), schema.REVIEW),
            "product_similar": conform(resolved.withColumn("id", load.at_id()), schema.PRODUCT_SIMILAR),
            "category_product": conform(links.withColumn("id", load.at_id()), schema.CATEGORY_PRODUCT),
            "quarantined": conform(D.quarantine_unterminated_records(t.records), QUARANTINE),
            "pending": pending,
            "category_hierarchy": hierarchy.withColumn("id", load.at_id()).select(
                *schema.CATEGORY_HIERARCHY.fieldNames(), "at"),
        }
        for name, df in out.items():
            df.write.mode("overwrite").parquet(os.path.join(out_dir, name, f"batch={batch_id}"))
    finally:
        t.unpersist()
        if candidates is not None:
            candidates.unpersist()


def _latest(spark, out_dir, name, batch_id, struct) -> DataFrame:
    earlier = _earlier_with_batch(spark, out_dir, name, batch_id, struct)
    last = earlier.agg(F.max("batch").alias("_b"))
    return earlier.join(last, earlier["batch"] == last["_b"], "left_semi").drop("batch")


def run(stream: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Process every dump file present now, then stop; a later call resumes after the last file."""
    query = (stream.writeStream
             .option("checkpointLocation", checkpoint_dir)
             .foreachBatch(lambda df, bid: process_batch(df, bid, out_dir))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def current_store(spark: SparkSession, out_dir: str) -> Store:
    """The six tables as the processed batches left them."""
    def appended(name, struct):
        return conform(_earlier_with_batch(spark, out_dir, name, 1 << 62, struct).drop("batch"), struct)

    hierarchy = _latest(spark, out_dir, "category_hierarchy", 1 << 62, HIERARCHY_SNAPSHOT)
    return Store(
        product=appended("product", schema.PRODUCT),
        category=appended("category", schema.CATEGORY),
        review=appended("review", schema.REVIEW),
        product_similar=appended("product_similar", schema.PRODUCT_SIMILAR),
        category_hierarchy=conform(hierarchy, schema.CATEGORY_HIERARCHY),
        category_product=appended("category_product", schema.CATEGORY_PRODUCT),
    )


def row_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows per table of the current store, plus quarantined records (as load_dump reports them)."""
    store = current_store(spark, out_dir)
    quarantined = _earlier_with_batch(spark, out_dir, "quarantined", 1 << 62, QUARANTINE)
    # A global count always yields one row, so empty tables are reported with 0.
    tables = [(n, store.table(n)) for n in load.LOAD_ORDER] + [("quarantined", quarantined)]
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
             for n, df in tables]
    return reduce(DataFrame.unionByName, parts)
