"""Mixing document sources to target weights.

Every document gets a hash-random key.  Within its source, documents are
ranged by that key, and a running sum of their words finds the place where the
source's budget ends.  A budget larger than the source repeats it: whole epochs
first, then the documents up to the cut.

The running sum is distributed.  A source is divided into key ranges of about
``SLICE`` documents each; the ranges' totals give each range its start, and only
inside a range do rows need sorting.  What remains is one row per source, the
cut, which is then applied to the documents where they lie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.llm.texts import WORD, read_documents
from shelfscope.session import ensure_checkpoint_dir

SLICE = 1000
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5  # the mix's size, as a share of all documents' size
MOST = 2.0  # epochs at most

SOURCE = ["_no_source", "_source"]


def sized(documents: DataFrame) -> DataFrame:
    """Adds to each document its words and its place in the random order of its source."""
    return documents.withColumns({
        "_no_source": F.col("source").isNull(), "_source": F.coalesce("source", F.lit("")),
        "_size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
        "_key": F.xxhash64(F.lit("mix"), F.col("doc_id"))})


def _place(row: str = "") -> Column:
    return F.struct(*[F.col(row + c) for c in ("_key", "doc_id", "_size")])


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """One row per source with its target.  ``sizes`` has one row per source: its ``_total`` words.

    Weights go to the sources by name in turn, null last.  A target is the
    source's weight times a common level, or ``most`` times its size where that
    is less.  Taking sources in the order in which a rising level fills them,
    the level is right at the first source that it doesn't fill.
    """
    every = Window.partitionBy()  # one row per source, not per document
    nth = F.row_number().over(every.orderBy(*SOURCE)) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (nth % len(weights) + 1).cast("int"))
    filling = every.orderBy("_full_at", *SOURCE)
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    later = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    budget = F.sum("_total").over(every) * share
    level = (F.col("_budget") - F.coalesce(F.sum("_cap").over(earlier), F.lit(0.0))) / F.sum("_weight").over(later)
    return (sizes.withColumn("_weight", weight).withColumn("_cap", F.col("_total") * most)
            .withColumn("_full_at", F.col("_cap") / F.col("_weight")).withColumn("_budget", budget)
            .withColumn("_level", level)
            .withColumn("_level", F.min(F.when(F.col("_level") <= F.col("_full_at"),
                                               F.struct("_full_at", *SOURCE, "_level"))).over(every)["_level"])
            .withColumn("target", F.least("_cap", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_cap"))))
            .select(*SOURCE, "_total", "target"))


def source_cuts(rows: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                most: float = MOST) -> DataFrame:
    """One row per source: its size and target, whole epochs, and the document at which the last epoch is cut.

    ``rows`` are documents with the columns of ``sized``.  ``_cut`` is that
    document's place and ``_part`` the words that still fit of it; both are null
    if the target is met by whole epochs.
    """
    totals = rows.groupBy(*SOURCE).agg(F.sum("_size").alias("_total"), F.count(F.lit(1)).alias("_documents"))
    plan = (source_targets(totals.drop("_documents"), weights, share, most)
            .join(totals.select(*SOURCE, "_documents"), SOURCE)
            .withColumn("_whole", F.round("target").cast("long"))
            .withColumn("_epochs", F.coalesce(F.expr("_whole div nullif(_total, 0)"), F.lit(0)))
            .withColumn("_rest", F.col("_whole") - F.col("_epochs") * F.col("_total"))
            .withColumn("_slices", F.ceil(F.col("_documents") / SLICE)))
    share_of_keys = F.shiftrightunsigned("_key", 32) / F.lit(float(1 << 32))
    thin = (rows.select(*SOURCE, "doc_id", "_size", "_key")
            .join(plan.where("_rest > 0").select(*SOURCE, "_rest", "_slices"), SOURCE)
            .withColumn("_slice", F.floor(share_of_keys * F.col("_slices"))))
    slices = thin.groupBy(*SOURCE, "_slice").agg(F.sum("_size").alias("_sum"), F.first("_rest").alias("_rest"))
    before = Window.partitionBy(*SOURCE).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    cut_slice = (slices.withColumn("_start", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
                 .where("_start < _rest and _start + _sum >= _rest").select(*SOURCE, "_slice", "_start"))
    within = (Window.partitionBy(*SOURCE, "_slice").orderBy("_key", "doc_id", "_size")
              .rowsBetween(Window.unboundedPreceding, -1))
    cuts = (thin.join(cut_slice, [*SOURCE, "_slice"])
            .withColumn("_before", F.col("_start") + F.coalesce(F.sum("_size").over(within), F.lit(0)))
            .where("_before < _rest and _before + _size >= _rest")
            .select(*SOURCE, _place().alias("_cut"), (F.col("_rest") - F.col("_before")).alias("_part")))
    return plan.select(*SOURCE, "_total", "target", "_epochs").join(cuts, SOURCE, "left")


def word_mix(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
             most: float = MOST) -> DataFrame:
    """doc_id, size, source_size, target and ``taken``, the words that the mix takes of each document.

    A source's taken words add up to its target, rounded: the document at the cut
    counts with the words that still fit.  Rows with equal doc_id and size share
    a place in the order and are treated alike.  Reruns agree.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    rows = sized(documents).select(*SOURCE, "doc_id", "_size", "_key").checkpoint()
    placed = rows.join(source_cuts(rows, weights, share, most), SOURCE)
    last = (F.when(_place() < F.col("_cut"), F.col("_size")).when(_place() == F.col("_cut"), F.col("_part"))
            .otherwise(F.lit(0)))
    return placed.select("doc_id", F.col("_size").alias("size"), F.col("_total").alias("source_size"), "target",
                         (F.col("_epochs") * F.col("_size") + last).alias("taken"))


def mixed_documents(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                    most: float = MOST) -> DataFrame:
    """The mix itself: each document as many times as the mix takes it, with its own columns.

    Documents stay whole; the one at a source's cut is taken if at least half of it fits.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    # All columns travel in one, so that none can clash with those worked with here.
    whole = F.struct(*documents.columns).alias("_document")
    rows = sized(documents.select("doc_id", "source", "text", whole))
    thin = rows.select(*SOURCE, "doc_id", "_size", "_key").checkpoint()
    last = (F.when(_place() < F.col("_cut"), 1).when(_place() == F.col("_cut"), (2 * F.col("_part") >= F.col("_size")).cast("int"))
            .otherwise(0))
    times = (F.col("_epochs") + last).cast("int")
    return (rows.join(source_cuts(thin, weights, share, most), SOURCE)
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), times))).select("_document.*"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents with the default weights, share and epochs."""
    return word_mix(read_documents(spark, folder))
