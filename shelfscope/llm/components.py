"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shelfscope.session import ensure_checkpoint_dir, saved


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b); the root is the least node that can be reached.

    Each step gives a node the least root among its neighbours' and then that
    root's own root, so paths shorten by half.  Joins are always by sorting, and small
    graphs are put into few partitions: broadcasts and tasks of every step would fill the
    memory of Spark's driver.  So would the estimated size of a step's labels, a product of
    the sizes it joins, if ``checkpoint()`` handed it on.  Labels are therefore saved and read back.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).repartition("a").checkpoint()
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b").hint("merge"), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("root").alias("near")))
        nearer = labels.join(near.hint("merge"), "node").select("node", "root", F.least("root", "near").alias("next"))
        roots = labels.select(F.col("node").alias("next"), F.col("root").alias("beyond"))
        moved = nearer.join(roots.hint("merge"), "next").select("node", F.least("next", "beyond").alias("new"), "root")
        changed = Observation()
        moved = moved.observe(changed, F.count_if(F.expr("new < root")).alias("nodes"))
        labels = saved(moved.select("node", F.col("new").alias("root")), "labels")
        if not changed.get["nodes"]:
            return labels
