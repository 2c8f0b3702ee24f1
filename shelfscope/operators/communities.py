"""Communities of products that similar links tie closely to each other.

The search raises modularity: the share of links inside communities, less the share
that would fall there by chance.  Products move to the neighbouring community where they
gain most.  Then each community becomes one node of a smaller graph, and communities
merge in the same way, until that no longer pays.  Every step is a join or an
aggregate over links, and only the graph's total weight passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.graph import product_links
from shelfscope.session import saved


def _moved(nodes: DataFrame, links: DataFrame, total: float, turn: int) -> DataFrame:
    """``nodes`` (node, label, degree) after each could take the neighbouring label that gains most.

    Even turns only offer lower labels and odd turns higher ones, so that neighbours can't swap theirs.
    """
    sized = nodes.join(nodes.groupBy("label").agg(F.sum("degree").alias("size")), "label").select("node", "label", "size")
    # Sizes travel with the labels, and all that follows is grouped by node, so that links are shuffled only twice.
    near = (links.where("node <> near").join(sized.withColumnRenamed("node", "near"), "near").select("node", "label", "size", "weight")
            .union(sized.withColumn("weight", F.lit(0.0))).repartition("node")
            .groupBy("node", "label", "size").agg(F.sum("weight").alias("weight")))
    own = nodes.select("node", F.col("label").alias("own"), "degree")
    stays = F.col("label") == F.col("own")
    by_chance = F.col("degree") * (F.col("size") - F.when(stays, F.col("degree")).otherwise(0)) / total
    # Ties go to the present label, then to the lowest.
    best = F.max_by("label", F.struct(F.round(F.col("weight") - by_chance, 9), stays, -F.col("label")))
    offered = stays | ((F.col("label") < F.col("own")) == F.lit(turn % 2 == 0))
    chosen = near.join(own, "node").where(offered).groupBy("node").agg(best.alias("chosen"))
    return nodes.join(chosen, "node", "left").select("node", F.coalesce("chosen", "label").alias("label"), "degree")


def product_communities(product: DataFrame, product_similar: DataFrame, turns: int = 6) -> DataFrame:
    """id_product, community (its lowest product id) and products (how many it has) for every product id.

    A link in both directions ties twice as much as one.  Products without links are communities of their own.
    """
    one_way = product_links(product, product_similar)
    both = one_way.select(F.col("source").alias("node"), F.col("target").alias("near")).union(one_way.select("target", "source"))
    links = saved(both.groupBy("node", "near").agg(F.count(F.lit(1)).cast("double").alias("weight")), "links")
    members = product.where("id is not null").select(F.col("id").alias("id_product"), F.col("id").alias("node")).distinct()
    total = links.agg(F.sum("weight")).first()[0]
    count = links.select("node").distinct().count()
    while total:
        nodes = saved(links.groupBy("node").agg(F.sum("weight").alias("degree")).select("node", F.col("node").alias("label"), "degree"), "nodes")
        for turn in range(turns):
            nodes = saved(_moved(nodes, links, total, turn), "nodes")
        labels = nodes.select("node", "label")
        members = saved(members.join(labels, "node", "left").select("id_product", F.coalesce("label", "node").alias("node")), "members")
        links = saved(links.join(labels, "node").join(labels.select(F.col("node").alias("near"), F.col("label").alias("to")), "near")
                      .groupBy(F.col("label").alias("node"), F.col("to").alias("near")).agg(F.sum("weight").alias("weight")), "links")
        before, count = count, links.select("node").distinct().count()
        if count > 0.99 * before:
            break
        turns = 2  # merged nodes are few, and settle over the levels
    named = members.groupBy("node").agg(F.min("id_product").alias("community"), F.count(F.lit(1)).alias("products"))
    return members.join(named, "node").select("id_product", "community", "products")
