"""The two graphs of the store: similar-product links and the category hierarchy.

Similar links name a target by ASIN; they are resolved to product ids with
an equi-join on the ASIN, so every step below is a hash-partitioned join
or aggregate keyed on ids.  The hierarchy is bounded in size (a few
thousand nodes, it does not grow with the catalogue); its transitive
closure is a breadth-first search of DataFrame joins whose lineage is cut
with ``checkpoint()`` into the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.skew import split_join
from shelfscope.session import ensure_checkpoint_dir


def similar_in_degree(product: DataFrame, product_similar: DataFrame) -> DataFrame:
    """Per named ASIN: distinct sources, link rows, and whether a product row has that ASIN."""
    counts = product_similar.groupBy("asin_similar").agg(
        F.countDistinct("id_product").alias("sources"), F.count(F.lit(1)).alias("links"))
    known = product.where(F.col("asin").isNotNull()).select(
        F.col("asin").alias("asin_similar")).distinct().withColumn("resolved", F.lit(True))
    return (counts.join(known, "asin_similar", "left")
            .select("asin_similar", "sources", "links",
                    F.coalesce(F.col("resolved"), F.lit(False)).alias("resolved")))


def resolved_links(product: DataFrame, product_similar: DataFrame) -> DataFrame:
    """Distinct id -> id links: x links to y when x names an ASIN that product row y has."""
    ids = product.where(F.col("asin").isNotNull()).select(
        F.col("asin").alias("asin_similar"), F.col("id").alias("dst")).distinct()
    return (product_similar.select(F.col("id_product").alias("src"), "asin_similar")
            .join(ids, "asin_similar")
            .select("src", "dst").distinct())


def reciprocal_similar_pairs(product: DataFrame, product_similar: DataFrame) -> DataFrame:
    """Pairs x < y of product ids that link to each other."""
    links = resolved_links(product, product_similar)
    fwd = links.where(F.col("src") < F.col("dst")).select(F.col("src").alias("id_a"), F.col("dst").alias("id_b"))
    back = links.where(F.col("src") > F.col("dst")).select(F.col("dst").alias("id_a"), F.col("src").alias("id_b"))
    return fwd.join(back, ["id_a", "id_b"], "left_semi")


def two_hop_similar(product: DataFrame, product_similar: DataFrame) -> DataFrame:
    """(x, z) pairs two links apart that x does not name directly, with the distinct middles.

    The join on the middle product is skewed when a best seller is named
    by many products: such middles are joined by broadcasting their few
    outgoing links (``split_join``), the rest by a shuffle.
    Links are distinct pairs, so each (x, middle, z) path occurs once and
    counting rows counts the distinct middles.
    """
    links = resolved_links(product, product_similar)
    first = links.select(F.col("src").alias("id_product"), F.col("dst").alias("mid"))
    second = links.select(F.col("src").alias("mid"), F.col("dst").alias("id_two_hop"))
    paths = (split_join(first, second, "mid")
             .where(F.col("id_two_hop") != F.col("id_product")))
    direct = links.select(F.col("src").alias("id_product"), F.col("dst").alias("id_two_hop"))
    return (paths.join(direct, ["id_product", "id_two_hop"], "left_anti")
            .groupBy("id_product", "id_two_hop").agg(F.count(F.lit(1)).alias("paths")))


def category_ancestors(category_hierarchy: DataFrame, max_depth: int | None = None) -> DataFrame:
    """Every (category, ancestor) reachable by one or more child -> parent edges, fewest edges.

    Breadth-first: level k holds the pairs first reached with k edges.  The
    search stops when a level adds nothing, which also ends cycles: a
    category on a cycle reaches itself once, at the cycle's length.
    """
    spark = category_hierarchy.sparkSession
    ensure_checkpoint_dir(spark)
    edges = category_hierarchy.select(F.col("id_category").alias("node"),
                                      F.col("id_category_pai").alias("parent")).distinct()
    edges = edges.checkpoint()
    level = edges.select(F.col("node").alias("id_category"), F.col("parent").alias("id_ancestor"),
                         F.lit(1).alias("distance"))
    reached = level
    depth = 1
    while max_depth is None or depth < max_depth:
        step = edges.select(F.col("node").alias("id_ancestor"), F.col("parent").alias("_next"))
        nxt = (level.select("id_category", "id_ancestor").join(step, "id_ancestor")
               .select("id_category", F.col("_next").alias("id_ancestor"))
               .distinct()
               .join(reached, ["id_category", "id_ancestor"], "left_anti")
               .withColumn("distance", F.lit(depth + 1)))
        nxt = nxt.checkpoint()
        if nxt.isEmpty():
            break
        reached = reached.unionByName(nxt).checkpoint()
        level = nxt
        depth += 1
    return reached


def category_depth(category: DataFrame, category_hierarchy: DataFrame) -> DataFrame:
    """Per node: distinct parents, and fewest edges up to a root (NULL when none is reachable)."""
    h = category_hierarchy.select("id_category", "id_category_pai")
    nodes = (category.select(F.col("id").alias("id_category"))
             .unionByName(h.select("id_category"))
             .unionByName(h.select(F.col("id_category_pai").alias("id_category")))
             .where(F.col("id_category").isNotNull()).distinct())
    parents = h.groupBy("id_category").agg(F.countDistinct("id_category_pai").alias("parents"))
    roots = nodes.join(h.select("id_category").distinct(), "id_category", "left_anti")
    up = (category_ancestors(category_hierarchy)
          .join(roots.select(F.col("id_category").alias("id_ancestor")), "id_ancestor", "left_semi")
          .groupBy("id_category").agg(F.min("distance").alias("up")))
    is_root = roots.withColumn("is_root", F.lit(True))
    return (nodes.join(parents, "id_category", "left")
            .join(up, "id_category", "left")
            .join(is_root, "id_category", "left")
            .select("id_category",
                    F.coalesce(F.col("parents"), F.lit(0)).cast("long").alias("parents"),
                    F.when(F.col("is_root"), F.lit(0)).otherwise(F.col("up")).cast("int").alias("depth")))


def product_links(product: DataFrame, product_similar: DataFrame) -> DataFrame:
    """Distinct links (source, target) between product ids, self-links left out."""
    targets = product.where("asin is not null").select(F.col("asin").alias("asin_similar"), F.col("id").alias("target")).distinct()
    sources = product.select(F.col("id").alias("id_product")).distinct()
    return (product_similar.select("id_product", "asin_similar").distinct().join(sources, "id_product", "left_semi")
            .join(targets, "asin_similar").select(F.col("id_product").alias("source"), "target")
            .where("source <> target").distinct())


def similar_pagerank(product: DataFrame, product_similar: DataFrame, damping: float = 0.85, error: float = 0.01,
                     steps_at_once: int = 4) -> DataFrame:
    """id_product, in_links and PageRank of every product in the network of similar links.

    Ranks add up to 1, and each is within ``error`` (relative) of the exact solution.
    The rank of products without links is shared by all alike.  As that raises every
    rank by the same factor, it is left out while iterating, and the ranks are scaled at the end.

    A step sends each node's latest gain along its links; ranks are the sum of all gains.
    If the gains of step k are at most error / k of the rank so far, for every node, then all
    later gains together are at most ``error`` of the rank, as each later step
    only sends on what earlier steps did.
    """
    ensure_checkpoint_dir(product.sparkSession)
    links = product_links(product, product_similar).checkpoint()
    out = links.groupBy("source").agg((F.lit(damping) / F.count(F.lit(1))).alias("share"))
    links = links.join(out, "source").checkpoint()
    in_links = links.groupBy(F.col("target").alias("node")).agg(F.count(F.lit(1)).alias("in_links"))
    nodes = product.select(F.col("id").alias("node")).distinct().join(in_links, "node", "left")
    state = nodes.select("node", F.coalesce("in_links", F.lit(0)).cast("long").alias("in_links"),
                         F.lit(0.0).alias("before"), F.lit(1.0).alias("gain")).checkpoint()
    steps = 0
    while True:
        for _ in range(steps_at_once):
            sent = (state.where("gain > 0").join(links, F.col("node") == F.col("source"))
                    .groupBy(F.col("target").alias("node")).agg(F.sum(F.col("gain") * F.col("share")).alias("sent")))
            state = state.join(sent, "node", "left").select(
                "node", "in_links", (F.col("before") + F.col("gain")).alias("before"), F.coalesce("sent", F.lit(0.0)).alias("gain"))
        state, steps = state.checkpoint(), steps + steps_at_once
        if state.where(F.col("gain") * steps > F.col("before") * error).isEmpty():
            break
    rank = F.col("before") + F.col("gain")
    return state.select(F.col("node").alias("id_product"), "in_links", (rank / state.agg(F.sum(rank)).scalar()).alias("rank"))


# Reference SQL (DuckDB dialect, tables registered as views under their names).
SIMILAR_IN_DEGREE_SQL = """
SELECT s.asin_similar, count(DISTINCT s.id_product) AS sources, count(*) AS links,
       bool_or(EXISTS (SELECT 1 FROM product p WHERE p.asin = s.asin_similar)) AS resolved
FROM product_similar s GROUP BY s.asin_similar
"""

_LINKS_SQL = """
SELECT DISTINCT s.id_product AS src, p.id AS dst
FROM product_similar s JOIN product p ON p.asin = s.asin_similar
"""

RECIPROCAL_SIMILAR_PAIRS_SQL = f"""
WITH l AS ({_LINKS_SQL})
SELECT a.src AS id_a, a.dst AS id_b FROM l a JOIN l b ON a.src = b.dst AND a.dst = b.src
WHERE a.src < a.dst
"""

TWO_HOP_SIMILAR_SQL = f"""
WITH l AS ({_LINKS_SQL})
SELECT a.src AS id_product, b.dst AS id_two_hop, count(DISTINCT a.dst) AS paths
FROM l a JOIN l b ON b.src = a.dst
WHERE b.dst <> a.src AND NOT EXISTS (SELECT 1 FROM l d WHERE d.src = a.src AND d.dst = b.dst)
GROUP BY a.src, b.dst
"""
