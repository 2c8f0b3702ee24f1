"""The seven store reports, the summary view, and their all-products forms.

Each report is a plain function from DataFrames to a DataFrame.  Reports that
concern one product take its ASIN as a literal, so the filter reaches the
Parquet scan of ``product``; the ``*_all`` forms answer the same question
for every product in one distributed job.

Skew: one best-selling product may hold a third of all reviews.  Reports
therefore reduce reviews per product (with map-side partial aggregation)
before any join, so the hot product becomes a single pre-aggregated row, and
leave the remaining joins to adaptive execution, which broadcasts a side
only after measuring it and splits skewed partitions of sort-merge joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.columns import mean_of, rating_parts, ratio_parts
from shelfscope.operators.skew import split_join

REVIEW_COLUMNS = ["id_custumer", "rating", "votes", "helpful", "data"]


def _products_with_asin(product: DataFrame, asin: str) -> DataFrame:
    """Product ids of every product row with this ASIN (repeats kept)."""
    return product.where(F.col("asin") == F.lit(asin)).select(F.col("id").alias("id_product"))


# Most product rows one ASIN may name before the per-ASIN reports stop pushing the ids into the review scan.
ASIN_ROWS_LIMIT = 10_000


def _reviews_of_asin(product: DataFrame, review: DataFrame, asin: str) -> DataFrame:
    """Reviews joined to every product row with this ASIN (a review repeats per matching row).

    An ASIN names a handful of product rows, so they are fetched first
    (at most ``ASIN_ROWS_LIMIT``, checked) and their ids pushed into the
    review scan as a literal IN filter: on review files sorted by
    id_product, Parquet skips the row groups of every other product.  The
    fetched rows are then a broadcast side of known size.
    """
    keys = _products_with_asin(product, asin)
    rows = keys.limit(ASIN_ROWS_LIMIT + 1).collect()
    if len(rows) > ASIN_ROWS_LIMIT:
        return review.join(keys, "id_product")
    small = product.sparkSession.createDataFrame(rows, keys.schema)
    ids = sorted({r["id_product"] for r in rows})
    return review.where(F.col("id_product").isin(ids) if ids else F.lit(False)).join(F.broadcast(small), "id_product")


def _qualifying_pairs(pairs: DataFrame, keys: list[str], n: int) -> DataFrame:
    """(helpful, rating) value pairs whose rows rank within the top ``n``.

    ``pairs`` holds one row per distinct (keys, helpful, rating) with its row
    count.  A row's RANK is one plus the number of rows strictly ahead of it,
    so summing the counts of the pairs ahead gives both ranks exactly, ties
    and gaps included, without ranking the reviews themselves.  Under either
    ordering at most ``n`` distinct pairs can rank within ``n``, so the result
    has at most ``2n`` rows per key.
    """
    pos = Window.partitionBy(*keys).orderBy(F.col("helpful").desc_nulls_first(),
                                            F.col("rating").desc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    neg = Window.partitionBy(*keys).orderBy(F.col("helpful").desc_nulls_first(),
                                            F.col("rating").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = pairs.select(
        *keys, "helpful", "rating",
        (F.coalesce(F.sum("n").over(pos), F.lit(0)) + 1).alias("rank_pos"),
        (F.coalesce(F.sum("n").over(neg), F.lit(0)) + 1).alias("rank_neg"),
    )
    return ranked.where((F.col("rank_pos") <= n) | (F.col("rank_neg") <= n)).select(
        *keys, "helpful", "rating")


def _keep_pairs(rows: DataFrame, pairs: DataFrame, keys: list[str]) -> DataFrame:
    cond = [rows[k] == pairs[k] for k in keys] + [
        rows["helpful"].eqNullSafe(pairs["helpful"]), rows["rating"].eqNullSafe(pairs["rating"])]
    return rows.join(pairs, cond, "left_semi")


def most_helpful_reviews(product: DataFrame, review: DataFrame, asin: str, n: int = 5) -> DataFrame:
    """Reviews of one product ranked by helpful votes, two ways.

    rank_pos orders by helpful then rating, both descending; rank_neg by
    helpful descending then rating ascending.  A NULL helpful ranks first, a
    NULL rating first when descending and last when ascending.  Rows with
    either rank <= n are kept once, ties included, ordered by helpful then
    rating descending with NULLs first.
    """
    rows = _reviews_of_asin(product, review, asin).select(*REVIEW_COLUMNS)
    pairs = rows.groupBy("helpful", "rating").agg(F.count(F.lit(1)).alias("n"))
    # At most 2n pairs qualify, so broadcasting them is bounded by n.
    keep = F.broadcast(_qualifying_pairs(pairs.withColumn("_all", F.lit(0)), ["_all"], n).drop("_all"))
    out = _keep_pairs(rows.withColumn("_all", F.lit(0)), keep.withColumn("_all", F.lit(0)), ["_all"])
    return out.select(*REVIEW_COLUMNS).orderBy(F.col("helpful").desc_nulls_first(),
                                               F.col("rating").desc_nulls_first())


def most_helpful_reviews_all(product: DataFrame, review: DataFrame, n: int = 5) -> DataFrame:
    """most_helpful_reviews for every product at once, ranked within each product."""
    # Reduce reviews to (product, helpful, rating) pairs before meeting the product
    # table, so a product with a huge share of the reviews joins as a few rows.
    pairs = (review.groupBy("id_product", "helpful", "rating").agg(F.count(F.lit(1)).alias("n"))
             .join(product.select(F.col("id").alias("id_product")).distinct(), "id_product", "left_semi"))
    keep = _qualifying_pairs(pairs, ["id_product"], n)
    out = _keep_pairs(review, keep, ["id_product"])
    return out.select("id_product", *REVIEW_COLUMNS)


def better_selling_similar(product: DataFrame, product_similar: DataFrame, asin: str) -> DataFrame:
    """Similar products (outgoing links) that sell better than the given one, best first."""
    p1 = product.where(F.col("asin") == F.lit(asin)).select(
        F.col("id").alias("p1_id"), F.col("salesrank").alias("p1_rank"))
    return (_better_selling(p1, product, product_similar)
            .select("asin_similar", "title", "salesrank")
            .orderBy(F.col("salesrank").asc(), F.col("asin_similar").asc(), F.col("title").asc_nulls_last()))


def better_selling_similar_all(product: DataFrame, product_similar: DataFrame) -> DataFrame:
    """better_selling_similar for every product, keyed by the source product id."""
    p1 = product.select(F.col("id").alias("p1_id"), F.col("salesrank").alias("p1_rank"))
    return _better_selling(p1, product, product_similar).select(
        F.col("p1_id").alias("id_product"), "asin_similar", "title", "salesrank")


def _better_selling(p1: DataFrame, product: DataFrame, product_similar: DataFrame) -> DataFrame:
    p2 = product.select(F.col("asin").alias("asin_similar"), "title", "salesrank")
    edges = product_similar.select(F.col("id_product").alias("p1_id"), "asin_similar")
    return (p1.where(F.col("p1_rank").isNotNull())
            .join(edges, "p1_id")
            .join(p2, "asin_similar")
            .where(F.col("salesrank") < F.col("p1_rank")))


def daily_rating(product: DataFrame, review: DataFrame, asin: str) -> DataFrame:
    """Mean rating of one product's reviews per review day, in date order."""
    rows = _reviews_of_asin(product, review, asin)
    return (rows.groupBy("data").agg(F.avg(F.col("rating").cast("double")).alias("media_diaria"))
            .orderBy("data"))


def daily_rating_all(product: DataFrame, review: DataFrame) -> DataFrame:
    """Per product and review day: mean rating and review rows (known products only)."""
    per_day = review.groupBy("id_product", "data").agg(
        F.avg(F.col("rating").cast("double")).alias("media_diaria"),
        F.count(F.lit(1)).alias("reviews"))
    return per_day.join(product.select(F.col("id").alias("id_product")).distinct(), "id_product", "left_semi")


def top_sellers_by_group(product: DataFrame, n: int = 10) -> DataFrame:
    """The n best (lowest) sales ranks in each group; NULL group last.

    ``row_number`` followed by a ``<= n`` filter is planned with a group
    limit that trims each partition before the shuffle, so the large Book
    group never moves whole.
    """
    order = [F.col("salesrank").asc(), F.col("asin").asc_nulls_last(), F.col("title").asc_nulls_last()]
    w = Window.partitionBy("grupo").orderBy(*order)
    ranked = (product.where(F.col("salesrank").isNotNull())
              .select("grupo", "asin", "title", "salesrank", F.row_number().over(w).alias("pos")))
    return (ranked.where(F.col("pos") <= n)
            .orderBy(F.col("grupo").asc_nulls_last(), F.col("pos"))
            .select("grupo", "asin", "title", "salesrank"))


def _review_stats_per_product(review: DataFrame) -> DataFrame:
    """One row per reviewed product: review rows and mergeable rating and ratio parts."""
    return review.groupBy("id_product").agg(
        F.count(F.lit(1)).alias("reviews"), *rating_parts(), *ratio_parts())


def most_helpful_products(product: DataFrame, review: DataFrame, n: int = 10) -> DataFrame:
    """The n (asin, title) groups with the highest mean helpfulness ratio, NULL last."""
    stats = _review_stats_per_product(review)
    joined = stats.join(product.select(F.col("id").alias("id_product"), "asin", "title"), "id_product")
    groups = joined.groupBy("asin", "title").agg(
        F.sum("ratio_sum").alias("ratio_sum"), F.sum("ratio_n").alias("ratio_n"))
    scored = groups.select("asin", "title", mean_of("ratio_sum", "ratio_n").alias("media_util"))
    return (scored.orderBy(F.round("media_util", 6).desc_nulls_last(),
                           F.col("asin").asc_nulls_last(), F.col("title").asc_nulls_last())
            .limit(n))


def most_helpful_categories(product: DataFrame, review: DataFrame, category_product: DataFrame,
                            category: DataFrame, n: int = 5) -> DataFrame:
    """The n category names with the highest mean helpfulness ratio of linked reviews.

    A review counts once per (product row, link row, category row) it joins,
    so ancestors score and ids sharing a name merge.  Reviews are reduced to
    per-product ratio parts first; product rows only contribute multiplicity.
    """
    stats = _review_stats_per_product(review).select("id_product", "ratio_sum", "ratio_n")
    product_rows = product.groupBy(F.col("id").alias("id_product")).agg(F.count(F.lit(1)).alias("k"))
    links = category_product.select("id_product", "id_category")
    names = category.select(F.col("id").alias("id_category"), "nome")
    joined = (stats.join(product_rows, "id_product")
              .join(links, "id_product")
              .join(names, "id_category"))
    groups = joined.groupBy("nome").agg(
        F.sum(F.col("ratio_sum") * F.col("k")).alias("ratio_sum"),
        F.sum(F.col("ratio_n") * F.col("k")).alias("ratio_n"))
    scored = groups.select("nome", mean_of("ratio_sum", "ratio_n").alias("media_util"))
    return (scored.orderBy(F.round("media_util", 6).desc_nulls_last(), F.col("nome").asc_nulls_last())
            .limit(n))


def reviewer_group_counts(product: DataFrame, review: DataFrame) -> DataFrame:
    """Review rows per (customer, product group), every pair, no limit."""
    per_pc = review.groupBy("id_product", "id_custumer").agg(F.count(F.lit(1)).alias("c"))
    joined = split_join(per_pc, product.select(F.col("id").alias("id_product"), "grupo"), "id_product")
    return joined.groupBy("id_custumer", "grupo").agg(F.sum("c").alias("total_comentarios"))


def top_reviewers(product: DataFrame, review: DataFrame, n: int = 10) -> DataFrame:
    """The n (customer, group) pairs with the most reviews overall (not per group)."""
    return (reviewer_group_counts(product, review)
            .orderBy(F.col("total_comentarios").desc(), F.col("id_custumer").asc_nulls_last(),
                     F.col("grupo").asc_nulls_last())
            .limit(n))


def total_avg_reviews(review: DataFrame) -> DataFrame:
    """The summary view: mean rating and review rows per reviewed product."""
    return review.groupBy("id_product").agg(
        F.avg(F.col("rating").cast("double")).alias("avg_rating"),
        F.count(F.lit(1)).alias("total_reviews"))


def register_total_avg_reviews(review: DataFrame, name: str = "total_avg_reviews") -> DataFrame:
    """Register the summary as a view and return it."""
    df = total_avg_reviews(review)
    df.createOrReplaceTempView(name)
    return df


REPORT_NAMES = ["Q1", "Q2", "Q3", "Q4", "Q5", "Q6", "Q7"]


def seven_reports(store, asin: str) -> dict[str, DataFrame]:
    """The seven named reports for one ASIN, as lazy DataFrames."""
    return {
        "Q1": most_helpful_reviews(store.product, store.review, asin),
        "Q2": better_selling_similar(store.product, store.product_similar, asin),
        "Q3": daily_rating(store.product, store.review, asin),
        "Q4": top_sellers_by_group(store.product),
        "Q5": most_helpful_products(store.product, store.review),
        "Q6": most_helpful_categories(store.product, store.review, store.category_product,
                                      store.category),
        "Q7": top_reviewers(store.product, store.review),
    }


# Reference SQL (DuckDB dialect, tables registered as views under their names).
# The per-product reports take the most reviewed product, as the ready-made jobs do.
MOST_REVIEWED_PRODUCT_SQL = """
SELECT r.id_product, p.asin, p.title
FROM (SELECT id_product, count(*) AS n FROM review GROUP BY id_product) r
JOIN product p ON p.id = r.id_product
ORDER BY r.n DESC, r.id_product, p.asin NULLS LAST, p.title NULLS LAST
LIMIT 1
"""

MOST_HELPFUL_REVIEWS_SQL = f"""
WITH pick AS ({MOST_REVIEWED_PRODUCT_SQL}),
rows AS (SELECT r.* FROM review r JOIN product p ON p.id = r.id_product
         WHERE p.asin = (SELECT asin FROM pick)),
ranked AS (SELECT *,
             rank() OVER (ORDER BY helpful DESC NULLS FIRST, rating DESC NULLS FIRST) AS rank_pos,
             rank() OVER (ORDER BY helpful DESC NULLS FIRST, rating ASC NULLS LAST) AS rank_neg
           FROM rows)
SELECT id_custumer, rating, votes, helpful, data FROM ranked
WHERE rank_pos <= 5 OR rank_neg <= 5
ORDER BY helpful DESC NULLS FIRST, rating DESC NULLS FIRST
"""

MOST_HELPFUL_REVIEWS_ALL_SQL = """
WITH rows AS (SELECT * FROM review WHERE id_product IN (SELECT id FROM product)),
ranked AS (SELECT *,
             rank() OVER (PARTITION BY id_product ORDER BY helpful DESC NULLS FIRST, rating DESC NULLS FIRST) AS rp,
             rank() OVER (PARTITION BY id_product ORDER BY helpful DESC NULLS FIRST, rating ASC NULLS LAST) AS rn
           FROM rows)
SELECT id_product, id_custumer, rating, votes, helpful, data FROM ranked WHERE rp <= 5 OR rn <= 5
"""

WORST_RANKED_LINKED_PRODUCT_SQL = """
SELECT asin FROM product
WHERE salesrank IS NOT NULL AND asin IS NOT NULL AND id IN (SELECT id_product FROM product_similar)
ORDER BY salesrank DESC, asin
LIMIT 1
"""

BETTER_SELLING_SIMILAR_SQL = f"""
SELECT ps.asin_similar, p2.title, p2.salesrank
FROM product p1
JOIN product_similar ps ON ps.id_product = p1.id
JOIN product p2 ON p2.asin = ps.asin_similar
WHERE p1.asin = ({WORST_RANKED_LINKED_PRODUCT_SQL}) AND p2.salesrank < p1.salesrank
ORDER BY p2.salesrank
"""

BETTER_SELLING_SIMILAR_ALL_SQL = """
SELECT p1.id AS id_product, ps.asin_similar, p2.title, p2.salesrank
FROM product p1
JOIN product_similar ps ON ps.id_product = p1.id
JOIN product p2 ON p2.asin = ps.asin_similar
WHERE p2.salesrank < p1.salesrank
"""

DAILY_RATING_SQL = f"""
SELECT r.data, avg(r.rating)::DOUBLE AS media_diaria
FROM review r JOIN product p ON p.id = r.id_product
WHERE p.asin = (SELECT asin FROM ({MOST_REVIEWED_PRODUCT_SQL}))
GROUP BY r.data ORDER BY r.data
"""

DAILY_RATING_ALL_SQL = """
SELECT id_product, data, avg(rating)::DOUBLE AS media_diaria, count(*) AS reviews
FROM review WHERE id_product IN (SELECT id FROM product)
GROUP BY id_product, data
"""

TOP_SELLERS_BY_GROUP_SQL = """
SELECT grupo, asin, title, salesrank FROM (
  SELECT grupo, asin, title, salesrank,
         row_number() OVER (PARTITION BY grupo ORDER BY salesrank, asin NULLS LAST, title NULLS LAST) AS pos
  FROM product WHERE salesrank IS NOT NULL) t
WHERE pos <= 10
ORDER BY grupo NULLS LAST, pos
"""

MOST_HELPFUL_PRODUCTS_SQL = """
SELECT asin, title, media_util FROM (
  SELECT p.asin, p.title,
         avg(CASE WHEN r.votes <> 0 THEN r.helpful::DOUBLE / r.votes END) AS media_util
  FROM review r JOIN product p ON p.id = r.id_product
  GROUP BY p.asin, p.title) t
ORDER BY round(media_util, 6) DESC NULLS LAST, asin NULLS LAST, title NULLS LAST
LIMIT 10
"""

MOST_HELPFUL_CATEGORIES_SQL = """
SELECT nome, media_util FROM (
  SELECT c.nome, avg(CASE WHEN r.votes <> 0 THEN r.helpful::DOUBLE / r.votes END) AS media_util
  FROM review r
  JOIN product p ON p.id = r.id_product
  JOIN category_product cp ON cp.id_product = p.id
  JOIN category c ON c.id = cp.id_category
  GROUP BY c.nome) t
ORDER BY round(media_util, 6) DESC NULLS LAST, nome NULLS LAST
LIMIT 5
"""

REVIEWER_GROUP_COUNTS_SQL = """
SELECT r.id_custumer, p.grupo, count(*) AS total_comentarios
FROM review r JOIN product p ON p.id = r.id_product
GROUP BY r.id_custumer, p.grupo
"""

TOP_REVIEWERS_SQL = f"""
SELECT * FROM ({REVIEWER_GROUP_COUNTS_SQL}) t
ORDER BY total_comentarios DESC, id_custumer NULLS LAST, grupo NULLS LAST
LIMIT 10
"""

TOTAL_AVG_REVIEWS_SQL = """
SELECT id_product, avg(rating)::DOUBLE AS avg_rating, count(*) AS total_reviews
FROM review GROUP BY id_product
"""
