"""Summaries over reviews, products, similar links and categories.

Every summary reduces reviews per product (or per product and customer,
or per product and day) before joining the product table.  The reduction
is partially aggregated on the map side, so a product holding a large
share of all reviews arrives at the join as a handful of rows instead of
one oversized partition.  Joins to product repeat rows for repeated
product rows, as an inner join over stored rows does; the pre-aggregated
sums are therefore multiplied, never averaged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.columns import helpful_ratio, mean_of, month_start, rating_parts, ratio_parts
from shelfscope.operators.skew import dealt, split_join


def _product_groups(product: DataFrame) -> DataFrame:
    """id_product -> grupo, one row per stored product row."""
    return product.select(F.col("id").alias("id_product"), "grupo")


def product_review_summary(review: DataFrame) -> DataFrame:
    """Per reviewed product: volume, mean rating and helpfulness, reviewers, first and last day."""
    return review.groupBy("id_product").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("rating").alias("rated"),
        F.avg(F.col("rating").cast("double")).alias("avg_rating"),
        F.avg(helpful_ratio()).alias("media_util"),
        F.countDistinct("id_custumer").alias("customers"),
        F.min("data").alias("first_day"),
        F.max("data").alias("last_day"),
    )


def group_review_summary(product: DataFrame, review: DataFrame) -> DataFrame:
    """Per product group: review rows, mean rating and helpfulness, distinct customers and products."""
    per_pc = review.groupBy("id_product", "id_custumer").agg(
        F.count(F.lit(1)).alias("rows"), *rating_parts(), *ratio_parts())
    joined = split_join(per_pc, _product_groups(product), "id_product")
    return joined.groupBy("grupo").agg(
        F.sum("rows").alias("reviews"),
        mean_of_sums("rating_sum", "rating_n").alias("avg_rating"),
        mean_of_sums("ratio_sum", "ratio_n").alias("media_util"),
        F.countDistinct("id_custumer").alias("customers"),
        F.countDistinct("id_product").alias("products"),
    )


def mean_of_sums(sum_col: str, n_col: str):
    """Aggregate expression: sum(sum_col) / sum(n_col), NULL when nothing was counted."""
    n = F.sum(n_col)
    return F.when(n > 0, F.sum(sum_col).cast("double") / n)


def category_review_summary(review: DataFrame, category_product: DataFrame) -> DataFrame:
    """Per category id: the reviews of its linked products (each link row repeats them)."""
    per_product = review.groupBy("id_product").agg(
        F.count(F.lit(1)).alias("rows"), *rating_parts(), *ratio_parts())
    links = category_product.select("id_product", "id_category")
    joined = per_product.join(links, "id_product")
    return joined.groupBy("id_category").agg(
        F.sum("rows").alias("reviews"),
        F.countDistinct("id_product").alias("products"),
        mean_of_sums("rating_sum", "rating_n").alias("avg_rating"),
        mean_of_sums("ratio_sum", "ratio_n").alias("media_util"),
    )


def reviewer_activity(review: DataFrame) -> DataFrame:
    """Per customer code (NULL one group): volume, distinct products, mean rating, active span."""
    return review.groupBy("id_custumer").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.countDistinct("id_product").alias("products"),
        F.avg(F.col("rating").cast("double")).alias("avg_rating"),
        F.min("data").alias("first_day"),
        F.max("data").alias("last_day"),
    )


def repeat_reviewers(review: DataFrame) -> DataFrame:
    """(customer, product) pairs with two or more reviews; NULL customers left out."""
    known = review.where(F.col("id_custumer").isNotNull()).select("id_custumer", "id_product", "data")
    return (dealt(known, "id_custumer", "id_product", size=review.count())
            .groupBy("id_custumer", "id_product").agg(
                F.count(F.lit(1)).alias("reviews"),
                F.countDistinct("data").alias("days"),
                F.min("data").alias("first_day"),
                F.max("data").alias("last_day"))
            .where(F.col("reviews") >= 2))


def daily_rating_by_group(product: DataFrame, review: DataFrame) -> DataFrame:
    """Per product group and review day: mean rating and review rows."""
    per_day = review.groupBy("id_product", "data").agg(F.count(F.lit(1)).alias("rows"), *rating_parts())
    joined = per_day.join(_product_groups(product), "id_product")
    return joined.groupBy("grupo", "data").agg(
        mean_of_sums("rating_sum", "rating_n").alias("media_diaria"),
        F.sum("rows").alias("reviews"))


def monthly_review_counts(product: DataFrame, review: DataFrame) -> DataFrame:
    """Per product group and calendar month: review rows, distinct customers, mean rating."""
    size = review.count()
    rows = review.select("id_product", month_start().alias("month"), "id_custumer", "rating")
    per_month = dealt(rows, "id_product", "month", "id_custumer", size=size).groupBy("id_product", "month", "id_custumer").agg(
        F.count(F.lit(1)).alias("rows"), *rating_parts())
    joined = split_join(per_month, _product_groups(product), "id_product")
    sums = [F.sum(c).alias(c) for c in ("rows", "rating_sum", "rating_n")]
    per_customer = dealt(joined, "grupo", "month", "id_custumer", size=size).groupBy("grupo", "month", "id_custumer").agg(*sums)
    return per_customer.groupBy("grupo", "month").agg(
        F.sum("rows").alias("reviews"),
        F.count("id_custumer").alias("customers"),
        mean_of_sums("rating_sum", "rating_n").alias("avg_rating"))


def rating_distribution_by_product(review: DataFrame) -> DataFrame:
    """Per reviewed product: rows per star rating 1-5, and rows with no valid rating."""
    stars = [F.count(F.when(F.col("rating") == s, 1)).alias(f"stars_{s}") for s in range(1, 6)]
    other = F.count(F.when(~F.coalesce(F.col("rating").between(1, 5), F.lit(False)), 1)).alias("other")
    return review.groupBy("id_product").agg(*stars, other)


def top_reviewed_products_by_group(product: DataFrame, review: DataFrame, n: int = 10) -> DataFrame:
    """The n most reviewed product rows in each group, ties by asin then title (NULL last).

    Counting reviews per product is a partial aggregation; the per-group
    ranking is planned with a group limit that keeps at most n rows per
    group in every partition before the shuffle, so the largest group never
    moves whole.
    """
    counts = review.groupBy("id_product").agg(F.count(F.lit(1)).alias("reviews"))
    rows = product.select(F.col("id").alias("id_product"), "grupo", "asin", "title").join(counts, "id_product")
    w = Window.partitionBy("grupo").orderBy(F.col("reviews").desc(), F.col("asin").asc_nulls_last(),
                                            F.col("title").asc_nulls_last())
    ranked = rows.select("grupo", "asin", "title", "reviews", F.row_number().over(w).alias("pos"))
    return (ranked.where(F.col("pos") <= n)
            .orderBy(F.col("grupo").asc_nulls_last(), "pos")
            .select("grupo", "asin", "title", "reviews"))


def helpfulness_by_rating(review: DataFrame) -> DataFrame:
    """Per rating value as stored (invalid and NULL included): how helpful reviews were found."""
    counted = (F.col("votes") > 0) & F.col("helpful").isNotNull()
    votes_sum = F.sum(F.when(counted, F.col("votes").cast("long")))
    helpful_sum = F.sum(F.when(counted, F.col("helpful").cast("long")))
    return review.groupBy("rating").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.when(F.col("votes") > 0, 1)).alias("voted"),
        F.avg(helpful_ratio()).alias("media_util"),
        F.when(votes_sum > 0, helpful_sum.cast("double") / votes_sum).alias("helpful_share"),
    )


def salesrank_stats_by_group(product: DataFrame) -> DataFrame:
    """Per product group over stored rows: counts, active and ranked rows, rank spread."""
    return product.groupBy("grupo").agg(
        F.count(F.lit(1)).alias("products"),
        F.count(F.when(F.col("active"), 1)).alias("active_rows"),
        F.count("salesrank").alias("ranked"),
        F.min("salesrank").alias("best"),
        F.max("salesrank").alias("worst"),
        F.avg(F.col("salesrank").cast("double")).alias("avg_rank"),
    )


def products_without_reviews(product: DataFrame, review: DataFrame) -> DataFrame:
    """Stored product rows (repeats kept) whose id no review names."""
    reviewed = review.select(F.col("id_product").alias("id")).distinct()
    return product.join(reviewed, "id", "left_anti").select("id", "asin", "title", "grupo", "active")


def category_product_counts(category_product: DataFrame) -> DataFrame:
    """Per linked category id: distinct products and link rows."""
    return category_product.groupBy("id_category").agg(
        F.countDistinct("id_product").alias("products"),
        F.count(F.lit(1)).alias("links"))


def category_name_collisions(category: DataFrame) -> DataFrame:
    """Category names (exact text, NULL left out) held by two or more distinct ids."""
    return (category.where(F.col("nome").isNotNull())
            .groupBy("nome").agg(F.countDistinct("id").alias("ids"))
            .where(F.col("ids") >= 2))


def duplicate_reviews(review: DataFrame) -> DataFrame:
    """Groups of reviews equal in every column but id (NULL equals NULL), with copies and first id."""
    content = ["id_product", "data", "id_custumer", "rating", "votes", "helpful"]
    return (review.groupBy(*content).agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select("first_id", *content, "copies"))


def approx_distinct_reviewers_by_group(product: DataFrame, review: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct customers per product group, from mergeable HLL sketches.

    One sketch per product is built with partial aggregation, so the hot
    product is summarised where its reviews lie; the sketches are joined to
    the product groups and unioned per group.  With lg_k = 14 the relative
    standard error is below 1%.
    """
    # A sketch skips NULL and empty strings; the prefix makes an empty customer code count.
    customer = F.concat(F.lit("x"), F.col("id_custumer"))
    sketches = review.groupBy("id_product").agg(F.hll_sketch_agg(customer, lg_k).alias("sketch"))
    joined = sketches.join(_product_groups(product), "id_product")
    return joined.groupBy("grupo").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("customers_estimate"))


def approx_salesrank_quantiles_by_group(product: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per product group: ranked rows and approximate median and 90th percentile sales rank."""
    ranked = product.where(F.col("salesrank").isNotNull())
    q = F.percentile_approx("salesrank", [0.5, 0.9], accuracy)
    return (ranked.groupBy("grupo").agg(F.count(F.lit(1)).alias("ranked"), q.alias("q"))
            .select("grupo", "ranked", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90")))




def category_best_sellers(product: DataFrame, category_product: DataFrame, n: int = 10) -> DataFrame:
    """The n best-ranked product rows linked to each category (ancestors included).

    Links are de-duplicated per (product, category) first.  Root categories
    link to most products; the per-category top-n is planned with a group
    limit, so every partition keeps at most n rows per category before the
    shuffle and no category moves whole.
    """
    links = category_product.select("id_product", "id_category").distinct()
    ranked_products = product.where(F.col("salesrank").isNotNull()).select(
        F.col("id").alias("id_product"), "asin", "title", "salesrank")
    rows = links.join(ranked_products, "id_product")
    w = Window.partitionBy("id_category").orderBy(
        "salesrank", F.col("asin").asc_nulls_last(), F.col("title").asc_nulls_last(), "id_product")
    return (rows.select("id_category", "id_product", "asin", "title", "salesrank",
                        F.row_number().over(w).alias("position"))
            .where(F.col("position") <= n))


def reviewer_rating_bias(review: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Per customer with at least ``min_reviews`` rated reviews: how far their ratings sit from
    the mean rating of the products they reviewed (positive = kinder than average).

    Each review is compared with its product's mean over all non-NULL
    ratings.  The per-product means meet the reviews in a split join, so a
    product holding a large share of the reviews is joined by broadcast.
    """
    rated = review.where(F.col("rating").isNotNull() & F.col("id_custumer").isNotNull())
    means = rated.groupBy("id_product").agg(F.avg(F.col("rating").cast("double")).alias("product_mean"))
    joined = split_join(rated.select("id_product", "id_custumer", "rating"), means, "id_product")
    return (joined.groupBy("id_custumer").agg(
                F.count(F.lit(1)).alias("reviews"),
                F.avg(F.col("rating").cast("double")).alias("mean_rating"),
                F.avg(F.col("rating") - F.col("product_mean")).alias("bias"))
            .where(F.col("reviews") >= min_reviews))


def similar_rank_gap(product: DataFrame, product_similar: DataFrame) -> DataFrame:
    """Per source product group: how the sales ranks of named similar products compare.

    Over links whose source and target product rows both have a rank (inner
    joins over stored rows, as better_selling_similar uses): links, better
    (target sells strictly better), and avg_gap, the mean of source rank
    minus target rank.  Targets are joined on the ASIN with a split join,
    since a best seller is named by a large share of all links.
    """
    src = product.where(F.col("salesrank").isNotNull()).select(
        F.col("id").alias("id_product"), "grupo", F.col("salesrank").alias("src_rank"))
    dst = product.where(F.col("salesrank").isNotNull() & F.col("asin").isNotNull()).select(
        F.col("asin").alias("asin_similar"), F.col("salesrank").alias("dst_rank"))
    links = product_similar.select("id_product", "asin_similar").join(src, "id_product")
    joined = split_join(links, dst, "asin_similar")
    gap = (F.col("src_rank") - F.col("dst_rank")).cast("double")
    return joined.groupBy("grupo").agg(
        F.count(F.lit(1)).alias("links"),
        F.count(F.when(F.col("dst_rank") < F.col("src_rank"), 1)).alias("better"),
        F.avg(gap).alias("avg_gap"))

def review_bursts(review: DataFrame, days: int = 7) -> DataFrame:
    """Per product, the ``days`` days in a row with the most reviews, and the mean ratings in and outside them.

    A period begins on a day with a review; of equally busy ones the earliest counts.  Reviews
    are first added up per day, so a product brings at most one row per calendar day to its window.
    Reviews without a date count in the totals only.
    """
    daily = review.groupBy("id_product", "data").agg(F.count(F.lit(1)).alias("n"), *rating_parts())
    day = F.datediff("data", F.lit("1970-01-01"))
    period = Window.partitionBy("id_product").orderBy(day).rangeBetween(0, days - 1)
    sums = daily.select("id_product", "data", "n", "rating_sum", "rating_n", *[
        F.when(F.col("data").isNotNull(), F.sum(c).over(period)).alias(f"in_{c}") for c in ("n", "rating_sum", "rating_n")])
    best = F.max_by(F.struct("data", "in_n", "in_rating_sum", "in_rating_n"), F.struct("in_n", -day))
    totals = (sums.groupBy("id_product").agg(best.alias("b"), *[F.sum(c).alias(c) for c in ("n", "rating_sum", "rating_n")])
              .select("id_product", "b.*", "n", (F.col("rating_sum") - F.coalesce("b.in_rating_sum", F.lit(0))).alias("out_rating_sum"),
                      (F.col("rating_n") - F.coalesce("b.in_rating_n", F.lit(0))).alias("out_rating_n")))
    return totals.select("id_product", F.col("data").alias("first_day"), F.coalesce("in_n", F.lit(0)).cast("long").alias("reviews"),
                         F.col("n").alias("total_reviews"), mean_of("in_rating_sum", "in_rating_n").alias("avg_rating"),
                         mean_of("out_rating_sum", "out_rating_n").alias("other_avg_rating"))


# Reference SQL (DuckDB dialect, tables registered as views under their names).
_RATIO = "CASE WHEN votes <> 0 THEN helpful::DOUBLE / votes END"

PRODUCT_REVIEW_SUMMARY_SQL = f"""
SELECT id_product, count(*) AS reviews, count(rating) AS rated, avg(rating)::DOUBLE AS avg_rating,
       avg({_RATIO}) AS media_util, count(DISTINCT id_custumer) AS customers,
       min(data) AS first_day, max(data) AS last_day
FROM review GROUP BY id_product
"""

GROUP_REVIEW_SUMMARY_SQL = f"""
SELECT p.grupo, count(*) AS reviews, avg(r.rating)::DOUBLE AS avg_rating,
       avg(CASE WHEN r.votes <> 0 THEN r.helpful::DOUBLE / r.votes END) AS media_util,
       count(DISTINCT r.id_custumer) AS customers, count(DISTINCT r.id_product) AS products
FROM review r JOIN product p ON p.id = r.id_product
GROUP BY p.grupo
"""

CATEGORY_REVIEW_SUMMARY_SQL = """
SELECT cp.id_category, count(*) AS reviews, count(DISTINCT r.id_product) AS products,
       avg(r.rating)::DOUBLE AS avg_rating,
       avg(CASE WHEN r.votes <> 0 THEN r.helpful::DOUBLE / r.votes END) AS media_util
FROM review r JOIN category_product cp ON cp.id_product = r.id_product
GROUP BY cp.id_category
"""

REVIEWER_ACTIVITY_SQL = """
SELECT id_custumer, count(*) AS reviews, count(DISTINCT id_product) AS products,
       avg(rating)::DOUBLE AS avg_rating, min(data) AS first_day, max(data) AS last_day
FROM review GROUP BY id_custumer
"""

REPEAT_REVIEWERS_SQL = """
SELECT id_custumer, id_product, count(*) AS reviews, count(DISTINCT data) AS days,
       min(data) AS first_day, max(data) AS last_day
FROM review WHERE id_custumer IS NOT NULL
GROUP BY id_custumer, id_product HAVING count(*) >= 2
"""

DAILY_RATING_BY_GROUP_SQL = """
SELECT p.grupo, r.data, avg(r.rating)::DOUBLE AS media_diaria, count(*) AS reviews
FROM review r JOIN product p ON p.id = r.id_product
GROUP BY p.grupo, r.data
"""

MONTHLY_REVIEW_COUNTS_SQL = """
SELECT p.grupo, date_trunc('month', r.data)::DATE AS month, count(*) AS reviews,
       count(DISTINCT r.id_custumer) AS customers, avg(r.rating)::DOUBLE AS avg_rating
FROM review r JOIN product p ON p.id = r.id_product
GROUP BY p.grupo, date_trunc('month', r.data)::DATE
"""

RATING_DISTRIBUTION_BY_PRODUCT_SQL = """
SELECT id_product,
       count(*) FILTER (WHERE rating = 1) AS stars_1, count(*) FILTER (WHERE rating = 2) AS stars_2,
       count(*) FILTER (WHERE rating = 3) AS stars_3, count(*) FILTER (WHERE rating = 4) AS stars_4,
       count(*) FILTER (WHERE rating = 5) AS stars_5,
       count(*) FILTER (WHERE rating IS NULL OR rating NOT BETWEEN 1 AND 5) AS other
FROM review GROUP BY id_product
"""

TOP_REVIEWED_PRODUCTS_BY_GROUP_SQL = """
WITH counts AS (SELECT id_product, count(*) AS reviews FROM review GROUP BY id_product),
ranked AS (
  SELECT p.grupo, p.asin, p.title, c.reviews,
         row_number() OVER (PARTITION BY p.grupo ORDER BY c.reviews DESC, p.asin NULLS LAST,
                            p.title NULLS LAST) AS pos
  FROM product p JOIN counts c ON c.id_product = p.id)
SELECT grupo, asin, title, reviews FROM ranked WHERE pos <= 10 ORDER BY grupo NULLS LAST, pos
"""

HELPFULNESS_BY_RATING_SQL = f"""
SELECT rating, count(*) AS reviews, count(*) FILTER (WHERE votes > 0) AS voted,
       avg({_RATIO}) AS media_util,
       CASE WHEN sum(votes) FILTER (WHERE votes > 0 AND helpful IS NOT NULL) > 0
            THEN sum(helpful) FILTER (WHERE votes > 0 AND helpful IS NOT NULL)::DOUBLE
                 / sum(votes) FILTER (WHERE votes > 0 AND helpful IS NOT NULL) END AS helpful_share
FROM review GROUP BY rating
"""

SALESRANK_STATS_BY_GROUP_SQL = """
SELECT grupo, count(*) AS products, count(*) FILTER (WHERE active) AS active_rows,
       count(salesrank) AS ranked, min(salesrank) AS best, max(salesrank) AS worst,
       avg(salesrank)::DOUBLE AS avg_rank
FROM product GROUP BY grupo
"""

PRODUCTS_WITHOUT_REVIEWS_SQL = """
SELECT id, asin, title, grupo, active FROM product p
WHERE NOT EXISTS (SELECT 1 FROM review r WHERE r.id_product = p.id)
"""

CATEGORY_PRODUCT_COUNTS_SQL = """
SELECT id_category, count(DISTINCT id_product) AS products, count(*) AS links
FROM category_product GROUP BY id_category
"""

CATEGORY_NAME_COLLISIONS_SQL = """
SELECT nome, count(DISTINCT id) AS ids FROM category WHERE nome IS NOT NULL
GROUP BY nome HAVING count(DISTINCT id) >= 2
"""

DUPLICATE_REVIEWS_SQL = """
SELECT min(id) AS first_id, id_product, data, id_custumer, rating, votes, helpful, count(*) AS copies
FROM review GROUP BY id_product, data, id_custumer, rating, votes, helpful HAVING count(*) >= 2
"""

CATEGORY_BEST_SELLERS_SQL = """
SELECT * FROM (
  SELECT l.id_category, p.id AS id_product, p.asin, p.title, p.salesrank,
         row_number() OVER (PARTITION BY l.id_category
                            ORDER BY p.salesrank, p.asin NULLS LAST, p.title NULLS LAST, p.id) AS position
  FROM (SELECT DISTINCT id_product, id_category FROM category_product) l
  JOIN product p ON p.id = l.id_product
  WHERE p.salesrank IS NOT NULL) t
WHERE position <= 10
"""

REVIEWER_RATING_BIAS_SQL = """
WITH rated AS (SELECT * FROM review WHERE rating IS NOT NULL AND id_custumer IS NOT NULL),
means AS (SELECT id_product, avg(rating)::DOUBLE AS product_mean FROM rated GROUP BY id_product)
SELECT r.id_custumer, count(*) AS reviews, avg(r.rating)::DOUBLE AS mean_rating,
       avg(r.rating - m.product_mean) AS bias
FROM rated r JOIN means m ON m.id_product = r.id_product
GROUP BY r.id_custumer HAVING count(*) >= 5
"""

SIMILAR_RANK_GAP_SQL = """
SELECT p1.grupo, count(*) AS links, count(*) FILTER (WHERE p2.salesrank < p1.salesrank) AS better,
       avg((p1.salesrank - p2.salesrank)::DOUBLE) AS avg_gap
FROM product_similar s
JOIN product p1 ON p1.id = s.id_product
JOIN product p2 ON p2.asin = s.asin_similar
WHERE p1.salesrank IS NOT NULL AND p2.salesrank IS NOT NULL
GROUP BY p1.grupo
"""

REVIEW_BURSTS_SQL = """
WITH starts AS (SELECT DISTINCT id_product, data FROM review),
periods AS (
  SELECT s.id_product, s.data, count(*) AS reviews FROM starts s
  JOIN review r ON r.id_product = s.id_product AND r.data BETWEEN s.data AND s.data + 6
  GROUP BY s.id_product, s.data
  QUALIFY row_number() OVER (PARTITION BY s.id_product ORDER BY count(*) DESC, s.data) = 1)
SELECT p.id_product, p.data AS first_day, p.reviews, count(*) AS total_reviews,
       avg(r.rating) FILTER (WHERE r.data BETWEEN p.data AND p.data + 6) AS avg_rating,
       avg(r.rating) FILTER (WHERE r.data NOT BETWEEN p.data AND p.data + 6) AS other_avg_rating
FROM periods p JOIN review r ON r.id_product = p.id_product
GROUP BY p.id_product, p.data, p.reviews
"""
