"""Ready-to-run jobs: each takes a session and the folder holding the tables.

Every job reads the store tables (``<folder>/<table>.parquet``) or the raw
dump (``<folder>/meta_dump.parquet``) and returns a DataFrame.  Jobs whose
question needs a product (an ASIN, an id, a title) choose it from the data
with a small Spark query, so they run on any catalogue: the most reviewed
product for the per-product reports, and so on; the date and rank range
reads use the fixed ranges below.  Jobs that write (load, append, export,
the report run) write below a fresh folder inside the session's shared
working folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope import schema
from shelfscope.operators import communities, graph, integrity, keys, lookup
from shelfscope.plans import affinity, export, load, recommend, reports, summaries, upkeep
from shelfscope.session import scratch_path
from shelfscope.sources import dump as D
from shelfscope.sources import tables
from shelfscope.sources.delimited import write_delimited
from shelfscope.sources.tables import read_meta_dump, read_store

# Fixed parameters of the range reads: a calendar year of reviews and the top thousand ranks.
REVIEW_RANGE = ("2003-01-01", "2003-12-31")
RANK_RANGE = (1, 1000)


def _store(spark: SparkSession, folder: str):
    return read_store(spark, folder)


def most_reviewed_product(spark: SparkSession, folder: str):
    """(id, asin, title) of the stored product row with the most reviews; ties by id, asin, title."""
    s = _store(spark, folder)
    counts = s.review.groupBy("id_product").agg(F.count(F.lit(1)).alias("n"))
    row = (counts.join(s.product.select(F.col("id").alias("id_product"), "asin", "title"), "id_product")
           .orderBy(F.col("n").desc(), "id_product", F.col("asin").asc_nulls_last(),
                    F.col("title").asc_nulls_last())
           .select("id_product", "asin", "title").first())
    return row


def worst_ranked_linked_product(spark: SparkSession, folder: str) -> str:
    """ASIN of the ranked product with the highest (worst) sales rank that names similar products."""
    s = _store(spark, folder)
    linked = s.product_similar.select(F.col("id_product").alias("id")).distinct()
    row = (s.product.where(F.col("salesrank").isNotNull() & F.col("asin").isNotNull())
           .join(linked, "id", "left_semi")
           .orderBy(F.col("salesrank").desc(), "asin").select("asin").first())
    return row["asin"]


# Reports ---------------------------------------------------------------------

def most_helpful_reviews(spark, folder):
    s = _store(spark, folder)
    return reports.most_helpful_reviews(s.product, s.review, most_reviewed_product(spark, folder)["asin"])


def most_helpful_reviews_all(spark, folder):
    s = _store(spark, folder)
    return reports.most_helpful_reviews_all(s.product, s.review)


def better_selling_similar(spark, folder):
    s = _store(spark, folder)
    return reports.better_selling_similar(s.product, s.product_similar, worst_ranked_linked_product(spark, folder))


def better_selling_similar_all(spark, folder):
    s = _store(spark, folder)
    return reports.better_selling_similar_all(s.product, s.product_similar)


def daily_rating(spark, folder):
    s = _store(spark, folder)
    return reports.daily_rating(s.product, s.review, most_reviewed_product(spark, folder)["asin"])


def daily_rating_all(spark, folder):
    s = _store(spark, folder)
    return reports.daily_rating_all(s.product, s.review)


def top_sellers_by_group(spark, folder):
    return reports.top_sellers_by_group(_store(spark, folder).product)


def most_helpful_products(spark, folder):
    s = _store(spark, folder)
    return reports.most_helpful_products(s.product, s.review)


def most_helpful_categories(spark, folder):
    s = _store(spark, folder)
    return reports.most_helpful_categories(s.product, s.review, s.category_product, s.category)


def top_reviewers(spark, folder):
    s = _store(spark, folder)
    return reports.top_reviewers(s.product, s.review)


def total_avg_reviews(spark, folder):
    return reports.register_total_avg_reviews(_store(spark, folder).review)


def reviewer_group_counts(spark, folder):
    s = _store(spark, folder)
    return reports.reviewer_group_counts(s.product, s.review)


# Summaries -------------------------------------------------------------------

def product_review_summary(spark, folder):
    return summaries.product_review_summary(_store(spark, folder).review)


def group_review_summary(spark, folder):
    s = _store(spark, folder)
    return summaries.group_review_summary(s.product, s.review)


def category_review_summary(spark, folder):
    s = _store(spark, folder)
    return summaries.category_review_summary(s.review, s.category_product)


def reviewer_activity(spark, folder):
    return summaries.reviewer_activity(_store(spark, folder).review)


def repeat_reviewers(spark, folder):
    return summaries.repeat_reviewers(_store(spark, folder).review)


def daily_rating_by_group(spark, folder):
    s = _store(spark, folder)
    return summaries.daily_rating_by_group(s.product, s.review)


def monthly_review_counts(spark, folder):
    s = _store(spark, folder)
    return summaries.monthly_review_counts(s.product, s.review)


def rating_distribution_by_product(spark, folder):
    return summaries.rating_distribution_by_product(_store(spark, folder).review)


def top_reviewed_products_by_group(spark, folder):
    s = _store(spark, folder)
    return summaries.top_reviewed_products_by_group(s.product, s.review)


def helpfulness_by_rating(spark, folder):
    return summaries.helpfulness_by_rating(_store(spark, folder).review)


def salesrank_stats_by_group(spark, folder):
    return summaries.salesrank_stats_by_group(_store(spark, folder).product)


def products_without_reviews(spark, folder):
    s = _store(spark, folder)
    return summaries.products_without_reviews(s.product, s.review)


def category_product_counts(spark, folder):
    return summaries.category_product_counts(_store(spark, folder).category_product)


def category_name_collisions(spark, folder):
    return summaries.category_name_collisions(_store(spark, folder).category)


def duplicate_reviews(spark, folder):
    return summaries.duplicate_reviews(_store(spark, folder).review)


def approx_distinct_reviewers_by_group(spark, folder):
    s = _store(spark, folder)
    return summaries.approx_distinct_reviewers_by_group(s.product, s.review)


def approx_salesrank_quantiles_by_group(spark, folder):
    return summaries.approx_salesrank_quantiles_by_group(_store(spark, folder).product)


def category_best_sellers(spark, folder):
    s = _store(spark, folder)
    return summaries.category_best_sellers(s.product, s.category_product)


def reviewer_rating_bias(spark, folder):
    return summaries.reviewer_rating_bias(_store(spark, folder).review)


def similar_rank_gap(spark, folder):
    s = _store(spark, folder)
    return summaries.similar_rank_gap(s.product, s.product_similar)


# Graphs ----------------------------------------------------------------------

def similar_in_degree(spark, folder):
    s = _store(spark, folder)
    return graph.similar_in_degree(s.product, s.product_similar)


def reciprocal_similar_pairs(spark, folder):
    s = _store(spark, folder)
    return graph.reciprocal_similar_pairs(s.product, s.product_similar)


def two_hop_similar(spark, folder):
    s = _store(spark, folder)
    return graph.two_hop_similar(s.product, s.product_similar)


def similar_pagerank(spark, folder):
    s = _store(spark, folder)
    return graph.similar_pagerank(s.product, s.product_similar)


def category_ancestors(spark, folder):
    return graph.category_ancestors(_store(spark, folder).category_hierarchy)


def category_depth(spark, folder):
    s = _store(spark, folder)
    return graph.category_depth(s.category, s.category_hierarchy)


# Lookups ---------------------------------------------------------------------

def reviews_of_product(spark, folder):
    return lookup.reviews_of_product(_store(spark, folder).review, most_reviewed_product(spark, folder)["id_product"])


def reviews_in_date_range(spark, folder):
    return lookup.reviews_in_date_range(_store(spark, folder).review, *REVIEW_RANGE)


def products_in_rank_range(spark, folder):
    return lookup.products_in_rank_range(_store(spark, folder).product, *RANK_RANGE)


def lookup_by_id(spark, folder):
    return lookup.lookup_by_id(_store(spark, folder).product, most_reviewed_product(spark, folder)["id_product"])


def lookup_by_ids(spark, folder):
    s = _store(spark, folder)
    return lookup.lookup_by_ids(s.product, s.review.select("id_product"))


def lookup_by_title(spark, folder):
    title = most_reviewed_product(spark, folder)["title"]
    return lookup.lookup_by_title(_store(spark, folder).product, title if title is not None else "")


def lookup_by_asin(spark, folder):
    return lookup.lookup_by_asin(_store(spark, folder).product, most_reviewed_product(spark, folder)["asin"])


# Integrity -------------------------------------------------------------------

def check_unique(spark, folder):
    return integrity.check_unique(_store(spark, folder))


def check_foreign_keys(spark, folder):
    return integrity.check_foreign_keys(_store(spark, folder))


def check_domains(spark, folder):
    return integrity.check_domains(_store(spark, folder))


def check_required(spark, folder):
    return integrity.check_required(_store(spark, folder))


def validate_tables(spark, folder):
    return integrity.validate_tables(_store(spark, folder))


def resolve_similar(spark, folder):
    s = _store(spark, folder)
    return integrity.resolve_similar(s.product, s.product_similar)


def dangling_similar_edges(spark, folder):
    s = _store(spark, folder)
    return integrity.dangling_similar_edges(s.product, s.product_similar)


def apply_defaults(spark, folder):
    review = _store(spark, folder).review.drop("votes", "helpful")
    return keys.apply_defaults(review, "review")


# The raw dump ----------------------------------------------------------------

def _parsed(spark, folder):
    md = read_meta_dump(spark, folder)
    d = D.parse_dump(md)
    return md, d, D.records(d)


def read_dump(spark, folder):
    _, d, _ = _parsed(spark, folder)
    return D.read_dump(d)


def dump_file_summary(spark, folder):
    md, d, recs = _parsed(spark, folder)
    return D.dump_file_summary(md, d, recs)


def quarantine_unterminated_records(spark, folder):
    _, _, recs = _parsed(spark, folder)
    return D.quarantine_unterminated_records(recs)


def extract_products(spark, folder):
    _, _, recs = _parsed(spark, folder)
    return D.extract_products(recs)


def flag_discontinued(spark, folder):
    _, _, recs = _parsed(spark, folder)
    return D.flag_discontinued(recs)


def extract_similar(spark, folder):
    _, _, recs = _parsed(spark, folder)
    return D.extract_similar(recs)


def _nodes(spark, folder):
    _, d, recs = _parsed(spark, folder)
    return D.category_nodes(D.path_lines(d, recs))


def extract_category_paths(spark, folder):
    return D.extract_category_paths(_nodes(spark, folder))


def build_categories(spark, folder):
    return D.build_categories(_nodes(spark, folder))


def build_category_product(spark, folder):
    return D.build_category_product(_nodes(spark, folder))


def build_category_hierarchy(spark, folder):
    _, d, recs = _parsed(spark, folder)
    return D.build_category_hierarchy(D.path_lines(d, recs))


def extract_reviews(spark, folder):
    _, d, _ = _parsed(spark, folder)
    return D.extract_reviews(d)


def assign_ids(spark, folder):
    md, d, _ = _parsed(spark, folder)
    rows = keys.assign_ids(D.review_lines(d), keys.file_ranks(md))
    return rows.select("id", *D.REVIEW_FIELDS)


def insert_missing_categories(spark, folder):
    new = D.build_categories(_nodes(spark, folder))
    return keys.insert_missing(_store(spark, folder).category, new, ["id"])


def insert_missing_similar(spark, folder):
    md, d, recs = _parsed(spark, folder)
    s = _store(spark, folder)
    products = s.product.select("id", "asin").unionByName(D.extract_products(recs).select("id", "asin"))
    links = load.resolve_against(D.extract_similar(recs), products)
    return keys.insert_missing(s.product_similar, links, ["id_product", "asin_similar"])


def insert_missing_hierarchy(spark, folder):
    _, d, recs = _parsed(spark, folder)
    new = D.build_category_hierarchy(D.path_lines(d, recs))
    return keys.insert_missing(_store(spark, folder).category_hierarchy, new, ["id_category", "id_category_pai"])


def load_dump(spark, folder):
    return load.load_dump(read_meta_dump(spark, folder), scratch_path(spark, "store"))


def append_dump(spark, folder):
    target = scratch_path(spark, "store")
    load.copy_store(_store(spark, folder), target)
    return load.append_dump(read_meta_dump(spark, folder), target)


def load_keyed_csv(spark, folder):
    """The product table, written as CSV, loaded into a store keyed by id, and read back from it."""
    work = scratch_path(spark, "keyed")
    write_delimited(_store(spark, folder).product, f"{work}/csv")
    return lookup.load_keyed_csv(spark, f"{work}/csv", schema.PRODUCT, "id", f"{work}/product", ("asin", "title"))


def redelivered_changes(spark, folder):
    _, _, recs = _parsed(spark, folder)
    return upkeep.redelivered_changes(D.extract_products(recs), _store(spark, folder).product)


def repair_store(spark, folder):
    return upkeep.repair_store(_store(spark, folder), scratch_path(spark, "repaired"))


def refresh_store(spark, folder):
    """The stored tables as they are once the dump's products have replaced theirs."""
    return upkeep.refresh_store(read_meta_dump(spark, folder), _store(spark, folder), scratch_path(spark, "refreshed"))


def review_bursts(spark, folder):
    return summaries.review_bursts(_store(spark, folder).review)


def also_reviewed_products(spark, folder):
    return affinity.also_reviewed_products(_store(spark, folder).review)


def product_communities(spark, folder):
    s = _store(spark, folder)
    return communities.product_communities(s.product, s.product_similar)


def recommend_products(spark, folder):
    s = _store(spark, folder)
    return recommend.recommend_products(s.review, s.product)


def create_catalog(spark, folder):
    """A database of its own for each folder, so that the same folder gets the same tables again."""
    name = "shelfscope_" + hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:12]
    return tables.create_catalog(spark, name, folder)


# Export ------------------------------------------------------------------------

def export_csv(spark, folder):
    path = os.path.join(scratch_path(spark, "export"), "top_sellers_by_group.csv")
    export.export_csv(top_sellers_by_group(spark, folder), path)
    return export.csv_records(spark, path)


def run_reports(spark, folder):
    asin = most_reviewed_product(spark, folder)["asin"]
    return export.run_reports(_store(spark, folder), asin, scratch_path(spark, "reports"))

