"""Reports, summaries and checks on small hand-built tables with ties, NULLs and repeats."""

import datetime as dt

import pytest

from shelfscope.operators import graph, lookup
from shelfscope.plans import reports, summaries
from tests import tables
from tests.oracle import assert_same, bag


@pytest.fixture(scope="module")
def store(spark):
    return tables.store(spark)


@pytest.fixture(scope="module")
def con(store):
    return tables.duck(store)


def test_most_helpful_reviews_ties_and_nulls(store):
    rows = reports.most_helpful_reviews(store.product, store.review, "0000000001").collect()
    # Product 1 has two stored rows, so each review appears twice; NULL helpful ranks first.
    assert rows[0]["helpful"] is None and rows[1]["helpful"] is None
    helpful = [r["helpful"] for r in rows]
    assert helpful == sorted(helpful, key=lambda h: (h is not None, -(h or 0)))
    # NULL twice (rank 1), then helpful 8: ratings 5 and 4 by rank_pos, 1 by rank_neg, each twice.
    assert len(rows) == 8
    assert reports.most_helpful_reviews(store.product, store.review, "missing").count() == 0


def test_most_helpful_reviews_matches_sql(store, con):
    sql = reports.MOST_HELPFUL_REVIEWS_SQL.replace(
        "(SELECT asin FROM pick)", "'0000000001'")
    assert_same(reports.most_helpful_reviews(store.product, store.review, "0000000001"), con, sql)


def test_better_selling_similar_excludes_self_and_nulls(store):
    out = reports.better_selling_similar(store.product, store.product_similar, "0000000003").collect()
    assert out == []  # rank 0 is already best
    out = reports.better_selling_similar(store.product, store.product_similar, "0000000006 ").collect()
    assert [tuple(r) for r in out] == [("0000000005", "Gamma", -1)]
    # product 1 links to itself and to 2 (same rank): neither sells strictly better
    assert reports.better_selling_similar(store.product, store.product_similar, "0000000001").count() == 0


def test_daily_rating_per_day(store):
    out = {r["data"]: r["media_diaria"] for r in
           reports.daily_rating(store.product, store.review, "0000000001").collect()}
    assert out[dt.date(2001, 1, 2)] == 1.0   # NULL rating ignored
    assert out[dt.date(2001, 1, 4)] == 4.0   # invalid 6 averaged as stored


def test_top_sellers_null_group_last(store):
    rows = [tuple(r) for r in reports.top_sellers_by_group(store.product).collect()]
    assert rows[-1][0] is None
    assert rows[0] == ("Book", "0000000003", "", 0)


@pytest.mark.parametrize("fn,sql", [
    (lambda s: reports.most_helpful_reviews_all(s.product, s.review), reports.MOST_HELPFUL_REVIEWS_ALL_SQL),
    (lambda s: reports.better_selling_similar_all(s.product, s.product_similar),
     reports.BETTER_SELLING_SIMILAR_ALL_SQL),
    (lambda s: reports.daily_rating_all(s.product, s.review), reports.DAILY_RATING_ALL_SQL),
    (lambda s: reports.top_sellers_by_group(s.product), reports.TOP_SELLERS_BY_GROUP_SQL),
    (lambda s: reports.most_helpful_products(s.product, s.review), reports.MOST_HELPFUL_PRODUCTS_SQL),
    (lambda s: reports.most_helpful_categories(s.product, s.review, s.category_product, s.category),
     reports.MOST_HELPFUL_CATEGORIES_SQL),
    (lambda s: reports.top_reviewers(s.product, s.review), reports.TOP_REVIEWERS_SQL),
    (lambda s: reports.total_avg_reviews(s.review), reports.TOTAL_AVG_REVIEWS_SQL),
    (lambda s: summaries.group_review_summary(s.product, s.review), summaries.GROUP_REVIEW_SUMMARY_SQL),
    (lambda s: summaries.category_review_summary(s.review, s.category_product),
     summaries.CATEGORY_REVIEW_SUMMARY_SQL),
    (lambda s: summaries.monthly_review_counts(s.product, s.review), summaries.MONTHLY_REVIEW_COUNTS_SQL),
    (lambda s: summaries.rating_distribution_by_product(s.review), summaries.RATING_DISTRIBUTION_BY_PRODUCT_SQL),
    (lambda s: summaries.top_reviewed_products_by_group(s.product, s.review),
     summaries.TOP_REVIEWED_PRODUCTS_BY_GROUP_SQL),
    (lambda s: summaries.helpfulness_by_rating(s.review), summaries.HELPFULNESS_BY_RATING_SQL),
    (lambda s: summaries.duplicate_reviews(s.review), summaries.DUPLICATE_REVIEWS_SQL),
    (lambda s: graph.two_hop_similar(s.product, s.product_similar), graph.TWO_HOP_SIMILAR_SQL),
    (lambda s: graph.reciprocal_similar_pairs(s.product, s.product_similar), graph.RECIPROCAL_SIMILAR_PAIRS_SQL),
    (lambda s: graph.similar_in_degree(s.product, s.product_similar), graph.SIMILAR_IN_DEGREE_SQL),
])
def test_small_tables_match_sql(store, con, fn, sql):
    assert_same(fn(store), con, sql)


def test_lookups(store):
    assert lookup.lookup_by_asin(store.product, "0000000006").count() == 0
    assert lookup.lookup_by_asin(store.product, "0000000006 ").count() == 1
    assert lookup.lookup_by_title(store.product, "").count() == 1
    assert lookup.lookup_by_id(store.product, 1).count() == 2
    ids = store.review.sparkSession.createDataFrame([(1,), (1,), (None,), (5,)], "v bigint")
    assert bag(lookup.lookup_by_ids(store.product, ids).select("id").collect()) == bag([(1,), (1,), (5,)])


def test_approximations_within_bounds(store):
    exact = {r["grupo"]: r["customers"] for r in summaries.group_review_summary(store.product, store.review).collect()}
    est = {r["grupo"]: r["customers_estimate"] for r in
           summaries.approx_distinct_reviewers_by_group(store.product, store.review).collect()}
    for g, v in exact.items():
        assert abs(est[g] - v) <= 0.05 * v
    q = {r["grupo"]: r for r in summaries.approx_salesrank_quantiles_by_group(store.product).collect()}
    assert q["Book"]["ranked"] == 4 and q["Book"]["p50"] == 5
