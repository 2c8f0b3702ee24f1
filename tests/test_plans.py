"""Physical plans: built-in expressions only, bounded per-group work, pushed filters."""

import os

import pytest

from shelfscope import jobs
from shelfscope.sources import dump as D


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


ALL_JOBS = [jobs.most_helpful_reviews_all, jobs.daily_rating_all, jobs.better_selling_similar_all,
            jobs.top_sellers_by_group, jobs.most_helpful_categories, jobs.group_review_summary,
            jobs.two_hop_similar, jobs.validate_tables, jobs.extract_reviews, jobs.build_category_hierarchy]


@pytest.mark.parametrize("job", ALL_JOBS, ids=[j.__name__ for j in ALL_JOBS])
def test_no_python_in_the_plan(spark, data_dir, job):
    p = plan(job(spark, os.path.join(data_dir, "sf0.001")))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in p


@pytest.mark.parametrize("job", [jobs.most_helpful_reviews_all, jobs.daily_rating_all, jobs.extract_reviews,
                                 jobs.extract_products, jobs.two_hop_similar])
def test_no_single_partition_stage(spark, data_dir, job):
    assert "SinglePartition" not in plan(job(spark, os.path.join(data_dir, "sf0.001")))


@pytest.mark.parametrize("job", [jobs.top_sellers_by_group, jobs.top_reviewed_products_by_group,
                                 jobs.category_best_sellers])
def test_group_top_n_is_limited_before_the_shuffle(spark, data_dir, job):
    p = plan(job(spark, os.path.join(data_dir, "sf0.001")))
    assert p.count("WindowGroupLimit") >= 2  # a partial limit before the exchange, a final one after


def test_lookup_filter_reaches_the_scan(spark, data_dir):
    p = plan(jobs.lookup_by_asin(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(asin), EqualTo(asin," in p


def test_dump_lines_are_filled_by_blocks(spark, data_dir):
    md = spark.read.parquet(os.path.join(data_dir, "sf0.001", "meta_dump.parquet"))
    p = plan(D.parse_dump(md).lines)
    assert "hashpartitioning(file" in p and "_blk" in p


@pytest.mark.parametrize("job,pushed", [
    (jobs.reviews_in_date_range, "GreaterThanOrEqual(data,"),
    (jobs.products_in_rank_range, "GreaterThanOrEqual(salesrank,1)"),
    (jobs.most_helpful_reviews, "(id_product,"),
    (jobs.daily_rating, "(id_product,"),
])
def test_range_and_product_filters_reach_the_scan(spark, data_dir, job, pushed):
    # A one-id IN list is simplified to an equality, so both forms count.
    p = plan(job(spark, os.path.join(data_dir, "sf0.001")))
    pushed_part = p[p.index("PushedFilters"):] if "PushedFilters" in p else ""
    assert pushed in pushed_part
