"""Repairing a store, changes that a new dump delivers, the catalog, CSV tables and PageRank.  All values are made up."""

import os
import uuid

import numpy as np
import pytest

from shelfscope import jobs, schema
from shelfscope.operators import graph
from shelfscope.sources import delimited
from shelfscope.sources.tables import create_catalog, read_table
from tests.tables import PRODUCT, REVIEW, store


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_catalog_is_the_same_after_a_second_run(spark, data_dir):
    name, folder = "shelfscope_test_" + uuid.uuid4().hex[:8], os.path.join(data_dir, "odd")
    first = _rows(create_catalog(spark, name, folder))
    assert first == _rows(create_catalog(spark, name, folder))
    expected = [(t, "table", ",".join(s.names), read_table(spark, folder, t).count()) for t, s in schema.TABLES.items()]
    products = read_table(spark, folder, "review").select("id_product").distinct().count()
    assert first == sorted([*expected, ("total_avg_reviews", "view", "id_product,avg_rating,total_reviews", products)], key=str)


def test_csv_keeps_every_value(spark, workdir):
    odd = [(1, "a", "x\ny", "", 3, True), (1, "", "", "\r", None, None), (2, None, '"', " a ", 1, False), (3, ",", '"\n"', "a\r\nb\r", 1, False),
           (None,) * 6, (5, "\n\n", '""', "é漢\0", -1, True), (6, "#c", "\\", '\\"', 0, True), (7, '\n"\n', 'a"\n\n"b', "\t", 0, True)]
    df = spark.createDataFrame([*PRODUCT, *odd * 300], schema.PRODUCT)
    delimited.write_delimited(df.coalesce(2), workdir)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for split in (size, "4k"):  # records and quoted line breaks are cut anywhere
            spark.conf.set("spark.sql.files.maxPartitionBytes", split)
            assert _rows(delimited.read_delimited(spark, workdir, schema.PRODUCT)) == _rows(df)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_csv_header_must_name_the_columns(spark, workdir):
    spark.createDataFrame([("b,a\r\n2,x\r\n,\"\"\r",)], "value string").coalesce(1).write.text(workdir)
    struct = schema.T.StructType().add("a", "string").add("b", "integer")
    assert _rows(delimited.read_delimited(spark, workdir, struct)) == [("", None), ("x", 2)]
    with pytest.raises(ValueError, match="must name the columns"):
        delimited.read_delimited(spark, workdir, schema.CATEGORY)


def test_keyed_store_equals_the_table(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    assert _rows(jobs.load_keyed_csv(spark, folder)) == _rows(read_table(spark, folder, "product"))


def test_pagerank_equals_a_dense_solution(spark):
    rng = np.random.default_rng(5)
    n = 60
    product = spark.createDataFrame([(i, f"p{i}", None, None, None, True) for i in range(n)] + [(0, "p0", None, None, 1, True)], schema.PRODUCT)
    pairs = [(int(a), int(b)) for a, b in rng.integers(0, n, (150, 2)) if a % 7]  # some products link to nothing
    pairs += [(a, 3) for a in range(1, n, 2)] + pairs[:9]  # one product that many name, and repeated links
    similar = spark.createDataFrame([(i, a, f"p{b}") for i, (a, b) in enumerate(pairs)] + [(900, 1, "gone"), (901, 77, "p1")], schema.PRODUCT_SIMILAR)
    links = np.zeros((n, n))
    for a, b in pairs:
        links[b, a] = a != b
    out = links.sum(axis=0)
    moves = np.where(out > 0, links / np.maximum(out, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))
    found = {r.id_product: r for r in graph.similar_pagerank(product, similar).collect()}
    assert len(found) == n and all(abs(found[i]["rank"] / exact[i] - 1) < 0.01 for i in range(n))
    assert [found[i].in_links for i in range(n)] == links.sum(axis=1).tolist()
    assert graph.similar_pagerank(product.limit(0), similar).isEmpty()
