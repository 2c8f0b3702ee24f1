"""Category ancestry and depth against a plain breadth-first walk."""

import os
from collections import defaultdict, deque

import pyarrow.parquet as pq
import pytest

from shelfscope.operators import graph
from tests import tables


def walk(edges):
    parents = defaultdict(set)
    for c, p in edges:
        parents[c].add(p)
    out = {}
    for start in list(parents):
        seen, q = {}, deque([(p, 1) for p in parents[start]])
        while q:
            node, d = q.popleft()
            if node in seen:
                continue
            seen[node] = d
            q.extend((p, d + 1) for p in parents.get(node, ()))
        for anc, d in seen.items():
            out[(start, anc)] = d
    return out


def depths(nodes, edges):
    parents = defaultdict(set)
    for c, p in edges:
        parents[c].add(p)
    roots = {n for n in nodes if n not in parents}
    anc = walk(edges)
    result = {}
    for n in nodes:
        if n in roots:
            result[n] = (len(parents[n]), 0)
        else:
            ds = [d for (c, a), d in anc.items() if c == n and a in roots]
            result[n] = (len(parents[n]), min(ds) if ds else None)
    return result


@pytest.mark.parametrize("source", ["handmade", "odd", "sf0.001"])
def test_ancestors_and_depth(spark, data_dir, source):
    if source == "handmade":
        s = tables.store(spark)
        # A made-up cycle 20 -> 21 -> 22 -> 20 hanging below nothing, and a chain into it.
        extra = spark.createDataFrame([(900, 20, 21), (901, 21, 22), (902, 22, 20), (903, 23, 20)],
                                      s.category_hierarchy.schema)
        hierarchy, category = s.category_hierarchy.unionByName(extra), s.category
    else:
        folder = os.path.join(data_dir, source)
        hierarchy = spark.read.parquet(os.path.join(folder, "category_hierarchy.parquet"))
        category = spark.read.parquet(os.path.join(folder, "category.parquet"))
    edges = [(r[0], r[1]) for r in hierarchy.select("id_category", "id_category_pai").collect()]
    got = {(r[0], r[1]): r[2] for r in graph.category_ancestors(hierarchy).collect()}
    assert got == walk(edges)
    nodes = {r[0] for r in category.select("id").collect() if r[0] is not None} | {n for e in edges for n in e}
    got_depth = {r[0]: (r[1], r[2]) for r in graph.category_depth(category, hierarchy).collect()}
    assert got_depth == depths(nodes, edges)
