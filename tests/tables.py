"""Small store tables built by the tests, with the odd rows the reports must handle.

All values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd

from shelfscope import schema
from shelfscope.sources.tables import Store

D = dt.date

PRODUCT = [
    (1, "0000000001", "Alpha", "Book", 5, True),
    (1, "0000000001", "Alpha", "Book", 5, True),          # repeated row
    (2, "0000000002", "Beta", "Book", 5, True),           # tied rank
    (3, "0000000003", "", "Book", 0, True),               # empty title, rank 0
    (4, "0000000004", None, None, None, False),           # discontinued
    (5, "0000000005", "Gamma", "Music", -1, True),
    (6, "0000000006 ", "Delta", None, 7, True),           # trailing blank, NULL group
    (7, None, "Eps", "Music", 9, True),                   # NULL asin
]
CATEGORY = [(10, "Books"), (11, "Fiction"), (12, "Fiction"), (13, None), (14, "Music")]
HIERARCHY = [(100, 11, 10), (101, 12, 10), (102, 13, 13), (103, 11, 10), (104, 99, 14)]
CATEGORY_PRODUCT = [(200, 1, 10), (201, 1, 11), (202, 2, 10), (203, 2, 12), (204, 5, 14), (205, 1, 11),
                    (206, 42, 10)]
SIMILAR = [(300, 1, "0000000002"), (301, 2, "0000000001"), (302, 1, "0000000001"), (303, 3, "0000000002"),
           (304, 2, "9999999999"), (305, 42, "0000000001"), (306, 6, "0000000005"), (307, 1, "0000000002")]
REVIEW = [
    (1, 1, D(2001, 1, 1), "A1", 5, 10, 8),
    (2, 1, D(2001, 1, 1), "A2", 4, 10, 8),
    (3, 1, D(2001, 1, 2), "A3", 1, 10, 8),
    (4, 1, D(2001, 1, 2), "A4", None, None, None),
    (5, 1, D(2001, 1, 3), "A5", 3, 0, 0),
    (6, 1, D(2001, 1, 3), "A5", 3, 0, 0),                 # repeated content
    (7, 1, D(2001, 1, 4), "A6", 2, 4, 4),
    (8, 1, D(2001, 1, 4), "A7", 6, 4, 5),                 # invalid rating, helpful above votes
    (9, 2, D(2002, 2, 1), "A1", 5, 2, 1),
    (10, 2, D(2002, 2, 1), None, 0, 2, 2),
    (11, 5, D(2003, 3, 1), "A1 ", 4, 1, 1),
    (12, 42, D(2003, 3, 1), "A8", 4, 1, 1),               # unknown product
    (13, 6, D(2003, 3, 2), "A9", 5, 3, 0),
]


def frames() -> dict[str, pd.DataFrame]:
    cols = {name: [f.name for f in s.fields] for name, s in schema.TABLES.items()}
    data = {"product": PRODUCT, "category": CATEGORY, "review": REVIEW, "product_similar": SIMILAR,
            "category_hierarchy": HIERARCHY, "category_product": CATEGORY_PRODUCT}
    return {name: pd.DataFrame(rows, columns=cols[name]) for name, rows in data.items()}


def store(spark) -> Store:
    data = {"product": PRODUCT, "category": CATEGORY, "review": REVIEW, "product_similar": SIMILAR,
            "category_hierarchy": HIERARCHY, "category_product": CATEGORY_PRODUCT}
    return Store(**{name: spark.createDataFrame(rows, schema.TABLES[name]) for name, rows in data.items()})


def duck(spark_store: Store):
    """A DuckDB connection holding the same rows, with the schema's column types."""
    import duckdb
    con = duckdb.connect()
    for name in schema.TABLES:
        con.register(f"_{name}", spark_store.table(name).toArrow())
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM _{name}")
    return con
