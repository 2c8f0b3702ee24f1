"""The Spark dump parser against a sequential reading of the same lines."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from shelfscope.sources import dump as D
from tests.dump_model import model

SCHEMA = T.StructType([T.StructField("file", T.StringType()), T.StructField("line_no", T.LongType()),
                       T.StructField("line", T.BinaryType())])

# A made-up dump for the test: CRLF lines, an invalid byte, an unterminated record,
# a categories count that swallows the reviews line, a short review line, a nameless
# node, a bracketed name, repeated similar words and a discontinued product.
HANDMADE = {
    "a.txt": [
        b"# comment", b"Total items: 4", b"",
        b"Id:   7", b"ASIN: 0000000007", b"  title: Caf\xff: the  ", b"  group: Book", b"  salesrank: 5",
        b"  similar: 3  0000000008  0000000008  short  B000000009X",
        b"  categories: 2", b"   |Books[1]|[9]|Live [Concert] [2]", b"   |Books[1]|Fiction[3]",
        b"  reviews: total: 3  downloaded: 3  avg rating: 4",
        b"    2001-3-7  customer: A1  rating: 5  votes: 2  helpful: 1",
        b"    too short line",
        b"    2001-03-07  customer: A1  rating: 5  votes: 2  helpful: 1", b"",
        b"Id:   8", b"ASIN: 0000000008", b"  discontinued product", b"",
        b"Id:   9", b"ASIN: 000000009X", b"  title: no end", b"",
    ],
    "b.txt": [
        b"Id: 10\r", b"ASIN: 0000000010\r", b"  title: \r", b"  categories: 3\r", b"   |Books[1]|Poetry[4]\r",
        b"  reviews: total: 1  downloaded: 1  avg rating: 4\r",
        b"    2002-1-1  customer: B2  rating: 4  votes: 0  helpful: 0\r",
        b"  group: Music\r",
        b"  reviews: total: 1  downloaded: 1  avg rating: 4\r",
        b"    2002-1-2  customer: B3  rating: 3  votes: 1  helpful: 1\r",
        b"   |Music[5]|Poetry[4]\r",
    ],
}


def _rows(spark, source):
    if isinstance(source, dict):
        rows = [(f, i + 1, bytearray(b)) for f, lines in source.items() for i, b in enumerate(lines)]
        return spark.createDataFrame(rows, SCHEMA), rows
    t = pq.read_table(source).to_pydict()
    rows = list(zip(t["file"], t["line_no"], t["line"]))
    return spark.read.parquet(source), rows


@pytest.fixture(scope="module", params=["handmade", "sf0.001", "odd"])
def parsed(request, spark, data_dir):
    source = {"handmade": HANDMADE,
              "sf0.001": os.path.join(data_dir, "sf0.001", "meta_dump.parquet"),
              "odd": os.path.join(data_dir, "odd", "meta_dump.parquet")}[request.param]
    if isinstance(source, str) and not os.path.exists(source):
        pytest.skip(f"no table at {source}")
    df, rows = _rows(spark, source)
    d = D.parse_dump(df, block_size=4)
    recs = D.records(d)
    return d, recs, model(rows)


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_read_dump(parsed):
    d, recs, m = parsed
    assert _bag(D.read_dump(d)) == Counter(m["read_dump"])


def test_quarantine(parsed):
    d, recs, m = parsed
    assert _bag(D.quarantine_unterminated_records(recs)) == Counter(m["quarantine"])


def test_products(parsed):
    d, recs, m = parsed
    assert _bag(D.extract_products(recs)) == Counter(m["products"])
    assert _bag(D.flag_discontinued(recs)) == Counter(m["discontinued"])


def test_similar(parsed):
    d, recs, m = parsed
    assert _bag(D.extract_similar(recs)) == Counter(m["similar"])


def test_category_paths(parsed):
    d, recs, m = parsed
    nodes = D.category_nodes(D.path_lines(d, recs))
    assert _bag(D.extract_category_paths(nodes)) == Counter(m["paths"])
    assert _bag(D.build_categories(nodes)) == Counter(m["categories"])
    assert _bag(D.build_category_product(nodes)) == Counter(m["category_product"])
    assert _bag(D.build_category_hierarchy(D.path_lines(d, recs))) == Counter(m["hierarchy"])


def test_reviews(parsed):
    d, recs, m = parsed
    assert _bag(D.extract_reviews(d)) == Counter(m["reviews"])


def test_handmade_details(spark):
    df, rows = _rows(spark, HANDMADE)
    m = model(rows)
    # The swallowed reviews line (record 10) leaves only the second reviews block.
    assert [r for r in m["reviews"] if r[0] == 10] == [(10, __import__("datetime").date(2002, 1, 2), "B3", 3, 1, 1)]
    assert (7, "0000000007", "Caf�: the  ", "Book", 5, True) in m["products"]
    assert m["quarantine"] == [("a.txt", 22, 9, 4)]


def test_file_summary(spark, parsed):
    d, recs, m = parsed
    from collections import defaultdict
    want = defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    for f, _, _, n_lines, _ in m["read_dump"]:
        want[f][1] += 1
    for f, *_ in m["quarantine"]:
        want[f][3] += 1
    got = {r["file"]: r for r in D.dump_file_summary(d.lines.select("file", "line_no").distinct(), d, recs).collect()}
    for f, w in want.items():
        assert got[f]["records"] == w[1]
        assert got[f]["quarantined"] == w[3]
        assert got[f]["loadable"] == w[1] - w[3]
    assert sum(r["reviews"] for r in got.values()) == len(m["reviews"])
    assert sum(r["discontinued"] for r in got.values()) == len(m["discontinued"])


def test_read_dump_text_plain_and_gzip(spark, workdir):
    import gzip
    folder = workdir.replace("file:", "")
    os.makedirs(folder, exist_ok=True)
    for name, lines in HANDMADE.items():
        body = b"\n".join(lines) + b"\n"
        with open(os.path.join(folder, name), "wb") as f:
            f.write(body)
        with gzip.open(os.path.join(folder, name + ".gz"), "wb") as f:
            f.write(body)
    got = D.read_dump_text(spark, folder)
    want = Counter((f, i + 1, bytes(b)) for f, lines in HANDMADE.items() for i, b in enumerate(lines))
    want_gz = Counter((f + ".gz", n, b) for f, n, b in want)
    assert Counter((r[0], r[1], bytes(r[2])) for r in got.collect()) == want + want_gz


def test_read_dump_text_many_splits(spark, workdir):
    folder = workdir.replace("file:", "")
    os.makedirs(folder, exist_ok=True)
    lines = [f"line {i} " .encode() * (i % 7 + 1) for i in range(5000)]
    with open(os.path.join(folder, "big.txt"), "wb") as f:
        f.write(b"\n".join(lines) + b"\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        got = D.read_dump_text(spark, folder)
        assert got.rdd.getNumPartitions() > 1
        assert sorted((r[1], bytes(r[2])) for r in got.collect()) == [(i + 1, b) for i, b in enumerate(lines)]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_copied_lines_count_once(spark):
    df, rows = _rows(spark, HANDMADE)
    # Repeat a review line, an Id line and a path line as exact copies of stored rows.
    copies = [r for r in rows if r[1] in (4, 14, 11)]
    doubled = df.unionByName(spark.createDataFrame(copies, SCHEMA))
    m = model(rows)
    d = D.parse_dump(doubled, block_size=4)
    recs = D.records(d)
    assert _bag(D.read_dump(d)) == Counter(m["read_dump"])
    assert _bag(D.extract_reviews(d)) == Counter(m["reviews"])
    assert _bag(D.extract_category_paths(D.category_nodes(D.path_lines(d, recs)))) == Counter(m["paths"])


def test_later_fields_give_the_id_and_continue_the_paths(spark):
    # A made-up record with two categories fields and an indented second Id field.
    lines = ["Id:   7", "ASIN: 0000000007", "  categories: 1", "   |Books[1]|Maps[2]", "  Id: 8", "  categories: 1",
             "   |Books[1]|Art[3]", "  reviews: total: 0  downloaded: 0  avg rating: 0"]
    rows = [("a", n, bytearray(t.encode())) for n, t in enumerate(lines, 1)]
    d = D.parse_dump(spark.createDataFrame(rows, "file string, line_no long, line binary"))
    recs = D.records(d)
    assert [r["id"] for r in D.extract_products(recs).collect()] == [8]
    paths = D.extract_category_paths(D.category_nodes(D.path_lines(d, recs))).collect()
    assert {(r["id_product"], r["path_no"], r["id_category"]) for r in paths} == {(7, 1, 1), (7, 1, 2), (7, 2, 1), (7, 2, 3)}
