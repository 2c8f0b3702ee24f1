"""Loading a dump into the store, appending to it, and CSV export."""

import datetime as dt
import os
from collections import Counter

import pytest

from shelfscope.plans import export
from tests import tables


def _bag(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_export_csv_format(spark, workdir):
    # Made-up values covering quoting, blanks, NULL, empty text and a line break.
    df = spark.createDataFrame(
        [(1, "plain", dt.date(2001, 3, 7)), (2, 'a,b "c"', None), (3, "  padded  ", dt.date(2002, 1, 1)),
         (4, "", None), (5, None, None), (6, "two\nlines", dt.date(2003, 12, 31))],
        "id int, title string, data date")
    path = os.path.join(workdir, "out.csv")
    export.export_csv(df.orderBy("id"), path)
    with open(path.replace("file:", ""), "rb") as f:
        text = f.read().decode("utf-8")
    assert text == ('id,title,data\n1,plain,2001-03-07\n2,"a,b ""c""",\n3,  padded  ,2002-01-01\n4,,\n5,,\n'
                    '6,"two\nlines",2003-12-31\n')
    recs = [tuple(r) for r in export.csv_records(spark, path).collect()]
    assert recs[0] == (1, "id,title,data") and recs[-1] == (7, '6,"two\nlines",2003-12-31')


def test_export_empty_report_keeps_header(spark, workdir):
    df = spark.createDataFrame([], "grupo string, asin string")
    path = os.path.join(workdir, "empty.csv")
    export.export_csv(df, path)
    with open(path.replace("file:", ""), encoding="utf-8") as f:
        assert f.read() == "grupo,asin\n"


def test_run_reports_writes_seven_files(spark, workdir):
    s = tables.store(spark)
    counts = {r["report"]: r["rows"] for r in export.run_reports(s, "0000000001", workdir).collect()}
    assert list(counts) == [f"Q{i}" for i in range(1, 8)]
    for name, n in counts.items():
        with open(os.path.join(workdir, f"{name}.csv").replace("file:", ""), encoding="utf-8") as f:
            assert len(f.read().splitlines()) == n + 1
    unknown = {r["report"]: r["rows"] for r in export.run_reports(s, "nope", workdir + "-2").collect()}
    assert unknown["Q1"] == unknown["Q2"] == unknown["Q3"] == 0


def test_keyed_csv_upload_and_lookup(spark, workdir):
    from shelfscope import schema
    from shelfscope.operators import lookup
    src = os.path.join(workdir, "input.csv")
    # Made-up catalogue rows, written as a CSV file to upload.
    export.export_csv(tables.store(spark).product, src)
    stored = lookup.load_keyed_csv(spark, src, schema.PRODUCT, "id", os.path.join(workdir, "product_by_id"),
                                   bloom_columns=("title",))
    assert stored.count() == len(tables.PRODUCT)
    hit = lookup.lookup_by_id(stored, 1)
    assert hit.count() == 2
    assert "PushedFilters: [IsNotNull(id), EqualTo(id,1)]" in hit._jdf.queryExecution().executedPlan().toString()
    # CSV writes '' and NULL alike, so titles are checked on a non-empty one; blanks survive.
    assert lookup.lookup_by_title(stored, "Alpha").count() == 2
    assert lookup.lookup_by_asin(stored, "0000000006 ").count() == 1
