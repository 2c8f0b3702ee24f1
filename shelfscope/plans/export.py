"""Writing reports as CSV files, and the seven-report run for one ASIN.

A report is written as one UTF-8 CSV file with a header, in the report's
row order: fields are quoted only when they hold a comma, a quote or a line
break (quotes doubled), blanks are kept, NULL and '' are both empty.  The
reports written here are bounded (top-n lists or one product's rows), so
``coalesce(1)`` after the final sort keeps the order without a shuffle;
an unbounded report would be written as a folder of ordered part files.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.plans.reports import REPORT_NAMES, seven_reports
from shelfscope.sources.tables import Store

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def export_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as the single headed CSV file ``path``; return ``path``.

    Spark writes a folder of part files; the report is written into a
    sibling folder made for this call, its one part file is renamed to
    ``path`` and that folder is removed.  An empty report still gets its
    header line.
    """
    spark = df.sparkSession
    jvm = spark._jvm
    dest = jvm.org.apache.hadoop.fs.Path(path)
    fs = dest.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(dest):
        raise FileExistsError(f"{path} already exists; choose a new output folder")
    parts = f"{path}.parts-{uuid.uuid4().hex}"
    folder = jvm.org.apache.hadoop.fs.Path(parts)
    try:
        df.coalesce(1).write.options(**CSV_OPTIONS).csv(parts)
        found = [st.getPath() for st in fs.listStatus(folder) if st.getPath().getName().startswith("part-")]
        if len(found) != 1 or not fs.rename(found[0], dest):
            raise RuntimeError(f"could not move the CSV part file to {path}")
    finally:
        fs.delete(folder, True)
    return path


def csv_records(spark: SparkSession, file_path: str) -> DataFrame:
    """The CSV file read back as records: (line_no, line), a quoted line break kept inside.

    A line continues the record before it while an odd number of quotes precedes it.
    Reports are bounded, so the one file is read, and its lines counted, in one task.
    """
    text = spark.read.text(file_path, wholetext=True)
    lines = text.select(F.posexplode(F.split(F.regexp_replace("value", r"\n$", ""), "\n")).alias("pos", "text"))
    order = Window.orderBy("pos")
    quotes = F.sum(F.char_length("text") - F.char_length(F.replace("text", F.lit('"'), F.lit(""))))
    before = F.coalesce(quotes.over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = lines.withColumn("starts", (before % 2 == 0).cast("long"))
    records = starts.withColumn("line_no", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    parts = F.array_sort(F.collect_list(F.struct("pos", "text")))
    return records.groupBy("line_no").agg(F.array_join(parts["text"], "\n").alias("line"))


def run_reports(store: Store, asin: str, out_dir: str) -> DataFrame:
    """Run the seven reports for one ASIN, write Q1.csv .. Q7.csv, return rows per report."""
    spark = store.product.sparkSession
    rows = []
    for name, df in seven_reports(store, asin).items():
        path = export_csv(df, os.path.join(out_dir, f"{name}.csv"))
        rows.append((name, spark.read.options(**CSV_OPTIONS).option("multiLine", "true").csv(path).count()))
    order = {n: i for i, n in enumerate(REPORT_NAMES)}
    rows.sort(key=lambda r: order[r[0]])
    return spark.createDataFrame(rows, "report string, rows bigint")
