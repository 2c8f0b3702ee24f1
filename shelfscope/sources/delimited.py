"""CSV tables that keep every value: NULL and '' apart, and line breaks inside quotes.

Spark reads a CSV file either line by line, which breaks records at quoted line
breaks, or in one task.  Here the lines are read in parallel.  A line with an odd
number of quotes opens or closes a quoted line break, so the number of such lines
before a line tells whether it starts a record.  Each input split counts them for
itself; the counts of earlier splits, one row per split, are added afterwards.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope import schema as S

# NULL is an empty field, '' a pair of quotes; quotes inside a value are doubled.
FORMAT = {
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


def write_delimited(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of UTF-8 CSV files, each with a header line."""
    df.write.options(**FORMAT).option("header", True).option("encoding", "UTF-8").option("lineSep", "\n").csv(path)


def records(spark: SparkSession, path: str) -> DataFrame:
    """One row (record, is_header) per CSV record of the files under ``path``; blank lines are left out.

    The first record of each file is its header.  Records end with a line feed, or a
    carriage return and a line feed.  A file whose quotes don't match loses nothing
    silently: the rest of it becomes one record, which then fails to parse.
    """
    place = ["_file", "_start"]
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"),
                     F.monotonically_increasing_id().alias("_seq"), "value"))
    quotes = F.char_length("value") - F.char_length(F.replace("value", F.lit('"'), F.lit("")))
    lines = lines.withColumn("_turn", (quotes % 2).cast("long"))
    earlier = Window.partitionBy("_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy(*place).agg(F.sum("_turn").alias("_turns"))
    splits = splits.select(*place, F.coalesce(F.sum("_turns").over(earlier), F.lit(0)).alias("_before"))
    in_split = Window.partitionBy(*place).orderBy("_seq")
    numbered = lines.withColumns({"_line": F.row_number().over(in_split), "_turns": F.sum("_turn").over(in_split)})
    numbered = (numbered.join(splits, place).withColumn("_turns", F.col("_turns") + F.col("_before"))
                .withColumn("is_header", (F.col("_start") == 0) & (F.col("_line") == 1)))
    alone = (F.col("_turn") == 0) & (F.col("_turns") % 2 == 0)
    parts = F.array_sort(F.collect_list(F.struct("_start", "_seq", "value")))
    joined = (numbered.where(~alone).groupBy("_file", F.expr("(_turns + 1) div 2").alias("_record"))
              .agg(F.array_join(parts["value"], "\n").alias("value"), F.max("is_header").alias("is_header")))
    found = numbered.where(alone).select("value", "is_header").unionByName(joined.select("value", "is_header"))
    return found.select(F.regexp_replace("value", "\r$", "").alias("record"), "is_header").where("record <> ''")


def read_delimited(spark: SparkSession, path: str, struct: T.StructType) -> DataFrame:
    """The records under ``path`` as rows of ``struct``, whose column names the header must hold.

    Columns may stand in any order, the same in all files.  A record that doesn't
    fit the types, or has too few or too many fields, fails the job.
    """
    found = records(spark, path)
    headers = [row["record"] for row in found.where("is_header").select("record").distinct().limit(2).collect()]
    if not headers:
        return spark.createDataFrame([], struct)
    names = [name.strip('"') for name in headers[0].split(",")]
    if len(headers) > 1 or sorted(names) != sorted(struct.names):
        raise ValueError(f"the header under {path} must name the columns {', '.join(struct.names)}, in one order: {headers}")
    columns = T.StructType([struct[name] for name in names])
    # A name for NULL that no value has, so that "" is read as '' and an empty field as NULL.
    options = {**FORMAT, "nullValue": uuid.uuid4().hex, "emptyValue": "", "mode": "FAILFAST", "multiLine": "true"}
    rows = found.where(~F.col("is_header")).select(F.from_csv("record", F.lit(S.ddl(columns)), options).alias("row"))
    return rows.select(*[F.col("row")[name].alias(name) for name in struct.names])
