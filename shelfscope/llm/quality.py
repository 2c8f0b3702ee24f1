"""Quality rules for documents: word and symbol counts, repetition inside a text, and lines that recur across a host.

The cross-document rule treats lines that stand in many documents of one host as
boilerplate (menus, notices, bylines), whatever their length.  It counts distinct
texts per host and line, so copies of a document count once, takes the lines
above the limit out, and rejects documents of which too little is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.texts import WORD, read_documents
from shelfscope.session import ensure_checkpoint_dir

SPACE = r"[\x20\x09-\x0D]"
WINDOW = 8  # words in a window
MIN_WORDS = 20
MAX_REPEATED = 30  # percent of words
LINE_TEXTS = 10  # a host's texts that may share a line
LEFT = 20  # percent of words that must be left


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE + "+"))


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))


def _with_next(values: Column, step: int, f) -> Column:
    """``f`` of each element and the one ``step`` further on (null at the end)."""
    return F.zip_with(values, F.slice(values, F.lit(1 + step), F.size(values)), f)


def _covered_words(windows: Column) -> Column:
    """Words in windows that occur more than once.

    Sorted by hash, equal windows are neighbours.  Their positions, in order,
    tell how many words each adds to those before it.
    """
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    pairs = F.filter(_with_next(placed, 1, lambda a, b: F.struct(a["i"].alias("a"), b["i"].alias("b"), (a["h"] == b["h"]).alias("equal"))),
                     lambda p: p["equal"])
    starts = F.sort_array(F.array_distinct(F.concat(pairs["a"], pairs["b"])))
    added = _with_next(starts, 1, lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW))))
    return F.aggregate(added, F.lit(0), lambda total, x: total + x)


def _line_print(line: Column) -> Column:
    """The hash of a line, without regard to case and spacing, and its words."""
    same = F.lower(F.trim(F.regexp_replace(line, SPACE + "+", " ")))
    return F.struct(F.xxhash64(same).alias("line"), F.regexp_count(line, F.lit(WORD)).alias("words"))


def base_measures(documents: DataFrame, host: str = "source") -> DataFrame:
    """doc_id, text_hash, n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text; null has no words.

    Also its host, and the hash and words of each line (``line_prints``).
    Everything is worked out inside a text's own row, so texts aren't shuffled.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.coalesce(host, F.lit("")).alias("host"), _words(text).alias("words"), _lines(text).alias("lines"),
        (F.char_length(text) - F.regexp_count(text, F.lit(SPACE))).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"))
    rows = rows.withColumn("windows", F.col("words"))
    for step in (1, 2, 4):  # hashes of all windows of 2, 4 and then 8 words
        rows = (rows.withColumn("windows", _with_next(F.col("windows"), step, lambda a, b: F.xxhash64(a, b)))
                .withColumn("windows", F.slice("windows", F.lit(1), F.greatest(F.size("windows") - step, F.lit(0)))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    return rows.select(
        "doc_id", "text_hash", F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(repeats, _covered_words(F.col("windows"))).otherwise(0).cast("long").alias("n_repeat_words"),
        "host", F.transform("lines", _line_print).alias("line_prints"))


def boilerplate_words(measures: DataFrame, line_texts: int = LINE_TEXTS) -> DataFrame:
    """doc_id, text_hash and the words that stand in the text's boilerplate lines; texts without any are left out."""
    lines = measures.select("doc_id", "text_hash", "host", F.inline("line_prints"))
    # Lines that don't even stand in so many places are left out before texts are told apart.
    often = lines.groupBy("host", "line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > line_texts).drop("n")
    lines = lines.join(often, ["host", "line"])
    common = (lines.groupBy("host", "line", "text_hash").agg(F.lit(1).alias("one")).groupBy("host", "line")
              .agg(F.count(F.lit(1)).alias("texts")).where(F.col("texts") > line_texts).select("host", "line"))
    return (lines.join(common, ["host", "line"]).groupBy("doc_id", "text_hash")
            .agg(F.sum("words").alias("boilerplate_words")))


def judged(documents: DataFrame, host: str = "source") -> DataFrame:
    """The base measures of each document, ``boilerplate_words``, ``base_failed`` and ``kept``.

    base_failed: under MIN_WORDS words, or over MAX_REPEATED percent of them in
    repeated windows.  kept: not so, and at least LEFT percent of the words stand
    outside boilerplate lines.  Rows repeated n times as a whole find n times
    their boilerplate, so its share is capped by the text's own words.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    measures = base_measures(documents, host).checkpoint()  # a few numbers per text, costly to work out again
    found = measures.join(boilerplate_words(measures), ["doc_id", "text_hash"], "left")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    boilerplate = F.coalesce("boilerplate_words", F.lit(0))
    left = 100 * (F.col("n_words") - boilerplate) >= LEFT * F.col("n_words")
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"), (~failed & left).alias("kept"),
                        boilerplate.alias("boilerplate_words"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdicts of all documents, with their source as the host."""
    return judged(read_documents(spark, folder))
