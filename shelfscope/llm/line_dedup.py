"""Removing repeated lines from documents, by winnowing over hashes of lines.

1. Every ``GRAM`` neighbouring lines of a text make a gram.  The least gram of every
   ``WINDOW`` neighbouring ones is a fingerprint, so two texts that share a run of
   ``GRAM + WINDOW - 1`` lines share a fingerprint in it.
2. All places of a fingerprint are joined with its first place, by (doc_id, text, line).
3. Each match is extended both ways while the lines are equal.  The next fingerprint of
   a run is at most ``WINDOW`` lines away, so a fingerprint carries only the few lines
   around it, and a run of any length is covered by the matches along it.
4. The later run goes as a whole, with the blank lines in it.

Runs too short for a fingerprint, down to a single line, are found by their lines with
a word.  Places are joined by hashes of 128 bits.  What is removed always still stands
somewhere earlier.  A repeated passage that starts or ends inside a line keeps the lines
it shares with other text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.texts import WORD, read_documents

GRAM = 2  # lines of a gram
WINDOW = 3  # grams of which the least is a fingerprint
BLOCK = 4096  # lines looked at together
PLACE = ["doc_id", "text_hash", "pos"]


def line_blocks(documents: DataFrame) -> DataFrame:
    """Hashes of the lines of each text, ``BLOCK`` lines from ``start`` on and those around them that fingerprints need.

    ``offset`` is the number of the first line in ``lines``.  Keeps the memory for texts of very many lines low.
    """
    texts = (documents.select("doc_id", F.xxhash64("text").alias("text_hash"),
                              F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line)).alias("lines"))
             .where(F.size("lines") >= GRAM))

    def block(start: Column) -> Column:
        offset = F.greatest(start - (WINDOW - 1), F.lit(0))
        return F.struct(start.alias("start"), offset.alias("offset"),
                        F.slice("lines", offset + 1, start - offset + BLOCK + WINDOW + GRAM - 2).alias("lines"))

    starts = F.sequence(F.lit(0), F.size("lines") - 1, F.lit(BLOCK))
    return texts.select("doc_id", "text_hash", F.explode(F.transform(starts, block)).alias("b")).select(
        "doc_id", "text_hash", "b.*").where(F.size("lines") >= GRAM)


def fingerprints(documents: DataFrame) -> DataFrame:
    """One row per fingerprint: its gram, ``check`` (its first line) and place, and the lines before and after it.

    Lines are hashes here.  Of those ``before``, the nearest comes first.
    """
    count = F.size("lines") - GRAM + 1
    grams = F.slice("lines", 1, count)
    for i in range(1, GRAM):
        grams = F.zip_with(grams, F.slice("lines", i + 1, count), lambda a, b: F.xxhash64(a, b))

    def least(start: Column) -> Column:
        window = F.slice("grams", start, WINDOW)
        return (start + F.array_position(window, F.array_min(window)) - 2).cast("int")

    def fingerprint(at: Column) -> Column:
        reach = F.least(at, F.lit(WINDOW - 1))
        return F.struct(F.get("grams", at).alias("gram"), F.get("lines", at).alias("check"),
                        (F.col("offset") + at).alias("pos"),
                        F.reverse(F.slice("lines", at - reach + 1, reach)).alias("before"),
                        F.slice("lines", at + GRAM + 1, WINDOW - 1).alias("after"))

    windows = F.sequence(F.lit(1), F.greatest(F.size("grams") - WINDOW + 1, F.lit(1)))
    first = F.col("start") - F.col("offset")
    own = F.filter(F.array_distinct(F.transform(windows, least)), lambda at: (at >= first) & (at < first + BLOCK))
    found = line_blocks(documents).withColumn("grams", grams).select(
        "doc_id", "text_hash", F.explode(F.transform(own, fingerprint)).alias("f"))
    return found.select("f.gram", "f.check", F.struct("doc_id", "text_hash", "f.pos").alias("place"), "f.before", "f.after")


def _equal_lines(lines: Column, others: Column) -> Column:
    """How many lines are equal before the first that differs."""
    equal = F.zip_with(lines, others, lambda a, b: F.coalesce(a == b, F.lit(False)))
    return (F.array_position(F.concat(equal, F.array(F.lit(False))), F.lit(False)) - 1).cast("int")


def repeated_runs(prints: DataFrame) -> DataFrame:
    """The place of every line in a run that also stands earlier."""
    first = (prints.groupBy("gram", "check")
             .agg(F.min(F.struct("place", "before", "after")).alias("first"), F.count(F.lit(1)).alias("places"))
             .where("places > 1").drop("places"))
    start = F.col("place.pos") - _equal_lines(F.col("before"), F.col("first.before"))
    end = F.col("place.pos") + GRAM - 1 + _equal_lines(F.col("after"), F.col("first.after"))
    return (prints.join(first, ["gram", "check"]).where(F.col("place") != F.col("first.place"))
            .select("place.doc_id", "place.text_hash", F.explode(F.sequence(start, end)).alias("pos")))


def line_rows(documents: DataFrame) -> DataFrame:
    """One row per line with a word: doc_id, the text's hash, line number and two hashes of the line."""
    # The text is hashed before its lines become rows, or it would be hashed again for each of them.
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.split("text", "\n").alias("lines"))
    lines = texts.select("doc_id", "text_hash", F.posexplode("lines"))
    return lines.where(F.col("col").rlike(WORD)).select(
        *PLACE, F.xxhash64("col").alias("line"), F.xxhash64(F.lit(1), "col").alias("check"))


def repeated_lines(lines: DataFrame) -> DataFrame:
    """The place of every line with a word that also stands earlier."""
    place = F.struct(*PLACE)
    first = (lines.groupBy("line", "check").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("places"))
             .where("places > 1").drop("places"))
    return lines.join(first, ["line", "check"]).where(place != F.col("first")).select(*PLACE)


def _without(lines: Column, gone: Column) -> Column:
    """``lines`` without those at the sorted positions ``gone``, in one pass over both."""
    flags = F.flatten(F.zip_with(gone, F.concat(F.array(F.lit(-1)), gone), lambda pos, last: F.when(
        pos.isNull(), F.array().cast("array<boolean>")).otherwise(
        F.concat(F.array_repeat(F.lit(True), pos - last - 1), F.array(F.lit(False))))))
    # Joining skips nulls; lines after the last flag have none and stay.
    return F.array_join(F.zip_with(lines, flags, lambda line, kept: F.when(F.coalesce(kept, F.lit(True)), line)), "\n")


def without_repeats(documents: DataFrame) -> DataFrame:
    """The documents with all their columns, later repeats of lines taken out of ``text``, and ``removed_lines`` (long).

    Null and empty texts stay as they are, as do blank lines outside repeated runs.  Of
    rows with the same doc_id (or none) and text, all are treated alike.  A column
    ``removed_lines`` of the input is replaced; all others stay, whatever their names.
    """
    places = repeated_runs(fingerprints(documents)).unionByName(repeated_lines(line_rows(documents)))
    repeats = (places.groupBy(F.struct("doc_id", "text_hash").alias("key"))
               .agg(F.sort_array(F.collect_set("pos")).alias("gone")))
    found = (documents.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"),
                              F.struct(*documents.columns).alias("document"))
             .join(repeats, "key", "left"))
    text = F.col("document.text")
    left = F.when(F.col("gone").isNull(), text).otherwise(_without(F.split(text, "\n"), F.col("gone")))
    kept = [left.alias(c) if c == "text" else F.col("document")[c].alias(c)
            for c in documents.columns if c != "removed_lines"]
    return found.select(*kept, F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("removed_lines"))


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without their later repeats of lines."""
    return without_repeats(read_documents(spark, folder))
