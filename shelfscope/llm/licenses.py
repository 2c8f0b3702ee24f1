"""License scans: which licenses a text names or quotes, by diagonal voting.

All runs of GRAM words of all texts are hashed and joined with the same runs of
the templates.  Hits of one quotation share the offset between text and
template, their diagonal.  Hits are counted per diagonal; neighbouring diagonals
(a word added or missing) are merged into a span; a span counts if it holds
enough of the template's runs.  Short fixed phrases must match whole, and so must
the words by which one license differs from its siblings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.llm.shingles import rolling, word_hashes
from shelfscope.llm.texts import read_documents, text_slices

GRAM = 3
RUNS_PER_CHANGE = 12  # a template may differ in one word for so many of its runs; shorter ones must match whole
DRIFT = 3  # words by which neighbouring diagonals may differ

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
_WORD_BYTES = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)], np.int8)

PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

# Sentences by which well-known licenses are granted or named.
NOTICES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("gpl-2", "licensed under the GNU General Public License, version 2"),
    ("gpl-3", "licensed under the GNU General Public License, version 3"),
    ("lgpl-3", "licensed under the GNU Lesser General Public License, version 3"),
    ("agpl-3", "licensed under the GNU Affero General Public License, version 3"),
    ("mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-sa", "licensed under CC BY-SA"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
)

# Name, version and first lines of the GNU licenses.
_GNU = (
    ("gpl-2", "GNU General Public License", "2", "June 1991 Copyright (C) 1989, 1991"),
    ("gpl-3", "GNU General Public License", "3", "29 June 2007 Copyright (C) 2007"),
    ("lgpl-2", "GNU Library General Public License", "2", "June 1991 Copyright (C) 1991"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1", "February 1999 Copyright (C) 1991, 1999"),
    ("lgpl-3", "GNU Lesser General Public License", "3", "29 June 2007 Copyright (C) 2007"),
    ("agpl-3", "GNU Affero General Public License", "3", "19 November 2007 Copyright (C) 2007"),
)

# Headers of files and openings of license texts, each with the words that tell it from its siblings.
HEADERS = tuple(header for label, name, version, dates in _GNU for header in (
    (label, f"you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software "
            f"Foundation, either version {version} of the License", (name, f"version {version} of")),
    (label, f"you can redistribute it and/or modify it under the terms of the {name} version {version} as published by the "
            "Free Software Foundation", (name, f"License version {version} as")),
    (label, f"{name} Version {version}, {dates} Free Software Foundation, Inc.", (name, f"License version {version}")),
))


def _gram_rows(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each slice of texts: words per text, and the place and hash of each run that lies within one text."""
    for data, offsets in text_slices(texts):
        words, first = word_hashes(data, offsets, _WORD_BYTES)
        counts = np.diff(first)
        hashes = rolling(words, GRAM)
        place = np.arange(len(words)) - np.repeat(first[:-1], counts)
        whole = (np.repeat(counts, counts) - place)[:len(hashes)] >= GRAM
        yield counts, np.where(whole, place[:len(hashes)], -1), hashes.view(np.int64)


def template_grams(spark: SparkSession) -> DataFrame:
    """One row per run of each template: its hash, its place and whether it must be found (``must``).

    Also the template's label, kind, number of runs and number of those that must be found.
    """
    rows = []
    for n, (label, text, *telling) in enumerate((*PHRASES, *NOTICES, *HEADERS)):
        (_, places, hashes), = _gram_rows(pa.array([text]))
        told = [h for words in (telling[0] if telling else ()) for _, _, found in _gram_rows(pa.array([words])) for h in found]
        must = np.isin(hashes, np.array(told, np.int64))
        rows += [(int(h), int(p), bool(m), n, label, n < len(PHRASES), len(hashes), int(must.sum()))
                 for p, h, m in zip(places, hashes, must)]
    return spark.createDataFrame(
        rows, "gram long, at long, must boolean, template int, label string, phrase boolean, runs int, musts int")


def _counts(texts: DataFrame) -> DataFrame:
    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        found = [counts for counts, _, _ in _gram_rows(texts)]
        return pa.array(np.concatenate(found) if found else np.zeros(0, np.int64), pa.int64())

    return texts.select("doc_id", F.xxhash64("text").alias("text_hash"), count("text").alias("n_words"))


def text_grams(texts: DataFrame) -> DataFrame:
    """(doc_id, text_hash, word, gram): every run of GRAM words of every text."""

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for counts, places, hashes in _gram_rows(batch.column(2)):
                owner = np.repeat(np.arange(at, at + len(counts)), counts)[:len(hashes)]
                at += len(counts)
                whole = places >= 0
                rows = pa.array(owner[whole])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(places[whole], pa.int64()),
                     pa.array(hashes[whole], pa.int64())], ["doc_id", "text_hash", "word", "gram"])

    rows = texts.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(grams, "doc_id long, text_hash long, word long, gram long")


def license_spans(texts: DataFrame) -> DataFrame:
    """doc_id, text_hash, label, phrase (boolean), start (word), and covered (share of the template) of every match."""
    templates = F.broadcast(template_grams(texts.sparkSession))  # a few hundred rows: the constants above
    text = ["doc_id", "text_hash"]
    kind = ["template", "label", "phrase", "runs", "musts"]
    diagonals = (text_grams(texts).join(templates, "gram").withColumn("diagonal", F.col("word") - F.col("at"))
                 .groupBy(*text, *kind, "diagonal")
                 .agg(F.collect_set(F.struct("at", "must")).alias("found"), F.min("word").alias("first"), F.max("word").alias("last")))
    order = Window.partitionBy(*text, "template").orderBy("first", "diagonal")
    apart = ((F.col("diagonal") - F.lag("diagonal").over(order) > DRIFT)
             | (F.lag("diagonal").over(order) - F.col("diagonal") > DRIFT) | F.col("phrase"))
    spans = (diagonals.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int"))
             .withColumn("span", F.sum("_new").over(order))
             .groupBy(*text, *kind, "span")
             .agg(F.min("diagonal").alias("start"), F.array_distinct(F.flatten(F.collect_list("found"))).alias("found"))
             .withColumn("held", F.size("found")).where(F.size(F.filter("found", lambda run: run["must"])) == F.col("musts")))
    covered = F.col("held") / F.col("runs")
    return (spans.withColumn("covered", covered)
            .where(F.when(F.col("phrase"), F.col("held") == F.col("runs"))
                   .otherwise(F.col("runs") - F.col("held") <= GRAM * F.floor(F.col("runs") / RUNS_PER_CHANGE)))
            .select(*text, "label", "phrase", "start", "covered"))


def scanned(documents: DataFrame) -> DataFrame:
    """License labels of every document.

    doc_id, n_words, n_base (places of fixed phrases), first_word and last_word
    (the first and last of these places, else null), base_labels, labels (those of
    the notices too) and score (the largest share of a template found; 0 without a
    match).  A null text has no words.  Rows repeated as a whole are treated alike.
    """
    joined = lambda labels: F.array_join(F.array_sort(F.collect_set(labels)), ",")
    base = F.when(F.col("phrase"), F.col("start"))
    found = license_spans(documents).groupBy("doc_id", "text_hash").agg(
        F.count(base).alias("n_base"), F.min(base).alias("first_word"), F.max(base).alias("last_word"),
        joined(F.when(F.col("phrase"), F.col("label"))).alias("base_labels"), joined("label").alias("labels"),
        F.max("covered").alias("score"))
    return (_counts(documents).join(found, ["doc_id", "text_hash"], "left").drop("text_hash")
            .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of all documents."""
    return scanned(read_documents(spark, folder))
