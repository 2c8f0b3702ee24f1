"""Preparing a training corpus: from raw documents to encoded text.

``STAGES`` run in order over what the stage before kept.  Each takes (spark,
docs, folder) and returns a DataFrame; ``run`` writes it as Parquet to the shared
working folder and reads it back, so a lost executor costs at most one stage.
All but the last return the columns of the documents table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm import bpe, language, line_dedup, mixing, near_duplicates
from shelfscope.llm.texts import read_documents
from shelfscope.session import scratch_path


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sets ``lang`` to the language found in the text.  Documents without any (null, or no letter) go."""
    found = docs.select(F.struct(*docs.columns).alias("document"),
                        language.language_of(F.col("text"), language.training_samples(docs)).alias("found"))
    return found.where(F.col("found.lang") != language.UNKNOWN).select(
        [F.col("found.lang" if c == "lang" else f"document.{c}").alias(c) for c in docs.columns])


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes later repeats of runs of lines out of the texts.  Documents of which no word is left go."""
    left = line_dedup.without_repeats(docs).where("removed_lines = 0 or text rlike '[^ \\\\t-\\\\r]'")
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document, that with the least doc_id, of each group of near copies."""
    return near_duplicates.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or leaves out documents so that each source has its share of the words."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, source, lang and the token ids of each text."""
    return bpe.tokenized(docs.select("doc_id", "source", "lang", "text"), bpe.tokenizer_json())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", identify_language),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Runs all stages over the documents in ``folder`` and returns the last one's result."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
