"""Language identification where labels are few or wrong."""

import os

from pyspark.sql import functions as F

from shelfscope.llm.language import held_out, language_of, training_samples
from shelfscope.llm.texts import read_documents


def _predictions(documents, labelled):
    found = documents.select("doc_id", language_of(F.col("text"), training_samples(labelled))["lang"].alias("lang"))
    return dict(found.collect())


def test_one_stray_label_changes_nothing_else(spark, data_dir):
    documents = read_documents(spark, os.path.join(data_dir, "sf0.001"))
    labelled = documents.where(~held_out(F.col("doc_id"))).select("text", "lang")
    before = _predictions(documents, labelled)
    stray = spark.createDataFrame([("ok", "xx")], "text string, lang string")  # made up
    after = _predictions(documents, labelled.union(stray))
    assert len(set(before.values())) >= 4 and after == before


def test_held_out_texts_get_their_language(spark, data_dir):
    documents = read_documents(spark, os.path.join(data_dir, "sf0.01"))
    found = _predictions(documents, documents.where(~held_out(F.col("doc_id"))))
    rows = documents.where(held_out(F.col("doc_id")) & F.col("lang").isNotNull() & (F.length("text") > 200)).select("doc_id", "lang").collect()
    assert len(rows) > 200 and sum(found[r.doc_id] == r.lang for r in rows) >= 0.97 * len(rows)


def test_a_filter_on_the_language_parses_texts_once(spark, capsys):
    texts = spark.createDataFrame([("some words",), ("zzz qqq",), (None,)], "text string")
    found = texts.select("text", language_of(F.col("text"), (("en", "some words of one language"), ("xx", "zzz qqq"))).alias("found"))
    named = found.where("found.lang <> 'und'").select("text", "found.lang")
    named.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert sorted(named.collect()) == [("some words", "en"), ("zzz qqq", "xx")]
