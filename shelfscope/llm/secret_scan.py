"""Secret scans: a random forest tells real credentials among strings that merely look like them.

Candidates are long runs of characters that keys are made of.  Each is described
by its length, its character transitions, how much of it dictionary words cover,
its document's path, and the words next to it.  The forest learns from labelled
findings and removes the false positives.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
CREDENTIAL = re.compile(r"(?i)(token|secret|passw|pwd|credential|auth|api.?key|access.?key|private.?key|bearer)")
HARMLESS_PATH = re.compile(r"(?i)(test|example|sample|fixture|mock|doc)")
WORD = re.compile(r"[a-z]{3,}")
AROUND = 40  # characters of context on either side
FINDINGS = "doc_id long, path string, start long, candidate string, before string, after string"


def candidates(documents: DataFrame, path: str = "source") -> DataFrame:
    """Every candidate of every whole text: doc_id, path, start (in characters), candidate, and the text around it."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, where, text in zip(*(c.to_pylist() for c in batch.columns[:2]), batch.column(2)):
                text = text.as_py() or ""
                for m in CANDIDATE.finditer(text):
                    a, b = m.span()
                    rows.append((doc_id, where, a, m[0], text[max(0, a - AROUND):a], text[b:b + AROUND]))
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.int64(), *[pa.string()] * 3))],
                ["doc_id", "path", "start", "candidate", "before", "after"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(path).cast("string").alias("path"), "text")
    return rows.mapInArrow(find, FINDINGS)


def _kind(c: str) -> int:
    return 0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3


def _covered(candidate: str, dictionary: frozenset[str]) -> float:
    """Share of the candidate that dictionary words of three to twelve letters cover, longest first from the left."""
    low, at, covered = candidate.lower(), 0, 0
    while at < len(low):
        size = next((n for n in range(12, 2, -1) if low[at:at + n] in dictionary), 0)
        covered += size
        at += size or 1
    return covered / len(low)


def features(path: str | None, candidate: str, before: str, after: str, dictionary: frozenset[str]) -> list[float]:
    kinds = [_kind(c) for c in candidate]
    return [float(len(candidate)), sum(a != b for a, b in zip(kinds, kinds[1:])) / len(kinds), kinds.count(0) / len(kinds),
            len(set(candidate)) / min(len(candidate), 64), _covered(candidate, dictionary),
            float(bool(HARMLESS_PATH.search(path or ""))), float(bool(CREDENTIAL.search(before))),
            float(bool(re.search(r"[=:]\s*[\"']?$", before))), float(after[:1] in ("'", '"') and after != "")]


def _described(findings: DataFrame, dictionary: frozenset[str]) -> DataFrame:
    def describe(path: pa.Array, candidate: pa.Array, before: pa.Array, after: pa.Array) -> pa.Array:
        rows = zip(*(c.to_pylist() for c in (path, candidate, before, after)))
        return pa.array([features(*row, dictionary) for row in rows], pa.list_(pa.float64()))

    described = F.arrow_udf(describe, "array<double>")("path", "candidate", "before", "after")
    return findings.withColumn("_features", array_to_vector(described))


class SecretModel:
    """A trained forest with its dictionary."""

    def __init__(self, forest: RandomForestClassificationModel | None, dictionary: frozenset[str]):
        self.forest, self.dictionary = forest, dictionary

    def scored(self, findings: DataFrame) -> DataFrame:
        """The findings with ``score`` (0 to 1) and ``secret``; without a forest, nothing is a secret."""
        if self.forest is None:
            return findings.withColumns({"score": F.lit(0.0), "secret": F.lit(False)})
        rows = self.forest.transform(_described(findings, self.dictionary))
        return (rows.withColumn("score", vector_to_array("probability")[1]).withColumn("secret", F.col("score") >= 0.5)
                .select(*findings.columns, "score", "secret"))


def training_sample(findings: DataFrame, per_label: int) -> DataFrame:
    """One finding for each of at most ``per_label`` distinct candidates of each label, those with the smallest hashes."""
    rest = [c for c in findings.columns if c not in ("label", "candidate", "doc_id", "start")]
    once = (findings.where("label is not null").groupBy("label", "candidate")
            .agg(F.min(F.struct("doc_id", "start", *rest)).alias("_one")).select("label", "candidate", "_one.*"))
    order = Window.partitionBy("label").orderBy(F.xxhash64("candidate"), "candidate")
    return once.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= per_label).drop("_n")


def trained(findings: DataFrame, per_label: int = 2000, trees: int = 20) -> SecretModel:
    """Learns from findings with a boolean ``label``.

    At most ``per_label`` distinct candidates of each label are used, those with
    the smallest hashes.  The dictionary holds the words that stand next to at
    least two of them.  With findings of one label only, there is no forest.
    """
    rows = training_sample(findings, per_label).collect()  # bounded by per_label
    if len({r["label"] for r in rows}) < 2:
        return SecretModel(None, frozenset())
    words = Counter(w for r in rows for w in set(WORD.findall(f"{r['before']} {r['after']}".lower())))
    dictionary = frozenset(w for w, n in words.items() if n > 1)
    table = findings.sparkSession.createDataFrame(
        [(features(r["path"], r["candidate"], r["before"], r["after"], dictionary), float(r["label"])) for r in rows],
        "f array<double>, label double")
    forest = RandomForestClassifier(featuresCol="_features", numTrees=trees, maxDepth=6, seed=1)
    fitted = forest.fit(table.select(array_to_vector("f").alias("_features"), "label"))
    # The copy has no training summary, whose session can't be sent to tasks once it has observed a query.
    return SecretModel(fitted.copy(), dictionary)


def secrets(documents: DataFrame, model: SecretModel, path: str = "source") -> DataFrame:
    """doc_id, start, candidate and score of every credential that the model finds in the whole texts."""
    return model.scored(candidates(documents, path)).where("secret").select("doc_id", "start", "candidate", "score")
