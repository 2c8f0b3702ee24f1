"""Language identification by cross-parsing.

For each language a suffix automaton is built over a sample of labelled text.
A text is then parsed greedily into the longest phrases that occur in that
sample.  Text of the same language falls into few long phrases, text of
another language into many short ones, so the phrase count (times the bits
that naming a phrase of the largest sample takes, per byte) estimates the cross
entropy.  The language with the lowest estimate wins.

Phrases end at every ``BLOCK`` bytes for all languages alike, which lets NumPy
parse thousands of blocks side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.llm.texts import read_documents, text_slices, worker_model

BLOCK = 256
UNKNOWN = "und"
# Lower-case ASCII letters and all bytes of other scripts stay; digits, signs and white space become spaces.
_LETTER = np.full(256, 32, np.uint8)
_LETTER[97:123] = _LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def _letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts reduced to their letters, with one space for whatever stands between."""
    data = _LETTER[data]
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
    return data[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]


def training_samples(labelled: DataFrame, texts_per_language: int = 40,
                     chars_per_text: int = 1500) -> tuple[tuple[str, str], ...]:
    """One training string per ``lang`` value, in order of the language name.

    The sample is bounded: the ``texts_per_language`` distinct texts with the
    smallest hashes, of each at most ``chars_per_text`` characters.  Rows whose
    text or lang is null are left out, and a text that recurs under several
    labels counts for its most frequent one.  The sample is the only data that
    the driver sees.

    Labelled text may quote other languages.  Half of the sample therefore
    serves to check the other half: lines that it finds to be in another
    language than their label are removed.
    """
    rows = labelled.where("text is not null and lang is not null").withColumn("_h", F.xxhash64("text"))
    order = Window.partitionBy("lang").orderBy("_h")
    picks = (rows.groupBy("_h", "lang").count().groupBy("_h").agg(F.max(F.struct("count", "lang"))["lang"].alias("lang"))
             .withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= texts_per_language).drop("_n"))
    texts = (rows.join(F.broadcast(picks), ["lang", "_h"])
             .select("lang", "_h", F.substring("text", 1, chars_per_text).alias("text"))
             .groupBy("lang", "_h").agg(F.min("text").alias("text")))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list[str]] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                found.setdefault(lang, []).append(text)
        judge = CrossParser(tuple((lang, "\n".join(parts[::2])) for lang, parts in found.items()))
        kept = ["\n".join(_own_lines(judge, i, "\n".join(parts[1::2] or parts))) for i, parts in enumerate(found.values())]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(kept, pa.string())], ["lang", "text"])

    # The sample is small, but its parser is not: one task builds it, not Spark's driver.
    sample = texts.repartition(1).sortWithinPartitions("lang", "_h").mapInArrow(clean, "lang string, text string")
    return tuple(sorted((r["lang"], r["text"]) for r in sample.collect()))


def _own_lines(judge: CrossParser, language: int, text: str) -> list[str]:
    lines = text.split("\n")
    (data, offsets), = text_slices(pa.array(lines, pa.large_string()), 1 << 40)
    own = np.argmin(judge.entropies(data, offsets), axis=1) == language
    return [line for line, keep in zip(lines, own) if keep] or lines


def suffix_automaton(data: bytes) -> list[dict[int, int]]:
    """The transitions of each state; state 0 is the start, and every path from it spells a substring of ``data``."""
    step: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in data:
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in step[at]:
            step[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = step[at][symbol]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(step)
                step.append(dict(step[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while at >= 0 and step[at].get(symbol) == target:
                    step[at][symbol] = copy
                    at = link[at]
        last = new
    return step


class CrossParser:
    """Counts the phrases of texts against the sample of every language at once.

    ``table`` holds, for state * width + symbol, the next state times width.
    Where no substring goes on, it holds the state after starting a new phrase
    with that symbol, as a complement (negative), so one lookup does both.
    """

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.names = np.array([name for name, _ in samples], dtype=object)
        data = [_letters(np.frombuffer(text.encode(), np.uint8), np.array([0]))[0] for _, text in samples]
        used = np.unique(np.concatenate(data)) if data else np.zeros(0, np.uint8)
        self.width = width = len(used) + 2  # 0: bytes seen in no sample; the last: past the end of a text
        self.symbol = np.zeros(256, np.uint16)
        self.symbol[used] = np.arange(1, len(used) + 1)
        tables, roots, base = [], [], 0
        for part in data:
            states = suffix_automaton(self.symbol[part].tolist())
            table = np.full((len(states), width), ~(base * width), np.int32)
            for symbol, target in states[0].items():
                table[:, symbol] = ~((base + target) * width)
            for i, moves in enumerate(states):
                for symbol, target in moves.items():
                    table[i, symbol] = (base + target) * width
            table[:, width - 1] = (base + np.arange(len(states))) * width
            tables.append(table.ravel())
            roots.append(base * width)
            base += len(states)
        self.table = np.concatenate(tables) if tables else np.zeros(0, np.int32)
        self.roots = np.array(roots, np.int32)
        # One price for all languages: with a price of its own, a tiny sample would make phrases almost free.
        self.bits = np.log2(max(map(len, data), default=0) + 2)

    def entropies(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Estimated bits per byte, one row per text and one column per language."""
        data, offsets = _letters(data, offsets)
        sizes = np.diff(offsets)
        blocks = (sizes + BLOCK - 1) // BLOCK
        owner = np.repeat(np.arange(len(sizes)), blocks)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        start = offsets[owner] + nth * BLOCK
        left = np.minimum(offsets[owner + 1] - start, BLOCK)
        symbols = np.append(self.symbol[data], np.uint16(self.width - 1)).astype(np.int32)
        state = np.repeat(self.roots[:, None], len(owner), axis=1)
        phrases = np.zeros(state.shape, np.int32)
        for i in range(int(left.max(initial=0))):
            at = np.where(i < left, start + i, len(data))
            state = self.table[state + symbols[at]]
            phrases += state < 0
            state ^= state >> 31
        total = np.zeros((len(sizes), len(self.names)))
        np.add.at(total, owner, phrases.T + 1.0)
        return total * self.bits / np.maximum(sizes, 1)[:, None]


def language_of(text: Column, samples: tuple[tuple[str, str], ...]) -> Column:
    """A struct (lang, score) for each whole text.

    ``lang`` is one of the sample's languages, the first by name among equals,
    or ``und`` for a null text, a text with no letter, or an empty sample.
    ``score`` is how far the runner-up's entropy lies above the winner's, as a
    share of the runner-up's: 0 for a tie or ``und``, 1 if there is no runner-up.
    """

    @F.arrow_udf("lang string, score double")
    def parse(texts: pa.Array) -> pa.Array:
        parser, names, scores = worker_model(CrossParser, samples), [], []
        for data, offsets in text_slices(texts):
            bits = parser.entropies(data, offsets)
            best = np.argmin(bits, axis=1)
            names.append(parser.names[best])
            low = np.sort(bits, axis=1)
            gap = 1 - low[:, 0] / np.maximum(low[:, 1], 1e-9) if bits.shape[1] > 1 else np.ones(len(bits))
            scores.append(np.clip(gap, 0, 1))
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(names) if names else [], pa.string()),
             pa.array(np.concatenate(scores) if scores else [], pa.float64())], ["lang", "score"])

    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not samples:
        return nothing
    once = parse.asNondeterministic()  # else Spark parses each text once more for a filter on the result
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), once(text)).otherwise(nothing)


def held_out(doc_id: Column) -> Column:
    """A fixed third of all documents, by a checksum of the id, that no training sees."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every document, learned from the documents not held out."""
    documents = read_documents(spark, folder)
    samples = training_samples(documents.where(~F.coalesce(held_out(F.col("doc_id")), F.lit(False))))
    found = documents.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                             language_of(F.col("text"), samples).alias("_found"))
    return found.select("doc_id", "held_out", F.col("_found.lang").alias("lang_pred"),
                        F.col("_found.score").alias("score"))
