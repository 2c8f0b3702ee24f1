"""Removing text that repeats across documents, by a suffix array that Spark deals out in parts.

A passage of at least ``LENGTH`` bytes that also stands in a document with a smaller
doc_id is taken out, wherever it starts and ends.

1. Every stretch of ``LENGTH`` bytes, a window, is filed under one of the ``GRAM``-byte
   strings in it, its anchor, which only the window's own bytes decide.  Neighbouring
   windows mostly share their anchor; together they form a piece of text.
2. Pieces are grouped by anchor as thin rows of hashes.  A piece that stands whole in
   a smaller document is settled.  Anchors with a single piece have no repeats.
3. Of the other pieces, one copy each is sent to its anchor's part of the suffix
   array.  Equal windows share an anchor, so no interval of common prefixes of
   ``LENGTH`` bytes or more is cut between parts.  A stack scan finds these intervals.
   Those whose occurrences are preceded by different bytes are the maximal repeats.

Strings that very many documents share become anchors only of windows that hold
nothing else.  The pieces around them are then alike, so no part grows with their number.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.llm.texts import mix, read_documents, text_slices
from shelfscope.session import freeing_shuffles, saved

LENGTH = 50  # bytes of the shortest repeat
GRAM = 16  # bytes of an anchor
PIECE = 64  # windows of a piece at most
PART_BYTES = 4 << 20  # pieces sorted at a time
SAMPLE_DOCUMENTS = 5000  # documents in which widely shared strings are looked for; they steer the work, not the result
SHARED_BY = 25  # documents of that sample that make a string widely shared
MAX_SHARED = 10_000  # widely shared strings that are sent to all tasks: 80 kB
TAGS = 1 << 16  # tells apart texts that share a doc_id

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_TOP = np.uint64(1 << 63)


def _grams(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes, two words of 8, from each position on."""
    data = np.ascontiguousarray(data)
    words = np.ndarray(len(data) - 7, np.uint64, data, strides=(1,)).copy()
    return mix(mix(words[:-8]) * _STEP + words[8:])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    count, size = len(values) - width + 1, 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[:count], values[width - size:width - size + count])


def pieces(data: np.ndarray, offsets: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text number, first byte, windows, anchor, content) of each piece of the texts.

    ``shared``: sorted hashes of widely shared strings.  ``content`` is a hash of the piece's bytes.
    """
    if len(data) < LENGTH:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    grams = _grams(data)
    rank = grams & ~_TOP
    if len(shared):
        maybe = np.zeros(1 << 16, bool)
        maybe[(shared >> np.uint64(47)).astype(np.int64)] = True
        at = np.flatnonzero(maybe[(rank >> np.uint64(47)).astype(np.int64)])
        at = at[shared[np.minimum(np.searchsorted(shared, rank[at]), len(shared) - 1)] == rank[at]]
        rank[at] |= _TOP
    anchor = _least(rank, LENGTH - GRAM + 1)
    count = np.diff(offsets)
    text = np.repeat(np.arange(len(count)), count)[:len(anchor)]
    inside = np.arange(len(anchor)) + LENGTH <= offsets[1:][text]
    start = inside.copy()
    start[1:] &= (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(start)
    if not len(first):
        return pieces(data[:0], offsets, shared)
    # Long stretches with one anchor, as in "aaaa...", become several pieces.
    last = np.minimum(np.append(first[1:], len(anchor)), offsets[1:][text[first]] - LENGTH + 1)
    parts = -(-(last - first) // PIECE)
    turn = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    first, last = np.repeat(first, parts) + turn * PIECE, np.repeat(last, parts)
    windows = np.minimum(last - first, PIECE)
    powers = np.full(len(grams) + 1, _STEP)
    powers[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(grams * np.cumprod(powers)[:-1])])
    powers[1:] = _BACK
    content = (sums[first + windows + LENGTH - GRAM] - sums[first]) * np.cumprod(powers)[first]
    return text[first], first - offsets[text[first]], windows, anchor[first], mix(content + windows.astype(np.uint64))


def piece_rows(documents: DataFrame, shared: np.ndarray) -> DataFrame:
    """anchor, content, doc_id and place of each piece.  ``place`` holds first byte, windows and the text's tag."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for data, offsets in text_slices(batch.column("text")):
                text, first, windows, anchor, content = pieces(data, offsets, shared)
                rows = pa.array(done + text)
                tag = batch.column("tag").take(rows).to_numpy(zero_copy_only=False)
                done += len(offsets) - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), batch.column("doc_id").take(rows),
                     pa.array((first * PIECE + windows - 1) * TAGS + tag)], ["anchor", "content", "doc_id", "place"])

    return documents.select("doc_id", "tag", "text").mapInArrow(cut, "anchor long, content long, doc_id long, place long")


def widely_shared(documents: DataFrame) -> np.ndarray:
    """Hashes of anchors found in many documents of a bounded sample."""
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, documents.count()))
    rows = piece_rows(documents.sample(share, seed=1), np.zeros(0, np.uint64)).select("anchor", "doc_id").distinct()
    counts = rows.groupBy("anchor").count().where(F.col("count") >= SHARED_BY)
    found = counts.orderBy(F.desc("count"), "anchor").limit(MAX_SHARED).select("anchor").toPandas()
    return np.sort(found["anchor"].to_numpy(np.int64).view(np.uint64) & ~_TOP)


def common_prefixes(words: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Bytes that each suffix shares with the one before it.  ``words``: suffixes as rows of 8-byte words, ``left``: lengths."""
    differ = words[1:] ^ words[:-1]
    word = (differ != 0).argmax(axis=1)
    value = differ[np.arange(len(word)), word]
    zeros = 7 - (np.frexp((value | np.uint64(1)).astype(np.float64))[1] - 1) // 8
    # Rounding to a float can lift a value such as 2**56 - 1 over a byte's border.
    zeros += (zeros < 7) & (value >> (np.uint64(56) - np.uint64(8) * zeros.astype(np.uint64)) == 0)
    same = np.where(value == 0, 8 * words.shape[1], 8 * word + zeros)
    return np.concatenate([[0], np.minimum(same, np.minimum(left[1:], left[:-1]))])


def maximal_repeats(prefixes: np.ndarray, before: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(length, first, last) of each maximal repeat: an interval of the suffix array that can't be extended either way.

    ``prefixes``: bytes each suffix shares with the one before it; ``before``: the byte before each suffix, a number
    of its own where there is none.  Repeats shorter than ``least`` are left out.
    """
    stack: list[list[int]] = []  # length, first suffix, byte before all of them or -1 if these differ
    for i, shared in enumerate([*prefixes[1:].tolist(), 0], 1):
        first, byte = i - 1, int(before[i - 1])
        while stack and stack[-1][0] > shared:
            length, first, own = stack.pop()
            byte = own if own == byte else -1
            if byte == -1:
                yield length, first, i - 1
        if shared >= least:
            if stack and stack[-1][0] == shared:
                stack[-1][2] = stack[-1][2] if stack[-1][2] == byte else -1
            else:
                stack.append([shared, first, byte])


def repeats_in_part(data: np.ndarray, offsets: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(piece, first byte, end) of what each piece shares with one of a smaller id."""
    count = np.diff(offsets) - LENGTH + 1
    piece = np.repeat(np.arange(len(count)), count)
    at = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count) + offsets[piece]
    # A suffix whose first bytes stand only here belongs to no interval.
    grams = _grams(data)
    start = mix(mix(mix(grams[at]) + grams[at + GRAM]) + grams[at + 2 * GRAM]) + grams[at + LENGTH - GRAM]
    order = np.argsort(start)
    same = start[order[1:]] == start[order[:-1]]
    stay = np.sort(order[np.append(same, False) | np.insert(same, 0, False)])
    piece, at = piece[stay], at[stay]
    if not len(at):
        return piece, at, at
    left = offsets[1:][piece] - at
    padded = np.concatenate([data, np.zeros(LENGTH + PIECE + 16, np.uint8)])
    columns = np.arange(-(-int(left.max()) // 8) * 8)
    suffixes = np.where(columns < left[:, None], padded[at[:, None] + columns], 0).astype(np.uint8).view(">u8").astype(np.uint64)
    order = np.lexsort((left, *suffixes.T[::-1]))
    piece, at, left, suffixes = piece[order], at[order], left[order], suffixes[order]
    inner = at > offsets[piece]
    before = np.where(inner, data[at - 1], 256 + np.arange(len(at)))
    length, owner = np.zeros(len(at), np.int64), ids[piece]
    repeats = np.array(list(maximal_repeats(common_prefixes(suffixes, left), before, LENGTH)), np.int64).reshape(-1, 3)
    shared, first, last = repeats.T
    least = np.minimum.reduceat(np.append(owner, 0), np.stack([first, last + 1], axis=1).ravel())[::2] if len(first) else first
    count = last - first + 1
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - first, count)
    later = owner[place] > np.repeat(least, count)
    np.maximum.at(length, place[later], np.repeat(shared, count)[later])
    found = length > 0
    first = at[found] - offsets[piece[found]]
    return piece[found], first, first + length[found]


def _spans(open_pieces: DataFrame) -> DataFrame:
    """doc_id, tag, first and end of repeats between the pieces of each anchor (anchor, doc_id, tag, first, piece)."""

    def search(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        column = table.column("piece").combine_chunks().cast(pa.large_binary())
        ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2], np.uint8)[ends[0]:ends[-1]]
        piece, first, end = repeats_in_part(data, ends - ends[0], table.column("doc_id").to_numpy())
        start = table.column("first").to_numpy()[piece]
        rows = table.select(["doc_id", "tag"]).take(pa.array(piece))
        return pa.RecordBatch.from_arrays([*(c.combine_chunks() for c in rows.columns), pa.array(start + first), pa.array(start + end)],
                                          ["doc_id", "tag", "first", "end"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            held.append(batch)
            if sum(b.nbytes for b in held) < PART_BYTES:
                continue
            anchors = batch.column("anchor").to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor's pieces may go on
            if cut or held[:-1] and held[-2].column("anchor")[-1].as_py() != anchors[-1]:
                yield search(pa.Table.from_batches([*held[:-1], batch.slice(0, cut)]))
                held = [batch.slice(cut)]
        if held:
            yield search(pa.Table.from_batches(held))

    return (open_pieces.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(scan, "doc_id long, tag long, first long, end long"))


def _key() -> Column:
    """doc_id, where those without one come last, and the text's tag."""
    return F.struct(F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc_id"),
                    F.pmod(F.xxhash64("text"), F.lit(TAGS)).alias("tag"))


def _open_pieces(rows: DataFrame) -> DataFrame:
    """anchor, doc_id, tag, first byte and bytes of every piece of the packed texts (row, key, packed, pieces)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(at, 500) for at in range(0, len(whole), 500)):
                texts = [zlib.decompress(text.as_py()) for text in batch.column("packed")]
                text = pc.list_parent_indices(batch.column("pieces"))
                anchor, first, size = (pc.list_flatten(batch.column("pieces")).field(c) for c in ("anchor", "first", "size"))
                piece = [texts[i][f:f + n] for i, f, n in zip(text.to_pylist(), first.to_pylist(), size.to_pylist())]
                doc_id, tag = (batch.column("key").field(c).take(text) for c in ("doc_id", "tag"))
                yield pa.RecordBatch.from_arrays([anchor, doc_id, tag, first, pa.array(piece, pa.binary())],
                                                 ["anchor", "doc_id", "tag", "first", "piece"])

    return rows.select("row", "key", "packed", "pieces").mapInArrow(cut, "anchor long, doc_id long, tag long, first long, piece binary")


def repeated_spans(documents: DataFrame, packed: DataFrame) -> DataFrame:
    """key and ``spans``, the sorted stretches (first, end) of bytes that repeat from smaller documents.

    Only texts with a repeat have a row.  ``packed`` has the compressed texts (row, key, packed).
    """
    texts = documents.select(F.inline(F.array(_key())), "text")
    rows = piece_rows(texts, widely_shared(texts))
    same, group = Window.partitionBy("anchor", "content"), Window.partitionBy("anchor")
    rows = (rows.withColumns({"least": F.min("doc_id").over(same)})
            .withColumns({"one": F.min("content").over(group), "other": F.max("content").over(group)})
            .where("doc_id > least or one < other")
            .select(F.struct("doc_id", F.pmod("place", F.lit(TAGS)).alias("tag")).alias("key"), F.expr(f"place div {TAGS * PIECE}").alias("first"),
                    (F.expr(f"place div {TAGS}") % PIECE + LENGTH).cast("int").alias("size"), F.expr("doc_id > least").alias("settled"),
                    "anchor"))
    rows = rows.groupBy("key").agg(F.collect_list(F.struct("first", "size", "settled", "anchor")).alias("pieces"))
    with freeing_shuffles(documents.sparkSession):
        rows = saved(rows, "pieces")
    settled = rows.select("key", F.explode(F.filter("pieces", lambda p: p["settled"])).alias("p")).select(
        "key.*", "p.first", (F.col("p.first") + F.col("p.size")).alias("end"))
    unsettled = rows.select("key", F.filter("pieces", lambda p: ~p["settled"]).alias("pieces")).where("size(pieces) > 0")
    spans = settled.union(_spans(_open_pieces(packed.join(unsettled, "key"))))
    return spans.groupBy(F.struct("doc_id", "tag").alias("key")).agg(F.array_sort(F.collect_set(F.struct("first", "end"))).alias("spans"))


def _cut_out(data: bytes, spans: list[dict[str, int]]) -> tuple[bytes, int, int]:
    """What is left of ``data``, the bytes removed and the number of runs they form."""
    kept, at, removed, runs = [], 0, 0, 0
    for span in spans:
        if span["first"] > at or not runs:
            kept.append(data[at:span["first"]])
            runs, at = runs + 1, span["first"]
        removed, at = removed + max(0, span["end"] - at), max(at, span["end"])
    return b"".join([*kept, data[at:]]), removed, runs


def _packed(texts: pa.Array) -> pa.Array:
    return pa.array([zlib.compress((text.as_py() or "").encode(), 1) for text in texts], pa.binary())


def _cut(packed: pa.Array, spans: pa.Array) -> pa.Array:
    found = [_cut_out(zlib.decompress(t.as_py()), s.as_py() or []) for t, s in zip(packed, spans)]
    kept, removed, runs = zip(*found) if found else ((), (), ())
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                                      ["kept", "removed", "runs"])


def without_repeated_text(documents: DataFrame) -> DataFrame:
    """The documents, with kept (bytes), removed and runs (long) for their text; columns so named give way to these.

    ``kept`` is the UTF-8 text without each byte that a string of ``LENGTH`` bytes
    covers which also starts in a document with a smaller doc_id.  A cut can fall
    inside a character.  ``removed`` counts bytes, ``runs`` the unbroken runs of them.
    A null text counts as empty.  Repeats inside one document stay, also if several
    rows share its doc_id.  Documents without a doc_id come after all others and
    keep what only they share.
    """
    others = [c for c in documents.columns if c not in ("text", "kept", "removed", "runs")]
    # Texts are compressed on their way to their pieces and spans: they are most of what is shuffled.
    # Both ways take the same rows, so that Spark can shuffle them once.
    pack = F.arrow_udf(_packed, "binary")
    cut = F.arrow_udf(_cut, "struct<kept: binary, removed: long, runs: long>")
    rows = documents.select(F.struct(*others).alias("row"), _key().alias("key"), pack("text").alias("packed"))
    found = rows.join(repeated_spans(documents, rows), "key", "left")
    return found.select("row", cut("packed", "spans").alias("cut")).select("row.*", "cut.*")


def repeated_text_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes, removed bytes and runs, and a digest of what is left, for every document."""
    left = without_repeated_text(read_documents(spark, folder).select("doc_id", "text"))
    return left.select("doc_id", (F.octet_length("kept") + F.col("removed")).cast("long").alias("n_bytes"),
                       F.col("removed").alias("n_removed"), F.col("runs").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
