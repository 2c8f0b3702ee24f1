"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

Instead of replaying merges, the encoder finds for every prefix of a word the
one token that ends its encoding.  An automaton of the vocabulary (Aho-Corasick)
lists the tokens that are suffixes of the prefix; the right one is the one that may follow the
last token of the shorter prefix, which a test on the two tokens alone tells.
Following the stored tokens back from the end of the word gives its ids.

Words recur, so each Python worker keeps a bounded cache of encoded words.
Normalisation and word splitting follow the tokenizer file.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType
from tokenizers import Tokenizer

from shelfscope.llm.texts import read_documents, worker_model

CACHED_WORDS = 100_000  # with signs and in any case, mostly found again soon
CACHED_PIECES = 400_000  # lower-case words and signs, costly to encode
ID = np.dtype("<i4")  # cached ids are bytes, which take little memory and join fast


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer definition, read once by the driver; by default the word-level BPE file in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


class PrefixEncoder:
    """Encodes single words; ``definition`` is a tokenizers file whose model is BPE."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model = parsed["model"]
        added = parsed.get("added_tokens") or []
        if model["type"] != "BPE" or any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("only BPE models whose added tokens are plain strings are supported")
        # Only its normaliser and splitter are used, so it needs no vocabulary, which would keep its memory.
        tokenizer = Tokenizer.from_str(json.dumps({**parsed, "model": {**model, "vocab": {}, "merges": []},
                                                   "added_tokens": [], "post_processor": None}))
        self.normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.ascii_pieces = regex.compile(parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.added = {t["content"]: t["id"] for t in added}
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        end = model.get("end_of_word_suffix")
        if not end or self.normalize("Q r") != "q r":
            raise ValueError("only lower-casing tokenizers that mark the ends of words are supported")
        vocab = model["vocab"]
        self.tokens = [None] * (1 + max([*vocab.values(), *self.added.values()]))
        for token, i in [*vocab.items(), *self.added.items()]:
            self.tokens[i] = token
        self.vocab = vocab
        self.merges: dict[tuple[int, int], int] = {}  # pair of tokens -> when it merges
        self.parts: dict[int, tuple[int, int, int]] = {}  # token -> when it arises, and from which two
        for when, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            a, b = vocab[left], vocab[right]
            self.merges[a, b] = when
            self.parts.setdefault(vocab[left + right], (when, a, b))
        self.inner = ahocorasick.Automaton()
        self.final: dict[str, int] = {}  # tokens that end a word, without their end mark
        for token, i in vocab.items():
            if token.endswith(end) and token != end:
                self.final[token[:-len(end)]] = i
            else:
                self.inner.add_word(token, (len(token), i))
        self.inner.make_automaton()
        self.longest = max(map(len, self.final), default=0)
        self.as_bytes = [i.to_bytes(4, "little") for i in range(len(self.tokens))]
        self.may_follow: dict[tuple[int, int], bool] = {}
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging leaves the border between two adjacent tokens in place.

        Undoes the merges inside both tokens, latest first.  At each moment the two
        parts that touch the border would merge if their pair comes before the merge
        that consumed either of them; among equal merges the leftmost comes first.
        """
        known = self.may_follow.get((left, right))
        if known is not None:
            return known
        a, b = left, right
        a_gone = b_gone = len(self.merges)
        while True:
            when = self.merges.get((a, b))
            if when is not None and when < a_gone and when <= b_gone:
                answer = False
                break
            a_born, b_born = self.parts.get(a), self.parts.get(b)
            if a_born is None and b_born is None:
                answer = True
                break
            if b_born is None or (a_born is not None and a_born[0] > b_born[0]):
                a_gone, _, a = a_born
                b_gone = min(b_gone, a_gone)
            else:
                b_gone, b, _ = b_born
                a_gone = min(a_gone, b_gone + 1)
        if len(self.may_follow) < CACHED_PIECES:
            self.may_follow[left, right] = answer
        return answer

    def encode_piece(self, piece: str) -> bytes:
        """Token ids of one piece, already normalised and written in the vocabulary's byte characters."""
        known = self.pieces.get(piece)
        if known is not None:
            return known
        size = len(piece)
        last = [-1] * (size + 1)  # the token that ends each prefix; -1: none can
        start = [0] * (size + 1)  # and where that token starts
        may_follow, compatible = self.may_follow, self.compatible
        for end, (length, token) in self.inner.iter(piece, 0, size - 1):
            at = end + 1
            if last[at] >= 0:
                continue
            if at > length:
                before = last[at - length]
                if before < 0:
                    continue
                fits = may_follow.get((before, token))
                if not (compatible(before, token) if fits is None else fits):
                    continue
            last[at], start[at] = token, at - length
        for at in range(max(0, size - self.longest), size):  # the word's last token, the longest first
            token = self.final.get(piece[at:])
            if token is not None and (at == 0 or last[at] >= 0 and compatible(last[at], token)):
                last[size], start[size] = token, at
                break
        ids, at = [], size
        while at:
            if last[at] < 0:
                raise ValueError(f"the vocabulary can't spell {piece!r}")
            ids.append(self.as_bytes[last[at]])
            at = start[at]
        found = b"".join(ids[::-1])
        if len(self.pieces) >= CACHED_PIECES:
            self.pieces.clear()
        if size < 100:
            self.pieces[piece] = found
        return found

    def encode_word(self, word: str) -> bytes:
        """Token ids of a string without spaces and line feeds."""
        ids = []
        for part in self.added_pattern.split(word) if self.added_pattern and self.added_pattern.search(word) else (word,):
            if part in self.added:
                ids.append(self.as_bytes[self.added[part]])
            elif part.isascii() and part.isprintable():  # where normalising only lowers the case
                ids += map(self.encode_piece, self.ascii_pieces(part.lower()))
            elif part:
                ids += [self.encode_piece(piece) for piece, _ in self.split(self.normalize(part))]
        found = b"".join(ids)
        if len(self.words) >= CACHED_WORDS:
            self.words.clear()
        if len(word) < 100:
            self.words[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text, four bytes each.  No token spans a space or a line feed, so words are encoded one by one."""
        words = text.replace("\n", " ").split(" ")
        found = list(map(self.words.get, words))
        if None in found:
            found = [self.encode_word(word) if ids is None else ids for word, ids in zip(words, found)]
        return b"".join(found)


def _id_lists(encoder: PrefixEncoder, texts: pa.Array) -> pa.Array:
    ids, ends = bytearray(), [0]
    for text in texts:
        ids += encoder.encode(text.as_py() or "")
        ends.append(len(ids) // ID.itemsize)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, ID)))


def encoded(text: Column, definition: str) -> Column:
    """Token ids (array of int) of whole texts, without added start or end tokens; null counts as empty."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _id_lists(worker_model(PrefixEncoder, definition), texts)

    return encode(text)


def decoded(ids: Column, definition: str) -> Column:
    """The text that the tokenizer file gives for token ids: without a decoder of its own, tokens joined by spaces."""
    if json.loads(definition).get("decoder") is not None:
        raise ValueError("only tokenizer files without a decoder are supported")

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        tokens = pa.array(worker_model(PrefixEncoder, definition).tokens, pa.string())
        words = tokens.take(lists.flatten())
        return pc.binary_join(pa.ListArray.from_arrays(lists.offsets, words), " ").cast(pa.string())

    return decode(ids)


def tokenized(documents: DataFrame, definition: str, rows: int = 250) -> DataFrame:
    """The documents with ``tokens`` (array of int) in place of ``text``, handed back ``rows`` at a time to save memory."""
    kept = [c for c in documents.columns if c not in ("text", "tokens")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_model(PrefixEncoder, definition)
        for batch in batches:
            for at in range(0, len(batch), rows):
                part = batch.slice(at, rows)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], _id_lists(encoder, part.columns[-1])], [*kept, "tokens"])
            batch = part = None  # else its texts stay in memory while the next ones are read

    schema = StructType([documents.schema[c] for c in kept]).add("tokens", ArrayType(IntegerType()))
    return documents.select(*kept, "text").mapInArrow(encode, schema)


def token_digests(documents: DataFrame, definition: str) -> DataFrame:
    """doc_id, n_tokens, and SHA-256 digests of the ids (in decimal, joined by a space) and of the decoded text."""
    ids = tokenized(documents.select("doc_id", "text"), definition).withColumnRenamed("tokens", "ids")
    both = ids.select("doc_id", "ids", decoded(F.col("ids"), definition).alias("decoded"))
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document under the default tokenizer."""
    return token_digests(read_documents(spark, folder), tokenizer_json())
