"""A trie of conversations: what they have in common from their first turn on, and what sharing it would save.

1. Each conversation becomes a chain of digests, one for each of its prefixes.  Equal
   prefixes have equal digests, so counting these counts the trie's nodes.
2. A node's figures belong to its first conversation alone.  Conversations can
   therefore be dealt to shards in any way, and the shards' sums added up.
3. A shard enumerates its distinct digests and gives each a slot by a minimal perfect
   hash; the digest kept in the slot verifies every look-up.  Counts are scattered into
   flat arrays by slot and passed on to the slots of the parents, deepest nodes first.

Rows are thin and sorted by Spark.  A shard takes them in bounded portions, also
within a very long conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.llm.texts import WORD, mix
from shelfscope.session import ensure_checkpoint_dir

ROOT = bytes(16)
PORTION = 200_000  # rows of a shard held at a time
SUMS = ["n_children", "n_leaves", "saved_tokens"]
FACTS = ["conv_id", "depth", "parent_conv_id", "n_convs"]


def prefixes(turns: DataFrame) -> DataFrame:
    """conv_id, depth, node (digest of the prefix), parent, words (of the last turn) and ends, for each prefix."""

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row: list | None = None  # the latest prefix, whose ``ends`` the next row tells
        for batch in batches:
            out = []
            for conv_id, turn, words in zip(*(column.to_pylist() for column in batch.columns)):
                if row is None or row[0] != conv_id:
                    if row:
                        out.append(row)
                    row = [conv_id, 0, ROOT, None, 0, True]
                if turn is not None:
                    row[5] = False
                    out.append(row)
                    row = [conv_id, row[1] + 1, blake2b(row[2] + turn, digest_size=16).digest(), row[2], words, True]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
        if row:
            yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(row, types)], names)

    names = ["conv_id", "depth", "node", "parent", "words", "ends"]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(" "), role, text)))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "place", F.when(F.col("place").isNotNull(), turn).alias("turn"),
                        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "place", "turn").select("conv_id", "turn", "words")
            .mapInArrow(chain, "conv_id long, depth long, node binary, parent binary, words long, ends boolean"))


class SlotTable:
    """A minimal perfect hash of distinct digests (rows of two numbers): each has a slot of its own below their count."""

    def __init__(self, digests: np.ndarray) -> None:
        order = np.lexsort(digests.T)
        new = np.ones(len(order), bool)
        new[1:] = (digests[order[1:]] != digests[order[:-1]]).any(axis=1)
        left = digests[order[new]]
        self.levels: list[np.ndarray] = []  # slot of each hash value that only one digest has, else -1
        self.digests = np.empty_like(left)
        placed = 0
        while len(left):
            value = self._hash(left, len(self.levels), 2 * len(left))
            alone = np.bincount(value, minlength=2 * len(left)) == 1
            slots = np.where(alone, placed + np.cumsum(alone) - 1, -1)
            self.levels.append(slots)
            slot = slots[value]
            self.digests[slot[slot >= 0]] = left[slot >= 0]
            placed, left = placed + int(alone.sum()), left[slot < 0]

    @staticmethod
    def _hash(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(digests[:, 0] + mix(digests[:, 1] + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, or -1 for those that the table doesn't hold."""
        found = np.full(len(digests), -1)
        for level, slots in enumerate(self.levels):
            open_rows = np.flatnonzero(found < 0)
            found[open_rows] = slots[self._hash(digests[open_rows], level, len(slots))]
        return np.where((self.digests[found] == digests).all(axis=1), found, -1) if len(self.digests) else found


def _digests(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(d or ROOT for d in column.to_pylist()), np.uint64).reshape(-1, 2)


def accumulate(nodes: np.ndarray, parents: np.ndarray, depths: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct digests and, for each, the sums of ``values`` over all rows at or below it.

    The first column of ``values`` goes to the parent only.  ``depths`` are 1 or more.
    """
    table = SlotTable(np.concatenate([nodes, parents]))
    slot, above = table.slots(nodes), table.slots(parents)
    sums = np.zeros((len(table.digests), values.shape[1]), np.int64)
    np.add.at(sums[:, 1:], slot, values[:, 1:])
    np.add.at(sums[:, 0], above, values[:, 0])
    parent, depth = np.full(len(sums), -1), np.zeros(len(sums), np.int64)
    parent[slot], depth[slot] = above, depths
    order = np.argsort(-depth, kind="stable")[:np.count_nonzero(depth)]
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        np.add.at(sums[:, 1:], parent[level], sums[level, 1:])
    return table.digests, sums


def shard_sums(batches: Iterator[pa.RecordBatch], rows: int = PORTION) -> Iterator[pa.RecordBatch]:
    """Partial sums of nodes from rows sorted by conversation, deepest prefix first, taken ``rows`` at a time."""
    held: list[pa.RecordBatch] = []
    carried = (np.zeros((0, 2), np.uint64), np.zeros((0, len(SUMS)), np.int64))

    def portion() -> pa.RecordBatch:
        nonlocal carried
        table = pa.Table.from_batches(held).combine_chunks()
        nodes, parents = _digests(table["node"]), _digests(table["parent"])
        depths = table["depth"].to_numpy()
        values = np.stack([table[name].to_numpy() for name in SUMS], axis=1)
        if len(carried[0]):  # the first row is the node at which the portion before stopped
            values[0, 1:] += carried[1][0, 1:]
            extra = carried[1][0, 0]
        else:
            extra = 0
        first = nodes[0].copy()
        digests, sums = accumulate(nodes, parents, depths, values)
        sums[(digests == first).all(axis=1), 0] += extra
        # A conversation that goes on leaves its sums at a node whose own row is still to come.
        stopped = (digests == parents[-1]).all(axis=1) & (depths[-1] > 1) & ~np.isin(digests[:, 0], nodes[:, 0])
        carried = digests[stopped], sums[stopped]
        digests, sums = digests[~stopped], sums[~stopped]
        return pa.RecordBatch.from_arrays([pa.array([d.tobytes() for d in digests], pa.binary()), *map(pa.array, sums.T)], ["node", *SUMS])

    for batch in batches:
        if len(batch):
            held.append(batch)
        if sum(map(len, held)) >= rows:
            yield portion()
            held.clear()
    if held:
        yield portion()


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of the ids of the conversations that end at each node, from rows sorted by node and conv_id."""
    node, ids = None, None
    for batch in batches:
        done = []
        for at, conv_id in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
            if at == node:
                ids.update(b",%d" % conv_id)
            else:
                if node is not None:
                    done.append((node, ids.hexdigest()))
                node, ids = at, sha256(b"%d" % conv_id)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([ids.hexdigest()])], ["node", "ends_sha256"])


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row for each distinct prefix of the conversations, from the empty one (the root) on.

    ``turns``: conv_id, place (its order in the conversation), role and text.  Null
    roles and texts count as empty.  A row without a place adds no turn, only its
    conversation.  Turns at the same place are all kept, in an order that their content decides.
    Rows without a conv_id are left out.

    Columns: node (digest), conv_id (smallest of the conversations that start so),
    depth (turns), parent_conv_id, n_convs, n_children, n_leaves (childless nodes at or
    below), saved_tokens (words that needn't be stored again if each node at or below
    were kept once) and ends_sha256 (digest of the comma-joined ids of the conversations that end here).
    """
    ensure_checkpoint_dir(turns.sparkSession)
    paths = prefixes(turns.where("conv_id is not null")).checkpoint()
    nodes = paths.groupBy("node").agg(F.min("conv_id").alias("first"), F.count(F.lit(1)).alias("n_convs"),
                                      F.count_if("ends").alias("n_ends"))
    up = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    rows = paths.join(nodes, "node").withColumn("parent_conv_id", F.lead("first").over(up))
    own, number = F.col("first") == F.col("conv_id"), lambda c: F.when(c, 1).otherwise(0).cast("long")
    rows = rows.withColumns({"own": own, "n_children": number(own), "n_leaves": number(own & (F.col("n_convs") == F.col("n_ends"))),
                             "saved_tokens": F.when(own, (F.col("n_convs") - 1) * F.col("words")).otherwise(F.lit(0).cast("long"))})
    # Sums pass from a node to its parent's row, so a conversation's rows must lie in one partition.
    sums = (rows.where("depth > 0").repartition("conv_id").sortWithinPartitions("conv_id", F.desc("depth")).select("node", "parent", "depth", *SUMS)
            .mapInArrow(shard_sums, "node binary, " + ", ".join(f"{c} long" for c in SUMS)))
    facts = rows.where("own").select("node", *FACTS)
    ends = (paths.where("ends").select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
            .mapInArrow(_ends, "node binary, ends_sha256 string"))
    both = sums.unionByName(facts, True).unionByName(ends, True)
    found = both.groupBy("node").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in SUMS], *[F.max(c).alias(c) for c in FACTS],
                                     F.coalesce(F.max("ends_sha256"), F.lit(sha256(b"").hexdigest())).alias("ends_sha256"))
    leaves = F.greatest("n_leaves", F.lit(1))  # a root without children is a leaf itself
    return found.withColumn("n_leaves", leaves).select("node", *FACTS, *SUMS, "ends_sha256")
