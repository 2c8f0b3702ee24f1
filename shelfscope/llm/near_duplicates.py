"""Near-duplicate documents: MinHash candidates, sequential Bayesian pruning, and exact verification.

1. Texts become sets of hashed word shingles.  Equal sets are one node, so any
   number of exact copies costs no more than one text.
2. Nodes that share a band of their MinHash signatures are candidates.  Each is
   first paired with the other node of its buckets of two, and with the node that is the least of
   most of its buckets.  Members of larger buckets that this leaves unconnected are then
   compared with all others of their bucket, block by block.
3. Signatures of a pair are compared batch by batch.  The pair is dropped as soon
   as the posterior probability of reaching the threshold falls below
   ``MISS``.  What remains joins nodes into families.
4. Inside a family, the same test runs between nodes not yet connected, and every
   survivor is verified on the full shingle sets.  Only such links count.

A family too large for one task is cut into blocks.  Two different cuts connect
nearly everything.  The nodes still apart from their family's largest component
are then compared with every block, so no link is lost to the cuts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.components import components
from shelfscope.llm.shingles import HASHES, band_keys, shingle_sets, signature
from shelfscope.llm.texts import WORD, free_model, read_documents
from shelfscope.session import ensure_checkpoint_dir, freeing_shuffles

MISS = 1e-6  # accepted probability of dropping a pair that reaches the threshold
BATCH = 48  # signature entries compared at a time
BLOCK_SHINGLES = 3_000_000  # shingles held by one task: 24 MB
BLOCK_NODES = 2000  # signatures of a bucket on either side of a comparison: 1 MB


@lru_cache(maxsize=8)
def least_matches(percent: int, miss: float = MISS) -> tuple[int, ...]:
    """For each batch end, the fewest equal entries with which a pair stays in.

    With a uniform prior, the posterior probability that the similarity is at
    least t after c of m entries agreed is that of at most c successes in m + 1
    trials with chance t.
    """
    t, out = percent / 100, []
    for m in range(BATCH, HASHES + 1, BATCH):
        below, c = 0.0, -1
        while below < miss:
            c += 1
            below += comb(m + 1, c) * t ** c * (1 - t) ** (m + 1 - c)
        out.append(c)
    return tuple(out)


def _plausible(one: np.ndarray, others: np.ndarray, percent: int) -> np.ndarray:
    """Indices of ``others`` that the batches don't rule out, most alike first. ``one``: a signature, or one for each."""
    left, same = np.arange(len(others)), np.zeros(len(others), np.int64)
    for at, least in zip(range(0, HASHES, BATCH), least_matches(percent)):
        mine = one[left, at:at + BATCH] if one.ndim == 2 else one[at:at + BATCH]
        same = same + (others[left, at:at + BATCH] == mine).sum(axis=1)
        stay = same >= least
        left, same = left[stay], same[stay]
    return left[np.argsort(-same, kind="stable")]


def _node(shingles: np.ndarray) -> int:
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def sketches(documents: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, node (a hash of the shingle set; null without words) and signature.

    Documents without a doc_id are known by their text's hash (``text_hash``, else null).
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_model()
        for batch in batches:
            sets = [(len(s), _node(s) if len(s) else None, signature(s)) for s in shingle_sets(batch.column(1), size)]
            if not sets:
                continue
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([n for n, _, _ in sets], pa.int64()), pa.array([k for _, k, _ in sets], pa.int64()),
                pa.array([s.tobytes() for _, _, s in sets], pa.binary()), batch.column(2)],
                ["doc_id", "n_shingles", "node", "signature", "text_hash"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                            F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("text_hash"))
    return rows.mapInArrow(sketch, "doc_id long, n_shingles long, node long, signature binary, text_hash long")


def band_rows(nodes: DataFrame) -> DataFrame:
    """A row (node, key) for each band of the nodes' signatures."""

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            keys = band_keys(np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, HASHES))
            node = np.repeat(batch.column(0).to_numpy(), keys.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(keys.ravel())], ["node", "key"])

    return nodes.select("node", "signature").mapInArrow(bands, "node long, key long")


def _may_match(a: Column, b: Column, percent: int) -> Column:
    @F.arrow_udf("boolean")
    def test(a: pa.Array, b: pa.Array) -> pa.Array:
        out = np.zeros(len(a), bool)
        if len(a):
            one, other = (np.frombuffer(b"".join(x.to_pylist()), np.uint16).reshape(-1, HASHES) for x in (a, b))
            out[_plausible(one, other, percent)] = True
        return pa.array(out)

    return test(a, b)


def candidate_pairs(nodes: DataFrame, bands: DataFrame, percent: int, block_nodes: int = BLOCK_NODES) -> DataFrame:
    """Pairs (a, b) that connect nodes as all pairs would that share a band and whose signatures allow the similarity.

    ``bands`` has a row (node, key) for each band of a node.
    """
    buckets = bands.groupBy("key").agg(F.min("node").alias("b"), F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = bands.join(buckets, "key").checkpoint()
    often = (shared.where("node <> b").groupBy(F.col("node").alias("a"), "b")
             .agg(F.count(F.lit(1)).alias("n"), F.min("size").alias("least")))
    # One pair of each node, and every pair that has a bucket to itself: larger buckets are looked at again.
    pairs = often.groupBy("a").agg(F.max(F.struct("n", "b"))["b"].alias("b"))
    pairs = pairs.union(often.where("least = 2").select("a", "b")).distinct()
    sides = [nodes.select(F.col("node").alias(c), F.col("signature").alias(f"_{c}")) for c in "ab"]
    both = pairs.join(sides[0], "a").join(sides[1], "b")
    near = both.where(_may_match(F.col("_a"), F.col("_b"), percent)).select("a", "b").checkpoint()
    return near.union(_other_pairs(nodes, shared.select("key", "node"), components(near), percent, block_nodes))


def _other_pairs(nodes: DataFrame, shared: DataFrame, roots: DataFrame, percent: int, block_nodes: int) -> DataFrame:
    """Pairs that connect members of a bucket (node, key) which ``roots`` leaves apart.

    All members outside a bucket's largest part are compared with the whole bucket.
    Buckets of the same members count once; in buckets of two, the pair is known.
    """
    placed = shared.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    parts = placed.groupBy("key", "root").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node")).alias("members"))
    open_buckets = (parts.groupBy("key").agg(F.sum("n").alias("size"), F.bit_xor("members").alias("members"),
                                             F.max(F.struct("n", "root")).alias("main"), F.count(F.lit(1)).alias("parts"))
                    .where("size > 2 and parts > 1").groupBy("size", "members").agg(F.min(F.struct("key", "main")).alias("one"))
                    .select("one.key", F.col("one.main.root").alias("main"), F.ceil(F.col("size") / block_nodes).alias("blocks"),
                            F.ceil((F.col("size") - F.col("one.main.n")) / block_nodes).alias("parts")))
    rows = placed.join(open_buckets, "key").withColumn("asks", F.col("root") != F.col("main"))
    own = lambda n: F.pmod(F.xxhash64("node"), n)
    every = lambda n, f: F.transform(F.sequence(F.lit(0).cast("long"), F.col(n) - 1), f)
    place = lambda part, block, ask: F.struct(part.alias("part"), block.alias("block"), F.lit(ask).alias("ask"))
    asked = every("parts", lambda part: place(part, own("blocks"), False))
    asking = every("blocks", lambda block: place(own("parts"), block, True))
    rows = rows.select("key", "node", "root", F.inline(F.when(F.col("asks"), F.concat(asking, asked)).otherwise(asked)))
    return _links(rows.join(nodes.select("node", "signature"), "node"), ["key", "part", "block"], percent)


def _alike(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    small, large = sorted((len(one), len(other)))
    if 100 * small < percent * large:
        return False
    shared = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * shared >= percent * (small + large - shared)


def link_group(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links that connect the group's members: at most one fewer than there are members.

    ``root`` tells what is connected already.  Members marked ``ask`` are compared
    with all others outside their own component, most alike first.  Links are
    verified on ``shingles``; without that column, plausible signatures are enough.
    """
    group = group.sort_values("ask", ascending=False, kind="stable").drop_duplicates("node")  # asking rows stay
    nodes = group["node"].to_numpy()
    sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]] if "shingles" in group else None
    signatures = np.frombuffer(b"".join(group["signature"]), np.uint16).reshape(-1, HASHES)
    part = np.unique(group["root"].to_numpy(), return_inverse=True)[1]
    links = []
    for i in np.flatnonzero(group["ask"].to_numpy()):
        apart = np.flatnonzero(part != part[i])
        apart = apart[_plausible(signatures[i], signatures[apart], percent)]
        while len(apart):
            j, apart = apart[0], apart[1:]
            if sets is None or _alike(sets[i], sets[j], percent):
                links.append((nodes[i], nodes[j]))
                part[part == part[j]] = part[i]
                apart = apart[part[apart] != part[i]]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _links(members: DataFrame, keys: list[str], percent: int) -> DataFrame:
    return members.groupBy(*keys).applyInPandas(lambda group: link_group(group, percent), "a long, b long")


def verified_links(members: DataFrame, percent: int, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Links (a, b) that connect each family's nodes as all links of the wanted similarity would.

    ``members``: node, family, n_shingles, signature and shingles, kept in the shared folder.
    """
    blocks = members.groupBy("family").agg(F.ceil(F.sum("n_shingles") / block_shingles).alias("blocks"))
    rows = members.join(blocks, "family").withColumns({"root": F.col("node"), "ask": F.lit(True)})
    block = lambda turn: F.pmod(F.xxhash64("node", F.lit(turn)), "blocks")
    links = _links(rows.withColumn("block", block(0)), ["family", "block"], percent).checkpoint()
    large = rows.where("blocks > 1")
    if large.isEmpty():
        return links
    links = links.union(_links(large.withColumn("block", block(1)), ["family", "block"], percent)).checkpoint()
    roots = components(links)
    large = (large.drop("root").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    sizes = large.groupBy("family", "root").count()
    main = sizes.groupBy("family").agg(F.max(F.struct("count", "root"))["root"].alias("main"))
    large = large.join(main, "family")
    asking = large.where("root <> main")
    parts = asking.groupBy("family").agg(F.ceil(F.sum("n_shingles") / block_shingles).alias("parts"))
    spread = lambda df, n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    columns = ["family", "block", "part", "node", "root", "ask", "signature", "shingles"]
    asked = (large.join(parts, "family").withColumns({"block": block(0), "ask": F.lit(False)})
             .withColumn("part", spread(large, "parts")).select(columns))
    asking = (asking.join(parts, "family").withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
              .withColumn("block", spread(asking, "blocks")).select(columns))
    return links.union(_links(asking.union(asked), ["family", "block", "part"], percent))


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80,
                    block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document.

    Documents are linked if their sets of ``size``-word shingles overlap by
    ``percent`` of their union.  component_id is the least doc_id that links
    reach, and only that document is kept.  Documents without words (or null) are
    linked with nothing.  Rows that share a doc_id count as one document.

    Each row without a doc_id is a document of its own.  One of them is kept if its
    links reach no doc_id; component_id is then null.
    """
    return _judged(documents, size, percent, block_shingles).drop("text_hash")


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents that ``near_duplicates`` keeps, with all their columns."""
    judged = _judged(documents)
    with freeing_shuffles(documents.sparkSession):
        kept = judged.where("kept").select("doc_id", "text_hash").distinct().checkpoint()
    named = documents.join(kept.where("doc_id is not null").select("doc_id"), "doc_id", "left_semi")
    # Of equal texts without a doc_id one stays, but texts without words aren't copies of each other.
    copy = F.when(F.col("text").rlike(WORD), F.lit(-1).cast("long")).otherwise(F.monotonically_increasing_id())
    nameless = (documents.where("doc_id is null").withColumns({"_text": F.xxhash64("text"), "_copy": copy})
                .join(kept.where("doc_id is null").select(F.col("text_hash").alias("_text")), "_text", "left_semi")
                .dropDuplicates(["_text", "_copy"]))
    return named.select(documents.columns).union(nameless.select(documents.columns))


def _judged(documents: DataFrame, size: int = 5, percent: int = 80, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    ensure_checkpoint_dir(documents.sparkSession)
    number = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    sketched = sketches(documents, size).withColumn("row", number).checkpoint()
    some = sketched.where("node is not null")
    with freeing_shuffles(documents.sparkSession):
        nodes = some.groupBy("node").agg(F.coalesce(F.min("doc_id"), F.min("text_hash")).alias("doc_id"),
                                         F.first("signature").alias("signature")).checkpoint()
        families = components(candidate_pairs(nodes, band_rows(nodes), percent)).withColumnRenamed("root", "family")
        wanted = families.join(nodes.select("node", "doc_id"), "node")
        members = _with_shingles(documents, wanted, size).checkpoint()
        roots = components(verified_links(members, percent, block_shingles))
    ids = some.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.min("row").alias("first_row")).join(roots, "node", "left")
    ids = ids.withColumn("root", F.coalesce("root", "node"))
    least = ids.groupBy("root").agg(F.min("first_id").alias("component_id"), F.min("first_row").alias("least_row"))
    found = sketched.select("doc_id", "n_shingles", "node", "text_hash", "row").join(
        ids.join(least, "root").select("node", "component_id", "least_row"), "node", "left")
    component = F.coalesce("component_id", "doc_id")
    kept = (F.when(F.col("doc_id").isNotNull(), F.col("doc_id") == component)
            .otherwise(F.col("node").isNull() | (component.isNull() & (F.col("row") == F.col("least_row")))))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), kept.alias("kept"), "text_hash")


def _with_shingles(documents: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """The members with their signatures and full shingle sets, from one text for each node."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_model()
        seen = set()  # copies without a doc_id all come here
        for batch in batches:
            found = list(shingle_sets(batch.column("text"), size))
            for at in range(0, len(found), 500):
                part = found[at:at + 500]
                nodes = [_node(s) for s in part]
                new = []
                for node, wanted_node in zip(nodes, batch.column("node").slice(at, 500).to_pylist()):
                    new.append(node == wanted_node and node not in seen)
                    if new[-1]:
                        seen.add(node)
                yield pa.RecordBatch.from_arrays([
                    batch.column("node").slice(at, 500),
                    batch.column("family").slice(at, 500), pa.array([len(s) for s in part], pa.int64()),
                    pa.array([signature(s).tobytes() for s in part], pa.binary()),
                    pa.array([s.tobytes() for s in part], pa.binary())],
                    ["node", "family", "n_shingles", "signature", "shingles"]).filter(pa.array(new, pa.bool_()))

    key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))  # as in the nodes
    rows = documents.select(key.alias("doc_id"), "text").join(wanted, "doc_id")
    return (rows.select("text", "node", "family")
            .mapInArrow(sets, "node long, family long, n_shingles long, signature binary, shingles binary"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of near copies among all documents, by pairs of words at a similarity of 0.8."""
    return near_duplicates(read_documents(spark, folder), size=2)
