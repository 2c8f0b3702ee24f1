"""The conversation trie against one built in plain Python.  All turns are invented for the tests."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pyarrow as pa
import pytest

from shelfscope.llm.prefix_trie import ROOT, SUMS, prefix_trie, shard_sums

SCHEMA = "place long, conv_id long, role string, text string, node string"


def _plain(conversations):
    """The expected rows from {conv_id: turns}."""
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
    below = {}
    for node in sorted(members, key=len, reverse=True):
        words = len(node[-1][1].encode().split()) if node else 0
        leaves, saved = zip(*(below[c] for c in children[node])) if children[node] else ((1,), (0,))
        below[node] = sum(leaves), sum(saved) + (len(members[node]) - 1) * words
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if conversations[c] == node)
    return {(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), *below[n],
             sha256(ends(n).encode()).hexdigest()) for n, m in members.items()}


def _found(df):
    return [tuple(r)[1:] for r in df.collect()]


def test_trie_of_odd_conversations(spark):
    turns = {1: [("user", "hello there"), ("bot", "hi")], 2: [("user", "hello there"), ("bot", "hi")], 3: [("user", "hello there")],
             10: [("user", ""), ("", "x  y\tz")], 4: [], -5: [("userhello", " there")], 7: [("", "a b")] * 40, 8: [("", "a b")] * 38}
    rows = [(i, c, r or None, t or None, "clash") for c, v in turns.items() for i, (r, t) in enumerate(v)]
    rows += [(None, 4, None, None, ""), (None, 1, "not", "a turn", ""), (1, None, "user", "lost", "")]
    found = _found(prefix_trie(spark.createDataFrame(rows, SCHEMA)))
    assert len(found) == len(set(found))
    assert set(found) == _plain({c: tuple(v) for c, v in turns.items()})


def test_trie_over_many_partitions(spark):
    random.seed(7)
    turns = {c: tuple((random.choice("ub"), random.choice(["yes", "no no"])) for _ in range(random.randint(0, 8))) for c in range(80)}
    rows = [(i, c, r, t, None) for c, v in turns.items() for i, (r, t) in enumerate(v)] + [(None, c, None, None, None) for c in turns]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = _found(prefix_trie(spark.createDataFrame(rows, SCHEMA)))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(found) == len(set(found))
    assert set(found) == _plain(turns)


def test_trie_of_nothing(spark):
    assert not _found(prefix_trie(spark.createDataFrame([], SCHEMA)))
    only = prefix_trie(spark.createDataFrame([(None, 9, None, None, None)], SCHEMA))
    assert _found(only) == [(9, 0, None, 1, 0, 1, 0, sha256(b"9").hexdigest())]


@pytest.mark.parametrize("portion", [1, 3, 1000])
def test_sums_do_not_depend_on_portions(portion):
    random.seed(portion)
    paths = [[random.choice("ab") for _ in range(random.randint(1, 9))] for _ in range(60)]
    digest = lambda path: sha256("".join(path).encode()).digest()[:16] if path else ROOT
    rows = [(digest(p[:d]), digest(p[:d - 1]), d, random.randint(0, 3), random.randint(0, 3), random.randint(0, 99), "".join(p[:d]))
            for p in paths for d in range(len(p), 0, -1)]
    expected = {name: Counter() for name in SUMS}
    for _, _, depth, children, leaves, saved, path in rows:
        expected["n_children"][digest(path[:-1])] += children
        for d in range(depth + 1):
            expected["n_leaves"][digest(path[:d])] += leaves
            expected["saved_tokens"][digest(path[:d])] += saved
    batches = [pa.RecordBatch.from_arrays([pa.array(c) for c in list(zip(*rows[i:i + 2]))[:6]], ["node", "parent", "depth", *SUMS])
               for i in range(0, len(rows), 2)]
    found = {name: Counter() for name in SUMS}
    for batch in shard_sums(iter(batches), portion):
        for row in batch.to_pylist():
            for name in SUMS:
                found[name][row["node"]] += row[name]
    assert all(+found[name] == +expected[name] for name in SUMS)
