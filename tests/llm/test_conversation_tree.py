"""The tree of conversation openings against a plain count of all first turns; all chat turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from feedstatus.llm.conversation_tree import DoubleArray, conversation_tree, ends_digests

SCHEMA = "conv_id long, turn long, role string, text string, shard string"


def counted(rows, more=()):
    """Every distinct opening with its measures, from lists of all turns."""
    told = defaultdict(list, {c: [] for c in more})
    for conv, turn, role, text in rows:
        if conv is not None:
            told[conv].append((turn is not None, turn or 0, role or "", text or ""))
    openings, ends = defaultdict(list), defaultdict(list)
    for conv, turns in told.items():
        path = tuple(t[2:] for t in sorted(turns))
        ends[path].append(conv)
        for d in range(len(path) + 1):
            openings[path[:d]].append(conv)
    parents = {p[:-1] for p in openings if p}
    result = {}
    for p, members in openings.items():
        below = [q for q in openings if q[:len(p)] == p]
        result[min(members), len(p)] = (
            min(openings[p[:-1]]) if p else None, len(members), sum(len(q) == len(p) + 1 for q in below), sum(q not in parents for q in below),
            sum((len(openings[q]) - 1) * len(q[-1][1]) for q in below if q), ends[p])
    return result


def built(spark, rows, more=None, **options):
    turns = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    extra = None if more is None else spark.createDataFrame([(c, "y") for c in more], "conv_id long, turn string")
    nodes, ends = conversation_tree(turns, extra, **options)
    ended = defaultdict(list)
    for r in ends.orderBy("shard", "piece").collect():
        ended[r.conv_id, r.depth] += r.conv_ids
    digests = {(r.conv_id, r.depth): r.ends_sha256 for r in ends_digests(ends).collect()}
    assert digests == {k: hashlib.sha256(",".join(map(str, v)).encode()).hexdigest() for k, v in ended.items()}
    found = [((r.conv_id, r.depth), (*r[2:], ended[r.conv_id, r.depth])) for r in nodes.collect()]
    assert len(dict(found)) == len(found)
    return dict(found)


@pytest.mark.parametrize("seed", [1, 2])
def test_random_conversations(spark, seed):
    r = random.Random(seed)
    rows = [(c, t, r.choice("ab"), r.choice(["x", "yy"])) for c in range(120) for t in range(r.choice([1, 2, 3, 9]))]
    # One conversation told by a third of all ids, so that its end lies in several shards.
    rows += [(c, t, "a", "same") for c in range(200, 270) for t in range(3)]
    assert built(spark, rows, shard_turns=40) == counted(rows)


def test_odd_conversations(spark):
    rows = [
        (1, 0, "user", "Hi"), (1, None, None, "Before all"), (1, 0, "user", "Hi"), (2, 5, "user", None), (3, 1, "", ""), (None, 1, "user", "No one"),
        (4, 0, "u", "ser:x"), (5, 0, "us", "er:x"), (6, 0, "user", "Ünï" * 50_000)]
    assert built(spark, rows, more=[1, 7, 8, 8, None]) == counted(rows, more=[7, 8])
    assert built(spark, []) == {}


def test_double_array():
    trie, r = DoubleArray(4), np.random.default_rng(3)
    children = {}
    slots = [0]
    while slots and len(children) < 300:
        slot = slots.pop(0)
        codes = np.unique(r.integers(0, 500, r.integers(1, 9)))
        trie.add_children(slot, codes)
        children[slot] = set(codes)
        slots += trie.step(np.full(len(codes), slot), codes).tolist()
    for slot, codes in children.items():
        reached = trie.step(np.full(500, slot), np.arange(500))
        assert set(np.flatnonzero(reached >= 0)) == codes
