"""The tree of all conversation openings: which conversations share their first turns, and what sharing them saves.

Conversations are sorted by their turns, so that those with a common opening lie together, and cut into shards.  Each shard
packs its openings into a double-array trie and sums up every subtree.  Only openings that reach over the border of a
shard occur in several shards; every shard counts its own part of them, and the parts are added up.
"""

import hashlib
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedstatus.llm.tables import store
from feedstatus.session import ship_code

KEY_BYTES = 16
NODE_COUNTS = ["n_convs", "n_children", "n_leaves", "saved_chars"]
PARTS = (
    "shard int, key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_chars long, piece int, conv_ids array<long>")


class DoubleArray:
    """A trie in two arrays: the child of slot s by code c lies at base[s] + c if check[base[s] + c] is s.  The root is slot 0."""

    def __init__(self, size: int = 1024):
        self.base, self.check = np.zeros(size, np.int64), np.full(size, -1, np.int64)
        self.taken, self.free = bytearray(size), 1
        self.taken[0] = 1

    def add_children(self, slot: int, codes: np.ndarray) -> None:
        """Give a childless slot its children, whose codes ascend: in the first gaps that fit, else behind all others."""
        at, low, tries = self.free, codes[0], 32
        while tries and at >= 0 and at + codes[-1] - low < len(self.taken):
            if not any(self.taken[at + c - low] for c in codes):
                break
            at, tries = self.taken.find(0, at + 1), tries - 1
        else:
            at = self.taken.rfind(1) + 1
        end = at + codes[-1] - low + 1
        if end > len(self.taken):
            more = max(end - len(self.taken), len(self.taken))
            self.taken.extend(bytes(more))
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, -1, np.int64))
        self.base[slot] = at - low
        for c in codes:
            self.taken[at + c - low] = 1
            self.check[at + c - low] = slot
        self.free = max(self.free, self.taken.find(0, self.free))

    def step(self, slots: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The child of each slot by its code; -1 where there is none."""
        to = self.base[slots] + codes
        inside = (to > 0) & (to < len(self.check))
        return np.where(inside & (self.check[np.where(inside, to, 0)] == slots), to, -1)


def shared_turns(a: bytes | None, b: bytes | None) -> int:
    """How many first turns two paths have in common; -1 if one of them is missing."""
    if a is None or b is None:
        return -1
    n = min(len(a), len(b)) // KEY_BYTES
    return next((d for d in range(n) if a[d * KEY_BYTES:(d + 1) * KEY_BYTES] != b[d * KEY_BYTES:(d + 1) * KEY_BYTES]), n)


def dense_codes(paths: list[bytes], depths: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Each turn's number from 0.  Numbers follow the first use level by level, so that the children of a node lie close together."""
    halves = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2)
    order = np.lexsort((rows, depths))
    high, low = pd.factorize(halves[order, 0])[0], pd.factorize(halves[order, 1])[0]
    codes = np.empty(len(order), np.int64)
    codes[order] = pd.factorize(high * (len(order) + 1) + low)[0]
    return codes


def shard_nodes(rows: pd.DataFrame, before: bytes | None, after: bytes | None) -> pd.DataFrame:
    """The nodes of one shard's conversations and who ends at them, as ``PARTS`` without ``shard``.

    ``before`` and ``after`` are the paths next to the shard.  A node that another shard has too gets a key; its counts leave
    out what an earlier shard has counted.
    """
    rows = rows.sort_values(["path", "conv_id"])
    paths, ids = rows["path"].tolist(), rows["conv_id"].to_numpy()
    n_turns = np.array([len(p) // KEY_BYTES for p in paths])
    firsts = np.r_[0, np.cumsum(n_turns)]
    of_row = np.repeat(np.arange(len(paths)), n_turns)
    codes = dense_codes(paths, np.arange(firsts[-1]) - firsts[of_row], of_row)
    chars = np.concatenate([np.asarray(c, np.int64) for c in rows["chars"]])

    trie, slots, active = DoubleArray(), np.zeros(len(paths), np.int64), np.arange(len(paths))
    levels = [(np.array([0]), np.array([0]), np.array([0]), np.array([len(paths)]), np.array([ids.min()]))]
    for depth in range(n_turns.max()):
        active = active[n_turns[active] > depth]
        parent, code = slots[active], codes[firsts[active] + depth]
        new = np.flatnonzero(np.r_[True, (parent[1:] != parent[:-1]) | (code[1:] != code[:-1])])
        family = np.flatnonzero(np.r_[True, np.diff(parent[new]) != 0, True])
        for a, b in pairwise(family):
            trie.add_children(parent[new[a]], np.sort(code[new[a:b]]))
        slots[active] = trie.step(parent, code)
        levels.append((slots[active[new]], parent[new], chars[firsts[active[new]] + depth], np.diff(np.r_[new, len(active)]),
                       np.minimum.reduceat(ids[active], new)))

    size = len(trie.check)
    key, seen = np.full(size, None), np.zeros(size, bool)
    for path, other, earlier in ((paths[-1], after, False), (paths[0], before, True)):
        slot, digest = 0, hashlib.md5()
        at = firsts[0 if earlier else len(paths) - 1]
        for depth in range(shared_turns(path, other) + 1):
            if depth:
                slot = trie.step(np.array([slot]), codes[at + depth - 1:at + depth])[0]
                digest.update(path[(depth - 1) * KEY_BYTES:depth * KEY_BYTES])
            key[slot] = digest.digest()
            seen[slot] = earlier or seen[slot]
    goes_on = after is not None and after.startswith(paths[-1])

    lowest, children, leaves, saved = (np.zeros(size, np.int64) for _ in range(4))
    inner = np.zeros(size, bool)
    found = []
    for depth, (slot, parent, length, members, low) in reversed(list(enumerate(levels))):
        lowest[slot] = low
        leaves[slot] += ~inner[slot] & ~((slot == slots[-1]) & goes_on)
        saved[slot] += members * length - np.where(seen[slot], 0, length)
        if depth:
            inner[parent] = True
            np.add.at(leaves, parent, leaves[slot])
            np.add.at(saved, parent, saved[slot])
            np.add.at(children, parent, ~seen[slot])
        found.append((slot, parent if depth else np.array([-1]), np.full(len(slot), depth), members))
    slot, parent, depth, members = map(np.concatenate, zip(*found))
    parent_key = np.where(parent < 0, None, key[parent])
    alone = (parent >= 0) & pd.isna(parent_key)
    nodes = pd.DataFrame({
        "key": key[slot], "parent_key": parent_key, "conv_id": lowest[slot], "depth": depth,
        "parent_conv_id": pd.array(np.where(alone, lowest[parent], 0), "Int64"), "n_convs": members, "n_children": children[slot],
        "n_leaves": leaves[slot], "saved_chars": saved[slot], "piece": 0, "conv_ids": None})
    nodes.loc[~alone, "parent_conv_id"] = pd.NA

    # Conversations that end at the same node lie together; long runs are cut so that no row grows with the table.
    cuts = np.flatnonzero(np.r_[True, slots[1:] != slots[:-1], True])
    runs = [(a, min(a + 1000, e)) for s, e in pairwise(cuts) for a in range(s, e, 1000)]
    starts = [a for a, _ in runs]
    ends = pd.DataFrame({
        "key": key[slots[starts]], "parent_key": None, "conv_id": lowest[slots[starts]], "depth": n_turns[starts],
        "parent_conv_id": pd.array([pd.NA] * len(runs), "Int64"), **dict.fromkeys(NODE_COUNTS, 0), "piece": np.arange(len(runs)),
        "conv_ids": [ids[a:b] for a, b in runs]})
    return pd.concat([nodes, ends])


def conversation_tree(
        turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = 500_000) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and the conversations that end at each node.

    ``turns`` has ``conv_id, turn, role, text``.  A conversation's turns are ordered by ``turn``, null first, then by role; a
    null role or text is empty.  ``conversations`` may list further ``conv_id``, for conversations without turns.  Rows
    without ``conv_id`` take no part.  Repeated rows are turns of their own.

    A node is a distinct sequence of first turns (role and text); the root, at depth 0, is the empty one.  Nodes:
    ``conv_id`` (smallest conversation that starts with the sequence), ``depth, parent_conv_id`` (the ``conv_id`` of the
    parent node, null for the root), ``n_convs, n_children, n_leaves`` (childless nodes in the subtree, the node
    included) and ``saved_chars`` (characters that storing shared turns once saves in the subtree).  ``conv_id`` and ``depth``
    tell nodes apart.  Ends: ``conv_id, depth`` of the node, ``shard, piece`` and ``conv_ids``; in the order of ``shard, piece`` they
    list all conversations without a further turn in ascending order.  No conversations give no nodes.
    """
    spark = turns.sparkSession
    ship_code(spark)
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    told = turns.select("conv_id", F.struct(
        "turn", role.alias("role"), F.md5(F.concat_ws(":", F.length(role), role, text)).alias("key"), F.length(text).alias("chars")).alias("turn"))
    if conversations is not None:
        told = told.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    told = told.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    paths = store(told.select(
        "conv_id", F.unhex(F.array_join("turns.key", "")).alias("path"), F.col("turns.chars").alias("chars")), "conversation-paths")
    total = paths.agg(F.sum(F.size("chars") + 1)).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // shard_turns)
    paths = store(paths.repartitionByRange(shards, "path", "conv_id").withColumn("shard", F.spark_partition_id()), "conversation-shards")
    # One row per shard, so the window's single task stays small.
    in_order = Window.orderBy("shard")
    borders = paths.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")).select(
        "shard", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after"))

    def build(key: tuple, rows: pd.DataFrame, border: pd.DataFrame) -> pd.DataFrame:
        found = shard_nodes(rows, border["before"][0], border["after"][0])
        return found.assign(shard=key[0])[[c.split()[0] for c in PARTS.split(", ")]]

    parts = store(paths.groupBy("shard").cogroup(borders.groupBy("shard")).applyInPandas(build, PARTS), "conversation-nodes")
    nodes, ends = parts.filter("conv_ids IS NULL"), parts.filter("conv_ids IS NOT NULL")
    shared = nodes.filter("key IS NOT NULL").groupBy("key", "depth", "parent_key").agg(
        F.min("conv_id").alias("conv_id"), F.min("shard").alias("shard"), *[F.sum(c).alias(c) for c in NODE_COUNTS])
    # A parent's id is looked up per shard, so that the many children of one parent spread over tasks.
    parents = nodes.filter("key IS NOT NULL").select("shard", "key").join(shared.select("key", "conv_id"), "key").select(
        "shard", F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    whole = nodes.filter("key IS NULL").unionByName(shared, allowMissingColumns=True)
    columns = ["conv_id", "depth", "parent_conv_id", *NODE_COUNTS]
    linked = whole.filter("parent_key IS NOT NULL").drop("parent_conv_id").join(parents, ["shard", "parent_key"])
    placed = ends.filter("key IS NOT NULL").drop("conv_id").join(shared.select("key", "conv_id"), "key")
    columns_of_ends = ["conv_id", "depth", "shard", "piece", "conv_ids"]
    return (
        whole.filter("parent_key IS NULL").select(columns).unionByName(linked.select(columns)),
        ends.filter("key IS NULL").select(columns_of_ends).unionByName(placed.select(columns_of_ends)))


def ends_digests(ends: DataFrame) -> DataFrame:
    """``conv_id, depth, ends_sha256``: the SHA-256 of each node's ended conversations as decimal numbers with commas between.

    Rows stream through the tasks in order, so a node at which very many conversations end needs no more memory than others.
    """
    ship_code(ends.sparkSession)

    def digest(batches):
        node, state = None, None
        for batch in batches:
            done = []
            for conv_id, depth, text in zip(batch["conv_id"], batch["depth"], batch["text"]):
                if (conv_id, depth) != node:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = (conv_id, depth), hashlib.sha256(text.encode())
                else:
                    state.update(b"," + text.encode())
            yield pd.DataFrame(done, columns=["conv_id", "depth", "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=["conv_id", "depth", "ends_sha256"])

    sorted_ends = ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "shard", "piece")
    return sorted_ends.select("conv_id", "depth", F.array_join("conv_ids", ",").alias("text")).mapInPandas(
        digest, "conv_id long, depth long, ends_sha256 string")
