"""Fuzzy line de-duplication: of each group of near-equal lines in a corpus, one line stays.

Lines are compared without regard to case and outer white space.  MinHash signatures of their character shingles are
cut into bands; distinct lines that share a band are candidates, their exact Jaccard similarity decides, and
distributed union-find turns the links into groups.  Exact repeats collapse to one hash before anything is compared,
so a line that a third of all documents hold costs one row per task.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstatus.llm.components import connected_components
from feedstatus.llm.linking import link_members, spanning_links
from feedstatus.llm.tables import Stored, store
from feedstatus.llm.text import lines, trimmed
from feedstatus.session import ship_code

MIX = 0x9E3779B97F4A7C15


def shingle_hashes(texts: list[str], width: int, kind: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all ``width``-character shingles as numbers of ``kind``, and where each text's own begin and end.

    A text shorter than ``width`` is one shingle, padded.
    """
    pad = "\0" * (width - 1)
    chars = np.frombuffer((pad.join(texts) + pad + "\0").encode("utf-32-le"), "<u4").astype(kind)
    bits = np.iinfo(kind).bits
    factor, hashes = kind(MIX >> 64 - bits | 1), np.zeros(len(chars) - width + 1, kind)
    for k in range(width):
        hashes = hashes * factor + chars[k:k + len(hashes)]
    hashes = (hashes ^ hashes >> kind(bits // 2 - 3)) * factor
    size = np.fromiter(map(len, texts), np.int64, len(texts))
    start = np.r_[0, np.cumsum(size + width - 1)[:-1]]
    return hashes ^ hashes >> kind(bits // 2), start, start + np.maximum(size - width + 1, 1)


def band_keys(line: Column, width: int, bands: int, rows: int) -> Column:
    """One hash per band of ``rows`` MinHash values, as an array; lines with an equal entry are candidates."""
    random = np.random.default_rng(7)
    flips, odds = random.integers(0, 2**32, (2, bands, rows), dtype=np.uint32)
    odds |= np.uint32(1)

    def signatures(texts: list[str]) -> np.ndarray:
        hashes, start, end = shingle_hashes(texts, width, np.uint32)
        ranges = np.column_stack([start, end]).ravel()
        keys = np.empty((len(texts), bands), np.uint64)
        for b in range(bands):
            key = np.full(len(texts), b, np.uint64)
            for flip, odd in zip(flips[b], odds[b]):
                key = key * np.uint64(MIX) + np.minimum.reduceat((hashes ^ flip) * odd, ranges)[::2]
            keys[:, b] = key ^ key >> np.uint64(31)
        return keys.view(np.int64)

    @F.pandas_udf("array<long>")
    def compute(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype=object)
        pieces = np.cumsum(texts.str.len().to_numpy()) // 50_000  # arrays of a piece stay in the processor's cache
        cuts = [0, *(np.flatnonzero(np.diff(pieces)) + 1), len(texts)]
        listed = texts.tolist()
        return pd.Series(list(np.concatenate([signatures(listed[i:j]) for i, j in zip(cuts, cuts[1:])])))

    return compute(line)


def parity_bits(shingles: list[np.ndarray], bits: int = 2048) -> np.ndarray:
    """A row of ``bits`` bits per set of hashes: whether an odd number of its hashes fall on each position.

    Two rows differ in at most as many bits as their sets differ in members.
    """
    rows = np.empty((len(shingles), bits // 64), np.uint64)
    for k, own in enumerate(shingles):
        odd = np.bincount((own % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
        rows[k] = np.packbits(odd.astype(bool)).view(np.uint64)
    return rows


def similar_lines(rows: pd.DataFrame, width: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links between lines (columns ``bucket``, ``node``, ``line``) with a Jaccard similarity of ``threshold`` or more.

    Parity bits give an upper bound of each pair's similarity; only pairs that it leaves open have their shingles
    compared one by one.
    """
    once = rows.drop_duplicates("node")
    hashes, start, end = shingle_hashes(once["line"].tolist(), width, np.uint64)
    shingles = [np.unique(hashes[i:j]) for i, j in zip(start, end)]
    parity = parity_bits(shingles)
    sizes = np.fromiter(map(len, shingles), np.int64, len(shingles))
    names = once["node"].to_numpy()
    node = pd.Index(names).get_indexer(rows["node"])
    bucket = rows["bucket"].to_numpy()
    order = np.lexsort((sizes[node], bucket))
    node, bucket = node[order], bucket[order]
    size = sizes[node]

    def similar(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        both = size[i] + size[j]
        apart = np.concatenate([
            np.bitwise_count(parity[node[i[k:k + 2048]]] ^ parity[node[j[k:k + 2048]]]).sum(axis=1, dtype=np.int64)
            for k in range(0, len(i), 2048)])
        near = both - apart >= threshold * (both + apart)
        common = np.fromiter((
            len(np.intersect1d(shingles[a], shingles[b], assume_unique=True))
            for a, b in zip(node[i[near]], node[j[near]])), np.int64, near.sum())
        near[near] = common >= threshold * (both[near] - common)
        return near

    member, top = spanning_links(bucket, node, lambda i, j: size[i] >= threshold * size[j], similar)
    return names[member], names[top]


def repeated_lines(
    docs: DataFrame, width: int = 8, threshold: float = 0.8, bands: int = 10, rows: int = 4) -> DataFrame:
    """``doc_id, n_lines, removed``: per document its non-blank lines and the numbers (from 0) of those to remove.

    Of each group of lines connected by a similarity of ``threshold`` or more, the first one in order of document id
    and line number stays.  Ten bands of four values find a pair at the threshold with a probability of 99.5%, and
    one at 0.9 practically always.  Blank lines take no part.  Null texts have no lines, documents without an id
    are left out, and rows with the same id count as one document.
    """
    ship_code(docs.sparkSession)
    found = docs.filter("doc_id IS NOT NULL").select("doc_id", F.posexplode(lines(F.lower("text"))).alias("at", "raw"))
    found = found.select("doc_id", "at", trimmed(F.col("raw")).alias("line")).filter("line <> ''").withColumn(
        "node", F.xxhash64("line"))
    keyed = store(found.select("doc_id", "at", "node", band_keys(F.col("line"), width, bands, rows).alias("bands")), "lines")

    per_line = keyed.select("node", *[F.col("bands")[b].alias(f"b{b}") for b in range(bands)]).groupBy("node").agg(
        *[F.min(f"b{b}").alias(f"b{b}") for b in range(bands)])
    banded = Stored(per_line.select("node", F.explode(F.array(*[f"b{b}" for b in range(bands)])).alias("bucket")), "bands")
    shared = Stored(banded.df.groupBy("bucket").agg(
        F.count("*").alias("n"), F.min("node").alias("lead")).filter("n > 1").drop("n"), "shared-bands")
    # Stored tables have a known size, by which Spark chooses between a broadcast and a shuffle of the larger side.
    candidates = store(banded.df.join(shared.df, "bucket"), "candidates")
    banded.drop()
    shared.drop()
    compared = store(candidates.select("node").distinct(), "compared-lines")
    texts = found.select("node", "line").join(compared, "node", "left_semi").groupBy("node").agg(F.first("line").alias("line"))
    links = link_members(
        candidates, lambda r: similar_lines(r, width, threshold), texts, bucket_rows=8_000, task_rows=8_000)

    groups = connected_components(links)
    grouped = keyed.join(groups, "node", "left").select("doc_id", "at", F.coalesce("component", "node").alias("line"))
    first = grouped.groupBy("line").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("n"))
    surplus = grouped.join(first.filter("n > 1"), "line").filter(F.struct("doc_id", "at") != F.col("first"))
    return keyed.groupBy("doc_id").agg(F.countDistinct("at").alias("n_lines")).join(
        surplus.groupBy("doc_id").agg(F.array_sort(F.collect_set("at")).alias("removed")), "doc_id", "left",
    ).withColumn("removed", F.coalesce("removed", F.array().cast("array<int>")))


def remove_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without the lines that :func:`repeated_lines` removes; a document left without any text goes.

    Documents that had no text before, or have no id, stay as they are.
    """
    removed = repeated_lines(docs.select("doc_id", "text"), **options).filter(F.size("removed") > 0)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    joined = rows.join(removed, F.col("document.doc_id") == removed["doc_id"], "left")
    left = F.array_join(F.filter(
        lines(F.col("document.text")), lambda _, at: ~F.array_contains("removed", at)), "\n")
    cleaned = joined.select(
        "document", F.when(F.col("removed").isNull(), F.col("document.text")).otherwise(left).alias("text"),
        (F.col("removed").isNull() | (trimmed(left) != "")).alias("stays")).filter("stays")
    return cleaned.select(*[
        F.col("text") if c == "text" else F.col("document")[c].alias(c) for c in docs.columns])
