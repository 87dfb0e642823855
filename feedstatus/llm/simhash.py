"""SimHash fingerprints and near-duplicate groups of documents by Hamming distance.

Two fingerprints within ``max_distance`` bits agree on at least two of ``max_distance + 2`` blocks of bits, so all links are
found among fingerprints that share two blocks.  There, distances to a fixed set of reference fingerprints are
tabled once per fingerprint.  By the triangle inequality two fingerprints differ by at least the largest difference of
their table entries, which discards nearly all pairs before the bits themselves are compared.
"""

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstatus.llm.components import connected_components
from feedstatus.llm.linking import link_members, spanning_links
from feedstatus.llm.tables import store
from feedstatus.session import ship_code

SEED = 42
REFERENCES = np.random.default_rng(2024).integers(0, 2**64, 16, dtype=np.uint64)


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The text's SimHash: a bit is 1 if it is set in over half the hashes of its word shingles, repeats included.

    A-Z count as lower case.  A text of fewer words is one shingle; one without words (null, empty, blank) has
    fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.fromiter((digest(join(s), SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at:at + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint as a long with the same 64 bits."""

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        prints = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
        return pd.Series(prints.view(np.int64))

    return compute(text.cast("binary"))


def block_pairs(max_distance: int) -> list[int]:
    """Masks of every two of ``max_distance + 2`` blocks, as signed longs."""
    edges = [round(64 * k / (max_distance + 2)) for k in range(max_distance + 3)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [m - (1 << 64) if (m := a | b) >> 63 else m for a, b in combinations(blocks, 2)]


def similar_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a, b`` that connect distinct fingerprints (column ``node``) within the distance."""

    def connect(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        bucket, (node, names) = rows["bucket"].to_numpy(), pd.factorize(rows["node"])
        bits = rows["node"].to_numpy().view(np.uint64)
        order = np.lexsort((np.bitwise_count(bits ^ REFERENCES[0]), bucket))
        bits, bucket, node = bits[order], bucket[order], node[order]
        table = np.bitwise_count(bits[:, None] ^ REFERENCES).astype(np.int8)

        def similar(i: np.ndarray, j: np.ndarray) -> np.ndarray:
            near = (np.abs(table[i] - table[j]) <= max_distance).all(axis=1)
            near[near] = np.bitwise_count(bits[i[near]] ^ bits[j[near]]) <= max_distance
            return near

        member, top = spanning_links(bucket, node, lambda i, j: table[j, 0] - table[i, 0] <= max_distance, similar)
        return names[member], names[top]

    blocks = F.explode(F.array(*[
        F.xxhash64(F.lit(k), F.col("node").bitwiseAND(F.lit(m).cast("long")))
        for k, m in enumerate(block_pairs(max_distance))]))
    return link_members(store(prints.select("node", blocks.alias("bucket")), "blocks"), connect)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` has 16 hexadecimal digits.  ``component_id`` is the smallest id that can be reached over
    fingerprints within ``max_distance`` bits of each other, the document's own included.  Equal texts have equal
    fingerprints and are one node, however many there are.  Null, empty and blank texts share fingerprint zero; a
    null id takes part but is never the smallest; an empty table gives an empty result.
    """
    ship_code(docs.sparkSession)
    own = store(docs.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("node")), "fingerprints")
    prints = store(own.groupBy("node").agg(F.min("doc_id").alias("doc")), "distinct-fingerprints")
    groups = connected_components(similar_fingerprints(prints, max_distance))
    labelled = prints.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = labelled.groupBy("component").agg(F.min("doc").alias("component_id"))
    of_print = labelled.join(smallest, "component").select("node", "component_id")
    return own.join(of_print, "node").select(
        "doc_id", F.lpad(F.lower(F.hex("node")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, all columns; rows without an id stay."""
    groups = near_duplicate_groups(docs.select("doc_id", "text"), shingle_words, max_distance)
    surplus = groups.filter("doc_id <> component_id").select("doc_id")
    return docs.join(surplus, "doc_id", "left_anti").select(*docs.columns)
