"""Repeated passages across documents, by the hashes of all their windows of ``min_words`` words.

A word lies in a repeated passage exactly if it lies in a window that another document also holds.  Equal windows have the
same lowest shingle hash, so only windows whose lowest shingle occurs in several documents are looked up themselves.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstatus.llm.chunks import Chunk, answered, ascending, bucket_edges, joined, packed, packed_ascending, read_chunks
from feedstatus.llm.tables import store
from feedstatus.session import ship_code

FACTOR = np.uint64(0x9E3779B97F4A7C15)


def sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` (minimum or maximum) of every ``width`` neighbours, in a logarithmic number of passes."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = best(values[:-step], values[step:]), done + step
    return values


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    hashes = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        hashes *= FACTOR
        hashes += words[k:k + len(hashes)]
    hashes ^= hashes >> np.uint64(31)
    return hashes * FACTOR


def two_smallest(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in order, the smallest and second smallest document of each, and every row's place among the keys.

    A key of one document has it as both.
    """
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    of, first = np.cumsum(new) - 1, docs[new]
    others = np.flatnonzero(docs != first[of])
    shared, at = np.unique(of[others], return_index=True)
    second = first.copy()
    second[shared] = docs[others[at]]
    which = np.empty_like(of)
    which[order] = of
    return keys[new], first, second, which


def ask_holders(keys: np.ndarray, docs: np.ndarray, buckets: int) -> dict:
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (docs[1:] != docs[:-1])
    names, first, second, _ = two_smallest(keys[new], docs[new])
    edges = bucket_edges(names, buckets)
    spans = list(zip(edges, edges[1:]))
    return {
        "names": [packed_ascending(names[i:j]) for i, j in spans], "first": [packed(first[i:j]) for i, j in spans],
        "apart": [packed((first ^ second)[i:j]) for i, j in spans]}


def find_holders(rows: pd.DataFrame) -> pd.DataFrame:
    """Per asked key the two smallest documents of all chunks that hold it, as ``first`` and ``first ^ second``; 0 if only one does."""
    names, cuts = joined(rows["names"], "<u8", ascending)
    docs, apart = joined(rows["first"], "<i8")[0], joined(rows["apart"], "<i8")[0]
    more = apart != 0
    _, first, second, which = two_smallest(np.r_[names, names[more]], np.r_[docs, (docs ^ apart)[more]])
    first, apart, which = np.where(first == second, 0, first), first ^ second, which[:len(names)]
    return pd.DataFrame({
        "first": [packed(p) for p in np.split(first[which], cuts)], "apart": [packed(p) for p in np.split(apart[which], cuts)]})


class Windows:
    """All windows of ``width`` words that lie within one text of a chunk: place, document, and lowest shingle hash."""

    def __init__(self, row, width: int, shingle: int):
        chunk = Chunk(row)
        self.width, self.words = width, chunk.words[chunk.tokens]
        start = np.repeat(chunk.starts, chunk.sizes)
        end = start + np.repeat(chunk.sizes, chunk.sizes) - 1
        self.at = np.flatnonzero(np.arange(len(start)) + width <= end)
        self.start, self.docs = start[self.at], np.repeat(np.array(chunk.docs, np.int64), chunk.sizes)[self.at]
        self.lowest = sliding(np.minimum, window_hashes(self.words, shingle), width - shingle + 1)[self.at] if len(
            self.at) else np.empty(0, np.uint64)

    def candidates(self, answers) -> np.ndarray:
        """Keeps the windows whose lowest shingle several documents hold, and returns their hashes."""
        if not len(self.at):
            return self.lowest
        shared = joined((a["apart"] for a in answers), "<i8")[0] != 0
        kept = shared[np.searchsorted(np.unique(self.lowest), self.lowest)]
        self.at, self.start, self.docs = self.at[kept], self.start[kept], self.docs[kept]
        return window_hashes(self.words, self.width)[self.at]


def passages(windows: Windows, hashes: np.ndarray, answers) -> pd.DataFrame:
    """The runs of windows that have the same smallest holder and the same smallest other holder."""
    which = np.unique(hashes, return_inverse=True)[1]
    first, apart = (joined((a[c] for a in answers), "<i8")[0][which] for c in ("first", "apart"))
    shared = apart != 0
    at, start, doc, first, apart = (x[shared] for x in (windows.at, windows.start, windows.docs, first, apart))
    other = np.where(first == doc, first ^ apart, first)
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] - at[:-1] > 1) | (doc[1:] != doc[:-1]) | (first[1:] != first[:-1]) | (other[1:] != other[:-1])
    begin, last = np.flatnonzero(new), np.flatnonzero(np.roll(new, -1))
    return pd.DataFrame({
        "doc_id": doc[begin], "start": (at - start)[begin], "end": (at - start)[last] + windows.width,
        "other_doc_id": other[begin], "class_id": first[begin]})


def repeated_passages(docs: DataFrame, min_words: int = 50, shingle: int = 10, bucket_words: int = 2_000_000) -> DataFrame:
    """``doc_id, start, end, other_doc_id, class_id``: passages of ``min_words`` or more words that another document also holds.

    ``start`` and ``end`` count white-space separated words, ``end`` exclusive; A-Z count as lower case.  ``class_id`` is the
    smallest id of all documents that hold the passage, the same for every copy: who keeps the passages with
    ``doc_id = class_id`` keeps each in one document.  ``other_doc_id`` is the smallest id apart from the document's own.
    Where these ids change within a repeated stretch, a new passage begins, which may overlap the one before.
    All copies are listed, however many there are and whatever surrounds them.
    Null and shorter texts and rows without an id have no passages; rows with the same id are one document.
    """
    ship_code(docs.sparkSession)
    chunks = store(read_chunks(docs.filter("doc_id IS NOT NULL"), F.lit(False)), "chunks")
    buckets = max(1, int((chunks.agg(F.sum("trained")).first()[0] or 0) // bucket_words))
    question, reply = "names binary, first binary, apart binary", "first binary, apart binary"

    def ask_shingles(row, buckets: int) -> dict:
        windows = Windows(row, min_words, shingle)
        return ask_holders(windows.lowest, windows.docs, buckets)

    def ask_windows(row, buckets: int) -> dict:
        windows = Windows(row, min_words, shingle)
        hashes = windows.candidates(row.shingles)
        return ask_holders(hashes, windows.docs, buckets)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                windows = Windows(row, min_words, shingle)
                hashes = windows.candidates(row.shingles)
                yield passages(windows, hashes, row.windows)

    near, _ = answered(chunks, ask_shingles, question, find_holders, reply, buckets, "shingles")
    held, _ = answered(near, ask_windows, question, find_holders, reply, buckets, "windows")
    return held.mapInPandas(find, "doc_id long, start int, end int, other_doc_id long, class_id long").distinct()
