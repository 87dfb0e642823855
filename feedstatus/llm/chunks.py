"""A corpus as a table of chunks, and questions that chunks ask about what other chunks hold.

A chunk is some million words, as numbers into the chunk's own word list.  It asks once for each distinct thing it
holds.  Questions are dealt to tasks by hash, answered there over all chunks, and the answers go back to the chunks that
asked.  So a thing that every text holds costs one entry per chunk, and no table has to fit into one place.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstatus.llm.tables import Stored

END = np.uint64(1)
CHUNK_BYTES = 8_000_000
CHUNK = "chunk long, docs array<long>, held binary, sizes binary, words binary, tokens binary, trained long"


def word_hashes(text: bytes | None) -> np.ndarray:
    words = (text or b"").lower().split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def packed(values: np.ndarray) -> bytes:
    """An array compressed with the first bytes of all numbers together, then the second ones, and so on."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.compress(np.ascontiguousarray(planes), 1)


def numbers(data: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct 64-bit numbers in order, a place where each occurs, and which of them each value is.

    Sorting numbers is several times faster than sorting places by their numbers, so places are put into the lowest bits
    and sorted along; a second sort of what is then nearly in order settles the numbers that differ in those bits alone.
    """
    bits = np.uint64(len(values).bit_length())
    order = np.sort(values >> bits << bits | np.arange(len(values), dtype=np.uint64))
    order = (order & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    order = order[np.argsort(values[order], kind="stable")]
    ordered, new = values[order], np.ones(len(values), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    which = np.empty(len(values), np.int64)
    which[order] = np.cumsum(new) - 1
    return ordered[new], order[new], which


def packed_repeats(values: np.ndarray) -> bytes:
    """64-bit fractions of which many are equal: the distinct ones, and which of them each is."""
    bits, _, which = distinct(values.astype("<f8").view("<u8"))
    table = packed(bits)
    return len(table).to_bytes(4, "little") + table + packed(which.astype("<u4"))


def repeats(data: bytes, kind: str = "<f8") -> np.ndarray:
    end = 4 + int.from_bytes(data[:4], "little")
    return numbers(data[4:end], kind)[numbers(data[end:], "<u4")]


def packed_ascending(values: np.ndarray) -> bytes:
    """Sorted 64-bit numbers as their differences, whose highest bytes are mostly zero."""
    return packed(np.diff(values, prepend=np.uint64(0)))


def ascending(data: bytes, kind: str) -> np.ndarray:
    return np.cumsum(numbers(data, kind), dtype=kind)


def joined(parts: Iterable[bytes], kind: str, read: Callable = numbers) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of several packed arrays, and where to cut them apart again."""
    arrays = [read(p, kind) for p in parts]
    return np.concatenate(arrays), np.cumsum([len(a) for a in arrays])[:-1]


def bucket_edges(words: np.ndarray, buckets: int) -> np.ndarray:
    """Where the slice of each hash range begins and ends in sorted hashes."""
    return np.searchsorted((words >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), np.arange(buckets + 1))


def in_pieces(batch: pd.DataFrame) -> list[pd.DataFrame]:
    """The rows in consecutive pieces of about ``CHUNK_BYTES`` of text."""
    piece = batch["text"].map(len, na_action="ignore").fillna(0).cumsum() // CHUNK_BYTES
    return [rows for _, rows in batch.groupby(piece)]


def read_chunks(docs: DataFrame, held_out: Column) -> DataFrame:
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (part for whole in batches for part in in_pieces(whole)):
            hashes = [np.append(word_hashes(t), END) for t in batch["text"]]
            sizes = np.array([len(h) for h in hashes], "<i4")
            words, _, tokens = distinct(np.concatenate(hashes))
            held = batch["held"].to_numpy(bool)
            yield pd.DataFrame({
                "chunk": [batch["row"].iloc[0]], "docs": [[None if pd.isna(d) else int(d) for d in batch["doc_id"]]],
                "held": [packed(held)], "sizes": [packed(sizes)], "words": [packed(words)],
                "tokens": [packed(tokens.astype("<u4"))], "trained": [int(sizes[~held].sum())]})

    return docs.select(
        "doc_id", F.col("text").cast("binary").alias("text"), F.coalesce(held_out, F.lit(False)).alias("held"),
        F.monotonically_increasing_id().alias("row")).mapInPandas(read, CHUNK)


class Chunk:
    """The arrays of one chunk."""

    def __init__(self, row):
        self.docs, self.held, self.sizes = row.docs, numbers(row.held, "?"), numbers(row.sizes, "<i4")
        self.words, self.tokens = numbers(row.words, "<u8"), numbers(row.tokens, "<u4")
        self.starts = np.r_[0, np.cumsum(self.sizes)[:-1]]
        self.train = np.repeat(~self.held, self.sizes)


def replies_to(chunks: DataFrame, questions: Callable, schema: str, answer: Callable, reply: str, buckets: int, name: str) -> Stored:
    """The stored replies to the questions of all chunks, one row per chunk and bucket."""

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                asked = pd.DataFrame(questions(row, buckets))
                yield asked.assign(chunk=row.chunk, bucket=np.arange(buckets))

    return Stored(chunks.mapInPandas(ask, f"chunk long, bucket int, {schema}").groupBy("bucket").applyInPandas(
        lambda rows: answer(rows).assign(chunk=rows["chunk"], bucket=rows["bucket"]), f"chunk long, bucket int, {reply}"), name)


def with_replies(chunks: DataFrame, replies: DataFrame, name: str) -> DataFrame:
    """``chunks`` with the replies to each one, in order of bucket, as column ``name``."""
    fields = [f.name for f in replies.schema if f.dataType.typeName() == "binary"]
    per_chunk = replies.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("bucket", *fields))).alias(name))
    return chunks.join(per_chunk, "chunk")


def answered(chunks: DataFrame, questions: Callable, schema: str, answer: Callable, reply: str, buckets: int, name: str):
    """``chunks`` with ``answers``, the replies to its questions in order of bucket, and the stored replies."""
    replies = replies_to(chunks, questions, schema, answer, reply, buckets, name).df
    return with_replies(chunks, replies, name), replies
