"""Packing tokenised documents into training sequences of one length.

Each partition packs its documents in one pass with a fixed number of open sequences: a piece goes where it fits
best, and when it fits nowhere the fullest open sequence is closed.  Sequences still open when a partition ends are merged
with those of other partitions, so padding does not grow with the number of partitions.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstatus.llm.chunks import in_pieces
from feedstatus.llm.tables import store
from feedstatus.llm.tokens import encoder, vocabulary
from feedstatus.session import ship_code

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence long, offset long, open boolean, token_ids binary"


class OpenSequences:
    """Up to ``most`` sequences with free room, the fullest first; items are placed best-fit."""

    def __init__(self, window: int, most: int, number: int):
        self.window, self.most, self.next, self.room, self.closed = window, most, number, [], []

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and offset for an item of 1 to ``window`` tokens; ``closed`` lists sequences that got their last."""
        at = bisect_left(self.room, (length, -1))
        if at < len(self.room):
            free, sequence = self.room.pop(at)
        else:
            if len(self.room) == self.most:
                self.closed.append(self.room.pop(0)[1])
            free, sequence = self.window, self.next
            self.next += 1
        if free > length:
            insort(self.room, (free - length, sequence))
        else:
            self.closed.append(sequence)
        return sequence, self.window - free


def frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")]).astype({"doc_id": "Int64"})


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, window: int = 2048, end_id: int = 1, open_sequences: int = 256) -> DataFrame:
    """One row per piece: ``doc_id, start, length, doc_tokens, sequence_id, offset, token_ids``.

    A document is its text's ids by the ``tokenizer`` file and then ``end_id``; a null or empty text is ``end_id`` alone.
    Every id lies in exactly one piece.  A document longer than ``window`` fills sequences of its own and its
    rest is placed like a short document.  ``start`` counts the document's ids before the piece, ``offset`` those
    before it in its sequence, without gaps.  ``token_ids`` holds little-endian unsigned 32-bit ids.  Rows with a null or
    repeated id are documents like any other; an empty table gives an empty result.  A special token's string in a text, such
    as ``<|endoftext|>``, gets that token's id.
    """
    ship_code(docs.sparkSession)
    content = docs.sparkSession.sparkContext.broadcast(vocabulary(tokenizer))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = encoder(content.value), np.uint32(end_id).tobytes()
        packer = OpenSequences(window, open_sequences, TaskContext.get().partitionId() << 33)
        held: dict[int, list[tuple]] = {}
        for batch in (part for whole in batches for part in in_pieces(whole)):
            rows = []
            for doc, ids in zip(batch["doc_id"], encode(batch["text"])):
                ids += end
                total = len(ids) // 4
                for start in range(0, total, window):
                    length = min(window, total - start)
                    sequence, offset = packer.place(length)
                    piece = (doc, start, length, total, sequence, offset, False, ids[4 * start:4 * (start + length)])
                    held.setdefault(sequence, []).append(piece)
                    for done in packer.closed:
                        rows += held.pop(done)
                    packer.closed.clear()
            yield frame(rows)
        yield frame([(*piece[:6], True, piece[7]) for pieces in held.values() for piece in pieces])

    pieces = store(docs.select("doc_id", "text").mapInPandas(pack, PIECES), "pieces")
    unfinished = pieces.filter("open").groupBy("sequence").agg(F.sum("length").alias("length"))
    tasks = max(1, unfinished.count() // 20_000)

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "sequence"], ascending=[False, True])
        packer = OpenSequences(window, len(rows), 0)
        placed = [packer.place(n) for n in rows["length"]]
        firsts = rows["sequence"].to_numpy()[[k for k, (_, offset) in enumerate(placed) if offset == 0]]
        return pd.DataFrame({
            "sequence": rows["sequence"], "into": firsts[[s for s, _ in placed]], "shift": [offset for _, offset in placed]})

    merged = unfinished.withColumn("task", F.pmod(F.xxhash64("sequence"), F.lit(tasks))).groupBy("task").applyInPandas(
        merge, "sequence long, into long, shift long")
    moved = pieces.filter("open").join(merged, "sequence").withColumn("sequence", F.col("into")).withColumn(
        "offset", F.col("offset") + F.col("shift"))
    return pieces.filter("NOT open").unionByName(moved.select(*pieces.columns)).select(
        "doc_id", "start", "length", "doc_tokens", F.col("sequence").alias("sequence_id"), "offset", "token_ids")
