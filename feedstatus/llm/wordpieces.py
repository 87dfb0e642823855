"""Token counts by greedy longest-match word pieces, in time linear in the text.

The vocabulary is a trie with failure links.  Where a word leaves the trie, the link leads to the node that matches the
characters read since the last certain piece, and the node holds how many pieces are certain by then.  So a word is
read once, never backwards, and its pieces are counted without being built.
"""

import base64
import os
from collections import deque
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstatus.session import ship_code


def vocabulary(path: str | None = None) -> bytes:
    """The content of a file with one base64 piece and its number per line; a leading space marks a word's first piece."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


class PieceCounter(dict):
    """Number of pieces per word (bytes, with its leading space).  A word that cannot be covered counts as one."""

    def __init__(self, pieces: Iterable[bytes], most: int = 1_000_000):
        super().__init__()
        self.most = most
        self.next: list[dict[int, int]] = [{}]
        whole = set()
        for piece in pieces:
            node = 0
            for byte in piece:
                if byte not in self.next[node]:
                    self.next[node][byte] = len(self.next)
                    self.next.append({})
                node = self.next[node][byte]
            whole.add(node)
        whole.discard(0)
        self.link, self.popped = [-1] * len(self.next), [0] * len(self.next)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in self.next[parent].items():
                queue.append(node)
                if node in whole:
                    self.link[node], self.popped[node] = 0, 1
                    continue
                at, popped = self.link[parent], self.popped[parent]
                while at >= 0 and byte not in self.next[at]:
                    popped += self.popped[at]
                    at = self.link[at]
                if at >= 0:
                    self.link[node], self.popped[node] = self.next[at][byte], popped

    def __missing__(self, word: bytes) -> int:
        following, link, popped, node, total = self.next, self.link, self.popped, 0, 0
        for byte in word:
            while byte not in following[node]:
                total += popped[node]
                node = link[node]
                if node < 0:
                    break
            if node < 0:
                break
            node = following[node][byte]
        while node > 0:
            total += popped[node]
            node = link[node]
        if len(self) >= self.most:
            self.clear()
        self[word] = total = total if node == 0 else 1
        return total


COUNTERS: dict[int, PieceCounter] = {}


def counter(content: bytes) -> PieceCounter:
    """One counter per worker process and vocabulary."""
    if hash(content) not in COUNTERS:
        COUNTERS[hash(content)] = PieceCounter(base64.b64decode(line.split()[0]) for line in content.splitlines() if line)
    return COUNTERS[hash(content)]


def count_pieces(docs: DataFrame, pieces: str | None = None) -> DataFrame:
    """``doc_id, n_words, n_pieces`` for every row: white-space separated words and their greedy word pieces.

    Null, empty and blank texts have no words.  Rows stay as they are, null and repeated ids included.
    """
    ship_code(docs.sparkSession)
    content = docs.sparkSession.sparkContext.broadcast(vocabulary(pieces))

    @F.pandas_udf("n_words long, n_pieces long")
    def count(texts: pd.Series) -> pd.DataFrame:
        pieces_of = counter(content.value)
        words = [[b" " + w for w in (t or b"").split()] for t in texts]
        return pd.DataFrame({"n_words": [len(w) for w in words], "n_pieces": [sum(map(pieces_of.__getitem__, w)) for w in words]})

    return docs.select("doc_id", count(F.col("text").cast("binary")).alias("counts")).select("doc_id", "counts.*")
