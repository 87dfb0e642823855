"""A language model with Katz backoff, trained on a corpus and applied to every text of it.

Counts are discounted by Good-Turing; what the discounts free is given to unseen successors in proportion to the
probabilities after a context shorter by a word, with a weight per context that makes its probabilities add up to one.

The corpus is kept as a table of chunks (some million words each, as numbers into the chunk's own word list).  A
chunk asks once for each distinct word and run of words it holds.  Questions are dealt to tasks by hash, counted there over
all chunks, and the counts go back to the chunks that asked.  Runs are dealt by all their words, so the successors of a
frequent word are spread over all tasks; chunks then add up their shares of each context, one entry per chunk and context.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstatus.llm.chunks import (
    CHUNK, END, Chunk, ascending, bucket_edges, distinct, joined, numbers, packed, packed_ascending, packed_repeats, read_chunks, repeats,
    replies_to, with_replies)
from feedstatus.llm.tables import Stored
from feedstatus.session import ship_code

DISCOUNTED = 5
OF_CHUNK = [c.split()[0] for c in CHUNK.split(", ")]
MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(words: list[np.ndarray]) -> np.ndarray:
    """One hash per row of several columns of word hashes."""
    key = np.zeros_like(words[0])
    for column in words:
        key = (key ^ column) * MIX
        key ^= key >> np.uint64(32)
    return key * MIX


class Grams:
    """The distinct runs of ``order`` words in a chunk, by hash; a text begins after ends.

    ``first`` is a token that ends each run, ``which`` the run that each token ends.  Single words keep the chunk's numbers.
    """

    def __init__(self, chunk: Chunk, order: int):
        if order == 1:
            self.keys, self.which = chunk.words, chunk.tokens.astype(np.int64)
            return
        words, place = chunk.words[chunk.tokens], np.arange(len(chunk.tokens)) - np.repeat(chunk.starts, chunk.sizes)
        before = [np.where(place >= k, np.roll(words, k), END) for k in range(order - 1, 0, -1)]
        self.keys, self.first, self.which = distinct(mixed([*before, words]))


class Contexts:
    """The runs of ``grams`` by what comes before their last word: one of the ``shorter`` runs, which the token before ends.

    ``keys`` are the contexts, ``of`` is the context of each run, ``lower`` the shorter run that each run ends in.
    """

    def __init__(self, chunk: Chunk, grams: Grams, shorter: Grams, order: int):
        start = END if order == 2 else mixed([np.array([END])] * (order - 1))[0]
        at = np.searchsorted(shorter.keys, start)
        missing = at == len(shorter.keys) or shorter.keys[at] != start
        self.keys = np.insert(shorter.keys, at, start) if missing else shorter.keys
        before = np.roll(shorter.which, 1)
        before += missing & (before >= at)
        before[chunk.starts] = at
        self.of, self.lower = before[grams.first], shorter.which[grams.first]


def ask_words(row, buckets: int) -> dict:
    chunk = Chunk(row)
    seen = np.bincount(chunk.tokens[chunk.train], minlength=len(chunk.words)).astype("<u4")
    edges = bucket_edges(chunk.words, buckets)
    spans = list(zip(edges, edges[1:]))
    return {"words": [packed(chunk.words[i:j]) for i, j in spans], "seen": [packed(seen[i:j]) for i, j in spans]}


def count_words(rows: pd.DataFrame) -> pd.DataFrame:
    asked, cuts = joined(rows["words"], "<u8")
    words, _, which = distinct(asked)
    total = np.bincount(which, joined(rows["seen"], "<u4")[0], len(words)).astype("<u8")
    return pd.DataFrame({
        "counts": [packed(part) for part in np.split(total[which], cuts)],
        "known": [int((total > 0).sum())] + [0] * (len(rows) - 1)})


def ask_grams(row, buckets: int, order: int) -> dict:
    chunk = Chunk(row)
    grams = Grams(chunk, order)
    seen = np.bincount(grams.which[chunk.train], minlength=len(grams.keys)).astype("<u4")
    edges = bucket_edges(grams.keys, buckets)
    spans = list(zip(edges, edges[1:]))
    return {"names": [packed_ascending(grams.keys[i:j]) for i, j in spans], "seen": [packed(seen[i:j]) for i, j in spans]}


def count_grams(rows: pd.DataFrame) -> pd.DataFrame:
    """Training counts of the asked runs, and for each run one chunk that ``owns`` it and adds it to its context's sums."""
    asked, cuts = joined(rows["names"], "<u8", ascending)
    _, first, which = distinct(asked)
    total = np.bincount(which, joined(rows["seen"], "<u4")[0], len(first)).astype("<u4")
    owns = np.zeros(len(asked), bool)
    owns[first] = total > 0
    return pd.DataFrame({
        "counts": [packed(p) for p in np.split(total[which], cuts)], "owns": [packed(p) for p in np.split(owns, cuts)],
        **{f"n{r}": [int((total == r).sum())] + [0] * (len(rows) - 1) for r in range(1, DISCOUNTED + 2)}})


def discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return counts * np.where(counts <= DISCOUNTED, factors[np.minimum(counts, DISCOUNTED)], 1.0)


def ask_contexts(row, buckets: int, order: int, model: "Model") -> dict:
    """Per context the count, discounted count and lower-order probability of the successors that this chunk owns."""
    chunk = Chunk(row)
    lower, shorter = run_probabilities(chunk, row, order - 1, model)
    grams = Grams(chunk, order)
    contexts = Contexts(chunk, grams, shorter, order)
    owns = joined((a["owns"] for a in row.grams), "?")[0]
    counts = joined((a["counts"] for a in row.grams), "<u4")[0][owns].astype(np.int64)
    of, size = contexts.of[owns], len(contexts.keys)
    # Few texts are held out, so few contexts have a successor that training never saw.
    unseen = np.zeros(size, bool)
    unseen[contexts.of[joined((a["counts"] for a in row.grams), "<u4")[0] == 0]] = True
    sums = [np.bincount(of, x, size).astype("<f8") for x in (
        counts, discounted(counts, model.discounts[order]), lower[contexts.lower[owns]])]
    edges = bucket_edges(contexts.keys, buckets)
    spans = list(zip(edges, edges[1:]))
    return {"names": [packed_ascending(contexts.keys[i:j]) for i, j in spans], "unseen": [packed(unseen[i:j]) for i, j in spans]} | {
        name: [packed_repeats(x[i:j]) for i, j in spans] for name, x in zip(("whole", "taken", "mass"), sums)}


def weigh_contexts(rows: pd.DataFrame) -> pd.DataFrame:
    """Per asked context what its counts are divided by, and the weight of its unseen successors if the chunk has any."""
    asked, cuts = joined(rows["names"], "<u8", ascending)
    contexts, _, which = distinct(asked)
    whole, taken, mass = (np.bincount(which, joined(rows[c], "<f8", repeats)[0], len(contexts)) for c in ("whole", "taken", "mass"))
    seen = whole > 0
    whole += taken >= whole - 1e-9  # a context without discounted successors still leaves room for unseen ones
    backoff = np.where(seen, (1 - taken / whole) / (1 - mass), 1.0)
    backoff = np.where(joined(rows["unseen"], "?")[0], backoff[which], 0)
    return pd.DataFrame({
        "whole": [packed_repeats(p) for p in np.split(whole[which], cuts)], "backoff": [packed_repeats(p) for p in np.split(backoff, cuts)]})


def good_turing(n: list[int]) -> np.ndarray:
    """Discount factors for counts 0..DISCOUNTED (entry 0 unused) from the numbers of bigrams seen 1, 2, ... times.

    Where the numbers do not allow a factor between 0 and 1, as in very small corpora, half a count is taken off.
    """
    factors = np.ones(DISCOUNTED + 1)
    rest = (DISCOUNTED + 1) * n[DISCOUNTED] / n[0] if n[0] else 1.0
    for r in range(1, DISCOUNTED + 1):
        value = ((r + 1) * n[r] / (r * n[r - 1]) - rest) / (1 - rest) if n[r - 1] and rest < 1 else 0.0
        factors[r] = value if 0 < value < 1 else 1 - 0.5 / r
    return factors


class Model:
    """Totals of the training texts and the discounts of each order; all other numbers come with a chunk's answers."""

    def __init__(self, total: int, known: int):
        self.total, self.known, self.discounts = total, known, {}


def with_word_probabilities(row, model: Model) -> dict:
    """What later steps need of the word counts: each word's probability, and per text its score and known words."""
    chunk = Chunk(row)
    count = joined((a["counts"] for a in row.unigrams), "<u8")[0]
    lower = (count.astype(float) + 1) / (model.total + model.known + 1)
    known = np.add.reduceat((count > 0)[chunk.tokens].astype("<i8"), chunk.starts)
    base = np.add.reduceat(np.log10(lower)[chunk.tokens], chunk.starts)
    return {"learnt": [packed_repeats(lower)], "base": packed(base), "known": packed(known)}


def answers(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the longest runs asked so far: the count of each, and what their contexts' counts and unseen successors weigh."""
    whole, backoff = (joined((a[c] for a in row.contexts), "<f8", repeats)[0] for c in ("whole", "backoff"))
    return joined((a["counts"] for a in row.grams), "<u4")[0], whole, backoff


def with_answers(row) -> dict:
    """Counts and weights take less than half the room of the probabilities that follow from them."""
    counts, whole, backoff = answers(row)
    return {"learnt": [*row.learnt, packed(counts), packed_repeats(whole), packed_repeats(backoff)], "base": row.base, "known": row.known}


def run_probabilities(chunk: Chunk, row, order: int, model: Model) -> tuple[np.ndarray, Grams]:
    """The probability of the last word of each distinct run of ``order`` words, and these runs."""
    grams = Grams(chunk, order)
    if order == 1:
        return repeats(row.learnt[0]), grams
    lower, shorter = run_probabilities(chunk, row, order - 1, model)
    contexts = Contexts(chunk, grams, shorter, order)
    if len(row.learnt) > 3 * (order - 1):
        counts, whole, backoff = row.learnt[3 * order - 5:3 * order - 2]
        counts, whole, backoff = numbers(counts, "<u4"), repeats(whole), repeats(backoff)
    else:
        counts, whole, backoff = answers(row)
    counts = counts.astype(np.int64)
    seen = discounted(counts, model.discounts[order]) / whole[contexts.of]
    return np.where(counts > 0, seen, backoff[contexts.of] * lower[contexts.lower]), grams


def score_chunk(row, order: int, model: Model) -> pd.DataFrame:
    chunk, base = Chunk(row), numbers(row.base, "<f8")
    score = base
    if order > 1:
        found, grams = run_probabilities(chunk, row, order, model)
        score = np.add.reduceat(np.log10(found)[grams.which], chunk.starts)
    return pd.DataFrame({
        "doc_id": pd.array(chunk.docs, "Int64"), "held_out": chunk.held, "n_tokens": chunk.sizes.astype(np.int64),
        "n_known": numbers(row.known, "<i8"), "train_tokens": model.total, "base_score": base, "score": score})


def stored_chunks(counted: DataFrame, learn: Callable) -> Stored:
    """The chunks with what ``learn`` keeps of the answers, in place of the answers."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield pd.DataFrame([{name: getattr(row, name) for name in OF_CHUNK} | learn(row)])

    return Stored(counted.mapInPandas(run, f"{CHUNK}, learnt array<binary>, base binary, known binary"), "chunks")


def katz_scores(docs: DataFrame, held_out: Column, order: int = 3, bucket_words: int = 2_000_000) -> DataFrame:
    """Log10 probabilities of every text under models of the texts that are not ``held_out``.

    Columns: ``doc_id, held_out, n_tokens`` (words and one end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (unigrams with one added to each count) and ``score`` (Katz backoff from runs of ``order`` words).  A-Z count as lower case.  Null and
    empty texts are an end alone; rows with a null or repeated id are texts of their own; without training texts all words are unknown; an empty table gives an empty result.
    """
    ship_code(docs.sparkSession)
    chunks = Stored(read_chunks(docs, held_out), "chunks")
    total, tokens = chunks.df.agg(F.sum("trained"), F.sum(F.length("tokens") / 4)).first()
    buckets = max(1, int((tokens or 0) // bucket_words))
    words = replies_to(chunks.df, ask_words, "words binary, seen binary", count_words, "counts binary, known long", buckets, "unigrams")
    model = Model(total, words.df.agg(F.sum("known")).first()[0] or 0)
    # Each step keeps the counts of runs and the weights of contexts, packed, and drops the tables that they came from.
    known = stored_chunks(with_replies(chunks.df, words.df, "unigrams"), partial(with_word_probabilities, model=model))
    drop(chunks, words)
    counted = known.df
    for n in range(2, order + 1):
        grams = replies_to(
            known.df, partial(ask_grams, order=n), "names binary, seen binary", count_grams,
            "counts binary, owns binary, " + ", ".join(f"n{r} long" for r in range(1, DISCOUNTED + 2)), buckets, "runs")
        model.discounts[n] = good_turing([x or 0 for x in grams.df.agg(*[F.sum(f"n{r}") for r in range(1, DISCOUNTED + 2)]).first()])
        answers = Stored(with_replies(known.df, grams.df, "grams"), "chunks")
        drop(known, grams)
        contexts = replies_to(
            answers.df, partial(ask_contexts, order=n, model=model), "names binary, unseen binary, whole binary, taken binary, mass binary",
            weigh_contexts, "whole binary, backoff binary", buckets, "contexts")
        counted = with_replies(answers.df, contexts.df, "contexts")
        if n < order:
            known = stored_chunks(counted, with_answers)
            drop(answers, contexts)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield score_chunk(row, order, model)

    return counted.mapInPandas(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def drop(*tables: Stored) -> None:
    for table in tables:
        table.drop()
