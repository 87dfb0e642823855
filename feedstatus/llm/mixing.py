"""Mixing sources towards target weights by temperature.

A source's weight is its share of all tokens to the power of an exponent between 0 (all sources equal) and 1 (their own
shares), normalised.  The exponent is bisected until the entropy of the weights, or the number of times that the smallest
source is read, meets a target.  The weights are realised against a token budget: documents are dealt to blocks by a hash,
each pass over a source reads its blocks in a new random order, and the last pass ends when the budget is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from feedstatus.llm.tables import store
from feedstatus.llm.text import words

SECTIONS = 16


def mixing_exponent(sources: DataFrame, max_repeats: float | None = None, entropy: float | None = None) -> float:
    """The exponent at which ``sources`` (column ``tokens`` > 0) meet the target; exactly one target is given.

    With the largest source read once, the smallest is read (largest / smallest) ** (1 - exponent) times; that falls
    as the exponent grows, and so does the entropy (in nats).  Each step evaluates evenly spaced exponents in one pass
    over the table and keeps the section in which the target is crossed.  If the target is out of reach, the nearer end
    of 0..1 is the answer, and 1 for an empty table.
    """
    if (max_repeats is None) == (entropy is None):
        raise ValueError("give max_repeats or entropy")
    log = F.log("tokens")
    largest = sources.agg(F.max(log)).first()[0]
    if largest is None:
        return 1.0

    def measure(exponent: float) -> Column:
        if max_repeats is not None:
            return F.exp((1 - exponent) * (F.max(log) - F.min(log)))
        part = F.exp(exponent * (log - largest))
        return F.log(F.sum(part)) - F.sum(part * exponent * (log - largest)) / F.sum(part)

    target, low, high = max_repeats if entropy is None else entropy, 0.0, 1.0
    while high - low > 1e-9:
        tried = [low + (high - low) * k / SECTIONS for k in range(SECTIONS + 1)]
        above = [x > target for x in sources.agg(*[measure(a) for a in tried]).first()]
        if all(above) or not any(above):
            return high if all(above) else low
        low, high = tried[sum(above) - 1], tried[sum(above)]
    return high


def mix_sources(
    docs: DataFrame,
    source: str = "source",
    max_repeats: float | None = 1.5,
    entropy: float | None = None,
    budget: int | None = None,
    block_tokens: int = 1_000_000,
    seed: int = 0,
) -> DataFrame:
    """The mixed reading list: one row per reading of a document.

    Columns: ``document`` (the input row as a struct), ``tokens`` (its words and one end), ``pass`` (from 0) and ``position``,
    the tokens of its source that come before its block in that pass.  Without a ``budget`` (in tokens) the largest source is
    read exactly once, so nothing is left out.  A source gets its weight of the budget, to within half a
    block; blocks hold about ``block_tokens`` tokens, and at most a hundredth of their source.

    Null and empty source names are one source; null and empty texts count one token; equal rows are read equally
    often; an empty table gives an empty result.
    """
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"),
        F.coalesce(F.col(source), F.lit("")).alias("source"),
        (F.size(words(F.col("text"))) + 1).cast("long").alias("tokens"),
        F.xxhash64("doc_id", F.lit(seed)).alias("deal"))
    sources = store(rows.groupBy("source").agg(F.sum("tokens").alias("tokens")), "sources")
    exponent = mixing_exponent(sources, max_repeats, entropy)
    weight = F.pow(F.col("tokens"), F.lit(exponent))
    total, largest = sources.agg(F.sum(weight), F.max("tokens")).first()
    quota = weight * ((budget / total) if budget else (largest or 1) ** (1 - exponent))
    plan = sources.select(
        "source", F.greatest(F.lit(100), F.ceil(F.col("tokens") / block_tokens)).alias("blocks"),
        (quota / F.col("tokens") + 1e-9).alias("passes"))

    dealt = rows.join(plan, "source").withColumn("block", F.pmod("deal", "blocks"))
    sizes = store(dealt.groupBy("source", "block", "passes").agg(F.sum("tokens").alias("size")), "blocks")
    read = sizes.withColumn("pass", F.explode(F.sequence(F.lit(0), F.floor("passes").cast("int"))))
    order = W.partitionBy("source", "pass").orderBy(F.xxhash64("block", "pass", F.lit(seed)), "block")
    placed = read.withColumn("position", F.sum("size").over(order) - F.col("size")).withColumn(
        "room", (F.col("passes") - F.col("pass")) * F.sum("size").over(W.partitionBy("source", "pass")))
    chosen = placed.filter(F.col("position") + F.col("size") / 2 <= F.col("room")).groupBy("source", "block").agg(
        F.collect_list(F.struct("pass", "position")).alias("readings"))
    return dealt.join(chosen, ["source", "block"]).select(
        "document", "tokens", F.explode("readings").alias("reading")).select("document", "tokens", "reading.*")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of :func:`mix_sources` in their own columns, each as often as it is read."""
    return mix_sources(docs, **options).select(*[F.col("document")[c].alias(c) for c in docs.columns])
