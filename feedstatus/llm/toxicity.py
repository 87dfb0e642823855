"""Toxicity scores learnt from weak votes instead of from labels alone.

Words, and starts of words, that mark toxic documents in a labelled sample are dealt to several lexicons.  Each lexicon is a voter, and
so are a list of common insults and some patterns of angry writing.  A label model finds out from all documents how far each voter
can be trusted and which voters repeat each other.  A linear classifier is then trained on the labels that the model infers.
"""

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstatus.llm.label_model import LabelModel
from feedstatus.llm.tables import store
from feedstatus.session import ship_code

# Common English insults.
INSULTS = frozenset(
    "bastard bitch clown coward crap creep disgusting dumb failure filth fool freak garbage hate hypocrite idiot imbecile jerk lazy liar loser lunatic "
    "moron nasty parasite pathetic pig rat scum shit sick stupid trash ugly useless vermin worthless".split())
PATTERNS = (
    re.compile(r"[!?]{3}"),  # piled-up marks
    re.compile(r"[A-Z]{4,}\W+[A-Z]{4,}\W+[A-Z]{4,}"),  # shouting
    re.compile(r"[a-zA-Z][*@$]+[a-zA-Z]"),  # masked letters
)
START_LETTERS = (3, 4, 5)
LEXICONS = 2 * (1 + len(START_LETTERS))
VOTERS = LEXICONS + 1 + len(PATTERNS)
EDGES = re.compile(r"^[\W\d_]+|[\W\d_]+$")
KNOWN_WORDS = 500_000


def signs(word: str) -> list[str]:
    """What a lexicon may list of a word: the word itself, and its starts, written with a hyphen."""
    word = EDGES.sub("", word)
    return [word, *[word[:n] + "-" for n in START_LETTERS if len(word) > n]] if word else []


def voter(sign: str) -> int:
    """The lexicon of a sign: two for whole words and two for each length of a start."""
    kind = len(sign) - START_LETTERS[0] if sign.endswith("-") else 0
    return 2 * kind + zlib.crc32(sign.encode()) % 2


class Reader:
    """Finds the signs of a lexicon in texts; words seen before without a sign are skipped."""

    def __init__(self, lexicon: frozenset[str]):
        self.lexicon, self.plain = lexicon, set()

    def __call__(self, text: str | None) -> tuple[int, list[int]]:
        """The votes as bits, and the signs found together with the numbers of the voters."""
        text = text or ""
        found = set()
        votes = sum(1 << (LEXICONS + 1 + k) for k, pattern in enumerate(PATTERNS) if pattern.search(text))
        for word in set(text.lower().split()) - self.plain:
            own = signs(word)
            hits = [s for s in own if s in self.lexicon]
            if own and own[0] in INSULTS:
                votes |= 1 << LEXICONS
            elif not hits:
                self.plain.add(word)
            found.update(hits)
        if len(self.plain) > KNOWN_WORDS:
            self.plain.clear()
        for sign in found:
            votes |= 1 << voter(sign)
        return votes, sorted(found) + [str(k) for k in range(VOTERS) if votes >> k & 1]


def telling_signs(texts: DataFrame, most: int) -> list[str]:
    """Up to ``most`` signs that mark toxic texts (``text, toxic``) far beyond chance, the surest first."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                seen[toxic].update({s for word in set((text or "").lower().split()) for s in signs(word)})
        yield pd.DataFrame([(s, toxic, n) for toxic, part in seen.items() for s, n in part.items()], columns=["sign", "toxic", "n"])

    yes, no = (n or 0 for n in texts.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first())
    if not yes or not no:
        return []
    counts = texts.select("text", "toxic").mapInPandas(count, "sign string, toxic int, n long").groupBy("sign").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("y"), F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("n"))
    y, n, share = F.col("y"), F.col("n"), yes / (yes + no)
    surprise = 2 * (y * F.log(y / ((y + n) * share)) + F.when(n > 0, n * F.log(n / ((y + n) * (1 - share)))).otherwise(0))
    strong = counts.filter((y > 0) & ((y + 0.5) / (n + 0.5) * (no / yes) >= 20)).withColumn("surprise", surprise).filter("surprise >= 15")
    return [r.sign for r in strong.orderBy(F.desc("surprise"), "sign").limit(most).select("sign").collect()]


def toxicity_scores(docs: DataFrame, labels: DataFrame, held_out: Column, sample: int = 20_000, most_signs: int = 4000) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    ``docs`` has ``doc_id, text`` and ``labels`` has ``doc_id, toxic`` (0, 1 or null); of an id with several labels the highest counts.  Nothing is
    learnt from documents for which ``held_out``, a condition on ``doc_id``, is true.  At most ``sample`` labelled documents are used, drawn by a
    hash of their id, copies of a text once.  The label model learns from all documents that are not held out.  A null text is
    empty; empty texts get the score of a text without any sign.  Null and repeated ids are scored like others.  Without labels
    only the insults and patterns vote.  No documents give no rows.
    """
    spark = docs.sparkSession
    ship_code(spark)
    held_out = F.coalesce(held_out, F.lit(False))
    drawn = labels.filter(~held_out & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(sample)
    drawn = store(drawn, "toxicity-sample")
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    chosen = store(texts.groupBy(F.xxhash64("text")).agg(F.min_by(F.struct("doc_id", "toxic"), "doc_id").alias("one")).select("one.*"), "toxicity-texts")
    lexicon = telling_signs(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), most_signs)
    shared = spark.sparkContext.broadcast(frozenset(lexicon))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = Reader(shared.value)
        for batch in batches:
            votes, found = zip(*map(reader, batch["text"])) if len(batch) else ((), ())
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "votes": votes, "signs": found})

    marks = store(docs.select("doc_id", "text").mapInPandas(read, "doc_id long, votes int, signs array<string>").withColumn(
        "held_out", held_out), "toxicity-votes")
    # At most 2 ** VOTERS patterns, however many documents.
    seen = marks.filter("NOT held_out").join(F.broadcast(chosen), "doc_id", "left").groupBy("votes").agg(
        F.count_if(F.col("toxic").isNull()), F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)).collect()
    if not seen:
        return marks.select("doc_id", "held_out", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    patterns = np.array([[r[0] >> k & 1 for k in range(VOTERS)] for r in seen], bool)
    model = LabelModel(patterns, *np.array(seen, float)[:, 1:].T)
    inferred = spark.createDataFrame([(r[0], float(p)) for r, p in zip(seen, model.posterior)], "votes int, p double")

    # Most documents show the same few signs, so the classifier trains on distinct sets of signs and their weights.
    sets = marks.filter("NOT held_out").join(F.broadcast(inferred), "votes").groupBy("signs").agg(
        F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no"))
    examples = store(sets.select("signs", F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("yes").alias("weight")), F.struct(F.lit(0.0).alias("label"), F.col("no").alias("weight")))).alias("x")).select(
        "signs", "x.*"), "toxicity-examples")
    vectors = CountVectorizerModel.from_vocabulary([*map(str, range(VOTERS)), *lexicon], "signs", "features")
    classifier = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=100, standardization=False).fit(vectors.transform(examples))
    score = F.get(vector_to_array("probability"), F.lit(1))
    return classifier.transform(vectors.transform(marks)).select(
        "doc_id", "held_out", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))
