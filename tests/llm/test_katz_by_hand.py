"""Backoff scores against the same model counted with plain dictionaries."""

import math
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from feedstatus.llm.katz import DISCOUNTED, good_turing, katz_scores


def plain_scores(texts, held, order=3):
    tokens = {doc: [*(text or "").lower().split(), None] for doc, text in texts.items()}
    runs = {n: Counter() for n in range(1, order + 1)}

    def run(doc, at, n):
        return tuple(tokens[doc][k] if k >= 0 else None for k in range(at - n + 1, at + 1))

    for doc in tokens:
        if not held(doc):
            for n in runs:
                runs[n].update(run(doc, at, n) for at in range(len(tokens[doc])))
    total, known = runs[1].total(), len(runs[1])
    discounts = {n: good_turing([sum(c == r for c in runs[n].values()) for r in range(1, DISCOUNTED + 2)]) for n in runs if n > 1}
    after = defaultdict(list)
    for n in discounts:
        for words, count in runs[n].items():
            after[words[:-1]].append((words, count))

    def taken(words, count):
        return count * (discounts[len(words)][count] if count <= DISCOUNTED else 1)

    def probability(words):
        if len(words) == 1:
            return (runs[1][words] + 1) / (total + known + 1)
        seen = after[words[:-1]]
        if not seen:
            return probability(words[1:])
        whole, used = sum(c for _, c in seen), sum(taken(*s) for s in seen)
        whole += used >= whole - 1e-9
        if runs[len(words)][words]:
            return taken(words, runs[len(words)][words]) / whole
        return (1 - used / whole) / (1 - sum(probability(w[1:]) for w, _ in seen)) * probability(words[1:])

    return {doc: sum(math.log10(probability(run(doc, at, order))) for at in range(len(tokens[doc]))) for doc in tokens}


def test_same_scores(spark):
    r = random.Random(8)
    words = ["the", "of", "and", "to", *["".join(r.choices("aeinorst", k=4)) for _ in range(40)]]
    texts = {doc: " ".join(r.choices(words, [50 / (k + 1) for k in range(len(words))], k=r.randint(0, 60))) for doc in range(120)}
    texts |= {200: None, 201: "The OF unseen and the of"}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    expected = plain_scores(texts, lambda doc: doc % 7 == 2)
    for buckets in (2_000_000, 500):
        found = {s.doc_id: s.score for s in katz_scores(frame, F.col("doc_id") % 7 == 2, 3, buckets).collect()}
        assert found.keys() == expected.keys()
        assert all(math.isclose(found[doc], expected[doc], rel_tol=1e-9) for doc in found)
