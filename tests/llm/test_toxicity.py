"""Toxicity scores on held-out rows, and the label model on votes drawn from known rates; all texts are made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from feedstatus.llm.label_model import LabelModel
from feedstatus.llm.toxicity import toxicity_scores

DOCS, LABELS = "doc_id long, text string, toxic string, score string", "doc_id long, toxic int, text string"


def prose(r: random.Random, words: int) -> list[str]:
    return ["".join(r.choices("aeiklmnorst", k=r.randint(2, 9))) for _ in range(words)]


def test_held_out_documents(spark):
    r, docs, labels = random.Random(4), [], []
    for doc in range(1500):
        words, toxic = prose(r, r.randint(5, 200)), int(r.random() < 0.2)
        if toxic:  # half of them carry invented swear words that only share their start
            for _ in range(3):
                words.insert(r.randrange(len(words)), r.choice(["idiot,", "Scum!"]) if doc % 2 else "grux" + prose(r, 1)[0])
        docs.append((doc, " ".join(words), "x", "y"))
        labels.append((doc, toxic, "z"))
    odd = [(None, "You idiot", "x", "y"), (5000, None, "x", "y"), (5001, "", "x", "y"), (5001, "", "x", "y"), (5002, "grux " * 300_000, "x", "y")]
    found = toxicity_scores(
        spark.createDataFrame(docs + odd, DOCS), spark.createDataFrame(labels + [(None, 1, "z"), (7, None, "z"), (8, labels[8][1], "z")], LABELS),
        F.col("doc_id") % 5 == 0).collect()
    assert len(found) == len(docs) + len(odd)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    held = [(r.predicted, labels[r.doc_id][1]) for r in found if r.held_out and r.doc_id < 1500]
    assert len(held) == 300
    assert sum(p == t for p, t in held) >= 290
    assert {r.predicted for r in found if r.doc_id in (5000, 5001)} == {0}


def test_without_labels_or_rows(spark):
    docs, none = spark.createDataFrame([(1, "a calm text", "x", "y"), (2, "you stupid idiot!!!", "x", "y")], DOCS), spark.createDataFrame([], LABELS)
    scores = {r.doc_id: r.score for r in toxicity_scores(docs, none, F.lit(False)).collect()}
    assert scores[2] > scores[1]
    assert toxicity_scores(docs.limit(0), none, F.lit(False)).count() == 0
    assert {r.predicted for r in toxicity_scores(docs, none, F.lit(True)).collect()} == {0}


def test_label_model_sees_through_repeated_votes():
    r = np.random.default_rng(1)
    truth = r.random(40_000) < 0.3
    votes = np.stack([r.random(len(truth)) < np.where(truth, 0.8, 0.1) for _ in range(5)], axis=1)
    weak = r.random(len(truth)) < np.where(truth, 0.5, 0.4)
    votes = np.column_stack([votes, *[weak ^ (r.random(len(truth)) < 0.02) for _ in range(4)]])  # four echoes of one weak voter
    patterns, which, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    nothing = np.zeros(len(patterns))
    model = LabelModel(patterns, counts.astype(float), nothing, nothing)
    assert ((model.posterior[which.ravel()] > 0.5) == truth).mean() > 0.93
    assert abs(model.prior[1] - 0.3) < 0.03
    assert (model.parent[5:] >= 5).sum() == 3  # the echoes hang together; one of them joins the others' tree
