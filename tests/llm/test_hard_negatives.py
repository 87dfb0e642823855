"""Mined negatives against a full comparison of all vectors, and the boxes' bounds against the products they bound."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedstatus.llm.hard_negatives import BoxTree, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def compared(rows, every, positives=5, negatives=10):
    """All anchors against all rows."""
    valid = [(v, np.floor(np.array(e, np.float32).astype(float) * 256), label) for v, e, label, _ in rows
             if v is not None and label is not None and e is not None and all(x is not None and np.isfinite(x) for x in e)]
    found = []
    for anchor, vector, label in valid:
        if anchor % every:
            continue
        scored = sorted((-int(vector @ e), v, own) for v, e, own in valid if v != anchor and len(e) == len(vector))
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(n, v) for n, v, own in scored if own != label and -30 * p <= -100 * n <= -90 * p][:negatives]
            found += [(anchor, positive, rank, v, -p, -n) for rank, (n, v) in enumerate(fits, 1)]
    return sorted(found)


@pytest.mark.parametrize("width", [2, 20])
def test_against_full_comparison(spark, width):
    r = np.random.default_rng(width)
    vectors = r.normal(size=(1500, width)).round(1).tolist()
    vectors[100:600] = [vectors[0]] * 500  # one vector held by a third of all rows
    rows = [(k, v, int(r.integers(0, 4)), "x") for k, v in enumerate(vectors)]
    rows[3], rows[4], rows[5], rows[6] = (3, None, 1, "x"), (4, [None] * width, 1, "x"), (5, [float("nan")] * width, 1, "x"), (6, vectors[6], None, "x")
    rows += [(None, vectors[9], 1, "x"), (5000, [1.0] * (width + 1), 1, "x"), (5001, [1.0] * (width + 1), 2, "x"), (5040, [0.0] * width, 2, "x")]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 40 == 0, anchor_rows=20, block_rows=700)
    assert sorted(map(tuple, found.collect())) == compared(rows, 40)


def test_no_rows(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_boxes_bound_products():
    r = np.random.default_rng(7)
    points, anchors = r.integers(-99, 99, (3000, 3)).astype(float), r.integers(-99, 99, (5, 3)).astype(float)
    tree = BoxTree(np.arange(3000), np.zeros(3000), points)
    assert sorted(tree.ids) == list(range(3000))
    leaf = np.arange(3000) // 256
    for low, high in tree.bounds(anchors)[:1]:
        products = tree.points @ anchors.T
        assert (products >= low.T[leaf]).all() and (products <= high.T[leaf]).all()
