"""Hard negatives for contrastive training: vectors of another label that are almost as near to an anchor as its positives.

Vectors are dealt to blocks, and each block packs its own R-tree (sort-tile-recursive: sorted by one coordinate, cut into slabs, each
slab sorted by the next).  A box of lowest and highest coordinates bounds the inner product of an anchor with everything in
the box.  A search visits boxes in the order of their upper bounds and leaves out those outside the wanted window of
scores and those that cannot reach the k-th best found.
"""

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedstatus.llm.tables import store
from feedstatus.session import ship_code

LEAF_ROWS = 256
FANOUT = 8
WINDOWS = "array<struct<positive_id: long, positive_score: long>>"


def whole_numbers(vector: Column) -> Column:
    """Components in steps of 1/256, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * 256))


def complete(vector: Column) -> Column:
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def tiled(points: np.ndarray, size: int) -> np.ndarray:
    """An order of the points in which every ``size`` successive ones lie close together."""
    spread = np.argsort(-points.var(axis=0), kind="stable") if len(points) else []

    def cut(rows: np.ndarray, level: int) -> list[np.ndarray]:
        if len(rows) <= size or level == len(spread):
            return [rows]
        rows = rows[np.argsort(points[rows, spread[level]], kind="stable")]
        leaves = -(-len(rows) // size)
        slabs = min(leaves, max(2, round(leaves ** (1 / min(3, len(spread) - level)))))
        width = -(-leaves // slabs) * size
        return [part for at in range(0, len(rows), width) for part in cut(rows[at:at + width], level + 1)]

    return np.concatenate(cut(np.arange(len(points)), 0))


class BoxTree:
    """An R-tree over whole-number vectors, packed bottom-up; level 0 holds the leaves."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray):
        order = tiled(points, LEAF_ROWS)
        self.ids, self.labels, self.points = ids[order], labels[order], points[order]
        low = high = self.points
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        step = LEAF_ROWS
        while not self.levels or len(low) > 1:
            starts = np.arange(0, len(low), step)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            self.levels.append((low, high))
            step = FANOUT

    def bounds(self, anchors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per level, the least and the greatest inner product of each anchor with the content of each box."""
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return [(up @ low.T + down @ high.T, up @ high.T + down @ low.T) for low, high in self.levels]

    def search(
            self, anchor: np.ndarray, bounds: list[tuple[np.ndarray, np.ndarray]], k: int, label: int, same: bool, own: int,
            least: float = -np.inf, most: float = np.inf) -> list[tuple[float, int]]:
        """The ``k`` best ``(-score, id)`` with ``least <= score <= most`` whose label equals ``label``, or differs from it."""
        best: list[tuple[float, int]] = []  # a heap whose first entry is the worst one kept
        top = len(self.levels) - 1
        queue = [(-bounds[top][1][0], top, 0)]
        while queue:
            upper, level, box = heapq.heappop(queue)
            if len(best) == k and -upper < best[0][0]:
                break
            if level:
                first = box * FANOUT
                lower, upper = (side[first:first + FANOUT] for side in bounds[level - 1])
                for at in np.flatnonzero((upper >= (max(least, best[0][0]) if len(best) == k else least)) & (lower <= most)):
                    heapq.heappush(queue, (-upper[at], level - 1, first + int(at)))
                continue
            rows = slice(box * LEAF_ROWS, (box + 1) * LEAF_ROWS)
            ids, scores = self.ids[rows], self.points[rows] @ anchor
            fits = (scores >= (max(least, best[0][0]) if len(best) == k else least)) & (scores <= most)
            if not fits.any():
                continue
            fits &= ((self.labels[rows] == label) == same) & (ids != own)
            for score, vec_id in zip(scores[fits].tolist(), ids[fits].tolist()):
                if len(best) < k:
                    heapq.heappush(best, (score, -vec_id))
                elif (score, -vec_id) > best[0]:
                    heapq.heapreplace(best, (score, -vec_id))
        return sorted((-score, -vec_id) for score, vec_id in best)


def exact_numbers(*sides: pd.Series) -> list[np.ndarray]:
    """Vectors as matrices whose inner products are exact: fast floating-point numbers where these can hold them, else integers."""
    matrices = [np.array(side.tolist(), np.int64).reshape(len(side), -1) for side in sides]
    largest = [float(np.abs(m).max(initial=0)) for m in matrices]
    return [m.astype(float) for m in matrices] if largest[0] * largest[-1] * matrices[0].shape[1] < 2.0**53 else matrices


def dealt(side: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
    """``side`` in ``blocks`` parts, each repeated for every one of the ``others`` parts that it meets."""
    return side.toDF(*side.columns).withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn(
        other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))


def best_of(found: DataFrame, k: int, *of: str) -> DataFrame:
    """The first ``k`` rows of each group by falling score and rising id, numbered from 1."""
    order = Window.partitionBy(*of).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_hard_negatives(
        vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90,
        anchor_rows: int = 4096, block_rows: int = 8192) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, embedding, label``.  Scores are inner products of the vectors in whole steps of 1/256.  An anchor's
    positives are its ``positives`` best other vectors of the same label.  For each of them come up to ``negatives`` best vectors of
    other labels whose score is ``least_percent`` to ``most_percent`` of the positive's.  Equal scores go by the smaller id.
    Fewer candidates give fewer rows.  Rows with a null id, label or vector or a null or non-finite component take no part; vectors
    are compared with those of their own length.  Repeated rows are candidates of their own, but never of the same id.
    """
    ship_code(vectors.sparkSession)
    rows = store(vectors.filter(complete(F.col("embedding")) & F.col("vec_id").isNotNull() & F.col("label").isNotNull()).select(
        "vec_id", F.col("label").cast("long"), whole_numbers(F.col("embedding")).alias("vector"), F.size("embedding").alias("width"),
        F.coalesce(is_anchor, F.lit(False)).alias("asks")), "mined-vectors")
    asked, total = rows.agg(F.count_if("asks"), F.count("*")).first()
    across, blocks = -(-asked // anchor_rows) or 1, max(-(-total // block_rows), 1)
    keys = ["width", "part", "block"]
    candidates = dealt(rows.drop("asks"), "block", blocks, "part", across).groupBy(*keys)
    anchors = rows.filter("asks").drop("asks")

    def nearest_of_label(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(q) and len(c):
            a, points = exact_numbers(q["vector"], c["vector"])
            tree = BoxTree(c["vec_id"].to_numpy(), c["label"].to_numpy(), points)
            bounds = tree.bounds(a)
            for k, (own, label) in enumerate(zip(q["vec_id"], q["label"])):
                near = tree.search(a[k], [(low[k], high[k]) for low, high in bounds], positives, label, True, own)
                found += [(own, vec_id, int(-score)) for score, vec_id in near]
        return pd.DataFrame(found, columns=["anchor_id", "vec_id", "score"])

    def nearest_in_windows(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(q) and len(c):
            a, points = exact_numbers(q["vector"], c["vector"])
            tree = BoxTree(c["vec_id"].to_numpy(), c["label"].to_numpy(), points)
            bounds = tree.bounds(a)
            for k, (own, label, windows) in enumerate(zip(q["vec_id"], q["label"], q["windows"])):
                limits = [(low[k], high[k]) for low, high in bounds]
                for positive in windows:
                    score = positive["positive_score"]
                    least, most = -(-least_percent * score // 100), most_percent * score // 100
                    near = tree.search(a[k], limits, negatives, label, False, own, least, most) if least <= most else []
                    found += [(own, positive["positive_id"], score, vec_id, int(-s)) for s, vec_id in near]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score", "vec_id", "score"])

    alike = dealt(anchors, "part", across, "block", blocks).groupBy(*keys).cogroup(candidates).applyInPandas(
        nearest_of_label, "anchor_id long, vec_id long, score long")
    windows = best_of(alike, positives, "anchor_id").groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))).cast(WINDOWS).alias("windows"))
    asking = store(anchors.join(windows, "vec_id"), "mined-windows")
    other = dealt(asking, "part", across, "block", blocks).groupBy(*keys).cogroup(candidates).applyInPandas(
        nearest_in_windows, "anchor_id long, positive_id long, positive_score long, vec_id long, score long")
    return best_of(other, negatives, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
