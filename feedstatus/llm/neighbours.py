"""Nearest neighbours by cosine for a set of queries against all vectors, as a join of matrix blocks.

Queries and candidates are cut into blocks, and each pair of blocks is one task's tile.  A tile first multiplies
vectors rounded to 8-bit integers.  The rounding error of a product has a bound, so only candidates whose upper bound
reaches the k-th best lower bound are computed in double precision.  Nothing is missed.
"""

import heapq
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstatus.session import ship_code


def usable(vector: Column) -> Column:
    """Neither null nor zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows as 8-bit integers, and the size of one step for each row."""
    step = np.abs(unit).max(axis=1, keepdims=True) / 127
    return np.rint(unit / step).astype(np.int8), step


def nearest_in_tile(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest candidates of each query, by descending cosine and ascending id."""
    a, b = (np.array(side["vector"].tolist(), np.float64) for side in (queries, candidates))
    qid, cid = queries["vec_id"].to_numpy(), candidates["vec_id"].to_numpy()
    long_a, long_b = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
    unit_a, unit_b = a / long_a[:, None], b / long_b[:, None]
    (int_a, step_a), (int_b, step_b) = quantised(unit_a), quantised(unit_b)
    # Sums of products of 8-bit integers are exact in 32-bit floats up to 1,040 dimensions.
    kind = np.float32 if a.shape[1] <= 1040 else np.float64
    near = (int_a.astype(kind) @ int_b.astype(kind).T) * (step_a * step_b.T)
    error = step_b.T / 2 * np.abs(int_a * step_a).sum(axis=1, keepdims=True) + step_a / 2 * np.abs(unit_b).sum(axis=1) + 1e-6
    own = qid[:, None] == cid
    low = np.where(own, -np.inf, near - error)
    limit = -np.partition(-low, k - 1, axis=1)[:, k - 1:k] if low.shape[1] > k else np.full((len(a), 1), -np.inf)
    i, j = np.nonzero((near + error >= limit) & ~own)
    score = np.concatenate([
        np.einsum("ij,ij->i", a[i[s:s + 65536]], b[j[s:s + 65536]]) for s in range(0, len(i), 65536)] or [np.empty(0)])
    score /= long_a[i] * long_b[j]
    order = np.lexsort((cid[j], -score, i))
    i, j, score = i[order], j[order], score[order]
    rank = np.arange(len(i)) - np.searchsorted(i, i)
    best = rank < k
    return pd.DataFrame({"query_id": qid[i[best]], "vec_id": cid[j[best]], "score": score[best]})


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 5, query_rows: int = 2048, candidate_rows: int = 8192) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` other vectors with the largest cosine, ties to smaller ids.

    ``vectors`` has ``vec_id`` and ``embedding``.  Null and zero vectors, those with a null or non-finite component and
    rows without an id take no part; vectors are compared with those of their own length.  A query with fewer than ``k``
    candidates gets all of them.
    """
    ship_code(vectors.sparkSession)
    usable_rows = vectors.filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("vector"), F.size("embedding").alias("width"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
    asked, total = usable_rows.agg(F.count_if("asks"), F.count("*")).first()
    rows, columns = -(-asked // query_rows) or 1, -(-total // candidate_rows) or 1

    keys = ["width", "row", "column"]

    def dealt(side: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        # New column identities: grouping a table with itself would otherwise mix up the two sides.
        return side.toDF(*side.columns).withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))).select(
            "vec_id", "vector", *keys)

    queries = dealt(usable_rows.filter("asks"), "row", rows, "column", columns).groupBy(*keys)
    candidates = dealt(usable_rows, "column", columns, "row", rows).groupBy(*keys)

    def tile(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        if q.empty or c.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return nearest_in_tile(q, c, k)

    found = queries.cogroup(candidates).applyInPandas(tile, "query_id long, vec_id long, score double")

    def merge(part: pd.DataFrame) -> pd.DataFrame:
        entries = sorted(zip(part["query_id"], -part["score"], part["vec_id"]))
        best = [(q, rank, v, -s) for q, own in groupby(entries, lambda e: e[0])
                for rank, (_, s, v) in enumerate(heapq.nsmallest(k, own), 1)]
        return pd.DataFrame(best, columns=["query_id", "rank", "vec_id", "score"])

    return found.withColumn("task", F.pmod(F.xxhash64("query_id"), F.lit(rows * 4))).groupBy("task").applyInPandas(
        merge, "query_id long, rank int, vec_id long, score double")
