"""Links between similar members of buckets, without listing all pairs of a bucket.

Buckets (rows that share a band or a block) are dealt to tasks in bundles.  Inside a task, members of a bucket are
compared at growing distances in a sort order that tells when further members are out of reach, and pairs that are
already connected are skipped.  What comes out per bucket is at most one link per member, and the links connect
exactly the members that a comparison of all pairs would connect.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstatus.session import ship_code

Mask = Callable[[np.ndarray, np.ndarray], np.ndarray]


def union(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of ``a[i]`` and ``b[i]`` for every i.

    ``parent`` holds the root of each position, the smallest of its set, before and after.
    """
    while a.size:
        ra, rb = parent[a], parent[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(parent, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(up := parent[parent], parent):
            parent[:] = up


def spanning_links(bucket: np.ndarray, node: np.ndarray, in_reach: Mask, similar: Mask) -> tuple[np.ndarray, np.ndarray]:
    """Nodes (member, root) that connect similar members of each bucket; nodes are numbers from 0.

    Rows are sorted by bucket and then so that once ``in_reach(i, j)`` fails for a pair with i < j, it fails for i and
    every later member.  ``similar`` decides on the pairs that are left.  A pair that other buckets have connected
    is not compared again.
    """
    n = len(bucket)
    parent, left, gap = np.arange(node.max() + 1 if n else 0), np.arange(max(0, n - 1)), 1
    starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if n else np.array([], int)
    of = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, n]))
    while left.size:
        left = left[left + gap < n]
        left = left[bucket[left] == bucket[left + gap]]
        left = left[in_reach(left, left + gap)]
        apart = parent[node[left]] != parent[node[left + gap]]
        a = left[apart]
        if a.size:
            hit = similar(a, a + gap)
            union(parent, node[a[hit]], node[a[hit] + gap])
        if gap & (gap - 1) == 0 and left.size:  # leave buckets that are connected as a whole
            top = parent[node]
            whole = np.minimum.reduceat(top, starts) == np.maximum.reduceat(top, starts)
            left = left[~whole[of[left]]]
        gap += 1
    member = np.flatnonzero(parent != np.arange(len(parent)))
    return member, parent[member]


def link_members(
    members: DataFrame,
    connect: Callable[[pd.DataFrame], tuple[np.ndarray, np.ndarray]],
    payload: DataFrame | None = None,
    bucket_rows: int = 20_000,
    task_rows: int = 50_000,
) -> DataFrame:
    """Links ``a, b`` between similar members (``bucket`` long, ``node`` long) of each bucket.

    ``connect`` takes the rows of whole buckets and returns arrays of linked nodes.  A bucket of over ``bucket_rows``
    members is cut into parts, and every pair of parts is compared by a task of its own, so no bucket has to fit
    into one task and no pair of members is left out.  Buckets with an equal ``lead``, if there is such a column, are
    compared by the same task.  ``payload`` has further columns per ``node`` that ``connect`` needs; a task gets them
    once per node, however many buckets the node is in.  ``members`` should be a stored table; it is read three times.
    """
    ship_code(members.sparkSession)
    large = members.groupBy("bucket").count().filter(F.col("count") > bucket_rows).select(
        "bucket", F.ceil(F.col("count") / bucket_rows).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    pairs = F.when(F.col("parts").isNull(), F.array(F.lit(0).cast("long"))).otherwise(F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.least(own, other).cast("long") * F.col("parts") + F.greatest(own, other)))
    tasks = max(1, members.count() // task_rows)
    lead = F.when(F.col("pair") == 0, F.col("lead" if "lead" in members.columns else "bucket")).otherwise(F.col("bucket"))
    dealt = (
        members.join(large, "bucket", "left").withColumn("pair", F.explode(pairs)).drop("parts")
        .withColumn("bucket", F.when(F.col("pair") == 0, F.col("bucket")).otherwise(F.xxhash64("bucket", "pair")))
        .withColumn("task", F.pmod(F.xxhash64(lead), F.lit(tasks))).drop("pair", "lead"))
    dealt = dealt.groupBy("task", "node").agg(F.collect_list("bucket").alias("buckets"))
    if payload is not None:
        dealt = dealt.join(payload, "node")

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        buckets = rows.pop("buckets")
        rows = rows.loc[np.repeat(rows.index, buckets.map(len))].assign(bucket=np.concatenate(buckets.tolist()))
        a, b = connect(rows)
        return pd.DataFrame({"a": a, "b": b})

    return dealt.groupBy("task").applyInPandas(run, "a long, b long").distinct()
