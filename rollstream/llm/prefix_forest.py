"""Approximate nearest neighbours by a forest of sorted hash strings.

Every vector gets one long string of hash bits per tree.  A tree is the sorted
array of these strings, so the vectors that share a prefix lie side by side.  A query
descends to its longest matching prefix in each tree, then all trees ascend together,
one bit at a time, until the matching ranges hold enough candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TREES = 16
BITS = 24
#: Vectors of the index in one task, queries in one task, and rows that the hash
#: functions are fitted on.
SHARD_ROWS = 50_000
QUERY_ROWS = 5_000
FIT_ROWS = 5_000


class HashForest:
    """Hash functions: random directions, each split at the middle of a sample."""

    def __init__(self, sample: np.ndarray, trees: int = TREES, bits: int = BITS, seed: int = 7):
        rng = np.random.default_rng(seed)
        dims = sample.shape[1]
        self.trees, self.bits = trees, bits
        # Directions between two sampled vectors follow the spread of the data.
        a, b = (sample[rng.integers(0, len(sample), trees * bits)] for _ in range(2))
        self.directions = (a - b + 1e-3 * rng.standard_normal((trees * bits, dims))).T
        self.middles = np.median(sample @ self.directions, axis=0)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """One row per vector, one integer of ``bits`` bits per tree."""
        on = (vectors @ self.directions > self.middles).reshape(len(vectors), self.trees, self.bits)
        return on @ (1 << np.arange(self.bits - 1, -1, -1, dtype=np.int64))


def search(
    forest: HashForest, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, share: float
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(query id, neighbour ids, distances)`` of up to ``k`` nearest candidates.

    The trees ascend until their ranges hold ``share`` of all vectors on average.
    A range is always taken whole, so equal vectors are found together.
    """
    labels = forest.strings(vectors)
    orders = np.argsort(labels, axis=0, kind="stable")
    trees = [labels[orders[:, t], t] for t in range(forest.trees)]
    wanted = forest.strings(queries)
    enough = max(share * len(ids), 4 * k) * forest.trees
    low = np.zeros(wanted.shape, dtype=np.int64)
    high = np.zeros(wanted.shape, dtype=np.int64)
    open_ = np.ones(len(queries), dtype=bool)
    for cut in range(forest.bits + 1):
        at = np.flatnonzero(open_)
        prefix = (wanted[at] >> cut) << cut
        for t, tree in enumerate(trees):
            low[at, t] = np.searchsorted(tree, prefix[:, t], "left")
            high[at, t] = np.searchsorted(tree, prefix[:, t] + (1 << cut), "left")
        open_[at] = (high[at] - low[at]).sum(axis=1) < enough
        if not open_.any():
            break
    for q, (query_id, query) in enumerate(zip(query_ids, queries)):
        hit = np.zeros(len(ids), dtype=bool)
        for t in range(forest.trees):
            hit[orders[low[q, t] : high[q, t], t]] = True
        hit &= ids != query_id
        near = np.flatnonzero(hit)
        distance = np.sqrt(((vectors[near] - query) ** 2).sum(axis=1))
        best = np.lexsort((ids[near], distance))[:k]
        yield query_id, ids[near[best]], distance[best]


def usable(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """``id, v`` in double precision of the vectors that have a direction: not
    NULL, not all zero, without NULL or non-finite components."""
    v = F.col(f"`{embedding}`").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != math.inf))
    return vectors.select(F.col(f"`{vec_id}`").cast("long").alias("id"), v.alias("v")).where(
        F.col("id").isNotNull() & finite & F.exists(v, lambda x: x != 0)
    )


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    share: float = 0.25,
) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id, rank, vec_id, score``.

    ``score`` is the Euclidean distance in double precision; ties go to the smaller
    id, and a query's own id is no neighbour.  Unusable vectors (NULL, zero, with
    NULL or non-finite components) take no part; vectors of another length than
    most are compared with their like only.  Repeated ids count once per row.

    The index is dealt out by hash into shards of about ``SHARD_ROWS`` rows, each
    with a forest of its own; every block of queries visits every shard, and the
    best ``k`` of all shards remain.  The hash functions are fitted on ``FIT_ROWS``
    rows; all rows are indexed.
    """
    index = usable(vectors, vec_id, embedding)
    asked = usable(queries, vec_id, embedding)
    schema = "query_id long, vec_id long, score double"
    spark = vectors.sparkSession
    rows, questions = index.count(), asked.count()
    if not rows or not questions:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sizes = [r["size(v)"] for r in index.groupBy(F.size("v")).count().orderBy(F.desc("count")).collect()]
    shards, blocks = math.ceil(rows / SHARD_ROWS), math.ceil(questions / QUERY_ROWS)
    fit = index.orderBy(F.xxhash64("id")).limit(FIT_ROWS)
    sample = np.array([r["v"] for r in fit.where(F.size("v") == sizes[0]).collect()] or [[0.0] * sizes[0]])
    forests = {n: HashForest(sample if n == sizes[0] else np.zeros((1, n))) for n in sizes}
    known = spark.sparkContext.broadcast(forests)

    deal = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = index.select("id", "v", F.size("v").alias("dims"), deal(shards, 1).alias("shard")).select("*", every(blocks).alias("block"))
    right = asked.select("id", "v", F.size("v").alias("dims"), deal(blocks, 2).alias("block")).select("*", every(shards).alias("shard"))

    def visit(ours: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(ours) and len(theirs):
            forest = known.value[len(ours["v"].iloc[0])]
            found = search(
                forest, ours["id"].to_numpy(), np.stack(ours["v"].to_numpy()),
                theirs["id"].to_numpy(), np.stack(theirs["v"].to_numpy()), k, share,
            )
            out = [pd.DataFrame({"query_id": q, "vec_id": ids, "score": d}) for q, ids, d in found]
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["dims", "shard", "block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(visit, schema)
    # A query's finds: k per shard at most.
    best = found.groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct("score", "vec_id"))).alias("near"))
    return best.select("query_id", F.posexplode(F.slice("near", 1, k)).alias("at", "one")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "one.vec_id", "one.score"
    )
