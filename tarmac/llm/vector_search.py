"""Exact search for the largest inner products with a KD-tree per shard.

Vectors are dealt into shards.  In its task a shard becomes a tree: the node's
widest dimension is split at the median, and each node keeps the tight
bounding box of its vectors.  A query visits nodes by the largest product that
their box allows and stops when that falls below its k-th best so far.  The
k-th best among a small common sample is known to every task from the start,
so most shards begin with a useful bound.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.sampling import bounded_sample
from tarmac.session import checkpoint_root

LEAF, SHARD, QUERY_BLOCK, SAMPLE = 512, 16_384, 4_096, 1_024
SCALE = 256


class BoxTree:
    """``vectors`` (rows of whole numbers) with ascending ``ids``."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.vectors, self.ids, self.nodes = vectors, ids, []
        self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray) -> int:
        own = self.vectors[rows]
        low, high = own.min(axis=0), own.max(axis=0)
        at = len(self.nodes)
        self.nodes.append(None)
        if len(rows) <= LEAF:
            self.nodes[at] = (low, high, own, self.ids[rows])
        else:
            order = np.argpartition(own[:, np.argmax(high - low)], len(rows) // 2)
            halves = rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]
            self.nodes[at] = (low, high, *map(self._build, halves))
        return at

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Largest product of each query with anything in each node's box."""
        low, high = (np.stack([node[i] for node in self.nodes]) for i in (0, 1))
        return np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T

    def search(self, query: np.ndarray, own_id: int, k: int, least: float, bounds: np.ndarray) -> list[tuple[int, int]]:
        """The ``k`` best (score, negative id) of at least ``least``, best first; ties go to smaller ids."""
        best: list[tuple[int, int]] = []
        queue = [(-bounds[0], 0)]
        while queue and -queue[0][0] >= least:
            node = self.nodes[heapq.heappop(queue)[1]]
            if isinstance(node[2], int):
                for child in node[2:]:
                    if bounds[child] >= least:
                        heapq.heappush(queue, (-bounds[child], child))
                continue
            scores = node[2] @ query
            for i in np.flatnonzero(scores >= least):
                if node[3][i] != own_id:
                    found = (int(scores[i]), -int(node[3][i]))
                    if len(best) < k:
                        heapq.heappush(best, found)
                    elif found > best[0]:
                        heapq.heapreplace(best, found)
            if len(best) == k:
                least = max(least, best[0][0])
        return sorted(best, reverse=True)


def whole_numbers(vector: Column) -> Column:
    """Each component times 256, rounded down; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)))


def _exact(rows: list) -> np.ndarray:
    """Matrix in a type in which its products are exact, doubles being much faster."""
    matrix = np.stack([np.asarray(r, np.int64) for r in rows])
    small = float(np.abs(matrix.astype(float)).max(initial=0)) ** 2 * matrix.shape[1] < 2.0**53
    return matrix.astype(np.float64) if small else matrix


def _search(sample_ids: np.ndarray, sample: list, k: int) -> Callable:
    """Cogrouped pandas function: one shard of vectors against one block of queries."""

    def run(vectors, queries):
        import pandas as pd

        columns = ["query_id", "vec_id", "score"]
        if vectors.empty or queries.empty:
            return pd.DataFrame(columns=columns, dtype="int64")
        tree = BoxTree(_exact(vectors["v"]), vectors["vec_id"].to_numpy())
        asked, ids = _exact(queries["v"]).astype(tree.vectors.dtype), queries["vec_id"].to_numpy()
        bounds = tree.bounds(asked)
        least = np.full(len(ids), -np.inf)
        same = [i for i, v in enumerate(sample) if len(v) == asked.shape[1]]
        if len(same) > k:
            known = asked @ _exact([sample[i] for i in same]).T
            known = np.where(sample_ids[same][None, :] == ids[:, None], -np.inf, known.astype(float))
            least = np.partition(known, -k, axis=1)[:, -k]
        out = [
            (own, -negative, score)
            for query, own, low, bound in zip(asked, ids, least, bounds)
            for score, negative in tree.search(query, own, k, low, bound)
        ]
        return pd.DataFrame(out, columns=columns).astype("int64")

    return run


def most_similar(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score``: the ``k`` largest inner products of each query.

    ``vectors`` has ``vec_id`` and ``embedding``.  Products are of whole
    numbers (components times 256, rounded down) and exact; ties go to the
    smaller ``vec_id``.  All rows are candidates except those with the query's
    own id; with fewer than ``k`` candidates all are returned.  Vectors that
    are null or hold null or non-finite components, and rows without id, take
    no part, and vectors of different lengths are not compared.  Repeated rows
    are repeated candidates but one query.
    """
    checkpoint_root(vectors.sparkSession)
    usable = vectors.select("vec_id", whole_numbers(F.col("embedding")).alias("v"), is_query.alias("q"))
    usable = usable.filter("v is not null and vec_id is not null").withColumn("dim", F.size("v")).checkpoint()
    counts = usable.agg(F.count(F.lit(1)), F.count_if("q")).first()
    shards, blocks = (max(1, -(-n // size)) for n, size in zip(counts, (SHARD, QUERY_BLOCK)))
    sample = bounded_sample(usable.select("vec_id", "v"), SAMPLE, "vec_id").collect()
    deal = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    stored = usable.select("vec_id", "v", "dim", deal(shards, 1).alias("shard")).withColumn("block", every(blocks))
    asked = usable.filter("q").select("vec_id", "v", "dim").distinct()
    asked = asked.withColumn("block", deal(blocks, 2)).withColumn("shard", every(shards))
    key = ["dim", "shard", "block"]
    found = (
        stored.groupBy(*key)
        .cogroup(asked.groupBy(*key))
        .applyInPandas(
            _search(np.array([r.vec_id for r in sample]), [r.v for r in sample], k), "query_id long, vec_id long, score long"
        )
    )
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
