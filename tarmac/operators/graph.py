"""Connected components of an undirected graph held as an edge DataFrame.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) turn every component into a
star around its smallest node in O(log^2 n) rounds.  Each round is a
map-side-combined ``min`` per node and a join back; lineage is cut with
``checkpoint()`` into the session's checkpoint folder so long runs stay
recoverable.  Node ids may be any orderable type (structs included).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import checkpoint_root


def _canonical(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("a") != F.col("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    mins = both.groupBy("u").agg(F.min("v").alias("_mn")).select("u", F.least("u", "_mn").alias("_m"))
    out = both.join(mins, "u").filter(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("_m").alias("b"))
    return _canonical(out)


def _small_star(edges: DataFrame) -> DataFrame:
    directed = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    mins = directed.groupBy("u").agg(F.min("v").alias("_m"))
    out = directed.join(mins, "u").select(F.col("v").alias("a"), F.col("_m").alias("b")).unionByName(
        mins.select(F.col("u").alias("a"), F.col("_m").alias("b"))
    )
    return _canonical(out)


def _signature(edges: DataFrame):
    """Order-independent digest of an edge set, to detect convergence."""
    h = F.xxhash64(F.least("a", "b"), F.greatest("a", "b"))
    return edges.agg(F.count(F.lit(1)), F.sum(h.cast("decimal(30,0)"))).first()


def connected_components(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """(node, component) for every node that has an edge; component is the smallest node reachable.

    ``edges`` has columns ``a`` and ``b``.  Rounds repeat until the edge set
    stops changing; ``max_rounds`` only guards against a runaway loop and is
    unlimited by default.
    """
    checkpoint_root(edges.sparkSession)
    current = _canonical(edges.select("a", "b")).checkpoint()
    previous = _signature(current)
    rounds = 0
    while True:
        rounds += 1
        current = _small_star(_large_star(current)).checkpoint()
        sig = _signature(current)
        if sig == previous or (max_rounds is not None and rounds >= max_rounds):
            break
        previous = sig
    both = current.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
        current.select(F.col("b").alias("node"), F.col("a").alias("other"))
    )
    return both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("component"))
