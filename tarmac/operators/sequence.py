"""Ordered operations within a key (previous / next row, running aggregates) that survive hot keys.

A plain ``Window.partitionBy(key).orderBy(ts)`` puts every row of a key in
one task; a key holding a large share of the data (such as the shared
``000000`` transponder address) would then exceed a task's memory.  These
operators partition the window by (key, time bucket) instead, and carry the
information across bucket edges with a second, tiny window over one summary
row per (key, bucket).  The result equals the unbucketed window.

Inputs must have one row per (key, order value); callers reduce repeats first
with a map-side-combined ``groupBy``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3600
DAY = 86400


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 of a zone-less timestamp (zone-independent)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col)


def _bucketed(df: DataFrame, order: str, bucket_seconds: int) -> DataFrame:
    return df.withColumn("_bucket", F.floor(epoch_seconds(order) / F.lit(bucket_seconds)))


def _null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "left") -> DataFrame:
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(renamed[f"_r_{c}"])
        cond = e if cond is None else cond & e
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in cols])


def with_previous(
    df: DataFrame, keys: Sequence[str], order: str, carry: Sequence[str], bucket_seconds: int = HOUR, name: str = "prev"
) -> DataFrame:
    """Add ``name``: struct of ``order`` and ``carry`` columns of the previous row of the same key, or NULL."""
    keys = list(keys)
    payload = F.struct(F.col(order).alias(order), *[F.col(c) for c in carry])
    b = _bucketed(df, order, bucket_seconds)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(order)
    b = b.withColumn("_prev_in", F.lag(payload).over(inner))
    last = b.groupBy(*keys, "_bucket").agg(F.max_by(payload, F.col(order)).alias("_last"))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    edges = last.select(*keys, "_bucket", F.lag("_last").over(across).alias("_prev_edge"))
    out = _null_safe_join(b, edges, [*keys, "_bucket"])
    return out.withColumn(name, F.coalesce("_prev_in", "_prev_edge")).drop("_prev_in", "_prev_edge", "_bucket")


def with_next(
    df: DataFrame, keys: Sequence[str], order: str, carry: Sequence[str], bucket_seconds: int = HOUR, name: str = "next"
) -> DataFrame:
    """Add ``name``: struct of ``order`` and ``carry`` columns of the next row of the same key, or NULL."""
    keys = list(keys)
    payload = F.struct(F.col(order).alias(order), *[F.col(c) for c in carry])
    b = _bucketed(df, order, bucket_seconds)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(order)
    b = b.withColumn("_next_in", F.lead(payload).over(inner))
    first = b.groupBy(*keys, "_bucket").agg(F.min_by(payload, F.col(order)).alias("_first"))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    edges = first.select(*keys, "_bucket", F.lead("_first").over(across).alias("_next_edge"))
    out = _null_safe_join(b, edges, [*keys, "_bucket"])
    return out.withColumn(name, F.coalesce("_next_in", "_next_edge")).drop("_next_in", "_next_edge", "_bucket")


def with_running(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: Column,
    how: str,
    name: str,
    bucket_seconds: int = HOUR,
) -> DataFrame:
    """Add ``name``: running ``max`` or ``sum`` of ``value`` over rows of the key up to and including this one."""
    keys = list(keys)
    agg = {"max": F.max, "sum": F.sum}[how]
    b = _bucketed(df, order, bucket_seconds).withColumn("_v", value)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    b = b.withColumn("_within", agg("_v").over(inner))
    per_bucket = b.groupBy(*keys, "_bucket").agg(agg("_v").alias("_bv"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    edges = per_bucket.select(*keys, "_bucket", agg("_bv").over(before).alias("_prior"))
    out = _null_safe_join(b, edges, [*keys, "_bucket"])
    if how == "max":
        combined = F.greatest("_within", "_prior")
    else:
        combined = F.coalesce(F.col("_within"), F.lit(0)) + F.coalesce(F.col("_prior"), F.lit(0))
    return out.withColumn(name, combined).drop("_v", "_within", "_prior", "_bucket")


def gap_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    max_gap_seconds: int,
    bucket_seconds: int = HOUR,
    name: str = "run_start",
) -> DataFrame:
    """Label each row with the first ``order`` value of its run; a gap over ``max_gap_seconds`` starts a run."""
    p = with_previous(df, keys, order, [], bucket_seconds, name="_p")
    gap = epoch_seconds(order) - epoch_seconds(F.col("_p")[order])
    starts = p.withColumn("_start", F.col("_p").isNull() | (gap > F.lit(max_gap_seconds)))
    labelled = with_running(
        starts, keys, order, F.when(F.col("_start"), F.col(order)), "max", name, bucket_seconds
    )
    return labelled.drop("_p", "_start")
