"""Joining moments with the time intervals that contain them.

A range condition alone would compare every moment of a key with every
interval of it.  Intervals are spread over the time buckets they touch
instead, so moments meet only the intervals of their own bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.joins import skew_safe_join
from tarmac.operators.sequence import DAY, epoch_seconds


def within_intervals(
    moments: DataFrame,
    at: str,
    intervals: DataFrame,
    start: str,
    end: str,
    on: Sequence[tuple[str, str]],
    bucket_seconds: int = DAY,
) -> DataFrame:
    """Pairs of ``moments`` and ``intervals`` with equal ``on`` columns and ``at`` in [``start``, ``end``).

    The two sides must not share a column name.  Buckets about as long as a
    usual interval keep the copies few.
    """
    bucket = lambda column: F.floor(epoch_seconds(column) / F.lit(bucket_seconds))
    spread = intervals.withColumn("_spread", F.explode(F.sequence(bucket(start), bucket(end))))
    placed = moments.filter(F.col(at).isNotNull()).withColumn("_bucket", bucket(at))
    joined = skew_safe_join(placed, spread, [*on, ("_bucket", "_spread")], "inner")
    return joined.filter((F.col(at) >= F.col(start)) & (F.col(at) < F.col(end))).drop("_bucket", "_spread")
