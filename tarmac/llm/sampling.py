"""Bounded, repeatable samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the third of all documents whose labels no model may see."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def draw(*identity: str) -> Column:
    """The hash by which :func:`bounded_sample` draws rows."""
    return F.xxhash64(*identity, F.lit(7))


def bounded_sample(rows: DataFrame, size: int, *identity: str, drawn: str | None = None) -> DataFrame:
    """At most ``size`` rows, always the same ones: those with the smallest hashes of the ``identity`` columns.

    A first filter by hash leaves little more than ``size`` rows of a large
    table, so that no partition has to offer ``size`` rows of its own.  Rows
    with equal ``identity`` pass it together, so it is the tightest one known
    to leave enough.

    Rows that come from a join should have their :func:`draw` as the column
    ``drawn`` from before it, so that counting them moves no texts.
    """
    place = F.col(drawn) if drawn else draw(*identity)
    uniform = place / F.lit(2.0**64) + 0.5
    left = rows.agg(*[F.count_if(uniform < 2.0**-k) for k in range(40)]).first()
    tightest = max((k for k, n in enumerate(left) if n >= size), default=0)
    if tightest:
        rows = rows.filter(uniform < 2.0**-tightest)
    return rows.orderBy(place, *identity).limit(size)
