"""Keep one row per key.

``latest_per_key`` is an aggregate (``max_by``), not a ``row_number`` window:
the aggregate combines map-side, so a key holding a large share of the rows
is reduced to one row per input partition before the shuffle, and no task
ever has to sort or hold a whole key group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_row(df: DataFrame) -> Column:
    """The row as a struct of all its columns, in column order.

    Used as the last ordering key so that rows tied on the real ordering are
    resolved by comparing the rows themselves: the choice never depends on
    input order or partitioning, and any SQL engine can reproduce it by
    ordering on the same columns.
    """
    return F.struct(*[F.col(c) for c in df.columns])


def _ranked(df: DataFrame, order_by: Sequence[Column | str]) -> Column:
    """Struct of the ordering columns followed by the whole row; its maximum is the wanted row."""
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    return F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], whole_row(df).alias("_row"))


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """The whole row with the greatest ``order_by`` value per ``keys``; NULL keys form groups.

    Rows tied on ``order_by`` are resolved by the greatest whole row (columns
    compared in order, NULL lowest), so the choice is deterministic.  One
    ``max`` over (ordering, row) keeps a single struct per group in the
    aggregation buffer.
    """
    cols = df.columns
    return (
        df.groupBy(*[F.col(k) for k in keys])
        .agg(F.max(_ranked(df, order_by)).alias("_m"))
        .select(*[F.col(f"_m._row.{c}").alias(c) for c in cols])
    )


def latest_per_key_with_count(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], count_name: str
) -> DataFrame:
    """Like :func:`latest_per_key`, also returning the size of each key group."""
    cols = df.columns
    return (
        df.groupBy(*[F.col(k) for k in keys])
        .agg(F.max(_ranked(df, order_by)).alias("_m"), F.count(F.lit(1)).alias(count_name))
        .select(*[F.col(f"_m._row.{c}").alias(c) for c in cols], F.col(count_name))
    )
