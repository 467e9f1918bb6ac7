"""Joins that stay safe when a join key holds a large share of the rows.

Broadcasting is used only after the small side has been counted and found
under a bound; beyond it the hot keys of the large side are salted
deterministically and their rows of the small side replicated per salt, so a
hot key is spread over many tasks and a recomputed partition gets the same
salts again.  Rows of all other keys are moved once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of rows broadcast to every executor by default.
DEFAULT_BROADCAST_ROWS = 2_000_000
# Most salts a hot join key is spread over when the small side is too big to broadcast.
DEFAULT_SALTS = 64
# Rows of a key on the large side for each salt; a key with fewer is not hot.
ROWS_PER_SALT = 20_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counted, one light job)."""
    return df.limit(max_rows + 1).count() <= max_rows


def null_safe_on(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    cond = None
    for lcol, rcol in pairs:
        c = left[lcol].eqNullSafe(right[rcol])
        cond = c if cond is None else cond & c
    return cond


def salt_hot_keys(
    large: DataFrame, small: DataFrame, on: Sequence[tuple[str, str]], salt_from: Sequence[str], salts: int, rows_per_salt: int
) -> tuple[DataFrame, DataFrame]:
    """``large`` with a ``_salt`` and ``small`` with a row for each ``_salt_r`` of its key; only keys with many rows have several."""
    named = [F.col(lcol).alias(f"_hot_{i}") for i, (lcol, _) in enumerate(on)]
    hot = large.groupBy(*named).agg(F.least(F.lit(salts), F.ceil(F.count(F.lit(1)) / rows_per_salt)).alias("_salts")).filter("_salts > 1")

    def with_salts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        same = [F.col(key).eqNullSafe(F.col(f"_hot_{i}")) for i, key in enumerate(keys)]
        joined = df.join(F.broadcast(hot), reduce(and_, same), "left")
        return joined.select(*df.columns, F.coalesce("_salts", F.lit(1)).alias("_salts"))

    salt = F.pmod(F.xxhash64(*salt_from), F.col("_salts"))
    salted = with_salts(large, [lcol for lcol, _ in on]).withColumn("_salt", salt).drop("_salts")
    copies = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_salts") - 1))
    replicated = with_salts(small, [rcol for _, rcol in on]).withColumn("_salt_r", copies).drop("_salts")
    return salted, replicated


def skew_safe_join(
    large: DataFrame,
    small: DataFrame,
    on: Sequence[tuple[str, str]],
    how: str = "left",
    salt_from: Sequence[str] | None = None,
    salts: int = DEFAULT_SALTS,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    null_safe: bool = False,
    small_fits: bool | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Equi-join ``large`` to ``small`` (``how`` is ``inner`` or ``left``), robust to hot keys.

    ``on`` lists ``(large_column, small_column)`` pairs.  When ``small`` is
    under the broadcast bound it is broadcast; otherwise the keys of ``large``
    are counted, and one with more than ``rows_per_salt`` rows becomes up to
    ``salts`` tasks: its rows get a salt from a hash of ``salt_from`` columns,
    and its rows of ``small`` are replicated once per salt.
    ``small_fits`` passes a bound the caller has already proven (for example
    ``small`` aggregates a table already counted under the bound); without
    it ``small`` is counted.
    """
    if how not in ("inner", "left"):
        raise ValueError("skew_safe_join supports inner and left joins")
    eq = (lambda a, b: a.eqNullSafe(b)) if null_safe else (lambda a, b: a == b)
    fits = small_fits if small_fits is not None else fits_broadcast(small, max_broadcast_rows)
    if fits:
        small_b = F.broadcast(small)
        cond = None
        for lcol, rcol in on:
            c = eq(large[lcol], small_b[rcol])
            cond = c if cond is None else cond & c
        return large.join(small_b, cond, how)
    salted, replicated = salt_hot_keys(large, small, on, salt_from or large.columns, salts, rows_per_salt)
    cond = salted["_salt"] == replicated["_salt_r"]
    for lcol, rcol in on:
        cond = cond & eq(salted[lcol], replicated[rcol])
    return salted.join(replicated, cond, how).drop("_salt", "_salt_r")


def attach_group_counts(
    df: DataFrame,
    keys: Sequence[str],
    name: str,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    counts_fit: bool | None = None,
) -> DataFrame:
    """Put the size of each row's ``keys`` group (NULL a group value) on the row.

    Equivalent to ``count(*) OVER (PARTITION BY keys)`` but computed as a
    map-side-combined aggregate joined back, so a hot group never lands in a
    single window task.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    renamed = counts.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col(name))
    joined = skew_safe_join(
        df,
        renamed,
        [(k, f"_k_{k}") for k in keys],
        how="left",
        max_broadcast_rows=max_broadcast_rows,
        null_safe=True,
        small_fits=counts_fit,
    )
    return joined.drop(*[f"_k_{k}" for k in keys])
