"""Joining rows that lie near each other in several dimensions at once, such as space, height and time.

All dimensions are cut into cells.  A row goes into the cell of its own value
and, where its reach crosses the border, into the next cell up.  Two rows
within reach of each other then always meet in the cell of the larger value,
and only that cell reports them.  Cells several times as wide as the reach
keep the copies few.  A cell that holds many rows is split into parts, and
every two parts are compared in a block of their own, so crowded places spread
over the cluster and nothing is left out.  Both sides of the comparison are the
same rows, dealt out by cell and block once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.joins import skew_safe_join

# Width of a cell in reaches.
CELL_REACHES = 4
# Rows of a cell that are compared in one part.
PART_ROWS = 2_000


def _cell(value: Column, reach: float) -> Column:
    return F.floor(value / F.lit(float(CELL_REACHES * reach)))


def near_pairs(
    rows: DataFrame, reach: Mapping[str, float], first: Column, part_rows: int = PART_ROWS, same: Sequence[str] = ()
) -> DataFrame:
    """Pairs of ``rows``, as structs ``a`` and ``b``, that differ by at most ``reach`` in each of its columns and agree in those of ``same``.

    ``first`` is a condition over ``a`` and ``b`` that holds for one order of
    a pair only, such as ``a.id < b.id``.  ``rows`` is read more than once, so
    it should be stored; columns of ``reach`` must not be null.
    """
    cells = [f"_cell_{name}" for name in reach]
    placed = rows.select(F.struct(*rows.columns).alias("row"))
    for name, cell in zip(reach, cells):
        value = F.col(f"row.{name}")
        # Slightly more than the reach, so that rounding never separates a pair.
        up = _cell(value + F.lit(reach[name] * (1 + 1e-9)), reach[name])
        placed = placed.withColumn(cell, F.explode(F.sequence(_cell(value, reach[name]), up)))
    placed = placed.withColumns({f"_same_{name}": F.col(f"row.{name}") for name in same})
    place = [*cells, *[f"_same_{name}" for name in same]]

    crowded = placed.groupBy(*place).count().filter(F.col("count") > part_rows)
    parts = crowded.select(*[F.col(c).alias(f"_of{c}") for c in place], F.ceil(F.col("count") / part_rows).alias("_parts"))
    placed = skew_safe_join(placed, parts, [(c, f"_of{c}") for c in place], "left")
    parts = F.coalesce("_parts", F.lit(1))
    placed = placed.select("row", *place, F.pmod(F.xxhash64("row"), parts).alias("_part"), F.sequence(F.lit(0), parts - 1).alias("_others"))

    block = [F.least("_part", "_other").alias("_i"), F.greatest("_part", "_other").alias("_j")]
    dealt = placed.withColumn("_other", F.explode("_others")).select("row", *place, "_part", *block).repartition(*place, "_i", "_j")
    a = dealt.withColumnsRenamed({"row": "a", "_part": "_part_a"})
    b = dealt.withColumnsRenamed({"row": "b", "_part": "_part_b"})
    own_block = (F.least("_part_a", "_part_b") == F.col("_i")) & (F.greatest("_part_a", "_part_b") == F.col("_j"))
    near = [
        (F.abs(F.col(f"a.{name}") - F.col(f"b.{name}")) <= F.lit(reach[name]))
        & (F.col(cell) == _cell(F.greatest(f"a.{name}", f"b.{name}"), reach[name]))
        for name, cell in zip(reach, cells)
    ]
    return a.join(b, [*place, "_i", "_j"]).filter(reduce(lambda x, y: x & y, near, first & own_block)).select("a", "b")
