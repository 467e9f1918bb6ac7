"""Carrying a table's other columns through an operator, whatever their names are."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PACKED = "other_columns"


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with the columns ``used`` and all others packed into one, where no new column can clash with them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(F.lit(0).alias("_"), *others).alias(PACKED))


def restored(rows: DataFrame, columns: Sequence[str], *used: str) -> DataFrame:
    """The original ``columns`` of rows that ``set_aside`` made."""
    return rows.select(*[F.col(c) if c in used else F.col(PACKED)[c].alias(c) for c in columns])
