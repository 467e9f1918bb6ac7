"""Record-level helpers for feeds that arrive as loose JSON records rather than bodies.

Used when records come from other pollers (one JSON object per line) instead
of the stored response bodies: stamping lineage, inferring a table from
ragged records, forcing nested values to text, and combining boards.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions import fetch_date
from tarmac.schemas import FEED_SOURCES

# Fields always stored as text when present: nested objects the flight feed
# attaches to some records.
ALWAYS_TEXT_FIELDS = ("live", "aircraft")


def format_batch_time(ts: Column | None = None) -> dict[str, Column]:
    """Fetch stamp (ISO UTC text), write date and batch label of a poll, from ``ts`` or the current time."""
    t = ts if ts is not None else F.current_timestamp()
    stamp = F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")
    return {
        "fetched_at": stamp,
        "date": fetch_date(stamp),
        "batch": F.date_format(t, "yyyyMMdd'T'HHmmss"),
    }


def stamp_lineage(df: DataFrame, feed: str, fetched_at: Column) -> DataFrame:
    """Add ``_fetched_at`` and ``_source`` (replacing same-named fields) and the write ``date``."""
    return df.withColumns(
        {"_fetched_at": fetched_at, "_source": F.lit(FEED_SOURCES[feed]), "date": fetch_date(fetched_at)}
    )


def infer_records(spark: SparkSession, json_lines: DataFrame, scratch: str, text_column: str = "value") -> DataFrame:
    """One table from ragged JSON records: the union of their keys, types widened where they differ.

    The records are written as JSON lines to ``scratch`` and read back with
    schema inference, which runs on the executors; a field holding numbers
    in some records and text in others becomes text.
    """
    json_lines.select(F.col(text_column).alias("value")).write.mode("overwrite").text(scratch)
    return spark.read.option("primitivesAsString", "false").json(scratch)


def stringify_columns(df: DataFrame, cols: Sequence[str] = ALWAYS_TEXT_FIELDS) -> DataFrame:
    """Turn the named columns into text when present: nested values as JSON, scalars cast."""
    out = df
    for name in cols:
        if name not in df.columns:
            continue
        dtype = df.schema[name].dataType
        nested = isinstance(dtype, (T.StructType, T.ArrayType, T.MapType))
        out = out.withColumn(name, F.to_json(F.col(name)) if nested else F.col(name).cast("string"))
    return out


def union_boards(boards: Iterable[DataFrame]) -> DataFrame:
    """Concatenate arrival and departure boards by column name, keeping duplicates; missing columns are NULL."""
    frames = list(boards)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
