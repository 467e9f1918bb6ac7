"""Raw feed folders: landing decoded batches, reading them back, compacting partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions import fetch_date
from tarmac.sources.payloads import DECODERS, payload_rejects, record_fields, type_bits, types_of_bits
from tarmac.sources.sinks import append_raw

# Sub-folder of a raw root per feed.
FEED_FOLDERS = {"flights": "flights", "weather": "weather", "positions": "positions"}


def feed_folder(raw_root: str, feed: str) -> str:
    return f"{raw_root.rstrip('/')}/{FEED_FOLDERS[feed]}"


def read_or_empty(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet folder; a folder never written (a run without rows) reads as empty."""
    try:
        return spark.read.parquet(folder)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


VARYING_FIELDS = "feed string, field string, types array<string>"


def land_payloads(payloads: DataFrame, feed: str, raw_root: str) -> tuple[DataFrame, DataFrame]:
    """Decode one feed's bodies and append the rows below the feed's folder, partitioned by write date.

    Returns the per-reason counts of bodies that yielded no rows, so failed
    polls are reported instead of passing silently, and the record fields whose
    JSON type varies.  The types are gathered while the rows are written.
    """
    varying = append_records(DECODERS[feed](payloads, complete=True), feed, feed_folder(raw_root, feed))
    return rejects_by_reason(payloads, feed), varying


def append_records(rows: DataFrame, feed: str, folder: str) -> DataFrame:
    """Append decoded ``rows`` by write date; returns the fields of their records that took several JSON types."""
    spark, varying = rows.sparkSession, []
    fields = record_fields(feed)
    seen = Observation()
    observed = rows.observe(seen, F.count(F.lit(1)).alias("_rows"), *type_bits(F.col("record"), fields)) if fields else rows
    append_raw(observed, folder)
    if fields:
        types = {field: types_of_bits(seen.get.get(field) or 0) for field in fields}
        varying = [(feed, field, found) for field, found in types.items() if len(found) > 1]
    return spark.createDataFrame(varying, VARYING_FIELDS)


def not_yet_landed(payloads: DataFrame, folder: str) -> DataFrame:
    """``payloads`` without those that have rows below ``folder``.

    All rows of a body are written to one file, so it has landed with all of
    them or not at all.  Only the write dates of these payloads are read.
    """
    days = [r[0] for r in payloads.select(fetch_date("fetched_at")).distinct().collect()]
    landed = read_or_empty(payloads.sparkSession, folder, T.StructType().add("payload_id", "long").add("date", "date"))
    landed = landed.filter(F.col("date").isin(days)).select("payload_id").distinct()
    return payloads.join(landed, "payload_id", "left_anti")


def rejects_by_reason(payloads: DataFrame, feed: str) -> DataFrame:
    return payload_rejects(payloads.filter(F.col("feed") == feed)).groupBy("feed", "reason").agg(
        F.count(F.lit(1)).alias("bodies")
    )


def write_rejects(payloads: DataFrame, quarantine: str) -> DataFrame:
    """Copy rejected bodies, with their reason, to a new folder partitioned by feed, and return them."""
    rejects = payload_rejects(payloads, with_body=True)
    rejects.write.partitionBy("feed").parquet(quarantine)
    return read_or_empty(payloads.sparkSession, quarantine, rejects.schema)


# ---------------------------------------------------------------- compaction


def partition_fingerprint(df: DataFrame, partition: str = "date") -> DataFrame:
    """Per partition: row count and two order-independent sums of 64-bit row hashes.

    Equal fingerprints mean equal multisets of rows (up to hash collisions);
    computed with one map-side-combined aggregation.
    """
    cols = [c for c in df.columns if c != partition]
    h = F.xxhash64(*[F.col(c) for c in cols])
    h2 = F.xxhash64(h, F.lit("second"))
    return df.groupBy(partition).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(h.cast("decimal(20,0)")).alias("_h1"),
        F.sum(h2.cast("decimal(20,0)")).alias("_h2"),
    )


def compact_partitions(
    spark: SparkSession,
    folder: str,
    scratch: str,
    dates: Sequence | None = None,
    target_rows_per_file: int = 5_000_000,
    partition: str = "date",
) -> DataFrame:
    """Rewrite partitions of a raw folder into few large files, rows unchanged.

    Each rewritten partition is replaced as a whole at job commit (dynamic
    partition overwrite), so a reader sees either the old or the new files of
    a partition; a rerun rewrites the same rows again.  The fingerprint of
    the rows before the rewrite is stored under ``scratch`` first.  Returns,
    per partition, rows before and after and whether the multisets are equal.
    """
    src = spark.read.parquet(folder)
    if dates is not None:
        src = src.filter(F.col(partition).isin(list(dates)))
    partition_fingerprint(src, partition).write.mode("overwrite").parquet(f"{scratch}/before")
    before = spark.read.parquet(f"{scratch}/before")
    stats = before.agg(F.sum("rows").alias("rows"), F.max("rows").alias("largest"), F.count(F.lit(1)).alias("parts")).first()
    if not stats["parts"]:
        return spark.createDataFrame([], f"{partition} date, rows_before bigint, rows_after bigint, unchanged boolean")
    per_partition = max(1, -(-int(stats["largest"]) // target_rows_per_file))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in src.columns if c != partition]), F.lit(per_partition))
    (
        src.repartition(per_partition * int(stats["parts"]), F.col(partition), salt)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(folder)
    )
    after = spark.read.parquet(folder)
    if dates is not None:
        after = after.filter(F.col(partition).isin(list(dates)))
    b = before.select(partition, F.col("rows").alias("rows_before"), F.col("_h1").alias("_b1"), F.col("_h2").alias("_b2"))
    a = partition_fingerprint(after, partition).select(
        partition, F.col("rows").alias("rows_after"), F.col("_h1").alias("_a1"), F.col("_h2").alias("_a2")
    )
    same = (
        F.col("rows_before").eqNullSafe(F.col("rows_after"))
        & F.col("_b1").eqNullSafe(F.col("_a1"))
        & F.col("_b2").eqNullSafe(F.col("_a2"))
    )
    return b.join(a, partition, "full").select(
        partition,
        F.coalesce("rows_before", F.lit(0)).cast("long").alias("rows_before"),
        F.coalesce("rows_after", F.lit(0)).cast("long").alias("rows_after"),
        same.alias("unchanged"),
    )


def scan_raw(spark: SparkSession, raw_root: str, feed: str) -> DataFrame:
    """Every Parquet file below a feed's folder, with the ``date`` partition discovered."""
    return spark.read.parquet(feed_folder(raw_root, feed))


def scan_drifted(spark: SparkSession, paths: Sequence[str], align) -> DataFrame:
    """Read file groups whose schemas differ, each with its own schema, cast by ``align`` and unioned by name."""
    frames = [align(spark.read.parquet(p)) for p in paths]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
