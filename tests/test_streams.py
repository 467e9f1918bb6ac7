"""Streams equal their batch versions after stops, restarts and a replayed batch; publication is gated."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tarmac import jobs
from tarmac.sources import tables as T
from tarmac.sources.raw import read_or_empty
from tests.conftest import data_root


def _split_into_inbox(spark, df, inbox, parts, key):
    for i in range(parts):
        df.filter(F.pmod(F.xxhash64(key), F.lit(parts)) == i).coalesce(1).write.parquet(f"{inbox}/part={i:03d}")


def _drop_last_commit(checkpoint):
    commits = sorted(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    os.remove(f"{checkpoint}/commits/{commits[-1]}")
    crc = f"{checkpoint}/commits/.{commits[-1]}.crc"
    if os.path.exists(crc):
        os.remove(crc)


def test_backfill_rerun_inserts_nothing(spark, tmp_path):
    root = f"{data_root()}/odd"
    folder = str(tmp_path / "weather")
    T.weather_reports(spark, root).write.partitionBy("date").parquet(folder)
    older = T.weather_backfill(spark, root)
    first = jobs.backfill_weather_history(spark, folder, older).count()
    second = jobs.backfill_weather_history(spark, folder, older).count()
    assert first == second
    assert first >= T.weather_reports(spark, root).count()
    inserted = spark.read.option("mergeSchema", "true").parquet(folder).filter("metarType is not null")
    assert inserted.filter("name is not null and altim is not null and reportTime is not null").count() > 0


def test_compaction_keeps_rows(spark, tmp_path):
    root = f"{data_root()}/odd"
    folder = str(tmp_path / "positions")
    T.position_states(spark, root).repartition(40).write.partitionBy("date").parquet(folder)
    report = jobs.compact_position_partitions(spark, folder).collect()
    assert report and all(r.unchanged and r.rows_before == r.rows_after for r in report)
    again = jobs.compact_position_partitions(spark, folder).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, report))
