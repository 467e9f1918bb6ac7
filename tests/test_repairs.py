"""Landing up to staging, repeated publication, ties and empty results, on rows built here."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tarmac import jobs
from tarmac.plans import staging
from tarmac.session import accept_repeated_keys
from tarmac.sources import  raw
from tarmac.sources import tables


def _bodies(spark, rows):
    return spark.createDataFrame(
        [(i, feed, "", "2025-01-06T13:00:01.5+00:00", 200, body) for i, (feed, body) in enumerate(rows)],
        "payload_id long, feed string, request string, fetched_at string, http_status int, body string",
    )


def test_landed_folders_can_be_staged(spark, sf01, tmp_path):
    accept_repeated_keys(spark)
    responses = tables.feed_payloads(spark, sf01)
    for feed, stage in (("flights", staging.stage_flights), ("weather", staging.stage_weather), ("positions", staging.stage_positions)):
        raw.land_payloads(responses, feed, str(tmp_path))
        assert stage(raw.scan_raw(spark, str(tmp_path), feed)).count() > 0


def test_nothing_rejected(spark, tmp_path):
    _bodies(spark, [("flights", '{"response": [{"status": "a"}]}')]).write.parquet(f"{tmp_path}/feed_payloads.parquet")
    for _ in range(2):
        assert jobs.payload_rejects(spark, str(tmp_path), out=f"{tmp_path}/out").count() == 0


def test_repeated_publication_writes_elsewhere(spark, sf01, tmp_path):
    out = f"{tmp_path}/warehouse"
    # Rows that pass every check; the given tables hold some that do not.
    clean = {
        "flight_snapshots": "arr_iata is not null and dep_iata is not null and airline_iata is not null and dep_time_utc is not null",
        "weather_reports": "fltCat in ('VFR', 'MVFR', 'IFR', 'LIFR') and obsTime is not null",
        "position_states": "time_position is not null",
    }
    for name, condition in clean.items():
        tables.read_table(spark, sf01, name).filter(condition).write.parquet(f"{tmp_path}/{name}.parquet")
    publish = lambda: jobs.publish_marts(spark, str(tmp_path), out=out).filter("published").count()
    assert publish() == 4
    before = set(spark.table("mart_airport_delays").inputFiles())
    assert publish() == 4
    assert before.isdisjoint(spark.table("mart_airport_delays").inputFiles())


def test_congestion_files_are_ordered(spark, sf01, tmp_path):
    jobs.mart_airport_congestion(spark, sf01, out=str(tmp_path))
    written = spark.read.parquet(f"{tmp_path}/mart_airport_congestion").withColumn("file", F.input_file_name())
    files: dict[str, list] = {}
    for r in written.select("file", "hour_window", "aircraft_count").collect():
        if r.hour_window is not None:
            files.setdefault(r.file, []).append((r.hour_window, r.aircraft_count))
    assert files and all(rows == sorted(rows, reverse=True) for rows in files.values())
