"""From response bodies to published figures, and what a failed check leaves behind."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tarmac import jobs
from tarmac.sources import tables
from tests.compare import spark_rows

RESPONSE = "payload_id long, feed string, request string, fetched_at string, http_status int, body string"
STAMP = "2025-01-06T13:00:01.5+00:00"


def _bodies(spark, folder, flights, category="IFR"):
    """Made-up response bodies: one board for each list of flights, a weather report and an aircraft."""
    boards = [("flights", json.dumps({"response": records})) for records in flights]
    weather = ("weather", json.dumps([{"icaoId": "KJFK", "obsTime": 1736164800, "fltCat": category, "temp": "3.5"}]))
    state = ["a1b2c3", "X", "US", 1736164800, 1736164800, -73.8, 40.6, 900.0, False, 90.0, 10.0, 0.5, None, 900.0, None, False, 0]
    rows = [*boards, weather, ("positions", json.dumps({"states": [state]})), ("flights", None)]
    df = spark.createDataFrame([(i, feed, "", STAMP, 200, body) for i, (feed, body) in enumerate(rows)], RESPONSE)
    df.orderBy(F.desc("payload_id")).write.parquet(f"{folder}/feed_payloads.parquet")
    return str(folder)


def _flight(delay, **other):
    return {
        "flight_iata": "AA1", "airline_iata": "AA", "dep_iata": "ORD", "arr_iata": "JFK", "dep_time_utc": "2025-01-06 11:00",
        "arr_time_utc": "2025-01-06 13:00", "dep_time_ts": 1736161200, "status": "landed", "arr_delayed": delay, **other,
    }


def test_of_equally_new_snapshots_the_last_record_stays(spark, tmp_path):
    root = _bodies(spark, tmp_path, [[_flight(90)], [_flight("70"), _flight("20")]])
    found = jobs.refresh_from_responses(spark, root, out=f"{tmp_path}/out").collect()
    assert [(r.airport_iata, r.rows, r.avg_delay_minutes, r.avg_severity_rank, r.aircraft_hours) for r in found if r.rows] == [("JFK", 1, 20.0, 3.0, 1)]
    varying = spark.read.parquet(f"{tmp_path}/out/varying_fields/flights").collect()
    assert [(r.field, r.types) for r in varying] == [("arr_delayed", ["number", "string"])]


def test_a_failed_check_publishes_nothing(spark, tmp_path):
    good = _bodies(spark, tmp_path / "good", [[_flight(5)]])
    assert jobs.refresh_from_responses(spark, good, out=f"{tmp_path}/out").count() > 0
    before = spark_rows(spark.table("mart_flight_details"))
    bad = _bodies(spark, tmp_path / "bad", [[_flight(7)]], category="WHITEOUT")
    found = jobs.refresh_from_responses(spark, bad, out=f"{tmp_path}/other")
    assert found.count() == 0 and found.columns[0] == "airport_iata"
    assert spark_rows(spark.table("mart_flight_details")) == before
