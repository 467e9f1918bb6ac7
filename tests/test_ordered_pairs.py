"""Ordered lists of flight-weather pairs: right order and rows, without moving the pairs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tarmac import jobs
from tarmac.plans import marts as M


def _rows(df):
    return sorted(map(repr, df.collect()))


def _key(row, columns):
    return tuple((row[c] is not None, row[c] or 0) for c in columns)


def test_pairs_come_in_order_without_being_moved(spark, odd):
    pairs = M.flights_with_weather(jobs.stage_flights(spark, odd), jobs.stage_weather(spark, odd), order=M.flight_details_order())
    keys = [(-r.flight_date.toordinal() if r.flight_date else 0, r.arr_scheduled is None, str(r.arr_scheduled)) for r in pairs.collect()]
    assert keys == sorted(keys)
    assert _rows(pairs) == _rows(jobs.flights_with_weather(spark, odd))
    assert "rangepartitioning" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_written_mart_keeps_order_and_rows(spark, odd, tmp_path):
    written = jobs.mart_weather_impact(spark, odd, str(tmp_path))
    assert _rows(written) == _rows(jobs.build_mart_weather_impact(spark, odd))
    parts = written.select(F.input_file_name().alias("file"), "flight_date", "weather_severity_rank").collect()
    by_file = {}
    for r in parts:
        by_file.setdefault(r.file, []).append(_key(r, ("flight_date", "weather_severity_rank")))
    keys = [k for file in sorted(by_file) for k in by_file[file]]
    assert keys == sorted(keys, reverse=True)


def test_order_when_reports_are_too_many_to_broadcast(spark, sf01, monkeypatch):
    flights, weather = jobs.stage_flights(spark, sf01).limit(300).cache(), jobs.stage_weather(spark, sf01)
    want = _rows(M.mart_weather_impact(flights, weather))
    monkeypatch.setattr(M, "fits_broadcast", lambda df: False)
    got = M.mart_weather_impact(flights, weather, order=M.weather_impact_order())
    keys = [_key(r, ("flight_date", "weather_severity_rank")) for r in got.collect()]
    assert keys == sorted(keys, reverse=True)
    assert _rows(got) == want
