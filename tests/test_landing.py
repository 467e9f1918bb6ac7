"""Landing decoders against a plain-Python decoding of the same response bodies."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from tarmac import jobs
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_root

FLIGHT_FIELDS = ["flight_iata", "dep_iata", "arr_iata", "dep_time_utc", "status", "arr_delayed", "aircraft", "live"]
POSITION_FIELDS = [
    (0, "icao24", str), (1, "callsign", str), (2, "origin_country", str), (3, "time_position", int),
    (4, "last_contact", int), (5, "longitude", float), (6, "latitude", float), (7, "baro_altitude", float),
    (8, "on_ground", bool), (9, "velocity", float), (10, "true_track", float), (11, "vertical_rate", float),
    (13, "geo_altitude", float), (14, "squawk", str), (15, "spi", bool), (16, "position_source", int),
]


def _payloads(folder):
    return pq.read_table(f"{data_root()}/{folder}/feed_payloads.parquet").to_pylist()


def _load(body):
    if body is None:
        return "null_body", None
    try:
        return None, json.loads(body)
    except ValueError:
        return "malformed", None


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return str(v)


def _date(stamp):
    return dt.datetime.fromisoformat(stamp).astimezone(dt.timezone.utc).date().isoformat()


def _flight_rows(p):
    err, doc = _load(p["body"])
    if err or not isinstance(doc, dict) or "error" in doc or not isinstance(doc.get("response"), list):
        return []
    out = []
    for i, rec in enumerate(doc["response"]):
        if isinstance(rec, dict):
            out.append((p["payload_id"], i, *[_text(rec.get(f)) for f in FLIGHT_FIELDS],
                        p["fetched_at"], "airlabs", _date(p["fetched_at"])))
    return out


def _num(v, kind):
    if v is None or isinstance(v, (dict, list)):
        return None
    if kind is str:
        return _text(v)
    if kind is bool:
        return v if isinstance(v, bool) else {"true": True, "false": False}.get(str(v))
    try:
        f = float(v)
    except (TypeError, ValueError):
        return None
    if kind is int:
        return int(f) if f == int(f) else None
    return f


def _weather_rows(p):
    err, doc = _load(p["body"])
    if err or not isinstance(doc, list):
        return []
    out = []
    for i, rec in enumerate(doc):
        if isinstance(rec, dict):
            clouds = rec.get("clouds")
            clouds = None if clouds is None else tuple((c.get("cover"), c.get("base")) for c in clouds)
            out.append((p["payload_id"], i, _text(rec.get("icaoId")), _num(rec.get("obsTime"), int),
                        _text(rec.get("fltCat")), _num(rec.get("temp"), float), _num(rec.get("wspd"), float),
                        _text(rec.get("wdir")), _text(rec.get("visib")), clouds,
                        p["fetched_at"], "noaa_metar", _date(p["fetched_at"])))
    return out


def _position_rows(p):
    err, doc = _load(p["body"])
    if err or not isinstance(doc, dict) or not isinstance(doc.get("states"), list):
        return []
    out = []
    for i, st in enumerate(doc["states"]):
        if isinstance(st, list):
            vals = [_num(st[idx], kind) if idx < len(st) else None for idx, _, kind in POSITION_FIELDS]
            out.append((p["payload_id"], i, *vals, p["fetched_at"], "opensky", _date(p["fetched_at"])))
    return out


DECODERS = {"flights": _flight_rows, "weather": _weather_rows, "positions": _position_rows}
JOBS = {"flights": jobs.land_flight_boards, "weather": jobs.land_weather_reports, "positions": jobs.land_position_states}
STREAMS = {"flights": jobs.stream_land_flights, "weather": jobs.stream_land_weather, "positions": jobs.stream_land_positions}


def expected_rows(folder, feed):
    rows = []
    for p in _payloads(folder):
        if p["feed"] == feed:
            rows.extend(DECODERS[feed](p))
    return [tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in rows]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("feed", ["flights", "weather", "positions"])
def test_land_matches_python_decoding(spark, feed, folder):
    got = spark_rows(JOBS[feed](spark, f"{data_root()}/{folder}"))
    assert_same_rows(got, expected_rows(folder, feed))


@pytest.mark.parametrize("feed", ["flights", "weather", "positions"])
def test_stream_land_equals_batch_land(spark, feed):
    root = f"{data_root()}/odd"
    assert_same_rows(spark_rows(STREAMS[feed](spark, root)), spark_rows(JOBS[feed](spark, root)))


def _reason(p):
    err, doc = _load(p["body"])
    if err:
        return err
    feed = p["feed"]
    if feed == "flights":
        if isinstance(doc, dict) and "error" in doc:
            return "error"
        if not isinstance(doc, dict) or not isinstance(doc.get("response"), list):
            return "no_records"
        return None if any(isinstance(r, dict) for r in doc["response"]) else "empty"
    if feed == "weather":
        if not isinstance(doc, list):
            return "no_records"
        return None if any(isinstance(r, dict) for r in doc) else "empty"
    if not isinstance(doc, dict) or not isinstance(doc.get("states"), list):
        return "no_records"
    return None if any(isinstance(s, list) for s in doc["states"]) else "empty"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payload_rejects_reasons(spark, folder):
    want = [(p["payload_id"], p["feed"], p["fetched_at"], p["http_status"], _reason(p))
            for p in _payloads(folder) if _reason(p) is not None]
    got = spark_rows(jobs.payload_rejects(spark, f"{data_root()}/{folder}"))
    assert_same_rows(got, want)


def _json_type(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    return "array" if isinstance(v, list) else "object"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payload_type_profile(spark, folder):
    seen: dict = {}
    for p in _payloads(folder):
        err, doc = _load(p["body"])
        if err:
            continue
        if p["feed"] == "flights" and isinstance(doc, dict) and "error" not in doc and isinstance(doc.get("response"), list):
            recs = doc["response"]
        elif p["feed"] == "weather" and isinstance(doc, list):
            recs = doc
        else:
            continue
        for rec in recs:
            if isinstance(rec, dict):
                for k, v in rec.items():
                    n, types = seen.get((p["feed"], k), (0, set()))
                    seen[(p["feed"], k)] = (n + 1, types | {_json_type(v)})
    want = [(f, k, n, tuple(sorted(t)), len(t - {"null"}) >= 2) for (f, k), (n, t) in seen.items()]
    got = spark_rows(jobs.payload_type_profile(spark, f"{data_root()}/{folder}"))
    assert_same_rows(got, want)


def test_empty_batch_writes_no_data_file(spark, tmp_path):
    import os

    from pyspark.sql import functions as F

    from tarmac.sources import raw as RAW
    from tarmac.sources import tables as T

    empty = T.feed_payloads(spark, f"{data_root()}/sf0.001").filter(F.lit(False))
    for feed in ("flights", "weather", "positions"):
        RAW.land_payloads(empty, feed, str(tmp_path / "raw"))
    files = [f for _, _, fs in os.walk(tmp_path) for f in fs if f.endswith(".parquet")]
    assert files == []
