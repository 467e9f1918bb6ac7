"""Record helpers: ragged inference, stringified nested fields, board union, lineage stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tarmac.operators.geofence import airport_boxes
from tarmac.sources import records


def test_infer_records_unions_keys_and_widens(spark, tmp_path):
    # Made-up flight records for the test: one has an extra key, one a delay as text.
    lines = spark.createDataFrame(
        [('{"flight_iata": "AA1", "arr_delayed": 12}',), ('{"flight_iata": "AA2", "arr_delayed": "late", "gate": "B4"}',)],
        "value string",
    )
    df = records.infer_records(spark, lines, str(tmp_path / "recs"))
    assert set(df.columns) == {"flight_iata", "arr_delayed", "gate"}
    assert dict(df.dtypes)["arr_delayed"] == "string"
    assert sorted(r.arr_delayed for r in df.collect()) == ["12", "late"]


def test_stringify_and_union(spark):
    a = spark.createDataFrame([("AA1", ("x", 1))], "flight_iata string, live struct<k:string,v:int>")
    b = spark.createDataFrame([("AA1", "B2")], "flight_iata string, gate string")
    s = records.stringify_columns(a)
    assert s.first().live == '{"k":"x","v":1}'
    u = records.union_boards([s, b, s])
    assert u.count() == 3 and set(u.columns) == {"flight_iata", "live", "gate"}


def test_lineage_and_batch_time(spark):
    t = F.lit(dt.datetime(2025, 1, 6, 23, 59, 59, 123456)).cast("timestamp")
    cols = records.format_batch_time(t)
    row = spark.range(1).select(*[c.alias(k) for k, c in cols.items()]).first()
    assert row.fetched_at == "2025-01-06T23:59:59.123456+00:00"
    assert row.date == dt.date(2025, 1, 6) and row.batch == "20250106T235959"
    stamped = records.stamp_lineage(spark.range(1), "positions", F.lit(row.fetched_at)).first()
    assert stamped._source == "opensky" and stamped.date == dt.date(2025, 1, 6)


def test_airport_boxes(spark):
    assert airport_boxes(spark).count() == 7
