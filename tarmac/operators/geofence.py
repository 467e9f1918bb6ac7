"""Point-in-box matching of aircraft positions against airport areas.

The boxes are a short, fixed parameter list, so matching is a projection,
not a join: each row gets one slot per box (the code, or NULL outside it),
is exploded and keeps the non-NULL slots.  Every step is a codegen'd expression in the scan's stage; no
shuffle, no nested-loop join.  A point in two overlapping boxes (EWR and
JFK) yields two rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Box:
    airport_iata: str
    airport_name: str
    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float


# Monitored airport areas: code, name, latitude bounds, longitude bounds (inclusive).
AIRPORT_BOXES = (
    Box("EWR", "Newark Liberty International", 40.3, 41.2, -74.6, -73.7),
    Box("ORD", "Chicago O'Hare International", 41.6, 42.3, -88.2, -87.5),
    Box("SFO", "San Francisco International", 37.3, 37.9, -122.6, -122.0),
    Box("JFK", "John F Kennedy International", 40.4, 41.0, -74.1, -73.6),
    Box("LAX", "Los Angeles International", 33.6, 34.3, -118.7, -118.1),
    Box("ATL", "Hartsfield-Jackson Atlanta", 33.4, 34.1, -84.8, -84.2),
    Box("DFW", "Dallas Fort Worth International", 32.6, 33.3, -97.4, -96.8),
)

# Polling area of the position feed: the continental United States.
CONUS = Box("CONUS", "Continental United States", 25.0, 50.0, -125.0, -65.0)


def inside(box: Box, lat: Column, lon: Column) -> Column:
    """True when (lat, lon) lies in the box, bounds inclusive; NULL coordinates give NULL."""
    return lat.between(F.lit(box.lat_min), F.lit(box.lat_max)) & lon.between(F.lit(box.lon_min), F.lit(box.lon_max))


def airport_name(code: Column | str, boxes: Sequence[Box] = AIRPORT_BOXES) -> Column:
    c = F.col(code) if isinstance(code, str) else code
    expr = None
    for b in boxes:
        expr = F.when(c == b.airport_iata, F.lit(b.airport_name)) if expr is None else expr.when(
            c == b.airport_iata, F.lit(b.airport_name)
        )
    return expr


def geofence(
    df: DataFrame,
    lat: str = "latitude",
    lon: str = "longitude",
    boxes: Sequence[Box] = AIRPORT_BOXES,
    with_name: bool = False,
) -> DataFrame:
    """Pair each row with every box containing it as column ``airport_iata``; rows in no box drop out."""
    la, lo = F.col(lat), F.col(lon)
    hits = F.array(*[F.when(inside(b, la, lo), F.lit(b.airport_iata)) for b in boxes])
    out = (
        df.filter(la.isNotNull() & lo.isNotNull())
        .withColumn("airport_iata", F.explode(hits))
        .filter(F.col("airport_iata").isNotNull())
    )
    if with_name:
        out = out.withColumn("airport_name", airport_name("airport_iata", boxes))
    return out


def airport_boxes(spark, boxes: Sequence[Box] = AIRPORT_BOXES) -> DataFrame:
    """The airport areas as a small DataFrame (for joins against large box lists or for display)."""
    return spark.createDataFrame(
        [(b.airport_iata, b.airport_name, b.lat_min, b.lat_max, b.lon_min, b.lon_max) for b in boxes],
        "airport_iata string, airport_name string, lat_min double, lat_max double, lon_min double, lon_max double",
    )
