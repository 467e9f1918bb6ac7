"""Learned models on Spark ML: delay risk, hourly congestion forecast, holding hotspots.

Feature preparation is DataFrame work; fitting and scoring use
``pyspark.ml`` estimators, which train distributed over the partitions.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import MONITORED_AIRPORTS, severity_rank
from tarmac.operators.asof import asof_latest
from tarmac.operators.sequence import HOUR

# Arrivals later than this many minutes count as delayed for the risk model.
LATE_MINUTES = 15
# Days at the end of the span held out for testing.
TEST_DAYS = 14

_CATEGORICAL = ("dep_iata", "arr_iata", "airline_iata", "arr_hour", "arr_weekday", "wx_category")
_NUMERIC = ("wx_temp", "wx_wind", "wx_visibility", "wx_temp_known", "wx_wind_known", "wx_visibility_known")


def _visibility_miles(col: F.Column) -> F.Column:
    """Visibility text to miles: ``10+`` reads as 10, other text as its number."""
    return F.regexp_replace(col, r"\+$", "").try_cast("double")


def delay_features(asof_flights: DataFrame) -> DataFrame:
    """Model rows: the as-of weather flights with a label and features known before arrival."""
    rows = asof_flights.filter(F.col("arr_delay_minutes").isNotNull() & F.col("arr_scheduled_utc").isNotNull())
    vis = _visibility_miles(F.col("visibility"))
    return rows.select(
        "flight_iata",
        "dep_scheduled_utc",
        "flight_date",
        (F.col("arr_delay_minutes") > LATE_MINUTES).alias("label"),
        F.coalesce(F.col("dep_iata"), F.lit("?")).alias("dep_iata"),
        F.coalesce(F.col("arr_iata"), F.lit("?")).alias("arr_iata"),
        F.coalesce(F.col("airline_iata"), F.lit("?")).alias("airline_iata"),
        F.hour("arr_scheduled_utc").cast("string").alias("arr_hour"),
        F.dayofweek("arr_scheduled_utc").cast("string").alias("arr_weekday"),
        F.coalesce(F.col("flight_category"), F.lit("none")).alias("wx_category"),
        F.coalesce(F.col("temp_c"), F.lit(0.0)).alias("wx_temp"),
        F.coalesce(F.col("wind_speed_knots").cast("double"), F.lit(0.0)).alias("wx_wind"),
        F.coalesce(vis, F.lit(10.0)).alias("wx_visibility"),
        F.col("temp_c").isNotNull().cast("double").alias("wx_temp_known"),
        F.col("wind_speed_knots").isNotNull().cast("double").alias("wx_wind_known"),
        vis.isNotNull().cast("double").alias("wx_visibility_known"),
    )


def delay_pipeline() -> Pipeline:
    indexer = StringIndexer(
        inputCols=list(_CATEGORICAL), outputCols=[f"{c}_ix" for c in _CATEGORICAL], handleInvalid="keep"
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in _CATEGORICAL], outputCols=[f"{c}_oh" for c in _CATEGORICAL], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in _CATEGORICAL] + list(_NUMERIC), outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label_num", regParam=0.01, elasticNetParam=0.0, maxIter=50)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def delay_risk_model(asof_flights: DataFrame, model_path: str, test_days: int = TEST_DAYS) -> DataFrame:
    """Train on flights before the cut-off (greatest flight date minus ``test_days``), score the rest.

    Flights without a date are scored, not trained on.

    The fitted pipeline is saved to ``model_path``.  Returns one row per test
    flight with its label and predicted probability of a late arrival.
    """
    rows = delay_features(asof_flights).withColumn("label_num", F.col("label").cast("double")).persist()
    last = rows.agg(F.max("flight_date")).first()[0]
    if last is None:
        return rows.select("flight_iata", "dep_scheduled_utc", "label", F.lit(None).cast("double").alias("probability"))
    cutoff = last - timedelta(days=test_days)
    train = rows.filter(F.col("flight_date") < F.lit(cutoff))
    test = rows.filter(F.coalesce(F.col("flight_date") >= F.lit(cutoff), F.lit(True)))
    model = delay_pipeline().fit(train)
    model.write().overwrite().save(model_path)
    scored = model.transform(test).select(
        "flight_iata", "dep_scheduled_utc", "label", vector_to_array("probability")[1].alias("probability")
    )
    scored.write.mode("overwrite").parquet(f"{model_path}_scores")
    rows.unpersist()
    return test.sparkSession.read.parquet(f"{model_path}_scores")


# ---------------------------------------------------------------- congestion forecast


def hourly_series(hourly: DataFrame) -> DataFrame:
    """Complete hourly series per airport between its first and last tracked hour, zero where untracked."""
    bounds = hourly.groupBy("airport_iata").agg(F.min("hour_window").alias("_lo"), F.max("hour_window").alias("_hi"))
    grid = bounds.select(
        "airport_iata",
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_window"),
    )
    return grid.join(hourly, ["airport_iata", "hour_window"], "left").withColumn(
        "aircraft", F.coalesce(F.col("aircraft"), F.lit(0)).cast("double")
    )


def congestion_forecast(hourly: DataFrame, observations: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """Forecast next-hour tracked aircraft per monitored airport from recent counts and weather.

    Features per hour H: counts at H, H-1, H-2 and H-23 (same hour a day
    before the target), the hour of day of H+1, and the severity rank of the
    latest report in the three hours before H.  A linear regression is fitted
    on hours before the cut-off and scores every hour after it, up to the hour
    that follows the last observed one, whose ``actual_aircraft`` is null.
    """
    series = hourly_series(hourly.filter(F.col("airport_iata").isin(list(MONITORED_AIRPORTS))))
    w = Window.partitionBy("airport_iata").orderBy("hour_window")
    feats = series.select(
        "airport_iata",
        "hour_window",
        F.col("aircraft").alias("now"),
        F.coalesce(F.lag("aircraft", 1).over(w), F.lit(0.0)).alias("lag1"),
        F.coalesce(F.lag("aircraft", 2).over(w), F.lit(0.0)).alias("lag2"),
        F.coalesce(F.lag("aircraft", 23).over(w), F.lit(0.0)).alias("lag23"),
        F.lead("aircraft", 1).over(w).alias("target"),
        ((F.hour("hour_window") + 1) % 24).alias("_next_hour"),
        F.concat(F.lit("K"), F.col("airport_iata")).alias("_station"),
    )
    with_wx = asof_latest(
        feats,
        observations,
        left_id=["airport_iata", "hour_window"],
        left_station="_station",
        left_time="hour_window",
        right_station="icao_id",
        right_time="obs_timestamp",
        right_columns=["flight_category"],
        lookback_seconds=3 * HOUR,
    )
    rows = with_wx.select(
        "airport_iata",
        (F.col("hour_window") + F.expr("INTERVAL 1 HOUR")).alias("forecast_hour"),
        "now",
        "lag1",
        "lag2",
        "lag23",
        F.sin(F.col("_next_hour") * F.lit(6.283185307179586 / 24)).alias("hour_sin"),
        F.cos(F.col("_next_hour") * F.lit(6.283185307179586 / 24)).alias("hour_cos"),
        F.coalesce(severity_rank("flight_category").cast("double"), F.lit(0.0)).alias("wx_rank"),
        F.col("target").alias("actual_aircraft"),
    )
    last = rows.agg(F.max("forecast_hour")).first()[0]
    if last is None:
        return rows.select("airport_iata", "forecast_hour", F.lit(None).cast("double").alias("forecast_aircraft"), "actual_aircraft")
    cutoff = last - timedelta(days=test_days)
    idx = StringIndexer(inputCol="airport_iata", outputCol="_ap_ix", handleInvalid="keep")
    oh = OneHotEncoder(inputCols=["_ap_ix"], outputCols=["_ap_oh"], handleInvalid="keep")
    va = VectorAssembler(
        inputCols=["now", "lag1", "lag2", "lag23", "hour_sin", "hour_cos", "wx_rank", "_ap_oh"], outputCol="features"
    )
    lr = LinearRegression(featuresCol="features", labelCol="actual_aircraft", regParam=0.01)
    model = Pipeline(stages=[idx, oh, va, lr]).fit(
        rows.filter((F.col("forecast_hour") < F.lit(cutoff)) & F.col("actual_aircraft").isNotNull())
    )
    scored = model.transform(rows.filter(~(F.col("forecast_hour") < F.lit(cutoff))))
    return scored.select(
        "airport_iata",
        "forecast_hour",
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_aircraft"),
        "actual_aircraft",
    )


# ---------------------------------------------------------------- holding hotspots


def holding_hotspot_clusters(candidates: DataFrame, k: int = 3, airports=MONITORED_AIRPORTS, seed: int = 7) -> DataFrame:
    """Cluster each airport's possible-holding positions into at most ``k`` spatial hotspots.

    One k-means fit per monitored airport (a short, fixed list), each
    distributed over that airport's positions.  Longitude is scaled by the
    cosine of latitude so distances are roughly isotropic.
    """
    pts = candidates.select(
        "airport_iata", "icao24", "latitude", "longitude",
        (F.col("longitude") * F.cos(F.radians("latitude"))).alias("_x"),
    ).filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).persist()
    results = None
    for airport in airports:
        mine = pts.filter(F.col("airport_iata") == airport)
        n = mine.limit(k).count()
        if n == 0:
            continue
        va = VectorAssembler(inputCols=["latitude", "_x"], outputCol="features")
        model = Pipeline(stages=[va, KMeans(k=min(k, n), seed=seed, maxIter=20, featuresCol="features")]).fit(mine)
        assigned = model.transform(mine)
        summary = assigned.groupBy("airport_iata", F.col("prediction").alias("cluster")).agg(
            F.count(F.lit(1)).alias("positions"),
            F.countDistinct("icao24").alias("aircraft"),
            F.avg("latitude").alias("center_latitude"),
            F.avg("longitude").alias("center_longitude"),
        )
        results = summary if results is None else results.unionByName(summary)
    schema = "airport_iata string, cluster int, positions bigint, aircraft bigint, center_latitude double, center_longitude double"
    if results is None:
        pts.unpersist()
        return candidates.sparkSession.createDataFrame([], schema)
    # At most k rows per monitored airport: small enough to hold while the cached points are released.
    summary = results.withColumn("cluster", F.col("cluster").cast("int")).collect()
    pts.unpersist()
    return candidates.sparkSession.createDataFrame(summary, schema)

