"""What drives arrival delays: effects of airline, airports, hour and weather, each with the others held equal."""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import stored

FACTORS = ("airline", "departure", "arrival", "hour", "weather")
EFFECTS = "factor string, level string, flights bigint, mean_delay_minutes double, effect_minutes double"


def delay_drivers(flights: DataFrame) -> DataFrame:
    """Minutes of arrival delay that go with each level of each factor, and the base they add to.

    ``flights`` are operating flights with ``arr_flight_category``.  Base and
    effects minimise the squared errors over all flights plus the squared
    effects.  Flights alike in all factors are averaged first and weigh as many
    as they are, which has the same solution and leaves the model few rows.
    NULL is a level of its own.  Only levels and their effects, a few for every
    airline and airport, reach the driver.
    """
    levels = {
        "airline": F.col("airline_iata"),
        "departure": F.col("dep_iata"),
        "arrival": F.col("arr_iata"),
        "hour": F.lpad(F.hour("arr_scheduled_utc").cast("string"), 2, "0"),
        "weather": F.col("arr_flight_category"),
    }
    timed = flights.filter("arr_delay_minutes is not null").select("arr_delay_minutes", *[c.alias(f) for f, c in levels.items()])
    sums = timed.groupBy(*FACTORS).agg(F.count(F.lit(1)).alias("n"), F.sum("arr_delay_minutes").alias("minutes"))
    cells = stored(sums.withColumn("mean", F.col("minutes") / F.col("n")), "alike_flights")
    flown = cells.agg(F.sum("n")).first()[0]
    if not flown:
        return flights.sparkSession.createDataFrame([], EFFECTS)

    # Names that keep a missing level apart from every text.
    named = cells.withColumns({f"{f}_name": F.coalesce(F.concat(F.lit("="), f), F.lit("missing")) for f in FACTORS})
    indexer = StringIndexer(inputCols=[f"{f}_name" for f in FACTORS], outputCols=[f"{f}_index" for f in FACTORS]).fit(named)
    indexed = indexer.transform(named)
    encoder = OneHotEncoder(inputCols=indexer.getOutputCols(), outputCols=[f"{f}_level" for f in FACTORS], dropLast=False)
    encoded = encoder.fit(indexed).transform(indexed)
    rows = VectorAssembler(inputCols=[*encoder.getOutputCols(), "base"], outputCol="features").transform(
        encoded.withColumn("base", F.lit(1.0))
    )
    names = [(f, name) for f, found in zip(FACTORS, indexer.labelsArray) for name in found]
    # One more row for every effect, which asks it to be zero, adds exactly its square to the squared errors.
    restraints = [(Vectors.sparse(len(names) + 1, [i], [1.0]), 0.0, 1.0) for i in range(len(names))]
    columns = ["features", "mean", F.col("n").cast("double").alias("n")]
    rows = rows.select(*columns).union(flights.sparkSession.createDataFrame(restraints, ["features", "mean", "n"]))
    solver = LinearRegression(labelCol="mean", weightCol="n", fitIntercept=False, regParam=0.0, tol=1e-12, maxIter=1000)
    *found, base = solver.fit(rows).coefficients.toArray().tolist()
    effects = [(f, name[1:] if name[0] == "=" else None, effect) for (f, name), effect in zip(names, found)]
    effects = flights.sparkSession.createDataFrame([*effects, ("base", None, base)], "_factor string, _level string, effect_minutes double")
    level = lambda factor, name: F.struct(F.lit(factor).alias("factor"), name.cast("string").alias("level"))
    each = F.explode(F.array(*[level(f, F.col(f)) for f in FACTORS], level("base", F.lit(None))))
    means = cells.select(each.alias("l"), "n", "minutes").groupBy("l.factor", "l.level").agg(
        F.sum("n").alias("flights"), (F.sum("minutes") / F.sum("n")).alias("mean_delay_minutes")
    )
    same = (F.col("factor") == F.col("_factor")) & F.col("level").eqNullSafe(F.col("_level"))
    return means.join(F.broadcast(effects), same).select("factor", "level", "flights", "mean_delay_minutes", "effect_minutes")
