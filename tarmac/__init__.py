"""tarmac: flight-operations analytics on Apache Spark.

Raw flight boards, airport weather reports and aircraft positions are landed as
partitioned Parquet, staged into typed tables, joined into marts (delays,
flight details, weather impact, airport congestion), checked by data-quality
rules and published as catalog tables.  Everything is expressed with the
DataFrame API so Catalyst plans it and the same code runs on a laptop or a
cluster.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
