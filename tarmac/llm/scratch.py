"""Intermediate tables in the shared folder of the session.

Iterative operators store what one step hands to the next as Parquet below
``spark.checkpoint.dir``.  A stored table cuts the lineage and outlives lost
executors, and is about a third the size of a checkpointed RDD.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.session import work_dir


class Scratch:
    """A fresh folder for one run of one operator."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = work_dir(spark, purpose)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as table ``name`` and return it as read back."""
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Remove a table that this object stored and that nothing reads any more."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
