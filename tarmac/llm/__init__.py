"""Preparing text for language-model training: filtering, deduplication, mixing, formatting, tokenizing.

Every module works on DataFrames and leaves partitioning, shuffles and
recovery to Spark.  Code that runs inside tasks travels to the executors with
the job, so they need numpy and Arrow but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
