"""Curate movie ratings, train a rating model and recommend movies on Apache Spark.

Package layers, from lowest to highest:

* `functions`: column expressions, and the few array routines that run on executors.
* `sources`: input tables, CSV files, scratch space and persisted outputs.
* `operators`: DataFrame-to-DataFrame transformations.
* `plans` and `streaming`: the jobs, each called as `job(spark, data_dir)`.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
