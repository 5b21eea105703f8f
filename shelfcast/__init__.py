"""Demand and inventory analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few NumPy helpers that run on executors are serialized with their tasks,
# and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
