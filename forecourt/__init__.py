"""Forecourt cleans, enriches, imputes and prices used-vehicle adverts on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the helpers used inside tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
