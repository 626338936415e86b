"""Spark jobs that turn feeds of short public posts into analytics tables."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
