"""Discover, download, merge, validate and analyse household surveys with Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle task-side helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
