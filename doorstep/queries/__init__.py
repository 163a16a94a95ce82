"""Predefined queries over a directory of source tables.

Each query takes a SparkSession and that directory (see `doorstep.sources.tables`) and returns a
DataFrame. Queries that also write files accept `output`, which defaults to a new directory under
`spark.checkpoint.dir`. The `sql` package provides reference SQL implementations for the tests.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from doorstep.queries import citations, coverage, downloads, estimates, quality
