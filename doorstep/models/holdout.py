"""The holdout split used to evaluate models and excluded from training."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def is_held_out() -> Column:
    """Flag every fifth cluster. Splitting by cluster avoids leakage between similar neighbours."""
    return (col("hh1") % 5).eqNullSafe(0)
