"""Validate the person key (survey, cluster, household, line) used to join the modules."""

from dataclasses import replace
from functools import reduce
from operator import mul

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from doorstep.functions.answers import nan_to_null
from doorstep.operators.joins import broadcast_if_small, join_null_safe, union_by_name
from doorstep.operators.modules import Modules, has_complete_key
from doorstep.programme import MODULES, PERSON_KEY

INCOMPLETE_KEY = "incomplete_key"
REPEATED_KEY = "repeated_key"


def flag_invalid_keys(modules: Modules) -> Modules:
    """Add `key_fault` (null if valid) and `is_first` (lowest record id per complete key)."""
    key_counts = modules.grouping().aggregate(
        modules.stacked().filter(has_complete_key()),
        F.min("record_id").alias("first_id"),
        count("*").alias("key_rows"),
        also_by=["module"],
    )
    duplicate_keys = broadcast_if_small(key_counts.filter(col("key_rows") > 1))
    fault = when(~has_complete_key(), INCOMPLETE_KEY).when(
        isnotnull("first_id"), REPEATED_KEY
    )
    is_first = has_complete_key() & (
        coalesce("first_id", "record_id") == col("record_id")
    )
    flag_cols = [fault.alias("key_fault"), is_first.alias("is_first")]
    flagged = {}
    for module, records in modules.records.items():
        module_duplicates = duplicate_keys.filter(col("module") == module)
        joined = join_null_safe(records, module_duplicates, PERSON_KEY, "left")
        flagged[module] = joined.select(*records.columns, *flag_cols)
    return replace(modules, records=flagged)


def get_invalid_key_records(modules: Modules) -> DataFrame:
    """Return records with an incomplete or duplicate key, with their `module` and `key_fault`."""
    return (
        flag_invalid_keys(modules).stacked().dropna(subset="key_fault").drop("is_first")
    )


def audit_person_keys(modules: Modules, invalid_records: DataFrame) -> DataFrame:
    """Summarise the output of `get_invalid_key_records` per survey and module.

    A duplicate key counts as conflicting if its records differ in any raw value.
    """
    group_cols = ["survey", "module"]
    value_cols = [
        nan_to_null(name).alias(name) if dtype == "double" else col(name)
        for name, dtype in invalid_records.drop("record_id", "file_id").dtypes
    ]
    is_duplicate = col("key_fault") == REPEATED_KEY
    row_count = col("key_rows")
    metrics = {
        "incomplete_keys": when(~is_duplicate, row_count),
        "repeated_keys": when(is_duplicate, 1),
        "surplus_rows": when(is_duplicate, row_count - 1),
        "conflicting_keys": when(is_duplicate & (col("versions") > 1), 1),
    }
    key_metrics = (
        invalid_records.groupBy(value_cols)
        .count()
        .groupBy("module", *PERSON_KEY, "key_fault")
        .agg(F.sum("count").alias("key_rows"), count("*").alias("versions"))
        .withColumns(metrics)
    )
    totals = modules.stacked().groupBy(group_cols).agg(count("*").alias("records"))
    sums = [zeroifnull(F.sum(name)).alias(name) for name in ("records", *metrics)]
    return union_by_name([totals, key_metrics]).groupBy(group_cols).agg(*sums)


def module_overlap(modules: Modules) -> DataFrame:
    """Count the people in each combination of modules, and the rows a join would produce."""
    module_names = concat_ws(
        "+", *[when(col(module) > 0, module) for module in MODULES]
    )
    join_fanout = reduce(mul, [greatest(module, lit(1)) for module in MODULES])
    return (
        modules.stacked()
        .groupBy(*PERSON_KEY)
        .agg(*[count_if(col("module") == module).alias(module) for module in MODULES])
        .groupBy("survey", module_names.alias("modules"))
        .agg(count("*").alias("persons"), F.sum(join_fanout).alias("merged_rows"))
    )
