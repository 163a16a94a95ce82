"""Assign consecutive row numbers without moving a table, or any group, to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from doorstep.operators.joins import broadcast_if_small, join_null_safe
from doorstep.session import materialise


def number_rows(
    df: DataFrame, order_by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Prepend a zero-based `row_no` column, ordered by `order_by` ascending with nulls last.

    Numbering restarts for each group of the `within` columns. Ties get consecutive numbers.
    Rows are range-partitioned and sorted, so a row's number is its index within its partition
    plus the row count of all preceding partitions.
    """
    # Materialised ids break ties, so identical rows can span partitions and retries are stable.
    with_ids = materialise(df.withColumn("tie_break", monotonically_increasing_id()))
    sort_cols = [asc_nulls_last(name) for name in (*within, *order_by, "tie_break")]
    numbered = _add_global_row_numbers(with_ids, sort_cols)
    if within:
        offsets = numbered.groupBy(*within).agg(F.min("row_no").alias("group_start"))
        numbered = join_null_safe(
            numbered, broadcast_if_small(offsets), within, "inner"
        ).withColumn("row_no", col("row_no") - col("group_start"))
    return numbered.select("row_no", *df.columns)


def _add_global_row_numbers(df: DataFrame, sort_cols: list[Column]) -> DataFrame:
    partitioned = materialise(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"range_no": spark_partition_id(), "seat": monotonically_increasing_id()}
        )
    )
    # One row per partition, so the window and the broadcast are bounded by the partition count.
    preceding = Window.orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        partitioned.groupBy("range_no")
        .agg(count("*").alias("size"), F.min("seat").alias("first_seat"))
        .select(
            "range_no",
            (zeroifnull(F.sum("size").over(preceding)) - col("first_seat")).alias(
                "shift"
            ),
        )
    )
    with_offsets = partitioned.join(broadcast(offsets), "range_no")
    return with_offsets.withColumn("row_no", col("seat") + col("shift"))
