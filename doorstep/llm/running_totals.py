"""Running totals for groups of any size, where a plain window would run each group in one task."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, zeroifnull


class CumulativeAggregate(NamedTuple):
    """An aggregate function with identity 0, and a function to `combine` two partial results."""

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


SUM = CumulativeAggregate(F.sum, lambda a, b: a + b)
XOR = CumulativeAggregate(bit_xor, lambda a, b: a.bitwiseXOR(b))


def with_plain_totals_before(
    rows: DataFrame,
    group: str,
    order: Sequence[Column | str],
    values: Mapping[str, Column],
    how: CumulativeAggregate = SUM,
) -> DataFrame:
    """Single-window version of `with_exclusive_running_totals`, for groups that fit in one task."""
    preceding_rows = Window.partitionBy(group).orderBy("segment", *order)
    preceding_rows = preceding_rows.rowsBetween(Window.unboundedPreceding, -1)
    totals = {
        name: zeroifnull(how.aggregate(v).over(preceding_rows))
        for name, v in values.items()
    }
    return rows.withColumns(totals).drop("segment")


def with_exclusive_running_totals(
    rows: DataFrame,
    group: str,
    order: Sequence[Column | str],
    values: Mapping[str, Column],
    how: CumulativeAggregate = SUM,
) -> DataFrame:
    """Add a running total of each of `values` within `group`, excluding the current row.

    Rows are ordered by `segment`, which must not be null, and then by `order`. Each segment is
    aggregated independently and then offset by the total of the preceding segments.
    """
    segment_key = [group, "segment"]
    frame = (Window.unboundedPreceding, -1)
    offset_cols = {f"carried_{name}": value for name, value in values.items()}
    segment_totals = rows.groupBy(segment_key).agg(
        *(how.aggregate(v).alias(n) for n, v in offset_cols.items())
    )
    preceding_segments = (
        Window.partitionBy(group).orderBy("segment").rowsBetween(*frame)
    )
    offsets = segment_totals.withColumns(
        {name: how.aggregate(name).over(preceding_segments) for name in offset_cols}
    )
    offsets = offsets.dropna(how="all", subset=list(offset_cols)).hint("merge")

    preceding_rows = Window.partitionBy(segment_key).orderBy(*order).rowsBetween(*frame)
    totals = {
        name: how.combine(
            zeroifnull(offset_col),
            zeroifnull(how.aggregate(value).over(preceding_rows)),
        )
        for name, (offset_col, value) in zip(values, offset_cols.items())
    }
    return (
        rows.join(offsets, segment_key, "left")
        .withColumns(totals)
        .drop(*offset_cols, "segment")
    )
