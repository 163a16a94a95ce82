"""Match overlapping periods within a country. Invalid periods never match.

All operations work on calendar years (at most 10,000 per country), which avoids a cross join of
each country's rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    transform,
    when,
)

from doorstep.functions.periods import calendar_years, first_year, last_year
from doorstep.operators.joins import join_null_safe


def join_overlapping(
    left: DataFrame, left_period: str, right: DataFrame, right_period: str
) -> DataFrame:
    """Join on `iso` and overlapping periods, adding the overlap length as `shared_years`."""
    periods = col(left_period), col(right_period)
    left, right = (
        df.withColumn("calendar_year", explode(calendar_years(period)))
        for df, period in zip((left, right), periods)
    )
    start = greatest(*map(first_year, periods))
    end = least(*map(last_year, periods))
    return (
        left.join(right, ["iso", "calendar_year"])
        .filter(col("calendar_year") == start)
        .withColumn("shared_years", end - start + 1)
        .drop("calendar_year")
    )


def with_years_apart(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Add `years_apart`, the distance from `year` to the nearest period in `reference_df` by `iso`.

    The distance is 0 for an overlap, 1 for adjacent years, and null if there is nothing to compare.
    """
    period = col("year")
    covered_years = (
        reference_df.filter(isnotnull("iso"))
        .select("iso", explode(calendar_years(period)).alias("calendar_year"))
        .groupBy("iso")
        .agg(collect_set("calendar_year").alias("covered"))
    )
    start, end = col("start"), col("end")
    distances = transform(
        "covered", lambda year: greatest(start - year, year - end, lit(0))
    )
    return (
        join_null_safe(df, covered_years, ["iso"], "left")
        .withColumns({"start": first_year(period), "end": last_year(period)})
        .withColumn("years_apart", when(start.isNotNull(), array_min(distances)))
        .drop("covered", "start", "end")
    )


def first_period_within(
    periods: DataFrame, reference_df: DataFrame, max_years: int
) -> DataFrame:
    """Return the minimum `reference_df` period within `max_years` as `near`, per `iso`, `year`."""
    period = col("year")
    year_range = sequence(first_year(period) - max_years, last_year(period) + max_years)
    min_period_by_year = (
        reference_df.withColumn("calendar_year", explode(year_range))
        .groupBy("iso", "calendar_year")
        .agg(F.min(period).alias("near"))
    )
    return (
        periods.withColumn("calendar_year", explode(calendar_years(period)))
        .join(min_period_by_year, ["iso", "calendar_year"])
        .groupBy("iso", "year")
        .agg(F.min("near").alias("near"))
    )


def with_period_groups(periods: DataFrame) -> DataFrame:
    """Group valid `year` periods that overlap transitively within each `iso` (gaps and islands).

    Adds `group_start`, `group_end` and `group_size`. The window input is pre-aggregated to one row
    per start year.
    """
    periods = periods.withColumn("start", first_year(col("year"))).dropna(
        subset="start"
    )
    by_start_year = periods.groupBy("iso", "start").agg(
        F.max(last_year(col("year"))).alias("end"), count("*").alias("periods")
    )
    iso_window = Window.partitionBy("iso").orderBy("start")
    prev_max_end = F.max("end").over(
        iso_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    group_window = Window.partitionBy("iso", "group_start")
    groups = (
        by_start_year.withColumn(
            "opens", prev_max_end.isNull() | (col("start") > prev_max_end)
        )
        .withColumn(
            "group_start", F.max(when(col("opens"), col("start"))).over(iso_window)
        )
        .select(
            "iso",
            "start",
            "group_start",
            F.max("end").over(group_window).alias("group_end"),
            F.sum("periods").over(group_window).alias("group_size"),
        )
    )
    return periods.join(groups, ["iso", "start"]).drop("start")
