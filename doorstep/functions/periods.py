"""Validate, parse and format survey periods: strings such as `2014` or `2014-2015`."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    length,
    lit,
    pmod,
    replace,
    sequence,
    substring,
    when,
)


def is_valid_period(period: Column) -> Column:
    """Check that a period is `YYYY` or `YYYY-YYYY` with start <= end. Never returns null."""
    is_well_formed = period.rlike(r"^\d{4}(-\d{4})?\z")
    is_ordered = substring(period, 1, 4) <= substring(period, -4, 4)
    return period.isNotNull() & is_well_formed & is_ordered


def first_year(period: Column) -> Column:
    """Return the start year, or null if the period is invalid."""
    return when(is_valid_period(period), substring(period, 1, 4).try_cast("int"))


def last_year(period: Column) -> Column:
    """Return the end year, or null if the period is invalid."""
    return when(is_valid_period(period), substring(period, -4, 4).try_cast("int"))


def calendar_years(period: Column) -> Column:
    """Return an array of all years in the period, or null if the period is invalid."""
    return sequence(first_year(period), last_year(period))


def expand_short_end(period: Column) -> Column:
    """Expand `2016-17` to `2016-2017` with the naive logic that the legacy reports rely on.

    Centuries are not handled: `2019-20` is unchanged and `1998-99` becomes `1998-2099`.
    `format_period` has neither bug.
    """
    expanded = replace(period, lit("-"), lit("-20"))
    return when(period.contains("-20"), period).otherwise(expanded)


def format_period(start: Column, end: Column) -> Column:
    """Build a catalogue-format period from a four-digit start year and an optional end year.

    `end` may be empty, four digits or two. A two-digit end resolves to the first matching year
    on or after `start`, so `1999` and `00` give `1999-2000`.
    """
    start_year = start.try_cast("int")
    end_year = start_year + pmod(end.try_cast("int") - start_year, 100)
    full_end = when(length(end) == 2, format_string("%04d", end_year)).otherwise(end)
    return when(full_end.isin("", start), start).otherwise(
        concat(start, lit("-"), full_end)
    )
