"""Decode numeric survey answers using per-file variable metadata.

The metadata is a struct of `labels` (code-to-label map) and `missing` (missing-value codes).
It is null when the file defines neither for the variable. Arguments are column names.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when


def nan_to_null(value_col: str) -> Column:
    """Replace NaN with null. Some files store NaN in place of null."""
    return expr(f"nanvl(`{value_col}`, double(NULL))")


def valid_weight_or_null(weight_col: str) -> Column:
    """Return the sampling weight if it is finite and positive, otherwise null."""
    return when(is_valid_weight(weight_col), col(weight_col))


def is_valid_weight(weight_col: str) -> Column:
    """Check that a weight is finite and positive. NaN fails, as Spark sorts it above infinity."""
    return (col(weight_col) > 0) & (col(weight_col) < float("inf"))


def answer_code(value_col: str, metadata_col: str) -> Column:
    """Return the numeric code, or null if it is null, NaN or a declared missing value."""
    return expr(f"if({_is_missing_sql(value_col, metadata_col)}, NULL, `{value_col}`)")


def answer_text(value_col: str, metadata_col: str) -> Column:
    """Return the value label, falling back to the code with one decimal place, e.g. `7.0`.

    Missing values return null. Nearly all codes are integers, which take a fast path that avoids
    the much slower `format_number`.
    """
    code_sql = f"double(`{value_col}`)"
    formatted_sql = f"""CASE
        WHEN abs({code_sql}) < 1e18 AND {code_sql} = floor({code_sql}) THEN concat(floor({code_sql}), '.0')
        ELSE replace(format_number({code_sql}, '0.0'), '∞', 'inf') END"""
    label_sql = f"coalesce(`{metadata_col}`.labels[{code_sql}], {formatted_sql})"
    return expr(f"if({_is_missing_sql(value_col, metadata_col)}, NULL, {label_sql})")


def _is_missing_sql(value_col: str, metadata_col: str) -> str:
    return f"`{value_col}` IS NULL OR isnan(`{value_col}`) OR array_contains(`{metadata_col}`.missing, `{value_col}`)"
