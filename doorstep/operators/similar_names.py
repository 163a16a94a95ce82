"""Find all pairs of names within a small edit distance, without a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    explode,
    flatten,
    levenshtein,
    lit,
    lower,
    sequence,
    substring,
    transform,
    xxhash64,
)

from doorstep.session import repartition_fixed


def fuzzy_join(left: DataFrame, right: DataFrame, max_distance: int) -> DataFrame:
    """Join two single-column DataFrames of names within `max_distance` edits, ignoring case.

    Adds the Levenshtein `distance`. Matching names become equal after at most `max_distance`
    deletions from each, so an equi-join on their deletion variants finds every match (Bocek, Hunt
    and Stiller, "Fast Similarity Search in Large Dictionaries", 2007). Only near-identical names
    share a variant, so a common prefix or suffix such as `Republic of` does not skew the join key.
    """
    left_name = lower(left.columns[0])
    right_name = lower(right.columns[0])
    left_variants = _generate_blocking_keys(left, right, max_distance)
    right_variants = _generate_blocking_keys(right, left, max_distance)
    return (
        # Force a sort-merge join: Spark's size estimate ignores the explode, so it might broadcast.
        left_variants.join(right_variants.hint("merge"), "form")
        .drop("form")
        .distinct()
        .withColumn("distance", levenshtein(left_name, right_name))
        .filter(col("distance") <= max_distance)
    )


def _generate_blocking_keys(
    names: DataFrame, other_names: DataFrame, deletions: int
) -> DataFrame:
    """Return one row per name and hashed deletion variant (`form`).

    Names whose length rules out any match in `other_names` are skipped.
    """
    name = lower(names.columns[0])
    other_length = F.length(lower(other_names.columns[0]))
    lengths = other_names.select(
        explode(sequence(other_length - deletions, other_length + deletions)).alias(
            "length"
        )
    ).distinct()
    candidates = names.join(lengths, F.length(name) == col("length"), "left_semi")

    variants = array(name)
    for _ in range(deletions):
        variants = array_distinct(
            flatten(transform(variants, _single_deletion_variants))
        )
    hashes = transform(variants, lambda variant: xxhash64(variant))
    return repartition_fixed(candidates, xxhash64(name)).withColumn(
        "form", explode(hashes)
    )


def _single_deletion_variants(text: Column) -> Column:
    length = F.length(text)
    return transform(
        sequence(lit(0), length),
        lambda index: concat(
            substring(text, 1, index), substring(text, index + 2, length)
        ),
    )
