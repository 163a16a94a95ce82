"""Group equivalent value labels across languages, wordings and coding schemes.

No dictionary is needed, because all files in a round are translations of one questionnaire. The
third of a question's six options is the same answer in every file, regardless of its wording or
whether codes start at 0 or 1. Each wording is linked to the most frequent wording at the positions
where it appears, unless the two mostly co-occur as different options of the same question.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    get,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
)

from doorstep.functions.surveys import round_number
from doorstep.functions.text import plain_words
from doorstep.operators.chains import follow_chains
from doorstep.operators.codebook import Codebook
from doorstep.operators.frequencies import code_counts
from doorstep.operators.joins import broadcast_if_small, join_null_safe
from doorstep.operators.modules import Modules
from doorstep.session import materialise

_LABEL_POSITION_KEY = ["round_no", "module", "name", "choices", "place"]


def harmonise_labels(codebook: Codebook, min_support: float = 0.5) -> DataFrame:
    """Map each distinct `label` to a `category`, named after the category's most frequent label.

    `variables` counts the file variables that use the label. `support` is the fraction of its
    wording's occurrences that vote for the category, and is null for the canonical wording.
    A wording is linked to another only if its support exceeds `min_support`.
    """
    label_lists = codebook.variables.groupBy(
        round_number().alias("round_no"),
        "module",
        "name",
        sort_array("value_labels")["label"].alias("labels"),
    ).agg(count("*").alias("variables"))
    occurrences = materialise(
        label_lists.withColumns(
            {"wordings": transform("labels", plain_words), "choices": size("labels")}
        )
        .select("*", posexplode("labels").alias("place", "label"))
        .select(
            *_LABEL_POSITION_KEY,
            "label",
            get("wordings", "place").alias("wording"),
            "wordings",
            "variables",
        )
    )
    links = materialise(_link_label_variants(occurrences, min_support))
    roots = (
        follow_chains(links).join(links, "start").withColumnRenamed("start", "wording")
    )
    labels = materialise(
        occurrences.groupBy("label", "wording")
        .agg(F.sum("variables").alias("variables"))
        .join(roots, "wording", "left")
        .select(
            "label", coalesce("end", "wording").alias("leader"), "variables", "support"
        )
    )
    category_names = labels.groupBy("leader").agg(
        _most_frequent("label").alias("category")
    )
    return labels.join(category_names, "leader").select(
        "label", "category", "support", "variables"
    )


def with_record_counts(categories: DataFrame, modules: Modules) -> DataFrame:
    """Add the count of stored `answers` per label, which measures the impact of a wrong link."""
    counts_by_label = code_counts(modules).groupBy(
        col("entry.labels")[col("code")].alias("label")
    )
    joined = categories.join(
        counts_by_label.agg(F.sum("records").alias("answers")), "label", "left"
    )
    return joined.fillna(0, "answers")


def map_labels_to_categories(
    df: DataFrame, column: str, categories: DataFrame
) -> DataFrame:
    """Replace the labels in `column` with their categories, leaving unmatched values unchanged."""
    lookup = broadcast_if_small(
        categories.select(col("label").alias(column), "category")
    )
    joined = join_null_safe(df, lookup, [column], "left")
    return joined.withColumn(column, coalesce("category", column)).drop("category")


def _link_label_variants(occurrences: DataFrame, min_support: float) -> DataFrame:
    """Link wordings (`start`) to more frequent ones (`next`), which keeps the graph acyclic."""
    top_wordings = (
        occurrences.groupBy(*_LABEL_POSITION_KEY, "wording")
        .agg(F.sum("variables").alias("variables"))
        .groupBy(_LABEL_POSITION_KEY)
        .agg(_most_frequent("wording").alias("next"))
    )
    votes = (
        join_null_safe(occurrences, top_wordings, _LABEL_POSITION_KEY, "inner")
        .filter(~array_contains("wordings", col("next")))
        .groupBy(col("wording").alias("start"), "next")
        .agg(F.sum("variables").alias("variables"))
        .groupBy("start")
        .agg(_most_frequent("next").alias("next"), F.max("variables").alias("votes"))
    )
    for endpoint in ("start", "next"):
        by_wording = occurrences.groupBy(col("wording").alias(endpoint))
        votes = votes.join(
            by_wording.agg(F.sum("variables").alias(f"{endpoint}_uses")), endpoint
        )
    return (
        votes.withColumn("support", col("votes") / col("start_uses"))
        .filter(col("support") > min_support)
        .filter("next_uses > start_uses OR next_uses = start_uses AND next < start")
        .select("start", "next", "support")
    )


def _most_frequent(column: str) -> Column:
    return min_by(column, struct(-col("variables"), column))
