"""Data dictionary reports on module file metadata: variables, question texts and value labels."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    array_union,
    col,
    collect_set,
    count,
    count_distinct,
    explode_outer,
    inline,
    lit,
    map_from_entries,
    min_by,
    size,
    sort_array,
    struct,
    upper,
    when,
)

from doorstep.functions.surveys import (
    is_selected_variable,
    module_title,
    round_name,
    round_number,
)
from doorstep.functions.text import recode
from doorstep.operators.codebook import Codebook
from doorstep.programme import MERGED_ROUNDS, wanted_variables


def variable_dictionary(
    codebook: Codebook, extra_variables: Iterable[str] = ()
) -> DataFrame:
    """Return every loaded variable, as spelled in its source file, with its question text."""
    selected = codebook.variables.filter(
        is_selected_variable(col("name"), extra_variables)
    )
    return selected.select(
        "file_id", "var", "label", "survey", module_title().alias("module")
    )


def wanted_variable_coverage(codebook: Codebook) -> DataFrame:
    """Report whether each survey can be merged and which expected variables all its files lack."""
    expected_by_round = {
        n: lit(sorted(v.upper() for v in names))
        for n, names in wanted_variables().items()
    }
    surveys = (
        codebook.variables.filter(round_number().isin(MERGED_ROUNDS))
        .groupBy("survey")
        .agg(
            count_distinct("file_id").alias("files"),
            collect_set("module").alias("modules"),
            collect_set(when(is_selected_variable(col("name")), upper("name"))).alias(
                "found"
            ),
        )
    )
    return surveys.withColumn(
        "wanted", recode(round_number(), expected_by_round)
    ).select(
        "survey",
        "files",
        (col("files") >= 2).alias("mergeable"),
        array_join(sort_array("modules"), ",").alias("modules"),
        size("wanted").alias("wanted"),
        size("found").alias("found"),
        array_join(array_except("wanted", "found"), ",").alias("lacking"),
    )


def build_code_list(codebook: Codebook) -> DataFrame:
    """Return one row per variable and labelled or missing-value code, or a null code if none."""
    code = col("code")
    codes = array_union("value_labels.code", "missing_codes")
    return codebook.variables.withColumn("code", explode_outer(codes)).withColumns(
        {
            "module": module_title(),
            "value_label": map_from_entries("value_labels")[code],
            "is_missing": array_contains("missing_codes", code).eqNullSafe(True),
        }
    )


def find_label_drift(codebook: Codebook) -> DataFrame:
    """Return codes that have multiple labels within a round, with their most frequent label."""
    group_keys = ["round", "module", "var", "code"]
    labels = codebook.variables.select(
        round_name().alias("round"),
        "module",
        upper("var").alias("var"),
        inline("value_labels"),
    )
    return (
        labels.groupBy(*group_keys, "label")
        .count()
        .groupBy(group_keys)
        .agg(
            F.sum("count").alias("files"),
            count("*").alias("labels"),
            min_by("label", struct(-col("count"), "label")).alias("usual_label"),
            F.max("count").alias("usual_files"),
        )
        .filter(col("labels") > 1)
    )
