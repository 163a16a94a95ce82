"""Store all cases and variables of every module file, regardless of its schema.

Variables differ between files, so each case is stored as its key and an array of `codes`. The
corresponding variable names, question texts and labels are stored once per file.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    col,
    explode,
    expr,
    inline,
    lower,
    struct,
    when,
)

from doorstep.functions.answers import answer_text, nan_to_null
from doorstep.operators.joins import (
    broadcast_if_small,
    find_hot_keys,
    salted_join,
    join_null_safe,
    measure_size_bytes,
)
from doorstep.programme import KEY_VARIABLES, PERSON_KEY, is_weight
from doorstep.sources.module_files import ModuleFiles
from doorstep.sources.tables import save_table


class CaseStore:
    """The tables `cases` and `file_variables` under `path`, both clustered by survey and module."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._cases = f"{path}/cases"
        self._variables = f"{path}/file_variables"

    def replace_all(self, files: ModuleFiles) -> None:
        """Overwrite the store with `files`, which must have been decoded with all variables."""
        entries = expr(
            """transform(variables, v -> struct(upper(v.var) AS var, v.label AS label, struct(
                map_from_entries(v.value_labels) AS labels, v.missing_codes AS missing
            ) AS entry)) AS variables"""
        )
        metadata = files.rows.dropna(subset="variables").orderBy("survey", "module")
        save_table(
            metadata.select("file_path", "survey", "module", entries), self._variables
        )
        sorted_rows = files.rows.orderBy("survey", "module", "file_path", "first_case")
        save_table(ModuleFiles(sorted_rows).cases(), self._cases)

    def load(self, survey: str, module: str) -> DataFrame:
        """Load a survey module with one row per case and one column per variable across its files.

        Answers are decoded to labels; keys and weights stay numeric.
        """
        predicate = (col("survey") == survey) & (col("module") == module)
        cases, files = (
            self._spark.read.parquet(path) for path in (self._cases, self._variables)
        )
        names = (
            files.filter(predicate)
            .select(explode("variables.var").alias("var"))
            .distinct()
        )
        columns = []
        for (var,) in names.orderBy("var").collect():
            value_column = (
                "code" if is_weight(var) or var.lower() in KEY_VARIABLES else "answer"
            )
            columns.append(F.max(when(col("var") == var, col(value_column))).alias(var))
        selected = cases.filter(predicate).withColumn("source", col("file_path"))
        by_case = _explode_cases(selected, files.filter(predicate)).groupBy(
            "file_path", "case_no"
        )
        return by_case.agg(F.max("survey").alias("survey"), *columns)

    def interviews(self) -> DataFrame:
        """Return one row per interview, matching roster record and variable from either side.

        Missing answers are included. The join is null-safe, and duplicate keys produce every
        combination. Cases are joined before exploding, to avoid shuffling individual answers.
        """
        cases, is_roster = self._spark.read.parquet(self._cases), col("module") == "hl"
        side = struct(col("file_path").alias("source"), "module", "codes").alias("side")
        cases = cases.select(*PERSON_KEY, "file_path", "case_no", "module", side)
        interviews, roster = (
            cases.filter(cond).drop("module") for cond in (~is_roster, is_roster)
        )
        roster = roster.toDF(
            *PERSON_KEY, "roster_path", "roster_case_no", "roster_side"
        )
        hot_keys = find_hot_keys([interviews, roster], PERSON_KEY)
        tables = {"case_no": interviews, "roster_case_no": roster}

        id_columns = ["file_path", "case_no", "roster_path", "roster_case_no"]
        sides = inline(array_compact(array("side", "roster_side")))
        joined = salted_join(tables, PERSON_KEY, "left", hot_keys).select(
            *id_columns, "survey", sides
        )
        cells = _explode_cases(joined, self._spark.read.parquet(self._variables))
        return cells.select(
            *id_columns, "module", "var", "survey", "label", "code", "answer"
        )


def _explode_cases(cases: DataFrame, files: DataFrame) -> DataFrame:
    """Explode `codes` to one row per case and variable, with labels from the `source` file."""
    files = files.select(col("file_path").alias("source"), "variables")
    lookup = broadcast_if_small(files, measure_size_bytes(files))
    with_metadata = join_null_safe(cases, lookup, ["source"], "inner")
    zipped = arrays_zip(col("codes").alias("code"), col("variables").alias("variable"))
    cells = with_metadata.select(*cases.drop("codes").columns, inline(zipped))
    cells = cells.select("*", "variable.*")
    is_key_or_weight = lower("var").isin(*KEY_VARIABLES) | col("var").endswith("WEIGHT")
    answer = when(~is_key_or_weight, answer_text("code", "entry"))
    return cells.withColumns({"code": nan_to_null("code"), "answer": answer})
