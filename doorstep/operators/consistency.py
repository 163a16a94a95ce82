"""Record-level consistency checks between individual interviews and the household roster.

Schooling is reported twice, by the household respondent and by the individual. Mismatches indicate
data entry errors or a line number that links the wrong records. Labels are compared rather than
codes, since two files may encode the same answer differently.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    row_number,
    sha2,
    when,
    zeroifnull,
)

from doorstep.functions.answers import nan_to_null
from doorstep.functions.surveys import round_number
from doorstep.operators.agreement import count_roster_pairs
from doorstep.operators.codebook import decode_with_entries
from doorstep.operators.joins import (
    broadcast_if_small,
    find_hot_keys,
    salted_join,
    join_null_safe,
    union_by_name,
)
from doorstep.operators.modules import Modules
from doorstep.programme import PERSON_KEY

CHECKED = "checked"
# Sex, age and area.
ROSTER_BACKGROUND_VARIABLES = ("hl4", "hl6", "hh6")


@dataclass(frozen=True)
class Comparison:
    """The round and pair of variables to compare, plus context variables to include in the output.

    `roster_line` is the roster column that the women's line number refers to. Names are lower case.
    """

    round_no: int = 5
    roster_variable: str = "ed4a"
    women_variable: str = "wb4"
    roster_context: Sequence[str] = ()
    women_context: Sequence[str] = ()
    roster_line: str = "ln"

    @property
    def compared(self) -> dict[str, str]:
        """The compared variable of each module."""
        return {"hl": self.roster_variable, "wm": self.women_variable}

    @property
    def shown(self) -> dict[str, list[str]]:
        """All variables of each module that appear in the output."""
        return {
            "hl": [*self.roster_context, self.roster_variable],
            "wm": [*self.women_context, self.women_variable],
        }

    @property
    def answer_columns(self) -> dict[str, str]:
        """The output column of each module's compared variable."""
        return {
            module: self.column(module, name) for module, name in self.compared.items()
        }

    def column(self, module: str, variable: str) -> str:
        """Return a variable's output column name, with a module suffix if both modules use it."""
        in_both = all(variable in names for names in self.shown.values())
        return f"{variable}_{module}" if in_both else variable


SCHOOL_LEVEL_COMPARISON = Comparison(
    5, "ed4a", "wb4", roster_context=["ed3"], women_context=["wb3"]
)
EVER_ATTENDED_COMPARISON = Comparison(5, "ed3", "wb3", roster_line="hl7")


def get_survey_status(
    variables: DataFrame,
    comparison: Comparison,
    required: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the `status` of each survey in the comparison's round.

    `required` maps each module to a required variable and defaults to the compared variables. The
    status is `checked` if all are present, otherwise `missing_module` or `missing_variable`.
    `variables` has the columns `survey`, `module` and `name`.
    """
    required = required or comparison.compared
    module, name = col("module"), col("name")
    has_modules = [count_if(module == m) > 0 for m in required]
    has_variables = [
        count_if((module == m) & (name == v)) > 0 for m, v in required.items()
    ]
    status = (
        when(array_contains(array(has_modules), False), "missing_module")
        .when(array_contains(array(has_variables), False), "missing_variable")
        .otherwise(CHECKED)
    )
    by_survey = variables.filter(round_number() == comparison.round_no).groupBy(
        "survey"
    )
    return by_survey.agg(status.alias("status"))


def find_disagreements(
    modules: Modules, comparison: Comparison, status: DataFrame
) -> DataFrame:
    """Return pairs of women's and roster records whose answers differ, for checked surveys.

    Women with a null answer are excluded. A null roster answer or a missing roster record counts as
    a disagreement. The `<variable>_label` columns hold the two question texts.
    """
    checked_surveys = broadcast_if_small(status.filter(col("status") == CHECKED))
    inputs = _get_comparison_inputs(modules, comparison)
    women, roster = (
        _decode_module_answers(
            modules,
            comparison,
            module,
            join_null_safe(df, checked_surveys, ["survey"], "left_semi"),
        )
        for module, df in inputs.items()
    )
    roster_answer, woman_answer = map(col, comparison.answer_columns.values())
    hot_keys = find_hot_keys(list(inputs.values()), PERSON_KEY)
    tables = {
        "woman_record_id": women.filter(woman_answer.isNotNull()),
        "roster_record_id": roster,
    }
    pairs = salted_join(tables, PERSON_KEY, "left", hot_keys)
    return pairs.filter(~woman_answer.eqNullSafe(roster_answer)).select(
        "woman_record_id",
        "roster_record_id",
        *PERSON_KEY,
        *[
            comparison.column(m, name)
            for m, names in comparison.shown.items()
            for name in names
        ],
        *[f"{name}_label" for name in comparison.answer_columns.values()],
        "woman_file_id",
        "roster_file_id",
    )


def count_disagreements(
    modules: Modules, comparison: Comparison, status: DataFrame
) -> DataFrame:
    """Add `compared` and `disagreeing` pair counts to checked surveys without enumerating pairs."""
    columns = comparison.answer_columns
    women, roster = (
        _decode_module_answers(modules, comparison, module, df).select(
            *PERSON_KEY, columns[module]
        )
        for module, df in _get_comparison_inputs(modules, comparison).items()
    )
    answers_differ = ~col(columns["wm"]).eqNullSafe(col(columns["hl"]))
    counts = (
        count_roster_pairs(women.dropna(subset=columns["wm"]), roster, "left")
        .groupBy("survey")
        .agg(
            F.sum("pairs").alias("compared"),
            F.sum(when(answers_differ, col("pairs"))).alias("disagreeing"),
        )
    )
    is_checked = col("status") == CHECKED
    return status.join(counts, "survey", "left").withColumns(
        {
            name: when(is_checked, zeroifnull(name))
            for name in ("compared", "disagreeing")
        }
    )


def review_sample(report: DataFrame, size: int = 5) -> DataFrame:
    """Deterministically sample `size` disagreements per survey, ranked by a hash of their ids.

    Spark applies the rank limit before the shuffle, so no task receives a whole survey.
    """
    pair_id = concat_ws("", "woman_record_id", lit(":"), "roster_record_id")
    window = Window.partitionBy("survey").orderBy(sha2(pair_id, 256))
    sampled = report.withColumn("draw", row_number().over(window)).filter(
        col("draw") <= size
    )
    return sampled.join(
        report.groupBy("survey").agg(count("*").alias("disagreements")), "survey"
    )


def respondents_with_roster(
    modules: Modules, variables: Sequence[str] = ROSTER_BACKGROUND_VARIABLES
) -> DataFrame:
    """Left join individual interviews to the roster's `variables`, with one row per key match."""
    respondents = union_by_name(
        modules.records[module].select(
            lit(module).alias("module"), "record_id", *PERSON_KEY
        )
        for module in ("wm", "mn")
    )
    roster = modules.records["hl"]
    duplicate_keys = roster.groupBy(*PERSON_KEY).count().filter(col("count") > 1)
    tables = {
        "record_id": join_null_safe(
            respondents, broadcast_if_small(duplicate_keys), PERSON_KEY, "left"
        ),
        "roster_record_id": modules.codebook.decode(roster, variables).select(
            col("record_id").alias("roster_record_id"), *PERSON_KEY, *variables
        ),
    }
    hot_keys = find_hot_keys([respondents, roster], PERSON_KEY)
    return salted_join(tables, PERSON_KEY, "left", hot_keys).select(
        "module",
        "record_id",
        "roster_record_id",
        *PERSON_KEY,
        *variables,
        coalesce("count", isnotnull("roster_record_id").cast("long")).alias(
            "roster_matches"
        ),
    )


def missing_answer_records(
    modules: Modules,
    variable: str = "wb3",
    round_no: int = 5,
    output_variables: Sequence[str] = tuple(
        "hh3 hh9 hh10 ed4a wm7 wb2 wb3 wb4 wb5 wb7".split()
    ),
) -> DataFrame:
    """Return all records of women who have at least one record with no answer to `variable`."""
    women = modules.of_rounds("wm", [round_no])
    unanswered = modules.codebook.decode(women, codes=[variable]).filter(
        isnull(variable)
    )
    flagged_keys = broadcast_if_small(unanswered.select(*PERSON_KEY).distinct())
    records = join_null_safe(women, flagged_keys, PERSON_KEY, "left_semi")
    numeric_columns = {
        f"raw_{variable}": nan_to_null(variable),
        "wmweight": nan_to_null("wmweight"),
    }
    decoded = modules.codebook.decode(
        records.withColumns(numeric_columns), output_variables
    )
    return decoded.select(
        "record_id", *PERSON_KEY, f"raw_{variable}", *output_variables, "wmweight"
    )


def _get_comparison_inputs(
    modules: Modules, comparison: Comparison
) -> dict[str, DataFrame]:
    roster = modules.of_rounds("hl", [comparison.round_no])
    return {
        "wm": modules.of_rounds("wm", [comparison.round_no]),
        "hl": roster.withColumn("ln", col(comparison.roster_line)),
    }


def _decode_module_answers(
    modules: Modules, comparison: Comparison, module: str, df: DataFrame
) -> DataFrame:
    prefix = {"hl": "roster", "wm": "woman"}[module]
    variable = comparison.compared[module]
    enriched = modules.codebook.with_entries(
        df, comparison.shown[module], questions=True
    )
    enriched = enriched.withColumn("question", col(f"{variable}_entry.question"))
    return decode_with_entries(enriched, comparison.shown[module]).select(
        *[col(name).alias(f"{prefix}_{name}") for name in ("record_id", "file_id")],
        *PERSON_KEY,
        *[
            col(name).alias(comparison.column(module, name))
            for name in comparison.shown[module]
        ],
        col("question").alias(f"{comparison.answer_columns[module]}_label"),
    )
