"""Literacy estimates, the main output derived from the surveys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    lag,
    lit,
    min_by,
    size,
    split,
    sqrt,
    struct,
    when,
)

from doorstep import programme
from doorstep.functions.answers import is_valid_weight, valid_weight_or_null
from doorstep.functions.periods import first_year, last_year
from doorstep.functions.text import recode
from doorstep.functions.totals import sum_if
from doorstep.operators.joins import join_null_safe, union_by_name
from doorstep.operators.modules import Modules, has_complete_key
from doorstep.programme import PERSON_KEY

ALL = "all"

_LITERATE_BY_CODE = {
    programme.READS_NOTHING: False,
    programme.READS_SOME: False,
    programme.READS_ALL: True,
}
_ATTENDED_BY_CODE = {programme.YES: True, programme.NO: False}
_SEX_BY_MODULE = {"wm": "female", "mn": "male"}


def harmonised_literacy(
    modules: Modules,
    of: Sequence[str] = ("wm", "mn"),
    texts: Sequence[str] = (),
    codes: Sequence[str] = (),
) -> DataFrame:
    """Return individual interviews from all rounds in a common schema, plus any extra questions.

    `literate` is true if the respondent read the whole test card, and false if part or none of it.
    """
    age = when(_has_interview_age(), col("age"))
    return union_by_name(
        modules.answers(module, texts, ["age", "reading", "ever", *codes]).select(
            lit(module).alias("module"),
            "record_id",
            *PERSON_KEY,
            age.alias("age"),
            recode(col("reading"), _LITERATE_BY_CODE).alias("literate"),
            recode(col("ever"), _ATTENDED_BY_CODE).alias("ever_attended"),
            valid_weight_or_null(programme.WEIGHT_COLUMNS[module]).alias("weight"),
            *texts,
            *codes,
        )
        for module in of
    )


def aggregate_tested_respondents(
    modules: Modules,
    where: Column,
    codes: Sequence[str] = (),
    keys: Sequence[str] = (),
    of: Sequence[str] = ("wm", "mn"),
    weighted: bool = True,
) -> DataFrame:
    """Aggregate, per file, the respondents who have a test result and satisfy `where`.

    If `weighted`, a valid weight is also required. Each row has `module`, `survey`, `keys`, `codes`
    and `literate`, with the `records` count and total `weight`. Only these aggregates are joined to
    the codebook, so individual records are never shuffled.
    """

    def aggregate_module(module: str) -> DataFrame:
        weight_col = programme.WEIGHT_COLUMNS[module]
        is_eligible = where & col("reading").isin(*_LITERATE_BY_CODE)
        if weighted:
            is_eligible &= is_valid_weight(weight_col)
        answer_cols = ["reading", *codes]
        aggregated = modules.answers(
            module, codes=answer_cols, where=is_eligible, tally=True, keys=keys
        )
        literate = recode(col("reading"), _LITERATE_BY_CODE).alias("literate")
        dimensions = [lit(module).alias("module"), "survey", *keys, *codes, literate]
        return aggregated.select(
            *dimensions, "records", col(weight_col).alias("weight")
        )

    return union_by_name(map(aggregate_module, of))


def literacy_by_background(modules: Modules) -> DataFrame:
    """Count unweighted `records` per file by survey, module, `age`, `ever_attended`, `literate`."""
    has_background = _has_interview_age() & col("ever").isin(*_ATTENDED_BY_CODE)
    aggregated = aggregate_tested_respondents(
        modules, has_background, ["age", "ever"], weighted=False
    )
    attended = recode(col("ever"), _ATTENDED_BY_CODE).alias("ever_attended")
    return aggregated.select("survey", "module", "age", attended, "literate", "records")


def literacy_rates(modules: Modules, of: Sequence[str] = ("wm", "mn")) -> DataFrame:
    """Compute weighted literacy rates per survey, `sex` and `age_group`, with `all` for totals."""
    aggregated = (
        aggregate_tested_respondents(modules, _has_interview_age(), ["age"], of=of)
        .groupBy(
            "survey",
            recode(col("module"), _SEX_BY_MODULE).alias("sex"),
            when(col("age") < 25, "15-24").otherwise("25-49").alias("age_group"),
        )
        .agg(F.sum("records").alias("respondents"), *_weighted_totals())
    )
    for dimension in ("sex", "age_group"):
        aggregated = aggregated.withColumn(
            dimension, explode(array(dimension, lit(ALL)))
        )
    return aggregated.groupBy("survey", "sex", "age_group").agg(
        F.sum("respondents").alias("respondents"),
        F.sum("weight_sum").alias("weight_sum"),
        (F.sum("literate_sum") / F.sum("weight_sum")).alias("literacy_rate"),
    )


def literacy_standard_errors(modules: Modules) -> DataFrame:
    """Compute literacy per survey and module, with its delete-one-cluster jackknife standard error.

    Each leave-one-out rate is derived from two sums, so the records are scanned only once.
    """
    group_keys = ["survey", "module"]
    aggregated = aggregate_tested_respondents(modules, isnotnull("hh1"), keys=["hh1"])
    cluster_totals = aggregated.groupBy(*group_keys, "hh1").agg(*_weighted_totals())
    totals = cluster_totals.groupBy(group_keys).agg(
        count("*").alias("clusters"),
        F.sum("weight_sum").alias("all_weight"),
        F.sum("literate_sum").alias("all_literate"),
    )
    rate = col("all_literate") / col("all_weight")
    leave_one_out_rate = expr(
        "try_divide(all_literate - literate_sum, all_weight - weight_sum)"
    )
    n = col("clusters")
    std_error = sqrt((n - 1) / n * col("squares"))
    return (
        join_null_safe(cluster_totals, totals, group_keys, "inner")
        .groupBy(*group_keys, "clusters", rate.alias("literacy_rate"))
        .agg(F.sum((rate - leave_one_out_rate) ** 2).alias("squares"))
        .withColumn(
            "standard_error",
            when(n == 1, None).when(std_error < 1e-9, 0.0).otherwise(std_error),
        )
        .drop("squares")
    )


def literacy_trends(
    rates: DataFrame, country_codes: DataFrame, sex: str = "female"
) -> DataFrame:
    """Return each survey's overall rate for `sex` with that of the country's previous survey."""
    survey_parts = split("survey", "_")
    period = when(size(survey_parts) == 3, get(survey_parts, 2))
    mid_year = (first_year(period) + last_year(period)) / 2
    country_names = country_codes.withColumnsRenamed(
        {"country_id": "iso", "country_name_en": "country"}
    )
    window = Window.partitionBy("iso").orderBy("mid_year", "survey")
    return (
        rates.filter((col("sex") == sex) & (col("age_group") == ALL))
        .withColumns({"iso": get(survey_parts, 0), "mid_year": mid_year})
        .dropna(subset="mid_year")
        .join(country_names, "iso", "left")
        .select(
            "survey",
            "iso",
            "country",
            "mid_year",
            "literacy_rate",
            lag("survey").over(window).alias("previous_survey"),
            lag("literacy_rate").over(window).alias("previous_rate"),
            (col("mid_year") - lag("mid_year").over(window)).alias("years_between"),
        )
    )


def literacy_by_level(modules: Modules) -> DataFrame:
    """Compute tested literacy by the school level in each respondent's first matching roster row.

    Roster and respondent rows are unioned and aggregated by key to avoid a join. Levels are decoded
    only after aggregating per file.
    """
    level_cols = ["file_id", "round_no", "level"]
    roster = modules.raw_answers("hl", ["level"]).filter(has_complete_key())
    roster = roster.select(
        *PERSON_KEY, *level_cols, col("record_id").alias("roster_id")
    )
    respondents = harmonised_literacy(modules).dropna(subset=["literate", "weight"])

    def build_module_totals(module: str) -> Column:
        in_module = col("module") == module
        respondent_count = count_if(in_module).alias("respondents")
        return struct(
            lit(module).alias("module"), respondent_count, *_weighted_totals(in_module)
        )

    person_totals = modules.grouping().aggregate(
        union_by_name([roster, respondents]),
        count("roster_id").alias("roster_rows"),
        *[min_by(name, "roster_id").alias(name) for name in level_cols],
        array(*map(build_module_totals, _SEX_BY_MODULE)).alias("totals"),
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("respondents", "weight_sum", "literate_sum")
    ]
    file_totals = (
        person_totals.filter(col("roster_rows") > 0)
        .select("survey", *level_cols, inline("totals"))
        .filter(col("respondents") > 0)
        .groupBy("survey", "module", *level_cols)
        .agg(*sum_exprs)
    )
    decoded = modules.read_answers(file_totals, "hl", ["level"])
    level_totals = decoded.groupBy("survey", "module", "level").agg(*sum_exprs)
    total_weight = F.sum("weight_sum").over(Window.partitionBy("survey", "module"))
    return level_totals.select(
        "survey",
        "module",
        "level",
        "respondents",
        (col("literate_sum") / col("weight_sum")).alias("literacy_rate"),
        (col("weight_sum") / total_weight).alias("level_share"),
    )


def _has_interview_age() -> Column:
    return col("age").between(*programme.INTERVIEW_AGES)


def _weighted_totals(condition: Column | None = None) -> list[Column]:
    condition = lit(True) if condition is None else condition
    return [
        sum_if(condition, "weight").alias("weight_sum"),
        sum_if(condition & col("literate"), "weight").alias("literate_sum"),
    ]
