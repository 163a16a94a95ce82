"""Compute survey sample sizes, weights and response rates."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from doorstep import programme
from doorstep.functions.answers import is_valid_weight
from doorstep.functions.totals import sum_if
from doorstep.operators.joins import union_by_name
from doorstep.operators.modules import Modules, has_complete_key
from doorstep.programme import HOUSEHOLD_KEY, PERSON_KEY

RAKING_PASSES = 20

_AREAS = (programme.TOWN, programme.COUNTRYSIDE)
# Sketches keep 2**14 hashes: counts are exact up to that many and within about 1% beyond.
_SKETCH_LG_NOM_ENTRIES = 14
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
_QUANTILE_ACCURACY = 1_000


def women_response_rates(modules: Modules) -> DataFrame:
    """Compute the response rate of eligible women in the roster, with its counts, per survey."""
    eligible = modules.answers(
        "hl", codes=["hl4", "hl6"], where=_is_eligible() & has_complete_key()
    )
    people = modules.grouping(of=("hl", "wm")).aggregate(
        union_by_name(
            [
                eligible.select(*PERSON_KEY, lit(True).alias("eligible")),
                _get_interview_status(modules),
            ]
        ),
        bool_or("eligible").alias("eligible"),
        bool_or("done").alias("done"),
    )
    return (
        people.filter("eligible")
        .groupBy("survey")
        .agg(
            count("*").alias("eligible"),
            count("done").alias("with_record"),
            count_if("done").alias("completed"),
        )
        .withColumn("response_rate", col("completed") / col("eligible"))
    )


def rake_weights(modules: Modules, passes: int = RAKING_PASSES) -> DataFrame:
    """Rake interviewed women's weights to the roster's marginal totals by age group and area.

    Raking applies the same factor to everyone in a cell, so records are pre-aggregated into six
    cells, first per person and then per survey. All passes run on these in a single expression.
    """
    is_valid = _is_eligible() & col("hh6").isin(*_AREAS) & is_valid_weight("hhweight")
    age = col("hl6")
    age_group = when(age < 25, "15-24").when(age < 35, "25-34").otherwise("35-49")
    eligible = modules.answers(
        "hl", codes=["hl4", "hl6", "hh6"], where=is_valid
    ).select(*PERSON_KEY, age_group.alias("age_group"), "hh6", "hhweight")
    person_aggs, cells = [], []
    for i, (ages, area) in enumerate(product(("15-24", "25-34", "35-49"), _AREAS)):
        weight = when(
            (col("age_group") == ages) & (col("hh6") == area), col("hhweight")
        )
        person_aggs += [
            count(weight).alias(f"rows_{i}"),
            F.sum(weight).alias(f"weight_{i}"),
        ]
        initial_weight = sum_if(col("done"), zeroifnull(f"weight_{i}"))
        cell = struct(
            lit(ages).alias("age_group"),
            lit(area).alias("area"),
            sum_if(col("done"), f"rows_{i}").alias("respondents"),
            zeroifnull(F.sum(f"weight_{i}")).alias("target"),
            initial_weight.alias("start"),
            initial_weight.alias("raked_weight"),
        )
        cells.append(cell)

    raked = aggregate(
        lit([True, False] * passes),
        col("cells"),
        lambda acc, by_age: when(by_age, _fit_margin(acc, "age_group")).otherwise(
            _fit_margin(acc, "area")
        ),
    )
    people = modules.grouping(of=("hl", "wm")).aggregate(
        union_by_name([eligible, _get_interview_status(modules)]),
        bool_or("done").alias("done"),
        *person_aggs,
    )
    return (
        people.groupBy("survey")
        .agg(array(cells).alias("cells"))
        .select("survey", inline(raked))
        .filter(col("respondents") > 0)
        .withColumn("factor", col("raked_weight") / col("start"))
        .drop("target", "start")
    )


def approximate_sample_sizes(roster: DataFrame) -> DataFrame:
    """Count records and estimate distinct households and persons per survey.

    The row with a null survey is the grand total. Only sketches are shuffled. Theta sketches
    depend only on the set of keys, not on their order.
    """
    keys = {"households": HOUSEHOLD_KEY, "persons": PERSON_KEY}
    per_survey = roster.groupBy("survey").agg(
        count("*").alias("records"),
        *[_approx_count_distinct(key).alias(name) for name, key in keys.items()],
    )
    # Keys include the survey, so distinct counts are additive across surveys.
    grand_total = per_survey.agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in ("records", *keys)]
    )
    return union_by_name([per_survey, grand_total])


def approximate_weight_quantiles(modules: Modules) -> DataFrame:
    """Estimate quantiles of valid weights per survey and module; null survey means all surveys."""
    weights = modules.stacked().withColumn(
        "weight", coalesce(*programme.WEIGHT_COLUMNS.values())
    )
    quantiles = percentile_approx(
        "weight", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        weights.filter(is_valid_weight("weight"))
        .groupingSets([["survey", "module"], ["module"]], "survey", "module")
        .agg(
            count("*").alias("weights"),
            F.max("weight").alias("max_weight"),
            *[quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)],
        )
    )


def _is_eligible() -> Column:
    return (col("hl4") == programme.FEMALE) & col("hl6").between(
        *programme.INTERVIEW_AGES
    )


def _get_interview_status(modules: Modules) -> DataFrame:
    is_completed = col("result").eqNullSafe(programme.INTERVIEW_COMPLETED)
    women = modules.answers("wm", codes=["result"], where=has_complete_key())
    return women.select(*PERSON_KEY, is_completed.alias("done"))


def _fit_margin(cells: Column, margin: str) -> Column:
    """Scale an array of cells so that the weights of each `margin` group sum to its target."""

    def scale_cell(cell: Column) -> Column:
        margin_cells = F.filter(cells, lambda other: other[margin] == cell[margin])
        target, current = (
            aggregate(margin_cells[name], lit(0.0), lambda acc, x: acc + x)
            for name in ("target", "raked_weight")
        )
        factor = coalesce(try_divide(target, current), lit(1.0))
        return cell.withField("raked_weight", cell["raked_weight"] * factor)

    return transform(cells, scale_cell)


def _approx_count_distinct(key: Sequence[str]) -> Column:
    is_complete = expr(" AND ".join(f"{name} IS NOT NULL" for name in key))
    return theta_sketch_estimate(
        theta_sketch_agg(when(is_complete, xxhash64(*key)), _SKETCH_LG_NOM_ENTRIES)
    )
