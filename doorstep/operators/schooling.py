"""Compute school attendance, pupil flow and adult attainment from the household roster."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, product, try_divide, when

from doorstep.functions.answers import is_valid_weight
from doorstep.functions.text import recode
from doorstep.functions.totals import sum_if
from doorstep.operators.modules import Modules
from doorstep.programme import (
    COUNTRYSIDE,
    FEMALE,
    MALE,
    NO,
    MAX_AGE,
    SCHOOL_AGES,
    TOWN,
    YES,
)

NO_SCHOOLING = "No schooling"
AREA_LABELS = {TOWN: "town", COUNTRYSIDE: "countryside"}

_SEX_LABELS = {MALE: "male", FEMALE: "female"}
# Higher codes stand for "other", "not known" or "no answer".
_LEVEL_CODES, _GRADE_CODES = (0, 6), (0, 96)


def school_attendance_rates(modules: Modules) -> DataFrame:
    """Compute children's weighted school attendance rate per survey, `sex` and `area`.

    Children who never attended school skip the current-year question and count as not attending.
    """
    weight = col("hhweight")
    is_attending = col("in_school") == YES
    is_child = (
        col("hl6").between(*SCHOOL_AGES)
        & col("hl4").isin(*_SEX_LABELS)
        & col("hh6").isin(*AREA_LABELS)
        & is_valid_weight("hhweight")
    )
    is_known = is_attending | (col("in_school") == NO) | (col("ever") == NO)
    variables = ["hl4", "hl6", "hh6", "ever", "in_school"]
    children = modules.answers(
        "hl", codes=variables, where=is_child, tally=True
    ).filter(is_known)
    return children.groupBy(
        "survey",
        recode(col("hl4"), _SEX_LABELS).alias("sex"),
        recode(col("hh6"), AREA_LABELS).alias("area"),
    ).agg(
        F.sum("records").alias("children"),
        F.sum(weight).alias("weight_sum"),
        (sum_if(is_attending, weight) / F.sum(weight)).alias("attendance_rate"),
    )


def pupil_flow_rates(modules: Modules) -> DataFrame:
    """Compute weighted promotion, repetition and leaving rates per survey, `level` and `grade`.

    Level and grade refer to the previous school year. `survival_rate` is the share of a level's
    entrants who would reach the grade at these rates, allowing unlimited repetition. Round 6 did
    not collect grades.
    """
    weight = col("hhweight")
    in_school = col("in_school")

    def is_valid_level_and_grade(level: str, grade: str) -> Column:
        return col(level).between(*_LEVEL_CODES) & col(grade).between(*_GRADE_CODES)

    was_pupil = (col("ed7") == YES) & is_valid_weight("hhweight")
    variables = ["ed7", "ed8a", "ed8b", "in_school", "ed6a", "ed6b"]
    pupils = modules.answers(
        "hl", ["ed8a"], variables, [3, 4, 5], was_pupil, tally=True
    )
    is_promoted = array("ed6a", "ed6b") > array("ed8a_code", "ed8b")
    flow = when(in_school == NO, "leaving").when(
        (in_school == YES) & is_valid_level_and_grade("ed6a", "ed6b"),
        when(is_promoted, "promotion").otherwise("repetition"),
    )
    rates = [
        (sum_if(flow == name, weight) / F.sum(weight)).alias(f"{name}_rate")
        for name in ("promotion", "repetition", "leaving")
    ]
    grades = (
        pupils.filter(is_valid_level_and_grade("ed8a_code", "ed8b") & flow.isNotNull())
        .groupBy("survey", col("ed8a").alias("level"), col("ed8b").alias("grade"))
        .agg(F.sum("records").alias("pupils"), *rates)
    )
    level_window = Window.partitionBy("survey", "level").orderBy("grade")
    lower_grades = level_window.rowsBetween(Window.unboundedPreceding, -1)
    pass_rate = try_divide(
        "promotion_rate", col("promotion_rate") + col("leaving_rate")
    )
    survival_rate = coalesce(product(pass_rate).over(lower_grades), lit(1.0))
    return grades.withColumn("survival_rate", survival_rate)


def adults_by_level(modules: Modules, min_age: int = 25) -> DataFrame:
    """Count the roster's adults and sum their weights per survey and highest school `level`.

    Levels use each source file's labels. Adults who never attended school get `NO_SCHOOLING`;
    unknown levels are null.
    """
    is_adult = col("hl6").between(min_age, MAX_AGE) & is_valid_weight("hhweight")
    adults = modules.answers(
        "hl", ["level"], ["hl6", "ever"], where=is_adult, tally=True
    )
    level = when(col("ever") == NO, NO_SCHOOLING).otherwise(col("level"))
    return adults.groupBy("survey", level.alias("level")).agg(
        F.sum("records").alias("adults"), F.sum("hhweight").alias("weight_sum")
    )


def level_shares(adults: DataFrame) -> DataFrame:
    """Aggregate `adults_by_level` output per survey and level, adding the weighted `share`."""
    levels = adults.groupBy("survey", "level").agg(
        F.sum("adults").alias("adults"), F.sum("weight_sum").alias("weight_sum")
    )
    total_weight = F.sum("weight_sum").over(Window.partitionBy("survey"))
    return levels.withColumn("share", col("weight_sum") / total_weight)
