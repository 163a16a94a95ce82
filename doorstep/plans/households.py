"""Aggregate the three modules into one row per household."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, min_by, when

from doorstep.functions.answers import valid_weight_or_null
from doorstep.functions.surveys import is_in_merged_round
from doorstep.functions.text import recode
from doorstep.operators.grouping import SkewAwarePartitioner
from doorstep.operators.joins import union_by_name
from doorstep.operators.literacy import harmonised_literacy
from doorstep.operators.modules import Modules
from doorstep.operators.people import ROUND_SKIPPED
from doorstep.operators.person_keys import flag_invalid_keys
from doorstep.operators.schooling import AREA_LABELS
from doorstep.programme import HOUSEHOLD_KEY, PERSON_KEY, SCHOOL_AGES, YES
from doorstep.sources.tables import save_table


def write_households(modules: Modules, output: str) -> DataFrame:
    """Write and return `households`; write excluded records to `records_left_out` with a `reason`.

    Each module is deduplicated to its first record per complete person key. The table is clustered
    by survey, so a filter on `survey` skips the other surveys' row groups.
    """
    flagged = flag_invalid_keys(modules)
    reason = when(~is_in_merged_round(), ROUND_SKIPPED).when(
        ~col("is_first"), col("key_fault")
    )
    records = flagged.stacked().select(
        "module", "record_id", *PERSON_KEY, reason.alias("reason")
    )
    save_table(records.dropna(subset="reason"), f"{output}/records_left_out")

    deduplicated = {
        module: df.filter("is_first") for module, df in flagged.records.items()
    }
    partitioner = modules.grouping(HOUSEHOLD_KEY)
    households = aggregate_households(
        replace(flagged, records=deduplicated), partitioner
    )
    return save_table(households.orderBy(*HOUSEHOLD_KEY), f"{output}/households")


def aggregate_households(
    modules: Modules, partitioner: SkewAwarePartitioner | None = None
) -> DataFrame:
    """Compute each household's size, area, weight, and school attendance and literacy counts.

    The modules are unioned rather than joined, so even a very large household is partially
    aggregated before the shuffle. Area and weight are the first valid values by line number.
    """

    def first_non_null_by_line(value: Column) -> Column:
        return min_by(value, when(value.isNotNull(), col("ln")))

    roster = modules.answers("hl", codes=["hh6", "hl6", "in_school"]).select(
        *PERSON_KEY, "hh6", "hl6", "in_school", "hhweight", lit(True).alias("is_member")
    )
    interviews = harmonised_literacy(modules).select(*HOUSEHOLD_KEY, "literate")
    is_child = col("hl6").between(*SCHOOL_AGES)
    area = first_non_null_by_line(when(col("hh6").isin(*AREA_LABELS), col("hh6")))
    return (partitioner or modules.grouping(HOUSEHOLD_KEY)).aggregate(
        union_by_name([roster, interviews]),
        count("is_member").alias("members"),
        recode(area, AREA_LABELS).alias("area"),
        first_non_null_by_line(valid_weight_or_null("hhweight")).alias("weight"),
        count_if(is_child).alias("children"),
        count_if(is_child & (col("in_school") == YES)).alias("children_in_school"),
        count("literate").alias("tested"),
        count_if("literate").alias("readers"),
    )
