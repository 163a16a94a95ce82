"""Publish literacy figures from loaded surveys to the indicator database to fill coverage gaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    explode,
    get,
    isnull,
    lit,
    min_by,
    now,
    size,
    split,
    when,
)

from doorstep.functions.periods import is_valid_period
from doorstep.functions.text import recode
from doorstep.functions.totals import sum_if
from doorstep.operators.countries import Countries
from doorstep.operators.holdings import corrected_holdings
from doorstep.operators.joins import broadcast_if_small, join_null_safe
from doorstep.operators.literacy import harmonised_literacy
from doorstep.operators.modules import Modules, has_complete_key
from doorstep.operators.numbering import number_rows
from doorstep.operators.overlap import with_years_apart
from doorstep.programme import COUNTRYSIDE, PERSON_KEY, TOWN, programme_name
from doorstep.session import materialise
from doorstep.sources.csv_files import write_csv
from doorstep.sources.tables import SCHEMAS
from doorstep.stores.batch_tables import AppendTable

INDICATOR = "READ.ADULT."

_SEX_GROUPS = {"wm": "F", "mn": "M"}
_AREA_GROUPS = {TOWN: "TOWN", COUNTRYSIDE: "RURAL"}
# New ids continue from the maximum id below this bound, so an outlier cannot cause an overflow.
_GENERATED_ID_OFFSET = 1 << 62


def indicator_database(spark: SparkSession, output: str) -> AppendTable:
    """Return the table `load_observations` writes, with a `survey` column for published figures."""
    return AppendTable(
        spark, f"{output}/observations", f"{SCHEMAS['observations']}, survey string"
    )


def publish_literacy_figures(
    modules: Modules, countries: Countries, output: str
) -> DataFrame:
    """Append and return figures for each survey not yet cited in the database under `output`.

    Each figure's note cites its survey. Figures are committed atomically in one batch, and a survey
    is never published twice. Skipped surveys are written to `surveys_left_out` with a `reason`.
    """
    database = indicator_database(countries.codes.sparkSession, output)
    existing = database.read()
    surveys = materialise(_check_survey_eligibility(modules, countries, existing))
    eligible = broadcast_if_small(
        surveys.filter(isnull("reason")).select("survey", "note")
    )

    max_id = (
        existing.filter(col("obs_id") < _GENERATED_ID_OFFSET)
        .agg(F.max("obs_id"))
        .first()[0]
        or 0
    )
    numbered = number_rows(
        _compute_literacy_figures(modules, eligible), ["survey", "indicator_code"]
    )
    figures = numbered.withColumn("obs_id", col("row_no") + max_id + 1)
    unpublished = surveys.join(figures, "survey", "left_anti").select(
        "survey", "reason"
    )
    write_csv(unpublished.fillna("no_respondents"), f"{output}/surveys_left_out")
    database.append(figures.withColumns({"published_at": now(), "loaded_at": now()}))
    return figures.select(
        "survey", "indicator_code", "obs_id", "obs_value", "respondents", "note"
    )


def _check_survey_eligibility(
    modules: Modules, countries: Countries, existing: DataFrame
) -> DataFrame:
    """Return each loaded survey with its citation `note` and exclusion `reason`, if any."""
    parts = split("survey", "_")
    surveys = modules.stacked().select("survey").distinct()
    surveys = surveys.withColumns({"iso": parts[0], "year": get(parts, 2)})
    published = (
        existing.select("survey", lit(True).alias("is_published")).dropna().distinct()
    )
    reason = (
        when(size(parts) != 3, "malformed_id")
        .when(isnull("country_id"), "unknown_country")
        .when(~is_valid_period(col("year")), "invalid_period")
        .when(col("is_published"), "already_published")
        .when(col("years_apart") == 0, "already_cited")
    )
    note = concat("country_name_en", lit(f" {programme_name()} "), "year", lit("."))
    return (
        with_years_apart(surveys, corrected_holdings(existing, countries))
        .join(countries.codes, col("iso") == col("country_id"), "left")
        .join(published, "survey", "left")
        .select("survey", note.alias("note"), reason.alias("reason"))
    )


def _compute_literacy_figures(modules: Modules, surveys: DataFrame) -> DataFrame:
    """Compute each survey's weighted literacy rate (%) overall, by sex and by roster area."""
    respondents = harmonised_literacy(modules).dropna(
        subset=["age", "literate", "weight"]
    )
    roster = modules.answers("hl", codes=["hh6"], where=has_complete_key())
    areas = (
        roster.join(surveys, "survey", "left_semi")
        .groupBy(*PERSON_KEY)
        .agg(min_by("hh6", "record_id").alias("area"))
    )
    groups = array(
        lit("ALL"),
        recode(col("module"), _SEX_GROUPS),
        recode(col("area"), _AREA_GROUPS),
    )
    return (
        join_null_safe(respondents.join(surveys, "survey"), areas, PERSON_KEY, "left")
        .withColumn("group", explode(array_compact(groups)))
        .groupBy(
            "survey", concat(lit(INDICATOR), "group").alias("indicator_code"), "note"
        )
        .agg(
            (100 * sum_if(col("literate"), "weight") / F.sum("weight")).alias(
                "obs_value"
            ),
            count("*").alias("respondents"),
        )
    )
