"""Queries on literacy and schooling estimates and their underlying samples and weights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from doorstep.models.label_harmonisation import (
    harmonise_labels,
    map_labels_to_categories,
)
from doorstep.models.literacy_regression import fit_per_survey
from doorstep.operators import literacy, samples, schooling
from doorstep.operators.countries import Countries
from doorstep.operators.modules import Modules
from doorstep.plans import publish
from doorstep.plans.impute import impute_literacy
from doorstep.session import new_folder
from doorstep.sources.tables import Tables


def harmonised_literacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map women's and men's literacy and schooling responses from all rounds to a common schema."""
    return literacy.harmonised_literacy(Modules.read(spark, data_dir))


def literacy_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted literacy rates per survey by sex and age group, with totals."""
    return literacy.literacy_rates(Modules.read(spark, data_dir))


def literacy_standard_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each survey's literacy rate and standard error, accounting for cluster sampling."""
    return literacy.literacy_standard_errors(Modules.read(spark, data_dir))


def literacy_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare women's literacy rates between consecutive surveys of each country."""
    rates_df = literacy.literacy_rates(Modules.read(spark, data_dir), of=["wm"])
    country_codes_df = Tables(spark, data_dir)["country_codes"]
    return literacy.literacy_trends(rates_df, country_codes_df)


def literacy_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tested literacy by the school level recorded in the household roster."""
    return literacy.literacy_by_level(Modules.read(spark, data_dir))


def literacy_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model the odds of literacy as a function of age, sex and schooling for each survey."""
    return fit_per_survey(
        literacy.literacy_by_background(Modules.read(spark, data_dir))
    )


def literacy_imputation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a model, and return each respondent's probability of being literate."""
    output = output or new_folder(spark, "literacy_imputation")
    return impute_literacy(Modules.read(spark, data_dir), output)


def school_attendance_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted school attendance rates for ages 6 to 17 by survey, sex and area."""
    return schooling.school_attendance_rates(Modules.read(spark, data_dir))


def pooled_school_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shares of adults aged 25+ by highest school level, harmonised across languages."""
    modules = Modules.read(spark, data_dir)
    categories = harmonise_labels(modules.codebook)
    pooled_df = map_labels_to_categories(
        schooling.adults_by_level(modules), "level", categories
    )
    return schooling.level_shares(pooled_df)


def women_response_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many eligible women in the roster have a record and a completed interview."""
    return samples.women_response_rates(Modules.read(spark, data_dir))


def weight_raking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raking factors by age group and area to adjust women's weights for non-response."""
    return samples.rake_weights(Modules.read(spark, data_dir))


def approx_sample_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct household and person counts, per survey and overall."""
    return samples.approximate_sample_sizes(Modules.read(spark, data_dir).records["hl"])


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate sampling weight quantiles per survey and module to detect outliers."""
    return samples.approximate_weight_quantiles(Modules.read(spark, data_dir))


def pupil_flow_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pupil promotion, repetition, dropout and survival rates by grade."""
    return schooling.pupil_flow_rates(Modules.read(spark, data_dir))


def publish_literacy_figures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish literacy estimates for uncited surveys to a copy of the database and return them."""
    tables = Tables(spark, data_dir)
    output = output or new_folder(spark, "indicator_database")
    database = publish.indicator_database(spark, output)
    if not database.is_started():
        database.append(tables["observations"].withColumn("survey", lit(None)))
    countries = Countries.from_tables(tables)
    return publish.publish_literacy_figures(
        Modules.read(spark, data_dir), countries, output
    )
