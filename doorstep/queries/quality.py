"""Data quality checks on join keys and the consistency of responses across modules."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.models.respondent_linkage import link_respondents
from doorstep.operators import agreement, consistency, person_keys
from doorstep.operators.consistency import (
    EVER_ATTENDED_COMPARISON,
    SCHOOL_LEVEL_COMPARISON,
)
from doorstep.operators.modules import Modules
from doorstep.plans import check
from doorstep.programme import PERSON_KEY
from doorstep.session import materialise, new_folder

_PAIR_ID_COLUMNS = ("woman_record_id", "roster_record_id")


def module_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people in each module combination and the resulting merged rows, per survey."""
    return person_keys.module_overlap(Modules.read(spark, data_dir))


def person_key_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report missing, duplicate and conflicting person keys per survey and module.

    The affected records are written to `output`.
    """
    output = output or new_folder(spark, "person_key_audit")
    return check.audit_person_keys(Modules.read(spark, data_dir), output)


def consistency_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report round 5 women whose school level differs from the roster, with question labels."""
    output = output or new_folder(spark, "consistency_report")
    report_df = check.write_consistency_report(Modules.read(spark, data_dir), output)
    return report_df.drop("woman_file_id", "roster_file_id")


def consistency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each round 5 survey's school levels can be compared, with mismatch counts."""
    modules = Modules.read(spark, data_dir)
    status_df = consistency.get_survey_status(
        modules.variables_of_all_surveys(), SCHOOL_LEVEL_COMPARISON
    )
    return consistency.count_disagreements(modules, SCHOOL_LEVEL_COMPARISON, status_df)


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample five consistency report rows per survey for manual review."""
    modules = Modules.read(spark, data_dir)
    status_df = consistency.get_survey_status(
        modules.codebook.variables, SCHOOL_LEVEL_COMPARISON
    )
    review_cols = [*_PAIR_ID_COLUMNS, "ed4a", "wb4"]
    report_df = consistency.find_disagreements(
        modules, SCHOOL_LEVEL_COMPARISON, status_df
    ).select("survey", *review_cols)
    sample_df = consistency.review_sample(materialise(report_df))
    return sample_df.select("survey", "draw", *review_cols, "disagreements")


def attendance_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find round 5 women whose "ever attended school" response differs from the roster.

    Records are joined on the roster line number HL7.
    """
    modules = Modules.read(spark, data_dir)
    required_variables = {"hl": EVER_ATTENDED_COMPARISON.roster_line}
    status_df = consistency.get_survey_status(
        modules.codebook.variables, EVER_ATTENDED_COMPARISON, required_variables
    )
    disagreements_df = consistency.find_disagreements(
        modules, EVER_ATTENDED_COMPARISON, status_df
    )
    return disagreements_df.select(*_PAIR_ID_COLUMNS, *PERSON_KEY, "ed3", "wb3")


def respondents_with_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each individual interview with sex, age and area from the roster, where available."""
    return consistency.respondents_with_roster(Modules.read(spark, data_dir))


def missing_answer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return round 5 women's records with a missing "ever attended school" response."""
    return consistency.missing_answer_records(Modules.read(spark, data_dir))


def disagreement_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute roster/interview disagreement rates for all rounds, both sexes and both questions."""
    return agreement.disagreement_rates(Modules.read(spark, data_dir))


def level_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chance-corrected agreement on school level and the most frequent mismatch."""
    return agreement.level_agreement(Modules.read(spark, data_dir))


def interviewer_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each survey's top three interviewers by women's disagreement with the roster."""
    return agreement.interviewer_disagreement(Modules.read(spark, data_dir))


def shared_column_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data lost by deduplicating the columns shared by the roster and women's modules."""
    return agreement.shared_column_conflicts(Modules.read(spark, data_dir))


def line_key_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare roster line numbers HL1 and HL7 as join keys to the women's module, per survey."""
    return agreement.compare_line_keys(Modules.read(spark, data_dir))


def respondent_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link women to roster rows by their responses to repair incorrect or missing line numbers."""
    return link_respondents(Modules.read(spark, data_dir))
