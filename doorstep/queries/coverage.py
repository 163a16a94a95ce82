"""Queries on downloadable surveys and gaps in the database's citation coverage."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.operators import catalogue, reconciliation
from doorstep.operators.countries import Countries
from doorstep.plans import reconcile
from doorstep.plans.reconcile import Reconciliation
from doorstep.queries.citations import cited_holdings, corrected_holdings
from doorstep.session import materialise, new_folder
from doorstep.sources.listing_pages import extract_links
from doorstep.sources.tables import Tables


def available_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return downloadable surveys with their links, standard country names and codes."""
    return _load_inputs(spark, data_dir).available()


def subnational_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return surveys the national-only filter drops: subnational areas and unmatched countries."""
    tables = Tables(spark, data_dir)
    return catalogue.subnational_surveys(
        tables["survey_catalogue"], Countries.from_tables(tables)
    )


def link_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find surveys without a link, links without a survey, and surveys with conflicting links."""
    inputs = _load_inputs(spark, data_dir)
    return catalogue.audit_link_coverage(inputs.catalogue, extract_links(inputs.pages))


def mismatch_report_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated unmatched surveys using corrected citations. Null keys never match."""
    tables = Tables(spark, data_dir)
    surveys_df = catalogue.distinct_available_surveys(
        tables["survey_catalogue"], Countries.from_tables(tables)
    )
    return reconciliation.corrected_mismatch_report(
        surveys_df, corrected_holdings(spark, data_dir)
    )


def download_manifest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the mismatch report and its manifest, and return the national surveys to download."""
    output = output or new_folder(spark, "download_manifest")
    reconcile.write_report(_load_inputs(spark, data_dir).report(), output)
    return reconcile.write_download_manifest(
        spark, f"{output}/{reconcile.REPORT}", output
    )


def near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched report rows that refer to the same survey but differ in period notation."""
    return reconciliation.near_matches(_build_report(spark, data_dir))


def gap_tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the coverage gaps remaining at period-matching tolerances of up to three years."""
    return reconciliation.sweep_tolerance(_build_report(spark, data_dir))


def false_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find manifest surveys that are already cited and do not need to be downloaded."""
    manifest_df = reconciliation.download_manifest(_build_report(spark, data_dir))
    return reconciliation.false_gaps(manifest_df, corrected_holdings(spark, data_dir))


def download_list_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert a new manifest into the stored download list and return each survey's action."""
    return reconcile.merge_download_list(
        Tables(spark, data_dir)["download_list"],
        reconciliation.download_manifest(_build_report(spark, data_dir)),
        output or new_folder(spark, "download_list_merge"),
    )


def coverage_by_region_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listed, downloadable and cited national surveys by region and round, with subtotals."""
    tables = Tables(spark, data_dir)
    return reconciliation.coverage_by_region_and_round(
        tables["survey_catalogue"],
        cited_holdings(spark, data_dir),
        Countries.from_tables(tables),
    )


def period_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each country's period strings by overlapping year ranges."""
    tables = Tables(spark, data_dir)
    return reconciliation.period_groups(
        tables["survey_catalogue"],
        cited_holdings(spark, data_dir),
        Countries.from_tables(tables),
    )


def _load_inputs(spark: SparkSession, data_dir: str) -> Reconciliation:
    return Reconciliation.from_tables(Tables(spark, data_dir))


def _build_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialise(_load_inputs(spark, data_dir).report())
