"""Queries on the download list and its archives. Responses are replayed from `host_responses`."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from doorstep.operators import download_list
from doorstep.operators.countries import Countries
from doorstep.plans import acquire, refresh
from doorstep.plans.reconcile import CORRECTED, Reconciliation
from doorstep.session import new_folder, ensure_min_parallelism
from doorstep.sources.hosts import RecordedHost
from doorstep.sources.tables import Tables

BATCH_SIZE = 25


def link_field_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each download list row's link against its country, round and period."""
    tables = Tables(spark, data_dir)
    return download_list.check_links(
        tables["download_list"], Countries.from_tables(tables)
    )


def manifest_first_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first `BATCH_SIZE` rows of the download list with their survey IDs."""
    return download_list.first_batch(
        Tables(spark, data_dir)["download_list"], BATCH_SIZE
    )


def fetch_archives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Download and store each listed survey's archive, following redirects, and return the log."""
    tables = Tables(spark, data_dir)
    store_dir = output or new_folder(spark, "fetch_archives")
    return acquire.fetch_archives(tables["download_list"], _host(tables), store_dir)


def shared_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each downloaded ZIP's digest and survey count. Duplicates would be merged twice."""
    tables = Tables(spark, data_dir)
    surveys_df = download_list.listed_surveys(tables["download_list"])
    return download_list.shared_archives(surveys_df, _host(tables))


def archive_members(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List each file in the hosted ZIPs and whether it is kept when directories are flattened."""
    responses_df = ensure_min_parallelism(Tables(spark, data_dir)["host_responses"])
    return acquire.inventory_hosted_archives(
        responses_df, output or new_folder(spark, "archive_members")
    )


def acquire_archives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Download, extract and store each listed survey, and return its stored files or failure."""
    tables = Tables(spark, data_dir)
    store_dir = output or new_folder(spark, "acquire_archives")
    inventory_df = acquire.acquire_archives(
        tables["download_list"], _host(tables), store_dir
    )
    return inventory_df.select("survey", "kind", "name", "size_bytes", "sha256")


def archives_to_people(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Download the listed surveys, merge their modules and return each survey's outcome."""
    tables = Tables(spark, data_dir)
    surveys_df = download_list.listed_surveys(tables["download_list"])
    output = output or new_folder(spark, "archives_to_people")
    return refresh.acquire_and_merge_surveys(surveys_df, _host(tables), output).drop(
        "line_no", "link"
    )


def full_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find coverage gaps, download and merge the missing surveys, and return their outcomes."""
    tables = Tables(spark, data_dir)
    output = output or new_folder(spark, "full_refresh")
    outcomes_df = refresh.full_refresh(
        Reconciliation.from_tables(tables), _host(tables), output
    )
    return outcomes_df.select("survey", "link", "outcome", "people")


def steered_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Download and merge only surveys with no corrected citation within a one-year tolerance."""
    tables = Tables(spark, data_dir)
    inputs = replace(Reconciliation.from_tables(tables), rule=CORRECTED)
    output = output or new_folder(spark, "steered_refresh")
    return refresh.selective_refresh(inputs, _host(tables), output, tolerance_years=1)


def _host(tables: Tables) -> RecordedHost:
    return RecordedHost(tables["host_responses"])
