"""Identify downloadable surveys that are not yet cited and maintain the download list."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from doorstep.operators import reconciliation
from doorstep.operators.catalogue import count_available_names, available_surveys
from doorstep.operators.countries import CATALOGUE, NOTES, Countries, unmatched_names
from doorstep.operators.download_list import (
    list_changes,
    listed_surveys,
    manifest_surveys,
)
from doorstep.operators.holdings import (
    cited_holdings,
    count_citation_spellings,
    corrected_holdings,
)
from doorstep.operators.numbering import number_rows
from doorstep.session import materialise, run_concurrently, ensure_min_parallelism
from doorstep.sources.csv_files import read_csv, write_csv
from doorstep.sources.listing_pages import extract_links, read_pages
from doorstep.sources.tables import Tables, read_table
from doorstep.stores.batch_tables import KeyedTable

REPORT = "mismatch_report"
UNMATCHED_NAMES = "unmatched_names"
MANIFEST = "download_manifest"
STANDING, CORRECTED = "standing", "corrected"


@dataclass(frozen=True)
class Reconciliation:
    """Inputs and transformations for reconciling the survey catalogue with cited surveys.

    `rule` selects how citations are parsed from notes: `standing` or `corrected`.
    """

    pages: DataFrame
    catalogue: DataFrame
    observations: DataFrame
    countries: Countries
    rule: str = STANDING

    def __post_init__(self) -> None:
        if self.rule not in (STANDING, CORRECTED):
            raise ValueError(f"there is no citation rule {self.rule!r}")

    @classmethod
    def from_tables(cls, tables: Tables) -> Self:
        """Load the inputs from the stored tables."""
        inputs = (tables[name] for name in ("survey_catalogue", "observations"))
        return cls(
            ensure_min_parallelism(tables["saved_pages"]),
            *inputs,
            Countries.from_tables(tables),
        )

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        pages_dir: str,
        catalogue_path: str,
        observations_path: str,
        countries_path: str,
        aliases_path: str,
    ) -> Self:
        """Load the pages from a directory tree and the other inputs from CSV or Parquet files."""
        *inputs, codes_df, aliases_df = run_concurrently(
            spark,
            lambda: read_pages(spark, pages_dir),
            lambda: read_table(spark, catalogue_path, "survey_catalogue"),
            lambda: read_table(spark, observations_path, "observations", only=["note"]),
            lambda: read_table(spark, countries_path, "country_codes"),
            lambda: read_table(spark, aliases_path, "country_aliases"),
        )
        return cls(*inputs, Countries(codes_df, aliases_df))

    def available(self) -> DataFrame:
        """Return downloadable surveys with their links, standard country names and codes."""
        return available_surveys(
            self.catalogue, extract_links(self.pages), self.countries
        )

    def holdings(self) -> DataFrame:
        """Return the cited surveys, parsed with the configured citation rule."""
        if self.rule == CORRECTED:
            corrected_df = corrected_holdings(self.observations, self.countries)
            return materialise(corrected_df.drop("observations"))
        return cited_holdings(self._spellings, self.countries)

    def report(self) -> DataFrame:
        """Return the surveys that are either downloadable or cited, but not both."""
        spark = self.catalogue.sparkSession
        join_inputs = run_concurrently(
            spark, lambda: materialise(self.available()), self.holdings
        )
        return reconciliation.mismatch_report(*join_inputs)

    def unmatched_names(self) -> DataFrame:
        """Return both sources' country names that match no code, before and after correction."""
        name_counts = {
            CATALOGUE: count_available_names(self.catalogue),
            NOTES: self._spellings,
        }
        return unmatched_names(name_counts, self.countries)

    @cached_property
    def _spellings(self) -> DataFrame:
        """Citation spelling counts, checkpointed to avoid rescanning the observations."""
        return materialise(count_citation_spellings(self.observations))


def report_mismatches(inputs: Reconciliation, output: str) -> DataFrame:
    """Write `mismatch_report` and `unmatched_names` as CSV and return the report."""
    report_df = inputs.report()
    written_df, _ = run_concurrently(
        report_df.sparkSession,
        lambda: write_report(report_df, output),
        lambda: write_csv(inputs.unmatched_names(), f"{output}/{UNMATCHED_NAMES}"),
    )
    return written_df


def write_report(report_df: DataFrame, output: str) -> DataFrame:
    """Write `mismatch_report` as sorted CSV with zero-based row numbers and return its rows."""
    numbered_df = number_rows(report_df, reconciliation.REPORT_COLUMNS)
    write_csv(numbered_df, f"{output}/{REPORT}")
    return numbered_df.drop("row_no")


def write_download_manifest(
    spark: SparkSession, report_path: str, output: str, tolerance_years: int = 0
) -> DataFrame:
    """Write `download_manifest` from a mismatch report's CSV files and return the manifest."""
    report_df = read_csv(
        spark, report_path, _build_string_schema(reconciliation.REPORT_COLUMNS)
    )
    manifest_df = reconciliation.download_manifest(report_df, tolerance_years)
    write_csv(manifest_df, f"{output}/{MANIFEST}", byte_order_mark=True)
    return read_manifest(spark, f"{output}/{MANIFEST}")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a manifest written by `write_download_manifest`."""
    return read_csv(
        spark,
        path,
        _build_string_schema([*reconciliation.CATALOGUE_COLUMNS, "filename"]),
    )


def get_download_list_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the download list table, keyed by `survey`. Rows no longer needed are `retired`."""
    schema = "survey string, link string, retired boolean"
    return KeyedTable(spark, f"{output}/download_list", schema, ["survey"])


def merge_download_list(
    manual_df: DataFrame, manifest_df: DataFrame, output: str
) -> DataFrame:
    """Upsert a manifest into the stored list and return each survey's `action` and `link`.

    Surveys in the manually maintained list that are missing from the stored list are added first.
    Rows are never deleted, and only new or changed rows are written.
    """
    table = get_download_list_table(manual_df.sparkSession, output)
    stored_df = table.read()
    new_df = listed_surveys(manual_df).join(stored_df, "survey", "left_anti")
    combined_df = stored_df.unionByName(new_df, allowMissingColumns=True)
    changes_df = materialise(list_changes(combined_df, manifest_surveys(manifest_df)))
    merged_df = changes_df.select(
        "survey", "link", (col("action") == "retired").alias("retired")
    )
    table.upsert(merged_df.subtract(stored_df))
    return changes_df


def _build_string_schema(columns: list[str]) -> str:
    return ", ".join(f"{name} string" for name in columns)
