"""Queries on survey citations in the indicator database and country name resolution."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.operators import catalogue, countries, holdings, reconciliation
from doorstep.operators.countries import Countries
from doorstep.sources.tables import Tables


def note_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw country and period cited in each observation's note."""
    citations_df = holdings.extract_citations(Tables(spark, data_dir)["observations"])
    return citations_df.select("obs_id", "country", "year")


def cited_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct cited surveys, with country codes and periods in catalogue format."""
    tables = Tables(spark, data_dir)
    spelling_counts_df = holdings.count_citation_spellings(tables["observations"])
    return holdings.cited_holdings(spelling_counts_df, Countries.from_tables(tables))


def corrected_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cited surveys and their observation counts using the corrected citation rule."""
    tables = Tables(spark, data_dir)
    return holdings.corrected_holdings(
        tables["observations"], Countries.from_tables(tables)
    )


def citation_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the notes that the `standing` citation rule parses correctly, misparses or misses."""
    return holdings.audit_citation_rule(Tables(spark, data_dir)["observations"])


def survey_citation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return citation counts for each downloadable national survey."""
    tables = Tables(spark, data_dir)
    country_lookup = Countries.from_tables(tables)
    return reconciliation.with_citation_usage(
        catalogue.national_surveys(tables["survey_catalogue"], country_lookup),
        holdings.aggregate_citation_usage(tables["observations"], country_lookup),
    )


def unmatched_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalogue and note country names that match no code, before and after correction."""
    tables = Tables(spark, data_dir)
    name_counts = {
        countries.CATALOGUE: catalogue.count_available_names(
            tables["survey_catalogue"]
        ),
        countries.NOTES: holdings.count_citation_spellings(tables["observations"]),
    }
    return countries.unmatched_names(name_counts, Countries.from_tables(tables))


def alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a standard country name within edit distance 2 for each name still unmatched."""
    country_lookup = Countries.from_tables(Tables(spark, data_dir))
    return countries.suggest_aliases(unmatched_names(spark, data_dir), country_lookup)


def alias_chain_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each alias chain to its final name, reporting cycles and dangling aliases."""
    return countries.resolve_alias_chains(
        Countries.from_tables(Tables(spark, data_dir))
    )
