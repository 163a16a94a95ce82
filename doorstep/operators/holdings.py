"""Identify holdings: the surveys that the indicator database already cites in its notes.

The database is the large side of the join and can be heavily skewed towards a single note, so
observations are always aggregated to counts per spelling before any name lookup.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lit,
    regexp_extract_all,
    when,
)

from doorstep.functions import citations
from doorstep.functions.periods import expand_short_end, is_valid_period
from doorstep.operators.countries import NOTES, Countries
from doorstep.programme import programme_name


def extract_citations(observations: DataFrame) -> DataFrame:
    """Filter to rows matching the legacy citation rule and add the raw `country` and `year`."""
    # Exploding the single match filters and extracts in one regex pass over the note.
    matches = regexp_extract_all("note", lit(citations.legacy_citation_pattern()), 1)
    return (
        observations.withColumn("citation", explode(matches))
        .withColumns(citations.parse_legacy_citation(col("citation")))
        .dropna(subset="year")
        .drop("citation")
    )


def extract_corrected_citations(observations: DataFrame) -> DataFrame:
    """Filter to rows matching the corrected citation rule and add the match as `citation`."""
    matches = regexp_extract_all("note", lit(citations.corrected_citation_pattern()), 0)
    return observations.withColumn("citation", explode(matches))


def standardise_corrected_citations(df: DataFrame, countries: Countries) -> DataFrame:
    """Replace `citation` with the standard `country`, its `iso` and the catalogue-format `year`."""
    fields = citations.parse_corrected_citation(col("citation"))
    return countries.standardise(df.withColumns(fields).drop("citation"), NOTES)


def standardise_citations(df: DataFrame, countries: Countries) -> DataFrame:
    """Standardise the cited `country`, add its `iso` and expand `year` using the legacy rule."""
    return countries.standardise(df, NOTES).withColumn(
        "year", expand_short_end(col("year"))
    )


def count_citation_spellings(observations: DataFrame) -> DataFrame:
    """Return the `row_count` for each `country` and `year` as written in the notes."""
    by_spelling = extract_citations(observations).groupBy("country", "year")
    return by_spelling.agg(count("*").alias("row_count"))


def cited_holdings(spellings: DataFrame, countries: Countries) -> DataFrame:
    """Return the distinct cited surveys. Two spellings of one period produce duplicate rows."""
    surveys = (
        countries.standardise(spellings, NOTES)
        .select("year", "country", "iso")
        .distinct()
    )
    return surveys.withColumn("year", expand_short_end(col("year")))


def corrected_holdings(observations: DataFrame, countries: Countries) -> DataFrame:
    """Count distinct `observations` for each survey cited under the corrected rule."""
    # Rows sharing an obs_id are duplicates, so distinct counts per spelling are additive.
    spelling_counts = (
        extract_corrected_citations(observations)
        .groupBy("citation")
        .agg(count_distinct("obs_id").alias("observations"))
    )
    by_survey = standardise_corrected_citations(spelling_counts, countries).groupBy(
        "country", "year", "iso"
    )
    return by_survey.agg(F.sum("observations").alias("observations"))


def aggregate_citation_usage(
    observations: DataFrame, countries: Countries
) -> DataFrame:
    """Count distinct `observations` and `indicators` per `iso` and `year`, with `last_published`."""
    by_indicator = (
        extract_citations(observations)
        .groupBy("country", "year", "indicator_code")
        .agg(
            count_distinct("obs_id").alias("observations"),
            F.max("published_at").alias("last_published"),
        )
    )
    return (
        standardise_citations(by_indicator, countries)
        .groupBy("iso", "year")
        .agg(
            F.sum("observations").alias("observations"),
            count_distinct("indicator_code").alias("indicators"),
            F.max("last_published").alias("last_published"),
        )
    )


def audit_citation_rule(observations: DataFrame) -> DataFrame:
    """Count notes by legacy rule outcome: empty, cited, invalid period, missed or other source."""
    note, year = col("note"), col("year")
    outcome = (
        when(note.isNull() | (note == ""), "empty")
        .when(is_valid_period(expand_short_end(year)), "cited")
        .when(year.isNotNull(), "odd_period")
        .when(note.rlike(f"(?i){programme_name()}"), "missed")
        .otherwise("other_source")
    )
    return (
        observations.groupBy("note")
        .count()
        .withColumn("year", citations.extract_cited_year(note))
        .groupBy(outcome.alias("outcome"))
        .agg(
            F.sum("count").alias("row_count"),
            count("note").alias("distinct_notes"),
            F.min("note").alias("example"),
        )
    )
