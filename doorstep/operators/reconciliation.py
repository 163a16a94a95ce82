"""Reconcile downloadable surveys with cited surveys and identify coverage gaps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)

from doorstep.functions.surveys import survey_id
from doorstep.operators.catalogue import is_available
from doorstep.operators.countries import CATALOGUE, Countries
from doorstep.operators.joins import join_null_safe, union_by_name
from doorstep.operators.overlap import (
    first_period_within,
    join_overlapping,
    with_period_groups,
    with_years_apart,
)
from doorstep.session import materialise

MATCH_KEY = ["iso", "year"]
SURVEY_KEY = ["iso", "round", "year"]
CATALOGUE_COLUMNS = (
    "iso round region country_x year status reports datasets link".split()
)
REPORT_COLUMNS = [*CATALOGUE_COLUMNS, "country_y"]
CITED = "cited"
NEARLY_CITED = "nearly_cited"
MISSING = "missing"


def mismatch_report(available: DataFrame, holdings: DataFrame) -> DataFrame:
    """Return surveys found only in the catalogue (`country_x`) or only in citations (`country_y`).

    The joins are null-safe, so one citation with a null country code matches every survey of that
    period with a null code. An outer join would fan out heavily on those keys, so each side is
    anti-joined to the other's distinct keys instead. A matched pair is reported only when the
    catalogue row has no country name.
    """
    listed = available.withColumnRenamed("country", "country_x")
    cited = holdings.withColumnRenamed("country", "country_y")
    mismatches = [
        join_null_safe(
            listed, cited.select(MATCH_KEY).distinct(), MATCH_KEY, "left_anti"
        ),
        join_null_safe(
            cited, listed.select(MATCH_KEY).distinct(), MATCH_KEY, "left_anti"
        ),
        join_null_safe(listed.filter(isnull("country_x")), cited, MATCH_KEY, "inner"),
    ]
    return union_by_name(mismatches).select(REPORT_COLUMNS)


def corrected_mismatch_report(surveys: DataFrame, holdings: DataFrame) -> DataFrame:
    """Return surveys found on only one `side`. Null country codes and periods never match."""
    cited = materialise(holdings.select("country", "year", "iso"))
    sides = {"catalogue_only": (surveys, cited), "cited_only": (cited, surveys)}
    return union_by_name(
        left.join(right.select(MATCH_KEY), MATCH_KEY, "left_anti").withColumn(
            "side", lit(side)
        )
        for side, (left, right) in sides.items()
    ).select("side", "country", "round", "year", "iso")


def download_manifest(report: DataFrame, tolerance_years: int = 0) -> DataFrame:
    """Return the national surveys to download, each with its survey id as `filename`.

    A survey is excluded if its country has an unmatched citation whose period overlaps its own
    or is within `tolerance_years` of it, as both are taken to refer to the same survey.
    """
    candidates = with_years_apart(
        _filter_uncited_national(report), _filter_cited_only(report)
    )
    gaps = candidates.filter(
        isnull("years_apart") | (col("years_apart") > tolerance_years)
    )
    return gaps.select(*CATALOGUE_COLUMNS, survey_id().alias("filename"))


def classify_surveys(
    available: DataFrame, holdings: DataFrame, tolerance_years: int
) -> DataFrame:
    """Return each downloadable national `survey` with its minimum `link` and a `decision`.

    The decision is `cited` if a citation matches the period exactly, `nearly_cited` if a citation
    that matches no downloadable survey is within `tolerance_years`, and `missing` otherwise.
    `cited_year` is the minimum cited period that supports the decision.
    """
    cited = holdings.select(MATCH_KEY).dropna().distinct()
    surveys = available.dropna(subset=SURVEY_KEY).select(
        *MATCH_KEY, "link", survey_id()
    )
    surveys = surveys.toDF(*MATCH_KEY, "link", "survey")
    unmatched = cited.join(available, MATCH_KEY, "left_anti")
    exact = cited.withColumn("exact", col("year"))
    near = first_period_within(
        surveys.select(MATCH_KEY).distinct(), unmatched, tolerance_years
    )
    decision = (
        when(F.count("exact") > 0, CITED)
        .when(F.count("near") > 0, NEARLY_CITED)
        .otherwise(MISSING)
    )
    return (
        surveys.join(exact, MATCH_KEY, "left")
        .join(near, MATCH_KEY, "left")
        .groupBy("survey")
        .agg(
            F.min("link").alias("link"),
            decision.alias("decision"),
            coalesce(F.min("exact"), F.min("near")).alias("cited_year"),
        )
    )


def near_matches(report: DataFrame) -> DataFrame:
    """Join unmatched catalogue rows to unmatched citations by country and overlapping period."""
    listed = _filter_uncited_national(report).select(
        "iso", "round", col("year").alias("catalogue_year")
    )
    cited = _filter_cited_only(report).select("iso", col("year").alias("cited_year"))
    return join_overlapping(
        listed.distinct(), "catalogue_year", cited.distinct(), "cited_year"
    )


def sweep_tolerance(
    report: DataFrame, tolerances: Sequence[int] = (0, 1, 2, 3)
) -> DataFrame:
    """Count surveys `explained` by a nearby citation, and the remaining `gaps`, per tolerance."""
    candidates = _filter_uncited_national(report).select(SURVEY_KEY).distinct()
    with_distances = with_years_apart(candidates, _filter_cited_only(report))
    # A placeholder with a null code ensures a row per tolerance without affecting the counts.
    placeholder = report.sparkSession.range(1).select(
        lit(None).cast("string").alias("iso")
    )
    is_explained = (col("years_apart") <= col("tolerance_years")).eqNullSafe(True)
    country_with_gap = when(~is_explained, col("iso"))
    return (
        union_by_name([with_distances, placeholder])
        .withColumn("tolerance_years", explode(lit(list(tolerances))))
        .groupBy("tolerance_years")
        .agg(
            count_if(is_explained).alias("explained"),
            F.count(country_with_gap).alias("gaps"),
            count_distinct(country_with_gap).alias("countries"),
        )
    )


def false_gaps(manifest: DataFrame, corrected_holdings: DataFrame) -> DataFrame:
    """Return the manifest's false positives: surveys that are cited under the corrected rule."""
    cited = corrected_holdings.select(
        "iso", col("year").alias("cited_year"), "observations"
    )
    return (
        join_overlapping(
            manifest.select(SURVEY_KEY).distinct(), "year", cited, "cited_year"
        )
        .groupBy(SURVEY_KEY)
        .agg(
            F.count("*").alias("cited_periods"),
            F.sum("observations").alias("observations"),
            bool_or(col("year") == col("cited_year")).alias("exact_period"),
        )
    )


def with_citation_usage(surveys: DataFrame, usage: DataFrame) -> DataFrame:
    """Add citation usage metrics to each survey, with zero counts if it is never cited."""
    joined = surveys.join(usage, MATCH_KEY, "left").fillna(
        0, ["observations", "indicators"]
    )
    return joined.select(*SURVEY_KEY, "observations", "indicators", "last_published")


def coverage_by_region_and_round(
    catalogue: DataFrame, holdings: DataFrame, countries: Countries
) -> DataFrame:
    """Count listed, available and cited national surveys; a null region or round is a subtotal."""
    surveys = (
        countries.standardise(catalogue, CATALOGUE)
        .dropna(subset=["region", *SURVEY_KEY])
        .groupBy("region", *SURVEY_KEY)
        .agg(bool_or(is_available()).alias("is_available"))
    )
    cited = holdings.select(*MATCH_KEY, lit(True).alias("is_cited")).distinct()
    counts = {
        "listed": F.count("*"),
        "available": count_if("is_available"),
        "cited": count_if(col("is_available") & col("is_cited")),
    }
    cube = surveys.join(cited, MATCH_KEY, "left").cube(col("region"), col("round"))
    # A cube over empty input has no grand total row, so add a row of zeros.
    zero_row = catalogue.sparkSession.range(1).select(
        [lit(0).alias(name) for name in counts]
    )
    return (
        union_by_name(
            [cube.agg(*(count.alias(name) for name, count in counts.items())), zero_row]
        )
        .groupBy("region", "round")
        .agg(*(F.sum(name).alias(name) for name in counts))
        .withColumn("cited_share", try_divide("cited", "available"))
    )


def period_groups(
    catalogue: DataFrame, holdings: DataFrame, countries: Countries
) -> DataFrame:
    """Group each country's listed and cited periods by overlapping years."""
    sources = {True: countries.standardise(catalogue, CATALOGUE), False: holdings}
    periods = (
        union_by_name(
            df.select(*MATCH_KEY, lit(listed).alias("listed"))
            for listed, df in sources.items()
        )
        .dropna()
        .groupBy(MATCH_KEY)
        .agg(
            F.max("listed").alias("in_catalogue"), (~F.min("listed")).alias("in_notes")
        )
    )
    return with_period_groups(materialise(periods))


def _filter_uncited_national(report: DataFrame) -> DataFrame:
    """Return uncited national surveys. Rows without a country code are treated as subnational."""
    return report.filter(isnull("country_y") & isnotnull("iso"))


def _filter_cited_only(report: DataFrame) -> DataFrame:
    return report.filter(isnull("country_x"))
