"""Survey catalogue operations: dataset availability, download links and data quality checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    regexp_extract,
    struct,
    when,
)

from doorstep.functions.periods import is_valid_period
from doorstep.operators.countries import CATALOGUE, Countries
from doorstep.operators.joins import (
    find_hot_keys,
    salted_join,
    join_null_safe,
    union_by_name,
)
from doorstep.programme import programme_name
from doorstep.session import materialise

# Links use the catalogue's spelling of each country, so this join key uses the raw name.
LISTING_KEY = ("year", "country", "round")


def is_available() -> Column:
    """True for catalogue rows whose datasets can be downloaded."""
    return col("datasets") == "Available"


def available_surveys(
    catalogue: DataFrame, links: DataFrame, countries: Countries
) -> DataFrame:
    """Left join available surveys to their links, standardise country names and add `iso`."""
    sides = {
        "row_id": catalogue.filter(is_available()),
        "link_id": links.select(*LISTING_KEY, "link"),
    }
    sides = {
        id_col: materialise(df.withColumn(id_col, monotonically_increasing_id()))
        for id_col, df in sides.items()
    }
    hot_keys = find_hot_keys(list(sides.values()), LISTING_KEY)
    joined = salted_join(sides, LISTING_KEY, "left", hot_keys)
    return countries.standardise(joined, CATALOGUE).select(
        "iso", *catalogue.columns, "link"
    )


def count_available_names(catalogue: DataFrame) -> DataFrame:
    """Count available catalogue rows per raw `country` name, as `row_count`."""
    return (
        catalogue.filter(is_available())
        .groupBy("country")
        .agg(count("*").alias("row_count"))
    )


def distinct_available_surveys(catalogue: DataFrame, countries: Countries) -> DataFrame:
    """Return deduplicated available surveys: standardised `country`, `round`, `year` and `iso`."""
    available = catalogue.filter(is_available()).select("country", "round", "year")
    return countries.standardise(available, CATALOGUE).distinct()


def national_surveys(catalogue: DataFrame, countries: Countries) -> DataFrame:
    """Return `iso`, `round` and `year` for available surveys whose country has an ISO code."""
    surveys = distinct_available_surveys(catalogue, countries)
    return surveys.dropna(subset="iso").select("iso", "round", "year")


def subnational_surveys(catalogue: DataFrame, countries: Countries) -> DataFrame:
    """Count available surveys per name with no ISO code, parsing `Parent (Area)` where it matches."""
    survey_counts = (
        catalogue.filter(is_available() & isnotnull("country"))
        .groupBy("country")
        .agg(count_distinct(struct("round", "year")).alias("surveys"))
    )
    unmatched = countries.with_code_of_raw_name(survey_counts, "country", "iso").filter(
        isnull("iso")
    )
    pattern = r"(?s)^(.*) \((.*)\)\z"
    parent, area = (
        when(col("country").rlike(pattern), regexp_extract("country", pattern, group))
        for group in (1, 2)
    )
    parsed = unmatched.withColumns({"parent": parent, "area": area})
    with_parent_iso = countries.with_code_of_raw_name(parsed, "parent", "parent_iso")
    return with_parent_iso.select("country", "area", "parent_iso", "surveys")


def audit_link_coverage(catalogue: DataFrame, links: DataFrame) -> DataFrame:
    """Reconcile each survey's catalogue rows with its links and report the result as `finding`."""
    listings = catalogue.select(
        *LISTING_KEY, is_available().eqNullSafe(True).alias("available")
    )
    finding = (
        when(col("catalogue_rows") == 0, "not_in_catalogue")
        .when(col("available_rows") == 0, "not_marked_available")
        .when(col("link_rows") == 0, "no_link")
        .when(col("distinct_links") > 1, "several_links")
        .otherwise("ok")
    )
    return (
        union_by_name([listings, links.select(*LISTING_KEY, "link")])
        .groupBy(*LISTING_KEY)
        .agg(
            count("available").alias("catalogue_rows"),
            count_if("available").alias("available_rows"),
            count("link").alias("link_rows"),
            count_distinct("link").alias("distinct_links"),
        )
        .filter((col("available_rows") > 0) | (col("link_rows") > 0))
        .withColumn("finding", finding)
    )


def flag_problems(catalogue: DataFrame) -> DataFrame:
    """Add `problem`: the first validation error that would break a row's reconciliation, or null."""
    duplicate_keys = catalogue.groupBy(*LISTING_KEY).count().filter(col("count") > 1)
    problem = (
        when(isnull("round") | isnull("country") | isnull("year"), "missing_key")
        .when(~col("round").rlike(rf"^{programme_name()}\d\z"), "bad_round")
        .when(~is_valid_period(col("year")), "bad_period")
        .when(isnotnull("count"), "repeated_key")
    )
    joined = join_null_safe(catalogue, duplicate_keys, LISTING_KEY, "left")
    return joined.select(*catalogue.columns, problem.alias("problem"))
