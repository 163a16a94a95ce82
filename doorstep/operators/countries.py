"""Standardise country names, look up their codes and audit unmatched names.

Names are matched exactly. The code and alias tables are joined as stored, so Spark knows their
size and broadcasts them only while they are small.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from doorstep.operators.chains import follow_chains
from doorstep.operators.joins import union_by_name
from doorstep.operators.similar_names import fuzzy_join
from doorstep.session import materialise
from doorstep.sources.tables import Tables

CATALOGUE, NOTES = "catalogue", "notes"


@dataclass(frozen=True)
class Countries:
    """Lookup tables of country codes and manually maintained aliases for other sources' names.

    `codes` has `country_id` and `country_name_en`. `aliases` has `raw_name`, `canonical` and
    `origin`, the source that the alias applies to (`catalogue` or `notes`).
    """

    codes: DataFrame
    aliases: DataFrame

    @classmethod
    def from_tables(cls, tables: Tables) -> Self:
        """Create an instance from the `country_codes` and `country_aliases` tables."""
        return cls(tables["country_codes"], tables["country_aliases"])

    def rename(
        self, df: DataFrame, origin: str, name_col: str = "country"
    ) -> DataFrame:
        """Replace exact alias matches in `name_col` with canonical names, non-recursively."""
        origin_aliases = self.aliases.filter(col("origin") == origin).select(
            col("raw_name").alias(name_col), "canonical"
        )
        joined = df.join(origin_aliases, name_col, "left")
        return joined.withColumn(name_col, coalesce("canonical", name_col)).select(
            df.columns
        )

    def with_code(
        self, df: DataFrame, name_col: str = "country", code_col: str = "iso"
    ) -> DataFrame:
        """Add the country code for `name_col`, or null if unmatched. Aliases are not applied."""
        codes = self.codes.select(
            col("country_name_en").alias(name_col), col("country_id").alias(code_col)
        )
        return df.join(codes, name_col, "left").select(*df.columns, code_col)

    def standardise(self, df: DataFrame, origin: str) -> DataFrame:
        """Apply aliases to `country` and add its code as `iso`."""
        return self.with_code(self.rename(df, origin))

    def with_code_of_raw_name(
        self, df: DataFrame, name_col: str, code_col: str
    ) -> DataFrame:
        """Add the country code using the catalogue aliases, leaving `name_col` unchanged."""
        corrected = self.rename(
            df.withColumn("corrected", col(name_col)), CATALOGUE, "corrected"
        )
        return self.with_code(corrected, "corrected", code_col).drop("corrected")


def unmatched_names(
    name_counts: dict[str, DataFrame], countries: Countries
) -> DataFrame:
    """Return names with no code `before` and `after` applying aliases, with their `row_count`.

    `name_counts` maps each origin to a DataFrame of `country` and `row_count`.
    """
    names_by_stage = union_by_name(
        names.select(
            lit(origin).alias("origin"),
            lit(stage).alias("stage"),
            "country",
            "row_count",
        )
        for origin, raw in name_counts.items()
        for stage, names in (("before", raw), ("after", countries.rename(raw, origin)))
    )
    standard_names = countries.codes.select(col("country_name_en").alias("country"))
    return (
        names_by_stage.groupBy("origin", "stage", "country")
        .agg(F.sum("row_count").alias("row_count"))
        .join(standard_names, "country", "left_anti")
        .select("origin", "stage", "country", "row_count")
    )


def suggest_aliases(
    unmatched: DataFrame, countries: Countries, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest standard name within `max_distance` for names that no alias resolves."""
    names = materialise(
        unmatched.filter(col("stage") == "after").select("origin", "country").dropna()
    )
    candidates = fuzzy_join(
        names.select("country").distinct(),
        countries.codes.select(col("country_name_en").alias("suggestion")),
        max_distance,
    )
    best_matches = candidates.groupBy("country").agg(
        F.min(struct("distance", "suggestion")).alias("best"),
        count("*").alias("candidates"),
    )
    suggestions = countries.with_code(
        best_matches.select("country", "best.*", "candidates"), "suggestion"
    )
    return names.join(suggestions, "country", "left").select(
        "origin",
        "country",
        "suggestion",
        "iso",
        "distance",
        zeroifnull("candidates").alias("candidates"),
    )


def resolve_alias_chains(countries: Countries) -> DataFrame:
    """Resolve each alias to its final name; `state` is `resolved`, `no_code` or `loop`."""
    edges = countries.aliases.withColumnsRenamed(
        {"raw_name": "start", "canonical": "next"}
    )
    chains = follow_chains(edges, scope=["origin"]).withColumnsRenamed(
        {"start": "raw_name", "end": "final_name"}
    )
    state = (
        when(isnull("hops"), "loop")
        .when(isnull("iso"), "no_code")
        .otherwise("resolved")
    )
    return countries.with_code(chains, "final_name").withColumn("state", state)
