"""Streaming jobs that track survey citations in the indicator database's observations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    isnull,
    lit,
    pmod,
    struct,
    unix_micros,
)

from doorstep.functions.citations import extract_cited_year
from doorstep.operators import holdings
from doorstep.operators.catalogue import national_surveys
from doorstep.operators.countries import Countries
from doorstep.operators.overlap import join_overlapping
from doorstep.operators.reconciliation import SURVEY_KEY
from doorstep.stores.batch_tables import KeyedTable
from doorstep.streaming.arrivals import run_streams, parquet_stream_writer
from doorstep.streaming.first_arrivals import deduplicate_by_id

_MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000


def holdings_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the output table of `maintain_holdings`."""
    schema = (
        "country string, year string, iso string, observations bigint, "
        "first_loaded timestamp, last_loaded timestamp"
    )
    return KeyedTable(spark, f"{output_dir}/holdings", schema, ["country", "year"])


def maintain_holdings(
    observations: DataFrame,
    countries: Countries,
    output_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Maintain the distinct observation count and first and last load times per cited survey.

    The streaming state is a bitmap of seen ids. Each batch is pre-aggregated by raw country name
    and year before the name lookup, so a heavily cited survey does not skew it.
    """
    table = holdings_table(observations.sparkSession, output_dir)

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        citation_stats = batch_df.groupBy("country", "year").agg(
            count("*").alias("observations"),
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
        )
        agg_funcs = {
            "iso": F.max,
            "observations": F.sum,
            "first_loaded": F.min,
            "last_loaded": F.max,
        }
        table.accumulate(
            holdings.standardise_citations(citation_stats, countries),
            agg_funcs,
            batch_no,
        )

    citations = holdings.extract_citations(observations).select(
        "obs_id", "country", "year", "loaded_at"
    )
    writer = deduplicate_by_id(citations, "obs_id").writeStream.foreachBatch(
        process_batch
    )
    run_streams({"holdings": writer}, output_dir, every)
    return table.read()


def gaps_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the output table of `maintain_open_gaps`."""
    schema = (
        "iso string, round string, year string, "
        "is_open boolean, closed_at timestamp, closed_by bigint"
    )
    return KeyedTable(spark, f"{output_dir}/gaps", schema, SURVEY_KEY)


def maintain_open_gaps(
    observations: DataFrame,
    catalogue: DataFrame,
    countries: Countries,
    output_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Track the earliest observation citing the period of each downloadable national survey.

    The table is initialised from the catalogue with every gap open. Duplicates cannot change a
    minimum, so the stream is stateless.
    """
    table = gaps_table(observations.sparkSession, output_dir)
    if not table.is_started():
        initial_values = {
            "is_open": lit(True),
            "closed_at": lit(None),
            "closed_by": lit(None),
        }
        table.reset(
            national_surveys(catalogue, countries).withColumns(initial_values),
            batch_no=0,
        )

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        arrival_order = struct(
            col("loaded_at").alias("closed_at"), col("obs_id").alias("closed_by")
        )
        earliest_per_citation = batch_df.groupBy("citation").agg(
            F.min(arrival_order).alias("first")
        )
        citations = holdings.standardise_corrected_citations(
            earliest_per_citation, countries
        ).withColumnRenamed("year", "cited")
        closed_gaps = (
            join_overlapping(
                table.read(before=batch_no + 1), "year", citations, "cited"
            )
            .filter(col("is_open") | (col("first") < struct("closed_at", "closed_by")))
            .groupBy(SURVEY_KEY)
            .agg(F.min("first").alias("first"))
        )
        table.upsert(
            closed_gaps.select("*", "first.*", lit(False).alias("is_open")),
            batch_no + 1,
        )

    writer = holdings.extract_corrected_citations(
        observations
    ).writeStream.foreachBatch(process_batch)
    run_streams({"gaps": writer}, output_dir, every)
    return table.read()


def daily_citations_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the output table of `maintain_daily_citations`."""
    schema = "published_day date, observations bigint, citing bigint, late bigint"
    return KeyedTable(spark, f"{output_dir}/daily_citations", schema, ["published_day"])


def maintain_daily_citations(
    observations: DataFrame, output_dir: str, every: str | None = None
) -> DataFrame:
    """Count total, survey-citing and late observations per UTC publication date.

    A row is late if it arrives more than 24 hours after publication; it still updates that date's
    counts. Rows without a publication time are written to `undated_observations`. The only
    streaming state is a bitmap of seen ids; the counts are stored in the table.
    """
    table = daily_citations_table(observations.sparkSession, output_dir)
    count_exprs = {
        "observations": count("*"),
        "citing": count_if("cites"),
        "late": count_if("is_late"),
    }

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        daily_counts = batch_df.groupBy(
            date_from_unix_date("day").alias("published_day")
        )
        daily_counts = daily_counts.agg(
            *(expr.alias(name) for name, expr in count_exprs.items())
        )
        table.accumulate(daily_counts, dict.fromkeys(count_exprs, F.sum), batch_no)

    published_micros = unix_micros("published_at")
    dated = observations.dropna(subset="published_at").select(
        "obs_id",
        ((published_micros - pmod(published_micros, _MICROS_PER_DAY)) / _MICROS_PER_DAY)
        .cast("int")
        .alias("day"),
        extract_cited_year(col("note")).isNotNull().alias("cites"),
        (unix_micros("loaded_at") - published_micros > _MICROS_PER_DAY).alias(
            "is_late"
        ),
    )
    undated = observations.filter(isnull("published_at"))
    writers = {
        "days": deduplicate_by_id(dated, "obs_id").writeStream.foreachBatch(
            process_batch
        ),
        "undated": parquet_stream_writer(
            deduplicate_by_id(undated, "obs_id"), f"{output_dir}/undated_observations"
        ),
    }
    run_streams(writers, output_dir, every)
    return table.read()
