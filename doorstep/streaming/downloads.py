"""Streaming jobs that ingest saved listing pages and archives from the download site."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, max_by, struct, when

from doorstep.functions.paths import ARCHIVE, DOCUMENTATION, MICRODATA
from doorstep.functions.totals import sum_if
from doorstep.operators.catalogue import LISTING_KEY
from doorstep.sources.listing_pages import extract_links
from doorstep.sources.zip_archives import unpack_archives
from doorstep.stores.batch_tables import KeyedTable
from doorstep.streaming.arrivals import run_streams, parquet_stream_writer

CHUNK_BYTES = 256 << 10


def links_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the output table of `maintain_latest_links`."""
    schema = (
        "year string, country string, round string, link string, page_path string, "
        "first_seen timestamp, last_seen timestamp, sightings bigint"
    )
    return KeyedTable(spark, f"{output_dir}/links", schema, LISTING_KEY)


def maintain_latest_links(
    pages: DataFrame, output_dir: str, every: str | None = None
) -> DataFrame:
    """Maintain each survey's link from the most recently saved page, regardless of arrival order.

    Ties on save time are broken by the greatest page path, then by the smallest link on that page.
    """
    table = links_table(pages.sparkSession, output_dir)

    def get_latest_value(column: str) -> Column:
        return max_by(column, struct("last_seen", "page_path"))

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        links_per_page = batch_df.groupBy(*LISTING_KEY, "page_path").agg(
            F.min("link").alias("link"),
            F.min("saved_at").alias("first_seen"),
            F.max("saved_at").alias("last_seen"),
            count("*").alias("sightings"),
        )
        agg_funcs = {
            "link": get_latest_value,
            "page_path": get_latest_value,
            "first_seen": F.min,
            "last_seen": F.max,
            "sightings": F.sum,
        }
        table.accumulate(links_per_page, agg_funcs, batch_no)

    links = extract_links(pages).dropna(subset=LISTING_KEY)
    run_streams(
        {"links": links.writeStream.foreachBatch(process_batch)}, output_dir, every
    )
    return table.read()


def ingest_archives(
    responses: DataFrame, output_dir: str, every: str | None = None
) -> DataFrame:
    """Unpack HTTP 200 response bodies into `members` and return the ingestion log, one row per URL.

    The output is partitioned by `kind`, with invalid archives quarantined under `kind=bad_archive`.
    Retained members of any size are stored in rows of `CHUNK_BYTES`, numbered by `chunk_no`. Spark's
    file sink commits each row exactly once, and response bodies are never shuffled. The log is
    derived from the output's metadata columns, so the two are always consistent.
    """
    bodies = responses.filter(col("http_status") == 200).select("url", "body")
    members = unpack_archives(bodies, chunk_bytes=CHUNK_BYTES)
    members_path = f"{output_dir}/members"
    run_streams(
        {"members": parquet_stream_writer(members, members_path).partitionBy("kind")},
        output_dir,
        every,
    )
    return build_ingestion_log(
        responses.sparkSession.read.schema(members.schema).parquet(members_path)
    )


def build_ingestion_log(members: DataFrame) -> DataFrame:
    """Report per URL whether the body is a valid ZIP (`sound`) and, if so, its file and byte counts."""
    kind, is_kept = col("kind"), col("kept")
    is_valid_zip = bool_or(kind == ARCHIVE)
    metrics = {
        "microdata_files": count_if(is_kept & (kind == MICRODATA)),
        "documentation_files": count_if(is_kept & (kind == DOCUMENTATION)),
        "overwritten_files": count_if(~is_kept),
        "stored_bytes": sum_if(is_kept, "size_bytes"),
    }
    return (
        members.filter(col("chunk_no") == 0)
        .groupBy("url")
        .agg(
            is_valid_zip.alias("sound"),
            *[when(is_valid_zip, expr).alias(name) for name, expr in metrics.items()],
        )
    )
