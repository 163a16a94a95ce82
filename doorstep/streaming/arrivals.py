"""Helpers for reading and writing file streams and running streaming queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from doorstep.sources.tables import SCHEMAS


def read_parquet_stream(
    spark: SparkSession, input_dir: str, table_name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream Parquet files recursively from `input_dir`, using the schema of `table_name`."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return reader.schema(SCHEMAS[table_name]).parquet(input_dir)


def parquet_stream_writer(df: DataFrame, path: str) -> DataStreamWriter:
    """Return a Parquet writer for Spark's file sink, which commits each row exactly once."""
    return df.writeStream.format("parquet").option("path", path)


def run_streams(
    writers: dict[str, DataStreamWriter], output_dir: str, every: str | None
) -> None:
    """Run named writers concurrently until all finish. If one fails, stop the rest and raise."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    active_queries = []
    try:
        for name, writer in writers.items():
            writer = writer.option(
                "checkpointLocation", f"{output_dir}/checkpoints/{name}"
            )
            active_queries.append(writer.trigger(**trigger).start())
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
