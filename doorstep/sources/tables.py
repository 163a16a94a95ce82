"""Schemas and readers for the input tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from doorstep.sources.csv_files import read_csv, read_header
from doorstep.sources.file_tree import check_safe_to_overwrite


def _records(line_columns: str, answer_columns: str) -> str:
    keys = [f"{name} bigint" for name in ("hh1", "hh2", *line_columns.split())]
    answers = [f"{name} double" for name in answer_columns.split()]
    return ", ".join(
        ["record_id bigint", "file_id bigint", "survey string", *keys, *answers]
    )


SCHEMAS = {
    "saved_pages": "page_path string, saved_at timestamp, html string",
    "survey_catalogue": (
        "round string, region string, country string, year string, status string, "
        "reports string, datasets string"
    ),
    "country_codes": "country_id string, country_name_en string",
    "country_aliases": "origin string, raw_name string, canonical string",
    "observations": (
        "obs_id bigint, indicator_code string, obs_value double, note string, "
        "published_at timestamp, loaded_at timestamp"
    ),
    "download_list": (
        "line_no bigint, iso string, round string, region string, country_x string, year string, "
        "status string, reports string, datasets string, link string"
    ),
    "host_responses": (
        "url string, http_status int, redirect_to string, modified_at timestamp, body binary"
    ),
    "survey_files": "file_path string, modified_at timestamp, body binary",
    "roster": _records(
        "hl1 hl7",
        "hh3 hh6 hh9 hh10 hh46 hh47 hl4 hl6 ed2 ed3 ed4 ed4a ed4b ed5 ed6 ed6a ed6b ed7 "
        "ed8a ed8b ed9 ed10 ed15 ed16 hhweight",
    ),
    "women": _records(
        "ln",
        "hh3 hh9 hh10 ed4a wm7 wm17 wm10 wm11 wm12 wm14 wb2 wb3 wb4 wb5 wb6a wb6b wb7 wb14 "
        "wmweight",
    ),
    "men": _records(
        "ln", "hh3 mwm7 mwm17 mwb2 mwb3 mwb4 mwb5 mwb6 mwb7 mwb14 mnweight"
    ),
    "module_variables": (
        "file_id bigint, survey string, module string, file_name string, var string, "
        "label string, value_labels array<struct<code: double, label: string>>, "
        "missing_codes array<double>"
    ),
}


def read_table(
    spark: SparkSession, path: str, name: str, only: Sequence[str] = ()
) -> DataFrame:
    """Read a table with its declared schema, as Parquet for `.parquet` paths and otherwise as CSV.

    If `only` is given, just those columns are read and the files may omit the rest.
    """
    schema = SCHEMAS[name]
    if only:
        schema = StructType(
            [StructType.fromDDL(schema)[column] for column in only]
        ).toDDL()
    if _is_parquet(path):
        return spark.read.schema(schema).parquet(path)
    return read_csv(spark, path, schema)


def read_download_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the surveys to download, generating `line_no` if a CSV (e.g. a manifest) lacks it."""
    columns = ["iso", "round", "year", "link"]
    if _is_parquet(path) or "line_no" in read_header(spark, path):
        return read_table(spark, path, "download_list", only=["line_no", *columns])
    df = read_table(spark, path, "download_list", only=columns)
    return df.withColumn("line_no", monotonically_increasing_id())


@dataclass(frozen=True)
class Tables:
    """Reader for a folder of `<name>.parquet` tables, accessed by name: `tables["roster"]`."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, f"{self.folder}/{name}.parquet", name)


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet, overwriting any previous run's output, and read it back."""
    check_safe_to_overwrite(path)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")
