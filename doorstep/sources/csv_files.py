"""Read and write spreadsheet-compatible UTF-8 CSV, with doubled quotes and text preserved as is.

Spark reads each multiline CSV file in a single task. Large files are therefore split into records
by `csv_records` before they are parsed.
"""

from itertools import islice

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_csv,
    inline,
    lit,
    lower,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    struct,
    to_csv,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from doorstep.operators.joins import union_by_name
from doorstep.sources.byte_ranges import get_max_split_bytes, compute_split_bytes
from doorstep.sources.csv_records import read_records
from doorstep.sources.file_tree import (
    MAX_LISTED_FILES,
    Folder,
    check_safe_to_overwrite,
    list_files,
)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Match a path's file system prefix, and the extensions of compressed (non-splittable) files.
_FILE_SYSTEM_PREFIX_PATTERN = r"^[^:]+:(?://[^/]*)?/"
_COMPRESSED_SUFFIX_PATTERN = r"(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zstd?)$"

_PARSE_OPTIONS = {"escape": '"', "mode": "FAILFAST"}
_READ_OPTIONS = _PARSE_OPTIONS | {
    "header": True,
    "multiLine": True,
    "enforceSchema": False,
    "recursiveFileLookup": True,
}
_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def read_csv(spark: SparkSession, path: str | list[str], schema: str) -> DataFrame:
    """Read the columns that `schema` declares from the CSV files at or under `path`.

    Columns are matched by name, regardless of case and order, and extra columns are ignored. A byte
    order mark is optional and empty fields are null. Types are never inferred, so a column of years
    stays a string. If the first header is missing a declared column, this raises immediately; a
    later file whose header differs from the first fails the job that reads it. In files with CRLF
    line endings, CRLF within a field is also normalised to LF.
    """
    target_schema = StructType.fromDDL(schema)
    header = read_header(spark, path)
    missing_columns = [
        name for name in target_schema.names if name.lower() not in header
    ]
    if missing_columns:
        raise ValueError(f"the CSV header in {path} lacks {', '.join(missing_columns)}")
    string_schema = StructType([StructField(name, StringType()) for name in header])
    typed_columns = [
        col(field.name).cast(field.dataType).alias(field.name)
        for field in target_schema
    ]
    return _scan(spark, path, string_schema).select(typed_columns)


def read_header(spark: SparkSession, path: str | list[str]) -> list[str]:
    """Return the first file's column names in lower case, with empty strings for unnamed ones."""
    names = _csv_reader(spark).csv(path).columns
    return ["" if name == f"_c{i}" else name.lower() for i, name in enumerate(names)]


def write_csv(df: DataFrame, path: str, byte_order_mark: bool = False) -> None:
    """Write `df` as a directory of CSV files with headers, overwriting a previous run's output."""
    check_safe_to_overwrite(path)
    csv_writer(df, byte_order_mark).csv(path, mode="overwrite")


def encode_csv_line(*cols: Column | str) -> Column:
    """Encode the columns as one newline-terminated line of this CSV dialect, in binary."""
    options = {
        name: str(value) for name, value in _WRITE_OPTIONS.items() if name != "header"
    }
    return concat(to_csv(struct(*cols), options), lit("\n")).cast("binary")


def read_csv_per_survey(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read the output of `csv_per_survey`, given the schema it was written with.

    With more than `MAX_LISTED_FILES` surveys, the files are listed and opened on the executors.
    """
    if not any(islice(Folder(path).entries(detailed=0), MAX_LISTED_FILES, None)):
        return _scan(spark, path, schema)
    files_df = list_files(
        spark, path, keeps=lambda file_path: file_path.endswith(".csv")
    )
    split_bytes = compute_split_bytes(files_df) or get_max_split_bytes(spark)
    return _parse_records(read_records(files_df, path, split_bytes), schema).toDF(
        *schema.names
    )


def csv_writer(df: DataFrame, byte_order_mark: bool = False) -> DataFrameWriter:
    """Return a writer configured for this CSV dialect."""
    if byte_order_mark:
        # Every file starts with the first column name, so prefix that name with the BOM.
        df = df.withColumnRenamed(df.columns[0], BYTE_ORDER_MARK + df.columns[0])
    return df.write.options(**_WRITE_OPTIONS)


def _scan(spark: SparkSession, path: str | list[str], schema: StructType) -> DataFrame:
    """Read the rows of all files. Each header must match the columns of `schema`, in order."""
    unsplit_df = _csv_reader(spark).schema(schema).csv(path)
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    splittable_df = files_df.filter(
        ~col("path").rlike(_COMPRESSED_SUFFIX_PATTERN)
    ).select(
        regexp_extract("path", _FILE_SYSTEM_PREFIX_PATTERN, 0).alias("root"),
        regexp_replace("path", _FILE_SYSTEM_PREFIX_PATTERN, "").alias("file_path"),
        col("length").alias("size_bytes"),
    )
    if (split_bytes := compute_split_bytes(splittable_df)) is None:
        return unsplit_df

    large_files_df = splittable_df.filter(col("size_bytes") > split_bytes)
    roots = [root for (root,) in large_files_df.select("root").distinct().collect()]
    records_df = union_by_name(
        read_records(large_files_df.filter(col("root") == r), r, split_bytes)
        for r in roots
    )
    is_small = col("_metadata.file_size") <= split_bytes
    remaining_df = unsplit_df.filter(
        is_small | col("_metadata.file_name").rlike(_COMPRESSED_SUFFIX_PATTERN)
    )
    return remaining_df.union(_parse_records(records_df, schema))


def _parse_records(records_df: DataFrame, schema: StructType) -> DataFrame:
    text = col("record").cast("string")
    crlf = lit("\r\n")
    normalised = when(text.endswith(crlf), replace(text, crlf, lit("\n"))).otherwise(
        text
    )
    line = rtrim(normalised, crlf)

    def parse_fields(*types: str) -> Column:
        ddl = ", ".join(f"field_{i} {data_type}" for i, data_type in enumerate(types))
        return from_csv(line, ddl, _PARSE_OPTIONS)

    actual_header = lower(to_csv(parse_fields(*["string"] * len(schema))))
    expected_header = lower(
        to_csv(struct([lit(n or None).cast("string") for n in schema.names]))
    )
    header_error = raise_error(
        concat(lit("a CSV header differs from the first: "), line)
    )
    is_data_row = when(~col("is_header"), line != "").when(
        actual_header != expected_header, header_error
    )
    parsed = parse_fields(*(field.dataType.simpleString() for field in schema))
    return records_df.filter(is_data_row).select(inline(array(parsed)))


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(**_READ_OPTIONS)
