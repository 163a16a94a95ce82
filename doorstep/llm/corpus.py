"""Corpus table reader and helpers shared by all document operators.

Operators read only the columns they name, so extra columns never collide with theirs. A null text
is treated as empty. `doc_id` may be null or duplicated: rows are identified by their id together
with a hash of the columns that the operator reads.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from doorstep.session import materialise_wide

ROW_KEY = ["key_id", "key_hash"]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(
    spark: SparkSession, folder: str, table: str = "documents"
) -> DataFrame:
    """Read `<folder>/<table>.parquet`, where `table` is `documents`, `pages` or `labels`."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def row_key(*extra_cols: str) -> list[Column]:
    """Return the non-null `ROW_KEY` columns, derived from the id, text and `extra_cols`."""
    null_flags = [isnull(name) for name in ("doc_id", *extra_cols)]
    return [
        zeroifnull(doc_id()).alias("key_id"),
        xxhash64(text_or_empty(), *extra_cols, *null_flags).alias("key_hash"),
    ]


def pack_row_without_text() -> Column:
    """Pack all columns into a struct, replacing `text` with a not-null flag.

    Intended for steps that already carry the text separately.
    """
    return struct("*").withField("text", isnotnull("text"))


def restore_rows(rows: DataFrame, packed_col: str, text: Column) -> DataFrame:
    """Rebuild the original rows from a `pack_row_without_text` struct and their `text`."""
    row = col(packed_col).withField("text", when(col(packed_col)["text"], text))
    return rows.select(row.alias("row")).select("row.*")


def deduplicate_by_row_key(
    docs: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one deterministically chosen row per `ROW_KEY`, packed into a `row` struct."""
    keyed = docs.select(*row_key(*extra_cols), struct("*").alias("row"))
    tie_breaker = to_json(col("row").dropFields("text"))
    return keyed.groupBy(ROW_KEY).agg(min_by("row", tie_breaker).alias("row"))


def store(rows: DataFrame) -> DataFrame:
    """Materialise `rows` in the shared folder and return a DataFrame that reads them back.

    Nothing upstream has to be recomputed after an executor is lost, so the step's shuffle files
    are cleaned up immediately, unless the session sets that option explicitly. Peak disk usage is
    then that of the largest step.
    """
    conf = rows.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
        return materialise_wide(rows)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialise_wide(rows)
    finally:
        conf.unset(_SHUFFLE_CLEANUP_CONF)
