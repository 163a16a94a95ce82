"""Split large files on record boundaries, for formats that have no sync markers.

Where a record starts depends on all preceding bytes, but only through a small parser state, such as
being inside quotes. Each byte range is therefore scanned independently, once per possible initial
state. Chaining the scan results in file order then resolves the actual boundaries, and no task has
to read more than its own range.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import BinaryIO, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    sort_array,
    struct,
)

from doorstep.session import materialise
from doorstep.sources.file_tree import Folder, repartition_files
from doorstep.sources.row_tasks import flat_map_rows

MAX_SPLIT_BYTES_CONF = "spark.doorstep.maxSplitBytes"
DEFAULT_SPLIT_BYTES = 32 << 20
_MIN_SPLIT_BYTES = 4 << 20

_SCAN_RESULTS_SCHEMA = (
    "passages array<struct<state: int, border: bigint, items: bigint>>"
)
_SPLIT_SCHEMA = (
    "stretch struct<start: bigint, end: bigint, items_before: bigint, items: bigint>"
)


class ScanResult(NamedTuple):
    """Result of scanning a byte range from one initial state: the final `state`, the offset of the
    first record boundary (`border`), if any, and the number of `items` that start from there on.
    """

    state: int
    border: int | None
    items: int = 0


class FileSplit(NamedTuple):
    """A byte range between two record boundaries. A file's last split has no `items` count."""

    start: int = 0
    end: int | None = None
    items_before: int = 0
    items: int | None = None


RangeScanner = Callable[[BinaryIO, int, int], Sequence[ScanResult]]


def get_max_split_bytes(spark: SparkSession) -> int:
    """Return the configured maximum split size in bytes."""
    return int(spark.conf.get(MAX_SPLIT_BYTES_CONF, str(DEFAULT_SPLIT_BYTES)))


def compute_split_bytes(files_df: DataFrame) -> int | None:
    """Return the target split size in bytes, or None if no listed file exceeds it.

    As in Spark's file sources, this is the bytes per core, clamped to a minimum and a maximum.
    """
    spark = files_df.sparkSession
    total_bytes, max_file_bytes = (
        files_df.agg(F.sum("size_bytes"), F.max("size_bytes")).fillna(0).first()
    )
    bytes_per_core = max(
        total_bytes // spark.sparkContext.defaultParallelism, _MIN_SPLIT_BYTES
    )
    split_bytes = min(bytes_per_core, get_max_split_bytes(spark))
    return split_bytes if max_file_bytes > split_bytes else None


def plan_splits(
    files_df: DataFrame, root: str, scanner: RangeScanner, split_bytes: int
) -> DataFrame:
    """Expand each file's row into one row per split (column `stretch`) of about `split_bytes`.

    `scanner` takes an open file and a byte range, and returns a `ScanResult` for each initial
    state. Every file starts in state 0.
    """
    tree = Folder(root)

    def scan_range(row: dict) -> Iterator[dict]:
        with tree.open(row["file_path"]) as file:
            yield {
                "passages": scanner(
                    file, row["at"], min(row["at"] + split_bytes, row["size_bytes"])
                )
            }

    start_offsets = expr(f"sequence(0L, greatest(size_bytes - 1, 0), {split_bytes}L)")
    ranges_df = repartition_files(
        files_df.withColumn("at", explode(start_offsets)), lit(split_bytes), "at"
    )
    scanned_df = flat_map_rows(
        ranges_df, scan_range, _SCAN_RESULTS_SCHEMA, ranges_df.columns
    )
    sorted_results = sort_array(collect_list(struct("at", "passages")))["passages"]
    file_scans_df = scanned_df.groupBy(files_df.columns).agg(
        sorted_results.alias("ranges")
    )
    return materialise(
        flat_map_rows(file_scans_df, _resolve_splits, _SPLIT_SCHEMA, files_df.columns)
    )


def repartition_splits(splits_df: DataFrame) -> DataFrame:
    """Apply `repartition_files` to splits. A row with a null `stretch` represents a whole file."""
    split_bytes = coalesce(col("stretch.end") - col("stretch.start"), "size_bytes")
    return repartition_files(splits_df, split_bytes, "stretch.start")


def _resolve_splits(file: dict) -> Iterator[dict]:
    state = start = items_before = split_items = 0
    for range_index, scan_results in enumerate(file["ranges"]):
        state, boundary, range_items = ScanResult(**scan_results[state])
        if range_index and boundary is not None:
            yield {"stretch": FileSplit(start, boundary, items_before, split_items)}
            start = boundary
            items_before = items_before + split_items
            split_items = 0
        split_items += range_items
    yield {"stretch": FileSplit(start, file["size_bytes"], items_before)}
