"""Parquet tables with atomic batch commits, for restartable jobs.

Each batch is written to a new folder and becomes visible only once an empty marker file with the
same name exists under `_committed`. If a batch number is written twice, as when a stream replays
its last batch, only one copy is read. Each table supports one writer at a time.
"""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank

from doorstep.operators.joins import join_null_safe
from doorstep.session import materialise
from doorstep.sources.file_tree import Folder, generate_run_scoped_name

SNAPSHOT_EVERY = 16
# Shard commit markers into subdirectories, so finding the latest batches avoids a full listing.
MARKS_PER_SHELF = 1_000
# Matches the files that a table writes. The first group captures the batch number.
BATCH_FILE_PATTERN = (
    r"(?:_committed/\d+/)?(\d+)-(?:changes|snapshot)-[0-9a-f]{32}"
    r"(?:/\.?(?:part-[\w.-]+\.parquet|_SUCCESS)(?:\.crc)?)?"
)


class CommitLog:
    """Tracks the number and folder name of each committed batch of the table at `path`."""

    def __init__(self, path: str):
        self._table = Folder(path)

    def newest_first(self, before: int | None = None) -> Iterator[tuple[int, str]]:
        """Yield committed batches, newest first, optionally only those numbered below `before`."""
        commit_dirs = [
            path for path, info in self._table.entries("_committed") if not info.is_file
        ]
        for commit_dir in sorted(commit_dirs, reverse=True):
            if before is None or commit_dir <= _get_commit_dir(before):
                paths = sorted(path for path, _ in self._table.entries(commit_dir))
                markers = filter(
                    None, map(re.compile(BATCH_FILE_PATTERN).fullmatch, paths)
                )
                folders = {
                    int(marker[1]): marker[0].rpartition("/")[2] for marker in markers
                }
                yield from (
                    b
                    for b in reversed(folders.items())
                    if before is None or b[0] < before
                )

    def next_number(self) -> int:
        """Return the latest batch number plus one, or 0 if nothing has been committed."""
        return next((batch_no + 1 for batch_no, _ in self.newest_first()), 0)

    @contextmanager
    def committing(self, batch_no: int, kind: str = "changes") -> Iterator[str]:
        """Yield a new batch folder name, and commit the batch if the block exits without error."""
        folder = f"{batch_no:010d}-{kind}-{generate_run_scoped_name()}"
        yield folder
        self._table.write(f"{_get_commit_dir(batch_no)}/{folder}", b"")


class AppendTable:
    """An append-only table, read as the union of its committed batches."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self.log = CommitLog(path)
        self._empty = spark.createDataFrame([], f"{schema}, batch_no bigint").limit(0)

    def is_started(self) -> bool:
        """Return whether any batch has been committed."""
        return self.log.next_number() > 0

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current state, or the state before a given batch, isolated from later writes."""
        return self._scan([folder for _, folder in self.log.newest_first(before)]).drop(
            "batch_no"
        )

    def append(self, df: DataFrame, batch_no: int | None = None) -> DataFrame:
        """Commit `df` as batch `batch_no` (the next batch by default) and read it back."""
        return self._scan([self._commit(df, batch_no, "changes")]).drop("batch_no")

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        paths = [f"{self._path}/{folder}" for folder in folders]
        return (
            self._spark.read.schema(self._empty.schema).parquet(*paths)
            if paths
            else self._empty
        )

    def _commit(self, df: DataFrame, batch_no: int | None, kind: str) -> str:
        batch_no = self.log.next_number() if batch_no is None else batch_no
        typed_columns = [
            col(field.name).cast(field.dataType) for field in self._empty.schema
        ]
        batch = df.withColumn("batch_no", lit(batch_no)).select(*typed_columns)
        with self.log.committing(batch_no, kind) as folder:
            batch.write.parquet(f"{self._path}/{folder}")
        return folder


class KeyedTable(AppendTable):
    """A merge-on-read table that takes each key's rows from the latest batch containing that key.

    Batches store only changes, with a full snapshot every `SNAPSHOT_EVERY` batches to bound read
    cost. Folders older than the second most recent snapshot are never read again.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, path, schema)
        self._keys = list(keys)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current state, or the state before a given batch, isolated from later writes."""
        folders = list(self._since_snapshot(before).values())
        df = self._scan(folders)
        if len(folders) > 1:
            key_window = Window.partitionBy(*self._keys).orderBy(desc("batch_no"))
            df = df.withColumn("newness", rank().over(key_window)).filter("newness = 1")
        return df.drop("batch_no", "newness")

    def oldest_needed(self) -> int:
        """Return the oldest batch number needed to read the current state."""
        return min(self._since_snapshot(None), default=0)

    def upsert(self, changes: DataFrame, batch_no: int | None = None) -> None:
        """Atomically insert or replace the rows for every key in `changes`."""
        if len(self._since_snapshot(batch_no)) < SNAPSHOT_EVERY:
            self._commit(changes, batch_no, "changes")
            return
        changes = materialise(changes)
        unchanged = join_null_safe(
            self.read(batch_no), changes, self._keys, "left_anti"
        )
        self.reset(unchanged.unionByName(changes.select(unchanged.columns)), batch_no)

    def reset(self, df: DataFrame, batch_no: int | None = None) -> None:
        """Atomically replace the table's contents with `df`."""
        self._commit(df, batch_no, "snapshot")

    def accumulate(
        self,
        partials: DataFrame,
        agg_funcs: Mapping[str, Callable[[str], Column]],
        batch_no: int,
    ) -> None:
        """Merge a batch's partial aggregates into the table, using one function per column.

        The merge starts from the state before the batch, so replays are idempotent.
        """
        aggregates = [
            agg_func(name).alias(name) for name, agg_func in agg_funcs.items()
        ]
        partials = materialise(partials)
        existing = join_null_safe(
            self.read(batch_no), partials, self._keys, "left_semi"
        )
        self.upsert(
            existing.unionByName(partials).groupBy(self._keys).agg(*aggregates),
            batch_no,
        )

    def _since_snapshot(self, before: int | None) -> dict[int, str]:
        folders = {}
        for batch_no, folder in self.log.newest_first(before):
            folders[batch_no] = folder
            if "-snapshot-" in folder:
                break
        return folders


def _get_commit_dir(batch_no: int) -> str:
    return f"_committed/{batch_no // MARKS_PER_SHELF:010d}"
