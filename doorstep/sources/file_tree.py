"""List, read and write the files of a directory tree on the executors.

Spark's `binaryFile` source is unsuitable here. It skips empty files and names that start with
`_` or `.`, which the inventories must report, and it holds the whole listing on the driver.
A root is a path on a shared mount or any URI that Arrow can open (`s3`, `gs`, `hdfs`, `abfs`).
"""

import hashlib
import io
import math
import os
import posixpath
import re
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from functools import partial, reduce
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from doorstep.session import materialise
from doorstep.sources.row_tasks import flat_map_rows, for_each_row

MAX_DIRS_PER_WALK = 2_000
ENTRIES_PER_FOLDER = 20_000
BYTES_PER_TASK = 128 << 20
READ_CHUNK_BYTES = 1 << 20
# Spark's readers hold a scan's file list on the driver. Above this limit, tasks open files directly.
MAX_LISTED_FILES = 1_000
# Top-level directory for partially written files. Excluded from listings.
STAGING_DIR = "_staging"

_OPEN_COST_BYTES = 64 << 10
_SPARK_OUTPUT_PATTERN = re.compile(
    r"\.?(part-|_SUCCESS)|_temporary|\.spark-staging-|survey_id="
)
_RUN_ID = uuid.uuid4().hex[:16]


def generate_run_scoped_name() -> str:
    """Return a unique 32-digit hex name, prefixed with the run ID to identify this run's files."""
    return _RUN_ID + uuid.uuid4().hex[:16]


class Folder:
    """File system operations on paths relative to a root directory."""

    def __init__(self, root: str):
        self.uri = _resolve_uri(root)
        self._fs, path = fs.FileSystem.from_uri(
            quote(re.sub("^s3a:", "s3:", self.uri), safe="/:@")
        )
        self._prefix = path.rstrip("/") + "/"
        self._run = _RUN_ID

    def info(self, path: str) -> fs.FileInfo:
        """Return the type, size and modification time of `path`."""
        return self._fs.get_file_info((self._prefix + path).rstrip("/"))

    def exists(self, path: str = "") -> bool:
        """Return whether `path` exists."""
        return self.info(path).type != fs.FileType.NotFound

    def entries(
        self, path: str = "", detailed: float = math.inf
    ) -> Iterator[tuple[str, fs.FileInfo | None]]:
        """Yield the relative path and metadata of each direct child of a directory, if it exists.

        On a mount, names are streamed and metadata costs one request per entry, so it is fetched
        only for the first `detailed` entries. Other stores return all metadata with the listing.
        """
        if not isinstance(self._fs, fs.LocalFileSystem):
            for info in self._fs.get_file_info(
                fs.FileSelector(self._prefix + path, True)
            ):
                yield posixpath.join(path, info.base_name), info
        elif self.exists(path):
            with os.scandir(self._prefix + path) as children:
                for i, entry in enumerate(
                    posixpath.join(path, child.name) for child in children
                ):
                    yield entry, self.info(entry) if i < detailed else None

    def open(self, path: str) -> BinaryIO:
        """Open a file for reading and seeking."""
        return _Reader(self._fs.open_input_file(self._prefix + path), 64 << 10)

    def read(self, path: str) -> bytes:
        """Return a file's bytes."""
        with self._fs.open_input_file(self._prefix + path) as file:
            return file.read()

    def create(self, path: str = "") -> None:
        """Create a directory and its parents if they do not exist."""
        self._fs.create_dir(self._prefix + path)

    @contextmanager
    def writing(self, path: str) -> Iterator[BinaryIO]:
        """Stage a write in `STAGING_DIR`, so an interruption leaves no partial file at `path`."""
        parent_dir = posixpath.dirname(_validate_relative_path(path))
        staging_path = f"{self._prefix}{STAGING_DIR}/{uuid.uuid4().hex}.partial"
        self.create(STAGING_DIR)
        try:
            with self._fs.open_output_stream(
                staging_path, None, READ_CHUNK_BYTES
            ) as file:
                yield file
            self.create(parent_dir)
            self._fs.move(staging_path, self._prefix + path)
        except BaseException:
            with suppress(OSError):
                self._fs.delete_file(staging_path)
            raise

    def write(self, path: str, body: bytes | Iterable[bytes]) -> None:
        """Write a file atomically from bytes or an iterable of chunks."""
        with self.writing(path) as file:
            for chunk in [body] if isinstance(body, bytes) else body:
                file.write(chunk)

    def move(self, path: str, target: str) -> None:
        """Move a file if it still exists, so that retries are idempotent."""
        if self.exists(path):
            self.create(posixpath.dirname(_validate_relative_path(target)))
            self._fs.move(self._prefix + path, self._prefix + target)

    def remove_if_own(self, path: str) -> bool:
        """Delete a file only if its path contains this run's ID; return False if it does not."""
        if self._run not in path:
            return False
        with suppress(FileNotFoundError):
            self._fs.delete_file(self._prefix + _validate_relative_path(path))
        return True


class _Reader(io.BufferedReader):
    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        """Raise OSError on a negative position like regular files do, which `zipfile` relies on."""
        try:
            return super().seek(offset, whence)
        except ValueError as error:
            raise OSError(str(error)) from error


def iter_chunks(file: BinaryIO) -> Iterator[bytes]:
    """Iterate over the rest of a file in chunks of up to `READ_CHUNK_BYTES`."""
    return iter(partial(file.read, READ_CHUNK_BYTES), b"")


def measure(chunks: Iterable[bytes]) -> dict:
    """Return the `size_bytes` and `sha256` of the concatenated chunks."""
    digest, size = hashlib.sha256(), 0
    for chunk in chunks:
        digest.update(chunk)
        size += len(chunk)
    return {"size_bytes": size, "sha256": digest.hexdigest()}


def list_files(
    spark: SparkSession,
    root: str,
    visit: int = MAX_DIRS_PER_WALK,
    enters: Callable[[str], object] = bool,
    keeps: Callable[[str], object] = bool,
) -> DataFrame:
    """List files recursively as `file_path` (relative), `size_bytes` and `modified_at`.

    Each walk stops after `visit` directories and returns the unvisited ones, which Spark
    redistributes across the cluster. This bounds the work per task even if the tree is skewed. In a
    mounted directory, entries beyond the first `ENTRIES_PER_FOLDER` are redistributed too.

    `enters` and `keeps` are predicates on relative paths that select the directories to traverse
    and the files to include. Excluded directories are pruned along with everything under them.
    """
    tree = Folder(root)
    if not tree.exists():
        raise FileNotFoundError(f"there is no folder {root}")
    pending_df = spark.createDataFrame(
        [("", None)], "folder string, entry string"
    ).coalesce(1)
    schema = f"{pending_df.schema.toDDL()}, file_path string, size_bytes bigint, modified_at timestamp"
    result_dfs = []
    walk = partial(_walk, tree, visit, ENTRIES_PER_FOLDER, enters, keeps)
    while True:
        result_dfs.append(materialise(flat_map_rows(pending_df, walk, schema)))
        unvisited_df = (
            result_dfs[-1].filter(isnull("file_path")).select(pending_df.columns)
        )
        if unvisited_df.isEmpty():
            return (
                reduce(DataFrame.union, result_dfs)
                .dropna(subset="file_path")
                .drop(*pending_df.columns)
            )
        pending_df = unvisited_df.repartition(
            4 * spark.sparkContext.defaultParallelism, *pending_df.columns
        )


def filter_existing_files(candidates_df: DataFrame, root: str) -> DataFrame:
    """Keep the rows whose `file_path` exists and add its `size_bytes`, without listing the tree."""
    stat_file = partial(_stat_file, Folder(root))
    return materialise(
        flat_map_rows(
            candidates_df, stat_file, "size_bytes bigint", candidates_df.columns
        )
    )


def repartition_files(
    files_df: DataFrame, size: Column | None = None, *split_cols: str
) -> DataFrame:
    """Repartition rows of `file_path` and `size_bytes` to balance the read load across tasks.

    For rows that represent file splits, `split_cols` identify the split and `size` is its length.
    """
    size = col("size_bytes") if size is None else size
    total_bytes = files_df.agg(F.sum(size + _OPEN_COST_BYTES)).first()[0] or 0
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    return files_df.repartition(
        max(parallelism, math.ceil(total_bytes / BYTES_PER_TASK)),
        "file_path",
        *split_cols,
    )


def read_files(files_df: DataFrame, root: str) -> DataFrame:
    """Add each listed file's `body`, for small files such as web pages. Only paths are shuffled."""
    tree = Folder(root)
    return flat_map_rows(
        repartition_files(files_df),
        lambda row: [{"body": tree.read(row["file_path"])}],
        "body binary",
        files_df.columns,
    )


def hash_files(files_df: DataFrame, root: str) -> DataFrame:
    """Add each listed file's `sha256`. The files may be of any size."""
    hash_file = partial(_hash_file, Folder(root))
    return flat_map_rows(
        repartition_files(files_df), hash_file, "sha256 string", files_df.columns
    )


def write_files(files_df: DataFrame, root: str) -> None:
    """Write each row's `body` to its `file_path` under `root`."""
    tree = Folder(root)
    for_each_row(files_df, lambda row: tree.write(row["file_path"], row["body"]))


def check_safe_to_overwrite(path: str) -> None:
    """Raise FileExistsError if `path` contains anything other than a previous run's Spark output.

    Reruns overwrite their output, so this guards against data loss from a mistyped path.
    """
    folder = Folder(path)
    if folder.info("").is_file or not all(
        _SPARK_OUTPUT_PATTERN.match(p) for p, _ in folder.entries()
    ):
        raise FileExistsError(f"{path} holds files that no earlier run wrote")


def _resolve_uri(root: str) -> str:
    """Qualify `root` as Spark does, so a path with no scheme uses the default file system."""
    sc = SparkSession.active().sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(root)
    return (
        path.getFileSystem(sc._jsc.hadoopConfiguration()).makeQualified(path).toString()
    )


def _walk(
    tree: Folder,
    visit: int,
    detailed: int,
    enters: Callable,
    keeps: Callable,
    row: dict,
) -> Iterator[dict]:
    """Resume the traversal from an unvisited `folder`, or from an `entry` with no metadata yet."""
    queue = deque([] if row["entry"] else [row["folder"]])

    def process_entry(path: str, info: fs.FileInfo | None) -> Iterator[dict]:
        if info is None:
            yield {"entry": path}
        elif (
            info.type == fs.FileType.Directory and path != STAGING_DIR and enters(path)
        ):
            queue.append(path)
        elif info.is_file and keeps(path):
            yield {
                "file_path": path,
                "size_bytes": info.size,
                "modified_at": info.mtime,
            }

    if row["entry"]:
        yield from process_entry(row["entry"], tree.info(row["entry"]))
    for _ in range(visit):
        if not queue:
            return
        for path, info in tree.entries(queue.popleft(), detailed):
            yield from process_entry(path, info)
    yield from ({"folder": path} for path in queue)


def _stat_file(tree: Folder, row: dict) -> Iterator[dict]:
    info = tree.info(row["file_path"])
    if info.is_file:
        yield {"size_bytes": info.size}


def _hash_file(tree: Folder, row: dict) -> Iterator[dict]:
    with tree.open(row["file_path"]) as file:
        yield measure(iter_chunks(file))


def _validate_relative_path(path: str) -> str:
    if {"", ".", ".."} & set(path.split("/")):
        raise ValueError(f"{path!r} is not a path inside the tree")
    return path
