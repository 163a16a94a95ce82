"""Stream history with a data-skipping index, for jobs that look up a few surveys per batch.

    <batch>/rows/       the batch's rows, sorted by survey; immutable
    <batch>/index/      maps surveys and their cluster keys to data files
    <batch>/gathered/   compacted copies of rows spread over many small files, one file per survey

A lookup reads the index and then only the matching files, so its cost does not grow with the
history of other surveys. Indexes are merged in tiers, `MERGED_BATCHES` at a time, so the number
of indexes opened is logarithmic in the number of batches.
"""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    collect_set,
    count,
    lit,
    pmod,
    regexp_extract,
    xxhash64,
)

from doorstep.operators.joins import broadcast_if_small, union_by_name
from doorstep.session import materialise
from doorstep.stores.batch_tables import CommitLog

MERGED_BATCHES = 8
ROWS_PER_FILE = 250_000

# Cluster keys per (survey, file) go in a single-hash Bloom filter, stored as a list of set bits.
_BLOOM_FILTER_BITS = 1 << 14
# Filters on up to this many surveys are also pushed down to Parquet to skip data within files.
_MAX_PUSHDOWN_SURVEYS = 1_000
_INDEX_SCHEMA = "survey string, file string, rows bigint, bits array<int>"


class SurveyHistory:
    """An append-only store of rows indexed by `survey`, in consecutively numbered batches.

    `cluster` is an optional clustering column that also enables file skipping within a large survey.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, cluster: str | None = None
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._log = CommitLog(path)
        self._order = ["survey", cluster] if cluster else ["survey"]
        self._bits = collect_set(pmod(F.hash(*self._order), lit(_BLOOM_FILTER_BITS)))

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed rows, optionally limited to batches earlier than `before`."""
        return self._scan(
            [f"{folder}/rows" for _, folder in self._log.newest_first(before)]
        )

    def add(self, df: DataFrame, batch_no: int) -> None:
        """Commit `df` as batch `batch_no`. Adding the same batch again is idempotent."""
        with self._log.committing(batch_no) as folder:
            clustered = df.to(self._scan([]).schema).hint("rebalance", "survey")
            self._writer(clustered).parquet(f"{self._path}/{folder}/rows")
            index = self._index_files(f"{folder}/rows")
            if (num_batches := _num_indexed_batches(batch_no)) > 1:
                previous_index = self._index(
                    before=batch_no, first=batch_no + 1 - num_batches
                )
                index = self._gather(
                    materialise(union_by_name([index, previous_index])), folder
                )
            sorted_index = index.hint("rebalance", "survey").sortWithinPartitions(
                "survey"
            )
            sorted_index.write.parquet(f"{self._path}/{folder}/index")

    def of_surveys(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Read the surveys in `keys`, optionally limited to batches earlier than `before`.

        If `cluster` is set, `keys` must include it. All matching rows are returned; others may be too.
        """
        lookup = materialise(keys.groupBy("survey").agg(self._bits.alias("wanted")))
        surveys = [
            survey
            for (survey,) in lookup.select("survey").take(_MAX_PUSHDOWN_SURVEYS + 1)
        ]
        predicate = (
            col("survey").isin(surveys)
            if len(surveys) <= _MAX_PUSHDOWN_SURVEYS
            else lit(True)
        )
        entries = self._index(before).filter(predicate).join(lookup, "survey")
        return self._rows_of(entries.filter(arrays_overlap("bits", "wanted"))).filter(
            predicate
        )

    def _rows_of(self, entries: DataFrame) -> DataFrame:
        """Read only rows matching the index entries, as others in their files may have been compacted."""
        entries = broadcast_if_small(entries.select("survey", "file"))
        files = [file for (file,) in entries.select("file").distinct().collect()]
        if not files:
            return self._scan([])
        df = self._scan(files)
        return (
            _with_file_path(df)
            .join(entries, ["survey", "file"], "left_semi")
            .select(df.columns)
        )

    def _gather(self, index: DataFrame, folder: str) -> DataFrame:
        """Compact the small fragments of surveys that have many, and return the updated index."""
        small_entries = index.filter(col("rows") * MERGED_BATCHES <= ROWS_PER_FILE)
        fragmented_surveys = (
            small_entries.groupBy("survey")
            .count()
            .filter(col("count") >= MERGED_BATCHES)
        )
        fragments = materialise(
            small_entries.join(fragmented_surveys, "survey", "left_semi")
        )
        if fragments.isEmpty():
            return index
        df = self._rows_of(fragments).withColumn("of", xxhash64("survey"))
        writer = self._writer(df.hint("rebalance", "of"), "of").partitionBy("of")
        writer.parquet(f"{self._path}/{folder}/gathered")
        unchanged_entries = index.join(fragments, ["survey", "file"], "left_anti")
        return union_by_name(
            [unchanged_entries, self._index_files(f"{folder}/gathered")]
        )

    def _index(self, before: int | None, first: int = 0) -> DataFrame:
        """Read the index entries for batches from `first` (inclusive) to `before` (exclusive)."""
        folders = []
        while (
            latest_commit := next(self._log.newest_first(before), None)
        ) and latest_commit[0] >= first:
            folders.append(f"{latest_commit[1]}/index")
            before = latest_commit[0] + 1 - _num_indexed_batches(latest_commit[0])
        return self._scan(folders, _INDEX_SCHEMA)

    def _index_files(self, folder: str) -> DataFrame:
        per_file = _with_file_path(self._scan([folder])).groupBy("survey", "file")
        return per_file.agg(count("*").alias("rows"), self._bits.alias("bits"))

    def _writer(self, df: DataFrame, *first: str) -> DataFrameWriter:
        sorted_df = df.sortWithinPartitions(*first, *self._order)
        return sorted_df.write.option("maxRecordsPerFile", ROWS_PER_FILE)

    def _scan(self, paths: list[str], schema: str | None = None) -> DataFrame:
        reader = self._spark.read.schema(schema or self._schema).option(
            "recursiveFileLookup", True
        )
        df = reader.parquet(*(f"{self._path}/{path}" for path in paths))
        return df if paths else df.limit(0)


def _with_file_path(df: DataFrame) -> DataFrame:
    """Add a `file` column with each row's source path, relative to the table root."""
    return df.withColumn(
        "file", regexp_extract("_metadata.file_path", r".*/(\d{10}-.*)", 1)
    )


def _num_indexed_batches(batch_no: int) -> int:
    """Return the number of batches covered by this batch's index, including the batch itself."""
    num_batches = 1
    while (batch_no + 1) % (num_batches * MERGED_BATCHES) == 0:
        num_batches *= MERGED_BATCHES
    return num_batches
