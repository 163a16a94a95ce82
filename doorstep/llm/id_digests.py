"""Compute a checksum of each group's ids, for groups of any size."""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, collect_list, shiftright, sort_array
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def digest_ids(
    df: DataFrame, group_col: str, id_col: str, run_bits: int = 16
) -> DataFrame:
    """Return the `sha256` of each group's ids as ascending, comma-separated decimal strings.

    Ids are sorted and serialized in parallel, in runs that each span `2 ** run_bits` values.
    SHA-256 cannot be parallelized, so a single task then streams a group's runs one at a time.
    """
    ids_csv = array_join(sort_array(collect_list(id_col)).cast("array<string>"), ",")
    runs = df.groupBy(group_col, shiftright(id_col, run_bits).alias("run")).agg(
        ids_csv.alias("spelt")
    )
    schema = StructType([df.schema[group_col]]).add("sha256", "string").toNullable()
    arrow_schema = to_arrow_schema(schema)

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_runs = (run for batch in batches for run in batch.to_pylist())
        groups = groupby(sorted_runs, itemgetter(group_col))
        digests = (
            {group_col: key, "sha256": _hash_runs(group_runs)}
            for key, group_runs in groups
        )
        for chunk in batched(digests, 10_000):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return (
        runs.repartition(group_col)
        .sortWithinPartitions(group_col, "run")
        .mapInArrow(hash_partition, schema)
    )


def _hash_runs(runs: Iterator[dict]) -> str:
    digest = hashlib.sha256(next(runs)["spelt"].encode())
    for run in runs:
        digest.update(f",{run['spelt']}".encode())
    return digest.hexdigest()
