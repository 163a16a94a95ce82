"""Skew-aware aggregation on high-cardinality keys, such as persons and households.

A plain `groupBy` starts with a partial aggregation that builds a hash table of all keys in a task's
input split. Records compress so well that a split holds millions of them, and with so few duplicate
keys that step saves almost nothing. Here the rows are repartitioned first, with a partition count
that scales with the row count. Only hot keys, which would overload a single partition, are
partially aggregated before the shuffle.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from doorstep.operators.joins import find_hot_keys, union_by_name

ROWS_PER_TASK = 400_000
HOT_KEY_ROWS = 20_000


def estimate_num_partitions(df: DataFrame) -> int:
    """Return a partition count that uses all cores, with at most about `ROWS_PER_TASK` rows each."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(df.count() / ROWS_PER_TASK), num_cores)


@dataclass(frozen=True)
class SkewAwarePartitioner:
    """Partitions rows by `keys` into `tasks` partitions, except keys whose hash is in `hot`."""

    keys: Sequence[str]
    tasks: int
    hot: Sequence[int]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> Self:
        """Build a partitioner for `df` and DataFrames derived from it. It never affects results."""
        hot_key_hashes = (
            find_hot_keys([df], keys, HOT_KEY_ROWS).select(xxhash64(*keys)).collect()
        )
        return cls(
            keys,
            estimate_num_partitions(df),
            [key_hash for (key_hash,) in hot_key_hashes],
        )

    def split(self, df: DataFrame) -> list[DataFrame]:
        """Return the non-hot rows repartitioned by key, followed by any hot-key rows unshuffled."""
        if not self.hot:
            return [df.repartition(self.tasks, *self.keys)]
        is_hot = xxhash64(*self.keys).isin(self.hot)
        return [
            df.filter(~is_hot).repartition(self.tasks, *self.keys),
            df.filter(is_hot),
        ]

    def aggregate(
        self, df: DataFrame, *agg_exprs: Column, also_by: Sequence[str] = ()
    ) -> DataFrame:
        """Return the same rows as `df.groupBy(*keys, *also_by).agg(*agg_exprs)`."""
        return union_by_name(
            part.groupBy(*self.keys, *also_by).agg(*agg_exprs)
            for part in self.split(df)
        )

    def attach(
        self, left: DataFrame, right: DataFrame, *agg_exprs: Column
    ) -> DataFrame:
        """Aggregate `right` by key and left join the result onto `left`. Null keys never match.

        There are few hot keys, so their aggregates are broadcast.
        """
        keys = list(self.keys)
        parts = zip(self.split(left), self.split(right))
        return union_by_name(
            left_part.join(
                right_part.groupBy(keys).agg(*agg_exprs).hint(join_hint), keys, "left"
            )
            for (left_part, right_part), join_hint in zip(
                parts, ("shuffle_hash", "broadcast")
            )
        )
