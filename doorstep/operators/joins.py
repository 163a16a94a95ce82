"""Join helpers for skewed data, where one key accounts for a large share of the rows.

Adaptive query execution (AQE) splits a skewed partition of an inner join, or of the left side of
a left, semi or anti join, provided that both sides come directly from a shuffle. `join_null_safe`
always produces such a plan, even against an aggregate on the same keys. AQE cannot split the right
side of a left join or either side of a full join; `salted_join` handles those cases.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from doorstep.session import materialise

MAX_BROADCAST_BYTES_CONF = "spark.doorstep.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

TARGET_ROWS_PER_TASK = 1_000_000
MAX_SALT_BUCKETS = 100_000
MAX_HOT_KEYS = 1_000
_SAMPLES_PER_SALT_BUCKET = 5


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join like `left.join(right, keys, how)`, but with null-safe equality on the keys."""
    right_keys = {key: f"right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_keys), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, right_key) for key, right_key in right_keys.items()}
        )
    return joined.drop(*right_keys.values())


def measure_size_bytes(df: DataFrame) -> int:
    """Return the uncompressed size of `df` in bytes, measured by serialising its rows to JSON."""
    return df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0


def broadcast_if_small(df: DataFrame, known_bytes: int | None = None) -> DataFrame:
    """Add a size-based hint to the smaller side of a join, which may grow with the data.

    It is broadcast only if its measured size is within `spark.doorstep.maxBroadcastBytes`, and
    shuffled otherwise. Spark's own estimate is unreliable for a derived table: it is based on
    compressed file sizes and can be 100x too low. Pass `known_bytes` to skip the measurement.

    A shuffled hash join is used while the size per core is within that limit. The larger side is
    then streamed without sorting, so a hot key on that side needs no extra task memory.
    """
    if known_bytes is None:
        df = materialise(df)
        known_bytes = measure_size_bytes(df)
    spark = df.sparkSession
    max_bytes = int(
        spark.conf.get(MAX_BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES))
    )
    if known_bytes <= max_bytes:
        return df.hint("broadcast")
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parallelism = min(num_partitions, spark.sparkContext.defaultParallelism)
    return df.hint(
        "shuffle_hash" if known_bytes <= max_bytes * parallelism else "merge"
    )


def find_hot_keys(
    tables: Sequence[DataFrame | None],
    keys: Sequence[str],
    rows_per_task: int = TARGET_ROWS_PER_TASK,
) -> DataFrame:
    """Return the hot keys for `salted_join`, with each table's salt bucket count in `slices`.

    Buckets are sized so that joining one from each table yields at most about `rows_per_task` rows.
    Key frequencies are estimated by sampling, as in Spark's range partitioning; they affect only
    the partitioning, never the join result. Only the `MAX_HOT_KEYS` most frequent keys are returned,
    so the result is safe to broadcast. Any key beyond that limit holds under 0.1% of the rows. Pass
    None for a table that has one row per key.
    """
    sides = range(len(tables))
    rows_per_bucket = round(rows_per_task ** (1 / len(tables)))
    samples_per_bucket = min(_SAMPLES_PER_SALT_BUCKET, rows_per_bucket)
    sampled_keys = union_by_name(
        df.select(*keys, lit(i).alias("side")).sample(
            samples_per_bucket / rows_per_bucket, seed=i
        )
        for i, df in enumerate(tables)
        if df is not None
    )
    required_buckets = [
        ceil(count_if(col("side") == i) / samples_per_bucket) for i in sides
    ]
    bucket_counts = array(
        *[greatest(lit(1), least(n, lit(MAX_SALT_BUCKETS))) for n in required_buckets]
    )
    return (
        sampled_keys.groupBy(*keys)
        .agg(bucket_counts.alias("slices"), count("*").alias("key_rows"))
        .filter(array_max("slices") > 1)
        .orderBy(desc("key_rows"), *keys)
        .limit(MAX_HOT_KEYS)
        .drop("key_rows")
    )


def salted_join(
    tables: Mapping[str, DataFrame], keys: Sequence[str], how: str, hot_keys: DataFrame
) -> DataFrame:
    """Run a null-safe `inner`, `left` or `full` join from left to right, salting hot keys.

    `tables` is keyed by each table's id column, which is hashed to assign hot-key rows to salt
    buckets. Each row is replicated across all combinations of the other tables' buckets, so
    matching rows are joined exactly once and the work is spread over many tasks.
    `hot_keys` comes from `find_hot_keys` on these tables, or on their upstream tables in the same
    order. A key that has since been filtered out of one table may be missing from the result.
    """
    hot_key_rows = hot_keys.collect()
    if not hot_key_rows:
        return _join_without_broadcast(tables.values(), keys, how)

    hot_keys = broadcast(
        hot_keys.sparkSession.createDataFrame(hot_key_rows, hot_keys.schema)
    )
    sides = range(len(tables))
    salt_cols, bucket_count_cols = (
        [f"{prefix}_{i}" for i in sides] for prefix in ("slice", "slices")
    )
    salted_tables = (
        _add_salt(join_null_safe(df, hot_keys, keys, "left"), id_col, side, sides)
        for side, (id_col, df) in enumerate(tables.items())
    )
    joined = _join_without_broadcast(salted_tables, [*keys, *salt_cols], how)

    # A table with multiple buckets contains the key, so drop false non-matches from empty buckets.
    for i in sides:
        joined = joined.filter(
            isnotnull(bucket_count_cols[i]) | (coalesce(*bucket_count_cols)[i] == 1)
        )
    return joined.drop(*salt_cols, *bucket_count_cols)


def _join_without_broadcast(
    tables: Iterable[DataFrame], keys: Sequence[str], how: str
) -> DataFrame:
    """Force sort-merge joins: all sides grow with the data, so auto-broadcasting is unsafe."""
    return reduce(
        lambda acc, df: join_null_safe(acc, df.hint("merge"), keys, how), tables
    )


def _add_salt(df: DataFrame, id_col: str, side: int, sides: range) -> DataFrame:
    df = df.withColumn("slices", coalesce("slices", lit([1] * len(sides))))
    for i in sides:
        num_buckets = col("slices")[i]
        row_salt = pmod(xxhash64(id_col), num_buckets)
        all_salts = sequence(lit(0), num_buckets - 1)
        df = df.withColumn(f"slice_{i}", row_salt if i == side else explode(all_salts))
    return df.withColumnRenamed("slices", f"slices_{side}")
