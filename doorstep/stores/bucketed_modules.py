"""Module tables bucketed so that joins on the person key need no shuffle.

    <batch>/hl, mn, wm                records with non-hot keys, bucketed and sorted by `person`
    <batch>/keys                      distinct keys with an `is_hot` flag, bucketed the same way
    <batch>/hot_hl, hot_mn, hot_wm    records with hot keys, which would overload a bucket
    <batch>/variables, label_sets     the codebook, with label sets deduplicated

Spark cannot use bucketing for null-safe joins or after a full outer join. `person` is therefore
a hash of the composite key, which is never null and is fast to sort, and `keys` is left-joined to
every module. Keys with colliding hashes are treated as hot, so they are joined on the original
key columns.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, count_if, greatest, isnull, lit, xxhash64

from doorstep.operators import consistency
from doorstep.operators.grouping import SkewAwarePartitioner
from doorstep.operators.joins import broadcast_if_small, union_by_name
from doorstep.operators.label_sets import LabelSets
from doorstep.operators.modules import Modules
from doorstep.programme import MODULES, PERSON_KEY
from doorstep.session import run_concurrently
from doorstep.sources.file_tree import Folder
from doorstep.stores.batch_tables import CommitLog

HOT_KEY_THRESHOLD = 10_000


@dataclass(frozen=True)
class BucketedModules(Modules):
    """`Modules` whose `records` are the union of the `ordinary` (bucketed) and `hot` records."""

    keys: DataFrame
    ordinary: Modules
    hot: Modules

    @classmethod
    def save(
        cls, modules: Modules, path: str, hot_key_threshold: int = HOT_KEY_THRESHOLD
    ) -> Self:
        """Atomically save `modules` as a new snapshot at `path`, and open it.

        A key is hot if joining its records would produce more than `hot_key_threshold` rows.
        """
        spark = modules.codebook.variables.sparkSession
        log = CommitLog(path)
        record_keys = modules.stacked().select(
            _null_safe_person_hash().alias("person"), *PERSON_KEY, "module"
        )
        partitioner = SkewAwarePartitioner.of(record_keys, ["person"])
        keys = union_by_name(
            _count_records_per_key(part, hot_key_threshold)
            for part in partitioner.split(record_keys)
        )
        buckets = partitioner.tasks
        label_sets = LabelSets.of(modules.codebook)
        unbucketed = {"variables": label_sets.variables, "label_sets": label_sets.sets}
        bucketed = {}

        with log.committing(log.next_number(), "snapshot") as batch:
            folder = f"{path}/{batch}"
            Folder(folder).write("buckets", str(buckets).encode())
            _write_bucketed_table(folder, buckets, "keys", keys)
            stored_keys = _read_bucketed_table(spark, folder, "keys")
            hot_keys = broadcast_if_small(stored_keys.filter("is_hot").select("person"))
            for module, records in modules.records.items():
                ordinary, hot = (
                    records.withColumn("person", _null_safe_person_hash()).join(
                        hot_keys, "person", how
                    )
                    for how in ("left_anti", "left_semi")
                )
                # Hashes do not compress, so drop them before the shuffle and recompute them after.
                repartitioned = ordinary.drop("person").repartition(
                    buckets, _null_safe_person_hash()
                )
                bucketed[module] = repartitioned.select(
                    _null_safe_person_hash().alias("person"), "*"
                )
                unbucketed[f"hot_{module}"] = hot.drop("person")
            run_concurrently(
                spark,
                *(
                    partial(_write_bucketed_table, folder, buckets, *table)
                    for table in bucketed.items()
                ),
                *(
                    partial(df.write.parquet, f"{folder}/{name}")
                    for name, df in unbucketed.items()
                ),
            )
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open the latest snapshot at `path`, registering its bucketed tables in the catalog."""
        if (latest_commit := next(CommitLog(path).newest_first(), None)) is None:
            raise FileNotFoundError(f"no module tables have been saved at {path}")
        folder = f"{path}/{latest_commit[1]}"
        sets, variables = (
            spark.read.parquet(f"{folder}/{n}") for n in ("label_sets", "variables")
        )
        codebook = LabelSets(sets, variables).codebook()
        ordinary = {
            module: _read_bucketed_table(spark, folder, module) for module in MODULES
        }
        hot = {
            module: spark.read.parquet(f"{folder}/hot_{module}") for module in MODULES
        }
        records = {
            m: union_by_name([ordinary[m].drop("person"), hot[m]]) for m in MODULES
        }
        keys = _read_bucketed_table(spark, folder, "keys")
        # Older stores contain only non-hot keys and have no `is_hot` column.
        if "is_hot" in keys.columns:
            keys = keys.filter("NOT is_hot").drop("is_hot")
        return cls(
            records, codebook, keys, Modules(ordinary, codebook), Modules(hot, codebook)
        )

    def join_people(self, columns: Mapping[str, Sequence[Column]]) -> DataFrame:
        """Override `Modules.join_people` to use bucketed joins, with a salted join for hot keys."""
        people = self.keys.select("person", *PERSON_KEY)
        for module, module_columns in columns.items():
            record_id = col("record_id").alias(f"{module}_id")
            records = self.ordinary.of_rounds(module).select(
                "person", record_id, *module_columns
            )
            people = people.join(records.hint("merge"), "person", "left")
        matched = people.dropna(
            how="all", subset=[f"{module}_id" for module in columns]
        )
        return matched.drop("person").unionByName(self.hot.join_people(columns))

    def respondents_with_roster(
        self, variables: Sequence[str] = consistency.ROSTER_BACKGROUND_VARIABLES
    ) -> DataFrame:
        """Join respondents to the roster by bucket, delegating hot keys to `consistency`."""
        roster = self.ordinary.records["hl"].withColumnRenamed(
            "record_id", "roster_record_id"
        )
        roster = roster.select(
            "person", "roster_record_id", "file_id", *variables
        ).hint("merge")
        keys = self.keys.withColumnRenamed("hl_records", "roster_matches").hint("merge")
        pairs = union_by_name(
            self.ordinary.records[module]
            .select("person", lit(module).alias("module"), "record_id")
            .join(keys, "person")
            .join(roster, "person", "left")
            for module in ("wm", "mn")
        )
        hot_pairs = consistency.respondents_with_roster(self.hot, variables)
        return (
            self.codebook.decode(pairs, variables)
            .select(hot_pairs.columns)
            .union(hot_pairs)
        )


def _null_safe_person_hash() -> Column:
    """Hash the person key, including a null flag per column because `xxhash64` skips nulls."""
    numeric_keys = [col(key).cast("long") for key in PERSON_KEY[1:]]
    return xxhash64("survey", *numeric_keys, *map(isnull, PERSON_KEY))


def _count_records_per_key(record_keys: DataFrame, hot_key_threshold: int) -> DataFrame:
    counts = [count_if(col("module") == m).alias(f"{m}_records") for m in MODULES]
    join_cardinality = math.prod(
        greatest(col(f"{m}_records"), lit(1.0)) for m in MODULES
    )
    has_hash_collision = count("*").over(Window.partitionBy("person")) > 1
    keys = record_keys.groupBy("person", *PERSON_KEY).agg(*counts)
    return keys.withColumn(
        "is_hot", (join_cardinality > hot_key_threshold) | has_hash_collision
    )


def _table_name(folder: str, name: str) -> str:
    return f"doorstep_{name}_{folder.rpartition('-')[2]}"


def _write_bucketed_table(
    folder: str, buckets: int, name: str, rows: DataFrame
) -> None:
    """Write a bucketed table from rows that already have one partition per bucket.

    The writer sorts by bucket ID first, which is constant within a task, so its sort is slow on
    unsorted input. The `observe` call stops Spark from optimising away the faster pre-sort.
    """
    sorted_rows = rows.sortWithinPartitions("person").observe(
        f"{name}_rows", count("*")
    )
    writer = sorted_rows.write.bucketBy(buckets, "person").sortBy("person")
    writer.saveAsTable(
        _table_name(folder, name), "parquet", path=Folder(f"{folder}/{name}").uri
    )


def _read_bucketed_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    table = _table_name(folder, name)
    uri = Folder(f"{folder}/{name}").uri
    if not spark.catalog.tableExists(table):
        location = uri.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"""CREATE TABLE {table} ({spark.read.parquet(uri).schema.toDDL()}) USING parquet
            CLUSTERED BY (person) SORTED BY (person)
            INTO {int(Folder(folder).read("buckets"))} BUCKETS LOCATION '{location}'"""
        )
    return spark.table(table)
