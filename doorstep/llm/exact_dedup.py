"""Find exact duplicate texts with an extendible hash index, using only built-in Spark functions.

A text's key is a hash of its bytes. The directory maps the leading bits of a key to a bucket, so a
bucket is a key range. While any bucket is over capacity, the directory doubles and only the
overfull buckets split. Each task owns a range of buckets and chains the distinct texts of a key by
comparing their bytes, so a hash collision never merges two different texts.

Splitting cannot separate duplicates of one text. A bucket skewed by duplicates is spread over
overflow pages, each assigned to a task, and only the first duplicate on each page is compared
again. The directory and pages are stored as Parquet files in the shared folder. Texts are shuffled
once, or twice if the directory is too large to broadcast.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    max_by,
    pmod,
    row_number,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from doorstep.llm.corpus import (
    doc_id,
    restore_rows,
    pack_row_without_text,
    store,
    text_or_empty,
)
from doorstep.operators.joins import broadcast_if_small, join_null_safe

BUCKET_BYTES = 64 << 20
KEY_BITS = 62

# A bucket fits at least this many keys regardless of text size, which limits the directory depth.
_MIN_KEYS_PER_BUCKET = 32
_BUCKETS_PER_TASK = 8
_PAGE_TO_BUCKET_BYTES = 4


def find_exact_duplicates(
    docs: DataFrame,
    carried: Sequence[Column | str] = (),
    bucket_bytes: int = BUCKET_BYTES,
    key_bits: int = KEY_BITS,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the `carried` columns for each row.

    Among rows with identical texts, the one with the largest id is kept, and `keep_id` is that id.
    A null text equals an empty one, and a null id sorts lowest. If several rows tie for the
    largest id, exactly one is kept. `bucket_bytes` and `key_bits` do not affect the result.
    """
    ranked = _deduplicate_within_pages(
        _records(docs, struct(doc_id(), *carried), bucket_bytes, key_bits)
    )
    needs_merge = col("overflows") & col("first_on_page")
    pages = store(ranked.withColumn("bytes", when(needs_merge, col("bytes"))))

    join_keys = ["key", "page", "chain_no"]
    single_page = pages.filter("NOT overflows").withColumn("keep_page", col("page"))
    overflow = pages.filter("overflows").drop("keep_id", "group_size")
    entries = single_page.unionByName(
        overflow.join(_merge_overflow_pages(pages), join_keys)
    )
    is_kept = col("first_on_page") & (col("page") == col("keep_page"))
    extra_cols = [
        col("carried")[name].alias(name) for name in docs.select(*carried).columns
    ]
    return entries.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), *extra_cols
    )


def drop_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES, key_bits: int = KEY_BITS
) -> DataFrame:
    """Deduplicate by text, returning the row with the largest id unchanged.

    Texts and ids are compared as in `find_exact_duplicates`. Ties are broken by the remaining
    columns, so the result is deterministic. Those columns are shuffled along with the text, which
    avoids a join back to the corpus.
    """
    records = _records(docs, pack_row_without_text(), bucket_bytes, key_bits)
    tie_breaker = to_json("carried")
    single_page, overflow = (
        _deduplicate_within_pages(records.filter(condition), tie_breaker.desc()).filter(
            "first_on_page"
        )
        for condition in ("pages = 1", "pages > 1")
    )
    max_id_row = max_by("carried", struct("doc_id", tie_breaker))
    deduped = single_page.select("bytes", "carried").union(
        overflow.groupBy("bytes").agg(max_id_row)
    )
    return restore_rows(deduped, "carried", col("bytes").cast("string"))


def build_directory(
    records: DataFrame, bucket_bytes: int, key_bits: int
) -> tuple[DataFrame, int]:
    """Build the directory for rows of `key` and `bytes`, and return it with its global depth.

    Each `slot` has its `bucket` (identified by the bucket's first slot), that bucket's
    `local_depth` and its number of `pages`. A small corpus gets smaller buckets, so that no task
    is idle.
    """
    size = length("bytes")
    key_sizes = store(
        records.groupBy("key").agg(F.max(size).alias("once"), F.sum(size).alias("all"))
    )
    num_keys, unique_bytes = key_sizes.agg(
        count("*"), zeroifnull(F.sum("once"))
    ).first()
    capacity = max(
        1,
        min(
            bucket_bytes,
            unique_bytes // (_BUCKETS_PER_TASK * _num_shuffle_partitions(records)),
        ),
    )
    used_bytes = F.sum(least("once", lit(capacity / _MIN_KEYS_PER_BUCKET)))

    # Start at the depth that even a perfectly uniform hash would need.
    depth = math.floor(
        math.log2(max(1, min(unique_bytes / capacity, num_keys / _MIN_KEYS_PER_BUCKET)))
    )
    directory = records.sparkSession.range(1 << depth).toDF("slot")
    directory = directory.withColumn("local_depth", lit(depth))
    while True:
        slots = key_sizes.groupBy(_directory_slot(depth, key_bits).alias("slot"))
        slots = store(
            slots.agg(
                (used_bytes > capacity).alias("overfull"), F.sum("all").alias("load")
            )
        )
        directory = directory.join(slots, "slot", "left")
        if slots.filter("overfull").isEmpty():
            break
        directory = _double_directory(directory)
        depth = depth + 1

    unused_bits = f"{depth} - local_depth"
    bucket = expr(f"shiftleft(shiftright(slot, {unused_bits}), {unused_bits})")
    bucket_load = F.sum("load").over(Window.partitionBy("bucket"))
    num_pages = greatest(ceil(bucket_load / (_PAGE_TO_BUCKET_BYTES * capacity)), lit(1))
    directory = directory.withColumn("bucket", bucket).withColumn("pages", num_pages)
    return store(directory.select("slot", "local_depth", "bucket", "pages")), depth


def assign_buckets(
    records: DataFrame, directory: DataFrame, depth: int, key_bits: int
) -> DataFrame:
    """Add `bucket`, `pages`, `page` and the `owner` partition to rows of `doc_id` and `key`.

    The page is also salted with the input partition id, which spreads out duplicates whose ids are
    equal or null.
    """
    salt = xxhash64("doc_id", spark_partition_id())
    buckets = broadcast_if_small(
        directory.select("slot", "bucket", "pages"), known_bytes=24 << depth
    )
    num_partitions = _num_shuffle_partitions(records)
    partition_id = (
        shiftright(col("bucket") * num_partitions, depth) + col("page")
    ) % num_partitions
    return (
        records.withColumns({"slot": _directory_slot(depth, key_bits), "salt": salt})
        .join(buckets, "slot")
        .withColumn("page", pmod("salt", "pages"))
        .withColumn("owner", partition_id.cast("int"))
        .drop("slot", "salt")
    )


def _records(
    docs: DataFrame, carried: Column, bucket_bytes: int, key_bits: int
) -> DataFrame:
    """Select `doc_id`, `bytes`, `key` and `carried`, then build a directory and assign buckets."""
    text_bytes = text_or_empty().cast("binary").alias("bytes")
    records = docs.select(doc_id(), text_bytes, carried.alias("carried"))
    records = records.withColumn(
        "key", shiftrightunsigned(xxhash64("bytes"), 64 - key_bits)
    )
    return assign_buckets(
        records, *build_directory(records, bucket_bytes, key_bits), key_bits
    )


def _num_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _directory_slot(depth: int, key_bits: int) -> Column:
    return shiftright("key", key_bits - depth)


def _double_directory(directory: DataFrame) -> DataFrame:
    """Split each slot in two. Both halves share the same bucket unless it was overfull."""
    child_slots = array(2 * col("slot"), 2 * col("slot") + 1)
    new_depth = col("local_depth") + zeroifnull(col("overfull").cast("int"))
    return directory.select(
        explode(child_slots).alias("slot"), new_depth.alias("local_depth")
    )


def _deduplicate_within_pages(records: DataFrame, *tie_breakers: Column) -> DataFrame:
    """Add each record's position in its key's collision chain and its per-page duplicate stats."""
    partitioned = records.repartitionById(_num_shuffle_partitions(records), "owner")
    chain_window = Window.partitionBy("key", "owner", "page").orderBy("bytes")
    text_window = Window.partitionBy("key", "owner", "page", "bytes")
    text_window = text_window.orderBy(desc("doc_id"), *tie_breakers)
    full_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = partitioned.withColumns(
        {
            "first_on_page": row_number().over(text_window) == 1,
            "keep_id": F.max("doc_id").over(full_window),
            "group_size": count("*").over(full_window),
            "chain_no": dense_rank().over(chain_window),
            "overflows": col("pages") > 1,
        }
    )
    return ranked.drop("pages", "owner")


def _merge_overflow_pages(pages: DataFrame) -> DataFrame:
    """Return the overall `keep_id`, `keep_page` and `group_size` for each overflow page's texts."""
    first_rows = pages.filter("overflows AND first_on_page")
    totals = first_rows.groupBy("key", "bytes").agg(
        F.max("keep_id").alias("keep_id"),
        F.max(struct("keep_id", "page"))["page"].alias("keep_page"),
        F.sum("group_size").alias("group_size"),
    )
    locations = first_rows.select("key", "page", "chain_no", "bytes")
    return join_null_safe(
        locations, totals.hint("merge"), ["key", "bytes"], "inner"
    ).drop("bytes")
