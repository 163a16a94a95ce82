"""Represent documents as sets of word shingles, pruned for use in a similarity join."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from doorstep.llm.corpus import ROW_KEY, doc_id, row_key, store, text_or_empty
from doorstep.llm.words import (
    RollingHashes,
    WordIndex,
    splitmix64,
    factorize_within_texts,
    concat_ranges,
    slice_batches,
)
from doorstep.operators.joins import join_null_safe

SET_KEY = ["set_hash", "set_check"]
BITMAP_COLUMNS = [f"bits_{n}" for n in range(4)]


class ShingleSets:
    """The shingle sets of a corpus. Shingles are compared by 64-bit hashes.

    - `documents`: one row per input row, with `doc_id`, `ROW_KEY`, `SET_KEY` and the set's `size`
    - `distinct`: one row per non-empty set, with `SET_KEY`, `set_id` and its smallest `doc_id`
    - `linkable`: candidate sets sharing at least `percent` of their shingles with other candidates,
      with `size`, the shared shingles as `tokens` (rarest first) and their parity `BITMAP_COLUMNS`
    """

    def __init__(self, docs: DataFrame, percent: int, width: int):
        self._percent, self._width = percent, width
        texts = docs.select(doc_id(), *row_key(), text_or_empty())
        self.documents = store(self._shingled(texts, share=0).drop("shingles"))
        self.distinct = store(
            self.documents.filter("size > 0")
            .groupBy(*SET_KEY, "size")
            .agg(F.min("doc_id").alias("doc_id"), F.min(struct(ROW_KEY)).alias("first"))
            .withColumn("set_id", monotonically_increasing_id())
        )
        candidate_keys = store(self._sieve(texts).select("set_id", "first.*"))
        candidate_docs = texts.dropDuplicates(ROW_KEY).join(
            candidate_keys.hint("merge"), ROW_KEY
        )
        sets = self._shingled(candidate_docs.select("set_id", "text"), share=1)
        sets = store(sets.drop(*SET_KEY))
        set_shingles = sets.select(
            "set_id", "size", explode("shingles").alias("shingle")
        )
        self.linkable = store(
            order_by_rarity(set_shingles).filter(self._is_enough(col("shared")))
        )

    def _is_enough(self, shared_count: Column) -> Column:
        return 100 * shared_count >= self._percent * col("size")

    def _sieve(self, texts: DataFrame) -> DataFrame:
        """Prune sets that provably have too many unshared shingles to be similar to any other.

        Most sets consist almost entirely of unshared shingles, so counting them in a subrange of
        the hash space is enough. Sets that pass this prefilter go on to the full count.
        """
        sampled = self._shingled(
            texts.select("text"), share=1.5 * (1 - self._percent / 100)
        )
        by_shingle = sampled.select(
            "set_hash", explode("shingles").alias("shingle")
        ).groupBy("shingle")
        by_shingle = by_shingle.agg(
            F.min("set_hash").alias("set_hash"), F.max("set_hash").alias("last")
        )
        unshared_counts = (
            by_shingle.filter("set_hash = last")
            .groupBy("set_hash")
            .agg(count("*").alias("own"))
        )
        # A hash collision merges the counts of different sets, making them unsafe for pruning.
        has_unique_hash = count("*").over(Window.partitionBy("set_hash")) == 1
        with_counts = self.distinct.join(
            unshared_counts.hint("merge"), "set_hash", "left"
        )
        with_counts = with_counts.withColumn(
            "own", zeroifnull(when(has_unique_hash, col("own")))
        )
        return with_counts.filter(self._is_enough(col("size") - col("own")))

    def _shingled(self, texts: DataFrame, share: float) -> DataFrame:
        """Replace `text` with `SET_KEY`, `size` and the `shingles` in `share` of the hash space."""
        width = self._width

        def shingle_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                hashes, offsets = _hash_distinct_shingles(batch["text"], width)
                sampled_indices = np.flatnonzero(hashes >> 48 < round(share * 2**16))
                sampled_offsets = np.searchsorted(sampled_indices, offsets).astype(
                    np.int32
                )
                shingle_cols = {
                    "set_hash": _sums(hashes, offsets),
                    "set_check": _sums(splitmix64(hashes), offsets),
                    "size": np.diff(offsets),
                    "shingles": pa.ListArray.from_arrays(
                        sampled_offsets, hashes[sampled_indices].view(np.int64)
                    ),
                }
                passthrough_cols = {
                    name: batch[name] for name in batch.schema.names if name != "text"
                }
                yield pa.record_batch(passthrough_cols | shingle_cols)

        passthrough_fields = [
            f"{name} long" for name in texts.columns if name != "text"
        ]
        shingle_schema = (
            "set_hash long, set_check long, size long, shingles array<long>"
        )
        return texts.mapInArrow(
            shingle_batches, ", ".join([*passthrough_fields, shingle_schema])
        )


def order_by_rarity(set_shingles: DataFrame, *leading_sort_cols: str) -> DataFrame:
    """Aggregate one row per `shingle` into sets, dropping shingles that occur in only one set.

    Each set gets its `shared` shingle count, their parity bitmap in `BITMAP_COLUMNS`, and the
    shingles as `tokens`, sorted by `leading_sort_cols` and then by ascending frequency. All other
    columns form the grouping key.
    """
    shared_shingles = set_shingles.groupBy("shingle").count().filter("count > 1")
    bit_mask = expr("shiftleft(1L, int(shingle & 63))")
    word_index = pmod(shiftright("shingle", 6), lit(len(BITMAP_COLUMNS)))
    bitmap = [
        bit_xor(when(word_index == n, bit_mask).otherwise(0)).alias(name)
        for n, name in enumerate(BITMAP_COLUMNS)
    ]
    tokens = sort_array(collect_list(struct(*leading_sort_cols, "count", "shingle")))[
        "shingle"
    ]
    return (
        join_null_safe(
            set_shingles, shared_shingles.hint("merge"), ["shingle"], "inner"
        )
        .groupBy(set_shingles.drop("shingle", *leading_sort_cols).columns)
        .agg(count("*").alias("shared"), tokens.alias("tokens"), *bitmap)
    )


def _hash_distinct_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct shingle hashes, and the per-text offsets."""
    words = WordIndex(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, width)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    text_indices = np.repeat(np.arange(len(counts)), counts)
    hashes = RollingHashes(words).of(
        concat_ranges(words.first[:-1], counts), widths[text_indices]
    )
    is_first = (
        np.diff(
            np.maximum.accumulate(factorize_within_texts(hashes, text_indices)),
            prepend=-1,
        )
        > 0
    )
    return hashes[is_first], np.searchsorted(
        text_indices[is_first], np.arange(len(counts) + 1)
    )


def _sums(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.append(np.uint64(0), np.cumsum(hashes))[offsets]).view(np.int64)
