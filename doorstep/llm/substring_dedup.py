"""Deduplicate repeated word sequences across the corpus using sharded FM-indexes.

Querying every shard with every document would be quadratic, so the data is sharded by content:

1. Each window of words gets an anchor (minimizer): its n-gram with the smallest hash. Identical
   windows have the same anchor. Consecutive windows that share an anchor form a passage.
2. Passages whose anchor occurs only once cannot contain a repeat and are filtered out. Identical
   passages are deduplicated, so a text with a million copies is indexed once.
3. Passages are sharded by anchor. Each shard is indexed and then queried with its own passages.
   Matching statistics of at least the window length give the repeated intervals.
4. A hot anchor with many distinct passages, such as a boilerplate line, would skew its shard.
   Those passages go through the same steps again, with each whole window as its own anchor.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, lit, struct

from doorstep.llm.corpus import ROW_KEY, doc_id, row_key, store, text_or_empty
from doorstep.llm.fm_index import FMIndex
from doorstep.llm.words import (
    RollingHashes,
    WordIndex,
    sizes_to_offsets,
    concat_ranges,
    slice_batches,
)
from doorstep.operators.joins import join_null_safe
from doorstep.session import repartition_fixed

_PASSAGE_KEY = ["anchor", "fingerprint"]


def remove_repeated_substrings(
    docs: DataFrame,
    window: int = 35,
    anchor_words: int = 10,
    shard_words: int = 400_000,
    crowd: int = 256,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_removed`, `removed` spans and cleaned `text` per input row.

    A word is removed if it is part of `window` consecutive words that also occur at another
    position in any document. All occurrences are removed, including the first. Spans are word
    offsets with an exclusive end, and `text` is the remaining words joined by single spaces.

    Null or empty text has no words. Rows with the same text are duplicates regardless of their id.
    The other parameters only affect partitioning: `anchor_words` is the anchor length,
    `shard_words` the target index size, and `crowd` the skew threshold in passages per anchor.
    """
    texts = docs.select(doc_id(), *row_key(), text_or_empty())
    weighted_texts = texts.drop("doc_id").withColumn("copies", lit(1).cast("long"))
    intervals = _find_repeated_intervals(
        weighted_texts, window, min(anchor_words, window), shard_words, crowd
    )
    repeats = collect_set(struct("start", "end")).alias("repeats")
    repeats_by_text = store(intervals.groupBy(ROW_KEY).agg(repeats))
    annotated = texts.join(repeats_by_text.hint("merge"), ROW_KEY, "left").drop(
        *ROW_KEY
    )
    schema = (
        "doc_id long, n_words long, n_removed long, "
        "removed array<struct<start: long, end: long>>, text string"
    )
    return annotated.mapInArrow(
        lambda batches: map(_remove_spans, slice_batches(batches)), schema
    )


def _find_repeated_intervals(
    texts: DataFrame, window: int, anchor_words: int, shard_words: int, crowd: int
) -> DataFrame:
    """Find repeated intervals in texts keyed by `ROW_KEY`, each occurring `copies` times."""
    locations = store(_locate_passages(texts, window, anchor_words))
    anchor_counts = locations.groupBy("anchor").agg(F.sum("copies").alias("uses"))
    locations = store(
        join_null_safe(
            locations, anchor_counts.filter("uses > 1"), ["anchor"], "left_semi"
        )
    )
    passages = store(_read_distinct_passages(texts, locations))

    hot_anchors = (
        passages.groupBy("anchor").count().filter(col("count") > crowd).select("anchor")
    )
    if anchor_words == window or (hot_anchors := store(hot_anchors)).isEmpty():
        matches = _search_shards(passages, window, shard_words)
    else:
        hot_passages = passages.join(hot_anchors, "anchor", "left_semi")
        hot_texts = hot_passages.withColumnsRenamed(dict(zip(_PASSAGE_KEY, ROW_KEY)))
        hot_matches = store(
            _find_repeated_intervals(hot_texts, window, window, shard_words, crowd)
        )
        matches = _search_shards(
            passages.join(hot_anchors, "anchor", "left_anti"), window, shard_words
        )
        matches = matches.unionByName(
            hot_matches.withColumnsRenamed(dict(zip(ROW_KEY, _PASSAGE_KEY)))
        )

    start = col("place") + col("start")
    end = col("place") + col("end")
    return locations.join(matches.hint("merge"), _PASSAGE_KEY).select(
        *ROW_KEY, start.alias("start"), end.alias("end")
    )


def _locate_passages(texts: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """Return each passage's word offset (`place`), `size`, anchor hash and content fingerprint."""

    def locate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = WordIndex(batch["text"])
            text_idx, starts = words.windows(window)
            if not len(starts):
                continue
            hasher = RollingHashes(words)
            hashes = hasher.of(
                np.arange(len(words.starts) - anchor_words + 1), anchor_words
            )
            anchors = _sliding_minimum(hashes, window - anchor_words + 1)[starts]
            anchor_expires = hashes[starts[:-1]] == anchors[:-1]
            is_boundary = (
                anchor_expires
                | (anchors[1:] != anchors[:-1])
                | (text_idx[1:] != text_idx[:-1])
            )
            first_windows = np.flatnonzero(np.append(True, is_boundary))
            sizes = np.diff(first_windows, append=len(starts)) + window - 1
            passage_columns = {
                "place": (
                    starts[first_windows] - words.first[text_idx[first_windows]]
                ).astype(np.int32),
                "size": sizes.astype(np.int32),
                "anchor": anchors[first_windows].view(np.int64),
                "fingerprint": hasher.of(starts[first_windows], sizes).view(np.int64),
            }
            passthrough = {
                name: batch[name].take(text_idx[first_windows])
                for name in (*ROW_KEY, "copies")
            }
            yield pa.record_batch(passthrough | passage_columns)

    passage_schema = "place int, size int, anchor long, fingerprint long"
    return texts.mapInArrow(
        locate_partition, f"key_id long, key_hash long, copies long, {passage_schema}"
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while shift := min(covered, width - covered):
        values = np.minimum(values[:-shift], values[shift:])
        covered = covered + shift
    return values


def _read_distinct_passages(texts: DataFrame, locations: DataFrame) -> DataFrame:
    """Deduplicate passages, summing `copies` and extracting `text` from the first occurrence."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words, spans = WordIndex(batch["text"]), batch["wanted"].flatten()
            text_idx = np.repeat(np.arange(len(batch)), batch["wanted"].value_lengths())
            starts, sizes = (spans.field(name).to_numpy() for name in ("place", "size"))
            passages = words.joined(
                concat_ranges(words.first[text_idx] + starts, sizes), sizes
            )
            passthrough = {
                name: spans.field(name) for name in (*_PASSAGE_KEY, "copies")
            }
            yield pa.record_batch(passthrough | {"text": passages})

    first_occurrence = F.min(struct(*ROW_KEY, "place", "size")).alias("first")
    distinct = locations.groupBy(_PASSAGE_KEY).agg(
        first_occurrence, F.sum("copies").alias("copies")
    )
    span_list = collect_list(struct(*_PASSAGE_KEY, "copies", "place", "size")).alias(
        "wanted"
    )
    spans_by_text = distinct.select("*", "first.*").groupBy(ROW_KEY).agg(span_list)
    source_texts = texts.dropDuplicates(ROW_KEY).join(
        spans_by_text.hint("merge"), ROW_KEY
    )
    schema = "anchor long, fingerprint long, copies long, text string"
    return source_texts.select("text", "wanted").mapInArrow(extract_passages, schema)


def _search_shards(passages: DataFrame, window: int, shard_words: int) -> DataFrame:
    """Find repeated intervals within passages. Each task holds one shard in memory at a time."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, word_count = [], 0
        for batch in slice_batches(batches, size=shard_words):
            if word_count >= shard_words:
                # Split on an anchor boundary so that no anchor spans two shards.
                last_anchor = pending[-1]["anchor"][-1].as_py()
                boundary = np.searchsorted(
                    batch["anchor"].to_numpy(), last_anchor, "right"
                )
                if boundary < len(batch):
                    yield _search_shard([*pending, batch[:boundary]], window)
                    batch = batch[boundary:]
                    pending = []
                    word_count = 0
            pending.append(batch)
            word_count += (
                len(batch) + pc.sum(pc.count_substring(batch["text"], " ")).as_py()
            )
        if pending:
            yield _search_shard(pending, window)

    sharded = repartition_fixed(passages, "anchor").sortWithinPartitions("anchor")
    return sharded.mapInArrow(
        search_partition, "anchor long, fingerprint long, start long, end long"
    )


def _search_shard(batches: list[pa.RecordBatch], window: int) -> pa.RecordBatch:
    shard = pa.concat_batches(batches)
    words = pc.split_pattern(shard["text"], " ")
    symbols = words.flatten().dictionary_encode().indices.to_numpy() + 1
    sizes = words.value_lengths().to_numpy()
    # A passage always matches itself, which only counts as a repeat if it has multiple copies.
    min_occurrences = np.where(shard["copies"].to_numpy() > 1, 1, 2)
    lengths = FMIndex(symbols, sizes).matching_statistics(
        symbols, sizes, min_occurrences
    )

    offsets = sizes_to_offsets(sizes)
    maximal_matches = np.flatnonzero(
        (lengths >= window) & (lengths >= np.roll(lengths, 1))
    )
    passage_idx = np.searchsorted(offsets, maximal_matches, "right") - 1
    starts = maximal_matches - offsets[passage_idx]
    passthrough = {name: shard[name].take(passage_idx) for name in _PASSAGE_KEY}
    return pa.record_batch(
        passthrough | {"start": starts, "end": starts + lengths[maximal_matches]}
    )


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = WordIndex(batch["text"])
    repeats = batch["repeats"]
    # Pad each text by one position so that spans from adjacent texts do not merge.
    text_offsets = words.first + np.arange(len(words.first))
    base_offsets = np.repeat(text_offsets[:-1], repeats.value_lengths().fill_null(0))
    start_counts, end_counts = (
        np.bincount(
            base_offsets + repeats.flatten().field(name).to_numpy(),
            minlength=text_offsets[-1],
        )
        for name in ("start", "end")
    )
    is_removed = np.cumsum(start_counts - end_counts) > 0

    bounds = np.flatnonzero(np.diff(is_removed, prepend=False)).reshape(-1, 2)
    span_offsets = np.searchsorted(bounds[:, 0], text_offsets)
    bounds -= np.repeat(text_offsets[:-1], np.diff(span_offsets))[:, None]
    spans = pa.StructArray.from_arrays(list(bounds.T.copy()), ["start", "end"])

    retained_idx = np.flatnonzero(~np.delete(is_removed, text_offsets[1:] - 1))
    retained_counts = np.diff(np.searchsorted(retained_idx, words.first))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "n_removed": words.counts - retained_counts,
            "removed": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            "text": words.joined(retained_idx, retained_counts),
        }
    )
