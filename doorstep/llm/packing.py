"""Pack document pieces into training sequences using sum-of-squares bin packing.

Let N(g) be the number of open sequences with g tokens of free space. Each piece is placed to
minimize the sum of squares of all N(g) (Csirik et al., 2006). This keeps gaps of every size
available, so later pieces tend to find an exact fit. Sequences left unfilled at the end are
repacked for as long as that reduces the sequence count: first within a batch, and then together
with the unfilled sequences from other batches.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from doorstep.llm.corpus import store
from doorstep.operators.joins import union_by_name
from doorstep.session import repartition_fixed


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, batch_pieces: int = 8192
) -> DataFrame:
    """Pack rows by `length` and add `sequence_id` and `offset`, replacing them if already present.

    A sequence's pieces are contiguous from offset 0 and total at most `capacity` tokens. Pieces
    are hashed into batches of about `batch_pieces`, and each batch is packed by one task, longest
    piece first. Ties go to the tightest gap. Unfilled sequences are reshuffled into new batches
    until they fit in a single batch or a round no longer reduces the sequence count. Duplicate
    rows are each packed. A piece whose length is null, below 1 or above `capacity` gets nulls.
    """
    inputs = pieces.drop("sequence_id", "offset")
    numbered = store(
        inputs.select(
            monotonically_increasing_id().alias("number"), struct("*").alias("piece")
        )
    )
    with_length = numbered.withColumn("length", zeroifnull("piece.length").cast("long"))
    fits = col("length").between(1, capacity)
    initial_cols = {
        "sequence_id": col("number"),
        "offset": expr("0L"),
        "unfilled": lit(True),
    }
    pending = with_length.filter(fits).withColumns(initial_cols)
    finalized = [with_length.filter(~fits)]
    n_pending_pieces = n_pending_sequences = pending.count()
    while True:
        n_batches = max(1, math.ceil(n_pending_pieces / batch_pieces))
        packed = _pack_in_batches(pending, capacity, n_batches, seed=len(finalized))
        if n_batches == 1:
            break
        packed = store(packed)
        n_previous_sequences = n_pending_sequences
        is_first = col("offset") == 0
        is_unfilled = col("unfilled")
        counts = packed.agg(
            *map(count_if, [is_first, is_first & is_unfilled, is_unfilled])
        )
        n_sequences, n_pending_sequences, n_pending_pieces = counts.first()
        # The first round may not help only because pieces that fit together were in different batches.
        if n_sequences == n_previous_sequences and len(finalized) > 1:
            break
        finalized.append(packed.filter(~is_unfilled))
        pending = packed.filter(is_unfilled)
    return union_by_name([*finalized, packed]).select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one training row per `sequence_id`, with its `length`, concatenated `ids` and `pieces`.

    `packed` holds tokenized pieces returned by `pack_pieces`, so no sequence exceeds its capacity.
    `pieces` lists each piece's `offset`, `length` and `doc_id` in order, for masking attention
    between documents. Pieces without a sequence are dropped.
    """
    pieces = sort_array(collect_list(struct("offset", "length", "doc_id", "ids")))
    sequences = packed.dropna(subset="sequence_id").groupBy("sequence_id")
    return sequences.agg(
        F.sum("length").alias("length"), pieces.alias("pieces")
    ).select(
        "sequence_id",
        "length",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def _pack_in_batches(
    pieces: DataFrame, capacity: int, n_batches: int, seed: int
) -> DataFrame:
    """Hash-partition sequences into batches and repack each batch.

    Sequences are never split across batches, so a batch can keep its existing packing if it cannot
    reduce the sequence count.
    """

    def pack_batch(batch: pa.Table) -> pa.Table:
        longest_first = batch.sort_by(
            [("length", "descending"), ("number", "ascending")]
        )
        return _repack_unfilled_sequences(longest_first.drop_columns("batch"), capacity)

    batch_id = pmod(xxhash64("sequence_id", lit(seed)), lit(n_batches))
    partitioned = repartition_fixed(pieces.withColumn("batch", batch_id), "batch")
    return partitioned.groupBy("batch").applyInArrow(pack_batch, pieces.schema)


def _repack_unfilled_sequences(pieces: pa.Table, capacity: int) -> pa.Table:
    """Repack unfilled sequences while that reduces the sequence count, and flag any left unfilled."""
    piece_ids, lengths, sequence_ids, offsets = (
        pieces[name].to_numpy().copy()
        for name in ("number", "length", "sequence_id", "offset")
    )
    while True:
        is_unfilled = ~np.isin(
            sequence_ids, sequence_ids[offsets + lengths == capacity]
        )
        bins, new_offsets = pack_sum_of_squares(lengths[is_unfilled], capacity)
        if len(np.unique(bins)) >= len(np.unique(sequence_ids[is_unfilled])):
            break
        sequence_ids[is_unfilled], offsets[is_unfilled] = (
            piece_ids[is_unfilled][bins],
            new_offsets,
        )
    columns = dict(zip(pieces.column_names, pieces.columns))
    return pa.table(
        columns
        | {"sequence_id": sequence_ids, "offset": offsets, "unfilled": is_unfilled}
    )


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in input order and return each item's bin and offset.

    A bin is identified by the index of its first item. Items that cannot be packed get bin -1.
    """
    bins_by_gap = [[] for _ in range(capacity + 1)]
    # Change in the sum when a bin leaves or enters a gap size. New and full bins do not count.
    remove_cost = np.full(capacity + 1, np.inf)
    add_cost = np.ones(capacity + 1)
    remove_cost[capacity] = add_cost[0] = 0

    def update_costs(gap: int) -> None:
        count = len(bins_by_gap[gap])
        remove_cost[gap], add_cost[gap] = (
            1 - 2 * count if count else np.inf
        ), 2 * count + 1

    bins = np.full(len(lengths), -1)
    offsets = np.zeros(len(lengths), np.int64)
    for item, length in enumerate(lengths.tolist()):
        if not 0 < length <= capacity:
            continue
        new_gap = int((remove_cost[length:] + add_cost[:-length]).argmin())
        bin_id, gap = item, new_gap + length
        if gap < capacity:
            bin_id = bins_by_gap[gap].pop()
            update_costs(gap)
        if new_gap:
            bins_by_gap[new_gap].append(bin_id)
            update_costs(new_gap)
        bins[item], offsets[item] = bin_id, capacity - gap
    return bins, offsets
