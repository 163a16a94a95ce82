"""Mix the sources of a corpus to target weights by systematic sampling.

Within each source, documents are sorted and their expected copy counts are accumulated from a
single random offset. A document is sampled once for each integer in its interval of the cumulative
sum, so it gets its expected count rounded up or down. Sorting by size keeps each source's sampled
word count within one maximum document length of its target.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from doorstep.llm.corpus import (
    ROW_KEY,
    doc_id,
    deduplicate_by_row_key,
    row_key,
    store,
    text_or_empty,
)
from doorstep.llm.words import WORD
from doorstep.operators.joins import broadcast_if_small, join_null_safe
from doorstep.operators.numbering import number_rows

_OFFSETS = 1 << 16


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin, in code point order with nulls last."""
    sources = number_rows(docs.select("source").distinct(), ["source"])
    weight = lit([float(w) for w in weight_cycle])[
        (col("row_no") % len(weight_cycle)).cast("int")
    ]
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Return `doc_id`, `ROW_KEY`, `size`, `source_size`, `target` and `copies` per input row.

    Sizes are word counts. A total of `budget` times the corpus size is allocated to sources by
    `weights`, a table of `source` and `weight`. Each target is capped at `max_epochs` times its
    source's size, and the excess is redistributed. The plan is deterministic for a given input and
    `seed`, regardless of partitioning.

    Null text has size 0. A null source is treated like any other. Sources with no weight or no
    words yield no copies. Ties in size are broken by key, and duplicate rows are each sampled.
    """
    word_count = regexp_count(text_or_empty(), lit(WORD)).cast("long")
    doc_sizes = store(
        docs.select(doc_id(), *row_key("source"), "source", word_count.alias("size"))
    )
    targets = broadcast_if_small(
        _compute_source_targets(doc_sizes, weights, budget, max_epochs)
    )
    ranked_docs = number_rows(
        doc_sizes, ["size", "key_hash", "key_id"], within=["source"]
    )

    # The expected copy count is constant within a source, so the prefix sum reduces to a product.
    expected_copies = zeroifnull(try_divide("target", "source_size"))
    offset = pmod(xxhash64("source", lit(seed)), lit(_OFFSETS)) / _OFFSETS
    start, end = (floor((col("row_no") + n) * expected_copies + offset) for n in (0, 1))
    return join_null_safe(ranked_docs, targets, ["source"], "inner").select(
        "doc_id",
        *ROW_KEY,
        "size",
        "source_size",
        "target",
        (end - start).alias("copies")
    )


def mix_sources(docs: DataFrame, weights: DataFrame, **plan_options) -> DataFrame:
    """Return the mixed corpus, replicating each full row by its copy count from `plan_mix`."""
    plan = plan_mix(docs, weights, **plan_options).filter("copies > 0")
    copy_counts = plan.groupBy(ROW_KEY).agg(F.sum("copies").alias("copies"))
    sampled = deduplicate_by_row_key(docs, ["source"]).join(
        copy_counts.hint("merge"), ROW_KEY
    )
    return sampled.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    Increase the words per unit of weight until no additional source reaches its cap.
    """
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = store(
        join_null_safe(source_sizes, weights, ["source"], "left").fillna(
            {"weight": 0.0}
        )
    )
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)

    words_per_weight = 0.0
    while True:
        is_capped = cap <= words_per_weight * weight
        remaining_budget = budget * F.sum("source_size") - zeroifnull(
            F.sum(when(is_capped, cap))
        )
        (next_words_per_weight,) = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(cap, words_per_weight * weight)
            ).drop("weight")
        words_per_weight = next_words_per_weight
