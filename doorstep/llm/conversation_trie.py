"""Build a trie of shared conversation prefixes and count the tokens that prefix sharing would save.

Conversations are split into blocks of a few turns and grouped by their cumulative block hashes. A
group without siblings is a linear chain of nodes; blocks are compared turn by turn only where
siblings diverge. Texts are never shuffled, and the number of passes is independent of trie depth.

Each node is owned by the smallest `conv_id` that passes through it. A subtree then consists of the
nodes that its root's conversations own from that depth on, so subtree sums need no tree traversal.
"""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    lag,
    lead,
    lit,
    pmod,
    posexplode,
    regexp_count,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from doorstep.llm.corpus import store, text_or_empty
from doorstep.llm.running_totals import (
    XOR,
    with_plain_totals_before,
    with_exclusive_running_totals,
)
from doorstep.llm.words import WORD
from doorstep.operators.joins import broadcast_if_small, union_by_name

# Salting spreads the join between a hot prefix's rows and their totals over up to this many tasks.
_NUM_SALTS = 1_024
# Conversations over 2 ** SEGMENT_BITS turns are split into segments of that many turn numbers or
# blocks.
SEGMENT_BITS = 12
_SUBTREE_METRICS = ("n_leaves", "saved_tokens")


class ConversationTrie:
    """Prefix trie over `turns`, a DataFrame of `conv_id`, integer `turn`, `role` and `text`.

    A conversation's rows are ordered by `turn` (nulls first), then by role and by the SHA-256 of
    the text. A null role or text is treated as empty, texts are not truncated, and a duplicate row
    counts as an additional turn. Rows with a null `conv_id` are ignored. `conversations` may list
    additional `conv_id`s, which end at the root if they have no turns. If there are no
    conversations, the trie has no nodes.

    Prefixes are compared by 128-bit hashes. `block_turns` affects performance, not the result.
    """

    def __init__(
        self,
        turns: DataFrame,
        conversations: DataFrame | None = None,
        block_turns: int = 4,
    ):
        self._turns = turns
        self._conversations = conversations
        self._block_turns = block_turns

    def nodes(self) -> DataFrame:
        """Return one row per distinct prefix of `depth` turns, including the empty root at depth 0.

        `node` is the prefix hash and `n_convs` the number of conversations with that prefix.
        `conv_id` is the smallest of their ids, `parent_conv_id` is the parent node's `conv_id`, and
        `n_children` counts the child nodes. Two metrics cover the subtree, including the node
        itself: `n_leaves` counts its leaves, and `saved_tokens` sums the word count of each node's
        last turn multiplied by that node's `n_convs - 1`.
        """
        steps = self._with_subtrees(self._steps()).withColumn("conv_id", col("owner"))
        min_aggs = [
            F.min(n).alias(n) for n in ("conv_id", "depth", "parent_conv_id", "n_convs")
        ]
        return steps.groupBy("node").agg(
            *min_aggs, *_sums("n_children", *_SUBTREE_METRICS)
        )

    def endings(self) -> DataFrame:
        """Return each `conv_id` with its terminal `node`, which identical conversations share."""
        return self._blocks.filter("is_last").select("conv_id", _node_id(col("turns")))

    @cached_property
    def _blocks(self) -> DataFrame:
        """One row per conversation and block, with its `turns` and cumulative hashes.

        `parent` hashes the prefix before the block, and `block` the prefix including it. Block 0
        contains only the root.
        """
        markers = self._lengths.select(
            "conv_id", explode(lit([False, True])).alias("is_end")
        )
        df = union_by_name([self._said, markers]).fillna({"is_end": False})
        return store(self._per_conversation(df, self._chained_blocks))

    @cached_property
    def _said(self) -> DataFrame:
        """Each `conv_id` and `turn` with a `said` struct of role, text digest and word count."""
        conv_id, turn = (col(name).cast("long") for name in ("conv_id", "turn"))
        info = struct(
            coalesce(col("role").cast("string"), lit("")).alias("role"),
            unhex(sha2(text_or_empty(), 256)).alias("digest"),
            regexp_count(text_or_empty(), lit(WORD)).alias("words"),
        )
        return store(
            self._turns.select(conv_id, turn, info.alias("said")).dropna(
                subset="conv_id"
            )
        )

    @cached_property
    def _lengths(self) -> DataFrame:
        """One row per `conv_id`, with its turn count in `n_turns`."""
        id_dfs = [self._said.selectExpr("conv_id", "1 AS n_turns")]
        if self._conversations is not None:
            id_dfs.append(
                self._conversations.select(col("conv_id").cast("long")).dropna()
            )
        return store(union_by_name(id_dfs).groupBy("conv_id").agg(*_sums("n_turns")))

    @cached_property
    def _long(self) -> DataFrame | None:
        """The `conv_id`s with too many turns for a single task, or None if there are none."""
        long_ids = self._lengths.filter(col("n_turns") > 1 << SEGMENT_BITS).select(
            "conv_id"
        )
        return None if long_ids.isEmpty() else broadcast_if_small(long_ids)

    def _per_conversation(self, df: DataFrame, transform: Callable) -> DataFrame:
        """Apply `transform`, which takes a DataFrame and a running-totals function.

        A short conversation is shuffled once and stays in one task for the whole transform. A long
        one goes through the same transform in segments, which are distributed across tasks.
        """
        if self._long is None:
            return transform(df.repartition("conv_id"), with_plain_totals_before)
        short_df, long_df = (
            df.join(self._long, "conv_id", how) for how in ("anti", "semi")
        )
        segmented = transform(
            long_df,
            lambda rows, *args: with_exclusive_running_totals(store(rows), *args),
        )
        return union_by_name(
            [
                transform(short_df.repartition("conv_id"), with_plain_totals_before),
                segmented,
            ]
        )

    def _chained_blocks(self, df: DataFrame, with_totals: Callable) -> DataFrame:
        """Number the turns between the root and end markers, then build hash-chained blocks."""
        sentinel = when(col("is_end"), 2**62).otherwise(-(2**62))
        df = df.withColumn(
            "segment", coalesce(shiftright("turn", SEGMENT_BITS), sentinel)
        )
        numbered = with_totals(df, "conv_id", ["turn", "said"], {"depth": lit(1)})

        turn = when(~col("is_end"), struct("depth", "said.*"))
        sorted_turns = sort_array(collect_list(turn))
        block_no = ceil((col("depth") - col("is_end").cast("int")) / self._block_turns)
        blocks = (
            numbered.groupBy("conv_id", block_no.alias("block_no"))
            .agg(sorted_turns.alias("turns"), F.max("is_end").alias("is_last"))
            .withColumn("segment", shiftright("block_no", SEGMENT_BITS))
        )

        # A block's hash includes the depths of its turns, so the hashes can be chained with XOR.
        hashes = dict(zip(("high", "low"), _hash_columns(col("turns"))))
        prefix_hash = array(
            [col(name).bitwiseXOR(half) for name, half in hashes.items()]
        )
        chained = with_totals(blocks, "conv_id", ["block_no"], hashes, XOR)
        return chained.withColumns(
            {"parent": array(*hashes), "block": prefix_hash}
        ).drop(*hashes)

    def _groups(self) -> DataFrame:
        """Group conversations by their prefix through each block; `diverges` flags siblings."""
        groups = store(
            self._blocks.groupBy("parent", "block", "turns").agg(
                F.min("conv_id").alias("conv_id"),
                count("*").alias("n_convs"),
                count_if("is_last").alias("n_ends"),
            )
        ).withColumn("salt", pmod(xxhash64("conv_id"), lit(_NUM_SALTS)))
        parents = groups.selectExpr(
            "block AS parent", "conv_id AS parent_conv_id"
        ).hint("merge")
        parent_stats = _totals_by_salt(
            groups, "parent", (count("*") > 1).alias("diverges")
        )
        parent_stats = parent_stats.join(parents, "parent").hint("merge")
        joined = groups.join(parent_stats, ["parent", "salt"], "left")
        return store(joined.fillna({"diverges": False}))

    def _steps(self) -> DataFrame:
        """Return one row per group and turn, with its node's `owner`, `n_convs` and `n_ends`."""
        length = col("place") + 1
        steps = (
            self._groups()
            .select("*", posexplode("turns").alias("place", "turn"))
            .select(
                "*", "turn.depth", "turn.words", _node_id(F.slice("turns", 1, length))
            )
            .withColumn(
                "n_ends", when(length == size("turns"), col("n_ends")).otherwise(0)
            )
            .drop("parent", "turns", "turn", "place")
        )
        diverging = steps.filter("diverges")
        owner = F.min("conv_id").alias("owner")
        totals = _totals_by_salt(diverging, "node", owner, *_sums("n_convs", "n_ends"))
        merged = diverging.drop("n_convs", "n_ends").join(
            totals.hint("merge"), ["node", "salt"]
        )
        chains = steps.filter("NOT diverges").withColumn("owner", col("conv_id"))
        return store(chains.unionByName(merged).drop("salt"))

    def _with_subtrees(self, steps: DataFrame) -> DataFrame:
        """Add each step's parent and its group's share of the child count and subtree metrics."""
        is_owner = (col("conv_id") == col("owner")).cast("long")
        steps = steps.withColumns(
            {
                "owns": is_owner,
                "n_leaves": is_owner * (col("n_ends") == col("n_convs")).cast("long"),
                "saved_tokens": is_owner * (col("n_convs") - 1) * zeroifnull("words"),
            }
        )
        bottom_up = Window.partitionBy("block").orderBy(desc("depth"))
        running = bottom_up.rowsBetween(Window.unboundedPreceding, 0)
        return steps.join(
            self._beyond_blocks(steps).hint("merge"), "block"
        ).withColumns(
            {
                name: F.sum(name).over(running) + col(f"later_{name}")
                for name in _SUBTREE_METRICS
            }
            | {
                "n_children": coalesce(lag("owns").over(bottom_up), "branches"),
                "parent_conv_id": coalesce(
                    lead("owner").over(bottom_up), "parent_conv_id"
                ),
            }
        )

    def _beyond_blocks(self, steps: DataFrame) -> DataFrame:
        """Per group, sum the metrics of the nodes that its conversations own in later blocks.

        `branches` counts the children of the group's last node.
        """
        block_no = ceil(col("depth") / self._block_turns)
        owned = steps.filter("owns = 1").withColumn("block_no", block_no)
        block_starts = owned.filter(pmod(col("depth") - 1, lit(self._block_turns)) == 0)
        block_dfs = [
            self._blocks.select("conv_id", "block_no", "block"),
            owned.select("conv_id", "block_no", *_SUBTREE_METRICS),
            block_starts.selectExpr(
                "conv_id", "block_no - 1 AS block_no", "1 AS branches"
            ),
        ]
        later_metrics = {f"later_{name}": col(name) for name in _SUBTREE_METRICS}

        def sum_later_blocks(df: DataFrame, with_totals: Callable) -> DataFrame:
            blocks = df.groupBy("conv_id", "block_no")
            blocks = blocks.agg(
                F.max("block").alias("block"), *_sums("branches", *_SUBTREE_METRICS)
            )
            blocks = blocks.withColumn("segment", -shiftright("block_no", SEGMENT_BITS))
            return with_totals(blocks, "conv_id", [desc("block_no")], later_metrics)

        suffix_sums = self._per_conversation(union_by_name(block_dfs), sum_later_blocks)
        return suffix_sums.groupBy("block").agg(*_sums("branches", *later_metrics))


def _totals_by_salt(df: DataFrame, key: str, *aggs: Column) -> DataFrame:
    """Aggregate by `key` and replicate each result for every distinct `salt` of that key."""
    salted = df.groupBy(key).agg(*aggs, collect_set("salt").alias("salt"))
    return salted.withColumn("salt", explode("salt"))


def _hash_columns(*cols: Column) -> list[Column]:
    return [xxhash64(lit(seed), *cols) for seed in range(2)]


def _node_id(turns_in_block: Column) -> Column:
    return array(_hash_columns(col("parent"), turns_in_block)).alias("node")


def _sums(*names: str) -> list[Column]:
    return [zeroifnull(F.sum(name)).alias(name) for name in names]
