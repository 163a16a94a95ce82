"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering.

With shingles ordered from rarest to most common, two similar sets must share one of their first few
shingles (their prefix). Sets with the same size and prefix behave identically under every filter,
so they are collapsed into one group. Group pairs are filtered first, and only the remaining
candidates are expanded into set pairs and verified (Bouros, Ge and Mamoulis, 2012).

A cluster of near duplicates has quadratically many links (similar pairs), but only a few are needed
to connect it. Connected components are therefore found in two passes. The first compares each group
only with the leaders (representative sets) of its prefix shingles, which is linear. The second runs
the full join, but only between sets that are not yet connected.

To count links, each set is encoded as a diff against its component's core. Two sets containing j
and k of the core's c shingles share j + k - c shingles, plus one for each difference they have in
common. Links guaranteed by j + k - c alone are counted with a running total, without materializing
pairs. Only links that depend on a common difference are materialized, by running the same join on
the diffs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    arrays_overlap,
    bit_and,
    bit_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    posexplode,
    reverse,
    row_number,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from doorstep.llm.components import connected_components
from doorstep.llm.corpus import ROW_KEY, deduplicate_by_row_key, store
from doorstep.llm.shingles import BITMAP_COLUMNS, SET_KEY, ShingleSets, order_by_rarity
from doorstep.operators.joins import find_hot_keys, salted_join, join_null_safe

_CORE_SAMPLE_SIZE = 9
# Ordering by rarity scatters the shingles of one edit among a set's other differences.
_DIFFERENCE_CACHE_SIZE = 32


class JaccardJoin:
    """Link documents whose shingle sets have a Jaccard similarity of at least `percent` percent.

    A document's set contains its distinct n-grams of `shingle_words` words, with A-Z lowercased. A
    shorter text forms a single shingle. A null text, or one without words, has an empty set and
    matches nothing. Duplicate rows and null ids are treated like any other row.
    """

    def __init__(self, docs: DataFrame, percent: int = 80, shingle_words: int = 5):
        self._percent = percent
        self._sets = ShingleSets(docs, percent, shingle_words)
        # Shingles unique to a set are the rarest, so they take up prefix slots but never match.
        prefix_size = expr(f"int(shared - ({percent} * size + 99) DIV 100 + 1)")
        self._linkable = self._sets.linkable.withColumns(
            {"demand": 2 * percent * col("size"), "prefix_size": prefix_size}
        )

    def components(self, count_links: bool = False) -> DataFrame:
        """Return `doc_id`, the row key, `n_shingles`, `component_id` and `is_first` per input row.

        `component_id` is the smallest id in the row's connected component, and is null only if all
        of its ids are null. `is_first` is true for one row key per component, which has that id.
        `count_links` adds the `n_links` column described in `link_counts`.
        """
        components = store(self._connect()) if count_links else self._connect()
        labelled = self._sets.distinct.join(components, "set_id", "left")
        count_cols = [zeroifnull("n_links").alias("n_links")] if count_links else []
        if count_links:
            labelled = labelled.join(self._count_links(components), "set_id", "left")
        component = coalesce("component", "set_id").alias("component")
        labels = labelled.select(*SET_KEY, component, *count_cols)
        docs = store(self._sets.documents.join(labels, SET_KEY, "left").drop(*SET_KEY))
        sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "key_hash")
        min_keys = (
            docs.groupBy("component").agg(F.min(sort_key).alias("first")).dropna()
        )
        min_key = coalesce("first", sort_key)
        return join_null_safe(docs, min_keys, ["component"], "left").select(
            "doc_id",
            *ROW_KEY,
            col("size").alias("n_shingles"),
            min_key["doc_id"].alias("component_id"),
            (min_key == sort_key).alias("is_first"),
            *count_cols,
        )

    def pairs(self) -> DataFrame:
        """Return all links between distinct sets as `doc_a`, `doc_b` and `jaccard` similarity.

        Each set is identified by the smallest id among the documents that have it.
        """
        links = self._all_links(_Groups(self._linkable))
        doc_lookup = self._sets.distinct.select("set_id", "doc_id", "size")
        for side in "ab":
            links = links.join(
                doc_lookup.toDF(f"set_{side}", side, f"size_{side}"), f"set_{side}"
            )
        pair_cols = [least("a", "b").alias("doc_a"), greatest("a", "b").alias("doc_b")]
        return links.select(
            *pair_cols, expr("overlap / (size_a + size_b - overlap) AS jaccard")
        )

    def link_counts(self) -> DataFrame:
        """Return each input row's `doc_id` and `n_links` to other rows, including its duplicates."""
        return self.components(count_links=True).select("doc_id", "n_links")

    def _count_links(self, components: DataFrame) -> DataFrame:
        """Return, for each `set_id`, the `n_links` of a row that has that set."""
        row_counts = self._sets.documents.groupBy(SET_KEY).agg(
            count("*").alias("copies")
        )
        row_counts = store(
            self._sets.distinct.join(row_counts, SET_KEY).select("set_id", "copies")
        )
        diffs = store(self._differences(components).join(row_counts, "set_id"))
        duplicate_links = row_counts.selectExpr("set_id", "copies - 1 AS links")
        links = duplicate_links.union(_count_guaranteed_links(diffs)).union(
            self._count_borderline(diffs)
        )
        return links.groupBy("set_id").agg(F.sum("links").alias("n_links"))

    def _differences(self, components: DataFrame) -> DataFrame:
        """Diff each linked set against its component's core, giving `added` and `lacking` shingles.

        `demand` is reduced by the set's half of the overlap that the core guarantees, leaving the
        amount that common differences must still cover.
        """
        sets = self._linkable.join(components, "set_id")
        sets = join_null_safe(
            sets, _compute_component_cores(sets).hint("merge"), ["component"], "inner"
        )
        sets = sets.withColumns(
            {
                "added": array_except("tokens", "core"),
                "lacking": array_except("core", "tokens"),
            }
        )
        n_added = size("added")
        n_missing = size("lacking")
        guaranteed_overlap = col("shared") - n_added - n_missing
        demand = col("demand") - (100 + self._percent) * guaranteed_overlap
        # If the added shingles fill the prefix, every linked set must share at least one of them.
        prefix_size = when(n_added >= col("prefix_size"), col("prefix_size"))
        return sets.select(
            "set_id",
            "component",
            "added",
            "lacking",
            demand.alias("demand"),
            prefix_size.otherwise(n_added + n_missing).alias("prefix_size"),
        )

    def _count_borderline(self, diffs: DataFrame) -> DataFrame:
        """Count the `links` per `set_id` that depend on common differences from the core.

        Sets with equal demand whose diffs match apart from entries unique to each set form an
        equivalence class (`kind`). They link to the same other sets, so only one representative
        per class is joined.
        """
        exploded = diffs.select(
            "*", posexplode(concat("added", "lacking")).alias("n", "token")
        )
        exploded = exploded.withColumns(
            {
                "shingle": xxhash64("component", "token"),
                "lacks": col("n") >= size("added"),
            }
        )
        members = order_by_rarity(
            exploded.drop("added", "lacking", "n", "token"), "lacks"
        )
        members = store(members.withColumn("kind", xxhash64("demand", "tokens")))
        classes = members.groupBy(
            "component", "kind", "demand", "shared", "tokens", *BITMAP_COLUMNS
        ).agg(
            F.min("set_id").alias("set_id"),
            F.min("prefix_size").alias("prefix_size"),
            F.sum("copies").alias("rows"),
        )
        classes = store(classes)

        cliques = classes.filter("demand <= 0").selectExpr(
            "set_id", "component AS part"
        )
        groups = _Groups(classes, cliques, recalled=_DIFFERENCE_CACHE_SIZE)
        links = self._all_links(groups, among="a.demand + b.demand > 0")
        symmetric_links = links.selectExpr(
            "stack(2, set_a, set_b, set_b, set_a) AS (own, set_id)"
        )
        neighbor_counts = (
            symmetric_links.join(classes, "set_id").groupBy("own").sum("rows")
        )
        classes = classes.join(
            store(neighbor_counts.toDF("set_id", "reached")), "set_id", "left"
        )

        join_keys = ["component", "kind"]
        demand = col("demand")
        is_clique = (demand > 0) & self._suffices(col("shared"), 2 * demand)
        intra_class_links = when(is_clique, col("rows") - col("copies")).otherwise(0)
        members = join_null_safe(
            members, classes.select(*join_keys, "rows", "reached"), join_keys, "inner"
        )
        return members.select(
            "set_id", (intra_class_links + zeroifnull("reached")).alias("links")
        )

    def _connect(self) -> DataFrame:
        """Assign a connected `component` label to each linkable `set_id`."""
        linkable = self._linkable
        seed_links = self._leader_links(_Groups(linkable)).select("set_a", "set_b")
        partial_components = store(
            connected_components(seed_links).toDF("set_id", "part")
        )
        cross_links = self._all_links(_Groups(linkable, partial_components))
        merged = connected_components(cross_links.select("node_a", "node_b"))
        nodes = linkable.select("set_id").join(partial_components, "set_id", "left")
        nodes = nodes.withColumn("node", coalesce("part", "set_id")).join(
            merged, "node", "left"
        )
        return nodes.select("set_id", coalesce("component", "node").alias("component"))

    def _leader_links(self, groups: "_Groups") -> DataFrame:
        """Find links to two leaders per shingle: the set that has it earliest and a random one."""
        posting = col("posting")
        sort_key = struct(
            -try_divide("posting.remaining", "posting.demand"), posting["leader"]
        )
        leader_aggs = [
            min_by(posting, sort_key),
            min_by(posting, xxhash64(posting["leader"])),
        ]
        leaders = groups.postings.groupBy("token").agg(array(leader_aggs).alias("b"))
        leaders = leaders.withColumn("b", explode(array_distinct("b")))
        joined = join_null_safe(
            groups.postings.toDF("token", "a"), leaders, ["token"], "inner"
        )
        candidates = (
            joined.filter(self._may_link())
            .select("a.group", col("b.leader"))
            .distinct()
        )
        pairs = groups.members.join(candidates, "group").filter("set_id != leader")
        pair_cols = [least("set_id", "leader"), greatest("set_id", "leader")]
        return self._verify(
            groups.with_sets(pairs.select(pair_cols).toDF("set_a", "set_b").distinct())
        )

    def _all_links(self, groups: "_Groups", among: str = "true") -> DataFrame:
        """Find all links except those within a single partial component (`part`).

        `node_a` and `node_b` hold each endpoint's part, or its set id if it has none. `among` is a
        SQL predicate on groups `a` and `b` that selects which group pairs to consider.
        """
        members_a, members_b = (
            groups.members.select("group", "set_id", "summary").toDF(
                f"group_{s}", f"set_{s}", s
            )
            for s in "ab"
        )
        pairs = store(self._group_pairs(groups, among))
        left_expanded = store(
            _join_hot({"group_b": pairs, "set_a": members_a}, ["group_a"])
        )
        expanded = _join_hot({"set_a": left_expanded, "set_b": members_b}, ["group_b"])
        candidates = expanded.filter("group_a != group_b OR set_a < set_b").filter(
            self._may_link()
        )
        node_cols = [coalesce(f"{s}.part", f"set_{s}").alias(f"node_{s}") for s in "ab"]
        return self._verify(
            groups.with_sets(candidates.select("set_a", "set_b", *node_cols))
        )

    def _group_pairs(self, groups: "_Groups", among: str) -> DataFrame:
        """Return the group pairs that pass the filters, with the smaller group first.

        For each shingle, groups outside its largest part are flagged as `outsider`. The join key
        prevents two non-outsiders from matching, so an already connected cluster generates no
        pairs regardless of its size.
        """
        postings = store(self._contested_postings(groups))
        # The lower-demand side only pairs with equal or higher demands, so its prefix can be shorter.
        in_short_prefix = self._suffices(
            col("posting.remaining"), 2 * col("posting.demand")
        )
        smaller = postings.filter(in_short_prefix).select("*", "posting.group")
        probe_flags = explode(array_distinct(array(lit(True), ~col("outsider"))))
        larger = postings.withColumn("outsider", probe_flags).select(
            "*", "posting.group"
        )
        keys = ["token", "outsider"]
        sides = {
            "group_a": smaller.toDF(*keys, "a", "group_a"),
            "group_b": larger.toDF(*keys, "b", "group_b"),
        }
        candidates = _join_hot(sides, keys).filter(
            expr("""(a.demand, a.group) <= (b.demand, b.group)
                AND (a.group != b.group OR a.members > 1)
                AND (a.part = b.part) IS NOT TRUE""")
            & expr(among)
            & self._may_link()
            & ~arrays_overlap("a.previous", "b.previous")
        )
        pair = array("a.group", "b.group")
        ordered = when(col("a.members") <= col("b.members"), pair).otherwise(
            reverse(pair)
        )
        return candidates.select(
            ordered[0].alias("group_a"), ordered[1].alias("group_b")
        ).distinct()

    def _contested_postings(self, groups: "_Groups") -> DataFrame:
        """Return the postings that could still produce a new link, with an `outsider` flag.

        Most are pruned, either because their shingle occurs in only one part or because too few
        shingles remain to link even with that shingle's lowest-demand set.
        """
        part_stats = groups.postings.groupBy("token", "posting.part").agg(
            F.sum("posting.members").alias("sets"),
            F.min("posting.demand").alias("smallest"),
        )
        token_stats = part_stats.groupBy("token").agg(
            expr("sum(if(part IS NULL, sets, 1)) AS rivals"),
            expr("max(struct(sets, part)) FILTER (WHERE part IS NOT NULL) AS largest"),
            F.min("smallest").alias("smallest"),
        )
        can_link = self._suffices(
            col("posting.remaining"), expr("posting.demand + smallest")
        )
        outsider = expr("(posting.part = largest.part) IS NOT TRUE AS outsider")
        candidates = join_null_safe(
            groups.postings, token_stats.filter("rivals > 1"), ["token"], "inner"
        )
        return candidates.filter(can_link).select("token", outsider, "posting")

    def _suffices(self, overlap: Column, total_demand: Column) -> Column:
        """Check whether `overlap` meets the similarity threshold for a pair's combined demand.

        `demand` is a set's scaled contribution to the required overlap. For a full set it is
        `percent` times the set size, doubled so that halves stay integers.
        """
        return 2 * (100 + self._percent) * overlap >= total_demand

    def _may_link(self) -> Column:
        """Build a filter on the maximum possible overlap of group or set summaries `a` and `b`.

        The overlap cannot exceed the shingles remaining on either side from the first common one
        onward, which also prunes pairs of very different sizes. In addition, each bit known to
        differ between the bitmaps implies a shingle that only one side has.
        """
        differing_bits = " + ".join(
            f"bit_count(a.all_{bits} & ~b.any_{bits} | b.all_{bits} & ~a.any_{bits})"
            for bits in BITMAP_COLUMNS
        )
        bitmap_bound = expr(f"(a.shared + b.shared - ({differing_bits})) DIV 2")
        max_overlap = least("a.remaining", "b.remaining", bitmap_bound)
        return self._suffices(max_overlap, col("a.demand") + col("b.demand"))

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Keep the pairs from `_Groups.with_sets` that meet the threshold and add their `overlap`."""
        overlap = size(array_intersect("tokens_a", "tokens_b")).cast("long")
        links = pairs.filter(self._suffices(overlap, col("demand_a") + col("demand_b")))
        return links.withColumn("overlap", overlap).drop("tokens_a", "tokens_b")


def drop_near_duplicates(
    docs: DataFrame, percent: int = 80, shingle_words: int = 5
) -> DataFrame:
    """Keep the row with the smallest id in each `JaccardJoin` component, with all its columns."""
    representatives = (
        JaccardJoin(docs, percent, shingle_words).components().filter("is_first")
    )
    keys = representatives.select(ROW_KEY).hint("merge")
    return deduplicate_by_row_key(docs).join(keys, ROW_KEY, "left_semi").select("row.*")


class _Groups:
    """Sets grouped by demand, prefix and, if available, partial component (`part`).

    `members` holds each set's `group` and a `summary` used by the filters. `postings` is an
    inverted index: for each shingle (`token`) in a group's prefix, it holds the same summary for
    the whole group from that shingle onward. Each posting also lists up to `recalled` preceding
    shingles in `previous`. Two groups that share one of those have already been paired on it.
    """

    def __init__(
        self,
        sets: DataFrame,
        partial_components: DataFrame | None = None,
        recalled: int = 1,
    ):
        self._sets = sets.select("set_id", "demand", "tokens")
        if partial_components is None:
            sets = sets.withColumn("part", lit(None).cast("long"))
        else:
            sets = sets.join(partial_components, "set_id", "left")
        sets = sets.withColumn("prefix", F.slice("tokens", 1, col("prefix_size")))
        sets = sets.withColumn("group", xxhash64("demand", "shared", "prefix", "part"))

        common_cols = ["demand", "shared", "part"]
        bounds = [(f"all_{bits}", bit_and, bits) for bits in BITMAP_COLUMNS]
        bounds += [(f"any_{bits}", bit_or, bits) for bits in BITMAP_COLUMNS]
        set_bitmaps = [col(bits).alias(name) for name, _, bits in bounds]
        summary = struct(*common_cols, col("shared").alias("remaining"), *set_bitmaps)
        self.members = sets.select("set_id", "group", summary.alias("summary"))

        groups = sets.groupBy("group", *common_cols, "prefix").agg(
            count("*").alias("members"),
            F.min("set_id").alias("leader"),
            *(agg_fn(bits).alias(name) for name, agg_fn, bits in bounds),
        )
        lookback = least("position", lit(recalled))
        posting = struct(
            *groups.drop("prefix").columns,
            (col("shared") - col("position")).alias("remaining"),
            F.slice("prefix", col("position") - lookback + 1, lookback).alias(
                "previous"
            ),
        )
        exploded = groups.select("*", posexplode("prefix").alias("position", "token"))
        self.postings = exploded.select("token", posting.alias("posting"))

    def with_sets(self, pairs: DataFrame) -> DataFrame:
        """Join each side's `demand` and `tokens` onto (`set_a`, `set_b`) pairs."""
        for s in "ab":
            set_lookup = self._sets.toDF(f"set_{s}", f"demand_{s}", f"tokens_{s}")
            pairs = pairs.join(set_lookup, f"set_{s}")
        return pairs


def _compute_component_cores(sets: DataFrame) -> DataFrame:
    """Compute each multi-set component's `core`: the shingles in a majority of sampled members.

    A poor or empty core affects only performance, never correctness.
    """
    sample_window = Window.partitionBy("component").orderBy(xxhash64("set_id"))
    sampled = sets.withColumn("turn", row_number().over(sample_window)).filter(
        f"turn <= {_CORE_SAMPLE_SIZE}"
    )
    samples = sampled.groupBy("component").agg(collect_list("tokens").alias("votes"))
    samples = samples.withColumn("voters", size("votes")).filter("voters > 1")
    exploded = samples.select(
        "component", "voters", explode(flatten("votes")).alias("token")
    )
    token_counts = exploded.groupBy("component", "voters", "token").count()
    core = expr("collect_list(token) FILTER (WHERE 2 * count > voters) AS core")
    return token_counts.groupBy("component").agg(core)


def _count_guaranteed_links(diffs: DataFrame) -> DataFrame:
    """Count the `links` per `set_id` to other sets where the combined demand is zero or less.

    The running total is computed over a component's distinct demands rather than its members.
    """
    keys = ["component", "demand"]
    demand_counts = diffs.groupBy(keys).agg(F.sum("copies").alias("rows"))
    sweep_points = demand_counts.selectExpr(
        *keys, "stack(2, demand, rows, -demand, 0L) AS (point, offered)"
    )
    running_total = F.sum("offered").over(
        Window.partitionBy("component").orderBy("point")
    )
    totals = (
        sweep_points.withColumn("total", running_total)
        .filter("offered = 0")
        .select(*keys, "total")
    )
    links = expr("total - if(demand <= 0, copies, 0) AS links")
    return join_null_safe(diffs, totals, keys, "inner").select("set_id", links)


def _join_hot(tables: dict[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Inner join the tables, salting keys that are hot on both sides to spread them across tasks."""
    return salted_join(
        tables, keys, "inner", find_hot_keys(list(tables.values()), keys)
    )
