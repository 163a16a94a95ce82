"""Report what each corpus filter removes under every possible ordering of the filters.

The texts are read once, and each filter then materialises a table of the ids that fail it. Anti and
semi joins against those tables give the documents remaining after each prefix of an ordering, and
those that the next filter removes or redundantly fails. Prefixes with the same set of filters keep
the same documents, so each set is encoded as a bitmask and joined once. These joins all use the row
id as the join key, so no source or duplicate group becomes a hot key.
"""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    from_json,
    inline,
    length,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    struct,
    unhex,
    zeroifnull,
)

from doorstep.llm.corpus import doc_id, store, text_or_empty
from doorstep.llm.words import WORD
from doorstep.operators.joins import union_by_name


@dataclass(frozen=True)
class Filter:
    """A per-document `measure` and a function that selects the documents failing the filter.

    `failing` receives the whole table, with `doc_id` and `measure`, and returns the failing rows.
    By default `measure` is a boolean failure condition, and a null value passes.
    """

    measure: Column
    failing: Callable[[DataFrame], DataFrame] = lambda df: df.filter("measure")


def too_short(min_words: int) -> Filter:
    """Reject texts with fewer than `min_words` words."""
    return Filter(size(_words()) < min_words)


def too_repetitive(min_distinct_percent: int) -> Filter:
    """Reject texts whose percentage of distinct words is below `min_distinct_percent`."""
    num_distinct = size(array_distinct(_words())).cast("long")
    return Filter(
        100 * num_distinct < min_distinct_percent * size(_words()).cast("long")
    )


def too_many_capitals(max_percent: int) -> Filter:
    """Reject texts in which more than `max_percent` percent of the code points are A to Z."""
    num_capitals = regexp_count(text_or_empty(), lit("[A-Z]")).cast("long")
    return Filter(
        100 * num_capitals > max_percent * length(text_or_empty()).cast("long")
    )


def matches_pattern(pattern: str) -> Filter:
    """Reject texts that contain a match for the regular expression."""
    return Filter(text_or_empty().rlike(pattern))


def exact_duplicate() -> Filter:
    """Reject texts with the same SHA-256 as a document with a smaller id. Null ids are ignored."""

    def find_duplicates(df: DataFrame) -> DataFrame:
        min_ids = (
            df.groupBy("measure").agg(F.min("doc_id").alias("doc_id")).hint("merge")
        )
        return df.dropna(subset="doc_id").join(
            min_ids, ["measure", "doc_id"], "left_anti"
        )

    return Filter(unhex(sha2(text_or_empty(), 256)), find_duplicates)


class FilterAudit:
    """Audit of the named `filters` on `docs`, with counts grouped by `group_col`.

    `failing_ids` maps each filter name to a materialised table of the failing `row_id` and
    `doc_id`. A null text or group value is treated as empty, and texts are not truncated. Duplicate
    rows and rows with a null id each count as a document.
    """

    def __init__(
        self, docs: DataFrame, filters: Mapping[str, Filter], group_col: str = "source"
    ):
        self._bits = {name: 1 << i for i, name in enumerate(filters)}
        measures = store(
            docs.select(
                monotonically_increasing_id().alias("row_id"),
                doc_id(),
                coalesce(col(group_col).cast("string"), lit("")).alias("part"),
                *(
                    rule.measure.alias(f"measure_{i}")
                    for i, rule in enumerate(filters.values())
                ),
            )
        )
        self._docs = measures.select("row_id", "doc_id", "part")
        self.failing_ids = {}
        for i, (name, rule) in enumerate(filters.items()):
            df = measures.selectExpr("row_id", "doc_id", f"measure_{i} AS measure")
            self.failing_ids[name] = store(rule.failing(df).select("row_id", "doc_id"))

    def report(self, labelled_ids: Mapping[str, DataFrame] | None = None) -> DataFrame:
        """Return one row per `part`, `filter_order` and `step`, including zero counts.

        `part` is the group value, `filter_order` the concatenated filter names, and `step` starts
        at 1. `kept` counts the documents remaining after the step, `removed` those dropped at the
        step, and `redundant` those that fail its filter but were dropped earlier. `unique_fails`
        counts those that fail only this filter, and `shapley` is the filter's `removed` summed over
        all orderings. Each `doc_id` table in `labelled_ids` adds a `<name>_lost` column that counts
        the removed documents it lists; repeated ids in that table do not inflate the count.

        An empty input has no groups and returns no rows.
        """
        labelled_ids = {
            f"{name}_lost": ids for name, ids in (labelled_ids or {}).items()
        }
        count_key = concat_ws(" ", "tally", "prefix", "filter")
        counts = (
            self._tallied(labelled_ids)
            .groupBy("part", "tally", "prefix", "filter")
            .count()
            .groupBy("part")
            .agg(
                map_from_entries(collect_list(struct(count_key, "count"))).alias(
                    "counts"
                )
            )
        )

        def get_count(metric: str, prefix: Column, filter_bit: Column) -> Column:
            return zeroifnull(
                col("counts")[concat_ws(" ", lit(metric), prefix, filter_bit)]
            )

        prefix_mask = col("prefix")
        step_bit = col("filter")
        get_step_count = partial(get_count, prefix=prefix_mask, filter_bit=step_bit)
        return counts.select("*", inline(self._steps())).select(
            "part",
            "filter_order",
            "step",
            get_count("kept", prefix_mask + step_bit, lit(0)).alias("kept"),
            *(
                get_step_count(metric).alias(metric)
                for metric in ("removed", "redundant")
            ),
            get_count("removed", sum(self._bits.values()) - step_bit, step_bit).alias(
                "unique_fails"
            ),
            *(get_step_count(metric).alias(metric) for metric in labelled_ids),
            F.sum(get_step_count("removed"))
            .over(Window.partitionBy("part", "filter"))
            .alias("shapley"),
        )

    def _tallied(self, labelled_ids: Mapping[str, DataFrame]) -> DataFrame:
        """Return a row for each metric (`tally`), `prefix` and next `filter` a document counts in.

        Rows are exploded only after their single shuffle, and are counted in the task that joins
        them.
        """
        failures = union_by_name(
            ids.selectExpr("row_id AS failed_id", f"{self._bits[name]} AS failed")
            for name, ids in self.failing_ids.items()
        ).hint("shuffle_hash")

        def join_failures(df: DataFrame, mask_col: str, how: str) -> DataFrame:
            fails_any = expr(f"row_id = failed_id AND {mask_col} & failed > 0")
            return df.join(failures, fails_any, how)

        prefix = explode(sequence(lit(0), lit(sum(self._bits.values())))).alias(
            "prefix"
        )

        def find_next_failures(docs: DataFrame) -> DataFrame:
            filter_bit = explode(lit(list(self._bits.values()))).alias("filter")
            candidates = docs.repartition("row_id").select("*", filter_bit)
            failing = join_failures(candidates, "filter", "left_semi")
            return failing.select("*", prefix).filter("prefix & filter = 0")

        def select_docs(metric: str) -> DataFrame:
            docs = self._docs
            if metric in labelled_ids:
                docs = docs.join(
                    labelled_ids[metric].select(doc_id()).hint("merge"),
                    "doc_id",
                    "semi",
                )
            return docs.select("row_id", "part", lit(metric).alias("tally"))

        all_docs = (
            select_docs("kept")
            .repartition("row_id")
            .select("*", prefix, lit(0).alias("filter"))
        )
        removal_candidates = union_by_name(map(select_docs, ["removed", *labelled_ids]))
        return union_by_name(
            [
                join_failures(all_docs, "prefix", "left_anti"),
                join_failures(
                    find_next_failures(removal_candidates), "prefix", "left_anti"
                ),
                join_failures(
                    find_next_failures(select_docs("redundant")), "prefix", "left_semi"
                ),
            ]
        )

    def _steps(self) -> Column:
        steps = [
            {
                "filter_order": "".join(order),
                "step": i + 1,
                "prefix": sum(self._bits[earlier] for earlier in order[:i]),
                "filter": self._bits[name],
            }
            for order in permutations(self._bits)
            for i, name in enumerate(order)
        ]
        schema = (
            "array<struct<filter_order: string, step: int, prefix: int, filter: int>>"
        )
        return from_json(lit(json.dumps(steps)), schema)


def _words() -> Column:
    return regexp_extract_all(text_or_empty(), lit(WORD), 0)
