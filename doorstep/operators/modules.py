"""The questionnaire modules of all surveys, used as input to the person-level operators."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, xxhash64

from doorstep.functions.surveys import round_number
from doorstep.functions.text import recode
from doorstep.operators.codebook import Codebook, decode_with_entries
from doorstep.operators.grouping import SkewAwarePartitioner
from doorstep.operators.joins import find_hot_keys, salted_join, union_by_name
from doorstep.programme import (
    MERGED_ROUNDS,
    PERSON_KEY,
    QUESTIONS,
    WEIGHT_COLUMNS,
    is_weight,
)
from doorstep.session import ensure_min_parallelism
from doorstep.sources.tables import Tables


@dataclass(frozen=True)
class Modules:
    """Person records by module code (`hl`, `mn`, `wm`), and the codebook of their files.

    Every record has `record_id`, `file_id` and the person key `survey`, `hh1`, `hh2`, `ln`; the
    other columns hold raw codes. The key is nullable and not unique.
    """

    records: Mapping[str, DataFrame]
    codebook: Codebook

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        """Read `roster` (renaming `hl1` to `ln`), `men`, `women` and `module_variables`."""
        tables = Tables(spark, folder)
        roster = tables["roster"].withColumnRenamed("hl1", "ln")
        records = {"hl": roster, "mn": tables["men"], "wm": tables["women"]}
        return cls(records, Codebook(tables["module_variables"]))

    def on_all_cores(self) -> Self:
        """Return a copy, repartitioning modules that have too few partitions to decode quickly."""
        return replace(
            self,
            records={m: ensure_min_parallelism(df) for m, df in self.records.items()},
        )

    def answer_variables(self, module: str) -> list[str]:
        """Return a module's answer code columns, excluding ids, keys and weights."""
        dtypes = self.records[module].dtypes
        return [
            name for name, dtype in dtypes if dtype == "double" and not is_weight(name)
        ]

    def stacked(self) -> DataFrame:
        """Union the records of all modules, adding a `module` column."""
        return union_by_name(
            df.withColumn("module", lit(module)) for module, df in self.records.items()
        )

    def grouping(
        self, keys: Sequence[str] = PERSON_KEY, of: Sequence[str] = ()
    ) -> SkewAwarePartitioner:
        """Build a partitioner for aggregating by `keys` over the modules in `of` (default: all)."""
        return SkewAwarePartitioner.of(
            union_by_name(self.records[m].select(*keys) for m in of or self.records),
            keys,
        )

    def variables_of_all_surveys(self) -> DataFrame:
        """Return the codebook's variables plus a placeholder row for each survey with records."""
        return union_by_name(
            [self.codebook.variables, self.stacked().select("survey").distinct()]
        )

    def of_rounds(
        self, module: str, rounds: Sequence[int] = MERGED_ROUNDS
    ) -> DataFrame:
        """Filter a module's records to the given rounds and add `round_no`."""
        df = self.records[module].withColumn("round_no", round_number())
        return df.filter(col("round_no").isin(*rounds))

    def join_people(
        self, columns_by_module: Mapping[str, Sequence[Column]]
    ) -> DataFrame:
        """Full outer join the given modules' `of_rounds` records on the person key.

        The result has the key, `<module>_id` and each module's requested columns. Null keys match,
        and duplicate keys produce all combinations. List the largest module last, so that it is
        shuffled only once.
        """
        tables = {}
        for module, columns in columns_by_module.items():
            record_id = col("record_id").alias(id_col := f"{module}_id")
            tables[id_col] = self.of_rounds(module).select(
                person_key_hash(), *PERSON_KEY, record_id, *columns
            )
        hot_keys = find_hot_keys(
            [self.records[module] for module in columns_by_module], PERSON_KEY
        )
        join_keys = ["scatter", *PERSON_KEY]
        return salted_join(
            tables, join_keys, "full", hot_keys.select("*", person_key_hash())
        ).drop("scatter")

    def answers(
        self,
        module: str,
        texts: Sequence[str] = (),
        codes: Sequence[str] = (),
        rounds: Sequence[int] = MERGED_ROUNDS,
        where: Column | None = None,
        tally: bool = False,
        keys: Sequence[str] = (),
    ) -> DataFrame:
        """Return the `of_rounds` records with `texts` decoded to labels and `codes` cleaned.

        Each name is a variable or a key of `QUESTIONS`. A question becomes a column populated from
        the variable for each row's round, and is null in rounds that did not ask it.

        `where` is a predicate on keys, weights and `codes` that must not match a missing answer.
        A cleaned code is either its raw value or null, so the predicate is also pushed down to
        the scan.

        With `tally`, a file's records with identical answers are aggregated before the codebook
        join. Each row has only `survey`, any `keys`, the answers, the `records` count and the
        total weight.
        """
        where = lit(True) if where is None else where
        raw = self.raw_answers(module, [*texts, *codes], rounds).filter(where)
        if tally:
            answer_cols = dict.fromkeys([*texts, *codes])
            grouped = raw.groupBy("file_id", "survey", "round_no", *keys, *answer_cols)
            weight_col = WEIGHT_COLUMNS[module]
            raw = grouped.agg(
                count("*").alias("records"), F.sum(weight_col).alias(weight_col)
            )
        return self.read_answers(raw, module, texts, codes, rounds).filter(where)

    def raw_answers(
        self, module: str, names: Sequence[str], rounds: Sequence[int] = MERGED_ROUNDS
    ) -> DataFrame:
        """Return `answers` as raw codes, for jobs that need to decode only some of them."""
        questions = [name for name in names if name in QUESTIONS]
        question_cols = {
            name: _select_variable_for_round(
                _get_variables_by_round(name, module, rounds)
            )
            for name in questions
        }
        return self.of_rounds(module, rounds).withColumns(question_cols)

    def read_answers(
        self,
        raw: DataFrame,
        module: str,
        texts: Sequence[str] = (),
        codes: Sequence[str] = (),
        rounds: Sequence[int] = MERGED_ROUNDS,
    ) -> DataFrame:
        """Decode and clean `raw_answers` output, which must still have `file_id` and `round_no`."""
        text_variables = []
        code_variables = []
        entries = {}
        for name in (*texts, *codes):
            variables = text_variables if name in texts else code_variables
            if name in QUESTIONS:
                variables_by_round = _get_variables_by_round(name, module, rounds)
                variables += variables_by_round.values()
                entries[f"{name}_entry"] = _select_variable_for_round(
                    variables_by_round, suffix="_entry"
                )
            else:
                variables.append(name)
        enriched = self.codebook.with_entries(
            raw, text_variables, code_variables
        ).withColumns(entries)
        return decode_with_entries(enriched, texts, codes)


def person_key_hash() -> Column:
    """Hash the person key for use as the leading join key.

    The hash sorts much faster than survey ids, which share common prefixes.
    """
    return xxhash64(*PERSON_KEY).alias("scatter")


def has_complete_key() -> Column:
    """Return true for records whose cluster, household and line number are all non-null."""
    return isnotnull("hh1") & isnotnull("hh2") & isnotnull("ln")


def _get_variables_by_round(
    question: str, module: str, rounds: Sequence[int]
) -> dict[int, str]:
    return {n: name for n, name in QUESTIONS[question][module].items() if n in rounds}


def _select_variable_for_round(
    variables: Mapping[int, str], suffix: str = ""
) -> Column:
    return recode(
        col("round_no"), {n: col(name + suffix) for n, name in variables.items()}
    )
