"""Load the SPSS module files of all surveys into DataFrames.

Each file is decoded once, block by block, into one metadata row and one row per chunk of
consecutive cases. The chunks are distributed across the cluster.
"""

import re
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    explode,
    expr,
    get,
    inline,
    isnan,
    isnotnull,
    isnull,
    map_values,
    posexplode,
    sequence,
    transform,
    upper,
    when,
)

from doorstep import programme
from doorstep.functions.answers import answer_text, nan_to_null
from doorstep.functions.paths import (
    MICRODATA,
    extract_module_code,
    extract_microdata_survey,
)
from doorstep.functions.surveys import (
    is_in_merged_round,
    is_selected_variable,
    module_title,
    round_name,
    round_number,
)
from doorstep.operators.codebook import Codebook
from doorstep.operators.joins import broadcast_if_small, join_null_safe
from doorstep.operators.modules import Modules
from doorstep.sources.file_tree import list_files
from doorstep.sources.spss import SystemFile, UnreadableFile
from doorstep.sources.spss_files import decode_files, run_slices

LENIENT_SPSS_CONF = "spark.doorstep.lenientSpss"

CONTENT_SCHEMA = (
    "problem string, variables array<struct<var: string, label: string, "
    "value_labels: array<struct<code: double, label: string>>, missing_codes: array<double>>>, "
    "first_case bigint, last_case bigint, numbers map<string, array<double>>"
)


def find_module_files(
    files: DataFrame, rounds: Iterable[int] | None = None
) -> DataFrame:
    """Filter to module files using only `file_path`, and add `survey` and `module` columns."""
    path = col("file_path")
    tagged = files.withColumns(
        {"survey": extract_microdata_survey(path), "module": extract_module_code(path)}
    )
    module_files = tagged.dropna(subset=["survey", "module"])
    return (
        module_files
        if rounds is None
        else module_files.filter(round_number().isin(*rounds))
    )


def list_module_files(
    spark: SparkSession, root: str, rounds: Collection[int] | None = None
) -> DataFrame:
    """List the module files under `root`, pruning the `microdata` folders of other rounds."""
    search_round = re.compile(rf"{programme.programme_name()}([0-9])").search

    def should_traverse(folder: str) -> bool:
        *parents, name = folder.split("/")
        if rounds is None or name != MICRODATA or not parents:
            return True
        return bool(match := search_round(parents[-1])) and int(match[1]) in rounds

    files = list_files(
        spark, root, enters=should_traverse, keeps=re.compile(r"(?i)\.sav\Z").search
    )
    return find_module_files(files, rounds)


def module_file_inventory(listing: DataFrame) -> DataFrame:
    """Return the module files in a listing, with a `decision` on whether to merge each survey."""
    files = find_module_files(listing)
    counts = files.groupBy("survey").agg(count("*").alias("survey_file_count"))
    decision = (
        when(round_number() == programme.ROUND_WITHOUT_READING_TEST, "skipped_round")
        .when(~is_in_merged_round(), "unknown_round")
        .when(col("survey_file_count") == 1, "single_file")
        .otherwise("merge")
    )
    return join_null_safe(files, counts, ["survey"], "inner").select(
        "file_path",
        "survey",
        round_name().alias("round"),
        module_title().alias("module"),
        "size_bytes",
        "survey_file_count",
        decision.alias("decision"),
    )


@dataclass(frozen=True)
class ModuleFiles:
    """Decoded module files and the tables derived from them.

    `rows` has the file listing columns, at least `file_path`, `survey` and `module`, followed by
    the `CONTENT_SCHEMA` columns.
    """

    rows: DataFrame

    @classmethod
    def decode(
        cls, files: DataFrame, names: Iterable[str] | None, root: str | None = None
    ) -> Self:
        """Decode files from `find_module_files`, loading the variables in `names` (all if None).

        Files are read from `root` if given, otherwise from each row's `body` column.
        """
        lenient = (
            files.sparkSession.conf.get(LENIENT_SPSS_CONF, "false").lower() == "true"
        )
        names = None if names is None else frozenset(name.lower() for name in names)
        return cls(decode_files(files, root, _AnswerProjection(names, lenient)))

    def files(self) -> DataFrame:
        """Return one row per file, with any read error in `problem` (null if readable)."""
        metadata = self.rows.filter(isnull("first_case"))
        return metadata.drop("variables", "first_case", "last_case", "numbers")

    def readable(self) -> DataFrame:
        """Return the files that were decoded successfully."""
        return self.files().filter(isnull("problem"))

    def unreadable(self) -> DataFrame:
        """Return the rows of `files` with a read error. All other tables exclude these files."""
        return self.files().filter(isnotnull("problem"))

    def codebook(self) -> Codebook:
        """Return all variables, loaded or not, with their `position`. `file_id` is the path."""
        variables = self.rows.select(
            col("file_path").alias("file_id"),
            "survey",
            "module",
            posexplode("variables"),
        )
        position = (col("pos") + 1).alias("position")
        return Codebook(
            variables.select("file_id", "survey", "module", position, "col.*")
        )

    def modules(
        self, required: dict[str, Iterable[str]], optional: Iterable[str] = ()
    ) -> Modules:
        """Union the files of each module. `record_id` is the case's position in its file.

        Each module gets its `required` columns, null where a file lacks them, plus any `optional`
        columns present in at least one of its files.
        """
        codebook = self.codebook()
        optional = sorted(optional)
        matches = codebook.variables.filter(col("name").isin(optional)).select(
            "module", "name"
        )
        present = sorted(matches.distinct().collect()) if optional else []
        records = {
            module: self._records(
                module, [*names, *(name for m, name in present if m == module)]
            )
            for module, names in required.items()
        }
        return Modules(records, codebook)

    def answers(self, extra_vars: Iterable[str] = ()) -> DataFrame:
        """Return `code` and `answer` for each file, case and selected variable that has a value.

        Rows are ordered by survey. Chunks are sorted before being exploded to one row per answer.
        """
        codebook = self.codebook()
        names = sorted(
            programme.all_wanted_variables(extra_vars) - set(programme.KEY_VARIABLES)
        )
        chunks = self.rows.select(
            col("file_path").alias("file_id"),
            "survey",
            "module",
            "first_case",
            sequence("first_case", "last_case").alias("case_no"),
            *[_get_variable_values(key) for key in programme.PERSON_KEY[1:]],
            explode("numbers").alias("name", "code"),
        ).filter(
            col("name").isin(names) & is_selected_variable(col("name"), extra_vars)
        )
        entries = broadcast_if_small(
            codebook.entries(names), codebook.size_bytes(names)
        )
        with_entries = join_null_safe(chunks, entries, ["file_id", "name"], "left")
        cells = with_entries.orderBy("survey", "file_id", "first_case").select(
            col("file_id").alias("file_path"),
            upper("name").alias("var"),
            "survey",
            "module",
            "entry",
            inline(arrays_zip("case_no", *programme.PERSON_KEY[1:], "code")),
        )
        answer = when(~col("var").endswith("WEIGHT"), answer_text("code", "entry"))
        id_columns = ["file_path", "case_no", "var", "survey", "module", *_keys()]
        return cells.filter(~isnan("code")).select(
            *id_columns, "code", answer.alias("answer")
        )

    def cases(self) -> DataFrame:
        """Return one row per file and case, with its key and all loaded values in `codes`."""
        cases = self.rows.dropna(subset="first_case").select(
            "*", explode(sequence("first_case", "last_case")).alias("case_no")
        )
        index = (col("case_no") - col("first_case")).cast("int")
        keyed = cases.withColumns(
            {k: get(_get_variable_values(k), index) for k in programme.PERSON_KEY[1:]}
        )
        codes = transform(map_values("numbers"), lambda values: values[index]).alias(
            "codes"
        )
        return keyed.select("file_path", "case_no", "survey", "module", *_keys(), codes)

    def _records(self, module: str, names: list[str]) -> DataFrame:
        names = list(dict.fromkeys(names))
        cases = arrays_zip(
            sequence("first_case", "last_case").alias("record_id"),
            *[
                _get_variable_values(name)
                for name in (*programme.PERSON_KEY[1:], *names)
            ],
        )
        values = [nan_to_null(name).alias(name) for name in names]
        return (
            self.rows.filter((col("module") == module) & isnotnull("first_case"))
            .select(col("file_path").alias("file_id"), "survey", inline(cases))
            .select("record_id", "file_id", "survey", *_keys(), *values)
        )


def _get_variable_values(name: str) -> Column:
    """Return a variable's values in a chunk, or an empty array (which zips as nulls) if absent."""
    source_sql = "numbers.hl1, numbers.ln" if name == "ln" else f"numbers.`{name}`"
    return expr(f"coalesce({source_sql}, array())").alias(name)


def _keys() -> list[Column]:
    return [
        nan_to_null(key).cast("long").alias(key) for key in programme.PERSON_KEY[1:]
    ]


@dataclass(frozen=True)
class _AnswerProjection:
    """Projection of the keys and the variables in `names`, or all numeric variables if None."""

    names: frozenset[str] | None
    lenient: bool
    schema = CONTENT_SCHEMA

    def describe(self, file: SystemFile) -> dict:
        metadata = [
            (v.name, v.label, [*v.value_labels.items()], v.missing_codes)
            for v in file.variables
        ]
        return {"variables": metadata}

    def runs(self, file: SystemFile) -> Iterator[dict]:
        """Yield chunks of cases. If `names` is empty, only validate the cases."""
        names, offset = self.names, file.first_case
        selected = {
            name: variable
            for variable in file.variables
            if (name := variable.name.lower()) in programme.KEY_VARIABLES
            or names is None
            or name in names
        }
        keys = [
            k
            for k in ("hh1", "hh2", "hl1" if "hl1" in selected else "ln")
            if k in selected
        ]
        for cases in file.cases(list(selected.values())):
            numbers = {
                name: np.where(np.isin(values, variable.missing_codes), np.nan, values)
                for (name, variable), values in zip(selected.items(), cases.T)
            }
            for key in keys:
                key_values = numbers[key][~np.isnan(numbers[key])]
                if (
                    (key_values != np.trunc(key_values)) | (np.abs(key_values) >= 2**63)
                ).any():
                    raise UnreadableFile(f"the key {key.upper()} is not a whole number")
            for chunk in run_slices(*cases.shape) if names is None or names else ():
                yield {
                    "first_case": offset + chunk.start,
                    "last_case": offset + chunk.stop - 1,
                    "numbers": [
                        (name, values[chunk]) for name, values in numbers.items()
                    ],
                }
            offset += len(cases)
