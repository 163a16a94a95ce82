"""Store all cases from any folder of SPSS files, including both text and numeric variables.

Variables differ between files, so each case is stored as two arrays, `numbers` and `texts`. The
corresponding variable names, labels and types are stored once per file.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline, lit, nanvl, sequence, when

from doorstep.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    measure_size_bytes,
)
from doorstep.session import run_concurrently
from doorstep.sources.csv_files import write_csv
from doorstep.sources.file_tree import list_files
from doorstep.sources.spss import SystemFile, numbers_of, texts_of
from doorstep.sources.spss_files import decode_files, run_slices
from doorstep.sources.tables import save_table


class SpssStore:
    """The tables `cases` and `file_variables` under `path`, both clustered by `file_path`."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def replace_all(self, root: str) -> None:
        """Overwrite the store with all `.sav` files under `root`, and report `unreadable_files`."""
        listing = list_files(
            self._spark, root, keeps=lambda path: path.lower().endswith("sav")
        )
        decoded = decode_files(listing.drop("modified_at"), root, _FullProjection())
        chunks = decoded.dropna(subset="first_case").orderBy("file_path", "first_case")
        case_no = sequence("first_case", "last_case").alias("case_no")
        cases = chunks.select(
            "file_path", inline(arrays_zip(case_no, "numbers", "texts"))
        )
        metadata = (
            decoded.select("file_path", "variables").dropna().orderBy("file_path")
        )
        unreadable = (
            decoded.select("file_path", "size_bytes", "problem")
            .dropna()
            .hint("rebalance")
        )
        run_concurrently(
            self._spark,
            lambda: save_table(cases, f"{self._path}/cases"),
            lambda: save_table(metadata, f"{self._path}/file_variables"),
            lambda: write_csv(unreadable, f"{self._path}/unreadable_files"),
        )

    def variables(self) -> DataFrame:
        """Return `var`, `label`, `value_labels` and `is_text` for each file and variable."""
        files = self._table("file_variables")
        return files.select("file_path", inline("variables")).drop("place")

    def load(self, file_path: str) -> DataFrame:
        """Load a file as `case_no` plus a text or numeric column per variable, preserving names."""
        predicate = col("file_path") == file_path
        if (
            metadata := self._table("file_variables").filter(predicate).first()
        ) is None:
            raise KeyError(f"the store has no readable file {file_path!r}")
        columns = [
            (col("texts")[v.place] if v.is_text else _get_numeric_value(v.place)).alias(
                v.var
            )
            for v in metadata.variables
        ]
        return self._table("cases").filter(predicate).select("case_no", *columns)

    def cells(self) -> DataFrame:
        """Return one row per file, case and variable, with a `number_value` or a `text_value`.

        Numeric values are null if absent or declared missing. Text values have no trailing
        spaces and are never null.
        """
        files = self._table("file_variables")
        lookup = broadcast_if_small(files, measure_size_bytes(files))
        cases = join_null_safe(self._table("cases"), lookup, ["file_path"], "inner")
        is_text, index = col("is_text"), col("place")
        return cases.select("*", inline("variables")).select(
            "file_path",
            "case_no",
            "var",
            when(~is_text, _get_numeric_value(index)).alias("number_value"),
            when(is_text, col("texts")[index]).alias("text_value"),
        )

    def _table(self, name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._path}/{name}")


def _get_numeric_value(index: Column | int) -> Column:
    return nanvl(col("numbers")[index], lit(None).cast("double"))


class _FullProjection:
    """Projection of all variables. `place` is a variable's index in `numbers` or `texts`."""

    lenient = True
    schema = (
        "problem string, variables array<struct<var: string, label: string, "
        "value_labels: map<double, string>, is_text: boolean, place: int>>, first_case bigint, "
        "last_case bigint, numbers array<array<double>>, texts array<array<string>>"
    )

    def describe(self, file: SystemFile) -> dict:
        indexed_variables = [
            *enumerate(file.variables),
            *enumerate(file.text_variables),
        ]
        metadata = [
            (
                v.name,
                v.label,
                [] if v.is_text else [*v.value_labels.items()],
                v.is_text,
                index,
            )
            for index, v in sorted(indexed_variables, key=lambda pair: pair[1].slot)
        ]
        return {"variables": metadata}

    def runs(self, file: SystemFile) -> Iterator[dict]:
        offset = file.first_case
        for slots in file.slots():
            for chunk in run_slices(*slots.shape):
                numbers = numbers_of(slots[chunk], file.variables)
                for variable, column in zip(file.variables, numbers.T):
                    column[np.isin(column, variable.missing_codes)] = np.nan
                texts = [
                    texts_of(slots[chunk], variable) for variable in file.text_variables
                ]
                yield {
                    "first_case": offset + chunk.start,
                    "last_case": offset + chunk.stop - 1,
                    "numbers": numbers.tolist(),
                    "texts": list(zip(*texts)),
                }
            offset += len(slots)
