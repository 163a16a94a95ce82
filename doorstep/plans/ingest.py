"""Ingest SPSS module files from a download directory and write their answers and codebook."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from doorstep.operators.dictionary import build_code_list
from doorstep.programme import MERGED_ROUNDS, all_wanted_variables
from doorstep.sources.csv_files import write_csv
from doorstep.sources.module_files import ModuleFiles, list_module_files
from doorstep.sources.tables import save_table
from doorstep.stores.case_store import CaseStore
from doorstep.stores.spss_store import SpssStore


def read_module_files(
    spark: SparkSession,
    root: str,
    output: str,
    names: Iterable[str] | None,
    rounds: Sequence[int] | None = MERGED_ROUNDS,
) -> ModuleFiles:
    """Decode the module files for `rounds` under `root`; write `unreadable_files` to `output`.

    Files are filtered by path, so no others are opened. Pass `names=None` to load all variables.
    """
    files = ModuleFiles.decode(list_module_files(spark, root, rounds), names, root)
    write_csv(files.unreadable().hint("rebalance"), f"{output}/unreadable_files")
    return files


def ingest_answers(
    spark: SparkSession, root: str, output: str, extra_variables: Sequence[str] = ()
) -> DataFrame:
    """Write and return `answers`, a long-format table of the selected variables from all files.

    The table is clustered by survey, so a filter on `survey` skips the other surveys' row groups.
    """
    files = read_module_files(
        spark, root, output, all_wanted_variables(extra_variables)
    )
    return save_table(files.answers(extra_variables), f"{output}/answers")


def write_codebook(spark: SparkSession, root: str, output: str) -> DataFrame:
    """Write and return the `codebook` for the readable module files of all rounds."""
    files = read_module_files(spark, root, output, names=(), rounds=None)
    codebook = build_code_list(files.codebook()).select(
        col("file_id").alias("file_path"),
        *"var code survey module position label value_label is_missing".split(),
    )
    return save_table(codebook, f"{output}/codebook")


def ingest_interview_records(spark: SparkSession, root: str, output: str) -> DataFrame:
    """Store all cases and variables from every round; return the complete interviews."""
    store = CaseStore(spark, output)
    store.replace_all(read_module_files(spark, root, output, names=None, rounds=None))
    return store.interviews()


def load_spss_files(spark: SparkSession, root: str, output: str) -> DataFrame:
    """Store the text and numeric data of every SPSS file under `root`; return one row per value."""
    store = SpssStore(spark, output)
    store.replace_all(root)
    return store.cells()
