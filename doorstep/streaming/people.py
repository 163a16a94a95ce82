"""Streaming jobs that process questionnaire module files and records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, equal_null, isnotnull, row_number

from doorstep.functions.surveys import round_number
from doorstep.operators.codebook import Codebook
from doorstep.operators.consistency import Comparison
from doorstep.operators.joins import (
    find_hot_keys,
    salted_join,
    join_null_safe,
    union_by_name,
)
from doorstep.operators.modules import Modules
from doorstep.plans.merge import COLLECTION, merge_of_files
from doorstep.programme import MERGED_ROUNDS, PERSON_KEY, all_wanted_variables
from doorstep.session import materialise
from doorstep.sources.module_files import CONTENT_SCHEMA, ModuleFiles, find_module_files
from doorstep.stores.batch_tables import AppendTable
from doorstep.stores.person_collection import PersonCollection
from doorstep.stores.survey_history import SurveyHistory
from doorstep.streaming.arrivals import run_streams

_ANSWER_SCHEMA = (
    "module string, record_id bigint, survey string, hh1 bigint, hh2 bigint, ln bigint, "
    "answer string"
)


def decoded_files_table(spark: SparkSession, output_dir: str) -> SurveyHistory:
    """Return the table of all ingested module files, readable or not, as `ModuleFiles` rows."""
    metadata_schema = (
        "file_path string, modified_at timestamp, survey string, module string"
    )
    return SurveyHistory(
        spark, f"{output_dir}/decoded_files", f"{metadata_schema}, {CONTENT_SCHEMA}"
    )


def unreadable_files(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the files that `maintain_person_collection` could not read, each with its `problem`."""
    return ModuleFiles(decoded_files_table(spark, output_dir).read()).unreadable()


def maintain_person_collection(
    files: DataFrame,
    output_dir: str,
    extra_variables: Sequence[str] = (),
    every: str | None = None,
) -> DataFrame:
    """Re-merge a survey whenever one of its module files arrives, and return per-survey progress.

    Each file is decoded once, on arrival, and stored. A batch overwrites only the surveys it has a
    readable file for, and a survey has no person records until its second readable file. Each path
    is ingested once.
    """
    decoded_table = decoded_files_table(files.sparkSession, output_dir)
    collection = PersonCollection(files.sparkSession, f"{output_dir}/{COLLECTION}")

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        new_files = ModuleFiles.decode(batch_df, all_wanted_variables(extra_variables))
        decoded_table.add(new_files.rows, batch_no)
        affected_surveys = materialise(new_files.readable().select("survey").distinct())
        if not affected_surveys.isEmpty():
            survey_files = decoded_table.of_surveys(
                affected_surveys, before=batch_no + 1
            )
            merge = merge_of_files(
                ModuleFiles(materialise(survey_files)), extra_variables
            )
            collection.replace(merge.in_parts(), merge.dictionary())

    writer = find_module_files(files, MERGED_ROUNDS).writeStream.foreachBatch(
        process_batch
    )
    run_streams({"collection": writer}, output_dir, every)
    return _summarise_progress(ModuleFiles(decoded_table.read()).readable()).join(
        collection.surveys(), "survey"
    )


def disagreements_table(
    spark: SparkSession, output_dir: str, comparison: Comparison
) -> AppendTable:
    """Return the output table of `collect_disagreements`."""
    answer_fields = ", ".join(
        f"{name} string" for name in comparison.answer_columns.values()
    )
    schema = f"woman_record_id bigint, roster_record_id bigint, survey string, {answer_fields}"
    return AppendTable(spark, f"{output_dir}/disagreements", schema)


def collect_disagreements(
    roster: DataFrame,
    women: DataFrame,
    variables: DataFrame,
    output_dir: str,
    comparison: Comparison = Comparison(),
    every: str | None = None,
) -> DataFrame:
    """Join two record streams and append each pair whose answers differ, once both have arrived.

    A matching record can arrive arbitrarily late, so every answer must be retained. Answers are
    stored in the `answers_seen` table because join state would pin a hot key to one task permanently.
    Each batch reads only the files for its own clusters and emits only pairs with a new record.
    """
    spark = roster.sparkSession
    codebook = Codebook(variables)
    table = disagreements_table(spark, output_dir, comparison)
    answer_history = SurveyHistory(
        spark, f"{output_dir}/answers_seen", _ANSWER_SCHEMA, cluster="hh1"
    )

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        answers = union_by_name(
            codebook.decode(
                batch_df.filter(col("module") == module), texts=[variable]
            ).select("module", "record_id", *PERSON_KEY, col(variable).alias("answer"))
            for module, variable in comparison.compared.items()
        ).filter((col("module") == "hl") | isnotnull("answer"))
        answer_history.add(new_df := materialise(answers), batch_no)
        history_df = answer_history.of_surveys(new_df, before=batch_no)
        join_keys = new_df.select(*PERSON_KEY).distinct()
        existing_df = materialise(
            join_null_safe(history_df, join_keys, PERSON_KEY, "left_semi")
        )
        pairs = [
            _join_disagreements(
                new_df, union_by_name([existing_df, new_df]), comparison
            ),
            _join_disagreements(existing_df, new_df, comparison),
        ]
        table.append(union_by_name(pairs), batch_no)

    roster = roster.withColumnRenamed("hl1", "ln").withColumn(
        "ln", col(comparison.roster_line)
    )
    records = Modules({"hl": roster, "wm": women}, codebook).stacked()
    round_records = records.filter(round_number() == comparison.round_no).select(
        "module",
        "record_id",
        "file_id",
        *PERSON_KEY,
        *sorted({*comparison.compared.values()}),
    )
    run_streams(
        {"disagreements": round_records.writeStream.foreachBatch(process_batch)},
        output_dir,
        every,
    )
    return table.read()


def _join_disagreements(
    women_source: DataFrame, roster_source: DataFrame, comparison: Comparison
) -> DataFrame:
    def select_module(answers: DataFrame, module: str, id_column: str) -> DataFrame:
        renames = {"record_id": id_column, "answer": comparison.answer_columns[module]}
        return (
            answers.filter(col("module") == module)
            .drop("module")
            .withColumnsRenamed(renames)
        )

    women = select_module(women_source, "wm", "woman_record_id")
    roster = select_module(roster_source, "hl", "roster_record_id")
    tables = {"woman_record_id": women, "roster_record_id": roster}
    pairs = salted_join(
        tables, PERSON_KEY, "inner", find_hot_keys([women, roster], PERSON_KEY)
    )
    return pairs.filter(~equal_null(*comparison.answer_columns.values()))


def _summarise_progress(files: DataFrame) -> DataFrame:
    survey_window = Window.partitionBy("survey").orderBy("modified_at")
    ranked_files = files.withColumn("place", row_number().over(survey_window))
    ready_times = ranked_files.filter("place = 2").select(
        "survey", col("modified_at").alias("ready_at")
    )
    return (
        files.groupBy("survey")
        .agg(
            count("*").alias("module_files"), F.max("modified_at").alias("last_file_at")
        )
        .join(ready_times, "survey", "left")
        .select("survey", "module_files", "ready_at", "last_file_at")
    )
