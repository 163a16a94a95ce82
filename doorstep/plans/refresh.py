"""End-to-end pipeline: find coverage gaps, download survey archives and merge person records."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    when,
)

from doorstep.functions.paths import ARCHIVE
from doorstep.functions.surveys import is_in_merged_round
from doorstep.operators.download_list import manifest_surveys
from doorstep.operators.people import ROUND_SKIPPED, TOO_FEW_FILES
from doorstep.operators.reconciliation import MISSING, classify_surveys
from doorstep.plans import reconcile
from doorstep.plans.merge import COLLECTION, merge_of_files, write_dictionary
from doorstep.programme import all_wanted_variables
from doorstep.session import materialise, run_concurrently
from doorstep.sources.csv_files import write_csv
from doorstep.sources.file_tree import Folder
from doorstep.sources.hosts import Host
from doorstep.sources.module_files import ModuleFiles
from doorstep.sources.zip_archives import BAD_ARCHIVE
from doorstep.stores.archive_store import FETCH_ERROR, ArchiveStore, stored_module_files
from doorstep.stores.batch_tables import KeyedTable
from doorstep.stores.person_collection import PersonCollection

ARCHIVES = "archives"
MERGED = "merged"


class SurveyWarehouse:
    """Storage under `output` for acquired surveys: archives, person records and failures."""

    def __init__(self, spark: SparkSession, output: str):
        self._output = output
        self.archives = ArchiveStore(spark, f"{output}/{ARCHIVES}")
        self.collection = PersonCollection(spark, f"{output}/{COLLECTION}")
        self.unreadable_files = KeyedTable(
            spark,
            f"{output}/unreadable_files",
            "survey string, file_path string, problem string",
            ["file_path"],
        )
        self._finished = KeyedTable(
            spark,
            f"{output}/finished_surveys",
            "survey string, module_files bigint, people bigint, households bigint, extra string",
            ["survey"],
        )

    def merge_new_surveys(self, extra_variables: Sequence[str] = ()) -> None:
        """Merge stored surveys not yet processed with these variables and mark them finished."""
        variables_key = ",".join(sorted({name.lower() for name in extra_variables}))
        finished_df = self._finished.read().filter(col("extra") == variables_key)
        pending_df = materialise(
            self.archives.inventory()
            .filter(isnotnull("file_path") & is_in_merged_round())
            .join(finished_df, "survey", "left_anti")
        )
        if self._finished.is_started() and pending_df.isEmpty():
            return
        listing_df = stored_module_files(pending_df)
        files = ModuleFiles.decode(
            listing_df, all_wanted_variables(extra_variables), self.archives.root
        )
        self.unreadable_files.upsert(files.unreadable())

        merge = merge_of_files(files, extra_variables)
        people_df = self.collection.replace(merge.in_parts(), merge.dictionary())
        write_dictionary(self.collection.dictionary(), self._output)

        file_counts_df = (
            files.readable().groupBy("survey").agg(count("*").alias("module_files"))
        )
        sizes_df = people_df.groupBy("survey").agg(
            count("*").alias("people"), count_distinct("hh1", "hh2").alias("households")
        )
        surveys_df = pending_df.filter(col("kind") == ARCHIVE).select("survey")
        surveys_df = surveys_df.withColumn("extra", lit(variables_key))
        self._finished.upsert(
            surveys_df.join(file_counts_df, "survey", "left")
            .join(sizes_df, "survey", "left")
            .fillna(0)
        )

    def outcomes(self, surveys_df: DataFrame) -> DataFrame:
        """Add `outcome`, `module_files` and, for merged surveys, person and household counts."""
        archive_status_df = self.archives.inventory().filter(
            col("kind").isin(ARCHIVE, BAD_ARCHIVE, FETCH_ERROR)
        )
        outcome = (
            when(col("kind") != ARCHIVE, col("kind"))
            .when(isnull("module_files"), ROUND_SKIPPED)
            .when(col("module_files") < 2, TOO_FEW_FILES)
            .otherwise(MERGED)
        )
        count_cols = [
            when(outcome == MERGED, col(c)).alias(c) for c in ("people", "households")
        ]
        return (
            surveys_df.join(archive_status_df.select("survey", "kind"), "survey")
            .join(self._finished.read(), "survey", "left")
            .select(
                *surveys_df.columns,
                outcome.alias("outcome"),
                "module_files",
                *count_cols,
            )
        )


def acquire_and_merge_surveys(
    surveys_df: DataFrame, host: Host, output: str, extra_variables: Sequence[str] = ()
) -> DataFrame:
    """Download and merge surveys given by `survey` and `link`, and return their outcomes.

    Work completed by earlier runs is skipped.
    """
    warehouse = SurveyWarehouse(surveys_df.sparkSession, output)
    warehouse.archives.acquire(surveys_df, host)
    warehouse.merge_new_surveys(extra_variables)
    return warehouse.outcomes(surveys_df)


def full_refresh(
    inputs: reconcile.Reconciliation,
    host: Host,
    output: str,
    extra_variables: Sequence[str] = (),
    tolerance_years: int = 0,
) -> DataFrame:
    """Report coverage gaps, download and merge the missing surveys, and return their outcomes.

    An interrupted run resumes after its last completed stage. After a complete run, or if the
    rule or tolerance changes, the next run starts with a new report but retains the archives and
    person records already stored.
    """
    spark = inputs.catalogue.sparkSession
    warehouse = SurveyWarehouse(spark, output)

    def read_missing_surveys() -> DataFrame:
        return manifest_surveys(
            reconcile.read_manifest(spark, f"{output}/{reconcile.MANIFEST}")
        )

    report_path = f"{output}/{reconcile.REPORT}"
    stages = {
        "report": lambda: reconcile.report_mismatches(inputs, output),
        "manifest": lambda: reconcile.write_download_manifest(
            spark, report_path, output, tolerance_years
        ),
        "acquire": lambda: warehouse.archives.acquire(read_missing_surveys(), host),
        "merge": lambda: warehouse.merge_new_surveys(extra_variables),
    }
    _run_pending_stages(
        stages, Folder(f"{output}/finished_stages"), f"{inputs.rule} {tolerance_years}"
    )
    return materialise(warehouse.outcomes(read_missing_surveys()))


def selective_refresh(
    inputs: reconcile.Reconciliation,
    host: Host,
    output: str,
    extra_variables: Sequence[str] = (),
    tolerance_years: int = 0,
) -> DataFrame:
    """Classify every downloadable survey, then download and merge only the missing ones.

    `survey_decisions` and `surveys_to_acquire` are written before any download starts. Every run
    reclassifies the surveys; data downloaded and merged by earlier runs is retained.
    """
    spark = inputs.catalogue.sparkSession
    join_inputs = run_concurrently(
        spark, lambda: materialise(inputs.available()), inputs.holdings
    )
    decisions_df = materialise(classify_surveys(*join_inputs, tolerance_years))
    missing_df = decisions_df.filter(col("decision") == MISSING).select(
        "survey", "link"
    )
    write_csv(decisions_df, f"{output}/survey_decisions")
    write_csv(missing_df, f"{output}/surveys_to_acquire", byte_order_mark=True)

    acquired_df = acquire_and_merge_surveys(
        missing_df, host, output, extra_variables
    ).drop("link")
    outcome = coalesce("outcome", "decision").alias("outcome")
    return decisions_df.join(acquired_df, "survey", "left").select(
        "survey", "link", outcome, "cited_year", "people"
    )


def _run_pending_stages(
    stages: dict[str, Callable[[], object]], marker_dir: Folder, options: str
) -> None:
    """Run pending stages in order, writing a completion marker containing `options` after each.

    The run number is the count of final-stage markers. A stage is pending if its marker is
    missing or holds different options. Once one stage runs, all later stages run too.
    """
    *_, last_stage = stages
    run_no = sum(path.endswith(f"-{last_stage}") for path, _ in marker_dir.entries())
    pending = False
    for name, stage in stages.items():
        marker = f"{run_no:06d}-{name}"
        if (
            pending := pending
            or not marker_dir.exists(marker)
            or marker_dir.read(marker) != options.encode()
        ):
            stage()
            marker_dir.write(marker, options.encode())
