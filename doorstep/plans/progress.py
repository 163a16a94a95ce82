"""Report each survey's pipeline stage without downloading or modifying source data."""

from pyspark.sql import DataFrame

from doorstep.functions.surveys import survey_id
from doorstep.operators.catalogue import national_surveys
from doorstep.operators.countries import Countries
from doorstep.operators.holdings import corrected_holdings
from doorstep.operators.progress import survey_progress
from doorstep.session import materialise
from doorstep.sources.csv_files import write_csv
from doorstep.sources.module_files import ModuleFiles, list_module_files
from doorstep.sources.tables import Tables


def report_progress(tables: Tables, root: str, output: str) -> DataFrame:
    """Check the module files under `root`, then write `survey_progress` as CSV and return it."""
    countries = Countries.from_tables(tables)
    survey_col = survey_id().alias("survey")
    stage_dfs = {
        "downloadable": national_surveys(tables["survey_catalogue"], countries).select(
            survey_col
        ),
        "listed": tables["download_list"].select(survey_col),
        "extracted": ModuleFiles.decode(
            list_module_files(tables.spark, root), (), root
        ).files(),
        "loaded": tables["module_variables"],
    }
    holdings = corrected_holdings(tables["observations"], countries)
    report = materialise(survey_progress(stage_dfs, holdings))
    write_csv(
        report.orderBy("survey"), f"{output}/survey_progress", byte_order_mark=True
    )
    return report
