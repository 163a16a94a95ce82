"""Load the CSV exports of the survey catalogue and of the indicator database."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.operators.catalogue import flag_problems
from doorstep.sources.csv_files import read_csv, write_csv
from doorstep.sources.tables import SCHEMAS, save_table
from doorstep.stores.batch_tables import AppendTable


def load_catalogue(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Write and return the full catalogue with a `problem` column; export `flagged_rows` as CSV."""
    validated = flag_problems(read_csv(spark, path, SCHEMAS["survey_catalogue"]))
    catalogue = save_table(validated, f"{output}/survey_catalogue.parquet")
    write_csv(
        catalogue.dropna(subset="problem"),
        f"{output}/flagged_rows",
        byte_order_mark=True,
    )
    return catalogue


def load_observations(
    spark: SparkSession, paths: str | list[str], output: str
) -> DataFrame:
    """Merge CSV files into the `observations` table on `obs_id` and return the table.

    Rows with the same id are exact duplicates, so the merge is insert-only: existing rows are never
    rewritten, and only their ids are read. The load is idempotent and accepts files in any order.
    """
    schema = SCHEMAS["observations"]
    table = AppendTable(spark, f"{output}/observations", schema)
    incoming = read_csv(spark, paths, schema).dropDuplicates(["obs_id"])
    table.append(incoming.join(table.read(), "obs_id", "left_anti"))
    return table.read()
