"""Track each survey's pipeline stage, from the catalogue to the indicator database."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, size, split, when

from doorstep.operators.joins import union_by_name
from doorstep.operators.overlap import with_years_apart

# In pipeline order.
STAGES = ("downloadable", "listed", "extracted", "loaded", "cited")


def survey_progress(
    stage_dfs: Mapping[str, DataFrame], holdings: DataFrame
) -> DataFrame:
    """Return one row per survey in `stage_dfs`, with a flag per stage and its furthest `stage`.

    `stage_dfs` maps each stage except `cited` to a DataFrame with a `survey` column; duplicates do
    not affect the flags. `extracted` has one row per module file, and those with a `problem` count
    as `unreadable_files`. A survey is cited if `holdings` has its country code with an overlapping
    period.
    """
    survey_stages = union_by_name(
        df.select(
            "survey", *{"problem"}.intersection(df.columns), lit(stage).alias("seen")
        )
        for stage, df in stage_dfs.items()
    )
    flags = [bool_or(col("seen") == stage).alias(stage) for stage in stage_dfs]
    surveys = survey_stages.dropna(subset="survey").groupBy("survey")
    surveys = surveys.agg(*flags, count("problem").alias("unreadable_files"))

    parts = split("survey", "_")
    id_cols = {
        name: when(size(parts) == 3, parts[i]) for name, i in (("iso", 0), ("year", 2))
    }
    furthest_stage = coalesce(*(when(col(stage), stage) for stage in reversed(STAGES)))
    return (
        with_years_apart(surveys.withColumns(id_cols), holdings)
        .withColumn("cited", col("years_apart").eqNullSafe(0))
        .select(
            *"survey downloadable cited listed extracted loaded unreadable_files".split(),
            furthest_stage.alias("stage"),
        )
    )
