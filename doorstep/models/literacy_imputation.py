"""Impute literacy from schooling and background for respondents without a reading test.

All features are categorical, with missing values as a separate category. Training data is therefore
pre-aggregated, so the optimiser iterates over weighted feature combinations, not individual rows.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    floor,
    isnotnull,
    lit,
    min_by,
)

from doorstep.functions.text import plain_words
from doorstep.models.holdout import is_held_out
from doorstep.operators.literacy import harmonised_literacy
from doorstep.operators.modules import Modules, has_complete_key
from doorstep.programme import YES
from doorstep.session import materialise

FEATURES = [
    "module",
    "age_band",
    "area",
    "attended",
    "level",
    "level_and_grade",
    "roster_level",
]

_HASH_BUCKETS = 1 << 13


def build_respondent_features(modules: Modules) -> DataFrame:
    """Build `FEATURES`, `literate` and `held_out` per respondent, filling nulls from the roster."""
    roster_codes = ["age", "ever", "grade", "hh6"]
    respondents = harmonised_literacy(modules, texts=["level"], codes=["grade"])
    respondents = respondents.withColumnsRenamed(
        {name: f"own_{name}" for name in ("age", "level", "grade")}
    )
    roster = modules.raw_answers("hl", ["level", *roster_codes]).filter(
        has_complete_key()
    )
    roster_columns = ["file_id", "round_no", "level", *roster_codes]
    first_values = [min_by(name, "record_id").alias(name) for name in roster_columns]
    joined = modules.grouping().attach(respondents, roster, *first_values)
    decoded = modules.read_answers(joined, "hl", ["level"], roster_codes)
    # Level codes differ between files, so use the normalised label text instead.
    level = plain_words(coalesce("own_level", "level"))
    features = {
        "age_band": floor(coalesce("own_age", "age") / 5),
        "area": col("hh6"),
        "attended": coalesce("ever_attended", col("ever") == YES),
        "level": level,
        "level_and_grade": concat_ws("/", level, coalesce("own_grade", "grade")),
        "roster_level": plain_words(col("level")),
    }
    return decoded.select(
        "module",
        "record_id",
        "survey",
        "literate",
        is_held_out().alias("held_out"),
        *[
            coalesce(value.cast("string"), lit("")).alias(name)
            for name, value in features.items()
        ],
    )


def train(respondents: DataFrame) -> PipelineModel:
    """Fit a logistic regression on all labelled respondents outside the holdout set."""
    training_counts = (
        respondents.filter(isnotnull("literate") & ~col("held_out"))
        .groupBy(*FEATURES, col("literate").cast("double").alias("label"))
        .agg(count("*").cast("double").alias("people"))
    )
    # A pseudocount of 0.5 per class acts as a prior, keeping the fit finite if a class is absent.
    prior = respondents.sparkSession.range(2, numPartitions=1).select(
        *[lit("").alias(name) for name in FEATURES], col("id").cast("double"), lit(0.5)
    )
    stages = [
        FeatureHasher(
            inputCols=FEATURES, outputCol="features", numFeatures=_HASH_BUCKETS
        ),
        LogisticRegression(weightCol="people", regParam=1e-3, maxIter=50, tol=1e-5),
    ]
    return Pipeline(stages=stages).fit(
        materialise(training_counts.union(prior).orderBy(training_counts.columns))
    )


def score(respondents: DataFrame, model: PipelineModel) -> DataFrame:
    """Score each respondent with `p_literate`, the predicted probability of being literate."""
    p_literate = F.round(vector_to_array(col("probability"))[1], 6).alias("p_literate")
    scored = model.transform(respondents)
    return scored.select(
        "module", "record_id", "survey", "literate", "held_out", p_literate
    )


def held_out_quality(scored: DataFrame) -> DataFrame:
    """Return one row of ROC AUC and calibration metrics for labelled holdout respondents.

    Scores are rounded to four decimals, so the unpartitioned window covers at most 10,001 rows.
    """
    counts_by_score = (
        scored.filter(col("held_out") & isnotnull("literate"))
        .groupBy(F.round("p_literate", 4).alias("p"))
        .agg(count_if("literate").alias("yes"), count_if(~col("literate")).alias("no"))
    )
    negatives_below = F.sum("no").over(Window.orderBy("p")) - col("no") / 2
    return counts_by_score.withColumn("outranked", negatives_below).selectExpr(
        "coalesce(sum(yes + no), 0) AS respondents",
        "try_divide(sum(yes * outranked), double(sum(yes)) * sum(no)) AS area_under_roc",
        "sum(yes) / sum(yes + no) AS literate_share",
        "sum(p * (yes + no)) / sum(yes + no) AS mean_p_literate",
    )
