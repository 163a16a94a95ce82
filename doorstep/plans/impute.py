"""Train and save the literacy model, then score every respondent."""

from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from doorstep.models import literacy_imputation
from doorstep.operators.modules import Modules
from doorstep.session import materialise
from doorstep.sources.csv_files import write_csv
from doorstep.sources.tables import save_table


def impute_literacy(modules: Modules, output: str) -> DataFrame:
    """Save a timestamped model under `models`; write its `predictions` and `held_out_quality`."""
    respondents = materialise(
        literacy_imputation.build_respondent_features(modules.on_all_cores())
    )
    model_path = f"{output}/models/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    literacy_imputation.train(respondents).save(model_path)
    scored = literacy_imputation.score(respondents, PipelineModel.load(model_path))
    predictions = save_table(scored, f"{output}/predictions")
    write_csv(
        literacy_imputation.held_out_quality(predictions), f"{output}/held_out_quality"
    )
    return predictions
