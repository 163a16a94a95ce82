"""Shared fixtures for the Spark session and test data directories."""

import io
import os
from contextlib import redirect_stdout
from pathlib import Path

import pytest

from doorstep.session import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.builders import read_rows, write_tables, write_tree

# Additional datasets under TEST_DATA_DIR to run comparisons on, such as "sf0.01,sf0.1".
EXTRA_TABLES = os.environ.get("TEST_TABLES", "").replace(",", " ").split()


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to check that no result depends on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("doorstep-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    overridden_keys = []

    def apply_settings(settings):
        for key, value in settings.items():
            spark.conf.set(key, value)
            overridden_keys.append(key)

    yield apply_settings
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def plans_run(spark, monkeypatch):
    """Capture the query plans of a job's result and of every DataFrame it checkpoints or writes."""
    df_class, captured_dfs = type(spark.range(0)), []

    def spy_on(method):
        return lambda df: captured_dfs.append(df) or method(df)

    def capture_plans(job):
        with monkeypatch.context() as patch:
            patch.setattr(df_class, "checkpoint", spy_on(df_class.checkpoint))
            patch.setattr(df_class, "write", property(spy_on(df_class.write.fget)))
            captured_dfs.append(job())
        with redirect_stdout(io.StringIO()) as plans:
            for df in captured_dfs:
                df.explain("formatted")
        return plans.getvalue()

    return capture_plans


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session", params=["awkward", *EXTRA_TABLES])
def data_dir(request):
    if request.param == "awkward":
        return request.getfixturevalue("awkward_dir")
    return str(request.getfixturevalue("data_root") / request.param)


@pytest.fixture(scope="session")
def download_tree(data_dir, tmp_path_factory):
    """Write the rows of `survey_files` as a directory tree. Tests must not modify it."""
    files = {
        row["file_path"]: row["body"] for row in read_rows(data_dir, "survey_files")
    }
    return write_tree(tmp_path_factory.mktemp("tree"), files)
