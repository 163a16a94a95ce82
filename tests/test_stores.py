"""Tests for stored tables, the person collection and CSV exports, including failures and reruns."""

import csv

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from doorstep.queries import quality
from doorstep.sources.file_tree import Folder
from doorstep.stores import batch_tables, survey_history
from doorstep.stores.batch_tables import AppendTable, KeyedTable
from doorstep.stores.survey_history import SurveyHistory
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.stopping import stopped_at

SCHEMA = "key string, amount bigint"
DICTIONARY_SCHEMA = (
    "file_id bigint, var string, label string, survey string, module string"
)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA)


@pytest.fixture
def release(spark):
    """Return a factory for person and dictionary DataFrames, with each survey's answers in one column."""

    def build(column, **answers_by_survey):
        answers = [
            (survey, answer)
            for survey, values in answers_by_survey.items()
            for answer in values
        ]
        entries = [
            (1, column, None, survey, "Household") for survey in answers_by_survey
        ]
        schema = f"survey string, {column} string"
        return spark.createDataFrame(answers, schema), spark.createDataFrame(
            entries, DICTIONARY_SCHEMA
        )

    return build


def test_append_is_idempotent_and_visible_only_after_commit(spark, rows, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert_rows_equal(table.read(), [])
    table.append(rows(("a", 1)))
    with stopped_at(Folder, "write"):
        table.append(rows(("lost", 0)))
    for _ in range(2):
        table.append(rows(("b", 2)), batch_no=1)
    assert_rows_equal(table.read(), [("a", 1), ("b", 2)])
    assert_rows_equal(table.read(before=1), [("a", 1)])


def test_keyed_table_is_consistent_across_replays_and_snapshots(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_tables, "SNAPSHOT_EVERY", 2)
    monkeypatch.setattr(batch_tables, "MARKS_PER_SHELF", 3)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(rows(("rest", 7)))
    for batch_no in (1, 1, 2, 2, 3):
        table.accumulate(
            rows((None, 1), (None, 1), (f"k{batch_no}", 5)), {"amount": F.sum}, batch_no
        )

    assert_rows_equal(
        table.read(), [("rest", 7), (None, 6), ("k1", 5), ("k2", 5), ("k3", 5)]
    )
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) == 2


def test_history_compacts_survey_present_in_every_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(survey_history, "MERGED_BATCHES", 2)
    history = SurveyHistory(spark, str(tmp_path), "survey string, amount bigint")
    for batch_no in (0, 1, 1, 2, 3, 4):
        batch_df = spark.createDataFrame(
            [(s, batch_no) for s in "ABC"], ["survey", "amount"]
        )
        history.add(batch_df, batch_no)

    assert_rows_equal(history.read(before=3), [(s, n) for s in "ABC" for n in range(3)])
    survey_df = history.of_surveys(spark.createDataFrame([("A",)], ["survey"]))
    assert_rows_equal(survey_df, [("A", n) for n in range(5)])
    assert len({path.rsplit("/", 1)[0] for path in survey_df.inputFiles()}) == 2


def test_lookup_scan_size_does_not_grow_with_unrelated_history(spark, tmp_path):
    history = SurveyHistory(
        spark, str(tmp_path), "survey string, hh1 bigint", cluster="hh1"
    )

    def count_matched_and_scanned(survey, cluster, before):
        keys_df = spark.sql(f"SELECT '{survey}' AS survey, {cluster}L AS hh1")
        matched_df = history.of_surveys(keys_df, before)
        return matched_df.count(), sum(
            pq.read_metadata(path).num_rows for path in matched_df.inputFiles()
        )

    for batch_no in range(20):
        batch_df = spark.range(500).selectExpr(
            f"'S' || ({50 * batch_no} + id % 50) survey", "1 hh1"
        )
        if batch_no in (3, 12):
            batch_df = batch_df.union(
                spark.range(7).selectExpr("'large'", f"{batch_no}")
            )
        history.add(batch_df, batch_no)

    assert [count_matched_and_scanned("S7", 1, before) for before in (1, 9, 20)] == [
        (10, 500)
    ] * 3
    assert (
        count_matched_and_scanned("S999", 1, before=19)
        == count_matched_and_scanned("large", 5, before=20)
        == (0, 0)
    )
    assert count_matched_and_scanned("large", 12, before=20) == (7, 507)


def test_key_audit_writes_records_with_invalid_keys(spark, awkward_dir, tmp_path):
    audit_rows = collect_rows(
        quality.person_key_audit(spark, awkward_dir, str(tmp_path))
    )
    invalid_count = sum(
        row["incomplete_keys"] + row["repeated_keys"] + row["surplus_rows"]
        for row in audit_rows
    )
    assert spark.read.parquet(str(tmp_path / "faulty_keys")).count() == invalid_count
