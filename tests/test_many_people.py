"""Test that partition sizes stay bounded and shuffles are minimised as person-level data grows."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from doorstep import queries
from doorstep.models import respondent_linkage
from doorstep.models.literacy_imputation import build_respondent_features
from doorstep.operators import grouping, joins
from doorstep.operators.modules import Modules
from doorstep.queries.sql import has_statement
from doorstep.stores.bucketed_modules import BucketedModules
from tests.support.builders import make_variable, write_tables
from tests.support.compare import assert_rows_equal


def get_key_shuffle_origins(plans):
    """Return the origin of each shuffle on a household or person key."""
    return re.findall(r"hashpartitioning\(.*hh2#.*\), ([A-Z_]+)", plans)


@pytest.fixture
def with_hot_keys(monkeypatch):
    """Return a job runner that treats any key with three or more records as a hot key."""

    def run(job):
        with monkeypatch.context() as patch:
            patch.setattr(grouping, "HOT_KEY_ROWS", 2)
            return job()

    return run


@pytest.mark.parametrize("size", [6_000, 24_000])
def test_partition_size_stays_bounded_as_skewed_input_grows(spark, monkeypatch, size):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 1_000)
    monkeypatch.setattr(grouping, "HOT_KEY_ROWS", 100)
    df = spark.range(size).selectExpr("if(id % 3 = 0, NULL, id) AS key")
    partitioner = grouping.SkewAwarePartitioner.of(df, ["key"])
    regular_df, hot_df = partitioner.split(df)
    assert hot_df.count() == size // 3
    assert (
        regular_df.groupBy(spark_partition_id())
        .count()
        .filter("count > 1000")
        .isEmpty()
    )
    assert_rows_equal(
        partitioner.aggregate(df, F.count("*")), df.groupBy("key").count().collect()
    )


def test_lookup_that_fits_per_partition_uses_shuffled_hash_join(
    spark, configure, plans_run
):
    configure({joins.MAX_BROADCAST_BYTES_CONF: "1000"})
    lookup_df = joins.broadcast_if_small(spark.range(200))
    plan = plans_run(lambda: spark.range(10).join(lookup_df, "id", "left"))
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_keys_are_bucketed_in_one_shuffle(spark, awkward_dir, tmp_path, plans_run):
    modules = Modules.read(spark, awkward_dir)
    plans = plans_run(lambda: BucketedModules.save(modules, str(tmp_path)).keys)
    assert "ENSURE_REQUIREMENTS" not in get_key_shuffle_origins(plans)
    assert plans.count("REPARTITION_BY_NUM") == 4


def test_respondents_join_first_roster_row_with_one_shuffle_per_side(
    spark, tmp_path, plans_run, with_hot_keys
):
    def make_record(n, line, **answers):
        return (
            file_metadata
            | {"record_id": n, "hh1": 1, "hh2": 1, "ln": line, "hl1": line}
            | answers
        )

    def get_levels():
        return build_respondent_features(Modules.read(spark, tables_dir)).select(
            "record_id", "level"
        )

    file_metadata = {"survey": "A_HELS5_2014", "file_id": 1}
    labels = make_variable(
        "ED4A",
        labels={1: "Primary", 2: "Higher"},
        missing=[9],
        module="hl",
        **file_metadata,
    )
    members = [
        (3, 1, 2),
        (1, 1, 1),
        (2, 1, 2),
        (4, 2, 2),
        (5, None, 1),
        (6, 3, 9),
        (7, 3, 1),
    ]
    roster = [make_record(n, line, ed4a=level) for n, line, level in members]
    women = [make_record(n, line) for n, line in enumerate([1, 1, 2, None, 3, 4])]
    rows_by_table = {"roster": roster, "women": women, "module_variables": [labels]}
    tables_dir = write_tables(tmp_path, rows_by_table)

    assert get_key_shuffle_origins(plans_run(get_levels)) == ["REPARTITION_BY_NUM"] * 2
    for result_df in (get_levels(), with_hot_keys(get_levels)):
        assert_rows_equal(
            result_df, enumerate(["primary", "primary", "higher", "", "", ""])
        )


def test_small_household_linkage_matches_general_path_without_range_partitioning(
    spark, tmp_path, plans_run, monkeypatch
):
    def make_records(count):
        sampled = (
            {name: rng.choice(values) for name, values in choices.items()}
            for _ in range(count)
        )
        return [
            file_metadata | {"record_id": n} | answers
            for n, answers in enumerate(sampled)
        ]

    def run_linkage():
        return queries.quality.respondent_linkage(spark, tables_dir)

    # Synthetic records with low-cardinality answers, so ties and duplicate line numbers are common.
    rng = Random(7)
    file_metadata = {"survey": "A_HELS5_2014", "file_id": 1}
    choices = {"hh1": range(1, 21), "hh2": [1, 2, 3, None], "hl4": [1, 2, 2, None]}
    choices |= dict.fromkeys(["ln", "hl7"], [*range(6), None])
    choices |= dict.fromkeys(["wb2", "hl6"], [10, 20, 21, 22, 40, None])
    choices |= dict.fromkeys(["wb4", "ed4a"], [1, 2, 7, None])
    label_maps = {"ED4A": {1: "Éveil", 2: "7.0"}, "WB4": {1: "EVEIL. "}}
    labels = [
        make_variable(name, labels=mapping, module="hl", **file_metadata)
        for name, mapping in label_maps.items()
    ]
    rows_by_table = {
        "women": make_records(300),
        "roster": make_records(500),
        "module_variables": labels,
    }
    tables_dir = write_tables(tmp_path, rows_by_table)

    assert "rangepartitioning" not in plans_run(run_linkage)
    small_household_links = run_linkage().collect()
    monkeypatch.setattr(respondent_linkage, "SMALL_HOUSEHOLD", 0)
    assert_rows_equal(run_linkage(), small_household_links)


def test_bucketing_shuffles_records_without_redundant_person_key(
    spark, awkward_dir, tmp_path, plans_run
):
    modules = Modules.read(spark, awkward_dir)
    plans = plans_run(lambda: BucketedModules.save(modules, str(tmp_path)).keys)
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*record_id#.*", plans)
    assert len(shuffle_inputs) == 3 and not any(
        "person#" in columns for columns in shuffle_inputs
    )
