"""Test iterative, approximate and model-based results against exact values or holdout labels."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from doorstep.models import label_harmonisation, respondent_linkage
from doorstep.models.literacy_regression import fit_per_survey, fit_ridge_logistic
from doorstep.operators import samples
from doorstep.operators.codebook import Codebook
from doorstep.queries import estimates, quality
from doorstep.sources.csv_files import read_csv
from doorstep.sources.tables import SCHEMAS
from tests.support.builders import read_rows, make_variable, write_tables
from tests.support.compare import assert_rows_equal, collect_rows, run_sql
from tests.support.plain_coverage import group_rows
from tests.support.plain_files import parse_round

MODULE_TABLES = ("roster", "women", "men", "module_variables")


def is_held_out(row):
    return row["hh1"] is not None and row["hh1"] % 5 == 0


def copy_with_modified_holdout(data_dir, output_dir, **overrides):
    """Copy the module tables, overriding the given columns in the holdout records."""
    tables = {name: read_rows(data_dir, name) for name in MODULE_TABLES}
    for row in filter(is_held_out, tables["roster"] + tables["women"] + tables["men"]):
        row.update(overrides)
    return write_tables(output_dir, tables)


def test_raking_matches_twenty_record_level_iterations(spark, data_dir):
    women = [
        row
        | {
            "area": int(row["code"]["hh6"]),
            "raked": row["weight"],
            "age_group": age_group,
        }
        for row in run_sql("eligible_women", data_dir)
        if row["code"]["hh6"] in (1, 2) and 0 < (row["weight"] or 0) < math.inf
        for age_group in [
            ("15-24", "25-34", "35-49")[bisect_right([25, 35], row["code"]["hl6"])]
        ]
    ]
    for margin in ["age_group", "area"] * 20:
        for rows in group_rows(women, "survey", margin).values():
            target, respondents = sum(row["weight"] for row in rows), [
                r for r in rows if r["done"]
            ]
            total = sum(row["raked"] for row in respondents)
            for row in respondents:
                row["raked"] *= target / total
    expected = []
    for key, rows in group_rows(
        (w for w in women if w["done"]), "survey", "age_group", "area"
    ).items():
        raked_sum, initial_sum = (
            sum(row[name] for row in rows) for name in ("raked", "weight")
        )
        expected.append((*key, len(rows), raked_sum, raked_sum / initial_sum))
    assert len(expected) > 5
    assert_rows_equal(estimates.weight_raking(spark, data_dir), expected)


def test_approx_sample_sizes_are_within_tolerance(spark, data_dir):
    roster = read_rows(data_dir, "roster")
    rows_by_survey = group_rows(roster, "survey") | {(None,): roster}
    sizes = collect_rows(estimates.approx_sample_sizes(spark, data_dir))
    assert len(sizes) == len(rows_by_survey)
    for size in sizes:
        rows = rows_by_survey[size["survey"],]
        assert size["records"] == len(rows)
        for name, key in (
            ("households", ["hh1", "hh2"]),
            ("persons", ["hh1", "hh2", "hl1"]),
        ):
            exact_count = sum(
                None not in values for values in group_rows(rows, "survey", *key)
            )
            assert size[name] == pytest.approx(exact_count, rel=0.03)


def test_large_sample_size_ignores_duplicates_and_row_order(spark):
    people_df = spark.range(200_000).selectExpr(
        "'S' AS survey", "id DIV 4 AS hh1", "1L AS hh2", "id AS ln"
    )
    baseline, with_duplicates = (
        samples.approximate_sample_sizes(df).drop("records").collect()
        for df in (people_df, people_df.union(people_df).repartition(7))
    )
    assert baseline == with_duplicates
    assert baseline[0][1:] == pytest.approx((50_000, 200_000), rel=0.03)


def test_approx_weight_quantiles_are_within_tolerance(spark, data_dir):
    columns = {
        "hl": ("roster", "hhweight"),
        "wm": ("women", "wmweight"),
        "mn": ("men", "mnweight"),
    }
    groups = group_rows(
        (
            {"survey": survey, "module": module, "weight": row[column]}
            for module, (table, column) in columns.items()
            for row in read_rows(data_dir, table)
            for survey in (row["survey"], None)
            if 0 < (row[column] or 0) < math.inf
        ),
        "survey",
        "module",
    )
    profiles = collect_rows(estimates.approx_weight_quantiles(spark, data_dir))
    assert len(profiles) == len(groups)
    for profile in profiles:
        weights = sorted(
            row["weight"] for row in groups[profile["survey"], profile["module"]]
        )
        assert (profile["weights"], profile["max_weight"]) == (
            len(weights),
            weights[-1],
        )
        tolerance = 0.01 * len(weights) + 1
        for name, q in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            min_rank = bisect_left(weights, profile[name]) + 1
            max_rank = bisect_right(weights, profile[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= q * len(weights) <= max_rank + tolerance
            )


def assert_minimises_loss(fits, respondents):
    complete_cases = (
        r
        for r in respondents
        if None not in (r["age"], r["literate"], r["ever_attended"])
    )
    rows_by_survey = group_rows(complete_cases, "survey")
    assert len(fits) == len(rows_by_survey)
    for survey, count, *odds in fits:
        rows = rows_by_survey[survey,]
        x = np.array(
            [
                [1, (r["age"] - 30) / 10, r["module"] == "mn", r["ever_attended"]]
                for r in rows
            ]
        )
        errors = 1 / (1 + np.exp(-x @ np.log(odds))) - [row["literate"] for row in rows]
        assert count == len(rows)
        assert x.T @ errors + np.log(odds) == pytest.approx(np.zeros(4), abs=1e-7)


def test_regression_minimises_loss(spark, data_dir):
    fits = estimates.literacy_regression(spark, data_dir).collect()
    assert_minimises_loss(fits, run_sql("harmonised_literacy", data_dir))


def test_regression_converges_on_single_class_and_separable_data(spark):
    respondents_df = spark.range(40_000).selectExpr(
        "if(id < 20000, 'alike', 'separable') AS survey",
        "if(id % 3 = 0, 'mn', 'wm') AS module",
        "double(15 + id % 35) AS age",
        "id % 2 = 0 AS ever_attended",
        "id < 20000 OR id % 35 < 9 AS literate",
        "1 AS records",
    )
    assert_minimises_loss(
        fit_per_survey(respondents_df).collect(), collect_rows(respondents_df)
    )


def test_regression_converges_on_millions_of_separable_observations():
    ages, flags = np.arange(-1.5, 2, 0.1), (0, 1)
    design = np.array(
        [
            (1, age, male, attended)
            for age in ages
            for male in flags
            for attended in flags
        ]
    )
    trials = np.full(len(design), 100_000)
    successes = trials * (design[:, 1] < -0.65)
    coefs = fit_ridge_logistic(design, trials, successes)
    gradient = design.T @ (trials / (1 + np.exp(-design @ coefs)) - successes) + coefs
    assert len(design) == 140 and np.abs(gradient).max() < 1e-5


def test_imputation_auc_and_calibration_on_holdout_clusters(spark, data_root, tmp_path):
    rows = collect_rows(
        estimates.literacy_imputation(spark, str(data_root / "sf0.01"), str(tmp_path))
    )
    holdout = [row for row in rows if row["held_out"] and row["literate"] is not None]
    pos_scores, neg_scores = (
        np.array([r["p_literate"] for r in holdout if r["literate"] == v])
        for v in (True, False)
    )
    auc = (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2

    assert len(holdout) > 1_000 and auc > 0.85
    assert np.concatenate([pos_scores, neg_scores]).mean() == pytest.approx(
        len(pos_scores) / len(holdout), abs=0.03
    )
    metrics = read_csv(
        spark, str(tmp_path / "held_out_quality"), "area_under_roc double"
    ).first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=1e-3)


def test_imputation_scores_all_respondents_without_holdout_leakage(
    spark, awkward_dir, tmp_path
):
    modified_dir = copy_with_modified_holdout(
        awkward_dir, tmp_path, wm14=3, wb7=3, wb14=3, mwb7=1, mwb14=1
    )
    scored = collect_rows(estimates.literacy_imputation(spark, awkward_dir))
    assert len(scored) == len(run_sql("harmonised_literacy", awkward_dir))
    assert all(0 <= row["p_literate"] <= 1 for row in scored)
    assert_rows_equal(
        estimates.literacy_imputation(spark, modified_dir).drop("literate"), scored
    )


def assert_one_to_one_within_households(links, data_dir):
    women, roster = (
        {r["record_id"]: r for r in read_rows(data_dir, t)} for t in ("women", "roster")
    )
    expected_ids = [
        n for n, woman in women.items() if parse_round(woman["survey"]) in (3, 4, 5, 6)
    ]
    assert sorted(link["record_id"] for link in links) == sorted(expected_ids)
    matched = [link for link in links if link["roster_record_id"] is not None]
    assert matched and len({link["roster_record_id"] for link in matched}) == len(
        matched
    )
    assert sum(link["score"] is not None for link in links) == len(matched)
    for link in matched:
        pair = women[link["record_id"]], roster[link["roster_record_id"]]
        (household,) = group_rows(pair, "survey", "hh1", "hh2")
        assert None not in household and 0 <= link["score"] <= 1


def test_linkage_recall_on_holdout_pairs(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    links = collect_rows(quality.respondent_linkage(spark, data_dir))
    assert_one_to_one_within_households(links, data_dir)

    roster_by_line = group_rows(
        read_rows(data_dir, "roster"), "survey", "hh1", "hh2", "hl7"
    )
    true_pairs = {
        (woman["record_id"], members[0]["record_id"])
        for woman in filter(is_held_out, read_rows(data_dir, "women"))
        if len(
            members := roster_by_line[
                woman["survey"], woman["hh1"], woman["hh2"], woman["ln"]
            ]
        )
        == 1
        and 15 <= (woman["wb2"] or 0) <= 49
        and parse_round(woman["survey"]) in (3, 4, 5, 6)
    }
    true_positives = true_pairs & {
        (link["record_id"], link["roster_record_id"]) for link in links
    }
    assert len(true_pairs) > 500 and len(true_positives) > 0.95 * len(true_pairs)


def test_linkage_ignores_holdout_line_numbers(spark, awkward_dir, tmp_path):
    links = collect_rows(quality.respondent_linkage(spark, awkward_dir))
    assert_one_to_one_within_households(links, awkward_dir)
    modified_dir = copy_with_modified_holdout(
        awkward_dir, tmp_path, ln=None, hl1=9, hl7=4
    )
    assert_rows_equal(quality.respondent_linkage(spark, modified_dir), links)


def test_linkage_handles_household_with_many_identical_records(spark, tmp_path):
    person = {
        "survey": "A_HELS5_2014",
        "file_id": 1,
        "hh1": 1,
        "hh2": 1,
        "hl4": 2,
        "hl6": 20,
        "wb2": 20,
    }
    records = [person | {"record_id": n} for n in range(25_000)]
    tables_dir = write_tables(tmp_path, {"women": records, "roster": records[:22_000]})
    links_df = quality.respondent_linkage(spark, tables_dir)
    counts_df = links_df.agg(
        F.count("*"), F.count("score"), count_distinct("roster_record_id")
    )
    assert counts_df.first() == (25_000, 22_000, 22_000)


def test_linkage_splits_large_household_and_matches_across_age_gaps(
    spark, tmp_path, monkeypatch
):
    def make_person(n, hh2, age, roster_age):
        answers = {"wb4": n % 4, "ed4a": n % 4, "wb5": n % 9, "ed4b": n % 9, "hl4": 2}
        key = {
            "survey": "A_HELS5_2014",
            "file_id": 1,
            "hh1": 1,
            "hh2": hh2,
            "record_id": n,
        }
        return key | answers | {"wb2": age, "hl6": roster_age}

    records = [make_person(n, 1, 15 + n % 35, 15 + n % 35) for n in range(1_260)]
    records += [make_person(2_000, 1, 60, 70), make_person(2_001, 2, 30, 33)]
    tables_dir = write_tables(tmp_path, {"women": records, "roster": records})
    original_pairing = respondent_linkage._pair_seats
    block_sizes = []

    def pairing_spy(candidates_df, *args):
        block_sizes.extend(
            row[-1] for row in candidates_df.groupBy("hh2", "block").count().collect()
        )
        return original_pairing(candidates_df, *args)

    monkeypatch.setattr(respondent_linkage, "_pair_seats", pairing_spy)
    links_df = quality.respondent_linkage(spark, tables_dir).select(
        "record_id", "roster_record_id"
    )
    assert_rows_equal(links_df, [(row["record_id"],) * 2 for row in records])
    assert block_sizes == [1] * len(records)


def reference_links(women, roster):
    """Greedily link records by descending score, comparing all pairs in each household.

    Records are (hh1, sex, age, level, grade, id) tuples. IDs also serve as line numbers.
    """

    def compare_records(woman, member):
        gap = math.inf if None in (woman[2], member[2]) else abs(woman[2] - member[2])
        answer_diffs = [
            2 if None in pair else pair[0] != pair[1] for pair in zip(woman, member)
        ][3:5]
        return (
            6 if 6 < gap < math.inf else gap,
            *answer_diffs,
            member[1] != 2,
            woman[2] is None,
        )

    def score(pair):
        return (match_counts[compare_records(*pair)] + 0.1) / (
            pair_counts[compare_records(*pair)] + 1
        )

    def sort_key(pair):
        tiebreakers = [
            [math.inf if value is None else value for value in row] for row in pair
        ]
        ages = [row[2] for row in pair]
        return (
            -score(pair),
            compare_records(*pair),
            0 if None in ages else abs(ages[0] - ages[1]),
            tiebreakers,
        )

    pairs = [
        (woman, member)
        for woman, member in product(women, roster)
        if woman[0] == member[0]
    ]
    training_pairs = [(w, m) for w, m in pairs if w[0] % 5 and 15 <= (w[2] or 0) <= 49]
    pair_counts = Counter(compare_records(w, m) for w, m in training_pairs)
    match_counts = Counter(
        compare_records(w, m) for w, m in training_pairs if w[-1] == m[-1]
    )
    links, matched_members = {}, set()
    for pair in sorted(pairs, key=sort_key):
        woman, member = pair
        is_eligible = score(pair) >= 0.02 or member[2] is None or 15 <= member[2] <= 49
        if is_eligible and woman not in links and member not in matched_members:
            links[woman] = member[-1], score(pair)
            matched_members.add(member)
    return [(woman[-1], *links.get(woman, (None, None))) for woman in women]


def test_linkage_of_large_households_matches_greedy_reference(spark, tmp_path):
    def make_record(hh1, sex, age, level, grade, n):
        key = {
            "survey": "A_HELS5_2014",
            "file_id": 1,
            "hh1": hh1,
            "hh2": 1,
            "record_id": n,
        }
        answers = {"wb4": level, "ed4a": level, "wb5": grade, "ed4b": grade, "hl4": sex}
        return key | answers | {"wb2": age, "hl6": age, "ln": n, "hl7": n}

    # Synthetic data. Households 1 and 5 are large, 5 is held out, and all have extra roster members.
    rng, women, roster = random.Random(3), [], []
    for n, hh1 in enumerate([1] * 150 + [5] * 100 + [2] * 10):
        age, level, grade = rng.randint(20, 30), rng.randrange(3), rng.randrange(5)
        women.append((hh1, 2, age, level, grade, n))
        roster.append((hh1, 2, age + rng.choice([-1, 0, 0, 1]), level, grade, n))
        roster.append((hh1, 2, age, 3, 5 + n % 4, 1_000 + n))
    women += [(5, 2, 44, 1, 1, 900), (5, 2, None, 1, None, 901), (5, 2, 12, 4, 9, 902)]
    roster += [
        (5, 2, 45, 1, 1, 900),
        (5, 2, 44, 2, 2, 903),
        (5, None, None, None, 1, 904),
    ]
    roster += [(5, 2, 12, 3, 8, 905)]
    people = {"women": women, "roster": roster}
    tables_dir = write_tables(
        tmp_path, {t: [make_record(*row) for row in people[t]] for t in people}
    )

    expected = reference_links(women, roster)
    assert (900, 900) in [link[:2] for link in expected]
    links_df = quality.respondent_linkage(spark, tables_dir)
    assert_rows_equal(
        links_df.select("record_id", "roster_record_id", "score"), expected
    )


def test_labels_are_grouped_across_languages_and_code_schemes(spark):
    label_maps = [
        *[{0: "Nursery", 1: "Primary", 2: "Higher"}] * 5,
        *[{1: "Éveil", 2: "Primaire", 3: "Supérieur"}] * 2,
        {1: "NURSERY", 2: "Primary ", 3: "College, university"},
        {1: "Higher", 2: "Primary", 3: "Nursery"},
        {1: "Primary", 2: "Evening class"},
        {},
    ]
    file_metadata = {"survey": "A_HELS5_2014", "module": "hl"}
    entries = [
        make_variable("ED4A", labels=labels, file_id=n, **file_metadata)
        for n, labels in enumerate(label_maps)
    ]
    categories_df = label_harmonisation.harmonise_labels(
        Codebook(spark.createDataFrame(entries, SCHEMAS["module_variables"]))
    )
    expected = {
        "Nursery": ["Nursery", "NURSERY", "Éveil"],
        "Primary": ["Primary", "Primary ", "Primaire"],
        "Higher": ["Higher", "Supérieur", "College, university"],
        "Evening class": ["Evening class"],
    }
    pairs = [
        (label, category) for category, labels in expected.items() for label in labels
    ]
    assert_rows_equal(categories_df.select("label", "category"), pairs)

    answers_df = spark.createDataFrame(zip(["Éveil", "7.0", None]), "level string")
    assert_rows_equal(
        label_harmonisation.map_labels_to_categories(
            answers_df, "level", categories_df
        ),
        zip(["Nursery", "7.0", None]),
    )
