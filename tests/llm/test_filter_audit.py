"""Test the filter audit against a reference that applies the filters sequentially in every order."""

import random
import re
from collections import Counter
from itertools import permutations

from pyspark.sql.functions import col

from doorstep.llm import queries, sql
from doorstep.llm.filter_audit import Filter, FilterAudit
from tests.llm.samples import (
    documents,
    edge_case_rows,
    get_query_plan,
    generate_text,
    run_sql,
    split_words,
)
from tests.support.compare import assert_rows_equal


def reference_failed_filters(row, rows):
    doc_id, text = row[0], row[1] or ""
    words = split_words(text)
    duplicate_ids = [r[0] for r in rows if (r[1] or "") == text]
    failures = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": any(char in "#$%&*|" for char in text),
        "E": doc_id is not None
        and any(
            other_id is not None and other_id < doc_id for other_id in duplicate_ids
        ),
    }
    return {filter_id for filter_id, failed in failures.items() if failed}


def reference_audit(rows, good_ids):
    filter_results = [
        (row[0], row[3] or "", reference_failed_filters(row, rows)) for row in rows
    ]
    report, shapley = [], Counter()
    for source in {source for _, source, _ in filter_results}:
        docs = [
            (doc_id, failures)
            for doc_id, doc_source, failures in filter_results
            if doc_source == source
        ]
        for order in map("".join, permutations("ABCDE")):
            remaining = docs
            for step, filter_id in enumerate(order, start=1):
                removed_ids = [
                    doc_id for doc_id, failures in remaining if filter_id in failures
                ]
                remaining = [doc for doc in remaining if filter_id not in doc[1]]
                failure_sets = [
                    failures for _, failures in docs if filter_id in failures
                ]
                counts = (
                    len(remaining),
                    len(removed_ids),
                    len(failure_sets) - len(removed_ids),
                )
                num_good_removed = sum(doc_id in good_ids for doc_id in removed_ids)
                report.append(
                    (
                        source,
                        order,
                        step,
                        *counts,
                        failure_sets.count({filter_id}),
                        num_good_removed,
                    )
                )
                shapley[source, filter_id] += len(removed_ids)
    return [(*row, shapley[row[0], row[1][row[2] - 1]]) for row in report]


def test_all_filter_orders_match_reference_on_edge_cases(spark, capsys):
    # Synthetic texts with every combination of deliberate quality defects.
    rng, rows = random.Random(5), edge_case_rows()
    for doc_id in range(150):
        text = generate_text(doc_id % 6, rng.choice([20, 199, 200])).lower()
        text = " ".join([text] * rng.choice([1, 3])) + rng.choice(["", " #"])
        text = text.upper() if rng.random() < 0.3 else text
        rows.append((doc_id, text, "en", rng.choice(["web", "books", "", None])))
    rows.append((900, generate_text(900, 300).lower(), "en", "spotless"))
    good_ids = {*range(0, 150, 3), -5}
    labels = spark.createDataFrame(
        [(n,) for n in [*good_ids, 3, None, 777]], "doc_id long"
    )
    report = FilterAudit(documents(spark, rows), queries.common_filters()).report(
        {"good": labels}
    )
    plan = get_query_plan(report, capsys)
    assert "LeftAnti" in plan and "LeftSemi" in plan and "Broadcast" not in plan
    assert_rows_equal(report, reference_audit(rows, good_ids))


def test_custom_filters_produce_failing_ids_and_report(spark):
    docs = documents(
        spark, [(1, "a", "en", "web"), (2, "b", "de", "web"), (3, "c", None, "web")]
    )
    filters = {"x": Filter(col("lang") != "en"), "y": Filter(col("doc_id") > 1)}
    audit = FilterAudit(docs, filters)
    assert_rows_equal(audit.failing_ids["x"].select("doc_id"), [(2,)])
    expected_steps = [("xy", 1, 2, 1, 0, 0, 1), ("xy", 2, 1, 1, 1, 1, 3)]
    expected_steps += [("yx", 1, 1, 2, 0, 1, 3), ("yx", 2, 1, 0, 1, 0, 1)]
    assert_rows_equal(audit.report(), [("web", *step) for step in expected_steps])


def test_empty_input_returns_empty_report(spark):
    assert_rows_equal(
        FilterAudit(documents(spark, []), queries.common_filters()).report(), []
    )


def test_report_matches_sql_on_sample_corpus(spark, corpus_dir):
    expected = run_sql(sql.FILTER_INTERACTIONS, corpus_dir)
    assert_rows_equal(queries.filter_interactions(spark, corpus_dir), expected)
