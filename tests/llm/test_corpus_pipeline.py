from collections import Counter

import pytest

import corpus_pipeline
from doorstep.llm.corpus import store
from tests.llm.samples import documents, replace_words, edge_case_rows, generate_text
from tests.support.compare import assert_rows_equal, collect_rows


def test_each_stage_transforms_previous_stage_output(spark):
    clean_rows = [(n, generate_text(n, 150 + n), "en", f"s{n % 2}") for n in range(60)]
    # Deliberately bad rows: list-like text, an exact duplicate and a near duplicate.
    bad_rows = [
        (100, generate_text(100, 90).replace(" ", " | ")),
        (101, clean_rows[0][1]),
        (102, replace_words(clean_rows[1][1], {70}, "edit")),
    ]
    docs = source_df = documents(spark, clean_rows + bad_rows + edge_case_rows())
    id_counts = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == source_df.columns
        docs = store(stage(spark, docs, "unused"))
        first_pieces = docs.filter("piece = 0") if name == "packing" else docs
        id_counts[name] = Counter(
            row["doc_id"] for row in collect_rows(first_pieces.select("doc_id"))
        )

    assert id_counts["quality_rules"] == Counter(
        [*range(60), 101, 102, -4, -5, -5, -6, -6, None]
    )
    assert id_counts["exact_dedup"] == id_counts["quality_rules"] - Counter([0, -5])
    assert id_counts["near_dedup"] == id_counts["exact_dedup"] - Counter([102])
    assert set(id_counts["source_mixing"]) <= set(id_counts["near_dedup"])
    assert id_counts["source_mixing"].total() > id_counts["near_dedup"].total()
    assert id_counts["packing"] == id_counts["source_mixing"]


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", [-4, -5, -5, -6, -6, None]),
        ("exact_dedup", [-1, -3, -4, -5, -6, -6, -7, -8, None]),
        ("near_dedup", [-1, -2, -3, -4, -5, -6, -6, -7, -8, None, None]),
    ],
)
def test_each_filter_handles_uncleaned_edge_case_rows(spark, name, ids):
    docs = documents(spark, edge_case_rows())
    retained_rows = store(
        dict(corpus_pipeline.STAGES)[name](spark, docs, "unused")
    ).collect()
    assert Counter(row["doc_id"] for row in retained_rows) == Counter(ids)
    assert Counter(retained_rows) <= Counter(docs.collect())


def test_mixing_and_packing_handle_edge_case_rows(spark):
    docs = documents(spark, edge_case_rows())
    ids = [row[0] for row in edge_case_rows()]
    mixed = corpus_pipeline.source_mixing(spark, docs, "unused").collect()
    assert (
        set(mixed) <= set(docs.collect())
        and [row["doc_id"] for row in mixed].count(-5) == 4
    )
    packed = corpus_pipeline.packing(spark, docs, "unused").filter("piece = 0")
    assert_rows_equal(packed.select("doc_id"), [(doc_id,) for doc_id in ids])


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(corpus_pipeline.run(spark, str(tmp_path)), [])
