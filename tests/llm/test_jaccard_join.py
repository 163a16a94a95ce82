import random
from collections import Counter
from itertools import combinations

from doorstep.llm import jaccard_join, queries
from doorstep.llm.components import connected_components
from doorstep.llm.jaccard_join import JaccardJoin
from tests.llm.samples import (
    documents,
    replace_words,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support.builders import read_rows
from tests.support.compare import assert_rows_equal


def get_shingles(text, width):
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(b" ".join(words[n : n + width]) for n in starts)


def reference_similar_pairs(sets, percent):
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if a and 100 * min(len(a), len(b)) >= percent * max(len(a), len(b)):
            overlap = len(a & b)
            if 100 * overlap >= percent * (len(a) + len(b) - overlap):
                yield i, j, overlap / len(a | b)


def reference_components(rows, percent=80, width=5):
    sets = [get_shingles(row[1], width) for row in rows]
    labels = list(range(len(rows)))
    for i, j, _ in reference_similar_pairs(sets, percent):
        if labels[i] != labels[j]:
            labels = [labels[i] if label == labels[j] else label for label in labels]
    for row, shingles, label in zip(rows, sets, labels):
        ids = [
            r[0]
            for r, other in zip(rows, labels)
            if other == label and r[0] is not None
        ]
        yield row[0], len(shingles), min(ids, default=None)


def reference_report(rows, percent=80, width=5):
    links = reference_similar_pairs(
        [get_shingles(row[1], width) for row in rows], percent
    )
    counts = Counter(node for link in links for node in link[:2])
    return [
        (*row, counts[n])
        for n, row in enumerate(reference_components(rows, percent, width))
    ]


def test_components_for_clusters_chains_and_threshold_cases(spark):
    rng = random.Random(5)
    base_text = generate_text("family", 150)
    chain_words = split_words(generate_text("line", 900))
    texts = [
        replace_words(
            base_text, rng.sample(range(150), rng.randint(1, 4)), rng.choice("xyz")
        )
        for _ in range(300)
    ]
    texts += [
        " ".join(chain_words[n : n + 100]) for n in rng.sample(range(0, 800, 8), 100)
    ]
    texts += [
        " ".join(split_words(generate_text("edge", 104))[:n]) for n in (104, 84, 67)
    ]
    texts += [
        "One two",
        "ONE\n two",
        "one two three",
        "É",
        "é",
        "a b c d e",
        "a b c d e a b c d e",
    ]
    rows = [
        *enumerate(texts),
        *edge_case_rows(),
        (None, base_text),
        (1000, generate_text("unnamed", 45)),
    ]
    components_df = JaccardJoin(documents(spark, rows)).components()
    assert_rows_equal(
        components_df.select("doc_id", "n_shingles", "component_id"),
        list(reference_components(rows)),
    )


def test_pairs_and_components_of_dense_sets(spark):
    rng = random.Random(6)
    vocabulary = "abcdefghijklmnopqrstuv"
    sets = {frozenset(rng.sample(vocabulary, rng.randint(1, 9))) for _ in range(400)}
    rows = list(enumerate(sorted(" ".join(sorted(words)) for words in sets)))
    join = JaccardJoin(documents(spark, rows), percent=60, shingle_words=1)
    assert_rows_equal(
        join.pairs(),
        list(reference_similar_pairs([get_shingles(text, 1) for _, text in rows], 60)),
    )
    components_df = join.components().select("doc_id", "n_shingles", "component_id")
    assert_rows_equal(components_df, list(reference_components(rows, 60, 1)))


def test_link_counts_include_duplicates(spark):
    texts = ["a b c d e", "A b c d e", "a b c d", "a b c d e f", "z", "", ""]
    counts_df = JaccardJoin(
        documents(spark, enumerate(texts)), shingle_words=1
    ).link_counts()
    assert_rows_equal(counts_df, list(enumerate([3, 3, 2, 2, 0, 0, 0])))


def test_counts_links_between_sets_differing_by_unique_words(spark):
    texts = [f"a b c d e f g h own{n}" for n in range(30)] + ["a b c d e f g h own0"]
    texts += (
        [f"p q r s other{n}" for n in range(20)] + ["p q r s"] * 2 + ["a b c d e f g h"]
    )
    rows = [*enumerate(texts), *edge_case_rows()]
    components_df = JaccardJoin(documents(spark, rows), shingle_words=1).components(
        count_links=True
    )
    report_df = components_df.select("doc_id", "n_shingles", "component_id", "n_links")
    assert_rows_equal(report_df, reference_report(rows, width=1))


def test_counts_links_near_cluster_core_without_verification(spark, monkeypatch):
    rng = random.Random(7)
    base_text = generate_text("family", 250)
    candidate_dfs = []
    edit_counts = [2] * 300 + [3, 4, 5, 6] * 5
    rows = list(
        enumerate(
            replace_words(base_text, rng.sample(range(0, 250, 4), n), "x")
            for n in edit_counts
        )
    )
    original_verify = JaccardJoin._verify

    def verify_spy(join, pairs):
        candidate_dfs.append(pairs)
        return original_verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    expected = [(row[0], row[3]) for row in reference_report(rows)]
    assert_rows_equal(JaccardJoin(documents(spark, rows)).link_counts(), expected)
    assert (
        candidate_dfs[-1].count()
        <= 20 * len(rows)
        < sum(links for _, links in expected) / 10
    )


def test_counts_links_between_light_and_heavy_edits_without_generating_pairs(
    spark, monkeypatch
):
    rng = random.Random(8)
    base_text = generate_text("family", 400)
    joined_dfs = []
    edit_counts = [2] * 200 + [6] * 60
    rows = list(
        enumerate(
            replace_words(base_text, rng.sample(range(5, 395, 5), n), "x")
            for n in edit_counts
        )
    )
    original_join_hot = jaccard_join._join_hot

    def join_hot_spy(tables, keys):
        joined_dfs.append(original_join_hot(tables, keys))
        return joined_dfs[-1]

    monkeypatch.setattr(jaccard_join, "_join_hot", join_hot_spy)
    expected = [(row[0], row[3]) for row in reference_report(rows)]
    join = JaccardJoin(documents(spark, rows))
    assert_rows_equal(join.link_counts(), expected)
    assert min(links for _, links in expected) >= 200
    paired_ids_df = joined_dfs[-1].selectExpr("explode(array(set_a, set_b)) AS set_id")
    lightly_edited_df = join._sets.distinct.filter("doc_id < 200")
    assert paired_ids_df.join(lightly_edited_df, "set_id").count() == 0


def test_counts_links_at_threshold_and_far_from_cluster_cores(spark):
    rng, texts = random.Random(9), []
    for prefix, shift in [("a", 0), ("a", 5), ("b", 0)]:
        words = [f"{prefix}{n}" for n in range(shift, shift + 30)]
        for _ in range(120):
            extra_words = [
                f"extra{n}" for n in rng.sample(range(12), rng.randint(0, 4))
            ]
            texts.append(" ".join(rng.sample(words, rng.randint(24, 30)) + extra_words))
    texts += [
        " ".join(f"chain{n}" for n in range(start, start + 30)) for start in range(300)
    ]
    texts += [" ".join(f"cut{n}" for n in range(end)) for end in range(1, 80)]
    rows = list(enumerate(texts + rng.choices(texts, k=60)))
    components_df = JaccardJoin(documents(spark, rows), shingle_words=1).components(
        count_links=True
    )
    report_df = components_df.select("doc_id", "n_shingles", "component_id", "n_links")
    assert_rows_equal(report_df, reference_report(rows, width=1))


def test_connected_components_of_path_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(900, n) for n in range(500, 800)]
        + [(99, 99)]
    )
    expected = [(n, 0) for n in range(41)] + [(n, 500) for n in (*range(500, 800), 900)]
    assert_rows_equal(
        connected_components(spark.createDataFrame(edges, "a long, b long")), expected
    )


def test_empty_table(spark):
    assert_rows_equal(JaccardJoin(documents(spark, [])).components(), [])


def test_report_on_the_sample_corpus(spark, corpus_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(corpus_dir, "documents")]
    assert_rows_equal(queries.near_copies(spark, corpus_dir), reference_report(rows))
