import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doorstep.llm import queries, sql
from doorstep.llm.fm_index import FMIndex, WaveletTree
from doorstep.llm.substring_dedup import remove_repeated_substrings
from tests.llm.samples import (
    documents,
    replace_words,
    edge_case_rows,
    generate_text,
    run_sql,
    split_words,
)
from tests.support.compare import assert_rows_equal


def test_wavelet_tree_has_correct_ranks_and_size_within_entropy_bound():
    rng = np.random.default_rng(0)
    _, sequence, counts = np.unique(
        rng.zipf(1.5, 5000), return_inverse=True, return_counts=True
    )
    tree = WaveletTree(sequence)
    symbols = rng.choice(sequence, 300)
    ends = rng.integers(0, 5001, (2, 300))
    expected = [
        [(sequence[:end] == s).sum() for s, end in zip(symbols, row)] for row in ends
    ]
    assert tree.rank(symbols, ends).tolist() == expected
    assert tree.bit_count <= -(counts * np.log2(counts / 5000)).sum() + 5000


@settings(deadline=None)
@given(
    st.lists(st.text("abc", min_size=1, max_size=20), min_size=1, max_size=8),
    st.integers(1, 3),
)
def test_matching_statistics_match_brute_force_search(passages, min_count):
    substring_counts = Counter(
        p[i:j] for p in passages for j in range(len(p) + 1) for i in range(j)
    )
    expected = [
        sum(substring_counts[p[i:j]] >= min_count for j in range(i + 1, len(p) + 1))
        for p in passages
        for i in range(len(p))
    ]
    symbols = np.unique(list("".join(passages)), return_inverse=True)[1] + 1
    sizes = np.array([len(passage) for passage in passages])
    actual = FMIndex(symbols, sizes).matching_statistics(
        symbols, sizes, np.full(len(sizes), min_count)
    )
    assert actual.tolist() == expected


def reference_substring_dedup(rows, window_size):
    texts = [split_words(row[1]) for row in rows]
    doc_ngrams = [
        [tuple(t[n : n + window_size]) for n in range(len(t) - window_size + 1)]
        for t in texts
    ]
    ngram_counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for row, words, ngrams in zip(rows, texts, doc_ngrams):
        removed_positions = {
            n + k
            for n, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(window_size)
        }
        starts = sorted(n for n in removed_positions if n - 1 not in removed_positions)
        ends = sorted(
            n + 1 for n in removed_positions if n + 1 not in removed_positions
        )
        spans = [{"start": start, "end": end} for start, end in zip(starts, ends)]
        deduplicated_text = " ".join(
            word for n, word in enumerate(words) if n not in removed_positions
        )
        yield row[0], len(words), len(removed_positions), spans, deduplicated_text


def test_removes_duplicate_substrings_at_length_threshold(spark):
    at_threshold = generate_text("a", 35)
    below_threshold = generate_text("b", 34)
    shared_text = generate_text("c", 30)
    texts = [
        f"one {at_threshold} two {below_threshold} three",
        "four\t" + at_threshold.replace(" ", " \n ") + f" five {below_threshold}",
        f"{generate_text('own', 40)} between {generate_text('own', 40)}",
        "echo " * 35,
        "again " * 36,
        "tick tock " * 3000,
    ]
    texts += [
        f"{generate_text(n % 290, 6)} {shared_text} {generate_text(-n, 20)}"
        for n in range(1, 300)
    ]
    texts += [
        replace_words(generate_text("family", 120), {n}, "edit") for n in range(120)
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    assert_rows_equal(
        remove_repeated_substrings(documents(spark, rows)),
        list(reference_substring_dedup(rows, 35)),
    )


@pytest.mark.parametrize("crowd", [3, 10_000])
def test_dense_repeats_over_many_shards(spark, crowd):
    rng = random.Random(4)
    vocabulary = ["a", "A", "é", "longer-than-eight", "longer-than-eighT"]
    rows = [
        (n, " ".join(rng.choices(vocabulary, k=rng.randrange(60)))) for n in range(300)
    ]
    deduplicated_df = remove_repeated_substrings(
        documents(spark, rows), 7, anchor_words=3, shard_words=500, crowd=crowd
    )
    assert_rows_equal(deduplicated_df, list(reference_substring_dedup(rows, 7)))


def test_empty_table(spark):
    assert_rows_equal(remove_repeated_substrings(documents(spark, [])), [])


def test_report_matches_reference_sql(spark, corpus_dir):
    expected = run_sql(sql.REPEATED_PASSAGES, corpus_dir)
    assert_rows_equal(queries.repeated_passages(spark, corpus_dir), expected)
