"""Test the conversation trie against a pure-Python reference. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from doorstep.llm.conversation_trie import ConversationTrie
from doorstep.llm.id_digests import digest_ids
from doorstep.llm.queries import trie_report
from tests.llm.samples import generate_text, sha256, split_words
from tests.support.compare import assert_rows_equal

CLASHING_COLUMNS = (
    "depth said block parent node turns words salt owner n_convs count".split()
)


def create_turns_df(spark, rows):
    turns = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return turns.select("*", *(lit("extra").alias(name) for name in CLASHING_COLUMNS))


def reference_trie(rows, turnless=()):
    paths = {conv_id: () for conv_id in turnless}
    normalised_rows = [
        (c, turn, role or "", text or "")
        for c, turn, role, text in rows
        if c is not None
    ]
    normalised_rows.sort(
        key=lambda row: (row[1] is not None, row[1], row[2], sha256(row[3]))
    )
    for conv_id, _, role, text in normalised_rows:
        paths[conv_id] = (*paths.get(conv_id, ()), (role, text))
    conv_ids_by_node = defaultdict(list)
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            conv_ids_by_node[path[:depth]].append(conv_id)
    parents = [node[:-1] for node in conv_ids_by_node if node]
    for node, conv_ids in conv_ids_by_node.items():
        subtree = [other for other in conv_ids_by_node if other[: len(node)] == node]
        yield (
            conv_ids[0],
            len(node),
            conv_ids_by_node[node[:-1]][0] if node else None,
            len(conv_ids),
            parents.count(node),
            len(set(subtree) - set(parents)),
            sum(
                (len(conv_ids_by_node[n]) - 1) * len(split_words(n[-1][1]))
                for n in subtree
                if n
            ),
            sha256(",".join(str(c) for c in conv_ids if paths[c] == node)),
        )


def branching_rows():
    rng, paths = random.Random(3), [[]]
    for _ in range(120):
        base_path = rng.choice(paths)
        suffix = rng.choices(
            ["yes", "no thanks", "tell me more"], k=rng.choice([0, 0, 1, 2, 9])
        )
        paths.append(
            base_path[: rng.choice([len(base_path), rng.randint(0, len(base_path))])]
            + suffix
        )
    conv_ids = rng.sample(range(-50, 5000), len(paths))
    roles = ["user", "assistant"]
    return [
        (c, 2 * n, roles[n % 2], t)
        for c, p in zip(conv_ids, paths)
        for n, t in enumerate(p)
    ]


@pytest.mark.parametrize(("block_turns", "segment_bits"), [(1, 2), (3, 1), (4, 12)])
def test_branching_conversations_match_reference(
    spark, monkeypatch, block_turns, segment_bits
):
    monkeypatch.setattr("doorstep.llm.conversation_trie.SEGMENT_BITS", segment_bits)
    rows = branching_rows()
    trie = ConversationTrie(create_turns_df(spark, rows), block_turns=block_turns)
    assert_rows_equal(trie_report(trie), list(reference_trie(rows)))


def test_handles_nulls_ties_duplicates_long_texts_and_empty_conversations(spark):
    long_text = generate_text("long", 30_000)
    rows = [
        (1, None, None, None),
        (1, 0, "user", long_text),
        (1, 0, "user", long_text),
        (1, 0, "tool", "x"),
    ]
    rows += [
        (2, -5, "", ""),
        (2, 0, "tool", "x"),
        (2, 1, "user", long_text + "!"),
        (None, 0, "a", "b"),
    ]
    rows += [(3, 0, "ab", "c"), (4, 0, "a", "bc"), (5, 7, "a", "p"), (5, 7, "a", "q")]
    rows += [(6, 7, "a", "q"), (6, 7, "a", "p")]
    conversations = spark.createDataFrame(
        [(0,), (9,), (9,), (1,), (None,)], "conv_id long"
    )
    trie = ConversationTrie(create_turns_df(spark, rows), conversations)
    assert_rows_equal(trie_report(trie), list(reference_trie(rows, turnless=[0, 9])))


def test_conversation_spanning_multiple_tasks_shares_prefix_nodes(spark):
    num_turns = 5_000
    rows = [
        (c, n, "user", f"turn {n}")
        for c, length in ((1, 2), (2, num_turns))
        for n in range(length)
    ]
    shared_nodes = [
        (1, 0, None, 2, 1, 1, 4),
        (1, 1, 1, 2, 1, 1, 4),
        (1, 2, 1, 2, 1, 1, 2),
    ]
    suffix_nodes = [
        (2, d, 1 if d == 3 else 2, 1, int(d < num_turns), 1, 0)
        for d in range(3, num_turns + 1)
    ]
    assert_rows_equal(
        ConversationTrie(create_turns_df(spark, rows)).nodes().drop("node"),
        shared_nodes + suffix_nodes,
    )


def test_empty_input_returns_no_nodes(spark):
    assert_rows_equal(trie_report(ConversationTrie(create_turns_df(spark, []))), [])


def test_digest_spans_multiple_id_ranges(spark):
    df = spark.range(-300, 3000).selectExpr("id % 3 = 0 AS third", "id")
    groups = {
        key: [n for n in range(-300, 3000) if (n % 3 == 0) == key] for key in (0, 1)
    }
    expected = [
        (bool(key), sha256(",".join(map(str, ids)))) for key, ids in groups.items()
    ]
    assert_rows_equal(digest_ids(df, "third", "id", run_bits=4), expected)
