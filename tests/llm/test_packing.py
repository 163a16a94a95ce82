import math
import random
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from doorstep.llm import queries
from doorstep.llm.packing import assemble_sequences, pack_pieces, pack_sum_of_squares
from doorstep.llm.tokenising import tokenise_in_pieces, resolve_tokenizer_path
from tests.llm.samples import documents, edge_case_rows
from tests.support.builders import read_rows
from tests.support.compare import assert_rows_equal, collect_rows


def reference_chunks(rows, vocabulary, max_tokens):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(vocabulary)))
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        boundaries = [
            0,
            *range((len(ids) - 1) % max_tokens + 1, len(ids) + 1, max_tokens),
        ]
        for chunk_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            length = end - start
            yield doc_id, chunk_index, start, length, struct.pack(
                f"<{length}I", *ids[start:end]
            )


def filled_sequences(chunks):
    """Return each sequence's token count, asserting its chunks are contiguous from offset 0."""
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    return list(sequence_lengths.values())


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunk_token_ids_match_reference_tokenizer(spark, vocabulary):
    rng = random.Random(7)
    fragments = [*"   \n\n\t\r.,.'aIé7\x00\x1c\x85\xa0   　\U0001f600", "the", "'ll"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(50))) for _ in range(2000)]
    texts += [
        "before <|endoftext|> after",
        "a  \n<|endoftext|>.",
        " a" * 15,
        " a" * 16,
        " a" * 31,
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    chunks_df = tokenise_in_pieces(
        documents(spark, rows), resolve_tokenizer_path(vocabulary), max_tokens=16
    )
    assert_rows_equal(chunks_df, list(reference_chunks(rows, vocabulary, 16)))


@given(st.lists(st.integers(1, 10), max_size=60))
def test_each_bin_assignment_minimises_sum_of_squares(lengths):
    def sum_of_squares(bin_loads):
        return sum(n**2 for load, n in Counter(bin_loads.values()).items() if load < 10)

    bin_loads = Counter()
    for length, bin_id, offset in zip(
        lengths, *pack_sum_of_squares(np.array(lengths), 10)
    ):
        candidates = [
            bin_loads + Counter({b: length})
            for b in (*bin_loads, "new")
            if bin_loads[b] + length <= 10
        ]
        assert offset == bin_loads[bin_id] <= 10 - length
        bin_loads[bin_id] += length
        assert sum_of_squares(bin_loads) == min(map(sum_of_squares, candidates))


def test_packing_handles_batches_ties_and_invalid_lengths(spark):
    lengths = [None, 0, 101] + [100, 60, 40, 50, 50] * 100
    schema = "length int, offset string, number string, piece string"
    chunks_df = spark.createDataFrame(
        [(length, "old", "n", "p") for length in lengths], schema
    )
    packed_df = pack_pieces(chunks_df, capacity=100, batch_pieces=200)
    expected_unassigned = [(length, "n", "p", None, None) for length in lengths[:3]]
    assert_rows_equal(packed_df.filter("sequence_id IS NULL"), expected_unassigned)
    sequence_lengths = filled_sequences(collect_rows(packed_df.dropna()))
    assert (
        max(sequence_lengths) == 100
        and sum(sequence_lengths) == 30_000
        and len(sequence_lengths) <= 315
    )


def test_repacks_underfilled_sequences_across_batches(spark):
    chunks_df = spark.createDataFrame(
        [(n,) for n in [100] * 1000 + [60, 40] * 20], "length int"
    )
    packed_df = pack_pieces(chunks_df, capacity=100, batch_pieces=50)
    assert filled_sequences(collect_rows(packed_df)) == [100] * 1020


def test_packing_terminates_when_no_sequence_can_be_filled(spark):
    chunks_df = spark.createDataFrame([(60,)] * 200, "length int")
    packed_df = pack_pieces(chunks_df, capacity=100, batch_pieces=50)
    assert filled_sequences(collect_rows(packed_df)) == [60] * 200


def test_assembled_sequences_preserve_all_chunks(spark):
    rows = edge_case_rows()
    vocabulary = queries.VOCABULARY
    chunks_df = tokenise_in_pieces(
        documents(spark, rows), resolve_tokenizer_path(vocabulary), max_tokens=256
    )
    unpacked = Counter()
    for sequence in collect_rows(
        assemble_sequences(pack_pieces(chunks_df, capacity=256))
    ):
        assert len(sequence["ids"]) == 4 * sequence["length"] <= 4 * 256
        for chunk in sequence["pieces"]:
            start = 4 * chunk["offset"]
            end = 4 * (chunk["offset"] + chunk["length"])
            unpacked[chunk["doc_id"], sequence["ids"][start:end]] += 1
    assert unpacked == Counter(
        (c[0], c[4]) for c in reference_chunks(rows, vocabulary, 256)
    )


def test_empty_table(spark):
    assert_rows_equal(queries.packing_plan(documents(spark, [])), [])


def test_sample_corpus_packing_is_lossless_and_near_optimal(spark, corpus_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(corpus_dir, "documents")]
    expected = [
        (*c[:4], zlib.crc32(c[4]))
        for c in reference_chunks(rows, queries.VOCABULARY, 2048)
    ]
    packed_df = queries.packed_sequences(spark, corpus_dir)
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    sequence_lengths = filled_sequences(collect_rows(packed_df))
    assert max(sequence_lengths) <= 2048 and len(sequence_lengths) <= 1.01 * math.ceil(
        sum(sequence_lengths) / 2048
    )
