"""Test the backtracking encoder against a reference BPE encoder and the SentencePiece library."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from doorstep.llm import queries
from doorstep.llm.backtracking import BacktrackingEncoder
from doorstep.llm.corpus import store
from doorstep.llm.sentence_pieces import (
    SPACE_MARK,
    SentencePieceModel,
    TextEncoder,
    decode_ids,
    encode_texts,
)
from doorstep.llm.tokenising import resolve_tokenizer_path
from tests.llm.samples import documents, edge_case_rows, get_query_plan, sha256
from tests.support.builders import read_rows
from tests.support.compare import assert_rows_equal


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL))
    )


@pytest.fixture(scope="module")
def model():
    return SentencePieceModel.read(resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL))


def reference_bpe_merges(text, scores):
    symbols = list(text)
    while True:
        pairs = ["".join(symbols[n : n + 2]) for n in range(len(symbols) - 1)]
        ranked = [(-scores[pair], n) for n, pair in enumerate(pairs) if pair in scores]
        if not ranked:
            return symbols
        _, n = min(ranked)
        symbols[n : n + 2] = [pairs[n]]


@settings(max_examples=400, deadline=None)
@given(
    st.dictionaries(
        st.text("ab", min_size=1, max_size=5), st.integers(-4, 0), min_size=1
    ),
    st.text("aabbc", max_size=40),
)
def test_backtracking_matches_reference_bpe_for_any_vocabulary(scores, text):
    assert BacktrackingEncoder(scores).split(text) == reference_bpe_merges(text, scores)


def test_encoding_random_text_matches_sentencepiece(model, library):
    rng = random.Random(0)
    edge_cases = [
        " ",
        "  ",
        " " * 17,
        SPACE_MARK,
        "\n",
        "\r",
        "\x00",
        "<s>",
        "<0x41>",
        "\U0001f9ff",
        "�",
    ]
    pool = [*model.ids, *edge_cases * 1000]
    texts = ["".join(rng.choices(pool, k=rng.randrange(12))) for _ in range(5000)]
    texts += [" " * n + "a" * (n % 3) for n in range(70)]
    assert TextEncoder(model).encode(pa.array(texts)).to_pylist() == library.encode(
        texts
    )


def test_edge_case_rows_round_trip_without_a_shuffle(spark, model, library, capsys):
    rows = [*edge_case_rows(), (1, f" a{SPACE_MARK}b "), (2, " " * 50_000)]
    decoded_df = decode_ids(encode_texts(store(documents(spark, rows)), model), model)
    expected_ids = [library.encode(row[1] or "") for row in rows]
    assert_rows_equal(
        decoded_df,
        [
            (row[0], ids, library.decode(ids) or "")
            for row, ids in zip(rows, expected_ids)
        ],
    )
    assert_rows_equal(decode_ids(encode_texts(documents(spark, []), model), model), [])
    assert "Exchange" not in get_query_plan(decoded_df, capsys)


def test_decoding_random_ids_matches_sentencepiece(spark, model, library):
    rng = random.Random(1)
    pool = [*range(300), *[0, 1, 2, 35, 28705] * 20]
    id_sequences = [rng.choices(pool, k=rng.randint(1, 8)) for _ in range(2000)]
    rows = [(n, ids, library.decode(ids)) for n, ids in enumerate(id_sequences)]
    rows += [(-1, None, ""), (None, [], ""), (-2, [None, 261], "t")]
    encoded_df = spark.createDataFrame(
        rows, "doc_id long, ids array<long>, text string"
    )
    assert_rows_equal(decode_ids(encoded_df, model), rows)


def test_rejects_model_that_removes_extra_whitespace(tmp_path):
    # Copy the model file with only the remove_extra_whitespaces flag flipped.
    normaliser_spec = b"identity\x12\x00\x18\x01\x20"
    model_bytes = resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL).read_bytes()
    altered_path = tmp_path / "altered.model"
    altered_path.write_bytes(
        model_bytes.replace(normaliser_spec + b"\x00", normaliser_spec + b"\x01")
    )
    with pytest.raises(ValueError, match="normalisation"):
        SentencePieceModel.read(altered_path)


def test_report_on_the_sample_corpus(spark, corpus_dir, library):
    expected = []
    for row in read_rows(corpus_dir, "documents"):
        ids = library.encode(row["text"])
        digests = sha256(",".join(map(str, ids))), sha256(library.decode(ids))
        expected.append((row["doc_id"], len(ids), *digests))
    assert_rows_equal(queries.piece_round_trip(spark, corpus_dir), expected)
