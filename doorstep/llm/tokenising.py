"""Tokenise documents and split the token ids into pieces that fit a training sequence."""

import os
import re
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from doorstep.llm.corpus import doc_id, text_or_empty
from doorstep.llm.words import concat_ranges, slice_batches, text_bytes

ID_BYTES = 4

_CHUNK_CACHE_SIZE = 600_000
# Every non-ASCII whitespace character has one of these as its second-to-last UTF-8 byte.
_SPACE_PENULTIMATE_BYTES = [0x80, 0x81, 0x9A, 0xC2]
_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ž]+")
# Byte-level vocabularies map these bytes to code points from 256 up; other bytes map to themselves.
_UNPRINTABLE_BYTES = [*range(33), *range(127, 161), 173]
_BYTE_TO_CODE_POINT = [
    256 + _UNPRINTABLE_BYTES.index(b) if b in _UNPRINTABLE_BYTES else b
    for b in range(256)
]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of tokenizer file `name` in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def tokenise_in_pieces(
    docs: DataFrame, tokenizer_path: str | Path, max_tokens: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Return one row per piece: `doc_id`, zero-based `piece`, `start` offset, `length` and `ids`.

    Each document is tokenised and terminated with `eos_id`. Only documents longer than `max_tokens`
    are split: the first piece holds the remainder and the rest are full. `ids` holds little-endian
    uint32 values. `tokenizer_path` is a `tokenizers` file that only needs to exist on the driver.

    Null or empty text yields a single piece containing only `eos_id`. Duplicate rows and rows with
    null ids each produce their own pieces.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def tokenise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_batches(batches, size=4 << 20):
            encoder = encoder or _ChunkEncoder(
                Tokenizer.from_str(tokenizer_json.value), eos_id
            )
            yield _split_into_pieces(
                batch["doc_id"], *encoder.encode(batch["text"]), max_tokens
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return docs.select(doc_id(), text_or_empty()).mapInArrow(tokenise_partition, schema)


def _split_into_pieces(
    doc_ids: pa.Array, ids: pa.Buffer, offsets: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    lengths = np.diff(offsets)
    counts = -(-lengths // max_tokens)
    text_idx = np.repeat(np.arange(len(counts)), counts)
    piece_idx = concat_ranges(np.zeros_like(counts), counts)
    ends = lengths[text_idx] - (counts[text_idx] - 1 - piece_idx) * max_tokens
    starts = np.maximum(ends - max_tokens, 0)
    byte_offsets = (
        ID_BYTES * np.append(offsets[text_idx] + starts, offsets[-1])
    ).astype(np.int32)
    pieces = pa.Array.from_buffers(
        pa.binary(), len(text_idx), [None, pa.py_buffer(byte_offsets), ids]
    )
    columns = [
        doc_ids.take(text_idx),
        piece_idx.astype(np.int32),
        starts,
        ends - starts,
        pieces,
    ]
    return pa.record_batch(columns, names=["doc_id", "piece", "start", "length", "ids"])


class _ChunkEncoder:
    """Tokenizer wrapper that produces identical ids while caching the result for each word.

    Byte-level BPE never merges across the end of a word, from a letter into punctuation, or from a
    single newline into a letter, so text can be split there and each chunk encoded independently.
    For other tokenizer types, and for texts that contain a special token, the text is not split.
    """

    def __init__(self, tokenizer: Tokenizer, eos_id: int):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._known = {}
        self._end = eos_id.to_bytes(ID_BYTES, "little")
        self._special = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        pre_tokenizer = tokenizer.pre_tokenizer
        self._by_word = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )

    def encode(self, texts: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
        """Return the concatenated token ids, with EOS after each text, and the per-text offsets."""
        data, offsets = text_bytes(texts)
        chunk_offsets = np.flatnonzero(self._chunk_borders(texts, data, offsets))
        buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)]
        chunks = pa.Array.from_buffers(
            pa.large_string(), len(chunk_offsets) - 1, buffers
        )
        chunks = chunks.dictionary_encode()

        cache = self._known
        distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)
        encoded = [cache.get(chunk) or self._learn(chunk) for chunk in distinct_chunks]
        text_ends = np.searchsorted(chunk_offsets, offsets[1:])
        indices = np.insert(chunks.indices.to_numpy(), text_ends, len(encoded))
        _, byte_offsets, ids = (
            pa.array([*encoded, self._end], pa.large_binary()).take(indices).buffers()
        )
        text_boundaries = np.append(0, text_ends + np.arange(1, len(offsets)))
        return ids, np.frombuffer(byte_offsets, np.int64)[text_boundaries] // ID_BYTES

    def _chunk_borders(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            prev_byte = data[:-2]
            curr_byte = data[1:-1]
            next_byte = data[2:]
            maybe_space = np.logical_or.reduce(
                [prev_byte == b for b in _SPACE_PENULTIMATE_BYTES]
            )
            ends_word = (curr_byte > 32) & ~((curr_byte > 127) & maybe_space)
            is_letter = (curr_byte | np.uint8(32)) - np.uint8(ord("a")) < 26
            is_boundary[2:-1] = ends_word & (
                (next_byte == ord(" ")) | (next_byte == ord("\n"))
            )
            is_boundary[2:-1] |= is_letter & (
                (next_byte == ord(".")) | (next_byte == ord(","))
            )
            is_boundary[1:-2] |= is_letter & (prev_byte == ord("\n")) & is_boundary[:-3]
            for token in self._special:
                has_token = pc.match_substring_regex(texts, rf"\Q{token}\E")
                for text_idx in pc.indices_nonzero(has_token).to_pylist():
                    is_boundary[offsets[text_idx] : offsets[text_idx + 1]] = False
        is_boundary[offsets] = True
        return is_boundary

    def _learn(self, chunk: str) -> bytes:
        if self._by_word and _LATIN_WORD.fullmatch(chunk):
            # Fast path: a plain word can skip the pre-tokenizer and go straight to the BPE model.
            byte_level_chunk = (
                chunk.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            )
            ids = [token.id for token in self._model.tokenize(byte_level_chunk)]
        else:
            ids = self._tokenizer.encode(chunk, add_special_tokens=False).ids
        encoded = array("I", ids).tobytes()
        if len(self._known) >= _CHUNK_CACHE_SIZE:
            self._known.clear()
        if len(chunk) <= 64:
            self._known[chunk] = encoded
        return encoded
