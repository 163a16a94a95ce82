"""Encode text to SentencePiece ids and decode it back, matching the library's output exactly.

Encoding and decoding each take one scan with no shuffle. The library is only used to load the
model file on the submitting machine; tasks tokenise text with `BacktrackingEncoder`.
"""

import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from doorstep.llm.backtracking import BacktrackingEncoder
from doorstep.llm.corpus import doc_id, text_or_empty
from doorstep.llm.words import sizes_to_offsets, slice_batches, text_bytes

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

_REMEMBERED_CHUNKS = 400_000
_LONGEST_REMEMBERED = 64
_DECODE_BATCH_ROWS = 256
_ENCODED_SCHEMA = "doc_id long, ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text string"
_SURROGATE_ESCAPE = re.compile("[\udc80-\udcff]")
# Encoding this text exposes any normalisation or unsupported model type.
_PROBE_TEXT = "  The ﬁrst   Ｗide\tÅngström\n counterrevolutionaries misunderstood \U0001f9ff 2024 "


@dataclass(frozen=True)
class SentencePieceModel:
    """A vocabulary with `SPACE_MARK` replaced by spaces. `surfaces` maps each id to its bytes."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]

    @classmethod
    def read(cls, path: str | Path) -> Self:
        """Load a BPE model with byte fallback and no normalisation; raise ValueError otherwise."""
        processor = SentencePieceProcessor(model_file=str(path))
        ids, byte_ids, surfaces = {}, {}, []
        for token_id in range(len(processor)):
            piece = processor.id_to_piece(token_id)
            if processor.is_byte(token_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                byte_ids[surfaces[-1]] = token_id
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                surfaces.append(processor.decode([token_id]).encode())
            else:
                ids[piece := piece.replace(SPACE_MARK, " ")] = token_id
                surfaces.append(piece.encode())
        scores = {
            piece: processor.get_score(token_id) for piece, token_id in ids.items()
        }
        model = cls(
            ids,
            scores,
            [token_id for _, token_id in sorted(byte_ids.items())],
            surfaces,
        )
        if len(byte_ids) < 256 or TextEncoder(model).ids_of(
            f" {_PROBE_TEXT}"
        ) != processor.encode(_PROBE_TEXT):
            raise ValueError(
                f"{path} is no BPE model with byte fallback and without normalisation"
            )
        return model


def encode_texts(
    docs: DataFrame, model: SentencePieceModel, round_trip: bool = False
) -> DataFrame:
    """Return `doc_id` and the token `ids` of the full text per input row, without BOS or EOS ids.

    Null or empty text yields no ids. Ties in merge score are broken leftmost first. Duplicate rows
    and rows with null ids each get their own result, and empty input yields empty output.

    `round_trip` adds the `text` from `decode_ids` in the same pass, using one worker, not two.
    """
    get_encoder, get_decoder = (
        _cache_per_worker(docs.sparkSession, model, t)
        for t in (TextEncoder, _TextDecoder)
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, size=2 << 20):
            ids = get_encoder().encode(batch["text"])
            decoded_cols = {"text": get_decoder().spell(ids)} if round_trip else {}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids} | decoded_cols
            )

    schema = _DECODED_SCHEMA if round_trip else _ENCODED_SCHEMA
    return docs.select(doc_id(), text_or_empty()).mapInArrow(encode_batches, schema)


def decode_ids(encoded: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Return `doc_id`, `ids` and the decoded `text` for each input row.

    Control ids, null ids and null lists decode to the empty string. Each byte that is not part of a
    valid UTF-8 character becomes U+FFFD. An out-of-vocabulary id raises an error.
    """
    get_decoder = _cache_per_worker(encoded.sparkSession, model, _TextDecoder)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_ROWS):
                batch_slice = batch.slice(start, _DECODE_BATCH_ROWS)
                yield batch_slice.append_column(
                    "text", get_decoder().spell(batch_slice["ids"])
                )

    ids_df = encoded.select(doc_id(), col("ids").cast("array<int>"))
    return ids_df.mapInArrow(decode_batches, _DECODED_SCHEMA)


def _cache_per_worker[T](
    spark: SparkSession,
    model: SentencePieceModel,
    factory: Callable[[SentencePieceModel], T],
) -> Callable[[], T]:
    """Return a getter that builds one instance per Python worker, so tasks share its cache."""
    broadcast_state = spark.sparkContext.broadcast({"fields": vars(model)})

    def get_instance() -> T:
        if "tool" not in broadcast_state.value:
            broadcast_state.value["tool"] = factory(
                SentencePieceModel(**broadcast_state.value["fields"])
            )
        return broadcast_state.value["tool"]

    return get_instance


class TextEncoder:
    """Splits text at boundaries that no piece can span, and encodes each distinct chunk once."""

    def __init__(self, model: SentencePieceModel):
        self._model = model
        self._encoder = BacktrackingEncoder(model.scores)
        self._known = {}
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        data, offsets = text_bytes(pa.array(model.ids))
        interior_positions = np.setdiff1d(np.arange(len(data)), offsets)
        self._may_cut[data[interior_positions - 1], data[interior_positions]] = False

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, prepending a space to non-empty texts first."""
        prefixed = pc.binary_replace_slice(
            pc.replace_substring(texts, SPACE_MARK, " "), 0, 0, " "
        )
        data, offsets = text_bytes(pc.if_else(pc.equal(texts, ""), texts, prefixed))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut[data[:-1], data[1:]]
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)]
        chunks = pa.Array.from_buffers(
            pa.large_string(), len(chunk_offsets) - 1, buffers
        )
        chunks = chunks.dictionary_encode()

        cache = self._known
        distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)
        packed = pa.array(
            [cache.get(chunk) or self._learn(chunk) for chunk in distinct_chunks],
            "binary",
        )
        id_bytes, byte_offsets = text_bytes(
            packed.take(chunks.indices).view(pa.string())
        )
        list_offsets = byte_offsets[np.searchsorted(chunk_offsets, offsets)] // 4
        return pa.ListArray.from_arrays(
            list_offsets.astype(np.int32), id_bytes.view(np.int32)
        )

    def ids_of(self, chunk: str) -> list[int]:
        """Encode one chunk, falling back to byte ids for out-of-vocabulary characters."""
        piece_ids = self._model.ids
        byte_ids = self._model.byte_ids
        ids = []
        for token in self._encoder.split(chunk):
            ids += (
                [piece_ids[token]]
                if token in piece_ids
                else [byte_ids[b] for b in token.encode()]
            )
        return ids

    def _learn(self, chunk: str) -> bytes:
        packed = array("i", self.ids_of(chunk)).tobytes()
        if len(self._known) >= _REMEMBERED_CHUNKS:
            self._known.clear()
        if len(chunk) <= _LONGEST_REMEMBERED:
            self._known[chunk] = packed
        return packed


class _TextDecoder:
    def __init__(self, model: SentencePieceModel):
        self._surfaces = pa.array(model.surfaces, pa.binary()).view(pa.string())
        self._piece_ids = set(model.ids.values())

    def spell(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten()
        data, token_offsets = text_bytes(self._surfaces.take(ids))
        text_offsets = token_offsets[
            sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        first_token_indices = (
            np.searchsorted(token_offsets, text_offsets[:-1], side="right") - 1
        )
        # A multi-byte character cannot span an id that decodes to the empty string.
        empty_token_offsets = token_offsets[:-1][np.diff(token_offsets) == 0]
        texts = []
        for start, end, first_token_index in zip(
            text_offsets, text_offsets[1:], first_token_indices
        ):
            boundaries = [
                start,
                *empty_token_offsets[
                    slice(*np.searchsorted(empty_token_offsets, [start, end]))
                ],
                end,
            ]
            text = "".join(
                str(data[a:b], errors="surrogateescape")
                for a, b in pairwise(boundaries)
            )
            # The space prepended by encoding is always in a piece; keep one from a byte id.
            if (
                text.startswith(" ")
                and ids[first_token_index].as_py() in self._piece_ids
            ):
                text = text[1:]
            texts.append(_SURROGATE_ESCAPE.sub("\N{REPLACEMENT CHARACTER}", text))
        return pa.array(texts, pa.string())
