"""Per-document quality statistics for detecting lists, all-caps text, symbols and repetition."""

from collections.abc import Iterator
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit
from pyspark.sql.types import LongType, StructField, StructType

from doorstep.llm.corpus import text_or_empty
from doorstep.llm.words import (
    WHITE_SPACE,
    RollingHashes,
    WordIndex,
    factorize_within_texts,
    slice_batches,
)

REPEAT_WINDOW = 5

# The character class counted by each statistic.
_SYMBOLS, _STOPS = "#*$%&|<>", ".,"
_CHAR_CLASSES = {
    "n_symbols": _SYMBOLS,
    "n_stops": _STOPS,
    "n_marks": "".join(char for char in punctuation if char not in _SYMBOLS + _STOPS),
    "n_capitals": ascii_uppercase,
    "n_digits": digits,
}
_REPETITION_STATISTICS = ["n_lines", "n_dup_lines", "n_repeat_words", "n_echo_words"]
STATISTICS = ["n_words", "word_chars", *_CHAR_CLASSES, *_REPETITION_STATISTICS]


def compute_text_statistics(
    docs: DataFrame, *passthrough: Column | str, keep_text: bool = False
) -> DataFrame:
    """Return the `passthrough` columns, `text` (if `keep_text`) and `STATISTICS` per input row.

    All statistics are 0 for null text:

    - `n_words`, and `word_chars`, the number of code points in those words
    - `n_symbols`, `n_stops` (full stops and commas), `n_marks` (other ASCII punctuation),
      `n_capitals` (A to Z) and `n_digits`
    - `n_lines` (non-blank lines) and `n_dup_lines` (those that duplicate an earlier line)
    - `n_repeat_words`: words covered by a 5-gram that occurs more than once in the text
    - `n_echo_words`: words identical to the previous word
    """
    texts = docs.select(*passthrough, text_or_empty())
    passthrough_schema = StructType(
        texts.schema.fields if keep_text else texts.schema.fields[:-1]
    )

    def compute_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = WordIndex(batch["text"])
            counts = _count_characters(words) | _count_lines(batch["text"])
            counts |= _count_repeats(words) | {"n_words": words.counts}
            stats = {name: pa.array(counts[name], pa.int64()) for name in STATISTICS}
            yield pa.record_batch(
                {name: batch[name] for name in passthrough_schema.names} | stats
            )

    stat_fields = [StructField(name, LongType()) for name in STATISTICS]
    return texts.mapInArrow(
        compute_counts, StructType(passthrough_schema.fields + stat_fields)
    )


def safe_ratio(numerator: str, denominator: str) -> Column:
    """Divide two count columns, clamping the denominator to at least 1 so empty text gives 0."""
    return col(numerator) / greatest(denominator, lit(1))


def _count_characters(words: WordIndex) -> dict[str, np.ndarray]:
    other_class = len(_CHAR_CLASSES)
    ignored_class = len(_CHAR_CLASSES) + 1
    byte_to_class = np.full(256, other_class, np.uint8)
    for class_id, chars in enumerate(_CHAR_CLASSES.values()):
        byte_to_class[list(chars.encode())] = class_id
    byte_to_class[list(WHITE_SPACE.encode())] = byte_to_class[0x80:0xC0] = ignored_class

    n_texts = len(words.counts)
    n_classes = ignored_class + 1
    bins = (
        np.repeat(n_classes * np.arange(n_texts), np.diff(words.offsets))
        + byte_to_class[words.data]
    )
    counts = np.bincount(bins, minlength=n_texts * n_classes).reshape(
        n_texts, n_classes
    )
    return dict(zip(_CHAR_CLASSES, counts.T)) | {
        "word_chars": counts[:, :ignored_class].sum(axis=1)
    }


def _count_lines(texts: pa.Array) -> dict[str, list[int]]:
    lines_by_text = [
        [s for s in text.split("\n") if s.strip(WHITE_SPACE)]
        for text in texts.to_pylist()
    ]
    return {
        "n_lines": [len(lines) for lines in lines_by_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_text],
    }


def _count_repeats(words: WordIndex) -> dict[str, np.ndarray]:
    hasher = RollingHashes(words)
    n_texts = len(words.counts)
    text_idx, starts = words.windows(REPEAT_WINDOW)
    ngram_ids = factorize_within_texts(hasher.of(starts, REPEAT_WINDOW), text_idx)
    is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
    newly_covered = np.minimum(
        np.diff(starts[is_repeated], prepend=-REPEAT_WINDOW), REPEAT_WINDOW
    )

    bigram_text_idx, bigram_starts = words.windows(2)
    equals_next = hasher.of_words[bigram_starts] == hasher.of_words[bigram_starts + 1]
    return {
        "n_repeat_words": np.bincount(
            text_idx[is_repeated], newly_covered, n_texts
        ).astype(np.int64),
        "n_echo_words": np.bincount(bigram_text_idx[equals_next], minlength=n_texts),
    }
