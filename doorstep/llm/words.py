"""Vectorised word splitting and n-gram hashing for a batch of texts within a task.

A word is a sequence of characters other than ASCII whitespace. Words are compared by 64-bit hashes
of their bytes, which avoids allocating a Python object per word.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\v\f\r"

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices of about `size` bytes of text."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy()) // size
        )
        boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and per-text offsets, treating nulls as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to cumulative offsets, from 0 to the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on uint64 values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def factorize_within_texts(hashes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Assign zero-based ids to distinct (hash, text index) pairs in order of first appearance."""
    return (
        pa.array(hashes + splitmix64(text_idx.view(np.uint64)))
        .dictionary_encode()
        .indices.to_numpy()
    )


class WordIndex:
    """Word offsets for a batch of texts, with words indexed consecutively across the batch.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` has `counts[t]` words, starting at `first[t]`.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = text_bytes(texts)
        in_word = (self.data != 32) & (self.data - np.uint8(9) > 4)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """Hash each word from its length and all its bytes, read in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        sizes = self.ends - self.starts
        hashes = splitmix64(blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])

        long_words = np.flatnonzero(sizes > 8)
        tail_counts = (sizes[long_words] - 1) // 8
        word_idx = np.repeat(long_words, tail_counts)
        offsets = 8 * concat_ranges(np.ones_like(long_words), tail_counts)
        tails = (
            blocks[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(sizes[word_idx] - offsets, 8)]
        )
        np.add.at(
            hashes, word_idx, splitmix64(splitmix64(tails) + offsets.view(np.uint64))
        )
        return splitmix64(hashes + sizes.view(np.uint64))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every `width`-word window within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.first[:-1], counts
        )

    def joined(self, word_idx: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Join the words at `word_idx`, in order, into space-separated strings of `sizes` words."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        buffers = [
            None,
            pa.py_buffer(boundaries.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        words_and_gaps = pa.Array.from_buffers(
            pa.string(), len(boundaries) - 1, buffers
        )
        word_lists = pa.LargeListArray.from_arrays(
            sizes_to_offsets(sizes), words_and_gaps.take(2 * word_idx)
        )
        return pc.binary_join(word_lists, " ")


class RollingHashes:
    """Rolling hashes of word n-grams, each computed in O(1) from polynomial prefix sums."""

    def __init__(self, words: WordIndex):
        self.of_words = hashes = words.hashes()
        inverse = np.uint64(pow(int(_GOLDEN_GAMMA), -1, 1 << 64))
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.full(len(hashes), _GOLDEN_GAMMA).cumprod(), out=self._sums[1:]
        )
        self._shifts = np.full(len(hashes) + 1, inverse).cumprod()

    def of(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        return splitmix64(
            (self._sums[starts + sizes] - self._sums[starts]) * self._shifts[starts]
        )
