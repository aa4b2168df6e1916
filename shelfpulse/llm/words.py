"""Word tokenization for batches of texts. Words are delimited by ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from shelfpulse.llm.arrays import (
    to_binary_array,
    combine,
    reduce_windows,
    mix64,
    segment_ids,
    to_utf8_buffer,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"

# Words up to this many bytes use a vectorized hash, eight bytes at a time. Longer words are
# hashed individually.
SHORT_WORD_BYTES = 32


class Words(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has words ``bounds[t]:bounds[t+1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return segment_ids(self.bounds)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words within a single text."""
        words_remaining = np.repeat(self.bounds[1:], self.counts()) - np.arange(
            len(self.starts)
        )
        return np.flatnonzero(words_remaining >= width)

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is deterministic across tasks."""
        lengths = self.ends - self.starts
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        hashes = mix64(lengths)
        pending = np.flatnonzero(lengths <= SHORT_WORD_BYTES)
        for offset in range(0, SHORT_WORD_BYTES, 8):
            bytes_remaining = lengths[pending] - offset
            excess_bits = (8 * np.maximum(8 - bytes_remaining, 0)).astype(np.uint64)
            block = uint64_view[self.starts[pending] + offset] << excess_bits
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[bytes_remaining > 8]
        for i in np.flatnonzero(lengths > SHORT_WORD_BYTES):
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def symbols(self) -> np.ndarray:
        """Dictionary-encode the words as 1-based IDs, unique per distinct word in this batch."""
        offsets = np.column_stack([self.starts, self.ends]).ravel()
        words_and_gaps = to_binary_array(self.data, np.append(offsets, len(self.data)))
        words = words_and_gaps.take(np.arange(0, len(offsets), 2))
        return words.dictionary_encode().indices.to_numpy() + 1


def split_words(texts: pa.Array) -> Words:
    """Split each text into words. A null text yields no words."""
    data, text_offsets = to_utf8_buffer(texts)
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    is_continuation[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
    ends = np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, text_offsets))


def ngram_fingerprints(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each position. Index the result with ``window_starts(n)``."""
    return reduce_windows(word_hashes, n, combine)
