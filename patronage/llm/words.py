"""Tokenize a batch of texts into words and hash them. A word is a maximal run without ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from patronage.llm.batches import (
    to_byte_buffer,
    sizes_to_offsets,
    offsets_to_segment_ids,
    find_true_runs,
)

# The odd 64-bit constants of the SplitMix generator.
HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

# Spans up to this many bytes use vectorized hashing, eight bytes at a time; longer ones are hashed individually.
_SHORT_SPAN_BYTES = 32


class Words(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` contains the words ``first[t]:first[t + 1]``."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)


def split_words(texts: pa.Array) -> Words:
    """Split ``texts`` on ASCII whitespace. A null text has no words."""
    data, offsets = to_byte_buffer(texts)
    starts, ends = find_true_runs(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets
    )
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def enumerate_windows(n_windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's text index and position within that text, given the window count per text."""
    offsets = sizes_to_offsets(n_windows)
    text_indices = offsets_to_segment_ids(offsets)
    return text_indices, np.arange(offsets[-1]) - offsets[text_indices]


def hash_windows(
    word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, family: int = 0
) -> np.ndarray:
    """Return a position-independent rolling hash of each window ``word_hashes[start:end]``."""
    base = HASH_MULTIPLIERS[family]
    powers, inverses = (
        np.full(len(word_hashes), step, np.uint64).cumprod()
        for step in (base, pow(base, -1, 2**64))
    )
    prefix_sums = np.cumulative_sum(word_hashes * powers, include_initial=True)
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverses[starts])


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ``data[start:end]``."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    lengths = ends - starts
    hashes = lengths.astype(np.uint64) * np.uint64(HASH_MULTIPLIERS[0])
    for offset in range(0, _SHORT_SPAN_BYTES, 8):
        active = np.flatnonzero(lengths > offset)
        excess_bits = 8 * (8 + offset - lengths[active]).clip(0).astype(np.uint64)
        hashes[active] = mix64(
            hashes[active] ^ (uint64_view[starts[active] + offset] << excess_bits)
        )
    for span in np.flatnonzero(lengths > _SHORT_SPAN_BYTES):
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so that every output bit depends on all input bits."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), HASH_MULTIPLIERS[1:]):
        values ^= values >> shift
        values *= np.uint64(multiplier)
    values ^= values >> 31
    return values
