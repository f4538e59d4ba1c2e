"""Split text at boundaries that no token crosses, so each distinct chunk is tokenized only once.

Token ids are stored as binary values of concatenated little-endian unsigned integers.
"""

import os
from collections.abc import Callable, Iterable
from pathlib import Path
from string import ascii_letters, whitespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patronage.llm.batches import to_byte_buffer, from_byte_buffer

# Maximum size of the chunk-to-ids cache, enough for well over a million words.
REMEMBERED_BYTES = 64 << 20
_CACHE_SCHEMA = pa.schema({"chunk": pa.binary(), "ids": pa.binary()})

# Final UTF-8 bytes of whitespace characters and of the SentencePiece space marker.
_WHITESPACE_LAST_BYTES = {
    char.encode()[-1]
    for char in map(chr, range(0x3001))
    if char.isspace() or char == "▁"
}

# Byte-level vocabularies map printable bytes to themselves and all others to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
BYTE_CHARS = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)


def _build_split_table(after: Iterable[int], before: str) -> np.ndarray:
    table = np.zeros((256, 256), bool)
    table[np.ix_(list(after), list(before.encode()))] = True
    return table


# Lookup tables for whether to split between two bytes. Whitespace runs stay intact, attached to the next word.
SPLIT_AT_SPACES = _build_split_table(set(range(256)) - _WHITESPACE_LAST_BYTES, " ")
SPLIT_AT_WORD_ENDS = _build_split_table(
    set(range(256)) - _WHITESPACE_LAST_BYTES, whitespace
) | _build_split_table(ascii_letters.encode(), ".,")
_SPLIT_AT_LETTER_ENDS = SPLIT_AT_WORD_ENDS | _build_split_table(
    ascii_letters.encode(), "!#$%&*:;?"
)

# UTF-8 encodes each accented Latin-1 letter as this lead byte followed by one of these continuation bytes.
_ACCENT_LEAD_BYTE = 0xC3
_ACCENT_LAST_BYTES = [
    char.encode()[-1] for char in map(chr, range(0xC0, 0x100)) if char.isalpha()
]


class Chunks(NamedTuple):
    """Dictionary-encoded chunks: text ``t`` concatenates ``distinct`` at indices ``codes[first[t]:first[t + 1]]``."""

    distinct: pa.Array
    codes: np.ndarray
    first: np.ndarray


def split_chunks(texts: pa.Array, cuts: np.ndarray = SPLIT_AT_WORD_ENDS) -> Chunks:
    """Split ``texts`` using the byte-pair lookup table ``cuts``. Null or empty text yields no chunks."""
    data, offsets = to_byte_buffer(texts)
    return _split_buffer(data, offsets, cuts, read_as=data)


def split_after_letters(texts: pa.Array) -> Chunks:
    """Split at word ends, and also between any Latin-1 letter and following whitespace or common punctuation.

    Based on its last byte alone, a letter like ``é`` could be mistaken for whitespace. That would attach
    it to the next word and create a distinct chunk for every such word pair.
    """
    data, offsets = to_byte_buffer(texts)
    continuation_indices = np.flatnonzero(data[:-1] == _ACCENT_LEAD_BYTE) + 1
    unaccented = data.copy()
    unaccented[
        continuation_indices[np.isin(data[continuation_indices], _ACCENT_LAST_BYTES)]
    ] = ord("a")
    return _split_buffer(data, offsets, _SPLIT_AT_LETTER_ENDS, read_as=unaccented)


def _split_buffer(
    data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray, read_as: np.ndarray
) -> Chunks:
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = cuts.ravel()[read_as[:-1].astype(np.uint16) << 8 | read_as[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = from_byte_buffer(data, boundaries).dictionary_encode()
    return Chunks(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )


def encode_by_chunks(
    texts: pa.Array,
    encode: Callable[[bytes], bytes],
    cache: list[pa.RecordBatch],
    split: Callable[[pa.Array], Chunks] = split_chunks,
) -> pa.Array:
    """Return the token ids of each text, calling ``encode`` only on chunks missing from ``cache``.

    The cache is updated in place. When it is full, the newer half is evicted, since the chunks seen first
    tend to be the most frequent.
    """
    chunks = split(texts)
    distinct = chunks.distinct.cast(pa.binary())
    cache_table = pa.Table.from_batches(cache, _CACHE_SCHEMA)
    hit_indices = pc.index_in(cache_table["chunk"], distinct)
    cached_ids = cache_table["ids"].filter(hit_indices.is_valid())
    row_indices = np.full(len(distinct), -1)
    row_indices[hit_indices.drop_null().to_numpy()] = np.arange(len(cached_ids))
    new_chunks = distinct.filter(row_indices < 0)
    row_indices[row_indices < 0] = len(cached_ids) + np.arange(len(new_chunks))
    new_ids = pa.array(
        map(encode, new_chunks.to_numpy(zero_copy_only=False)), pa.binary()
    )
    cache.append(pa.record_batch([new_chunks, new_ids], schema=_CACHE_SCHEMA))

    ids = pa.concat_arrays([*cached_ids.chunks, new_ids]).cast(pa.large_binary())
    data, offsets = to_byte_buffer(ids.take(row_indices).take(chunks.codes))
    while sum(batch.nbytes for batch in cache) > REMEMBERED_BYTES:
        del cache[len(cache) // 2 :]
    return from_byte_buffer(data, offsets[chunks.first])


def is_never_split(
    strings: list[str], split: Callable[[pa.Array], Chunks] = split_chunks
) -> bool:
    """Return whether :func:`encode_by_chunks` keeps each of ``strings`` (e.g. special tokens) in one chunk."""
    return len(split(pa.array(strings, pa.string())).codes) == len(strings)


def get_tokenizer_path(name: str) -> Path:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ["TOKENIZER_DIR"], name)
