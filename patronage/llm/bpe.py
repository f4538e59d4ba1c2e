"""Byte-level BPE encoding and decoding using a tokenization automaton.

The merges are compiled once and broadcast; the tables scale with the vocabulary, not with the corpus.
Each task pre-tokenizes its text into words and runs uncached words through the automaton. No shuffle
is required.
"""

import json
import re
import struct
from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from patronage.llm.automaton import Automaton, compile_merges
from patronage.llm.batches import (
    to_byte_buffer,
    from_byte_buffer,
    map_texts,
    select_unique_columns,
)
from patronage.llm.chunks import BYTE_CHARS, encode_by_chunks, is_never_split

# Unsupported tokenizer options: they change the token ids in ways the automaton does not implement.
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


class Vocabulary(NamedTuple):
    """The bytes of each token, the special token ids, and the compiled merges."""

    spellings: list[bytes]
    special_ids: dict[str, int]
    automaton: Automaton


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Compile the JSON file of a plain byte-level BPE tokenizer; other kinds are refused."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    if not _is_plain_byte_level_bpe(config) or not is_never_split(list(special_ids)):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    ids = model["vocab"]
    char_to_byte = {char: byte for byte, char in enumerate(BYTE_CHARS)}
    token_bytes = [b""] * (max([*ids.values(), *special_ids.values()]) + 1)
    for token, token_id in ids.items():
        token_bytes[token_id] = (
            b"" if token in special_ids else bytes(map(char_to_byte.__getitem__, token))
        )
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    automaton = compile_merges(
        token_bytes,
        [(ids[left], ids[right], ids[left + right]) for left, right in pairs],
    )
    for token, token_id in special_ids.items():
        token_bytes[token_id] = token.encode()
    return Vocabulary(token_bytes, special_ids, automaton)


def encode_texts(
    documents: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize ``text`` and return the ``keep`` columns plus ``ids`` as little-endian unsigned 32-bit integers.

    Special tokens in the text are mapped to their ids, but none are added. Ties between merges in a word
    are resolved leftmost first. Null or empty text yields empty ``ids``, and long texts and words are never
    truncated. Each input row produces one output row, even if its id is null or duplicated, and empty
    input returns no rows. Columns not in ``keep`` are dropped.
    """
    broadcast_tables = documents.sparkSession.sparkContext.broadcast(
        tuple(vocabulary.automaton)
    )
    special_ids, cache = vocabulary.special_ids, []
    # Only pre-tokenization is delegated to the library, since its Unicode tables define what counts as a letter.
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    special_regex = re.compile(
        f"({'|'.join(map(re.escape, sorted(special_ids, key=len, reverse=True))) or '(?!)'})"
    )

    def encode_slice(batch: pa.RecordBatch) -> list[pa.Array]:
        encode_word = Automaton(*broadcast_tables.value).encode

        def encode_chunk(chunk: bytes) -> bytes:
            if chunk.removeprefix(b" ").isalpha():
                ids = encode_word(chunk)
            else:
                ids = [
                    token
                    for part in special_regex.split(chunk.decode(errors="replace"))
                    for token in encode_part(part)
                ]
            return struct.pack(f"<{len(ids)}I", *ids)

        def encode_part(part: str) -> list[int]:
            if part in special_ids:
                return [special_ids[part]]
            words = (
                part[start:end]
                for _, (start, end) in pre_tokenizer.pre_tokenize_str(part)
            )
            return [token for word in words for token in encode_word(word.encode())]

        return [encode_by_chunks(batch["text"], encode_chunk, cache)]

    return map_texts(
        select_unique_columns(documents, "text", *keep),
        encode_slice,
        "ids binary",
        keep,
    )


def decode_ids(
    encoded: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode ``ids`` and return the ``keep`` columns plus ``text``.

    Null or empty ids decode to an empty string. Special tokens are preserved, unknown ids are skipped, and
    invalid UTF-8 is replaced with U+FFFD. Rows and columns are handled as in :func:`encode_texts`.
    """
    token_bytes = pa.array([*vocabulary.spellings, b""], pa.large_binary())

    def decode_slice(batch: pa.RecordBatch) -> list[pa.Array]:
        ids, row_offsets = to_byte_buffer(batch["ids"])
        data, offsets = to_byte_buffer(
            token_bytes.take(np.minimum(ids.view("<u4"), len(token_bytes) - 1))
        )
        return [from_byte_buffer(data, offsets[row_offsets // 4])]

    decoded = map_texts(
        select_unique_columns(encoded, "ids", *keep),
        decode_slice,
        "text binary",
        keep,
        column="ids",
    )
    return decoded.withColumn("text", F.expr("make_valid_utf8(string(text))"))


def _is_plain_byte_level_bpe(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["model"].get("type", "BPE") == "BPE"
        and not config["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(config["model"].get, _MODEL_OPTIONS))
        and not any(
            token.get(option)
            for token in config["added_tokens"]
            for option in _TOKEN_OPTIONS
        )
    )
