"""Tokenize documents with a ``tokenizers`` vocabulary, encoding each distinct word once per worker."""

import json
import re
import struct
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from patronage.llm.batches import map_texts
from patronage.llm.chunks import (
    BYTE_CHARS,
    encode_by_chunks,
    is_never_split,
    split_after_letters,
)

_SAMPLE_TEXT = "Plain words,  it's 42 here.\nÜber\tall, naïve café text! Why? So: a*b. "
_LATIN_WORD_PATTERN = re.compile("[ \n]?([A-Za-zÀ-ÖØ-öø-ÿ]+)")
_LATIN_TEXT_PATTERN = "[\t\n\r -~¡-ſ]+"

# The pre-tokenization regex used by byte-level tokenizers.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def tokenize_documents(
    texts: DataFrame, tokenizer_path: str | Path, end_id: int, keep: Sequence[str]
) -> tuple[DataFrame, np.dtype]:
    """Tokenize ``text``, returning ``keep..., ids, doc_tokens`` rows and the id dtype (uint16 if all ids fit).

    ``end_id`` is appended to ``ids`` and is the only token of a null or empty text. The tokenizer must
    encode words independently, as tokenizers that split on whitespace and punctuation do.
    """
    tokenizer = _read_tokenizer(tokenizer_path)
    id_format = "H" if max(*tokenizer.get_vocab().values(), end_id) < 2**16 else "I"
    # Workers reuse their copy of a broadcast variable across tasks, so the cache of encoded chunks persists too.
    broadcast_state = texts.sparkSession.sparkContext.broadcast(
        (tokenizer, _to_rank_encoding(tokenizer), [])
    )

    def encode_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        worker_tokenizer, rank_encoding, chunk_cache = broadcast_state.value
        encode = _build_chunk_encoder(worker_tokenizer, rank_encoding, id_format)
        return [
            encode_by_chunks(batch["text"], encode, chunk_cache, split_after_letters)
        ]

    eos_bytes = struct.pack(f"<{id_format}", end_id)
    tokenized = map_texts(texts, encode_batch, "ids binary", keep).withColumn(
        "ids", F.concat("ids", F.lit(eos_bytes))
    )
    return tokenized.withColumn(
        "doc_tokens", F.expr(f"length(ids) DIV {len(eos_bytes)}")
    ), np.dtype(f"<{id_format}")


def _read_tokenizer(path: str | Path) -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.no_padding()
    tokenizer.no_truncation()
    encode = _build_chunk_encoder(tokenizer, None, "I")
    [chunked_ids] = encode_by_chunks(
        pa.array([_SAMPLE_TEXT]), encode, [], split_after_letters
    ).to_pylist()
    ids_match = (
        np.frombuffer(chunked_ids, "<u4").tolist()
        == tokenizer.encode(_SAMPLE_TEXT, add_special_tokens=False).ids
    )
    special_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if not ids_match or not is_never_split(special_tokens, split_after_letters):
        raise ValueError(f"{path} does not encode words apart from each other.")
    return tokenizer


def _to_rank_encoding(tokenizer: Tokenizer) -> Encoding | None:
    """A plain byte-level tokenizer as a table of ranks, which encodes a word several times as fast.

    Both give the same ids if these rise in the order of the merges and every token encodes to itself.
    """
    config = json.loads(tokenizer.to_str())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_byte_level = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }.items() <= pre_tokenizer.items()
    if (
        not is_plain_byte_level
        or config["normalizer"]
        or model["type"] != "BPE"
        or set(BYTE_CHARS) - model["vocab"].keys()
    ):
        return None
    merged_tokens = ["".join(pair) for pair in model["merges"]]
    if any(
        [token.value for token in tokenizer.model.tokenize(word)] != [word]
        for word in [*BYTE_CHARS, *merged_tokens]
    ):
        return None
    if merged_tokens != sorted(set(merged_tokens), key=model["vocab"].get):
        return None
    ranks = {
        bytes(map(BYTE_CHARS.index, word)): model["vocab"][word]
        for word in [*BYTE_CHARS, *merged_tokens]
    }
    return Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def _build_chunk_encoder(
    tokenizer: Tokenizer, rank_encoding: Encoding | None, id_format: str
) -> Callable[[bytes], bytes]:
    """Build a function that encodes a text chunk to packed token ids.

    Latin text takes a fast path: ``rank_encoding`` if available, or a direct call to the model if the
    tokenizer's only preprocessing is lowercasing.
    """
    tokenize = tokenizer.model.tokenize
    match_word = _LATIN_WORD_PATTERN.fullmatch
    special_token_lookaheads = (
        f"(?!.*{re.escape(token.content)})"
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    match_text = re.compile(
        "".join(special_token_lookaheads) + _LATIN_TEXT_PATTERN, re.DOTALL
    ).fullmatch

    def encode_with_model(word: str) -> list[int]:
        byte_level_word = (
            word
            if word.isascii()
            else word.encode().decode("latin-1").translate(BYTE_CHARS)
        )
        return [token.id for token in tokenize(byte_level_word)]

    only_lowercases = (
        encode_with_model("wörd")
        == tokenizer.encode("\nWÖrd", add_special_tokens=False).ids
    )

    def encode(chunk: bytes) -> bytes:
        text = chunk.decode(errors="replace")
        if rank_encoding and match_text(text):
            ids = rank_encoding.encode_ordinary(text)
        elif only_lowercases and (word_match := match_word(text)):
            ids = encode_with_model(word_match[1].lower())
        else:
            ids = tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}{id_format}", *ids)

    return encode
