import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.llm import chunks, tokenizing
from patronage.llm.chunks import (
    encode_by_chunks,
    split_after_letters,
    get_tokenizer_path,
)

# Letters and symbols that share their last UTF-8 byte with a whitespace character, plus text that may surround them.
FRAGMENTS = [
    *"aZéèßàÀÅ×÷©Σİ中7 \n\t\x85\xa0\u2028\u0301!#$%&*:;?.,'",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer = tokenizing._read_tokenizer(get_tokenizer_path(request.param))
    return tokenizer, tokenizing._build_chunk_encoder(
        tokenizer, tokenizing._to_rank_encoding(tokenizer), "I"
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8, max_size=30).map("".join))
def test_splitting_after_letters_preserves_token_ids(encoders, text):
    tokenizer, encode = encoders
    [ids] = encode_by_chunks(
        pa.array([text]), encode, [], split_after_letters
    ).to_pylist()
    assert (
        np.frombuffer(ids, "<u4").tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_splits_after_accented_letters():
    result = split_after_letters(pa.array(["café groß, wow!! 2×!", None, ""]))
    assert [chunk.decode() for chunk in result.distinct.to_pylist()] == [
        "café",
        " groß",
        ",",
        " wow",
        "!!",
        " 2×!",
    ]
    assert result.first.tolist() == [0, 6, 6, 6]


def test_cached_chunks_are_not_reencoded():
    encoded_chunks, cache = [], []

    def encode(chunk):
        encoded_chunks.append(chunk)
        return chunk.upper()

    for texts in ["a b c b", None], [], [""], ["a c d", "a b"], ["a d c"]:
        ids = encode_by_chunks(pa.array(texts, pa.string()), encode, cache)
        assert ids.to_pylist() == [(text or "").upper().encode() for text in texts]
    assert encoded_chunks == [b"a", b" b", b" c", b" d"]


def test_cache_eviction_enforces_size_limit_and_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(chunks, "REMEMBERED_BYTES", 300)
    cache = []
    for start in range(0, 200, 5):
        text = " ".join(f"w{n % 70}" for n in range(start, start + 10))
        assert encode_by_chunks(pa.array([text]), bytes.upper, cache).to_pylist() == [
            text.upper().encode()
        ]
        assert sum(batch.nbytes for batch in cache) <= 300
