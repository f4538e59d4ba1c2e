import hashlib
import random
import struct
from itertools import pairwise

import pytest
from tokenizers import Tokenizer

from patronage.llm import chunks
from patronage.llm.automaton import compile_merges
from patronage.llm.bpe import decode_ids, encode_texts, load_vocabulary
from patronage.llm.chunks import get_tokenizer_path
from patronage.llm.queries import bpe_round_trip
from tests.llm.support import TEXTS_SCHEMA, create_texts_df, add_conflicting_columns
from tests.support import assert_rows_equal, create_df


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(get_tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(get_tokenizer_path("byte_bpe_50k.json")))


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def test_corpus_round_trip_matches_reference_tokenizer(
    spark, corpus_dir, corpus_texts, library
):
    expected = []
    for doc_id, text in corpus_texts.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False).encode()
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(data).hexdigest() for data in (packed(ids), decoded)),
            )
        )
    assert_rows_equal(bpe_round_trip(spark, corpus_dir), expected)


@pytest.mark.parametrize("seed", range(30))
def test_automaton_matches_merging_by_rank(seed):
    rng = random.Random(seed)
    token_bytes = [bytes([byte]) for byte in range(256)]
    tokens = [97, 98]
    merges = {}
    while len(merges) < 25:
        left, right = rng.choices(
            tokens, [1 / len(token_bytes[token]) ** 2 for token in tokens], k=2
        )
        if token_bytes[left] + token_bytes[right] not in token_bytes:
            merges[left, right] = len(token_bytes)
            tokens.append(len(token_bytes))
            token_bytes.append(token_bytes[left] + token_bytes[right])
    automaton = compile_merges(
        token_bytes, [(*pair, merged_id) for pair, merged_id in merges.items()]
    )
    for _ in range(200):
        word = bytes(rng.choices(b"aab", k=rng.randint(0, 24)))
        ids = list(word)
        while candidates := [
            (merges[pair], index)
            for index, pair in enumerate(pairwise(ids))
            if pair in merges
        ]:
            merged_id, index = min(candidates)
            ids[index : index + 2] = [merged_id]
        assert automaton.encode(word) == ids


def test_encoding_random_texts_without_cache_matches_reference_tokenizer(
    spark, vocabulary, library, tiny_slices, monkeypatch
):
    monkeypatch.setattr(chunks, "REMEMBERED_BYTES", 0)
    rng = random.Random(0)
    fragments = [*"ab  \n\t.,'s1é\u00a0\u2003àс😀", "'ll", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(600)]
    expected = enumerate(
        packed(encoding.ids) for encoding in library.encode_batch(texts)
    )
    assert_rows_equal(encode_texts(create_texts_df(spark, texts), vocabulary), expected)


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, vocabulary, library):
    partial_emoji_ids = library.encode("😀").ids[:1]
    id_lists = [
        [],
        partial_emoji_ids,
        [64, *partial_emoji_ids, 64],
        [50256, 99_999, 65],
    ]
    encoded = create_df(
        spark,
        "doc_id bigint, ids binary",
        [*enumerate(map(packed, id_lists)), (None, None)],
    )
    expected = [
        *enumerate(library.decode_batch(id_lists, skip_special_tokens=False)),
        (None, ""),
    ]
    assert_rows_equal(decode_ids(encoded, vocabulary), expected)


def test_round_trip_handles_edge_case_rows_and_empty_input(spark, vocabulary):
    rows = [(None, "a"), (1, "a"), (1, "a"), (2, None)]
    encoded = encode_texts(
        add_conflicting_columns(create_df(spark, TEXTS_SCHEMA, rows), "ids"),
        vocabulary,
        keep=["doc_id", "ids"],
    )
    assert_rows_equal(
        decode_ids(encoded, vocabulary), [(None, "a"), (1, "a"), (1, "a"), (2, "")]
    )
    assert (
        decode_ids(
            encode_texts(create_df(spark, TEXTS_SCHEMA, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_rejects_tokenizer_with_normalizer():
    with pytest.raises(ValueError, match="plain byte-level"):
        load_vocabulary(get_tokenizer_path("word_bpe_49k.json"))
