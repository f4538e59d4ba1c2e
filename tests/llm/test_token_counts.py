import random

import pytest
from sentencepiece import SentencePieceProcessor

from patronage.llm import packs
from patronage.llm.chunks import get_tokenizer_path
from patronage.llm.queries import document_token_counts
from patronage.llm.token_counts import count_tokens
from tests.llm.support import TEXTS_SCHEMA, create_texts_df, add_conflicting_columns
from tests.support import assert_rows_equal, create_df


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path("piece_bpe_32k.model")


def reference_token_counts(path, rows):
    encode = SentencePieceProcessor(model_file=str(path)).encode
    return [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]


def test_corpus_token_counts_match_sentencepiece(spark, corpus_dir, corpus_texts, path):
    expected = [
        (*row, row[2] > 4096)
        for row in reference_token_counts(path, corpus_texts.items())
    ]
    assert_rows_equal(document_token_counts(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    "hop_bits", [packs.HOP_BITS, 1], ids=["one section", "four sections"]
)
def test_random_texts_match_sentencepiece_across_blocks(
    spark, path, tiny_slices, like_a_cluster, monkeypatch, hop_bits
):
    monkeypatch.setattr(packs, "HOP_BITS", hop_bits)
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("ab    \n\r.▁с😀\u00a0", k=rng.randint(0, 40)))
        for _ in range(500)
    ]
    assert_rows_equal(
        count_tokens(create_texts_df(spark, texts), path),
        reference_token_counts(path, enumerate(texts)),
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None), (2, "")], [(None, "a b"), (1, "twice"), (1, "twice"), (1, None)]],
)
def test_handles_edge_case_rows_and_empty_input(spark, path, rows):
    documents_df = add_conflicting_columns(
        create_df(spark, TEXTS_SCHEMA, rows), "n_bytes", "n_tokens", "block"
    )
    assert_rows_equal(
        count_tokens(documents_df, path), reference_token_counts(path, rows)
    )
