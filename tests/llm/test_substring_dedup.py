import random
from collections import Counter

import pytest

from patronage.llm import matching, packs
from patronage.llm.jaccard_join import jaccard_components
from patronage.llm.queries import repeat_removals
from patronage.llm.queries_sql import REPEAT_REMOVALS
from patronage.llm.substring_dedup import remove_repeats
from tests.llm.support import (
    TEXTS_SCHEMA,
    assert_matches_corpus_sql,
    random_words,
    create_texts_df,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df


def assert_equals_brute_force(result, texts, min_words):
    tokenized = [text.split() for text in texts]
    counts = Counter(
        tuple(words[i : i + min_words])
        for words in tokenized
        for i in range(len(words) - min_words + 1)
    )
    rows = result.collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = tokenized[row.doc_id]
        removed = {
            i + n
            for i in range(len(words))
            if counts[tuple(words[i : i + min_words])] > 1
            for n in range(min_words)
        }
        assert row.text.split() == [
            word for position, word in enumerate(words) if position not in removed
        ]
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert [
            span.start + n for span in row.spans for n in range(span.length)
        ] == sorted(removed)
        assert not any(span.start - 1 in removed for span in row.spans)


def test_repeat_removals_match_reference_sql(spark, corpus_dir):
    assert_matches_corpus_sql(
        repeat_removals(spark, corpus_dir), REPEAT_REMOVALS, corpus_dir
    )


def test_removes_min_length_repeats_at_any_offset_and_keeps_shorter_ones(
    spark, tiny_slices
):
    texts = []
    for shift in range(40):
        passage = random_words(35 if shift < 20 else 34, seed=shift)
        for prefix_length in shift, 7 * shift % 19:
            texts.append(
                " ".join(
                    [*(f"{len(texts)}-{n}" for n in range(prefix_length)), *passage]
                )
            )
    assert_equals_brute_force(remove_repeats(create_texts_df(spark, texts)), texts, 35)


@pytest.mark.parametrize(("size", "n_kinds"), [(1, 3000), (4, 9), (7, 3)])
def test_random_texts_match_brute_force(
    spark, tiny_slices, like_a_cluster, monkeypatch, size, n_kinds
):
    monkeypatch.setattr(matching, "_ENTRIES_AT_ONCE", 50)
    rng = random.Random(size)
    texts = [
        " ".join(str(rng.randrange(n_kinds)) for _ in range(rng.randint(0, 40)))
        for _ in range(80)
    ]
    assert_equals_brute_force(
        remove_repeats(create_texts_df(spark, texts), size), texts, size
    )


def test_multi_hop_shuffle_matches_brute_force(spark, tiny_slices, monkeypatch):
    monkeypatch.setattr(packs, "HOP_BITS", 2)
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices("abcdefghi", k=rng.randint(0, 40))) for _ in range(80)
    ]
    assert_equals_brute_force(
        remove_repeats(create_texts_df(spark, texts), 4), texts, 4
    )


def test_handles_edge_case_rows_and_preserves_whitespace(spark):
    rows = [
        (-5, " one\ta b  c\ntwo\n"),
        (2, "a b c"),
        (3, None),
        (4, "x y z"),
        (4, "x y z"),
        (None, "x y z"),
    ]
    documents = add_conflicting_columns(
        create_df(spark, TEXTS_SCHEMA, rows), "hits", "_repeats", "n_words", "spans"
    )
    expected_modified = [(-5, " one\ttwo\n", 5, 3, [(1, 3)]), (2, "", 3, 3, [(0, 3)])]
    assert_rows_equal(
        remove_repeats(documents, min_words=3),
        [*expected_modified, (3, None, 0, 0, []), (4, "x y z", 3, 0, [])],
    )


def test_passthrough_columns_support_map_types_and_conflicting_names(spark):
    passthrough_cols = ["_repeats", "doc_id", "_anchors", "kept_0"]
    documents = add_conflicting_columns(
        create_df(spark, TEXTS_SCHEMA, [(1, "a b"), (1, "a b"), (2, "a b c")]),
        *set(passthrough_cols) - {"doc_id"},
    )
    deduplicated_df = remove_repeats(documents, min_words=2, keep=passthrough_cols)
    assert deduplicated_df.columns == [
        *passthrough_cols,
        "text",
        "n_words",
        "n_removed",
        "spans",
    ]
    assert_rows_equal(
        deduplicated_df.selectExpr("doc_id", "_repeats.stray", "text"),
        [(1, 1, ""), (2, 1, "c")],
    )


def test_rejects_non_integer_doc_ids(spark):
    for operator in remove_repeats, jaccard_components:
        with pytest.raises(TypeError, match="doc_id must be an integer"):
            operator(create_df(spark, "doc_id string, text string", [("x", "a b")]))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_df(spark, TEXTS_SCHEMA, [])).collect() == []
