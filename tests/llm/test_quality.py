import math
from collections import Counter

import pytest

from patronage.llm.quality import RatioModel, fit_ratio_model, score_quality
from patronage.llm.queries import quality_verdicts
from patronage.llm.queries_sql import BASE_QUALITY_MEASURES
from patronage.llm.tables import read_corpus_table, read_trusted_ids
from tests.llm.support import (
    TEXTS_SCHEMA,
    assert_matches_corpus_sql,
    random_words,
    create_texts_df,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, get_executed_plan, create_df

NEUTRAL_MODEL = RatioModel((0, 0))


def test_base_metrics_match_reference_sql_without_python_udfs_or_shuffle(
    spark, corpus_dir
):
    scored_df = quality_verdicts(spark, corpus_dir)
    assert_matches_corpus_sql(
        scored_df.drop("kept", "log_ratio"), BASE_QUALITY_MEASURES, corpus_dir
    )
    assert scored_df.where("base_failed AND kept").isEmpty()
    assert not any(
        node in get_executed_plan(scored_df) for node in ("Python", "Arrow", "Exchange")
    )


def test_base_metrics_match_python_reference(spark, corpus_texts):
    expected = []
    for doc_id, text in corpus_texts.items():
        content = (text or "").encode()
        words, lines = content.split(), [
            line for line in content.split(b"\n") if line.split()
        ]
        ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        counts = Counter(ngrams)
        n_repeated = len(
            {
                i + offset
                for i, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for offset in range(5)
            }
        )
        text_stats = (
            len(words),
            len(b"".join(words).decode()),
            sum(map(content.count, b"#*$%&|<>")),
        )
        failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
        expected.append(
            (doc_id, *text_stats, len(lines) - len(set(lines)), n_repeated, failed)
        )
    scored_df = score_quality(
        create_df(spark, TEXTS_SCHEMA, corpus_texts.items()), NEUTRAL_MODEL
    )
    assert_rows_equal(scored_df.drop("text", "kept", "log_ratio"), expected)


def test_predicts_held_out_labels(spark, medium_dir):
    documents, labels = (
        read_corpus_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    model = fit_ratio_model(
        documents, read_trusted_ids(spark, medium_dir).where("doc_id % 3 > 0")
    )
    scored_df = (
        score_quality(documents, model)
        .join(labels.where("doc_id % 3 = 0"), "doc_id")
        .where("NOT base_failed")
    )
    confusion_matrix = Counter(
        map(tuple, scored_df.select("quality", "kept").collect())
    )
    assert confusion_matrix[1, True] > 90 and confusion_matrix[1, False] == 0
    assert (
        confusion_matrix[0, False] >= 9 * confusion_matrix[0, True]
        and confusion_matrix[0, False] > 5
    )


def test_score_is_mean_smoothed_log_ratio(spark):
    texts = ["the cat sat", "the cat ran", "buy!! now!! the"]

    def extract_features(text):
        words = text.split()
        return [
            *words,
            *zip(words, [*words[1:], ""]),
            *((0, word[-2:]) for word in words),
        ]

    raw_counts = Counter(
        feature for text in texts for feature in extract_features(text)
    )
    trusted_counts = Counter(extract_features(texts[0]))
    ratios = {
        feature: 0.01 + 0.99 * (trusted_counts[feature] + 2) / (n / len(texts) + 2)
        for feature, n in raw_counts.items()
    }
    documents = create_texts_df(spark, texts)
    model = fit_ratio_model(
        documents, create_df(spark, "doc_id bigint", [(0,), (0,), (None,), (77,)])
    )
    for row in score_quality(documents, model).collect():
        assert row.log_ratio == pytest.approx(
            sum(math.log(ratios[feature]) for feature in extract_features(row.text))
            / 9,
            abs=1e-4,
        )


def test_quality_rules_at_boundary_values(spark):
    five_gram = "a b c d e"
    texts = [
        " ".join(random_words(9)),
        " ".join(random_words(10)),
        " ".join([five_gram, *random_words(40), five_gram]),
        " ".join([five_gram, *random_words(39), five_gram]),
        "x x x x x x",
        "l #\nl #\n \n \nl # \nl #",
    ]
    scored_df = score_quality(
        create_texts_df(spark, texts), NEUTRAL_MODEL, min_log_ratio=0.0
    )
    expected = [
        (9, 0, 0, False),
        (10, 0, 0, True),
        (50, 0, 10, True),
        (49, 0, 10, False),
        (6, 0, 6, False),
    ]
    assert_rows_equal(
        scored_df.select("n_words", "n_dup_lines", "n_repeat_words", "kept"),
        [*expected, (8, 2, 8, False)],
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    valid_text = " ".join(random_words(12))
    empty_ids_df = create_df(spark, "doc_id bigint", [])
    documents = create_df(
        spark,
        TEXTS_SCHEMA,
        [(None, valid_text), (1, valid_text), (1, valid_text), (2, None)],
    )
    documents = add_conflicting_columns(
        documents,
        "words",
        "word",
        "trusted",
        "start",
        "ratios",
        "n_words",
        "kept",
        "log_ratio",
    )
    scored_df = score_quality(
        documents, fit_ratio_model(documents, empty_ids_df, bucket_bits=4)
    )
    expected = [(None, 0.0, True), (1, 0.0, True), (1, 0.0, True), (2, 0.0, False)]
    assert_rows_equal(scored_df.select("doc_id", "log_ratio", "kept"), expected)
    empty_df = create_df(spark, TEXTS_SCHEMA, [])
    assert (
        score_quality(
            empty_df, fit_ratio_model(empty_df, empty_ids_df, bucket_bits=4)
        ).collect()
        == []
    )
