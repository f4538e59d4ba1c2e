import random
import zlib
from collections import Counter, defaultdict
from functools import cache, reduce
from itertools import groupby

import numpy as np
import pytest

from patronage.llm.language import (
    LanguageFilters,
    fit_language_filters,
    identify_languages,
    calibrate_min_known_share,
)
from patronage.llm.queries import predicted_languages
from patronage.llm.tables import read_corpus_table
from patronage.llm.words import HASH_MULTIPLIERS, mix64
from tests.llm.support import (
    TEXTS_SCHEMA,
    random_words,
    create_texts_df,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df

EXAMPLES_SCHEMA = "text string, lang string"


def reference_ngram_counts(text) -> Counter:
    words = (
        f"\x01{''.join(run)}\x01"
        for is_letter, run in groupby((text or "").lower(), str.isalpha)
        if is_letter
    )
    ngrams = Counter(
        word[i : i + n]
        for word in words
        for n in range(1, 5)
        for i in range(len(word) - n + 1)
    )
    del ngrams["\x01"]
    return ngrams


@cache
def plain_slots(gram: str) -> set[int]:
    rolling_hash = reduce(
        lambda acc, char: (acc + ord(char)) * HASH_MULTIPLIERS[0] % 2**64, gram, 0
    )
    return {
        int(mix64(np.array([rolling_hash], np.uint64))[0]) >> shift & (2**20 - 1)
        for shift in (0, 20, 40)
    }


def test_predictions_and_scores_match_reference_bloom_filters(
    spark, corpus_dir, corpus_texts
):
    counts = defaultdict(Counter)
    for row in read_corpus_table(spark, corpus_dir, "documents").collect():
        if row.lang is not None and zlib.crc32(str(row.doc_id).encode()) % 5:
            counts[row.lang].update(reference_ngram_counts(row.text))
    totals = {lang: lang_counts.total() for lang, lang_counts in counts.items()}
    filters = defaultdict(set)
    for lang in sorted(totals, key=totals.get, reverse=True):
        for gram, n in counts[lang].items():
            if n / totals[lang] >= max(
                10 / 2**20,
                *(0.25 * counts[other][gram] / totals[other] for other in totals),
            ):
                filters[lang] |= plain_slots(gram)

    expected = []
    for doc_id, text in corpus_texts.items():
        ngrams, scores = reference_ngram_counts(text), {}
        for lang, slots in filters.items() if ngrams else ():
            n_hits = sum(n for gram, n in ngrams.items() if plain_slots(gram) <= slots)
            false_positive_rate = len(slots) ** 3 / 2**60
            scores[lang] = (n_hits / ngrams.total() - false_positive_rate) / (
                1 - false_positive_rate
            )
        best_lang = max(scores, key=scores.get, default="und")
        expected.append((doc_id, best_lang, max(scores.get(best_lang, 0.0), 0.0)))
    assert_rows_equal(
        predicted_languages(spark, corpus_dir).select("doc_id", "lang_pred", "score"),
        expected,
    )


def test_accuracy_on_held_out_documents(spark, medium_dir):
    rows = predicted_languages(spark, medium_dir).join(
        read_corpus_table(spark, medium_dir, "documents"), "doc_id"
    )
    rows = rows.drop("text").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98


def test_language_is_undetermined_iff_text_has_no_letters(
    spark, corpus_dir, corpus_texts
):
    rows = predicted_languages(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(corpus_texts)
    for row in rows:
        assert (row.lang_pred != "und") == any(
            map(str.isalpha, corpus_texts[row.doc_id] or "")
        )
        assert 0 <= row.score <= (row.lang_pred != "und")


def test_supports_more_than_eight_languages(spark):
    rng = random.Random(0)

    def generate_text(lang_index):
        return "".join(
            rng.choices(
                [" ", *(chr(0x4E00 + 3 * lang_index + n) for n in range(5))], k=1500
            )
        )

    examples = create_df(
        spark, EXAMPLES_SCHEMA, [(generate_text(n), f"l{n}") for n in range(20)]
    )
    predictions = identify_languages(
        create_texts_df(spark, map(generate_text, range(20))),
        fit_language_filters(examples),
    )
    assert_rows_equal(
        predictions.select("doc_id", "lang_pred"), [(n, f"l{n}") for n in range(20)]
    )
    with pytest.raises(ValueError, match="more than 19"):
        fit_language_filters(examples, max_languages=19)


def test_scores_correct_for_false_positives_of_saturated_filter(spark):
    documents = create_texts_df(spark, [" ".join(random_words(2000))])
    fitted = fit_language_filters(
        create_df(spark, EXAMPLES_SCHEMA, [(" ".join(random_words(60, seed=1)), "own")])
    )
    noise = (np.random.default_rng(0).random(fitted.slots.shape) < 0.9).astype(np.uint8)
    corrected = LanguageFilters(
        ["own", "noise"],
        fitted.slots | noise << 1,
        np.append(fitted.false_positive_rates, 0.9**3),
    )
    uncorrected = corrected._replace(false_positive_rates=np.zeros(2))
    predictions = [
        identify_languages(documents, filters).first().lang_pred
        for filters in (uncorrected, corrected)
    ]
    assert predictions == ["noise", "own"]


def test_handles_ties_edge_case_rows_and_empty_input(spark):
    filters = fit_language_filters(
        create_df(
            spark,
            EXAMPLES_SCHEMA,
            [("aa", "x"), ("bb bb", "y"), (None, "z"), ("cc", None)],
        )
    )
    documents = create_df(
        spark, TEXTS_SCHEMA, [(None, "AA"), (1, "cc"), (1, "cc"), (2, None), (3, "12")]
    )
    predictions = identify_languages(
        add_conflicting_columns(documents, "lang", "score"),
        filters,
        keep=["doc_id", "score"],
    )
    expected = [
        (None, "x", 1.0),
        (1, "y", 0.0),
        (1, "y", 0.0),
        (2, "und", 0.0),
        (3, "und", 0.0),
    ]
    assert_rows_equal(predictions, [(*row, row[-1]) for row in expected])
    assert (
        calibrate_min_known_share(
            create_df(spark, EXAMPLES_SCHEMA, [("12", "x"), ("aa", None)]), filters
        )
        == 0
    )
    assert (
        identify_languages(create_df(spark, TEXTS_SCHEMA, []), filters).collect() == []
    )
    empty_filters = fit_language_filters(create_df(spark, EXAMPLES_SCHEMA, []))
    assert_rows_equal(
        identify_languages(create_texts_df(spark, ["aa"]), empty_filters),
        [(0, "und", 0.0, 0.0)],
    )
