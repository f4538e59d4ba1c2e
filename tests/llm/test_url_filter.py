"""Tests for URL filtering. All URLs are synthetic."""

import math
import random
from collections import Counter, defaultdict
from statistics import fmean, pvariance

import pytest

from patronage.llm.queries import URL_RULES, url_verdicts
from patronage.llm.queries_sql import URL_RULE_MATCHES
from patronage.llm.url_filter import (
    Rule,
    apply_rules,
    filter_urls,
    fit_url_model,
    score_urls,
)
from tests.llm.support import run_corpus_sql, random_words, add_conflicting_columns
from tests.support import assert_rows_equal, get_executed_plan, create_df

PAGES_SCHEMA = "page_id bigint, url string"


def generate_labelled_urls(n, seed):
    rng = random.Random(seed)
    for word in random_words(n, seed):
        yield f"https://{rng.choice(['news', 'wiki', 'docs'])}.{word}.example/{rng.randrange(999)}", True
        yield f"https://{word}-{rng.choice(['jackpot', 'prize', 'xx'])}.example/{rng.randrange(999)}", False


def log_likelihood(url, training_urls, order):
    next_char_counts = defaultdict(Counter)
    for text in ("\x02" * order + example + "\x03" for example in training_urls):
        for pos in range(order, len(text)):
            for context_len in range(order + 1):
                next_char_counts[text[pos - context_len : pos]][text[pos]] += 1
    text = "\x02" * order + url.lower() + "\x03"
    total = 0.0
    for pos in range(order, len(text)):
        prob = 1 / 256
        for context_len in range(order + 1):
            if counts := next_char_counts[text[pos - context_len : pos]]:
                prob = (counts[text[pos]] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
        total += math.log(prob)
    return total / (len(url) + 1)


@pytest.fixture(scope="module")
def examples(spark):
    return create_df(
        spark, "url string, accepted boolean", generate_labelled_urls(150, seed=0)
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_url_model(examples, order=3)


def test_rules_match_sql_without_python_udfs(spark, corpus_dir):
    verdicts_df = url_verdicts(spark, corpus_dir)
    rows = verdicts_df.collect()
    assert verdicts_df.columns[:5] == ["page_id", "host", "path", "rule", "verdict"]
    rule_verdicts = [(*row[:4], row.rule and row.verdict) for row in rows]
    assert_rows_equal(
        rule_verdicts, run_corpus_sql(URL_RULE_MATCHES, corpus_dir).fetchall()
    )
    assert all(
        row.verdict == ("allow" if row.p_accept >= 0.5 else "block")
        for row in rows
        if row.rule is None
    )
    assert not any(
        node in get_executed_plan(verdicts_df)
        for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_rules_match_python_reference(spark, corpus_dir):
    pages = run_corpus_sql("SELECT page_id, url FROM pages", corpus_dir).fetchall()
    expected = []
    for page_id, url in pages:
        host, slash, path = (
            (url or "")
            .partition("://")[2]
            .partition("#")[0]
            .partition("?")[0]
            .partition("/")
        )
        host, path = host.encode().lower().decode(), slash + path
        matching_rules = [
            rule
            for rule in URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        rule = max(
            matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
        )
        expected.append(
            (page_id, host, path, rule and rule.host + rule.path, rule and rule.verdict)
        )
    assert_rows_equal(
        apply_rules(create_df(spark, PAGES_SCHEMA, pages), URL_RULES).drop("url"),
        expected,
    )


def test_blocks_spam_without_blocking_its_top_level_domain(spark, medium_dir):
    blocked_flags = defaultdict(list)
    for row in url_verdicts(spark, medium_dir).where("rule IS NULL").collect():
        is_spam = any(word in row.host for word in ("casino", "bets", "pills"))
        blocked_flags["spam" if is_spam else row.host.rpartition(".")[2]].append(
            row.verdict == "block"
        )
    assert (
        fmean(blocked_flags["spam"]) == 1
        and fmean(blocked_flags["com"]) < 0.02
        and fmean(blocked_flags["org"]) < 0.02
    )


def test_calibration_matches_reference_on_held_out_scores(examples, model):
    rows = (
        examples.selectExpr("*", "pmod(xxhash64(url), 5) = 0 AS held_out")
        .distinct()
        .collect()
    )
    urls = {
        key: [row.url for row in rows if row[1:] == key]
        for key in {row[1:] for row in rows}
    }
    pos_scores, neg_scores = (
        [
            log_likelihood(url, urls[True, False], 3)
            - log_likelihood(url, urls[False, False], 3)
            for url in held_out
        ]
        for held_out in (urls[True, True], urls[False, True])
    )
    slope = (
        2
        * (fmean(pos_scores) - fmean(neg_scores))
        / (pvariance(pos_scores) + pvariance(neg_scores))
    )
    midpoint = (fmean(pos_scores) + fmean(neg_scores)) / 2 - math.log(
        len(pos_scores) / len(neg_scores)
    ) / slope
    assert (model.slope, model.midpoint) == pytest.approx((slope, midpoint), abs=1e-5)


def test_scores_match_reference_witten_bell_model(spark, examples, model):
    train_rows = examples.where("pmod(xxhash64(url), 5) > 0").distinct().collect()
    accepted, rejected = (
        [row.url for row in train_rows if row.accepted == label]
        for label in (True, False)
    )
    urls = ["https://wiki.tea.example/1", "HTTP://JACKPOT", "", "😀\n?"]
    for row in score_urls(
        create_df(spark, PAGES_SCHEMA, enumerate(urls)), model
    ).collect():
        expected = log_likelihood(row.url, accepted, 3) - log_likelihood(
            row.url, rejected, 3
        )
        assert row.log_ratio == pytest.approx(expected, abs=1e-8)


def test_classifies_unseen_urls(spark, model):
    predictions = filter_urls(
        create_df(
            spark, "url string, accepted boolean", generate_labelled_urls(100, seed=1)
        ),
        [],
        model,
    ).collect()
    assert sum(
        (row.verdict == "allow") == row.accepted for row in predictions
    ) >= 0.98 * len(predictions)


def test_longest_rule_takes_precedence_and_ties_block(spark):
    rules = [
        Rule("allow", "a.org", "/"),
        Rule("block", "org", "/xy"),
        Rule("allow", "org", "/xyz"),
    ]
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        enumerate(["x://a.org/x", "x://a.org/xy", "x://a.org/xyz", "x://ba.org/"]),
    )
    expected = [
        (0, "a.org/", "allow"),
        (1, "org/xy", "block"),
        (2, "org/xyz", "allow"),
        (3, None, None),
    ]
    assert_rows_equal(
        apply_rules(pages_df, rules).select("page_id", "rule", "verdict"), expected
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [(None, None), (1, "x://a.net/"), (1, "x://a.net/"), (2, "x://a.org/")],
    )
    pages_df = add_conflicting_columns(
        pages_df,
        "host",
        "rule",
        "verdict",
        "accepted",
        "longest",
        "_url_key",
        "log_ratio",
    )
    verdicts_df = filter_urls(pages_df, [Rule("block", "net")]).select(
        "page_id", "verdict", "p_accept"
    )
    assert_rows_equal(
        verdicts_df,
        [(None, "allow", 0.5), (1, "block", 0.5), (1, "block", 0.5), (2, "allow", 0.5)],
    )
    assert filter_urls(create_df(spark, PAGES_SCHEMA, []), []).collect() == []
