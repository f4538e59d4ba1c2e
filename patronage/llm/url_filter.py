"""Filter URLs with host and path rules and two character-level language models, in pure Spark SQL.

One Markov model is trained on accepted URLs and one on rejected URLs. Witten-Bell smoothing
interpolates contexts of all lengths, so the effective order adapts to the data available for each. A
URL's score is the per-character log-likelihood ratio of the two models. Held-out examples calibrate
the score to the probability that a URL belongs to the accepted class.

The models are stored as DataFrames and applied with joins, so they may be of any size.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.expressions import ascii_lower
from patronage.plans.joins import lookup_join
from patronage.plans.lineage import materialize

# Distinct example URLs are hashed into this many folds, one of which is held out for calibration.
CALIBRATION_FOLDS = 5

# The shortest context backs off to a uniform distribution over this many characters.
ALPHABET_SIZE = 256

# Variance floor that keeps the calibration finite when held-out scores are constant within each class.
_MIN_VARIANCE = 1e-4

_CLASSES = ("accepted", "rejected")
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_URL_KEY_EXPR = "unhex(md5(nvl(url, ''))) AS _url_key"


class Rule(NamedTuple):
    """An ``allow`` or ``block`` verdict for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


class UrlModel(NamedTuple):
    """Per-class n-gram and context counts, with the parameters of the logistic calibration curve."""

    grams: DataFrame
    contexts: DataFrame
    order: int
    midpoint: float = 0.0
    slope: float = 0.0


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``host`` and ``path`` parsed from ``url``, and the longest matching ``rule`` with its ``verdict``.

    The host runs from the first ``://`` up to ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path runs
    from there up to ``?`` or ``#``. Both are empty for a null URL or one without ``://``. Among rules of
    equal length, ``block`` takes precedence. If no rule matches, ``rule`` and ``verdict`` are null.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("A rule's verdict must be 'allow' or 'block'.")
    host_expr, path_expr = (
        f"regexp_extract(nvl(url, ''), '{_HOST_AND_PATH_PATTERN}', {group})"
        for group in (1, 2)
    )
    parsed = pages.withColumns(
        {"host": F.expr(ascii_lower(host_expr)), "path": F.expr(path_expr)}
    )
    dotted_host = F.concat(F.lit("."), "host")
    rule_matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in sorted(
            rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
        )
    ]
    best_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    return parsed.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def label_by_keywords(pages: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Build ``url, accepted`` training examples, rejecting URLs that contain a keyword as a whole alphabetic token.

    Models trained on these labels generalise to the other character patterns in such URLs and to
    concatenated words. Each input row produces one output row, and a null URL gets a null label.
    """
    url_tokens = F.split(F.expr(ascii_lower("url")), "[^a-z]+")
    return pages.select(
        "url",
        (
            ~F.arrays_overlap(url_tokens, F.lit(list(keywords)).cast("array<string>"))
        ).alias("accepted"),
    )


def fit_url_model(examples: DataFrame, order: int = 4) -> UrlModel:
    """Fit and calibrate both models on ``url, accepted`` rows, using contexts of up to ``order`` characters.

    Rows with a null in either column are dropped, as are duplicate rows. Calibration assumes that each
    class's held-out scores are normally distributed with a shared variance, and uses class frequencies as
    priors. If the held-out set lacks a class, or the scores do not separate them, every probability is 1/2.
    """
    distinct_examples = examples.select("url", "accepted").dropna().distinct()
    split_examples = materialize(
        distinct_examples.selectExpr(
            "*", f"pmod(xxhash64(url), {CALIBRATION_FOLDS}) = 0 AS held_out"
        )
    )
    by_ngram = (
        split_examples.where("NOT held_out")
        .selectExpr("accepted", _longest_ngrams_sql(order))
        .groupBy("longest")
    )
    class_counts = by_ngram.agg(
        F.expr("count_if(accepted) AS accepted"),
        F.expr("count_if(NOT accepted) AS rejected"),
    )
    sum_exprs = [F.expr(f"sum({name}) AS {name}") for name in _CLASSES]
    ngram_counts = materialize(
        _explode_ngram_suffixes(class_counts, order)
        .groupBy("gram", "context")
        .agg(*sum_exprs)
    )
    context_counts = ngram_counts.groupBy("context").agg(
        *(F.expr(f"sum({name}) AS {name}_total") for name in _CLASSES),
        *(F.expr(f"count_if({name} > 0) AS {name}_kinds") for name in _CLASSES),
    )
    return _calibrate(
        UrlModel(ngram_counts.drop("context"), materialize(context_counts), order),
        split_examples.where("held_out"),
    )


def score_urls(pages: DataFrame, model: UrlModel) -> DataFrame:
    """Add the per-character log-likelihood ratio ``log_ratio`` of ``url`` and its calibrated probability ``p_accept``.

    A null URL is scored as an empty string. Each input row produces one output row, including duplicates,
    and empty input returns no rows. Other columns are preserved unless an output column has the same name.
    """
    keyed = pages.drop("_url_key", "log_ratio", "p_accept").selectExpr(
        "*", _URL_KEY_EXPR
    )
    url_ngrams = (
        keyed.select("_url_key", "url")
        .distinct()
        .selectExpr("_url_key", _longest_ngrams_sql(model.order))
    )
    scored_ngrams = lookup_join(
        url_ngrams,
        materialize(
            _compute_log_ratios(url_ngrams.select("longest").distinct(), model)
        ),
        "longest",
    )
    scores = scored_ngrams.groupBy("_url_key").agg(
        F.expr("sum(nanonats) / count(*) / 1e9 AS log_ratio")
    )
    p_accept = 1 / (1 + F.exp(model.slope * (model.midpoint - F.col("log_ratio"))))
    return (
        lookup_join(keyed, scores, "_url_key")
        .drop("_url_key")
        .withColumn("p_accept", p_accept)
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel | None = None,
    min_p_accept: float = 0.5,
) -> DataFrame:
    """Add the columns of :func:`apply_rules` and :func:`score_urls`, falling back to the model where no rule matches.

    The model allows a URL if ``p_accept >= min_p_accept``, so ties are allowed. If no ``model`` is given,
    one is fitted on the URLs in ``pages`` that match a rule, which can only generalise the rules to
    similar URLs. Use :func:`label_by_keywords` for training examples that are independent of the rules.

    A null URL is treated as an empty string, and URLs are never truncated. Each input row produces one
    output row, even if its id is null or duplicated, and empty input returns no rows. Other columns are
    preserved unless an output column has the same name.
    """
    with_rules = apply_rules(pages, rules)
    model = model or fit_url_model(
        with_rules.selectExpr("url", "verdict = 'allow' AS accepted")
    )
    model_verdict = F.when(F.col("p_accept") >= min_p_accept, "allow").otherwise(
        "block"
    )
    return score_urls(with_rules, model).withColumn(
        "verdict", F.coalesce("verdict", model_verdict)
    )


def _longest_ngrams_sql(order: int) -> str:
    """Build SQL that explodes ``url``, padded with start and end markers, into n-grams of ``order + 1`` characters."""
    lowercase_url = ascii_lower("nvl(url, '')")
    padded_url = f"concat(repeat(char(2), {order}), {lowercase_url}, char(3))"
    return f"explode(regexp_extract_all({padded_url}, '(?s)(?=(.{{{order + 1}}})).', 1)) AS longest"


def _explode_ngram_suffixes(df: DataFrame, order: int) -> DataFrame:
    """Explode ``longest`` into one row per suffix ``gram``, with the ``context`` preceding its last character."""
    levels = df.selectExpr("*", f"explode(sequence(0, {order})) AS level")
    return levels.selectExpr("*", "right(longest, level + 1) AS gram").selectExpr(
        "*", "left(gram, level) AS context"
    )


def _compute_log_ratios(ngrams: DataFrame, model: UrlModel) -> DataFrame:
    """Return ``longest, nanonats``: the accepted-to-rejected log-likelihood ratio of each n-gram's last character."""
    suffix_counts = lookup_join(
        _explode_ngram_suffixes(ngrams, model.order), model.grams, "gram", "left"
    )
    suffix_counts = lookup_join(suffix_counts, model.contexts, "context", "left")
    count_columns = ", ".join(
        f"{name}, {name}_total, {name}_kinds" for name in _CLASSES
    )
    counts_by_ngram = suffix_counts.groupBy("longest").agg(
        F.expr(f"sort_array(collect_list(struct(level, {count_columns}))) AS levels")
    )
    accepted_prob_expr, rejected_prob_expr = (
        f"""aggregate(levels, 1D / {ALPHABET_SIZE}, (shorter, n) -> IF(n.{name}_total > 0,
                (nvl(n.{name}, 0) + n.{name}_kinds * shorter) / (n.{name}_total + n.{name}_kinds), shorter))"""
        for name in _CLASSES
    )
    return counts_by_ngram.selectExpr(
        "longest",
        f"bigint(round(1e9 * ln({accepted_prob_expr} / {rejected_prob_expr}))) AS nanonats",
    )


def _calibrate(model: UrlModel, held_out: DataFrame) -> UrlModel:
    by_class = score_urls(held_out, model).groupBy("accepted")
    moments = sorted(
        by_class.agg(
            F.count("log_ratio"), F.avg("log_ratio"), F.var_pop("log_ratio")
        ).collect()
    )
    if len(moments) < len(_CLASSES):
        return model
    _, (n_rejected, n_accepted), (rejected_mean, accepted_mean), variances = zip(
        *moments
    )
    slope = (accepted_mean - rejected_mean) / max(sum(variances) / 2, _MIN_VARIANCE)
    if slope <= 0:
        return model
    midpoint = (accepted_mean + rejected_mean) / 2 - math.log(
        n_accepted / n_rejected
    ) / slope
    # Round for reproducibility: the last digits depend on floating-point summation order.
    return model._replace(midpoint=round(midpoint, 6), slope=round(slope, 6))
