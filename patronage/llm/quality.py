"""Score document quality with heuristic rules and a likelihood ratio, using only Spark SQL.

Each document's n-grams are hashed into a fixed number of buckets (Xie et al., 2023). One multinomial
over the buckets is fitted on trusted documents and another on the whole corpus. A document's score is
the mean log-likelihood ratio of its n-grams. Typical text is about equally likely under both and
scores near 0, while text that is likely only under the raw corpus scores much lower.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.expressions import WHITESPACE_CHARS, let, extract_words
from patronage.plans.lineage import materialize_measured

# Base rules: the minimum word count and the maximum percentage of words covered by repeated 5-grams.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

SYMBOL_PATTERN = "[#*$%&|<>]"

# Additive smoothing per bucket for both multinomials, at the scale of the trusted text, so that rare n-grams
# carry little weight. The trusted distribution is also mixed with a share of the raw one to bound the ratio.
_PSEUDO_COUNT = 2
_RAW_SHARE = 0.01

# Log ratios are stored as integer multiples of 1 / _FIXED_POINT_SCALE, so that per-document sums are exact.
_FIXED_POINT_SCALE = 10_000

# Each word's two-character suffix is used as an n-gram, in addition to word unigrams and bigrams.
_SUFFIX_HASH_EXPR = "hash(substring(word, -2))"


class RatioModel(NamedTuple):
    """The fixed-point log ratio of trusted to raw probability for each bucket."""

    log_ratios: tuple[int, ...]


def fit_ratio_model(
    documents: DataFrame,
    trusted_ids: DataFrame,
    bucket_bits: int = 16,
    max_trusted: int = 100_000,
) -> RatioModel:
    """Fit the model from n-gram counts over all ``documents`` and those whose ``doc_id`` is in ``trusted_ids``.

    At most ``max_trusted`` ids are sampled by hash, and only that sample is broadcast. One value per
    bucket is collected to the driver. Null and duplicate ids in ``trusted_ids`` are ignored. If there is
    no trusted text, every ratio is 1.
    """
    n_buckets = 2**bucket_bits
    distinct_ids = trusted_ids.select("doc_id").dropna().distinct()
    sample = (
        distinct_ids.orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_trusted)
        .withColumn("trusted", F.lit(True))
    )
    labeled = documents.select("doc_id", "text").join(
        F.broadcast(sample), "doc_id", "left"
    )
    tokenized = labeled.selectExpr("trusted", f"{extract_words('text')} AS words")
    # With a non-outer explode, the optimizer would split each text two more times to filter out empty arrays.
    words = tokenized.selectExpr("*", "posexplode_outer(words) AS (place, word)").where(
        "word IS NOT NULL"
    )
    hash_exprs = [
        "hash(word)",
        "shiftleft(hash(word), 1) ^ hash(nvl(get(words, place + 1), ''))",
        _SUFFIX_HASH_EXPR,
    ]
    ngrams = words.selectExpr(
        "trusted", f"explode(array({', '.join(hash_exprs)})) AS hashed"
    )
    ngrams = ngrams.selectExpr("trusted", f"hashed & {n_buckets - 1} AS bucket")
    counts, (n_raw, n_trusted) = materialize_measured(
        ngrams.groupBy("bucket").agg(
            F.expr("count(*) AS raw"), F.expr("count(trusted) AS trusted")
        ),
        "struct(nvl(sum(raw), 0), nvl(sum(trusted), 0))",
    )
    expected = F.col("raw") * (n_trusted / max(n_raw, 1))
    ratio = _RAW_SHARE + (1 - _RAW_SHARE) * (F.col("trusted") + _PSEUDO_COUNT) / (
        expected + _PSEUDO_COUNT
    )
    log_ratios = dict(
        counts.select(
            "bucket", F.round(_FIXED_POINT_SCALE * F.ln(ratio)).cast("int")
        ).collect()
    )
    return RatioModel(tuple(log_ratios.get(bucket, 0) for bucket in range(n_buckets)))


def score_quality(
    documents: DataFrame, model: RatioModel, min_log_ratio: float = -0.5
) -> DataFrame:
    """Add quality metrics for ``text`` and a keep flag to every row, without a shuffle.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (matches of :data:`SYMBOL_PATTERN`);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once in the text;
    - ``log_ratio``: the mean over the text's unigrams, bigrams and word suffixes;
    - ``base_failed``: fewer than ten words, or more than 20% of them in repeated 5-grams;
    - ``kept``: the base rules pass and ``log_ratio`` is greater than or equal to ``min_log_ratio``.

    A null or empty text gets 0 for all metrics and fails. Texts are never truncated. Each input row
    produces one output row, even if its id is null or duplicated, and empty input returns no rows. Other
    columns are preserved unless an output column has the same name.
    """
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": f"regexp_count(nvl(text, ''), '{SYMBOL_PATTERN}')",
        "n_dup_lines": let(
            "size(lines) - size(array_distinct(lines))",
            lines=rf"filter(split(nvl(text, ''), '\n'), line -> line RLIKE r'[^{WHITESPACE_CHARS}]')",
        ),
        "n_repeat_words": _repeated_word_count_sql(),
    }
    fields = [
        *(f"bigint({expr}) AS {name}" for name, expr in count_exprs.items()),
        f"{_log_ratio_sql(model)} AS log_ratio",
    ]
    # Use a generator expression so the metrics are computed once, even if a later filter references several.
    metrics_sql = let(
        f"array(struct({', '.join(fields)}))",
        words=extract_words("text"),
        singles="transform(words, word -> hash(word))",
        pairs=_combine_ngram_hashes("singles", "array_append(singles, hash(''))", 1, 1),
    )
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words AS base_failed"
    scored = documents.drop(
        *count_exprs, "log_ratio", "base_failed", "kept"
    ).selectExpr("*", f"inline({metrics_sql})")
    passes_filter = ~F.col("base_failed") & (F.col("log_ratio") >= min_log_ratio)
    return scored.selectExpr("*", base_failed).withColumn("kept", passes_filter)


def _combine_ngram_hashes(
    head_hashes: str, tail_hashes: str, head_words: int, tail_words: int
) -> str:
    """Build SQL that combines adjacent n-gram hashes into hashes of ``head_words + tail_words`` words."""
    shifted_tails = f"slice({tail_hashes}, {head_words + 1}, size(words))"
    return f"zip_with({head_hashes}, {shifted_tails}, (head, tail) -> shiftleft(head, {tail_words}) ^ tail)"


def _log_ratio_sql(model: RatioModel) -> str:
    """Build SQL for the mean n-gram log ratio of ``words``, reusing the hashes in ``singles`` and ``pairs``."""
    features = (
        ("singles", "hashed", "hashed"),
        ("pairs", "hashed", "hashed"),
        ("words", "word", _SUFFIX_HASH_EXPR),
    )
    sum_sql = " + ".join(
        f"aggregate({array_name}, 0L, (total, {lambda_var}) -> total + ratios[{hash_expr} & {len(model.log_ratios) - 1}])"
        for array_name, lambda_var, hash_expr in features
    )
    # The optimizer constant-folds this into a single array literal.
    lookup_table = (
        f"CAST(split('{','.join(map(str, model.log_ratios))}', ',') AS array<bigint>)"
    )
    return f"{let(sum_sql, ratios=lookup_table)} / ({len(features) * _FIXED_POINT_SCALE}D * greatest(size(words), 1))"


def _repeated_word_count_sql() -> str:
    """Build SQL that counts the ``words`` covered by repeated 5-grams.

    Most texts have no duplicate 5-gram hashes and short-circuit. For the rest, sorting the hashes finds
    candidates, and sorting the candidates by their words rules out hash collisions.
    """
    duplicate_hash_indices = "filter(sequence(1, size(keys) - 1), i -> shiftright(keys[i] ^ keys[i - 1], 32) = 0)"
    is_duplicate = "(this, i) -> this.gram IN (get(suspects, i - 1).gram, get(suspects, i + 1).gram)"
    newly_covered = (
        "transform(repeats, (start, i) -> least(start - get(repeats, i - 1), 5))"
    )
    covered_count = let(
        f"aggregate({newly_covered}, 0, (total, n) -> total + n)",
        keys="sort_array(transform(windows, (hashed, i) -> shiftleft(bigint(hashed), 32) | i))",
        twins=f"array_distinct(flatten(transform({duplicate_hash_indices}, i -> slice(keys, i, 2))))",
        starts=f"transform(twins, key -> int(key & {2**32 - 1}) + 1)",
        suspects="sort_array(transform(starts, i -> struct(array_join(slice(words, i, 5), ' ') AS gram, i AS start)))",
        repeats=f"sort_array(filter(suspects, {is_duplicate}).start)",
    )
    repeat_count = let(
        f"IF(size(array_distinct(windows)) = size(windows), 0, {covered_count})",
        windows=f"slice({_combine_ngram_hashes(_combine_ngram_hashes('pairs', 'pairs', 2, 2), 'singles', 4, 1)}, 1, size(words) - 4)",
    )
    return f"IF(size(words) <= 5, 0, {repeat_count})"
