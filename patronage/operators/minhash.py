"""MinHash signatures (Broder, 1997) and banded locality-sensitive hashing (LSH) over set memberships."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.dictionary import (
    decode_ids,
    build_dictionary,
    encode_with_surrogate_keys,
    with_codes,
)
from patronage.operators.jaccard import deduplicate_sets, with_jaccard, similar_sets
from patronage.operators.overlap import CROWDED
from patronage.plans.joins import (
    lookup_join,
    semi_join,
    pairs_within_group,
    salted_repartition,
    spread_join,
)
from patronage.plans.lineage import materialize, materialize_measured, union_all
from patronage.session import get_shuffle_partitions

BANDS = 59
BAND_WIDTH = 2

# Multipliers of the affine hash family, in signature order: 119 odd numbers.
AFFINE_MULTIPLIERS = (
    *(1, 3, 9, 11, 13, 17, 19),
    *(odd for odd in range(27, 254, 2) if odd not in (35, 45, 49, 55, 75, 89)),
    *(269, 279, 289, 299),
)

# Sets larger than this are sharded across tasks, and their partial min-hashes are then merged.
_ELEMENTS_PER_SHARD = 100_000

# Target band rows per task (small enough to sort in memory), and the maximum bucket size to collect into an array.
_BANDS_PER_TASK = 1_000_000
_LISTED_SETS = 10_000

# Target rows per task when counting candidate partners; each row is one partner or one bitmap word.
_PARTNER_ROWS_PER_TASK = 250_000

_BUCKET_KEY = ["band", "bucket"]


def minhash_signatures(
    members: DataFrame, length: int = BANDS * BAND_WIDTH
) -> DataFrame:
    """Return ``set_id, signature`` using seeded 64-bit hashes; signatures are comparable across runs."""
    hashed = members.selectExpr("set_id", "xxhash64(element) AS code")
    return _compute_min_hashes(
        hashed, (f"xxhash64({seed}, code)" for seed in range(length))
    )


def affine_signatures(
    members: DataFrame, multipliers: Sequence[int] = AFFINE_MULTIPLIERS
) -> DataFrame:
    """Return ``set_id, signature`` using ``(a * x + 1) mod N``, where ``x`` indexes the ``N`` elements in id order.

    These signatures are reproducible in any SQL engine. They are less random than
    :func:`minhash_signatures` and change whenever an element is added.
    """
    dictionary = build_dictionary(members, "element")
    modulus = max(dictionary.count(), 1)
    encoded = materialize(
        with_codes(members, dictionary, "element", "code").drop("element")
    )
    return _compute_min_hashes(
        encoded,
        (f"({multiplier} * code + 1) % {modulus}" for multiplier in multipliers),
    )


def lsh_bands(signatures: DataFrame, width: int = BAND_WIDTH) -> DataFrame:
    """Explode each ``signature`` into ``band, bucket`` rows of consecutive slices, dropping any remainder."""
    exploded = signatures.where(f"size(signature) >= {width}").withColumn(
        "band", F.expr(f"explode(sequence(0, int(size(signature) div {width}) - 1))")
    )
    return exploded.withColumn(
        "bucket", F.expr(f"slice(signature, band * {width} + 1, {width})")
    ).drop("signature")


def shared_buckets(bands: DataFrame) -> DataFrame:
    """Return ``band, bucket, set_ids`` for buckets with multiple sets; for export, as a bucket must fit in one row."""
    return _collect_buckets(bands, bands.count())


def lsh_candidates(bands: DataFrame) -> DataFrame:
    """Return ``a, b, n_bands`` for the set pairs ``a < b`` that match on at least one full band."""
    non_hot_buckets, hot_rows = _split_hot_buckets(bands, CROWDED)
    pairs = union_all(
        [
            _expand_bucket_pairs(non_hot_buckets).where("a < b"),
            pairs_within_group(hot_rows, _BUCKET_KEY, "set_id").drop("band"),
        ]
    )
    return pairs.groupBy("a", "b").agg(F.expr("int(count(*)) AS n_bands"))


def similar_items(
    members: DataFrame,
    threshold: float = 0.5,
    bands: int = BANDS,
    width: int = BAND_WIDTH,
    crowded: int = CROWDED,
) -> DataFrame:
    """Return ``a, b, similarity`` for the LSH candidates whose exact similarity is at least ``threshold``.

    A pair with similarity ``s`` is missed with probability ``(1 - s ** width) ** bands``, which by
    default is 4 in 100 million at 0.5. Hot buckets (more than ``crowded`` sets) are not expanded into pairs:
    their sets go through the exact similarity join instead, keeping the pairs that match on a band.
    """
    members, id_dictionary = encode_with_surrogate_keys(
        members.select("set_id", "element"), "set_id"
    )
    members = materialize(members)
    signatures = minhash_signatures(members, bands * width)
    members = materialize(encode_with_surrogate_keys(members, "element")[0])
    # Candidates are verified afterwards, so it is safe to collapse each band into a single hash.
    non_hot_buckets, hot_rows = _split_hot_buckets(
        lsh_bands(signatures, width).withColumn("bucket", F.xxhash64("bucket")), crowded
    )
    candidates = materialize(
        _expand_bucket_pairs(non_hot_buckets).where("a < b").select("a", "b").distinct()
    )
    verified = [
        with_jaccard(candidates, members).where(F.col("similarity") >= threshold)
    ]
    if not hot_rows.isEmpty():
        similar = similar_sets(
            materialize(semi_join(members, hot_rows, "set_id")), threshold
        )
        verified.append(
            _with_signature_matches(similar, signatures).where(
                _band_match_expr(str(width))
            )
        )
    pairs = union_all(
        pairs.select("a", "b", "similarity") for pairs in verified
    ).distinct()
    decoded = decode_ids(
        decode_ids(pairs, id_dictionary, "a", "id_a"), id_dictionary, "b", "id_b"
    )
    return decoded.selectExpr(
        "least(id_a, id_b) AS a", "greatest(id_a, id_b) AS b", "similarity"
    )


def estimate_jaccard(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """Add ``estimate``, the fraction of matching signature positions, to the pairs ``a, b`` that have signatures."""
    estimate = "size(array_remove(agrees, false)) / size(agrees) AS estimate"
    return _with_signature_matches(pairs, signatures).selectExpr(
        *pairs.columns, estimate
    )


def compare_band_widths(
    members: DataFrame, widths: Sequence[int], threshold: float = 0.5
) -> DataFrame:
    """Return candidate, similar-pair and true-positive counts and recall per ``band_width``, using affine signatures.

    Candidates are counted without being enumerated. Identical sets are deduplicated and weighted by their count.
    """
    members = materialize(encode_with_surrogate_keys(members, "set_id")[0])
    copies, unique_sets = deduplicate_sets(
        materialize(encode_with_surrogate_keys(members, "element")[0])
    )
    signatures = affine_signatures(members)

    weights = copies.where("set_id = original").select("set_id", "n_copies")
    non_identical = similar_sets(unique_sets, threshold)
    non_identical = non_identical.join(weights.toDF("a", "n_a"), "a").join(
        weights.toDF("b", "n_b"), "b"
    )
    identical = weights.where("n_copies > 1").selectExpr(
        "set_id", "set_id", "n_copies * (n_copies - 1) div 2"
    )
    similar = _with_signature_matches(
        non_identical.selectExpr("a", "b", "n_a * n_b AS n_similar").union(identical),
        signatures,
    )

    explode_widths = f"explode(array({', '.join(map(str, widths))})) AS band_width"
    has_band_match = _band_match_expr("band_width")
    parts = [
        members.sparkSession.sql(
            f"SELECT {explode_widths}, 0L AS n_partners, 0L AS n_similar, 0L AS n_found"
        ),
        _count_candidate_partners(signatures, weights, widths),
        similar.selectExpr("*", explode_widths).withColumn(
            "n_found", F.expr(f"if({has_band_match}, n_similar, 0)")
        ),
    ]
    return (
        union_all(parts, pad=True)
        .groupBy("band_width")
        .agg(
            F.expr("sum(n_partners) div 2 AS n_candidates"),
            F.expr("sum(n_similar) AS n_similar"),
            F.expr("sum(n_found) AS n_found"),
            F.expr("try_divide(sum(n_found), sum(n_similar)) AS recall"),
        )
    )


def _compute_min_hashes(encoded: DataFrame, hash_exprs: Iterable[str]) -> DataFrame:
    """Aggregate each set's min-hashes, repartitioning first as partial signatures are far wider than input rows."""
    min_exprs = ", ".join(f"min({hash_expr})" for hash_expr in hash_exprs)
    repartitioned = salted_repartition(encoded, ["set_id"], _ELEMENTS_PER_SHARD)
    return materialize(
        repartitioned.groupBy("set_id").agg(F.expr(f"array({min_exprs}) AS signature"))
    )


def _collect_buckets(bands: DataFrame, n_rows: int) -> DataFrame:
    """Return ``band, bucket, set_ids`` for buckets with multiple sets, using one shuffle of at most ``n_rows`` rows."""
    n_partitions = max(
        math.ceil(n_rows / _BANDS_PER_TASK),
        bands.sparkSession.sparkContext.defaultParallelism,
    )
    # The aggregation sorts its input, and a leading hash key sorts far faster than arrays do.
    buckets = bands.repartition(n_partitions, *_BUCKET_KEY).groupBy(
        F.xxhash64(*_BUCKET_KEY), *_BUCKET_KEY
    )
    collected = buckets.agg(F.expr("sort_array(collect_list(set_id)) AS set_ids"))
    return collected.where("size(set_ids) > 1").select(*_BUCKET_KEY, "set_ids")


def _split_hot_buckets(bands: DataFrame, crowded: int) -> tuple[DataFrame, DataFrame]:
    """Return the collected buckets of up to ``crowded`` sets, and ``band, bucket, set_id`` rows for all larger ones.

    Buckets too large for :func:`_collect_buckets` are split off first. To find them, exact sizes are computed
    only within coarse hash cells that have a high row count.
    """
    n_rows = bands.count()
    limit = max(crowded, _LISTED_SETS)
    with_cell = bands.withColumn(
        "cell", F.pmod(F.xxhash64(*_BUCKET_KEY), F.lit(2 * n_rows // limit + 1))
    )
    hot_cells, n_hot_cells = materialize_measured(
        with_cell.groupBy("cell").count().where(f"count > {limit}")
    )
    hot_parts = []
    if n_hot_cells:
        bucket_sizes = (
            with_cell.join(hot_cells, "cell", "left_semi").groupBy(_BUCKET_KEY).count()
        )
        oversized = materialize(bucket_sizes.where(f"count > {limit}"))
        hot_parts.append(
            bands.join(oversized, _BUCKET_KEY, "left_semi").select(
                *_BUCKET_KEY, "set_id"
            )
        )
        bands = bands.join(oversized, _BUCKET_KEY, "left_anti")
    collected = materialize(_collect_buckets(bands, n_rows))
    hot_parts.append(
        collected.where(f"size(set_ids) > {crowded}").selectExpr(
            *_BUCKET_KEY, "explode(set_ids) AS set_id"
        )
    )
    return collected.where(f"size(set_ids) <= {crowded}"), materialize(
        union_all(hot_parts)
    )


def _expand_bucket_pairs(
    buckets: DataFrame, n_partitions: int | None = None
) -> DataFrame:
    """Return ``bucket, a, b`` for all ordered pairs of sets in each collected bucket, including self-pairs.

    If ``n_partitions`` is given, the result is partitioned by ``a``. Only the arrays are shuffled, not the pairs.
    """
    exploded = buckets.selectExpr("*", "explode(set_ids) AS a")
    if n_partitions:
        exploded = exploded.repartition(n_partitions, "a")
    return exploded.selectExpr("bucket", "a", "explode(set_ids) AS b")


def _with_signature_matches(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    joined = lookup_join(
        lookup_join(pairs, signatures.toDF("a", "of_a"), "a"),
        signatures.toDF("b", "of_b"),
        "b",
    )
    return joined.selectExpr(
        *pairs.columns, "zip_with(of_a, of_b, (x, y) -> x = y) AS agrees"
    )


def _band_match_expr(width: str) -> str:
    return f"""exists(sequence(1, size(agrees) - {width} + 1, {width}),
                      start -> NOT array_contains(slice(agrees, start, {width}), false))"""


def _count_candidate_partners(
    signatures: DataFrame, weights: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return ``band_width, n_partners`` rows that sum to twice the number of candidate pairs.

    Buckets are encoded as bitmaps over the numeric set ids, and a set's partners are the bitwise OR of its buckets.
    Partners found only in hot buckets are counted for the deduplicated sets in ``weights``, scaled by ``n_copies``.
    """
    non_hot_buckets, hot_rows = _split_hot_buckets(
        union_all(lsh_bands(signatures, width) for width in widths), CROWDED
    )
    bitmaps = hot_rows.groupBy(*_BUCKET_KEY, F.expr("set_id div 64").alias("word"))
    bitmaps = materialize(
        bitmaps.agg(F.expr("bit_or(shiftleft(1L, set_id % 64)) AS bits"))
    )
    weighted_hot_rows = materialize(hot_rows.join(weights, "set_id"))
    n_rows = _count_partner_rows(non_hot_buckets, weighted_hot_rows, bitmaps)
    n_partitions = max(
        math.ceil(n_rows / _PARTNER_ROWS_PER_TASK),
        get_shuffle_partitions(signatures.sparkSession),
    )

    # A set's buckets are spread across tasks, so map-side aggregation would buffer most rows and eliminate few.
    # Both sides are co-partitioned, so their union can be grouped without another shuffle.
    non_hot_partners = _expand_bucket_pairs(
        non_hot_buckets.withColumn("bucket", F.size("bucket")), n_partitions
    ).toDF("band_width", "set_id", "partner")
    hot_partners = (
        spread_join(weighted_hot_rows, bitmaps, _BUCKET_KEY)
        .withColumn("band_width", F.size("bucket"))
        .drop(*_BUCKET_KEY)
    )
    partners = union_all(
        [
            non_hot_partners.where("set_id <> partner"),
            hot_partners.repartition(n_partitions, "set_id"),
        ],
        pad=True,
    )
    bitmap_words = partners.groupBy(
        "band_width", "set_id", F.expr("nvl(word, partner div 64)").alias("word")
    ).agg(
        F.expr("nvl(bit_or(shiftleft(1L, partner % 64)), 0) AS quiet_bits"),
        F.expr("bit_or(bits) AS crowd_bits"),
        F.expr("max(n_copies) AS n_copies"),
    )
    self_bit = "if(word = set_id div 64, shiftleft(1L, set_id % 64), 0)"
    hot_only_count = (
        f"nvl(n_copies * bit_count(crowd_bits & ~quiet_bits & ~{self_bit}), 0)"
    )
    return bitmap_words.selectExpr(
        "band_width", f"bit_count(quiet_bits) + {hot_only_count} AS n_partners"
    )


def _count_partner_rows(
    non_hot_buckets: DataFrame, weighted_hot_rows: DataFrame, bitmaps: DataFrame
) -> int:
    """Count the ordered pairs in ``non_hot_buckets`` plus the bitmap words that join to ``weighted_hot_rows``."""
    pair_counts = non_hot_buckets.selectExpr("size(set_ids) * (size(set_ids) - 1) AS n")
    sizes = (
        weighted_hot_rows.groupBy(_BUCKET_KEY)
        .count()
        .join(
            bitmaps.groupBy(_BUCKET_KEY).agg(F.expr("count(*) AS n_words")), _BUCKET_KEY
        )
    )
    return (
        pair_counts.union(sizes.selectExpr("count * n_words"))
        .selectExpr("nvl(sum(n), 0)")
        .first()[0]
    )
