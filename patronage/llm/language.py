"""Identify languages with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash functions
and are interleaved, with one bit per language in every slot. The bitwise AND of an n-gram's slots is
therefore a bitmask of all languages that contain it. A text's hits are counted per language, the
expected false positives are subtracted, and the language with the highest count is predicted.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.batches import (
    to_byte_buffer,
    map_batches,
    map_texts,
    select_unique_columns,
    offsets_to_segment_ids,
    segment_sums,
    slice_text_batches,
)
from patronage.llm.chunks import SPLIT_AT_WORD_ENDS, split_chunks
from patronage.llm.words import HASH_MULTIPLIERS, mix64
from patronage.plans.lineage import materialize

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 4
N_HASHES = 3

# Languages with the same script share short n-grams, so only n-grams at least this long separate known from unknown languages.
INFORMATIVE_NGRAM_LENGTH = 3

# An n-gram is added to a language's filter if its frequency there is at least this fraction of its maximum in any language.
MIN_RELATIVE_RATE = 0.25

# Its frequency must also be at least SLOTS_PER_NGRAM / n_slots, which bounds a filter's load factor for any corpus.
SLOTS_PER_NGRAM = 10


class LanguageFilters(NamedTuple):
    """Bit-sliced Bloom filters. Bit ``i`` of each ``slots`` row belongs to ``languages[i]``, ordered by most training text."""

    languages: list[str]
    slots: np.ndarray
    false_positive_rates: np.ndarray


def fit_language_filters(
    examples: DataFrame, slot_bits: int = 20, max_languages: int = 256
) -> LanguageFilters:
    """Build the filters from the n-gram counts of all ``text, lang`` rows.

    Rows with a null in either column are ignored, and duplicate rows are counted each time. The filters use
    ``2 ** slot_bits`` bits per language. More than ``max_languages`` languages raises ``ValueError``, which
    bounds the data collected to the driver and broadcast: 32 MB with the defaults.
    """
    if not 6 <= slot_bits <= 64 // N_HASHES:
        raise ValueError(f"slot_bits must be from 6 to {64 // N_HASHES}.")
    labelled = examples.selectExpr("text", "string(lang) AS lang").dropna()
    partial_counts = map_batches(
        labelled, _count_ngrams, "lang string, gram bigint, n bigint"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "gram").agg(F.expr("sum(n) AS n"))
    )
    totals = (
        counts.groupBy("lang")
        .agg(F.expr("sum(n) AS total"))
        .orderBy(F.desc("total"), "lang")
    )
    totals = totals.limit(max_languages + 1).toArrow()
    if len(totals) > max_languages:
        raise ValueError(f"The examples have more than {max_languages} languages.")

    language_index = examples.sparkSession.createDataFrame(
        totals.append_column("bit", pa.array(np.arange(len(totals))))
    )
    rates = counts.join(F.broadcast(language_index), "lang").selectExpr(
        "bit", "gram", "n / total AS rate"
    )
    frequent = rates.where(F.col("rate") >= SLOTS_PER_NGRAM / 2**slot_bits)
    with_max_rate = frequent.selectExpr(
        "*", "max(rate) OVER (PARTITION BY gram) AS highest"
    )
    characteristic = with_max_rate.where(f"rate >= {MIN_RELATIVE_RATE} * highest")
    slot_exprs = ", ".join(
        f"shiftrightunsigned(gram, {i * slot_bits}) & {2**slot_bits - 1}"
        for i in range(N_HASHES)
    )
    occupied_slots = characteristic.selectExpr(
        "bit", f"explode(array({slot_exprs})) AS slot"
    )
    bitmap_words = occupied_slots.groupBy("bit", F.expr("slot DIV 64 AS word")).agg(
        F.expr("bit_or(shiftleft(1L, int(slot % 64)))")
    )
    columns = (column.to_numpy() for column in bitmap_words.toArrow().columns)
    return _build_bit_sliced_filters(totals["lang"].to_pylist(), *columns, 2**slot_bits)


def identify_languages(
    documents: DataFrame, filters: LanguageFilters, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Predict each document's language, returning the ``keep`` columns and ``lang_pred, score, known_share``.

    ``score`` is the fraction of the text's n-grams found in the predicted language. ``known_share`` indicates
    whether the text is in any trained language: it is the fraction of its longer n-grams found in its top two
    languages, with each word scored against the better match of the two.

    Only ``text`` is used, and it is never truncated. Ties go to the language with more training text. Text that
    is null or has no letters is labelled ``und`` with scores of 0, as is all text if the filters have no languages.
    Each input row produces one output row, even if its id is null or duplicated, and empty input returns no rows.
    Columns not in ``keep`` are dropped.
    """
    broadcast_filters = documents.sparkSession.sparkContext.broadcast(tuple(filters))

    def predict(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        return _predict(LanguageFilters(*broadcast_filters.value), batch["text"])

    schema = "lang_pred string, score double, known_share double"
    return map_texts(
        select_unique_columns(documents, "text", *keep), predict, schema, keep
    )


def calibrate_min_known_share(
    held_out: DataFrame,
    filters: LanguageFilters,
    max_reject_rate: float = 0.005,
    margin: float = 0.2,
) -> float:
    """Calibrate the ``known_share`` threshold for unknown languages on held-out ``text, lang`` rows.

    At most a fraction ``max_reject_rate`` of the labelled texts with letters falls below the threshold. It also
    stays at least a fraction ``margin`` below their median, so a clean corpus loses no rows. Returns 0 if there
    are no such texts.
    """
    predictions = identify_languages(
        held_out.where("lang IS NOT NULL"), filters, keep=()
    )
    bins = (
        predictions.where(F.col("lang_pred") != UNDETERMINED)
        .groupBy(F.floor(F.col("known_share") * 1000))
        .count()
    )
    bins, counts = np.array(sorted(bins.collect()) or [(0, 1)]).T
    lower_quantile, median = bins[
        np.searchsorted(
            counts.cumsum(), counts.sum() * np.array([max_reject_rate, 0.5]), "right"
        )
    ]
    return float(min(lower_quantile, (1 - margin) * median)) / 1000


def _hash_ngrams(chunks: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the chunks' n-gram hashes and their per-chunk offsets.

    An n-gram lies within a lowercased run of letters and may include the word boundary on either side.
    """
    data, offsets = to_byte_buffer(chunks)
    delimited = (
        np.insert(np.maximum(data, 1), offsets, 0)
        .tobytes()
        .decode(errors="replace")
        .lower()
    )
    code_points = np.frombuffer(
        f"{delimited}{' ' * MAX_NGRAM_LENGTH}".encode("utf-32-le"), "<u4"
    )
    boundaries = np.flatnonzero(code_points == 0)
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    n = len(delimited)
    code_points = np.where(is_letter, code_points, 1)
    hashes = np.zeros(n, np.uint64)
    is_interior_alpha = np.ones(n, bool)
    for last_idx in range(MAX_NGRAM_LENGTH):
        hashes += code_points[last_idx : n + last_idx]
        hashes *= np.uint64(HASH_MULTIPLIERS[0])
        if last_idx >= 2:
            is_interior_alpha &= is_letter[last_idx - 1 : n + last_idx - 1]
        starts = np.flatnonzero(
            is_interior_alpha
            if last_idx >= 2
            else is_letter[:n] | is_letter[last_idx : n + last_idx]
        )
        yield mix64(hashes[starts]), np.searchsorted(starts, boundaries)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            for texts in slice_text_batches(
                [batch.filter(pc.equal(batch["lang"], language))]
            ):
                chunks = split_chunks(texts["text"], SPLIT_AT_WORD_ENDS)
                chunk_counts = np.bincount(chunks.codes)
                for hashes, offsets in _hash_ngrams(chunks.distinct):
                    encoded = pa.array(hashes.view(np.int64)).dictionary_encode()
                    counts = np.bincount(
                        encoded.indices.to_numpy(),
                        chunk_counts.repeat(np.diff(offsets)),
                    ).astype(np.int64)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(counts)),
                            "gram": encoded.dictionary,
                            "n": counts,
                        }
                    )


def _build_bit_sliced_filters(
    languages: list[str],
    language_idx: np.ndarray,
    word_idx: np.ndarray,
    bitmap_words: np.ndarray,
    n_slots: int,
) -> LanguageFilters:
    """Transpose the per-language filters, given as 64-bit ``bitmap_words``, into one bit per language in every slot."""
    filters = np.zeros((len(languages), n_slots // 64), "<i8")
    filters[language_idx, word_idx] = bitmap_words
    slots = np.zeros((n_slots, -(-len(languages) // 8)), np.uint8)
    for bit, filter_bytes in enumerate(filters.view(np.uint8)):
        slots[:, bit // 8] |= np.unpackbits(filter_bytes, bitorder="little") << (
            bit % 8
        )
    load_factors = np.bitwise_count(filters.view(np.uint64)).sum(axis=1) / n_slots
    return LanguageFilters(languages, slots, load_factors**N_HASHES)


def _predict(
    filters: LanguageFilters, texts: pa.Array
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    chunks = split_chunks(texts, SPLIT_AT_WORD_ENDS)
    masks_by_length = [
        (_lookup_language_masks(filters.slots, hashes), offsets)
        for hashes, offsets in _hash_ngrams(chunks.distinct)
    ]

    def sum_per_text(chunk_values: np.ndarray) -> np.ndarray:
        return segment_sums(chunk_values[chunks.codes], chunks.first)

    sizes = [np.diff(offsets) for _, offsets in masks_by_length]
    n_grams = sum_per_text(sum(sizes))
    n_informative = sum(sizes[INFORMATIVE_NGRAM_LENGTH - 1 :])
    # Row 0 represents UNDETERMINED and is selected only if there are no n-grams or no languages.
    counts = np.full((len(filters.languages) + 1, len(texts)), -np.inf)
    informative_hits = np.zeros((len(counts), len(chunks.distinct)), np.float32)
    for bit, fp_rate in enumerate(filters.false_positive_rates):
        hits = [
            segment_sums((masks[:, bit // 8] >> (bit % 8)) & 1, offsets)
            for masks, offsets in masks_by_length
        ]
        counts[bit + 1] = np.where(
            n_grams > 0,
            (sum_per_text(sum(hits)) - fp_rate * n_grams) / (1 - fp_rate),
            -np.inf,
        )
        informative_hits[bit + 1] = (
            sum(hits[INFORMATIVE_NGRAM_LENGTH - 1 :]) - fp_rate * n_informative
        ) / (1 - fp_rate)

    top_two = np.argsort(-counts, axis=0, kind="stable")[:2]
    text_idx = offsets_to_segment_ids(chunks.first)
    known_hits = np.bincount(
        text_idx,
        informative_hits[top_two[:, text_idx], chunks.codes].max(axis=0),
        len(texts),
    )
    scores = counts.max(axis=0) / n_grams.clip(1), known_hits / sum_per_text(
        n_informative
    ).clip(1)
    return pa.array([UNDETERMINED, *filters.languages]).take(top_two[0]), *(
        score.clip(0, 1) for score in scores
    )


def _lookup_language_masks(slots: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return, for each n-gram, a bitmask of the languages whose filter has all of its slots set."""
    slot_bits = len(slots).bit_length() - 1
    masks = np.full((len(hashes), slots.shape[1]), 0xFF, np.uint8)
    for i in range(N_HASHES):
        masks &= slots.take(
            ((hashes >> (i * slot_bits)) & (len(slots) - 1)).view(np.int64), axis=0
        )
    return masks
