import random
import zlib
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from patronage.llm import best_fit
from patronage.llm.best_fit import pack_items, pack_whole_documents
from patronage.llm.chunks import get_tokenizer_path
from patronage.llm.packing import assemble_sequences
from patronage.llm.queries import best_fit_pieces
from patronage.llm.swaps import best_fit_decreasing, improve_packing
from tests.brute_force import group_by_key
from tests.llm.support import TEXTS_SCHEMA, random_words, add_conflicting_columns
from tests.support import assert_rows_equal, create_df


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path("byte_bpe_50k.json")


def check_bin_fills(placements, capacity) -> list[int]:
    """Assert that ``bin, offset, length`` rows are contiguous and within capacity, and return each bin's fill."""
    fills = Counter()
    for bin_id, offset, length in sorted(placements):
        assert offset == fills[bin_id]
        fills[bin_id] += length
    assert max(fills.values()) <= capacity
    return list(fills.values())


def make_triplet_lengths(n_bins: int) -> list[int]:
    """Generate lengths in triplets that each sum to 1000, a hard case for plain best-fit packing."""
    rng, lengths = random.Random(0), []
    for _ in range(n_bins):
        first = rng.randint(380, 490)
        second = rng.randint(250, (1000 - first) // 2)
        lengths += [first, second, 1000 - first - second]
    return sorted(lengths)


def test_splits_only_long_documents_and_packs_pieces_densely(
    spark, corpus_dir, corpus_texts, path
):
    tokenizer = Tokenizer.from_file(str(path))
    expected = []
    for doc_id, text in corpus_texts.items():
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece_index, end in enumerate(range(len(ids), 0, -1024)[::-1]):
            start = max(end - 1024, 0)
            expected.append(
                (doc_id, piece_index, start, end - start, zlib.crc32(ids[start:end]))
            )
    pieces = best_fit_pieces(spark, corpus_dir).collect()
    assert_rows_equal([piece[:5] for piece in pieces], expected)
    fills = check_bin_fills(
        [(piece.sequence_id, piece.offset, piece.length) for piece in pieces], 1024
    )
    assert len(fills) <= len(
        best_fit_decreasing((piece.length for piece in pieces), 1024)
    )
    assert sum(fills) > 0.98 * 1024 * len(fills)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 30), max_size=25), st.booleans())
def test_improve_packing_reaches_local_optimum_of_squared_fill(lengths, from_best_fit):
    initial_bins = (
        best_fit_decreasing(lengths, 30)
        if from_best_fit
        else [[length] for length in lengths]
    )
    bins = improve_packing(initial_bins, 30)
    assert sorted(sum(bins, [])) == sorted(lengths) and all(
        0 < sum(bin_items) <= 30 for bin_items in bins
    )
    assert len(bins) <= len(initial_bins)
    for bin_a, bin_b in permutations(bins, 2):
        for n_outgoing in range(3):
            for delta in {
                incoming - sum(outgoing)
                for outgoing in combinations(bin_a, n_outgoing)
                for incoming in bin_b
            }:
                new_fill_a = sum(bin_a) + delta
                new_fill_b = sum(bin_b) - delta
                assert (
                    max(new_fill_a, new_fill_b) > 30
                    or new_fill_a**2 + new_fill_b**2
                    <= sum(bin_a) ** 2 + sum(bin_b) ** 2
                )


def test_swaps_use_fewer_bins_than_best_fit():
    initial_bins = best_fit_decreasing([4, 4, 3, 3, 3, 3], 10)
    assert initial_bins == [[4, 4], [3, 3, 3], [3]]
    assert improve_packing(initial_bins, 10) == [[3, 3, 4], [3, 3, 4]]


def test_additional_passes_reduce_bin_count_across_pools(spark, monkeypatch):
    monkeypatch.setattr(best_fit, "POOL_ITEMS", 100)
    lengths = make_triplet_lengths(600)
    items = create_df(spark, "item bigint, length bigint", enumerate(lengths))

    def count_bins(max_passes):
        placements = pack_items(items, len(lengths), 1000, max_passes).collect()
        assert sorted(row.item for row in placements) == list(range(len(lengths)))
        return len(
            check_bin_fills(
                [(row.bin, row.offset, lengths[row.item]) for row in placements], 1000
            )
        )

    assert (
        600
        <= count_bins(4)
        < count_bins(1)
        <= 620
        < 690
        < len(best_fit_decreasing(lengths, 1000))
    )


def test_packing_with_skewed_lengths_is_dense_and_independent_of_partitioning(
    spark, path, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(best_fit, "POOL_ITEMS", 40)
    rows = [
        (n, " ".join(random_words(n % 37, n)) if n % 3 else "the same words")
        for n in range(200)
    ]
    pieces = pack_whole_documents(
        create_df(spark, TEXTS_SCHEMA, rows), path, 2, capacity=32
    ).collect()
    fills = check_bin_fills(
        [(piece.sequence_id, piece.offset, piece.length) for piece in pieces], 32
    )
    assert len(fills) <= sum(fills) // 32 + 2
    repartitioned_pieces = pack_whole_documents(
        create_df(spark, TEXTS_SCHEMA, rows[::-1]).repartition(5), path, 2, capacity=32
    ).collect()
    sequences, repartitioned_sequences = (
        group_by_key((piece.sequence_id, piece[:4] + piece[5:]) for piece in result)
        for result in (pieces, repartitioned_pieces)
    )
    assert_rows_equal(
        map(sorted, sequences.values()), map(sorted, repartitioned_sequences.values())
    )


def test_packs_edge_case_rows_into_one_padded_sequence(spark, path):
    rows = [("x", None), ("y", ""), ("z", "a"), ("z", "a"), (None, "lost")]
    documents = add_conflicting_columns(
        create_df(spark, "doc_id string, text string", rows),
        "ids",
        "length",
        "bin",
        "item",
        "piece",
    )
    [sequence] = assemble_sequences(
        pack_whole_documents(documents, path, 70_000, capacity=6), 6, pad_id=9
    ).collect()
    [token_id] = Tokenizer.from_file(str(path)).encode("a").ids
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        70_000,
        70_000,
        token_id,
        70_000,
        9,
        9,
    ]
    assert [piece.doc_id for piece in sequence.pieces] == ["x", "y", "z"]


def test_empty_input_returns_no_pieces(spark, path):
    assert (
        pack_whole_documents(
            create_df(spark, TEXTS_SCHEMA, []), path, end_id=2
        ).collect()
        == []
    )
