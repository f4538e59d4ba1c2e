import random
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from tokenizers import Tokenizer

from patronage.llm import packing
from patronage.llm.chunks import get_tokenizer_path
from patronage.llm.packing import (
    TreeBranch,
    RoundRobin,
    assemble_sequences,
    pack_documents,
)
from patronage.llm.queries import packed_pieces
from tests.llm.support import random_words, add_conflicting_columns
from tests.support import assert_rows_equal, create_df

SOURCED_TEXTS_SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path("word_bpe_49k.json")


def assert_gapless(pieces, window):
    seq_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == seq_lengths[piece.sequence_id] and piece.length > 0
        seq_lengths[piece.sequence_id] += piece.length
    assert [
        seq_lengths[sequence_id] for sequence_id in range(len(seq_lengths) - 1)
    ] == [window] * (len(seq_lengths) - 1)
    assert 0 < seq_lengths[len(seq_lengths) - 1] <= window


def test_each_token_is_packed_once_and_sequences_are_full(
    spark, corpus_dir, corpus_texts, path
):
    tokenizer = Tokenizer.from_file(str(path))
    pieces = packed_pieces(spark, corpus_dir).collect()
    packed_counts = Counter()
    ids_by_doc = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in corpus_texts.items()
    }
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = np.array(ids_by_doc[piece.doc_id], "<u4")
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert_gapless(pieces, 4096)


@pytest.mark.parametrize("seed", range(20))
def test_every_round_matches_sequential_deficit_round_robin(seed):
    rng = random.Random(seed)
    queues = [
        (rng.randint(0, 300), rng.choice([1, 3, 50, 2**27]))
        for _ in range(rng.randint(1, 6))
    ]
    sizes, weights = map(list, zip(*sorted(queues, key=lambda queue: Fraction(*queue))))
    window = rng.randint(1, 40)
    remaining = list(sizes)
    expected_turns = defaultdict(list)
    deficits = [
        Fraction(sum(weights[queue:]) // 2, sum(weights[queue:]))
        for queue in range(len(sizes))
    ]
    for _ in range(-(-sum(sizes) // window)):
        capacity = window
        for queue, weight in enumerate(weights):
            deficits[queue] += Fraction(capacity * weight, sum(weights[queue:]))
            served = min(int(deficits[queue]), remaining[queue])
            expected_turns[queue].append(
                (sizes[queue] - remaining[queue], served, window - capacity)
            )
            deficits[queue], remaining[queue], capacity = (
                deficits[queue] - served,
                remaining[queue] - served,
                capacity - served,
            )
    assert not any(remaining)
    round_robin = RoundRobin(sizes, weights, window)
    for queue, turns in expected_turns.items():
        assert list(zip(*round_robin.turns(queue, np.arange(len(turns))))) == turns
        if sizes[queue]:
            active_rounds = [
                round_index
                for round_index, (_, served, _) in enumerate(turns)
                if served
            ]
            assert (
                round_robin.rounds_serving(queue, 0, sizes[queue]).tolist()
                == active_rounds
            )


def test_deficits_stay_exact_after_trillions_of_tokens():
    round_robin = RoundRobin([10**13, 2 * 10**13], [2**30 // 3 + 1, 2**31 // 3], 4096)
    first, second = (
        round_robin.turns(queue, np.array([7 * 10**9])) for queue in (0, 1)
    )
    assert first.served_before[0] == round(
        7 * 10**9 * 4096 * Fraction(round_robin.weights[0], 2**30)
    )
    assert first.served[0] + second.served[0] == 4096


def test_sequences_follow_source_weights_across_blocks_and_partitions(
    spark, path, monkeypatch
):
    monkeypatch.setattr(packing, "BLOCK_TOKENS", 400)
    rows = [
        (n, " ".join(random_words(30, n)), ("web", "books", "other", None)[n % 4])
        for n in range(80)
    ]
    options = {
        "end_id": 2,
        "window": 50,
        "weights": {"web": 0.75, "books": 0.25, "absent": 0},
    }
    pieces = pack_documents(
        create_df(spark, SOURCED_TEXTS_SCHEMA, rows), path, **options
    ).collect()
    assert_gapless(pieces, 50)

    web_tokens = Counter()
    for piece in pieces:
        web_tokens[piece.sequence_id] += piece.length * (piece.source == "web")
    web_cumsum_before_exhaustion = np.cumsum(
        [web_tokens[sequence_id] for sequence_id in range(web_tokens.total() // 38)]
    )
    assert len(web_cumsum_before_exhaustion) > 20
    assert (
        np.abs(
            web_cumsum_before_exhaustion
            - 37.5 * np.arange(1, len(web_cumsum_before_exhaustion) + 1)
        ).max()
        <= 1
    )
    assert min(
        piece.sequence_id for piece in pieces if piece.source in ("other", None)
    ) >= len(web_cumsum_before_exhaustion)
    assert_rows_equal(
        pack_documents(
            create_df(spark, SOURCED_TEXTS_SCHEMA, rows[::-1]).repartition(5),
            path,
            **options,
        ),
        pieces,
    )


def test_tree_branches_stay_exact_after_trillions_of_tokens():
    first = TreeBranch(10**13 + 7, 3 * 10**13, False)
    second = TreeBranch(2 * 10**13 - 7, 3 * 10**13, True)
    n_tokens = 29 * 10**12
    positions = np.arange(n_tokens, n_tokens + 50)
    assert first.served(positions).tolist() == [
        round(Fraction(n * first.own, first.total)) for n in positions.tolist()
    ]
    branch_positions = [
        branch.places(np.arange(*branch.served(np.array([n_tokens, n_tokens + 50]))))
        for branch in (first, second)
    ]
    assert sorted(np.concatenate(branch_positions)) == positions.tolist()


@pytest.mark.parametrize("n_sources", [400, 5_000])
def test_default_weights_match_sequential_round_robin_and_preserve_source_proportions(
    spark, path, n_sources
):
    rows = [(n, "a " * (n % 37), f"s{n % n_sources}") for n in range(5_000)]
    rows += [(-n, "a " * 900, None) for n in range(1, 50)]
    documents = create_df(spark, SOURCED_TEXTS_SCHEMA, rows)
    pieces = (
        pack_documents(documents.repartition(5), path, end_id=2)
        .drop("ids")
        .toArrow()
        .to_pydict()
    )
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(text) // 2 + 1
    hashes = dict(
        documents.selectExpr("source", "xxhash64(source)").distinct().collect()
    )
    leaves = sorted(sizes, key=lambda source: (-sizes[source], hashes[source]))
    deficits = {}
    prefix_sums = (
        np.cumsum([0, *map(sizes.get, leaves)]).tolist() + [sizes.total()] * n_sources
    )

    def allocate_tokens(capacity, start, width):
        if width == 1 or not capacity:
            return [capacity] + [0] * (width - 1)
        middle = start + width // 2
        total = prefix_sums[start + width] - prefix_sums[start]
        credit = deficits.get((start, width), total // 2) + capacity * (
            prefix_sums[middle] - prefix_sums[start]
        )
        served, deficits[start, width] = divmod(credit, total)
        return allocate_tokens(served, start, width // 2) + allocate_tokens(
            capacity - served, middle, width // 2
        )

    n_levels = n_sources.bit_length()
    capacities = np.diff([*range(0, sizes.total(), 4096), sizes.total()])
    actual = np.zeros((len(capacities), len(leaves)), int)
    leaf_index = {source: i for i, source in enumerate(leaves)}
    np.add.at(
        actual,
        (pieces["sequence_id"], [leaf_index[source] for source in pieces["source"]]),
        pieces["length"],
    )
    assert actual.tolist() == [
        allocate_tokens(capacity, 0, 2**n_levels)[: len(leaves)]
        for capacity in capacities.tolist()
    ]
    targets = (
        np.outer(capacities.cumsum(), [sizes[source] for source in leaves])
        / sizes.total()
    )
    assert np.abs(actual.cumsum(axis=0) - targets).max() <= n_levels / 2
    starts = 4096 * np.array(pieces["sequence_id"]) + pieces["offset"]
    assert sorted([*starts, sizes.total()]) == sorted([0, *(starts + pieces["length"])])


def test_edge_case_rows_pack_into_one_padded_sequence(spark, path):
    rows = [
        (1, None, None),
        (2, "", "s"),
        (3, "a", "s"),
        (3, "a", "s"),
        (None, "lost", "s"),
    ]
    documents = add_conflicting_columns(
        create_df(spark, SOURCED_TEXTS_SCHEMA, rows),
        "ids",
        "queue",
        "block",
        "draw",
        "start",
        "doc_tokens",
    )
    [sequence] = assemble_sequences(
        pack_documents(documents, path, end_id=70_000, window=6), 6, pad_id=9
    ).collect()
    ids, [a_token_id] = (
        np.frombuffer(sequence.ids, "<u4").tolist(),
        Tokenizer.from_file(str(path)).encode("a").ids,
    )
    assert (sorted(ids[:4]), ids[4:], sequence.n_tokens) == (
        [a_token_id, 70_000, 70_000, 70_000],
        [9, 9],
        4,
    )
    assert [ids[piece.offset] for piece in sequence.pieces if piece.doc_id == 3] == [
        a_token_id
    ]


def test_empty_input_returns_no_pieces(spark, path):
    assert (
        pack_documents(
            create_df(spark, SOURCED_TEXTS_SCHEMA, []), path, end_id=2
        ).collect()
        == []
    )
