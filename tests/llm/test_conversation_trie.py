"""All chat turns in these tests are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from patronage.llm import conversation_trie, tree_contraction
from patronage.llm.conversation_trie import build_trie, describe_nodes, number_turns
from patronage.llm.tables import read_corpus_table
from patronage.llm.tree_contraction import compute_subtree_totals
from patronage.plans.lineage import materialize_measured
from tests.llm.support import add_conflicting_columns
from tests.support import assert_rows_equal, create_df

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FOREST_SCHEMA = "id bigint, parent bigint, child bigint"


def reference_conversations(rows) -> dict:
    sorted_turns = sorted(
        (c, turn is not None, turn or 0, role or "", text or "")
        for c, turn, role, text in rows
    )
    conversations = defaultdict(tuple)
    for conv_id, _, _, role, text in sorted_turns:
        conversations[conv_id] += ((role, text),)
    return dict(conversations)


def reference_report(conversations: dict) -> list[tuple]:
    conv_ids_by_node = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_node[turns[:depth]].append(conv_id)
    n_children = Counter(node[:-1] for node in conv_ids_by_node if node)
    n_leaves = Counter()
    bytes_saved = Counter()
    for node, conv_ids in conv_ids_by_node.items():
        for depth in range(len(node) + 1):
            n_leaves[node[:depth]] += not n_children[node]
            bytes_saved[node[:depth]] += (
                (len(conv_ids) - 1) * len(node[-1][1].encode()) if node else 0
            )
    report = []
    for node, conv_ids in conv_ids_by_node.items():
        terminal_ids = ",".join(
            str(conv_id) for conv_id in conv_ids if conversations[conv_id] == node
        )
        counts = len(conv_ids), n_children[node], n_leaves[node], bytes_saved[node]
        parent = conv_ids_by_node[node[:-1]][0] if node else None
        report.append(
            (
                conv_ids[0],
                len(node),
                parent,
                *counts,
                hashlib.sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return report


def test_subtree_totals_converge_in_few_rounds(spark, monkeypatch):
    rng, round_metrics = random.Random(0), []
    parents = {0: None} | {node: node - 1 for node in range(1, 600)}
    parents |= dict.fromkeys(range(600, 1200), 300)
    parents |= {1200: -7} | {
        node: rng.randrange(max(node - 9, 1200), node) for node in range(1201, 1800)
    }
    values = {node: rng.choice([None, -3, 1, 2**40]) for node in parents}
    expected = Counter({node: value or 0 for node, value in values.items()})
    for node in reversed(parents):
        expected[parents[node]] += expected[node]

    def spy_materialize(nodes, measure):
        materialized_df, metrics = materialize_measured(nodes, measure)
        round_metrics.append(metrics)
        return materialized_df, metrics

    monkeypatch.setattr(tree_contraction, "materialize_measured", spy_materialize)
    forest = add_conflicting_columns(
        create_df(
            spark,
            FOREST_SCHEMA,
            [(node, parents[node], values[node]) for node in parents],
        ),
        "fate",
    )
    assert_rows_equal(
        compute_subtree_totals(forest, ["child"]),
        [(node, expected[node]) for node in parents],
    )
    n_raked, n_spliced, _ = map(sum, zip(*round_metrics))
    assert (
        len(round_metrics) < 20
        and n_spliced > 500
        and n_raked + n_spliced == len(parents)
    )


def test_subtree_totals_reject_cycles(spark):
    with pytest.raises(ValueError, match="cycle"):
        compute_subtree_totals(
            create_df(spark, FOREST_SCHEMA, [(1, 2, 1), (2, 1, 1)]), ["child"]
        )


def test_trie_matches_reference_on_edge_case_turns(spark, corpus_dir):
    rows = [
        (2000, 0, "ab", "c"),
        (2001, 0, "a", "bc"),
        (2002, 5, None, None),
        (2003, None, "", ""),
    ]
    rows += [
        (2004, 1, "user", "b"),
        (2004, 1, "user", "a"),
        (2005, 0, "user", "b"),
        (2005, 1, "user", "a"),
    ]
    rows += [(2006, 0, "user", "a"), (2006, 0, "user", "a"), (None, 0, "user", "lost")]
    turns = read_corpus_table(spark, corpus_dir, "conversations").union(
        create_df(spark, TURNS_SCHEMA, rows)
    )
    conversations = reference_conversations(
        turns.where("conv_id IS NOT NULL").collect()
    ) | {-5: (), 3000: ()}

    extra_conv_ids = create_df(
        spark, "conv_id bigint", [(-5,), (-5,), (3000,), (2000,), (None,)]
    )
    trie = build_trie(
        add_conflicting_columns(
            turns, "depth", "place", "count", "prefix", "n_tokens", "tie_break"
        ),
        extra_conv_ids,
    )
    assert_rows_equal(describe_nodes(trie), reference_report(conversations))
    terminal_depths = trie.ends.join(
        trie.nodes.select("node_id", "depth"), "node_id"
    ).drop("node_id")
    assert_rows_equal(
        terminal_depths,
        [(conv_id, len(conv_turns)) for conv_id, conv_turns in conversations.items()],
    )
    for node in trie.nodes.join(number_turns(turns), ["conv_id", "depth"]).collect():
        assert (node.role, node.text) == conversations[node.conv_id][node.depth - 1]


def test_long_and_frequent_conversations_span_partitions(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(conversation_trie, "_RUN_BITS", 2)
    rng = random.Random(1)
    rows = [
        (conv_id, turn, "user", "ab"[turn % 2])
        for conv_id, n in [(500, 30), (501, 21)]
        for turn in range(n)
    ]
    rows += [(conv_id, 0, "user", "hello") for conv_id in range(-11, 15)]
    rows += [
        (conv_id, turn, "user", rng.choice("ab"))
        for conv_id in range(100, 112)
        for turn in range(conv_id % 5)
    ]
    turns = create_df(spark, TURNS_SCHEMA, rng.sample(rows, len(rows)))
    assert_rows_equal(
        describe_nodes(build_trie(turns)),
        reference_report(reference_conversations(rows)),
    )


def test_empty_input_returns_no_nodes(spark):
    assert (
        describe_nodes(build_trie(create_df(spark, TURNS_SCHEMA, []))).collect() == []
    )
