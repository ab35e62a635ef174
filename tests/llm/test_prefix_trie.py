"""Tests for the prefix trie against a dict of prefixes, and for its queue against a sort. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tablewright.llm import prefix_trie
from tablewright.llm.prefix_trie import PrefixTrie, normalize_turns
from tablewright.llm.queries import summarize_trie_nodes
from tablewright.llm.spilling_queue import SpillingQueue
from tests.support.tables import assert_same_rows, collect_tuples

SCHEMA = "conv_id long, turn long, role string, text string"


def group_turns_by_conversation(rows: list[tuple]) -> dict[int, tuple]:
    turns_by_conv = defaultdict(tuple)
    normalized_rows = [
        (conv_id, turn is not None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
    ]
    for conv_id, _, _, *turn in sorted(
        row for row in normalized_rows if row[0] is not None
    ):
        turns_by_conv[conv_id] += (tuple(turn),)
    return turns_by_conv


def compute_pairwise_prefix_reuse(rows: list[tuple]) -> list[tuple]:
    turns_by_conv = group_turns_by_conversation(rows)
    results = []
    for conv_id, turns in turns_by_conv.items():
        depths, turn_lengths = range(1, len(turns) + 1), [
            len(text) for _, text in turns
        ]
        shared_prefixes = [
            (n, other_id)
            for other_id in turns_by_conv
            for n in depths
            if other_id < conv_id and turns_by_conv[other_id][:n] == turns[:n]
        ]
        depth, source_id = max(
            shared_prefixes, key=lambda pair: pair[0], default=(0, None)
        )
        covering_ids = [
            other_id
            for other_id in turns_by_conv
            if turns_by_conv[other_id][: len(turns)] == turns
        ]
        is_covered = any(
            other_id < conv_id or turns_by_conv[other_id] != turns
            for other_id in covering_ids
        )
        results.append(
            (
                conv_id,
                len(turns),
                sum(turn_lengths),
                depth,
                sum(turn_lengths[:depth]),
                source_id,
                is_covered,
            )
        )
    return results


def brute_force_prefix_trie(rows: list[tuple]) -> list[tuple]:
    turns_by_conv = group_turns_by_conversation(rows)
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in turns_by_conv.items():
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)

    def summarize_node(prefix: tuple) -> tuple:
        conv_ids = ids_by_prefix[prefix]
        subtree = [node for node in ids_by_prefix if node[: len(prefix)] == prefix]
        parents = [node[:-1] for node in subtree if node != prefix]
        terminal_ids = ",".join(
            str(conv_id) for conv_id in conv_ids if turns_by_conv[conv_id] == prefix
        )
        saved_tokens = sum(
            (len(ids_by_prefix[node]) - 1) * len(node[-1][1])
            for node in subtree
            if node
        )
        totals = (
            len(conv_ids),
            parents.count(prefix),
            len(set(subtree) - set(parents)),
            saved_tokens,
        )
        parent_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        return (
            conv_ids[0],
            len(prefix),
            parent_id,
            *totals,
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )

    return [summarize_node(prefix) for prefix in ids_by_prefix]


def generate_branching_conversations(n_conversations: int) -> list[tuple]:
    """Generate conversations that each extend a prefix of an earlier one. A third of the total are identical."""
    rng, conversations = random.Random(5), [["hi"] * 9]
    for _ in range(n_conversations):
        parent = rng.choice(conversations)
        conversations.append(
            parent[: rng.randint(0, len(parent))]
            + rng.choices(["a", "bé", "🙂🙂"], k=rng.randint(1, 5))
        )
    conversations += [conversations[0]] * (n_conversations // 2)
    conv_ids = rng.sample(range(-200_000, 200_000), len(conversations))
    return [
        (conv_id, 10 * turn, "user", text)
        for conv_id, conversation in zip(conv_ids, conversations)
        for turn, text in enumerate(conversation)
    ]


def test_trie_matches_brute_force_on_sample_and_edge_case_rows(spark, table, tiny_data):
    edge_case_rows = [
        (None, 0, "user", "belongs to none"),
        (-1, None, None, None),
        (-1, -5, "user", "x" * 300_000),
        (-2, 3, "", ""),
        (-2, 4, "user", "x" * 300_000),
        *[
            (-3, 1, "b", "tie"),
            (-3, 1, "a", "z"),
            (-3, 1, "b", "tie"),
            (-3, 1, "b", "Tie"),
        ],
        *[(-4, 1, "a", "z"), (-4, 2, "b", "Tie"), (-4, 3, "b", "tie")],
        *[(-5, 0, "a:", "z"), (-6, 0, "a", ":z")],
    ]
    rows = (
        collect_tuples(spark.read.parquet(f"{tiny_data}/conversations.parquet"))
        + edge_case_rows
        + generate_branching_conversations(60)
    )
    conflicting_columns_df = table(SCHEMA, rows).selectExpr(
        "*", "1 as depth", "2 as place", "3 as count", "4 as n_tokens"
    )
    assert_same_rows(
        summarize_trie_nodes(normalize_turns(conflicting_columns_df)),
        brute_force_prefix_trie(rows),
    )


def test_small_shards_and_queue_spills_do_not_change_totals(table, as_if_large):
    rows = generate_branching_conversations(40)
    trie = PrefixTrie.build(
        normalize_turns(table(SCHEMA, rows)), fan_out=8, band=3, queue_capacity=1
    )
    assert_same_rows(trie.nodes, [node[:-1] for node in brute_force_prefix_trie(rows)])


def test_per_conversation_reuse_sums_to_total_saved_tokens(table):
    rows = [
        *generate_branching_conversations(16),
        (500_000, None, None, None),
        (500_001, 0, "", ""),
    ]
    trie = PrefixTrie.build(normalize_turns(table(SCHEMA, rows)))
    reuse_rows = trie.reuse().collect()
    assert_same_rows(reuse_rows, compute_pairwise_prefix_reuse(rows))
    root = trie.nodes.filter("depth = 0").first()
    assert sum(row.shared_tokens for row in reuse_rows) == root.saved_tokens > 0
    assert (
        sum(not row.is_covered for row in reuse_rows) == root.n_leaves < len(reuse_rows)
    )


def test_common_prefix_and_long_conversation_do_not_skew_shards(spark):
    common_prefix_df = spark.range(3_000).selectExpr(
        "id div 3 as conv_id", "id % 3 as turn", "string(id * (id % 3)) as text"
    )
    long_conversation_df = spark.range(1_500).selectExpr("-1", "id", "'again'")
    turns = normalize_turns(
        common_prefix_df.union(long_conversation_df).withColumn("role", lit("user"))
    )
    nodes = prefix_trie._assign_shards(
        prefix_trie._build_prefixes(turns, 50), 32, 50
    ).filter("member = conv_id")
    assert nodes.groupBy("shard").count().agg(
        F.max("count"), F.sum("count")
    ).first() == (50, 3_502)


def test_handles_empty_input_and_conversations_without_turns(table):
    assert summarize_trie_nodes(normalize_turns(table(SCHEMA, []))).isEmpty()
    roots_df = normalize_turns(
        table(SCHEMA, [(10, 0, "user", "a"), (9, 0, "user", "b")])
    ).filter("depth = 0")
    assert collect_tuples(summarize_trie_nodes(roots_df)) == [
        (9, 0, None, 2, 0, 1, 0, hashlib.sha256(b"9,10").hexdigest())
    ]


@pytest.mark.parametrize("capacity", [3, 2_500, 100_000])
def test_queue_pops_in_sorted_order_and_cleans_up_spill_files(tmp_path, capacity):
    rng, pushed, popped = random.Random(1), [], []
    with SpillingQueue(str(tmp_path), capacity) as queue:
        for watermark in range(0, 1_000, 100):
            popped += queue.pop_below((watermark,))
            for _ in range(min(600, 10 * capacity)):
                pushed.append(
                    (rng.randint(watermark, 1_500), rng.randint(-(2**63), 2**63 - 1))
                )
                queue.push(pushed[-1])
        popped += queue.pop_below((2_000,))
        assert queue.n_spills == len(list(tmp_path.iterdir())) and bool(
            queue.n_spills
        ) == (capacity < len(pushed))
    assert popped == sorted(pushed) and not list(tmp_path.iterdir())
