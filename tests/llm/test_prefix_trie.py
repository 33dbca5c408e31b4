"""Test balanced parentheses and the prefix trie against reference implementations. All chat turns are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.llm import jobs
from forecourt.llm.parentheses import BalancedParentheses
from forecourt.llm.prefix_trie import build_trie
from tests.llm.plain_trie import reference_nodes
from tests.support import load, collect_sorted_tuples

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def to_shuffled_rows(conversations: dict) -> list[tuple]:
    rows = [
        (conv_id, 3 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return random.Random(0).sample(rows, len(rows))


@pytest.mark.parametrize(
    "nodes, deepening", [(1, 0.5), (32, 1.0), (3_000, 0.3), (3_000, 0.5), (4_096, 0.9)]
)
def test_navigation_matches_stack_based_reference(nodes, deepening):
    rng = random.Random(nodes)
    bits = []
    stack = []
    close_positions = {}
    parents = {}
    while stack or len(parents) < nodes:
        bits.append(len(parents) < nodes and (not stack or rng.random() < deepening))
        if bits[-1]:
            parents[len(bits) - 1] = stack[-1] if stack else None
            stack.append(len(bits) - 1)
        else:
            close_positions[stack.pop()] = len(bits) - 1
    tree = BalancedParentheses(np.array(bits))
    open_positions = np.flatnonzero(bits)
    non_root_positions = np.array(
        [pos for pos in open_positions if parents[pos] is not None], int
    )
    assert tree.find_close(open_positions).tolist() == [
        close_positions[pos] for pos in open_positions
    ]
    assert tree.enclose(non_root_positions).tolist() == [
        parents[pos] for pos in non_root_positions
    ]
    is_leaf = [close_positions.get(pos) == pos + 1 for pos in range(len(bits))]
    assert tree.leaves.rank(np.arange(len(bits) + 1)).tolist() == [
        0,
        *np.cumsum(is_leaf),
    ]


def test_rejects_unbalanced_parentheses():
    with pytest.raises(ValueError, match="not balanced"):
        BalancedParentheses(np.ones(200, bool)).find_close(np.array([0]))


def test_job_matches_reference(spark, samples):
    grouped_turns = (
        load(samples, "conversations").sort_values("turn").groupby("conv_id")
    )
    conversations = {
        conv_id: list(zip(group.role, group.text)) for conv_id, group in grouped_turns
    }
    assert collect_sorted_tuples(
        jobs.find_shared_prefixes(spark, samples)
    ) == reference_nodes(conversations)


@pytest.mark.parametrize(
    "shard_turns, tier_turns", [(1 << 16, 1 << 10), (70, 64), (23, 3), (2, 1)]
)
def test_trie_is_independent_of_shard_and_tier_sizes(table, shard_turns, tier_turns):
    """A third of the conversations are duplicates, many are prefixes of others, two are long, and some are empty."""
    rng = random.Random(5)
    turns = [
        ("user", "hi"),
        ("assistant", "hi"),
        ("user", "né😀"),
        ("", ""),
        ("u", "serhi"),
    ]
    conversations = {
        7 * i - 90: rng.choices(turns[: 2 + i % 4], k=i % 8) for i in range(120)
    }
    conversations |= {2_000 - i: turns[:3] * 2 for i in range(60)}
    conversations |= {5_000: turns * 10, 4_999: [*turns * 9, *turns[::-1], turns[0]]}
    ids_df = table("conv_id long", *((conv_id,) for conv_id in conversations))
    trie = build_trie(
        table(TURN_SCHEMA, *to_shuffled_rows(conversations)),
        ids_df,
        None,
        shard_turns,
        tier_turns,
    )
    assert collect_sorted_tuples(trie.with_ends_digest()) == reference_nodes(
        conversations
    )
    assert trie.endings.select(F.max(F.size("ends"))).first()[0] <= shard_turns


def test_handles_skewed_conversation_lengths(table):
    long_conversation = [("user", str(i % 7)) for i in range(5_000)]
    conversations = {
        3: long_conversation,
        2: long_conversation[:2_048],
        1: [*long_conversation[:3_000], ("user", "bye")],
        0: long_conversation[1:3],
    }
    assert collect_sorted_tuples(
        build_trie(
            table(TURN_SCHEMA, *to_shuffled_rows(conversations))
        ).with_ends_digest()
    ) == reference_nodes(conversations)


def test_handles_nulls_duplicates_long_texts_and_column_name_collisions(table):
    long_text = "w" * 300_000
    rows = [
        (1, 5, "user", long_text),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "user", long_text),
        (2, 1, "user", long_text),
    ]
    rows += [
        (3, -1, None, ""),
        (3, 0, "user", long_text + "!"),
        (None, 0, "user", "lost"),
    ]
    turns_df = table(TURN_SCHEMA, *rows).withColumns(
        dict.fromkeys(["size", "depth", "path", "position"], F.lit("extra"))
    )
    empty_turn = ("", "")
    long_turn = ("user", long_text)
    expected = reference_nodes(
        {
            1: [empty_turn, long_turn],
            2: [empty_turn, long_turn, long_turn],
            3: [empty_turn, ("user", long_text + "!")],
        }
    )
    assert collect_sorted_tuples(build_trie(turns_df).with_ends_digest()) == expected


def test_breaks_ties_deterministically_and_supports_token_count_sizes(table):
    rows = [
        (1, 0, "user", "a b"),
        (1, 0, "user", "c d e"),
        (2, 9, "user", "c d e"),
        (2, 9, "user", "a b"),
    ]
    nodes_df = build_trie(
        table(TURN_SCHEMA, *rows), size=F.size(F.split("text", " "))
    ).nodes
    assert nodes_df.count() == 3 and collect_sorted_tuples(
        nodes_df.filter("depth = 0")
    ) == [(1, 0, None, 2, 1, 1, 5)]


def test_empty_input_produces_no_nodes(table):
    assert (
        collect_sorted_tuples(build_trie(table(TURN_SCHEMA)).with_ends_digest()) == []
    )
