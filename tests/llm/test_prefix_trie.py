"""Compare the prefix trie with an in-memory reference implementation. All conversations are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

from modelyard.llm import digests
from modelyard.llm.digests import digest_trie
from modelyard.llm.prefix_trie import build_prefix_trie
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.brute_force import build_trie_nodes, group_turns_by_conversation

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


@pytest.mark.parametrize("block_turns", [1, 4])
def test_handles_branches_duplicates_and_prefixes_at_every_block_offset(
    table, monkeypatch, block_turns
):
    monkeypatch.setattr(digests, "ID_RUN_BITS", 3)
    rng = random.Random(block_turns)
    texts = ["yes", "yes", "yes", "yes", "no 🙂", ""]
    rows = [
        (conv_id, turn, "user", rng.choice(texts))
        for conv_id in range(-20, 180)
        for turn in range(rng.randrange(11))
    ]
    conv_ids_df = table([(conv_id,) for conv_id in range(-20, 180)], "conv_id int")
    trie = build_prefix_trie(
        table(rows[::-1], SCHEMA), conv_ids_df, block_turns=block_turns
    )
    assert_same_rows(
        digest_trie(trie),
        build_trie_nodes(
            dict.fromkeys(range(-20, 180), ()) | group_turns_by_conversation(rows)
        ),
    )


def test_long_conversations_are_split_and_joined_without_broadcasts(
    table, without_broadcasts
):
    rows = [
        (conv_id, turn, "user", f"{turn % 7}{conv_id * (turn == 450)}")
        for conv_id in (5, 9)
        for turn in range(600)
    ]
    rows += [
        (conv_id, turn, "user", f"{turn % 7}0")
        for conv_id in range(10, 40)
        for turn in range(conv_id % 6 + 1)
    ]
    assert_same_rows(
        digest_trie(build_prefix_trie(table(rows, SCHEMA))),
        build_trie_nodes(group_turns_by_conversation(rows)),
    )


def test_handles_nulls_ties_duplicates_long_texts_and_column_name_collisions(table):
    long_text = "é" * 300_000
    rows = [
        (1, None, None, None),
        (1, 0, "b", "a"),
        (1, 0, "a", "z"),
        (1, 0, "a", "z"),
        (1, 4, "a", long_text + "x"),
    ]
    rows += [
        (2, -3, "", ""),
        (2, 1, "a", "z"),
        (2, 2, "a", "z"),
        (2, 3, "b", "a"),
        (2, 9, "a", long_text + "y"),
    ]
    rows += [(3, 0, "", ""), (3, 1, "az", ""), (4, 0, "", ""), (4, 1, "", "az")]
    turns = table([*rows, (None, 0, "a", "b")], SCHEMA).selectExpr(
        "*", "1 AS depth", "'x' AS tokens", "2 AS count"
    )
    assert_same_rows(
        digest_trie(build_prefix_trie(turns)),
        build_trie_nodes(group_turns_by_conversation(rows)),
    )
    assert digest_trie(build_prefix_trie(turns.limit(0))).count() == 0


def test_links_parent_and_terminal_nodes_with_custom_token_counts(table):
    conversations = ["abcde", "abcdf", "ab"]
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, texts in enumerate(conversations)
        for turn, text in enumerate(texts)
    ]
    trie = build_prefix_trie(table(rows, SCHEMA), tokens=lit(10))
    nodes = {row.node: row for row in trie.nodes.collect()}
    assert all(
        nodes[row.parent].depth == row.depth - 1 for row in nodes.values() if row.depth
    )
    assert [
        (conv_id, nodes[key].depth)
        for conv_id, key in sorted(collect_rows(trie.endings))
    ] == [(0, 5), (1, 5), (2, 2)]
    assert [
        (row.parent, row.saved_tokens) for row in nodes.values() if not row.depth
    ] == [(None, 60)]
