"""Brute-force reference implementations of the operators."""

import hashlib
import math
import operator
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations

import numpy as np

from modelyard.llm.hard_negatives import Mining

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def find_connected_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in node_ids}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def get_shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size, 0) + 1)
    } - {()}


def cluster_texts(texts: dict[int, str | None], shingle_size: int) -> list[tuple]:
    shingles = {
        doc_id: set(map(hash, get_shingles(text, shingle_size)))
        for doc_id, text in texts.items()
    }

    def is_near_duplicate(left: set, right: set) -> bool:
        overlap = (
            len(left & right)
            if 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right))
            else 0
        )
        return overlap > 0 and 100 * overlap >= 80 * (len(left) + len(right) - overlap)

    roots = find_connected_components(
        shingles,
        (
            pair
            for pair in combinations(shingles, 2)
            if is_near_duplicate(shingles[pair[0]], shingles[pair[1]])
        ),
    )
    return [
        (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingles
    ]


def cosines(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


def cluster_vectors(vectors: np.ndarray) -> list[tuple]:
    adjacency = cosines(vectors) >= 0.95
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return [
        (row, int(adjacency[row].sum()) - 1, root, root == row)
        for row, root in roots.items()
    ]


def mine_triplets(
    anchors: Sequence[tuple], candidates: Sequence[tuple], config: Mining = Mining()
) -> list[tuple]:
    """Mine hard-negative triplets from valid (id, vector, label) rows."""

    def quantize(vector: Sequence[float]) -> list[int]:
        return [math.floor(config.scale * value) for value in vector]

    quantized_candidates = [
        (row_id, quantize(vector), label) for row_id, vector, label in candidates
    ]
    triplets = []
    for anchor_id, vector, anchor_label in (
        (row_id, quantize(vector), label) for row_id, vector, label in anchors
    ):
        scored = [
            (sum(map(operator.mul, vector, candidate)), row_id, label)
            for row_id, candidate, label in quantized_candidates
        ]
        ranked = sorted(
            (row for row in scored if row[1] != anchor_id),
            key=lambda row: (-row[0], row[1]),
        )
        for positive_score, positive_id, _ in [
            row for row in ranked if row[2] == anchor_label
        ][: config.positives]:
            lower_bound, upper_bound = (
                config.lowest_percent * positive_score,
                config.highest_percent * positive_score,
            )
            negatives = [
                row
                for row in ranked
                if row[2] != anchor_label and lower_bound <= 100 * row[0] <= upper_bound
            ][: config.negatives]
            triplets += [
                (anchor_id, positive_id, rank, row[1], positive_score, row[0])
                for rank, row in enumerate(negatives, 1)
            ]
    return triplets


def group_turns_by_conversation(rows: Sequence[tuple]) -> dict[int, tuple]:
    """Group (id, turn, role, text) rows into ordered (role, text) pairs per conversation."""
    conversations = defaultdict(tuple)
    filled_rows = (
        (conversation_id, -math.inf if turn is None else turn, role or "", text or "")
        for conversation_id, turn, role, text in rows
    )
    for conversation_id, _, role, text in sorted(filled_rows):
        conversations[conversation_id] += ((role, text),)
    return dict(conversations)


def build_trie_nodes(conversations: dict[int, tuple]) -> list[tuple]:
    """Return one trie node per distinct prefix, with subtree statistics aggregated bottom-up."""
    ids_by_prefix = defaultdict(list)
    child_counts = Counter()
    leaf_counts = Counter()
    saved_chars = Counter()
    nodes = []
    for conversation_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conversation_id)
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        member_ids, parent = ids_by_prefix[prefix], prefix[:-1]
        leaf_counts[prefix] += not child_counts[prefix]
        saved_chars[prefix] += (
            (len(member_ids) - 1) * len(prefix[-1][1]) if prefix else 0
        )
        terminal_ids = ",".join(
            str(conversation_id)
            for conversation_id in member_ids
            if len(conversations[conversation_id]) == len(prefix)
        )
        stats = (
            len(member_ids),
            child_counts[prefix],
            leaf_counts[prefix],
            saved_chars[prefix],
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )
        nodes.append(
            (
                member_ids[0],
                len(prefix),
                ids_by_prefix[parent][0] if prefix else None,
                *stats,
            )
        )
        child_counts[parent] += 1
        leaf_counts[parent] += leaf_counts[prefix]
        saved_chars[parent] += saved_chars[prefix]
    return nodes
