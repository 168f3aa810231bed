import random
from collections import Counter, defaultdict

from modelyard.llm import queries
from modelyard.llm.packing import best_fit, pack_documents
from modelyard.sources.tables import read_table
from tests.comparison import assert_same_rows, collect_rows

DOCUMENT_SCHEMA = "doc_id bigint, n_tokens bigint, source string, cluster bigint"


def validate_and_collect_bins(
    pieces: list[tuple], lengths: dict[int, int], capacity: int
) -> list[list[int]]:
    """Assert that every token is packed exactly once and return the document IDs in each bin."""
    tokens_by_doc = Counter()
    tokens_by_bin = Counter()
    bins = defaultdict(list)
    for doc_id, _, start, size, _, _ in sorted(pieces):
        assert start == tokens_by_doc[doc_id]
        tokens_by_doc[doc_id] += size
    assert tokens_by_doc == lengths
    for doc_id, _, _, size, bin_id, offset in sorted(
        pieces, key=lambda piece: piece[4:]
    ):
        assert offset == tokens_by_bin[bin_id] and offset + size <= capacity
        tokens_by_bin[bin_id] += size
        bins[bin_id].append(doc_id)
    return list(bins.values())


def test_best_fit_matches_brute_force():
    rng = random.Random(0)
    items = [
        (rng.randint(1, 50), 1 << rng.randrange(4) | 16 << rng.randrange(40))
        for _ in range(600)
    ]
    bins, expected = [], []
    for size, conflict_mask in items:
        candidates = [
            (remaining, bin_id)
            for bin_id, (remaining, bin_mask) in enumerate(bins)
            if remaining >= size and not bin_mask & conflict_mask
        ]
        remaining, bin_id = min(candidates, default=(50, len(bins)))
        bins[bin_id : bin_id + 1] = [
            (remaining - size, conflict_mask | (bins[bin_id][1] if candidates else 0))
        ]
        expected.append((bin_id, 50 - remaining))
    assert best_fit(*zip(*items), 50) == expected


def test_packs_skewed_sources_and_clusters_across_shards(table):
    rng = random.Random(0)
    rows = [
        (i, rng.randint(1, 300), str(i % 3 and i % 40), 0 if i % 7 < 2 else i // 2)
        for i in range(3_000)
    ]
    lengths = {row[0]: row[1] for row in rows}
    pieces = collect_rows(
        pack_documents(table(rows, DOCUMENT_SCHEMA), 200, shard_pieces=1_000)
    )
    bins = validate_and_collect_bins(pieces, lengths, 200)
    assert all(
        len({rows[doc_id][key] for doc_id in doc_ids}) == len(doc_ids)
        for doc_ids in bins
        for key in (2, 3)
    )
    assert sum(lengths.values()) / (200 * len(bins)) > 0.93
    assert_same_rows(
        pack_documents(
            table(rows[::-1], DOCUMENT_SCHEMA).repartition(3), 200, shard_pieces=1_000
        ),
        pieces,
    )


def test_single_shard_matches_best_fit_and_sharding_adds_few_bins(table):
    rng = random.Random(1)
    rows = [(i, rng.randint(1, 150), str(i % 30), i // 2) for i in range(4_000)]
    longest_first = sorted(rows, key=lambda row: (-row[1], row[0]))
    conflict_masks = [
        1 << int(source) | 1 << 30 + cluster for *_, source, cluster in longest_first
    ]
    placements = best_fit([row[1] for row in longest_first], conflict_masks, 200)
    expected = [
        (doc_id, 0, 0, size, *placement)
        for (doc_id, size, *_), placement in zip(longest_first, placements)
    ]
    assert_same_rows(
        pack_documents(table(rows, DOCUMENT_SCHEMA), 200, shard_pieces=len(rows)),
        expected,
    )
    sharded = collect_rows(
        pack_documents(table(rows, DOCUMENT_SCHEMA), 200, shard_pieces=1_000)
    )
    assert len({piece[4] for piece in sharded}) <= 1.02 * len(
        {bin_id for bin_id, _ in placements}
    )


def test_handles_nulls_ties_duplicates_and_column_name_collisions(table):
    rows = [
        (1, 6, "a", 1),
        (2, 4, "a", 2),
        (3, 4, None, None),
        (3, 4, None, None),
        (4, 0, "a", 1),
        (5, None, "a", 1),
    ]
    documents = table([*rows, (None, 3, "b", 3)], DOCUMENT_SCHEMA).selectExpr(
        "*", "1 id", "2 piece", "3 bin_id", "4 tokens"
    )
    assigned = [
        (1, 0, 0, 6, 0, 0),
        (2, 0, 0, 4, 1, 0),
        (3, 0, 0, 4, 0, 6),
        (3, 0, 0, 4, 1, 4),
    ]
    unassigned = [
        (4, 0, 0, 0, None, None),
        (5, 0, 0, 0, None, None),
        (None, 0, 0, 3, None, None),
    ]
    assert_same_rows(pack_documents(documents, 10), assigned + unassigned)
    assert pack_documents(documents.limit(0), 10).collect() == []


def test_query_packs_every_token_in_corpus(spark, data_dir, corpus, library_tokenizer):
    lengths = dict(
        zip(corpus, map(len, library_tokenizer.encode_batch(list(corpus.values()))))
    )
    bins = validate_and_collect_bins(
        collect_rows(queries.document_packing(spark, data_dir)), lengths, 2_048
    )
    assert all(
        len({corpus[doc_id] for doc_id in doc_ids}) == len(doc_ids) for doc_ids in bins
    )
    sources = dict(
        collect_rows(
            read_table(spark, data_dir, "documents").select("doc_id", "source")
        )
    )
    assert all(
        len({sources[doc_id] for doc_id in doc_ids}) == len(doc_ids) for doc_ids in bins
    )
    assert sum(lengths.values()) / (2_048 * len(bins)) > 0.98
