"""Best-fit packing of documents into training sequences, separating those that share a source or duplicate cluster."""

import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from modelyard.llm.batches import map_groups
from modelyard.llm.token_counts import count_tokens
from modelyard.llm.vocabulary import Vocabulary
from modelyard.runtime import stash

# Large enough for tight packing, but small enough to keep the scan past conflicting bins short.
PIECES_PER_SHARD = 8_192
BIN_BITS = 24


def pack_texts(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2_048,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Run ``pack_documents`` on rows of ``doc_id``, ``text`` and ``source``, treating identical texts as a cluster.

    Tokens are counted without truncation. A null or empty text has no tokens, so it yields one row with a null bin.
    """
    clustered = documents.select(
        "doc_id", "text", "source", xxhash64("text").alias("cluster")
    )
    return pack_documents(
        count_tokens(clustered, vocabulary), capacity, shard_pieces=shard_pieces
    )


def pack_documents(
    df: DataFrame,
    capacity: int,
    conflict_columns: Sequence[str] = ("source", "cluster"),
    id_column: str = "doc_id",
    length_column: str = "n_tokens",
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Pack all documents into bins of ``capacity`` tokens, returning one row per piece.

    Each row has the document id, ``piece`` index, ``start`` token in the document, ``n_tokens``, ``bin_id`` and
    ``offset`` in the bin. Only documents longer than a bin are split, into full bins plus a remainder.
    No bin contains two pieces with the same value in any of ``conflict_columns``; nulls never conflict.

    Pieces are hash-partitioned into shards of about ``shard_pieces``, so all shards get the same mix regardless of
    source or cluster skew. Each shard is packed longest first, with ties broken by id. Larger shards save a few bins,
    and a single shard gives exact best-fit decreasing. A document with a null id or a null or non-positive length
    yields one row with a null bin. Duplicate rows are each packed. Other columns are ignored, and empty input gives
    an empty result.
    """
    if capacity < 1 or not 0 < shard_pieces <= 2 ** (BIN_BITS - 1):
        raise ValueError(
            "A bin must have room for a token, and a shard for between one and eight million pieces."
        )
    keys = [f"key_{i}" for i in range(len(conflict_columns))]
    hashed = [
        when(col(name).isNotNull(), xxhash64(name)).alias(key)
        for name, key in zip(conflict_columns, keys)
    ]
    tokens = greatest(col(length_column).cast("bigint"), lit(0)).alias("tokens")
    documents = stash(
        df.select(col(id_column).cast("bigint").alias("id"), tokens, *hashed)
    )

    is_packable = (col("tokens") > 0) & col("id").isNotNull()
    piece_index = explode(expr(f"sequence(0, (tokens - 1) DIV {capacity})"))
    pieces = documents.filter(is_packable).withColumn("piece", piece_index)
    pieces = pieces.withColumn(
        "tokens", least(col("tokens") - col("piece") * capacity, lit(capacity))
    )
    n_shards = max(1, math.ceil(pieces.count() / shard_pieces))

    def pack_shard(shard: pa.RecordBatch) -> Iterator[tuple]:
        shard = shard.take(np.argsort(-shard["tokens"].to_numpy(), kind="stable"))
        conflict_masks = _conflict_bitmaps([shard[key] for key in keys], len(shard))
        bins, offsets = np.array(
            best_fit(shard["tokens"].to_pylist(), conflict_masks, capacity)
        ).T
        piece_columns = (shard[name].to_numpy() for name in ("id", "piece", "tokens"))
        yield *piece_columns, (shard["shard"].to_numpy() << BIN_BITS) + bins, offsets

    sharded = pieces.withColumn("shard", pmod(xxhash64("id", "piece"), lit(n_shards)))
    schema = "id bigint, piece bigint, n_tokens bigint, bin_id bigint, offset bigint"
    packed = map_groups(
        sharded, "shard", pack_shard, schema, order=["id", "piece", *keys]
    )
    unassigned = documents.filter(~is_packable).select(
        "id", lit(0), "tokens", lit(None), lit(None)
    )
    start = (col("piece") * capacity).alias("start")
    return packed.union(unassigned).select(
        col("id").alias(id_column), "piece", start, "n_tokens", "bin_id", "offset"
    )


def best_fit(
    sizes: Sequence[int], conflict_masks: Sequence[int], capacity: int
) -> list[tuple[int, int]]:
    """Return each item's (bin, offset), choosing the tightest non-conflicting bin and the oldest on ties."""
    open_bins, bin_count, placements = [], 0, []
    for size, mask in zip(sizes, conflict_masks, strict=True):
        i = bisect_left(open_bins, (size,))
        while i < len(open_bins) and open_bins[i][2] & mask:
            i += 1
        if i < len(open_bins):
            remaining, bin_id, bin_mask = open_bins.pop(i)
        else:
            remaining = capacity
            bin_id = bin_count
            bin_mask = 0
            bin_count += 1
        placements.append((bin_id, capacity - remaining))
        if remaining > size:
            insort(open_bins, (remaining - size, bin_id, bin_mask | mask))
    return placements


def _conflict_bitmaps(columns: Sequence[pa.Array], n_rows: int) -> list[int]:
    """Build one conflict bitmask per row across all columns. Only duplicated values need a bit."""
    masks, bit_positions = [0] * n_rows, {}
    for column_index, column in enumerate(columns):
        duplicates = {
            entry["values"]
            for entry in column.drop_null().value_counts().to_pylist()
            if entry["counts"] > 1
        }
        for row, value in enumerate(column.to_pylist()):
            if value in duplicates:
                masks[row] |= 1 << bit_positions.setdefault(
                    (column_index, value), len(bit_positions)
                )
    return masks
