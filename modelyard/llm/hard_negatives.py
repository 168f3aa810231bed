"""Mine hard negatives for contrastive training: rows with a different label that score nearly as high as a positive.

Vectors are quantised to integers, so scores are exact and rankings are reproducible across machines. Candidates are
hash-partitioned into shards of bounded size, and anchors are scored against each shard in tiles. The first pass finds
the positives; their scores define the score windows that the second pass searches for negatives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from modelyard.llm.heaps import EMPTY_SLOT, TopKHeaps
from modelyard.llm.strassen import inner_products
from modelyard.operators.joins import attach_columns
from modelyard.runtime import stash

TILE_ANCHORS, TILE_CANDIDATES = 128, 512
# Approximate number of candidate values a task holds in memory, at eight bytes each.
SHARD_VALUES = 2**22
# The inner product of two vectors with squared norms below this limit cannot overflow int64.
SQUARED_NORM_LIMIT = 2.0**62
RESULT_COLUMNS = ["anchor_id", "positive_id", "positive_score", "id", "score"]


@dataclass(frozen=True)
class Mining:
    """Configuration for hard negative mining.

    Each vector component x is quantised to ``floor(scale * x)``. A negative must score between ``lowest_percent`` and
    ``highest_percent`` of its positive's score.
    """

    positives: int = 5
    negatives: int = 3
    lowest_percent: int = 50
    highest_percent: int = 95
    scale: int = 256

    def __post_init__(self):
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.lowest_percent <= self.highest_percent <= 100
        ):
            raise ValueError(
                "Mining needs a positive, a negative and two rising percentages from 0 to 100."
            )


def mine_hard_negatives(
    anchors: DataFrame,
    candidates: DataFrame,
    mining: Mining = Mining(),
    id_column: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Return exact triplets as ``anchor_id``, ``positive_id``, 1-based ``rank``, ``negative_id`` and both scores.

    An anchor's positives are the highest-scoring candidates with the same label and a different id. Each positive is
    paired with the highest-scoring candidates of other labels within its score window. Ties go to the smaller id. If
    fewer candidates qualify than requested, all are returned, so an anchor without a positive or a negative produces
    no rows, and an empty input gives an empty result.

    A row is dropped if its id, label, vector or any component is null, a component is not finite, or its scores could
    overflow int64. Shorter vectors, including empty ones, are zero-padded. Rows are deduplicated by id, keeping the
    first when ordered by label and then vector. Other columns are ignored.
    """
    anchors, candidates = (
        _quantise_vectors(df, id_column, vector, label, mining.scale)
        for df in (anchors, candidates)
    )
    num_shards = _shard_count(candidates)

    unbounded_window = _window_struct(
        lit(0), lit(0), lit(EMPTY_SLOT + 1), lit(-EMPTY_SLOT - 1)
    )
    positives = _search_top_k(
        anchors.withColumn("windows", array(unbounded_window)),
        candidates,
        num_shards,
        True,
        mining.positives,
    )

    exact_score = col("score").cast("decimal(20, 0)")
    low = ceil(exact_score * mining.lowest_percent / 100)
    high = floor(exact_score * mining.highest_percent / 100)
    window_list = collect_list(
        _window_struct(col("id"), col("score"), low, high)
    ).alias("windows")
    windows = (
        positives.filter(low <= high)
        .groupBy("anchor_id")
        .agg(window_list)
        .withColumnRenamed("anchor_id", "id")
    )
    anchors_with_windows = attach_columns(anchors, windows, "id").filter(
        "windows IS NOT NULL"
    )
    negatives = _search_top_k(
        anchors_with_windows, candidates, num_shards, False, mining.negatives
    )
    return negatives.selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _quantise_vectors(
    df: DataFrame, id_column: str, vector: str, label: str, scale: int
) -> DataFrame:
    """Return one valid row per ``id``, with ``label`` hashed to 64 bits and ``vector`` quantised to integers."""
    scaled = transform(vector, lambda value: value.cast("double") * scale).alias(
        "vector"
    )
    scaled_df = df.select(
        col(id_column).cast("bigint").alias("id"), col(label).alias("label"), scaled
    )
    # Null and NaN propagate through the sum, so one comparison filters out every invalid vector.
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, value: acc + (F.abs(value) + 1) ** 2
    )
    valid_df = scaled_df.filter(
        col("id").isNotNull()
        & col("label").isNotNull()
        & (squared_norm < SQUARED_NORM_LIMIT)
    )
    row_struct = struct(
        "label", transform("vector", lambda value: floor(value)).alias("vector")
    )
    deduplicated_df = (
        valid_df.select("id", row_struct.alias("row"))
        .groupBy("id")
        .agg(F.min("row").alias("row"))
    )
    return stash(
        deduplicated_df.select("id", xxhash64("row.label").alias("label"), "row.vector")
    )


def _shard_count(candidates: DataFrame) -> int:
    """Return a shard count that bounds task memory, with at least one shard per core if each can fill a tile."""
    row_count, value_count = candidates.agg(
        count("*"), zeroifnull(F.sum(F.size("vector") + 2))
    ).first()
    parallelism = min(
        row_count // TILE_CANDIDATES,
        candidates.sparkSession.sparkContext.defaultParallelism,
    )
    return max(1, parallelism, math.ceil(value_count / SHARD_VALUES))


def _window_struct(*fields: Column) -> Column:
    names = "positive_id", "positive_score", "low", "high"
    return struct(
        *[
            field.cast("bigint").alias(name)
            for field, name in zip(fields, names, strict=True)
        ]
    )


def _search_top_k(
    anchors: DataFrame,
    candidates: DataFrame,
    num_shards: int,
    same_label: bool,
    keep: int,
) -> DataFrame:
    """Return the top ``keep`` candidates in each of the anchors' score ``windows``, with their ``rank``.

    Each candidate is shuffled once. Every shard computes a local top-k, and a final ranking merges the results.
    """
    sharded_candidates = candidates.withColumn(
        "shard", pmod(xxhash64("id"), lit(num_shards)).cast("int")
    )
    replicated_anchors = anchors.withColumn(
        "shard", explode(sequence(lit(0), lit(num_shards - 1)))
    )
    partitioned_df = sharded_candidates.unionByName(
        replicated_anchors, allowMissingColumns=True
    ).repartitionById(num_shards, "shard")
    sorted_df = partitioned_df.sortWithinPartitions(
        col("windows").isNotNull(), "label", "id"
    ).drop("shard")
    schema = ", ".join(f"{name} bigint" for name in RESULT_COLUMNS)
    shard_results = sorted_df.mapInArrow(
        lambda batches: _search_shard(batches, same_label, keep), schema
    )
    rank_window = Window.partitionBy("anchor_id", "positive_id").orderBy(
        desc("score"), "id"
    )
    return shard_results.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= keep
    )


class _Tile(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


def _search_shard(
    batches: Iterator[pa.RecordBatch], same_label: bool, keep: int
) -> Iterator[pa.RecordBatch]:
    """Buffer a shard's candidates, then score the anchors against them batch by batch.

    Expects candidates before anchors, each sorted by label.
    """
    tiles, anchor_batches = [], []
    for batch in batches:
        candidate_count = batch["windows"].null_count
        tiles += [
            _build_tile(rows.sort_by("id"))
            for rows in _split_batch(batch[:candidate_count], TILE_CANDIDATES)
        ]
        if candidate_count < len(batch):
            anchor_batches = chain([batch[candidate_count:]], batches)
            break
    for batch in anchor_batches:
        yield from (
            _search_tiles(rows, tiles, same_label, keep)
            for rows in _split_batch(batch, TILE_ANCHORS)
        )


def _search_tiles(
    rows: pa.RecordBatch, tiles: list[_Tile], same_label: bool, keep: int
) -> pa.RecordBatch:
    anchors = _build_tile(rows)
    windows = rows["windows"]
    anchor_idx = np.repeat(np.arange(len(rows)), windows.value_lengths().to_numpy())
    positive_ids, positive_scores, min_scores, max_scores = (
        field.to_numpy() for field in windows.flatten().flatten()
    )
    heaps = TopKHeaps(len(anchor_idx), keep)
    for tile in tiles:
        is_eligible = ((anchors.labels[:, None] == tile.labels) == same_label) & (
            anchors.ids[:, None] != tile.ids
        )
        if is_eligible.any():
            scores = np.where(
                is_eligible, inner_products(anchors.vectors, tile.vectors), EMPTY_SLOT
            )[anchor_idx]
            in_range = (
                scores >= np.maximum(min_scores, heaps.thresholds())[:, None]
            ) & (scores <= max_scores[:, None])
            active_heaps = np.flatnonzero(in_range.any(axis=1))
            heaps.absorb(
                active_heaps,
                np.where(in_range[active_heaps], scores[active_heaps], EMPTY_SLOT),
                tile.ids,
            )
    heap_idx, ids, scores = heaps.entries()
    columns = [
        anchors.ids[anchor_idx[heap_idx]],
        positive_ids[heap_idx],
        positive_scores[heap_idx],
        ids,
        scores,
    ]
    return pa.record_batch(columns, RESULT_COLUMNS)


def _split_batch(rows: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    return (rows[start : start + size] for start in range(0, len(rows), size))


def _build_tile(rows: pa.RecordBatch) -> _Tile:
    lengths = rows["vector"].value_lengths().to_numpy()
    vectors = np.zeros((len(rows), lengths.max()), np.int64)
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = (
        rows["vector"].flatten().to_numpy()
    )
    return _Tile(rows["id"].to_numpy(), rows["label"].to_numpy(), vectors)
