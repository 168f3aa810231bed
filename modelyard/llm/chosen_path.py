"""Find candidate pairs of similar sets by running Chosen Path search on MinHash sketches.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each node samples
1 / threshold sketch positions on average and splits its sets by their tokens at those positions. Two similar sets
therefore share one child on average at every level, while dissimilar sets quickly separate. There are two base cases:

- A small node compares its sketches pairwise and prunes the pairs ruled out by their parity bitmaps.
- A dense node, where many sets are similar to a random pivot, would never become small. These core sets stop branching
  and form a cell with every set close enough to the pivot to match one of them. Deep in a tree, texts that share a
  template can appear similar to the pivot only because they were selected for equal tokens, so they are filtered
  pairwise.

A node that fits in one task is fully expanded there. A larger node is split into slices, each of which receives the
same random sample of its sets to estimate density, and is expanded a few levels before its children are reshuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from modelyard.llm.batches import map_batches, map_complete_groups
from modelyard.llm.hot_keys import skew_join
from modelyard.llm.linking import CELLS_SCHEMA, pairs_to_cells
from modelyard.llm.sketches import TOKENS, SketchBatch
from modelyard.llm.words import mix64
from modelyard.runtime import stash

# The sketches of a node this size take about 3 MB, and a task holds several copies while branching.
TASK_NODE = 8_192
SMALL_NODE = PANEL = 32
LEVELS_PER_SHUFFLE = 4
DENSE_FRACTION = 0.25
# The tree count is based on the depth at which nodes become small, assuming each level retains this share of a node.
BACKGROUND_SHARE, LEAST_DEPTH = 0.25, 8
# Above this size, comparing an apparently dense node's full sets once is cheaper than pairwise filtering in every tree.
NODE_FILTER_THRESHOLD = 2_048
# Each row is either a cell member or a set in a node that needs further expansion.
EXPANSION_SCHEMA = f"{CELLS_SCHEMA}, node bigint, sketch binary"


@dataclass(frozen=True)
class ChosenPathForest:
    """A forest in which two sets with Jaccard similarity ``threshold`` collide with probability about ``recall``.

    The false negative rate drops sharply as similarity rises above the threshold.
    """

    threshold: float
    recall: float
    seed: int

    def tree_count(self, set_count: int) -> int:
        """Return the number of trees needed to reach the target recall for a pair at the threshold."""
        depth = max(
            LEAST_DEPTH,
            math.ceil(math.log(SMALL_NODE / max(set_count, 1), BACKGROUND_SHARE)),
        )
        min_branches, p_extra_branch = divmod(1 / self.threshold, 1)
        p_extinction = 0.0
        for _ in range(depth):
            p_branch_miss = 1 - self.threshold * (1 - p_extinction)
            p_extinction = p_branch_miss**min_branches * (
                1 - p_extra_branch + p_extra_branch * p_branch_miss
            )
        return math.ceil(math.log(1 - self.recall, p_extinction)) if p_extinction else 1

    @property
    def _noise(self) -> float:
        """The standard deviation of the sketch similarity estimate for two sets at the threshold."""
        return math.sqrt(self.threshold * (1 - self.threshold) / TOKENS)

    @property
    def _halo(self) -> float:
        """The minimum similarity to a pivot that a set needs in order to match one of the pivot's core sets."""
        return 2 * self.threshold - 1 - self._noise

    def _branch(
        self, nodes: np.ndarray, rows: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand nodes by one level. Sampling is seeded by the node's hash, so it is consistent across tasks."""
        children, members = [], []
        for branch in range(math.ceil(1 / self.threshold)):
            hashes = mix64(nodes + np.uint64(branch))
            is_selected = (hashes >> 32) < (1 / self.threshold - branch) * 2**32
            hashes = hashes[is_selected]
            selected_rows = rows[is_selected]
            children.append(mix64(hashes ^ tokens[selected_rows, hashes % TOKENS]))
            members.append(selected_rows)
        return np.concatenate(children), np.concatenate(members)

    def _descend(
        self, nodes: np.ndarray, rows: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        for _ in range(LEVELS_PER_SHUFFLE):
            nodes, rows = self._branch(nodes, rows, tokens)
        return nodes.view(np.int64), rows

    def plant(self, batch: pa.RecordBatch, trees: int) -> Iterator[tuple]:
        """Expand the first levels of each tree and yield the resulting node and id arrays."""
        ids = batch["id"].to_numpy()
        tokens = SketchBatch(batch).tokens
        for root in np.random.default_rng(self.seed).integers(
            2**64, size=trees, dtype=np.uint64
        ):
            nodes, rows = self._descend(
                np.full(len(ids), root), np.arange(len(ids)), tokens
            )
            yield nodes, ids[rows]

    def grow(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        """Expand unsplit nodes and slices of larger nodes, yielding columns that match ``EXPANSION_SCHEMA``."""
        ids, sizes, parts, n_slices = (
            batch[name].to_numpy() for name in ("id", "size", "part", "slices")
        )
        nodes = batch["node"].to_numpy().view(np.uint64)
        sketches = SketchBatch(batch)
        is_sampled, is_replica = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("on_panel", "is_guest")
        )

        unsplit_rows = np.flatnonzero(n_slices == 1)
        for rows, pairs in self._finish(
            nodes[unsplit_rows], unsplit_rows, ids, sketches
        ):
            yield _to_expansion_columns(pairs_to_cells(ids[rows], sizes[rows], *pairs))
        for part in np.unique(parts[n_slices > 1]):
            sample, rows = (
                np.flatnonzero((parts == part) & mask)
                for mask in (is_sampled, ~is_replica)
            )
            if (pivot := self._dense_pivot(sample, sketches)) is not None:
                similarity = sketches.likeness(rows, pivot)
                near = rows[similarity >= self._halo]
                rows = rows[similarity < self.threshold]
                yield _to_expansion_columns(
                    (
                        nodes[near].view(np.int64),
                        np.full(len(near), ids[pivot]),
                        ids[near],
                        sizes[near],
                    )
                )
            children, rows = self._descend(nodes[rows], rows, sketches.tokens)
            nulls = pa.nulls(len(rows), pa.int64())
            yield nulls, nulls, ids[rows], sizes[rows], children, batch["sketch"].take(
                rows
            )

    def _dense_pivot(self, sample: np.ndarray, sketches: SketchBatch) -> int | None:
        """Return the sampled row that matches the most others, or None if the sample is not dense."""
        match_rates = [
            np.mean(sketches.likeness(sample, row) >= self.threshold) for row in sample
        ]
        return (
            sample[np.argmax(match_rates)]
            if max(match_rates, default=0) >= DENSE_FRACTION
            else None
        )

    def _finish(
        self,
        nodes: np.ndarray,
        rows: np.ndarray,
        ids: np.ndarray,
        sketches: SketchBatch,
    ) -> Iterator[tuple]:
        """Fully expand unsplit nodes, yielding each level's rows and its candidate pairs as indices into those rows."""
        while len(rows):
            order = np.lexsort((mix64(nodes ^ ids[rows].view(np.uint64)), nodes))
            nodes, rows = nodes[order], rows[order]
            _, starts, node_idx, counts = np.unique(
                nodes, return_index=True, return_inverse=True, return_counts=True
            )
            is_small = counts[node_idx] <= SMALL_NODE
            pairs = list(
                self._alike_pairs(
                    np.flatnonzero(is_small),
                    (starts + counts)[node_idx],
                    rows,
                    sketches,
                )
            )

            large_idx = np.flatnonzero(~is_small)
            large_nodes = node_idx[large_idx]
            pivots = starts[node_idx[large_idx]]
            similarity = sketches.likeness(rows[large_idx], rows[pivots])
            is_core = similarity >= self.threshold
            is_near = similarity >= self._halo
            core_counts = np.bincount(large_nodes, is_core, len(counts))
            may_match = sketches.may_reach(
                rows[large_idx[is_core]], rows[pivots[is_core]], self.threshold
            )
            is_dense = core_counts >= DENSE_FRACTION * counts
            is_spurious = (
                2 * np.bincount(large_nodes[is_core], may_match, len(counts))
                < core_counts
            )
            needs_filtering = is_dense & is_spurious & (counts <= NODE_FILTER_THRESHOLD)
            pairs.append(
                np.stack([large_idx, pivots])[
                    :, (is_dense & ~needs_filtering)[large_nodes] & is_near
                ]
            )
            for node in np.flatnonzero(needs_filtering):
                span = slice(*np.searchsorted(large_nodes, [node, node + 1]))
                pairs += self._sift(
                    large_idx[span][is_core[span]],
                    large_idx[span][is_near[span]],
                    rows,
                    sketches,
                )
            yield rows, np.concatenate(pairs, axis=1)

            frontier = large_idx[~(is_dense[large_nodes] & is_core)]
            nodes, rows = self._branch(nodes[frontier], rows[frontier], sketches.tokens)

    def _alike_pairs(
        self,
        indices: np.ndarray,
        ends: np.ndarray,
        rows: np.ndarray,
        sketches: SketchBatch,
    ) -> Iterator:
        """Yield the index pairs of similar sets within each node, with a wide margin for sketch estimation error."""
        for offset in range(1, SMALL_NODE):
            indices = indices[indices + offset < ends[indices]]
            candidates = indices[
                sketches.may_reach(
                    rows[indices], rows[indices + offset], self.threshold
                )
            ]
            similarity = sketches.likeness(rows[candidates], rows[candidates + offset])
            matches = candidates[similarity >= self.threshold - 4 * self._noise]
            yield np.stack([matches, matches + offset])

    def _sift(
        self,
        core: np.ndarray,
        near: np.ndarray,
        rows: np.ndarray,
        sketches: SketchBatch,
    ) -> Iterator:
        """Yield the pairs of ``core`` and ``near`` indices that could reach the similarity threshold."""
        for start in range(0, len(core), SMALL_NODE):
            block = core[start : start + SMALL_NODE]
            left, right = np.nonzero(
                sketches.may_reach(rows[block, None], rows[near], self.threshold)
            )
            yield np.stack([block[left], near[right]])


def find_candidate_cells(sketches: DataFrame, forest: ChosenPathForest) -> DataFrame:
    """Find cells of candidate matches in a materialized DataFrame of ``id``, ``size`` and ``sketch``.

    Most sets are in singleton nodes after the first levels, so only ids are shuffled at that stage. Sketches are
    joined back after the singletons are dropped.
    """
    expand_roots = partial(forest.plant, trees=forest.tree_count(sketches.count()))
    paths = map_batches(sketches, expand_roots, "node bigint, id bigint")
    members = _drop_singleton_nodes(paths).join(sketches, "id")
    cell_dfs = []
    while True:
        expanded = stash(
            map_complete_groups(
                _partition_nodes(members),
                "part",
                forest.grow,
                EXPANSION_SCHEMA,
                order=["id"],
            )
        )
        cell_dfs.append(expanded.filter("node IS NULL").drop("node", "sketch"))
        frontier = expanded.filter("node IS NOT NULL").drop("cell", "leader")
        if frontier.isEmpty():
            return reduce(DataFrame.union, cell_dfs)
        members = _drop_singleton_nodes(frontier)


def _drop_singleton_nodes(paths: DataFrame) -> DataFrame:
    return skew_join(paths, paths.groupBy("node").count().filter("count > 1"), "node")


def _partition_nodes(members: DataFrame) -> DataFrame:
    """Hash each set to a slice of its node, keyed by ``part``, and replicate the ``on_panel`` sample to every slice."""
    row_hash = xxhash64("node", "id")
    n_slices = ceil(col("count") / TASK_NODE)
    primary_slice = pmod(row_hash, n_slices)
    is_sampled = pmod(row_hash, col("count")) < PANEL
    slice_ids = when(is_sampled, sequence(lit(0), n_slices - 1)).otherwise(
        array(primary_slice)
    )
    cols = {
        "slices": n_slices,
        "on_panel": is_sampled,
        "is_guest": col("slice") != primary_slice,
    }
    return members.withColumn("slice", explode(slice_ids)).withColumns(
        cols | {"part": xxhash64("node", "slice")}
    )


def _to_expansion_columns(cells: tuple[np.ndarray, ...]) -> tuple:
    return (
        *cells,
        pa.nulls(len(cells[0]), pa.int64()),
        pa.nulls(len(cells[0]), pa.binary()),
    )
