"""Near-duplicate embedding detection using a multi-pass sorted neighbourhood search.

Each pass sorts all vectors by a random hyperplane hash and compares them within a sliding window.
Only short signatures are sorted; full vectors are shuffled only for candidate pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from modelyard.functions.columns import let
from modelyard.functions.tensors import to_numpy
from modelyard.llm.batches import map_batches, map_groups
from modelyard.llm.components import (
    connected_components,
    local_components,
    with_component,
)
from modelyard.llm.hot_keys import skew_join
from modelyard.llm.linking import CELLS_SCHEMA, pairs_to_cells, find_verified_components
from modelyard.llm.tiles import required_block_count, assign_comparison_tiles
from modelyard.llm.vectors import VectorBatch, is_valid_vector, random_directions
from modelyard.operators.ordering import with_position
from modelyard.runtime import materialize, stash

WORD_BITS, SIGNATURE_WORDS = 64, 4
WINDOWS_PER_SEGMENT = 16
ROUNDING_TOLERANCE = 1e-9
# A component is compact if the members far from its centroid fit in this many blocks.
COMPACT_BLOCKS = 4


@dataclass(frozen=True)
class SortedPasses:
    """Links vectors whose cosine similarity is at least ``threshold``.

    Each pass compares every vector with the next ``window`` vectors. The number of passes is chosen so that a pair at
    the threshold is compared with a probability of about ``recall``.
    """

    threshold: float = 0.95
    window: int = 256
    recall: float = 0.999
    seed: int = 0
    planes: dict[tuple[int, int], np.ndarray] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and self.window > 0 and 0 < self.recall < 1):
            raise ValueError(f"Impossible settings: {self}")

    @property
    def flip_chance(self) -> float:
        """The probability that a random hyperplane separates a pair at the threshold."""
        return math.acos(self.threshold) / math.pi

    def pass_count(self, vector_count: int) -> int:
        """Return the number of passes needed to reach the target recall.

        A pair is compared in a pass if it shares a key prefix long enough to narrow all vectors down to one window.
        """
        prefix_bits = math.log2(max(vector_count / self.window, 2))
        return math.ceil(
            math.log(1 - self.recall, 1 - (1 - self.flip_chance) ** prefix_bits)
        )

    def are_linked(self, vectors: pa.Array) -> np.ndarray:
        return VectorBatch(vectors).cosines() >= self.threshold

    def hash(self, batch: pa.RecordBatch, passes: int) -> Iterator[tuple]:
        """Yield each vector's id, dimension, signature and one sort key per pass."""
        sizes = batch["vector"].value_lengths().to_numpy()
        num_bits = WORD_BITS * (SIGNATURE_WORDS + passes)
        for size in np.unique(sizes).tolist():
            if (num_bits, size) not in self.planes:
                self.planes[num_bits, size] = random_directions(
                    num_bits, size, self.seed
                ).T
            same_size_rows = batch.filter(sizes == size)
            for start in range(0, len(same_size_rows), self.window):
                rows = same_size_rows[start : start + self.window]
                sign_bits = (
                    VectorBatch(rows["vector"]).values @ self.planes[num_bits, size] > 0
                )
                words = np.packbits(sign_bits, axis=1).view(">i8").astype(np.int64)
                hash_columns = (
                    _to_list_array(part) for part in np.hsplit(words, [SIGNATURE_WORDS])
                )
                yield rows["id"], np.full(len(rows), size, np.int32), *hash_columns

    def compare_neighbours(self, segment: pa.RecordBatch) -> Iterator[tuple]:
        """Yield candidate pairs whose signatures are within a Hamming distance that is plausible at the threshold."""
        expected_distance = WORD_BITS * SIGNATURE_WORDS * self.flip_chance
        max_distance = (
            expected_distance
            + 5 * math.sqrt(expected_distance * (1 - self.flip_chance))
            + 1
        )
        words = to_numpy(segment["signature"]).T.copy().view(np.uint64)
        sizes = segment["size"].to_numpy()
        pairs = []
        for offset in range(1, self.window + 1):
            distances = np.bitwise_count(words[:, offset:] ^ words[:, :-offset]).sum(
                axis=0, dtype=np.int16
            )
            candidates = np.flatnonzero(
                (distances <= max_distance) & (sizes[offset:] == sizes[:-offset])
            )
            pairs.append(np.stack([candidates, candidates + offset]))
        yield pairs_to_cells(
            segment["id"].to_numpy(), sizes, *np.concatenate(pairs, axis=1)
        )

    def link_neighbours(self, segment: pa.RecordBatch) -> Iterator[tuple]:
        """Yield verified links within the windows, then dense cluster assignments, with a flag to tell them apart.

        A vector is dense if at least half a window of its neighbours lie within twice the threshold angle, so its
        links may not fit in the windows. Dense vectors are clustered transitively at that wider angle, since the
        windows may miss all of a vector's few links. Each dense vector is paired with the first member of its cluster.
        """
        ids = segment["id"].to_numpy()
        vectors = VectorBatch(segment["vector"])
        links = []
        near_pairs = []
        neighbour_counts = np.zeros(len(ids), np.int64)
        min_cosine = math.cos(2 * math.acos(self.threshold))
        for start in range(0, len(ids), self.window):
            current = slice(start, start + self.window)
            lookahead = slice(start, start + 2 * self.window)
            cosines = vectors.cosines(current, lookahead)
            pairs = np.stack(
                np.nonzero(np.tril(np.triu(cosines >= min_cosine, 1), self.window))
            )
            neighbour_counts += np.bincount(pairs.ravel() + start, minlength=len(ids))
            near_pairs.append(pairs + start)
            links.append(pairs[:, cosines[*pairs] >= self.threshold] + start)
        links = np.concatenate(links, axis=1)
        is_dense = 2 * neighbour_counts >= self.window
        in_cluster = is_dense[links].all(axis=0)
        yield *ids[links[:, ~in_cluster]], in_cluster[~in_cluster]
        near_pairs = np.concatenate(near_pairs, axis=1)
        roots = ids[
            local_components(len(ids), *near_pairs[:, is_dense[near_pairs].all(axis=0)])
        ]
        yield ids[is_dense], roots[is_dense], is_dense[is_dense]


def find_near_duplicate_vectors(
    df: DataFrame,
    passes: SortedPasses = SortedPasses(),
    id_column: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return one row per input row with its id, ``n_links``, ``component_id`` and a ``kept`` flag.

    Every link is verified in double precision. Each connected component is labelled with its smallest id, which is the
    one kept. ``n_links`` counts direct links, including those in dense clusters larger than the window. Identical
    vectors are deduplicated before the search, and repeated rows are linked like any other exact duplicates. Vectors of
    different dimensions are not linked, nor are those that are null, zero or contain a non-finite value. A row with a
    null id gets a null component. Other columns are ignored, and empty input gives an empty result.
    """
    rows = df.select(
        col(id_column).cast("bigint").alias("id"), col(vector).alias("vector")
    )
    digest = struct(
        xxhash64("vector").alias("high"),
        xxhash64(F.size("vector"), "vector").alias("low"),
    )
    rows = rows.withColumn(
        "digest", when(col("id").isNotNull() & is_valid_vector(col("vector")), digest)
    )
    by_digest = rows.filter("digest IS NOT NULL").groupBy("digest")
    distinct = stash(
        by_digest.agg(F.min("id"), first("vector"), count("*")).toDF(
            "digest", "id", "vector", "copies"
        )
    )

    items = distinct.select("id", col("vector").alias("item"))
    components = find_verified_components(
        _find_candidate_cells(distinct, passes), items, passes.are_linked
    )
    members = components.union(
        components.select("component", "component").distinct()
    ).toDF("id", "group")
    link_counts = _count_links(members.join(distinct.drop("digest"), "id"), passes)

    digest_components = distinct.join(link_counts, "id", "left").select(
        "digest",
        (coalesce("reach", "copies") - 1).alias("n_links"),
        coalesce("group", "id").alias("component"),
    )
    component = coalesce("component", "id")
    return rows.join(digest_components, "digest", "left").select(
        col("id").alias(id_column),
        zeroifnull("n_links").alias("n_links"),
        component.alias("component_id"),
        (component == col("id")).alias("kept"),
    )


def _find_candidate_cells(vectors: DataFrame, passes: SortedPasses) -> DataFrame:
    segmented = _split_into_segments(vectors, passes)
    return materialize(
        map_groups(
            segmented,
            "stretch",
            passes.compare_neighbours,
            CELLS_SCHEMA,
            order=["position"],
        )
    )


def _split_into_segments(vectors: DataFrame, passes: SortedPasses) -> DataFrame:
    """Rank all passes in one global order, and split it into equal segments that overlap by one window.

    A task processes at most one segment at a time, no matter how many vectors share a sort key.
    """
    hasher = partial(passes.hash, passes=passes.pass_count(vectors.count()))
    schema = "id bigint, size int, signature array<bigint>, keys array<bigint>"
    hashed = stash(map_batches(vectors.select("id", "vector"), hasher, schema))
    entries = hashed.select(
        "id", "size", "signature", posexplode("keys").alias("pass", "key")
    )
    ranked = with_position(entries, ["pass", "size", "key", "id"])
    length = WINDOWS_PER_SEGMENT * passes.window
    segment_ids = expr(
        f"sequence(greatest(position - {passes.window}, 0) DIV {length}, position DIV {length})"
    )
    return ranked.select(
        "id", "size", "signature", "position", explode(segment_ids).alias("stretch")
    )


def _count_links(members: DataFrame, passes: SortedPasses) -> DataFrame:
    """Compute ``reach`` for each member of a ``group``: the number of rows within the threshold, including its own."""
    members = materialize(_mark_central_members(members, passes))
    block_counts = members.groupBy("group").agg(
        required_block_count(~col("is_settled")).alias("blocks")
    )
    dispersed_groups = block_counts.filter(col("blocks") > COMPACT_BLOCKS)
    if dispersed_groups.isEmpty():
        return _count_links_around_centres(members, passes)
    compact, dispersed = (
        skew_join(members, dispersed_groups, "group", how) for how in ("anti", "semi")
    )
    return _count_links_around_centres(compact, passes).unionByName(
        _count_links_in_windows(materialize(dispersed), passes)
    )


def _count_links_around_centres(members: DataFrame, passes: SortedPasses) -> DataFrame:
    """Count links among central members with one sum, as they are all mutually linked. Compare other pairs in tiles."""

    def count_tile_links(tile: pa.RecordBatch) -> Iterator[tuple]:
        blocks = tile["block"].to_numpy()
        pair_mask = (blocks != blocks[:, None]) | tile["is_diagonal"][0].as_py()
        link_counts = (passes.are_linked(tile["vector"]) & pair_mask) @ tile[
            "copies"
        ].to_numpy()
        yield tile["id"].to_numpy(), tile["group"].to_numpy(), link_counts

    tile_counts = map_groups(
        assign_comparison_tiles(members),
        "tile",
        count_tile_links,
        "id bigint, group bigint, reach bigint",
        order=["id"],
    )
    central = members.filter("is_settled")
    central_counts = skew_join(
        central, central.groupBy("group").agg(F.sum("copies").alias("reach")), "group"
    )
    return (
        tile_counts.union(central_counts.select(*tile_counts.columns))
        .groupBy("id", "group")
        .agg(F.sum("reach").alias("reach"))
    )


def _count_links_in_windows(members: DataFrame, passes: SortedPasses) -> DataFrame:
    """Count links in dispersed components from the union of all passes, giving each dense cluster its own centroid."""
    segmented = _split_into_segments(members, passes).select(
        "id", "position", xxhash64("stretch", "size").alias("stretch")
    )
    with_vectors = segmented.join(members.select("id", "vector"), "id")
    schema = "id bigint, other bigint, in_crowd boolean"
    pairs = materialize(
        map_groups(
            with_vectors, "stretch", passes.link_neighbours, schema, order=["position"]
        )
    )
    dense_ids = pairs.filter("in_crowd").select("id", "in_crowd").distinct()
    nodes = materialize(
        members.select("id", "group", "copies")
        .join(dense_ids, "id", "left")
        .fillna({"in_crowd": False})
    )

    links = (
        pairs.select("id", "other")
        .union(pairs.select("other", "id"))
        .filter("id != other")
        .distinct()
    )
    dst_nodes = nodes.selectExpr(
        "id AS other", "copies AS reach", "in_crowd AS to_crowd"
    )
    links = materialize(links.join(nodes, "id").join(dst_nodes, "other"))
    in_cluster = expr("in_crowd AND to_crowd")
    clusters = connected_components(links.filter(in_cluster).select("id", "other"))
    clustered = with_component(members.join(dense_ids, "id", "semi"), clusters)
    marked = materialize(
        _mark_central_members(
            clustered.selectExpr("id", "component AS group", "vector", "copies"), passes
        )
    )
    partial_counts = (
        _count_links_around_centres(marked, passes)
        .select("id", "reach")
        .union(links.filter(~in_cluster).select("id", "reach"))
        .union(nodes.filter("NOT in_crowd").select("id", "copies"))
    )
    return (
        partial_counts.groupBy("id")
        .agg(F.sum("reach").alias("reach"))
        .join(nodes.select("id", "group"), "id")
    )


def _mark_central_members(members: DataFrame, passes: SortedPasses) -> DataFrame:
    """Set ``is_settled`` for members within half the threshold angle of their group's centroid."""
    min_cosine = math.cos(math.acos(passes.threshold) / 2) + ROUNDING_TOLERANCE
    normalised = members.withColumn("unit", _l2_normalise(col("vector")))
    sums = (
        normalised.select("group", posexplode("unit"))
        .groupBy("group", "pos")
        .agg(F.sum("col").alias("total"))
    )
    totals = sums.groupBy("group").agg(
        sort_array(collect_list(struct("pos", "total")))["total"].alias("total")
    )
    joined = skew_join(
        normalised,
        totals.select("group", _l2_normalise(col("total")).alias("centre")),
        "group",
    )
    is_central = coalesce(_dot(col("unit"), col("centre")) >= min_cosine, lit(False))
    return joined.select(
        *members.columns, F.size("vector").alias("size"), is_central.alias("is_settled")
    )


def _dot(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def _l2_normalise(vector: Column) -> Column:
    """Scale a vector to unit length, dividing by its largest magnitude first so the squares stay within range."""

    def divide(values: Column, divisor: Column) -> Column:
        return let(
            divisor,
            lambda denominator: transform(
                values, lambda value: try_divide(value, denominator)
            ),
        )

    scaled = divide(
        vector.cast("array<double>"), greatest(array_max(vector), -array_min(vector))
    )
    return let(scaled, lambda values: divide(values, sqrt(_dot(values, values))))


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1]).cast(
        pa.list_(pa.int64())
    )
