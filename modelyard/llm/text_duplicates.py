"""Near-duplicate text detection: a Chosen Path join on MinHash sketches, verified on the full word shingle sets."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, row_number, struct, when

from modelyard.llm.batches import map_column, sanitise_text, with_struct_fields
from modelyard.llm.chosen_path import ChosenPathForest, find_candidate_cells
from modelyard.llm.components import with_component
from modelyard.llm.hot_keys import skew_join
from modelyard.llm.linking import find_verified_components
from modelyard.llm.sketches import sketch_sets
from modelyard.llm.words import hash_strings, shingle_sets, split_words
from modelyard.runtime import stash

SHINGLES_PER_PRODUCT = 4_096


@dataclass(frozen=True)
class Resemblance:
    """Two texts match if the Jaccard similarity of their shingle sets is at least ``threshold``.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words`` words
    is a single shingle. ``recall`` is the probability of finding a pair whose similarity is exactly at the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            self.shingle_words > 0 and 0 < self.threshold <= 1 and 0 < self.recall < 1
        ):
            raise ValueError(f"Impossible settings: {self}")

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        unique_words, codes, offsets = split_words(pc.ascii_lower(texts))
        return shingle_sets(
            hash_strings(unique_words)[codes], offsets, self.shingle_words
        )

    def summarise(self, texts: pa.Array) -> pa.Array:
        """Return each shingle set's ``size``, a ``digest`` for exact deduplication, and its MinHash ``sketch``."""
        sets = self.sets(texts)
        sizes = pa.array(map(len, sets), pa.int64())
        digests = pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
        sketches = sketch_sets(sets, self.seed)
        return pa.StructArray.from_arrays(
            [sizes, digests, sketches], ["size", "digest", "sketch"]
        )

    def are_linked(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean matrix of matching pairs, computed exactly with integer arithmetic."""
        sets = self.sets(texts)
        threshold = Fraction(self.threshold).limit_denominator()
        sizes = np.array([len(shingles) for shingles in sets])
        overlap = _pairwise_intersection_sizes(sets)
        return (overlap > 0) & (
            threshold.denominator * overlap
            >= threshold.numerator * (sizes + sizes[:, None] - overlap)
        )


def find_near_duplicate_texts(
    df: DataFrame,
    similarity: Resemblance = Resemblance(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per input row with its id, ``n_shingles``, ``component_id`` and a ``kept`` flag.

    Each connected component is labelled with its smallest id, which is the one kept. Texts are never truncated.
    Identical shingle sets are deduplicated first, so exact duplicates add no search cost. A null or blank text has no
    shingles and matches nothing. Rows that share an id are searched as one document, and a row with a null id gets a
    null component. Other columns are ignored, and empty input gives an empty result.
    """
    texts = df.select(
        col(id_column).cast("bigint").alias("id"), sanitise_text(text).alias("item")
    )
    summary = map_column(
        similarity.summarise,
        "struct<size:bigint,digest:binary,sketch:binary>",
        col("item"),
    )
    summaries = stash(with_struct_fields(texts, summary).drop("item"))
    is_eligible = (col("size") > 0) & col("id").isNotNull()
    by_digest = summaries.filter(is_eligible).groupBy("digest", "size", "sketch")
    distinct = stash(by_digest.agg(F.min("id").alias("id")))

    forest = ChosenPathForest(similarity.threshold, similarity.recall, similarity.seed)
    components = find_verified_components(
        find_candidate_cells(distinct.drop("digest"), forest),
        texts,
        similarity.are_linked,
    )

    digest_components = with_component(
        distinct.select("id", "digest"), components
    ).drop("id")
    component = when(is_eligible, col("component")).otherwise(col("id"))
    return summaries.join(digest_components, "digest", "left").select(
        col("id").alias(id_column),
        col("size").alias("n_shingles"),
        component.alias("component_id"),
        (component == col("id")).alias("kept"),
    )


def drop_near_duplicates(
    df: DataFrame,
    similarity: Resemblance = Resemblance(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row per component found by ``find_near_duplicate_texts``, with all its columns.

    All rows with a null id are kept. Among rows that share an id, the first by text is kept, with nulls last and ties
    broken by the other columns. Only those rows are ranked, within each partition first, so that the duplicates of an
    id are not all shuffled to one task.
    """
    keep_flags = (
        find_near_duplicate_texts(df, similarity, id_column, text)
        .select(id_column, "kept")
        .toDF("id", "kept")
    )
    by_id = (
        keep_flags.dropna()
        .groupBy("id")
        .agg(bool_and("kept").alias("kept"), count("*").alias("copies"))
    )
    affected_ids = stash(by_id.filter("NOT kept OR copies > 1"))

    rows = df.select(col(id_column).cast("bigint"), struct("*")).toDF("id", "row")
    retained = rows.join(affected_ids, "id", "anti")
    repeated_ids = affected_ids.filter("kept")
    if not repeated_ids.isEmpty():
        window = Window.partitionBy("id").orderBy(
            col("row")[text].asc_nulls_last(), col("row").cast("string")
        )
        ranked = skew_join(rows, repeated_ids, "id", "semi").withColumn(
            "copy", row_number().over(window)
        )
        retained = retained.union(ranked.filter("copy = 1").drop("copy"))
    return retained.select("row.*")


def _pairwise_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes with chunked incidence matrix products.

    Elements that occur in only one set are skipped, so the diagonal does not hold the set sizes.
    """
    elements = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    order = np.argsort(elements)
    is_repeat = np.concatenate([[False], np.diff(elements[order]) == 0])[: len(order)]
    is_shared = is_repeat | np.roll(is_repeat, -1)
    columns = np.cumsum(~is_repeat[is_shared]) - 1
    set_ids = set_ids[order][is_shared]
    overlap = np.zeros((len(sets), len(sets)), np.int64)
    chunk_starts = np.unique(columns // SHINGLES_PER_PRODUCT, return_index=True)[1]
    for start, end in pairwise([*chunk_starts, len(columns)]):
        incidence = np.zeros(
            (len(sets), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[set_ids[start:end], columns[start:end] - columns[start]] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    return overlap
