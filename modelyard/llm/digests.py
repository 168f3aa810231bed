"""Compute digests for comparing results across runs or machines without transferring the data."""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    length,
    lit,
    sha2,
    shiftright,
    size,
    sort_array,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from modelyard.llm.chat import extract_loss_text, parse_turns
from modelyard.llm.prefix_trie import PrefixTrie
from modelyard.operators.joins import attach_columns

# Ids that differ only in this many low bits are grouped into one part.
ID_RUN_BITS = 12
RESULTS_PER_BATCH = 10_000


def digest_chats(chats: DataFrame) -> DataFrame:
    """Parse the turns and loss text from ``format_chats`` output, and return their sizes and digests."""
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    parsed = chats.withColumns(
        {"turns": parse_turns("text"), "loss": extract_loss_text("text", "loss_spans")}
    )
    sizes = {
        "n_turns": size("turns"),
        "loss_chars": length("loss"),
        "formatted_chars": length("text"),
    }
    segments = parsed.withColumns(sizes | {"turns": array_join(lines, "")})
    digests = digest_parts(
        segments, "conv_id", "segment", ["turns", "loss"], list(sizes)
    )
    return digests.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )


def digest_trie(trie: PrefixTrie) -> DataFrame:
    """Return the trie's nodes with ``ends_sha256``, the digest of the sorted, comma-separated ids that end at each."""
    id_list = array_join(
        sort_array(collect_list("conv_id")).cast("array<string>"), ","
    ).alias("ends")
    id_buckets = trie.endings.groupBy(
        "node", shiftright("conv_id", ID_RUN_BITS).alias("run")
    ).agg(id_list)
    nodes = attach_columns(
        trie.nodes,
        digest_parts(id_buckets, "node", "run", ["ends"], separator=","),
        "node",
    )
    return nodes.drop("node", "parent").fillna(
        hashlib.sha256().hexdigest(), "ends_sha256"
    )


def digest_parts(
    df: DataFrame,
    key: str,
    order: str,
    text_cols: Sequence[str],
    count_cols: Sequence[str] = (),
    separator: str = "",
) -> DataFrame:
    """For each ``key``, hash the parts of each text column in ``order`` as ``<name>_sha256``, and sum ``count_cols``.

    A part with a null ``order`` must be the only one for its key, and is hashed before the shuffle. SHA-256 cannot be
    parallelised, so the parts of any other key are streamed through an incremental hash without being buffered.
    """
    is_single = col(order).isNull()
    projected = df.select(
        key,
        *[
            when(is_single, sha2(name, 256))
            .otherwise(col(name))
            .alias(f"{name}_sha256")
            for name in text_cols
        ],
        *[col(name).cast("bigint") for name in count_cols],
        order,
    )
    schema = projected.drop(order).schema.toNullable()
    digest_cols = [f"{name}_sha256" for name in text_cols]
    arrow_schema = to_arrow_schema(schema)

    def digest_group(rows: Iterator[dict]) -> dict:
        acc = next(rows)
        if acc[order] is None:
            return acc
        hashers = {name: hashlib.sha256(acc[name].encode()) for name in digest_cols}
        for row in rows:
            acc |= {name: acc[name] + row[name] for name in count_cols}
            for name, hasher in hashers.items():
                hasher.update((separator + row[name]).encode())
        return acc | {name: hasher.hexdigest() for name, hasher in hashers.items()}

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            digest_group(group) for _, group in groupby(rows, lambda row: row[key])
        )
        for results in batched(digests, RESULTS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(results), arrow_schema)

    return (
        projected.repartition(key)
        .sortWithinPartitions(key, order)
        .mapInArrow(digest_partition, schema)
    )
