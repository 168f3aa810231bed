"""Build a trie of shared conversation prefixes to measure how much a prefix cache or a merged tree would save.

Conversations are split into blocks of a fixed number of turns and grouped by a cumulative digest of their blocks. If
only one distinct block follows a prefix, its turns form a chain and inherit the group's aggregates. Only diverging
sibling blocks are regrouped turn by turn.

A node's *owner* is the smallest ``conv_id`` passing through it. Given the depth at which each conversation becomes an
owner, every subtree metric is a sum over the conversations at the subtree's root. Two such aggregation passes are
therefore enough, regardless of trie depth.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    count_if,
    element_at,
    greatest,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sha2,
    shiftright,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from modelyard.functions.columns import ColumnLike, as_column
from modelyard.functions.numbers import integer_divide
from modelyard.llm.batches import sanitise_text
from modelyard.operators.joins import attach_columns, join_lookup
from modelyard.operators.ordering import OrderedGroups, with_position
from modelyard.runtime import stash

# A prefix digest is the sum of its position-dependent block digests, so slices of a long conversation can be summed in
# parallel. It consists of three signed 43-bit words, which leaves headroom against overflow.
STEM_WORDS = ["stem_0", "stem_1", "stem_2"]
SPARE_BITS = 21


class PrefixTrie(NamedTuple):
    """``endings`` maps each ``conv_id`` to its terminal ``node``. ``nodes`` has one row per distinct prefix:

    - ``node``, ``parent``: the keys of the node and its parent; the root has no text and a null parent
    - ``conv_id``, ``parent_conv_id``: the smallest conversation id with this prefix, and with the parent's prefix
    - ``depth``, ``n_convs``, ``n_children``: the number of turns, conversations with this prefix, and child nodes
    - ``n_leaves``: the number of leaves in the subtree, which includes the node itself
    - ``saved_tokens``: the tokens saved by processing the subtree once instead of once per conversation
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: ColumnLike | None = None,
    block_turns: int = 4,
) -> PrefixTrie:
    """Build a trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``. Only text digests are shuffled.

    ``tokens`` gives a turn's size and must depend only on its role and text; it defaults to the full text length in
    code points. ``conversations`` may list additional ids; those without turns end at the root.

    A null role or text is treated as empty, null turns sort first, and ties are broken by role, then text. Duplicate
    rows count as separate turns. Rows with a null ``conv_id`` are dropped and extra columns are ignored. With no
    conversations, the trie has no nodes.
    """
    if block_turns < 1:
        raise ValueError("A block must hold at least one turn.")
    blocks = _build_chained_blocks(
        _index_turns(turns, conversations, tokens), block_turns
    )
    last_blocks = blocks.filter("NOT continues")
    endings = last_blocks.select("conv_id", _prefix_key(F.size("turns")).alias("node"))
    return PrefixTrie(
        _compute_node_stats(
            join_lookup(blocks, _find_branch_points(blocks), ["conv_id"]), block_turns
        ),
        endings,
    )


def _index_turns(
    turns: DataFrame, conversations: DataFrame | None, tokens: ColumnLike | None
) -> DataFrame:
    """Return each turn's ``depth``, ``digest`` and ``tokens``, plus empty root rows at depth 0, possibly duplicated."""
    size = (
        length(sanitise_text("text"))
        if tokens is None
        else greatest(as_column(tokens), lit(0))
    )
    conv_id = col("conv_id").cast("bigint")
    message = struct(
        sanitise_text("role").alias("role"), sanitise_text("text").alias("text")
    ).alias("said")
    rows = turns.select(
        conv_id, "turn", message, size.cast("bigint").alias("tokens")
    ).filter("conv_id IS NOT NULL")

    tied_turns = stash(rows.groupBy("conv_id", "turn").count().filter("count > 1"))
    content = concat_ws(":", length("said.role"), "said.role", "said.text")
    hashed_turns = join_lookup(rows, tied_turns, ["conv_id", "turn"]).select(
        "conv_id",
        "turn",
        when(col("count").isNotNull(), col("said")).alias("tie"),
        monotonically_increasing_id().alias("copy"),
        substring(unhex(sha2(content, 256)), 1, 16).alias("digest"),
        "tokens",
    )
    indexed_turns = with_position(
        stash(hashed_turns), ["turn", "tie", "copy"], ["conv_id"]
    )

    ids = rows.select("conv_id")
    ids = (
        ids
        if conversations is None
        else ids.union(conversations.select(conv_id).dropna())
    )
    roots = ids.select("conv_id", lit(0), lit(b""), lit(0))
    return indexed_turns.select(
        "conv_id", (col("position") + 1).alias("depth"), "digest", "tokens"
    ).union(roots)


def _build_chained_blocks(indexed_turns: DataFrame, block_turns: int) -> DataFrame:
    """Group each conversation into blocks of ``turns``, each with its preceding prefix digest and ``tokens_before``.

    A block ``diverges`` if a different block follows the same prefix, and ``continues`` unless it ends a conversation.
    """
    sorted_turns = sort_array(collect_set(struct("depth", "digest", "tokens"))).alias(
        "turns"
    )
    blocks = stash(
        indexed_turns.groupBy(
            "conv_id", integer_divide("depth", block_turns).alias("block")
        ).agg(sorted_turns)
    )
    chain = OrderedGroups.of(blocks, ["block"], ["conv_id"]).following(
        "continues", "block"
    )
    for i, word in enumerate(STEM_WORDS):
        chain = chain.sum_before(word, _digest_word(i, col("turns")))
    chain = chain.sum_before("tokens_before", _sum_tokens(col("turns")))
    chained = stash(
        chain.rows().withColumns(
            {"continues": col("continues").isNotNull(), "n_convs": lit(1)}
        )
    )

    siblings = chained.groupBy(*STEM_WORDS).agg(
        (count_distinct(_prefix_key(F.size("turns"))) > 1).alias("diverges")
    )
    return stash(
        join_lookup(chained, stash(siblings.filter("diverges")), STEM_WORDS).fillna(
            False, "diverges"
        )
    )


def _aggregate_nodes(
    blocks: DataFrame, aggregations: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Return one row per node, applying ``aggregations`` (sum, min or max) over its conversations."""
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in aggregations.items()]
    groups = blocks.groupBy(*STEM_WORDS, "turns", "tokens_before", "diverges").agg(
        *agg_exprs
    )
    offset = col("offset")
    node_columns = {
        "node": _prefix_key(offset + 1),
        "parent": when(col("turn.depth") > 0, _prefix_key(offset)),
        "depth": col("turn.depth"),
        "tokens_before": col("tokens_before")
        + _sum_tokens(F.slice("turns", 1, offset)),
    }
    exploded = groups.select(
        "*", posexplode("turns").alias("offset", "turn")
    ).withColumns(node_columns)
    regrouped = exploded.filter("diverges").groupBy(*node_columns).agg(*agg_exprs)
    return exploded.filter("NOT diverges").select(*regrouped.columns).union(regrouped)


def _find_branch_points(blocks: DataFrame) -> DataFrame:
    """Find where each conversation diverges from all conversations with smaller ids, if it does.

    ``own_depth`` is the depth of the first node it owns, and ``branches_from`` is the owner of that node's parent.
    ``shared_tokens`` counts the tokens before that node, and ``n_leaves`` is 1 if the conversation owns a leaf.
    """
    aggregations = {"conv_id": F.min, "n_convs": F.sum, "reach": F.max}
    nodes = _aggregate_nodes(blocks.withColumn("reach", _known_depth()), aggregations)
    owner_stats = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("own_depth"),
        F.min("tokens_before").alias("shared_tokens"),
        min_by("parent", "depth").alias("node"),
        count_if(col("reach") == col("depth")).alias("n_leaves"),
    )
    shared_nodes = nodes.filter("n_convs > 1").select(
        "node", col("conv_id").alias("branches_from")
    )
    branches = join_lookup(stash(owner_stats), stash(shared_nodes), ["node"]).drop(
        "node"
    )

    total_tokens = col("tokens_before") + _sum_tokens(col("turns"))
    all_convs = attach_columns(blocks.filter("NOT continues"), branches, "conv_id")
    return stash(
        all_convs.withColumn(
            "shared_tokens", coalesce("shared_tokens", total_tokens)
        ).select(*branches.columns)
    )


def _compute_node_stats(blocks: DataFrame, block_turns: int) -> DataFrame:
    """Compute node metrics. A node's owner has its minimum ``own_depth``, ``shared_tokens`` and ``branches_from``."""
    first_depth = col("turns")[0]["depth"]
    owns_child = {
        f"children_{offset}": when(
            (first_depth + offset + 1).between(col("own_depth"), _known_depth()), 1
        ).otherwise(0)
        for offset in range(block_turns)
    }
    aggregations = dict.fromkeys(
        ["conv_id", "own_depth", "branches_from", "owner_shared"], F.min
    )
    aggregations |= dict.fromkeys(
        ["n_convs", "n_leaves", "shared_tokens", *owns_child], F.sum
    )
    nodes = _aggregate_nodes(
        blocks.withColumns(owns_child | {"owner_shared": col("shared_tokens")}),
        aggregations,
    )
    return nodes.selectExpr(
        "node",
        "parent",
        "conv_id",
        "depth",
        "CASE WHEN depth > own_depth THEN conv_id WHEN depth > 0 THEN branches_from END AS parent_conv_id",
        "n_convs",
        f"array({', '.join(owns_child)})[depth % {block_turns}] AS n_children",
        "n_leaves",
        "shared_tokens - owner_shared - (n_convs - 1) * tokens_before AS saved_tokens",
    )


def _digest_word(word_index: int, turns: Column) -> Column:
    return shiftright(xxhash64(lit(word_index), turns), SPARE_BITS)


def _prefix_key(n_turns: Column) -> Column:
    """Return the key of the node reached after the first ``n_turns`` turns of a block."""
    words = [
        col(word) + _digest_word(i, F.slice("turns", 1, n_turns))
        for i, word in enumerate(STEM_WORDS)
    ]
    return when(n_turns > 0, concat_ws(":", *words)).otherwise(
        concat_ws(":", *STEM_WORDS)
    )


def _sum_tokens(turns: Column) -> Column:
    return aggregate(
        turns, lit(0).cast("bigint"), lambda total, turn: total + turn["tokens"]
    )


def _known_depth() -> Column:
    """Return the lower bound on a conversation's depth implied by the current block."""
    return element_at("turns", -1)["depth"] + col("continues").cast("int")
