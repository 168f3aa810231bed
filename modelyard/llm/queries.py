"""Table-level queries built on the operators. Each takes a DataFrame, or a session and a Parquet data directory."""

import hashlib
import os
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    octet_length,
    sha2,
    size,
    transform,
)

from modelyard.llm.batches import map_column, sanitise_text
from modelyard.llm.chat import content_part, format_chats
from modelyard.llm.chunked_encoding import ChunkedTokenizer
from modelyard.llm.digests import digest_chats, digest_trie
from modelyard.llm.hard_negatives import mine_hard_negatives
from modelyard.llm.licenses import scan_licenses
from modelyard.llm.neighbours import find_nearest_neighbours
from modelyard.llm.packing import pack_texts
from modelyard.llm.prefix_trie import build_prefix_trie
from modelyard.llm.quality import fit_quality_model, grade_documents, grades_from_flags
from modelyard.llm.ranks import Ranks
from modelyard.llm.secret_scan import SECRET_RULES, scan_secrets
from modelyard.llm.text_duplicates import Resemblance, find_near_duplicate_texts
from modelyard.llm.token_counts import count_tokens
from modelyard.llm.token_ids import Tokenizer
from modelyard.llm.vector_duplicates import find_near_duplicate_vectors
from modelyard.llm.vocabulary import Vocabulary
from modelyard.runtime import ensure_min_partitions
from modelyard.sources.tables import read_table

TOKEN_LIMIT = 1_024
QUERY_ID_STRIDE = 50


def load_standard_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50,257-token byte-level vocabulary from ``tokenizer_dir``, which defaults to $TOKENIZER_DIR."""
    return Vocabulary.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def load_standard_ranks(tokenizer_dir: str | None = None) -> Ranks:
    """Load the same vocabulary as ``load_standard_vocabulary`` in rank format, which omits the special token."""
    return Ranks.load(
        os.path.join(
            tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"
        )
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 1,024-token context window."""
    documents = _read_documents(spark, data_dir).withColumn(
        "n_bytes", octet_length(sanitise_text("text")).cast("bigint")
    )
    counts = count_tokens(documents, load_standard_vocabulary())
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts, a digest of its plaintext matches, and all spans including key names."""
    scanned = scan_secrets(_read_documents(spark, data_dir), whole_matches=True)
    plaintext = F.filter("secrets", lambda secret: size(secret["encodings"]) == 0)

    def count_by_kind(kind: str) -> Column:
        return (
            size(F.filter(plaintext, lambda secret: secret["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *[count_by_kind(rule.kind) for rule in SECRET_RULES],
        sha2(format_spans(plaintext), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        (size("secrets") - size(plaintext)).cast("bigint").alias("n_encoded"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is a multiple of 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    neighbours = find_nearest_neighbours(
        embeddings.filter(col("vec_id") % QUERY_ID_STRIDE == 0), embeddings, k=5
    )
    return neighbours.withColumnRenamed("neighbour_id", "vec_id")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect full licence texts and licence notices in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences that mix sources and contain no duplicate texts."""
    return pack_texts(
        _read_documents(spark, data_dir, "source"), load_standard_vocabulary()
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents that share at least 80% of their word bigrams."""
    return find_near_duplicate_texts(
        _read_documents(spark, data_dir), Resemblance(shingle_words=2)
    )


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded = Tokenizer(spark, load_standard_vocabulary()).round_trip("text")
    digests = map_column(
        _digest_round_trip,
        "struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>",
        encoded,
    )
    return (
        _read_documents(spark, data_dir)
        .select("doc_id", digests.alias("digests"))
        .select("doc_id", "digests.*")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents, then predict each document's expected grade and probability of being clean."""
    ratings = grades_from_flags(read_table(spark, data_dir, "labels"))
    model = fit_quality_model(read_table(spark, data_dir, "documents"), ratings)
    return grade_documents(_read_documents(spark, data_dir), model).drop("text")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings connected by a cosine similarity of at least 0.95."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def document_byte_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rank-based token count and digests of its decimal token ids and decoded bytes."""
    tokenizer = ChunkedTokenizer(spark, load_standard_ranks())
    return tokenizer.encode(_read_documents(spark, data_dir)).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def formatted_chat_digests(turns: DataFrame) -> DataFrame:
    """Format plain-text conversations, then hash the turns and training target text parsed back from the output."""
    return digest_chats(
        format_chats(
            turns.withColumn("parts", array(content_part("text", text="text")))
        )
    )


def hard_negative_triplets(embeddings: DataFrame) -> DataFrame:
    """Mine three hard negatives for each of the five positives of every embedding whose id is a multiple of 50."""
    return mine_hard_negatives(
        embeddings.filter(col("vec_id") % QUERY_ID_STRIDE == 0), embeddings
    )


def prefix_trie_digests(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return the metrics of each conversation prefix and a digest of the conversations that end there."""
    return digest_trie(build_prefix_trie(turns, conversations))


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return ensure_min_partitions(
        read_table(spark, data_dir, "documents").select(
            "doc_id", "text", *extra_columns
        )
    )


def _digest_round_trip(rows: pa.StructArray) -> pa.Array:
    ids, decoded = rows.flatten()
    values = ids.values.to_numpy().astype("<u4")
    packed = (values[start:end] for start, end in pairwise(ids.offsets.to_pylist()))
    digests = [
        pa.array(
            [hashlib.sha256(content).hexdigest() for content in column], pa.string()
        )
        for column in (packed, decoded.cast(pa.binary()).to_pylist())
    ]
    counts = ids.value_lengths().cast(pa.int64())
    return pa.StructArray.from_arrays(
        [counts, *digests], ["n_tokens", "ids_sha256", "decoded_sha256"]
    )
