"""One CLI command per operator, each reading and writing Parquet. The output directory must not already exist."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import array

from modelyard.cli import main
from modelyard.llm import (
    chat,
    licenses,
    neighbours,
    packing,
    quality,
    secret_scan,
    token_counts,
)
from modelyard.llm.chunked_encoding import ChunkedTokenizer
from modelyard.llm.hard_negatives import Mining, mine_hard_negatives
from modelyard.llm.prefix_trie import build_prefix_trie
from modelyard.llm.ranks import STANDARD_PATTERN, Ranks
from modelyard.llm.text_duplicates import Resemblance, find_near_duplicate_texts
from modelyard.llm.token_ids import Tokenizer
from modelyard.llm.vector_duplicates import SortedPasses, find_near_duplicate_vectors
from modelyard.llm.vocabulary import Vocabulary


def count_tokens(
    spark: SparkSession, documents: str, tokenizer_file: str, result: str
) -> None:
    """Count the tokens in each document's text."""
    counts_df = token_counts.count_tokens(
        spark.read.parquet(documents), Vocabulary.load(tokenizer_file)
    )
    counts_df.drop("text").write.parquet(result)


def encode(
    spark: SparkSession, documents: str, tokenizer_file: str, result: str
) -> None:
    """Replace each document's text with its token ids."""
    ids = Tokenizer(spark, Vocabulary.load(tokenizer_file)).encode("text")
    spark.read.parquet(documents).withColumn("ids", ids).drop("text").write.parquet(
        result
    )


def scan_secrets(
    spark: SparkSession, documents: str, result: str, redact: bool = False
) -> None:
    """List the secrets in each document's text, or write the documents with their secrets redacted."""
    df = spark.read.parquet(documents)
    (
        secret_scan.redact_secrets(df)
        if redact
        else secret_scan.scan_secrets(df).drop("text")
    ).write.parquet(result)


def scan_licenses(
    spark: SparkSession, documents: str, result: str, more_licenses: str | None = None
) -> None:
    """Detect each document's licences. An optional table of license, category and text extends the catalogue."""
    catalogue = licenses.known_licenses(spark)
    if more_licenses:
        catalogue = catalogue.unionByName(
            spark.read.parquet(more_licenses), allowMissingColumns=True
        )
    licenses.scan_licenses(spark.read.parquet(documents), catalogue).write.parquet(
        result
    )


def grade(
    spark: SparkSession,
    documents: str,
    ratings: str,
    result: str,
    min_grade: float = quality.CLEAN,
) -> None:
    """Grade all documents with a quality model trained on a table of doc_id and grade."""
    df = spark.read.parquet(documents)
    model = quality.fit_quality_model(df, spark.read.parquet(ratings))
    quality.grade_documents(df, model, min_grade).drop("text").write.parquet(result)


def group_texts(
    spark: SparkSession,
    documents: str,
    result: str,
    words: int = 5,
    threshold: float = 0.8,
) -> None:
    """Group documents with near-duplicate text."""
    find_near_duplicate_texts(
        spark.read.parquet(documents), Resemblance(words, threshold)
    ).write.parquet(result)


def group_vectors(
    spark: SparkSession, embeddings: str, result: str, threshold: float = 0.95
) -> None:
    """Group near-duplicate embeddings."""
    find_near_duplicate_vectors(
        spark.read.parquet(embeddings), SortedPasses(threshold)
    ).write.parquet(result)


def search(
    spark: SparkSession, queries: str, embeddings: str, result: str, k: int = 5
) -> None:
    """Find the k nearest embeddings for each query."""
    neighbours.find_nearest_neighbours(
        spark.read.parquet(queries), spark.read.parquet(embeddings), k
    ).write.parquet(result)


def format_chats(spark: SparkSession, turns: str, result: str) -> None:
    """Format conversations whose turns contain either typed content parts or plain text."""
    df = spark.read.parquet(turns)
    if "parts" not in df.columns:
        df = df.withColumn("parts", array(chat.content_part("text", text="text")))
    chat.format_chats(df).write.parquet(result)


def pack(
    spark: SparkSession,
    documents: str,
    tokenizer_file: str,
    result: str,
    capacity: int = 2_048,
) -> None:
    """Pack the documents' tokens into training sequences."""
    packing.pack_texts(
        spark.read.parquet(documents), Vocabulary.load(tokenizer_file), capacity
    ).write.parquet(result)


def encode_by_rank(
    spark: SparkSession,
    documents: str,
    rank_file: str,
    result: str,
    pattern: str = STANDARD_PATTERN,
) -> None:
    """Tokenize each document's text using a token rank file."""
    ChunkedTokenizer(spark, Ranks.load(rank_file, pattern)).encode(
        spark.read.parquet(documents)
    ).write.parquet(result)


def mine_negatives(
    spark: SparkSession,
    anchors: str,
    embeddings: str,
    result: str,
    positives: int = 5,
    negatives: int = 3,
) -> None:
    """Mine positives and hard negatives for each anchor from labelled embeddings."""
    input_dfs = map(spark.read.parquet, (anchors, embeddings))
    mine_hard_negatives(*input_dfs, Mining(positives, negatives)).write.parquet(result)


def prefix_trie(spark: SparkSession, turns: str, result: str) -> None:
    """Build a trie of conversation prefixes and write its tables of nodes and conversation endings."""
    for name, df in build_prefix_trie(spark.read.parquet(turns))._asdict().items():
        df.write.parquet(f"{result}/{name}")


JOBS = [
    *(count_tokens, encode, encode_by_rank, pack),
    *(scan_secrets, scan_licenses, grade, group_texts),
    *(group_vectors, search, mine_negatives),
    *(format_chats, prefix_trie),
]
COMMANDS = {job.__name__.replace("_", "-"): job for job in JOBS}

if __name__ == "__main__":
    main(jobs=COMMANDS, program="modelyard.llm")
