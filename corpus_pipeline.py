"""Turn raw documents into packed training sequences: filter by quality, deduplicate, redact secrets and pack.

Each stage takes a session, the previous stage's output and the input table directory. All stages but the last preserve
the input schema. Texts are never truncated, and extra columns are supported regardless of their names. Every stage
returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from modelyard.llm.packing import pack_texts
from modelyard.llm.quality import fit_quality_model, grades_from_flags, select_documents
from modelyard.llm.queries import load_standard_vocabulary
from modelyard.llm.secret_scan import redact_secrets
from modelyard.llm.text_duplicates import drop_near_duplicates
from modelyard.runtime import own_scratch, scratch_path, ensure_min_partitions
from modelyard.sources.output import OutputStore
from modelyard.sources.tables import read_table


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are unlikely to be junk or toxic. Null and blank texts are dropped.

    Each row is scored on its text alone, so duplicate rows are either all kept or all dropped.
    """
    training_docs, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return select_documents(
        ensure_min_partitions(docs),
        fit_quality_model(training_docs, grades_from_flags(labels)),
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the first document of each group that shares 80% of its five-word shingles.

    Rows with a blank text, null text or null id are always kept. For duplicate rows or ids, the first row ordered by
    text is kept.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask all plaintext and encoded secrets, and recompute ``n_chars`` if the column exists.

    All rows are kept, including duplicates. Null and empty texts are unchanged.
    """
    length_columns = {
        name: length("text").cast(dtype)
        for name, dtype in docs.dtypes
        if name == "n_chars"
    }
    return redact_secrets(docs).withColumns(length_columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of 2,048 tokens. A null or empty text produces one row with no sequence.

    Ties on length are broken by id, a null source conflicts with no source, and duplicate rows are each packed.
    """
    return pack_texts(ensure_min_partitions(docs), load_standard_vocabulary())


STAGES = [
    ("quality", select_by_quality),
    ("near_duplicates", deduplicate),
    ("secrets", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each result is written as Parquet under the stage name and read back.

    The returned positions refer to the texts in the ``secrets`` output. ``output_dir`` defaults to the shared scratch
    directory. A stage's scratch tables are removed as soon as its result is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    output = OutputStore(spark, output_dir or scratch_path(spark, "corpus"))
    for name, stage in STAGES:
        with own_scratch(spark):
            docs = output.table(name, stage(spark, docs, sf_dir))
    return docs
