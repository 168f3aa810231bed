import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import tokenizers

from modelyard.llm.queries import load_standard_vocabulary
from modelyard.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return load_standard_vocabulary()


@pytest.fixture(scope="session")
def library_tokenizer() -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus(data_dir) -> dict[int, str]:
    """Return the text of each test document, keyed by document ID."""
    documents = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist()))
