import os

import pytest
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tripmart.llm import queries
from tripmart.llm.tokenizing import Vocabulary


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


@pytest.fixture(scope="session")
def byte_vocabulary(tokenizer_dir: str) -> Vocabulary:
    return Vocabulary.load(queries.BYTE_VOCABULARY, tokenizer_dir)


@pytest.fixture(scope="session")
def word_vocabulary(tokenizer_dir: str) -> Vocabulary:
    return Vocabulary.load(queries.WORD_VOCABULARY, tokenizer_dir)


@pytest.fixture(scope="session")
def byte_tokenizer(tokenizer_dir: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(tokenizer_dir, queries.BYTE_VOCABULARY))


@pytest.fixture(scope="session")
def word_tokenizer(tokenizer_dir: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(tokenizer_dir, queries.WORD_VOCABULARY))


@pytest.fixture(scope="session")
def corpus_dir(city_dir: str) -> str:
    """Return the path to a corpus of 1,000 documents in four languages, with labels and a benchmark."""
    return city_dir


@pytest.fixture(scope="session")
def corpus(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return queries.read_table(spark, corpus_dir, "documents")


@pytest.fixture(scope="session")
def corpus_texts(corpus: DataFrame) -> dict[int, str]:
    return dict(sorted(corpus.select("doc_id", "text").collect()))
