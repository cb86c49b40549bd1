import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture
def documents(spark):
    """Makes a documents table from (doc_id, text) pairs, with columns whose names operators use too."""
    def make(rows):
        rows = [(doc_id, text, "en", f"host{doc_id % 3}", 7, "mine") for doc_id, text in rows]
        return spark.createDataFrame(
            rows, "doc_id long, text string, lang string, source string, hash long, ids string").repartition(3)
    return make
