import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def documents(spark):
    """Makes a small documents table of (doc_id, text) or (doc_id, text, lang) rows."""

    def make(rows, more=""):
        full = [(r[0], r[1], r[2] if len(r) > 2 else "en", "s", len(r[1] or ""), *r[3:]) for r in rows]
        return spark.createDataFrame(full, SCHEMA + more)

    return make
