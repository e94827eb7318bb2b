"""Small documents tables that the tests build themselves, odd rows included."""

from __future__ import annotations

import os

import pytest

from presswork.llm.queries import tokenizer_file

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def tokenizer() -> str:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer_file()


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from {doc_id: text} or (doc_id, text) pairs."""

    def make(rows, lang: str | None = "en"):
        pairs = rows.items() if isinstance(rows, dict) else rows
        return spark.createDataFrame([(i, t, lang, "made up", len(t or "")) for i, t in pairs], DOCUMENTS)

    return make


@pytest.fixture(scope="session")
def clashing(spark):
    """The same table with further columns whose names the operators use themselves."""

    def add(docs):
        return docs.selectExpr("*", "'x' as fingerprint", "1 as length", "2 as position", "'y' as digest", "3 as keep_id",
                               "true as kept", "4 as start", "5 as rows_of_id", "'z' as passage", "0.5 as score")

    return add
