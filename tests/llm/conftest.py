from __future__ import annotations

import os

import pytest

from livetally.llm.queries import TOKENIZER_FILE, read_documents


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="session")
def sample_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(spark, sample_dir) -> dict[int, str]:
    return dict(read_documents(spark, sample_dir).select("doc_id", "text").collect())
