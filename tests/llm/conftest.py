"""Shared fixtures for the corpus operator tests."""

import pytest
from tokenizers import Tokenizer

from fundtally.llm.queries import TOKENIZER
from fundtally.llm.tokenizing import get_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer_path():
    return get_tokenizer_path(TOKENIZER)


@pytest.fixture(scope="session")
def plain_ids(tokenizer_path):
    """Return a function that encodes text to token ids by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def in_small_parts(settings):
    """Disable partition coalescing and shrink Arrow batches so that groups span partition and batch boundaries."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        }
    )
