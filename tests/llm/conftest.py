import pytest
import tokenizers

from roomtally.llm.bulk_tokenizer import BulkTokenizer
from roomtally.operators import joins
from tests.llm.support import vocabulary_file


@pytest.fixture(scope="session")
def tokenizer():
    return BulkTokenizer()


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes text to reference token IDs with the `tokenizers` library."""
    reference_tokenizer = tokenizers.Tokenizer.from_file(vocabulary_file())
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture
def as_if_large(monkeypatch):
    """Force the large-corpus code paths: disable broadcast joins and salt hot keys."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 20)
