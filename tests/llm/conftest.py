import pytest

from tests.llm.corpus import write_corpus


@pytest.fixture
def corpus(tmp_path_factory):
    """Return a factory that writes the given corpus rows to a new data directory."""
    return lambda **rows_by_table: write_corpus(
        tmp_path_factory.mktemp("corpus"), **rows_by_table
    )
