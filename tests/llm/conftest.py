import os

import pytest

from tests.llm.corpus import write_corpus


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ.get("TOKENIZER_DIR") or pytest.fail(
        "set TOKENIZER_DIR to the folder of vocabulary files"
    )


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"))


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), empty=True)
