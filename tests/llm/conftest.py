"""Corpus test fixtures. Set ``TOKENIZER_DIR`` to the directory containing the tokenizer files."""

import pytest
from tokenizers import Tokenizer

from playmart.llm import queries
from playmart.llm.tokenizer import resolve_tokenizer_path


@pytest.fixture(scope="session")
def word_path():
    return resolve_tokenizer_path(queries.WORD_TOKENIZER)


@pytest.fixture(scope="session")
def byte_path():
    return resolve_tokenizer_path(queries.BYTE_TOKENIZER)


def _load_reference_encoder(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def word_ids(word_path):
    return _load_reference_encoder(word_path)


@pytest.fixture(scope="session")
def byte_ids(byte_path):
    return _load_reference_encoder(byte_path)


@pytest.fixture(scope="session")
def corpus_dir(sample_data):
    return str(sample_data / "sf0.01")
