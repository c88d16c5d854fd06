import pytest
from tokenizers import Tokenizer

from rationlens.llm.bpe import BpeTokenizer, resolve_tokenizer_path
from rationlens.llm.queries import BPE_FILE


@pytest.fixture(scope="session")
def tokenizer() -> BpeTokenizer:
    return BpeTokenizer.from_file(resolve_tokenizer_path(BPE_FILE))


@pytest.fixture(scope="session")
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(resolve_tokenizer_path(BPE_FILE)))
