import pytest

from plantseries.llm.bpe import BytePairCodec
from plantseries.llm.corpus import get_tokenizer_path
from plantseries.llm.queries import BPE_VOCABULARY


@pytest.fixture(scope="session")
def codec():
    return BytePairCodec.from_file(get_tokenizer_path(BPE_VOCABULARY))
