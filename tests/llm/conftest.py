import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_file():
    """A vocabulary of byte strings and ranks, in the folder of public tokenizers."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
