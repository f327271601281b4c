from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from flowsift.llm.byte_pairs import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
