from __future__ import annotations

from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from weirhouse.llm.byte_bpe import ByteBpe, vocabulary_path
from weirhouse.llm.queries import TRAINING_VOCABULARY


@pytest.fixture(scope="session")
def byte_bpe() -> ByteBpe:
    return ByteBpe(vocabulary_path(TRAINING_VOCABULARY))


@pytest.fixture(scope="session")
def library_ids() -> Callable[[str | None], list[int]]:
    """Return a reference encoder that maps text to token ids using the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(str(vocabulary_path(TRAINING_VOCABULARY)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
