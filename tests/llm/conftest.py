import os

import pytest

from wardscore.llm.queries import TOKENIZER_FILE


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}",
            pytrace=False,
        )
    return f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
