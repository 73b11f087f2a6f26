"""The folder of tokenizer files that the corpus tests share."""

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of tokenizer files")
    return Path(os.environ["TOKENIZER_DIR"])
