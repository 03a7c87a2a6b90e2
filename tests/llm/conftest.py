"""Fixtures for the corpus operators."""

import os
from pathlib import Path

import pytest

from wattlake import session


@pytest.fixture(scope="session")
def tokenizer_files() -> Path:
    """Return the directory of public tokenizer files, set by `TOKENIZER_DIR`."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "Set TOKENIZER_DIR to the folder that holds word_bpe_49k.json and byte_bpe_50k.json."
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def plans(monkeypatch, capsys):
    """Provide a function that returns the physical plans of all materialized steps, then of the given DataFrame."""
    write_table = session.write_table

    def explain_and_write(df, path):
        df.explain()
        return write_table(df, path)

    def capture_plans(df) -> str:
        df.explain()
        return capsys.readouterr().out

    monkeypatch.setattr(session, "write_table", explain_and_write)
    return capture_plans
