import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string"


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def table(spark):
    """A documents table of ``(doc_id, text, source)`` rows, with an extra column."""

    def build(rows):
        full = [(i, t, "en", s, len(t) if t is not None else None, "extra") for i, t, s in rows]
        return spark.createDataFrame(full, SCHEMA)

    return build


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up texts: null, empty, blank, very long, repeated, with null ids and sources."""
    long = " ".join(f"word{i % 977} and{i}" for i in range(30_000))
    texts = [None, "", "  \n\t ", "Hello, world!", "hello world", "a", "Ünïcode ’quotes’ \x01 \x1f 数字 12", long, "end <|endoftext|> of<|startoftext|>text"]
    rows = [(i, text, ("b", "a", None)[i % 3]) for i, text in enumerate(texts)]
    return rows + [(3, "Hello, world!", "b"), (20, "Hello, world!", "a"), (None, "Hello, world!", None), (None, None, None)]
