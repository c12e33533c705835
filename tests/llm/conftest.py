import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_dir():
    """The folder of public tokenizer files."""
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a small documents table from texts; ids are the positions times three."""

    def build(texts, **more):
        rows = [(3 * i, t, "en", "made", len(t or "")) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3)

    return build
