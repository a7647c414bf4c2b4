import os

import pytest
from pyspark.sql import Row

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def docs_of(spark):
    """A table of documents from texts or (doc_id, text, source) rows."""
    def make(rows):
        rows = [row if isinstance(row, tuple) else (i, row, "s") for i, row in enumerate(rows)]
        return spark.createDataFrame([(i, text, "en", source, None if text is None else len(text))
                                      for i, text, source in rows], DOCS)
    return make


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def texts(data_dir):
    """All texts of the smallest table and some that break naive code."""
    import duckdb

    rows = duckdb.connect().execute(f"SELECT text FROM '{data_dir}/sf0.001/documents.parquet' ORDER BY doc_id").fetchall()
    odd = [None, "", " ", "\n\n", "a", "Á café İSTANBUL ΣΑΣ", "x\x1cy \x1fz", "it's we'll I'M",
           "<|endoftext|>a <|startoftext|><|endoftext|> b<|endoftext|>", "漢字かな交じり文", "🙂🙂 🏳️‍🌈", "a▁b ▁ ▁▁c", "aaaaaaa aaaaaaaa",
           "1234567890", "  x　y", "word " * 3000, "x" * 5000, "tab\tand\r\nlines\x0b\x0c."]
    return [text for text, in rows] + odd
