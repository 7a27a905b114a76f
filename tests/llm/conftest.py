"""Small document tables with odd rows, and the folder of public tokenizers."""

from __future__ import annotations

import os

import pytest

# Columns whose names the operators also use for their own steps.
CLASHING = ("row", "size", "hash", "score", "shard", "spans", "fingerprint", "keep_id", "pack_group", "base", "copies",
            "count", "key", "sequence_id", "marked_key", "component_id")


@pytest.fixture(scope="session")
def documents(spark):
    """A builder of document tables: (doc_id, text) pairs, with nulls and clashing names in the other columns."""
    def build(rows):
        fields = ", ".join(f"`{name}` string" for name in CLASHING)
        return spark.createDataFrame([(*row, *([None, "x"] * 8)) for row in rows], f"doc_id long, text string, {fields}")
    return build


# Invented texts: nothing, white space, repeated rows, mixed scripts, and one text far longer than the others.
ODD = [(1, None), (2, ""), (3, " \t\n"), (4, "Grüße aus Köln,  and then\nsome   more."), (4, "Grüße aus Köln,  and then\nsome   more."),
       (5, "it's 'reading' 12345 <|endoftext|>  　x́ Σίσυφος 日本語 🙂"), (6, "lorem ipsum dolor " * 20_000),
       (7, "x" * 50_000), (8, "one"), (9, "one two"), (-10, "a b c d e f")]


@pytest.fixture(scope="session")
def odd_documents(documents):
    return documents(ODD)


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents([])


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
