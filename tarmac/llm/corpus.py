"""Helpers for corpus tables and the vocabulary files that some operators read.

A corpus is a directory of Parquet tables:

- ``documents``: doc_id, text, lang, source, n_chars
- ``labels``: doc_id, quality and toxic (0 or 1), for a subset of the documents
- ``benchmark``: item_id, text
- ``conversations``: conv_id, turn, role, text
- ``embeddings``: vec_id, embedding
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, corpus: str, table: str) -> DataFrame:
    """Read the table at ``<corpus>/<table>.parquet``."""
    return spark.read.parquet(f"{corpus.rstrip('/')}/{table}.parquet")


def with_text(df: DataFrame, text: Column) -> DataFrame:
    """Replace ``text`` in the ``document`` struct and return the struct's fields as columns.

    If the struct has an ``n_chars`` field, it is recomputed for rows whose text changed.
    """
    document = F.col("document")
    new_text = F.col("new")
    updated = document.withField("text", new_text)
    if "n_chars" in df.schema["document"].dataType.names:
        n_chars = F.when(new_text != document["text"], F.length(new_text)).otherwise(
            document["n_chars"]
        )
        updated = updated.withField("n_chars", n_chars)
    return (
        df.select(document, text.alias("new"))
        .select(updated.alias("row"))
        .select("row.*")
    )


def resolve_vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory, name)
