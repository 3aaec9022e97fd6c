"""Helpers for building small test corpora. All text is synthetic."""

import hashlib
import random
import string

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "É ß 😀 é\x1c\ufeff",
    "a\x00b\r\nc",
    "12 345",
    "?!",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "document row new key index spans leaks toxicity count node target least component_id "
    "n_shingles label content page grade run place part pieces sequence_id vector score a.b"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents(spark, texts, ids=None):
    """Create a DataFrame with one document per text, numbered from 0 unless ``ids`` are given."""
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (id_, text, None, None, text and len(text) or 0)
        for id_, text in zip(ids, texts)
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"map('mine', 1) AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def random_words(seed, count, letters="abcdefghijklmnop"):
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(count)]


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def uses_python_workers(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
