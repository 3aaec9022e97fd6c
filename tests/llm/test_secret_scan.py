"""Tests for secret scanning against a pure-Python reference. All credentials here are fake."""

import base64
import math
import random
import re
import string
from collections import Counter

from pyspark.sql import functions as F

from tarmac.llm.corpus import read_table
from tarmac.llm.secret_scan import (
    CHARACTER_CLASSES,
    redact_secrets,
    secret_findings,
    find_secret_spans,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    uses_python_workers,
    sha256,
    with_conflicting_columns,
)

SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
TOKEN = "q7Zx2LmP9vKd4RtY8wNc5HbJ"


def rule_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]


def entropy_spans(text):
    spans = []
    for char_class in CHARACTER_CLASSES:
        mask = [" "] * len(text or "")
        for start in range(len(mask) - char_class.window + 1):
            counts = Counter(text[start : start + char_class.window])
            entropy = -sum(
                n / char_class.window * math.log2(n / char_class.window)
                for n in counts.values()
            )
            if (
                counts.keys() <= set(char_class.alphabet)
                and entropy >= char_class.min_bits
            ):
                mask[start : start + char_class.window] = "#" * char_class.window
        spans += [
            (char_class.kind, *match.span())
            for match in re.finditer("#+", "".join(mask))
        ]
    return spans


def scan(spark, texts, **options):
    spans = make_documents(spark, texts).select(
        find_secret_spans(F.col("text"), **options)
    )
    assert not uses_python_workers(spans)
    return [[tuple(span) for span in doc_spans] for (doc_spans,) in spans.collect()]


def test_spans_match_naive_sliding_window_reference(spark):
    rng = random.Random(3)
    literals = [
        "token",
        "API_KEY",
        "Passwd'",
        " = ",
        ":",
        '"',
        "AKIA",
        " ",
        "😀é",
        "\n",
        "a" * 25,
        "ſecret=",
    ]
    alphabets = [
        "0123456789abcdef",
        string.ascii_uppercase,
        string.ascii_letters + "0189+/",
        "abc1",
    ]

    def make_fragment():
        random_text = "".join(rng.choices(rng.choice(alphabets), k=rng.randint(5, 45)))
        return rng.choice(literals) if rng.random() < 0.7 else random_text

    texts = ["".join(make_fragment() for _ in range(25)) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=secret= abcdefghijklmnop",
        "AKIA" + "B" * 13,
        "AKIA" + "B" * 14,
    ]
    expected = [
        sorted(rule_spans(t) + entropy_spans(t), key=lambda span: span[1])
        for t in texts
    ]
    assert len({kind for spans in expected for kind, _, _ in spans}) == 5
    assert scan(spark, texts, allow_list=()) == expected


def test_spans_in_long_encoded_files_match_naive_sliding_window_reference(spark):
    rng = random.Random(4)

    def make_sparse_file(num_runs):
        return b"".join(
            rng.randbytes(rng.randint(5, 40)) + bytes(rng.randint(0, 20))
            for _ in range(num_runs)
        )

    files = [
        make_sparse_file(1000),
        *map(rng.randbytes, [3000, *range(134, 142), *range(203, 210)]),
    ]
    texts = [
        text for file in files for text in (base64.b64encode(file).decode(), file.hex())
    ]
    expected = [
        sorted(rule_spans(t) + entropy_spans(t), key=lambda span: span[1])
        for t in texts
    ]
    assert len(expected[0]) > 500
    assert scan(spark, texts, allow_list=()) == expected


def test_allow_list_suppresses_false_positives_but_not_rule_matches(spark):
    benign = [
        "getBoundingClientRectWithJumpyFox",
        "org/quick-brown/fox_jumps/2016/lazy",
        "123e4567-e89b-12d3-a456-426614174f0c",
        f"sha256-{TOKEN}",
        f"{TOKEN}EXAMPLE",
    ]
    assert scan(spark, benign) == [[]] * len(benign)
    assert scan(spark, [TOKEN, f"secret={TOKEN}EXAMPLE"]) == [
        [("entropy_token", 0, 24)],
        [("assign", 0, 38)],
    ]


def test_long_texts_are_scanned_without_truncation(spark):
    many_matches = "é 0000111122223333 " * 20_000
    hyphenated = "word-" * 100_000 + "end"
    actual = scan(spark, [many_matches, f"{hyphenated} {TOKEN}"])
    assert actual[0] == rule_spans(many_matches)
    assert actual[1] == [("entropy_token", len(hyphenated) + 1, len(hyphenated) + 25)]


def test_redaction_replaces_only_secret_spans(spark):
    texts = [
        f"😀 token={TOKEN}\ufeff and {TOKEN}",
        f"{TOKEN} first",
        *EDGE_CASE_TEXTS,
        "x",
    ]
    documents = with_conflicting_columns(make_documents(spark, texts))
    redacted = redact_secrets(documents)
    assert redacted.dtypes == documents.dtypes and not uses_python_workers(redacted)
    first, second, *rest = redacted.collect()
    assert (first.text, first.n_chars) == ("😀 [SECRET]\ufeff and [SECRET]", 24)
    assert second.text == "[SECRET] first" and rest == documents.collect()[2:]
    assert redact_secrets(make_documents(spark, [])).isEmpty()


def test_sample_corpus_findings_match_reference(spark, sample_archive):
    texts = dict(
        read_table(spark, sample_archive, "documents")
        .select("doc_id", "text")
        .collect()
    )
    findings = secret_findings(spark, sample_archive).collect()
    assert len(findings) == len(texts) and sum(row.n_assign for row in findings) > 0
    for row in findings:
        spans = sorted(rule_spans(texts[row.doc_id]), key=lambda span: span[1])
        serialized = [":".join(map(str, span)) for span in spans]
        counts = Counter(kind for kind, _, _ in spans)
        assert row[1:5] == (
            *(counts[kind] for kind in SECRET_PATTERNS),
            sha256(",".join(serialized)),
        )
        assert set(serialized) <= set(row.spans.split(","))
