"""Detect and redact credentials by pattern and entropy, using built-in Spark functions.

Detection uses only per-row column expressions, so a scan requires no shuffle.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.corpus import read_table, with_text
from tarmac.llm.expressions import let, record, replace_spans, prefix_sums

_SPANS_TYPE = "array<struct<start: int, end: int>>"
# Entropy uses fixed-point arithmetic so rounding errors cannot accumulate over a long candidate.
_UNITS_PER_BIT = 10**9
# Each step copies the accumulated spans, so long candidates are scanned in chunks.
_WINDOWS_PER_SLIDE = 256


@dataclass(frozen=True)
class SecretRule:
    """Flags matches of ``pattern`` whose ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def stretches(self, match: Column) -> Column:
        """Return one span covering the match, or an empty array if its group is too short."""
        is_valid = (
            F.length(F.regexp_extract(match, self.pattern, self.group))
            >= self.min_length
        )
        return _spans_or_empty(
            is_valid, F.array(record(start=F.lit(0), end=F.length(match)))
        )


@dataclass(frozen=True)
class CharacterClass:
    """Flags runs of ``alphabet`` where ``window`` characters reach ``min_bits`` of entropy."""

    kind: str
    alphabet: str
    window: int
    min_bits: float

    @property
    def pattern(self) -> str:
        """Regex matching candidates: runs of at least ``window`` characters from ``alphabet``."""
        return f"[{re.escape(self.alphabet)}]{{{self.window},}}"

    def stretches(self, candidate: Column) -> Column:
        """Return the spans of a candidate covered by high-entropy windows."""

        def scan_chunks(symbols: Column) -> Column:
            last_start = F.greatest(F.size(symbols) - self.window, F.lit(0))
            offsets = F.sequence(F.lit(0), last_start, F.lit(_WINDOWS_PER_SLIDE))
            return F.flatten(
                F.transform(offsets, lambda offset: self._slide(symbols, offset))
            )

        symbols = F.transform(
            F.split(candidate, ""),
            lambda char: F.position(char, F.lit(self.alphabet)) - 1,
        )
        return let(let(symbols, scan_chunks), _merge_spans)

    def _slide(self, symbols: Column, offset: Column) -> Column:
        """Find high-entropy spans in the chunk at ``offset``, updating counts incrementally.

        For symbol counts c, entropy is log2(window) - mass / window, where mass = sum(c * log2(c)).
        """
        masses = [
            round(c * math.log2(c or 1) * _UNITS_PER_BIT)
            for c in range(self.window + 2)
        ]
        deltas = F.lit([curr - prev for prev, curr in zip(masses, masses[1:])]).cast(
            "array<long>"
        )
        max_mass = round(
            self.window * (math.log2(self.window) - self.min_bits) * _UNITS_PER_BIT
        )

        def advance_window(state: Column, i: Column) -> Column:
            counts = state["counts"]
            start = i + 1 - self.window
            entering = symbols[i]
            leaving = F.when(start > offset, F.get(symbols, start - 1))
            delta = deltas[counts[entering]] - F.coalesce(
                deltas[counts[leaving] - 1], F.lit(0)
            )
            mass = state["mass"] + F.when(entering == leaving, 0).otherwise(delta)

            def update_count(count: Column, symbol: Column) -> Column:
                is_leaving = symbol.eqNullSafe(leaving)
                return count + (symbol == entering).cast("int") - is_leaving.cast("int")

            def build_next_state(mass: Column) -> Column:
                is_high_entropy = (start >= offset) & (mass <= max_mass)
                starts_span = is_high_entropy & (start > state["end"])
                return record(
                    counts=F.transform(counts, update_count),
                    mass=mass,
                    closed=F.when(starts_span, get_spans(state)).otherwise(
                        state["closed"]
                    ),
                    start=F.when(starts_span, start).otherwise(state["start"]),
                    end=F.when(is_high_entropy, i + 1).otherwise(state["end"]),
                )

            return let(mass, build_next_state)

        def get_spans(state: Column) -> Column:
            open_span = F.array(record(start=state["start"], end=state["end"]))
            return F.concat(
                state["closed"], _spans_or_empty(state["end"] > 0, open_span)
            )

        initial_state = record(
            counts=F.array_repeat(F.lit(0), len(self.alphabet)),
            mass=F.lit(0).cast("long"),
            closed=F.array().cast(_SPANS_TYPE),
            start=F.lit(-1),
            end=F.lit(-1),
        )
        stop = F.least(offset + _WINDOWS_PER_SLIDE + self.window - 1, F.size(symbols))
        return F.aggregate(
            F.sequence(offset, stop - 1), initial_state, advance_window, get_spans
        )


# Assignments to credential-like names, cloud access key IDs, and long hexadecimal strings.
RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)
# Hexadecimal digits of either case, and the standard and URL-safe Base64 alphabets.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=20, min_bits=3.0),
    CharacterClass(
        "entropy_token",
        string.ascii_letters + string.digits + "+/_-",
        window=20,
        min_bits=3.8,
    ),
)
# Known false positives: high-entropy candidates that are not secrets.
ALLOW_LIST = (
    # Words, names in camel case and numbers, alone or joined as in identifiers and paths.
    r"^(?:(?:[A-Z]?+[a-z]*+(?:[A-Z][a-z]{2,}+)*+|[A-Z]++)[0-9]*+(?:[+/_-]|$))++$",
    # UUIDs, and integrity hashes in lockfiles and web pages.
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^sha(?:1|256|384|512)-",
    # Placeholders and alphabets.
    r"(?i)example|placeholder|abcdefghij|0123456789",
)


def find_secret_spans(
    text: Column,
    rules: Sequence[SecretRule] = RULES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return the ``kind``, ``start`` and exclusive ``end`` of each secret, in code points.

    Each kind is matched independently, left to right, so spans of different kinds may overlap.
    Spans are sorted by start, then by the order of ``rules`` and ``classes``. Candidates containing
    an ``allow_list`` match are excluded from entropy detection; rule matches are always kept. Null
    or empty text has no spans.
    """

    def make_entropy_detector(char_class: CharacterClass) -> Callable[[Column], Column]:
        allow_regex = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"
        return lambda match: _spans_or_empty(
            ~match.rlike(allow_regex), char_class.stretches(match)
        )

    def add_rank(stretches: Column, rank: int) -> Column:
        return F.transform(
            stretches,
            lambda span: record(start=span.start, rank=F.lit(rank), end=span.end),
        )

    by_kind = [_find_match_spans(text, rule.pattern, rule.stretches) for rule in rules]
    by_kind += [
        _find_match_spans(text, c.pattern, make_entropy_detector(c)) for c in classes
    ]
    kinds = F.lit([detector.kind for detector in (*rules, *classes)])
    ordered = F.sort_array(
        F.concat(*(add_rank(spans, rank) for rank, spans in enumerate(by_kind)))
    )
    return F.transform(
        ordered, lambda s: record(kind=kinds[s.rank], start=s.start, end=s.end)
    )


def redact_secrets(
    documents: DataFrame, spans: Column | None = None, replacement: str = "[SECRET]"
) -> DataFrame:
    """Replace ``spans`` in the ``text`` column, by default those from `find_secret_spans`.

    All other columns and all rows are preserved, including duplicates and rows with null text.
    """
    spans = find_secret_spans(F.col("text")) if spans is None else spans
    scanned = documents.select(F.struct("*").alias("document"), spans.alias("spans"))
    return with_text(
        scanned, replace_spans(F.col("document.text"), F.col("spans"), replacement)
    )


def _find_match_spans(
    text: Column, pattern: str, detect: Callable[[Column], Column]
) -> Column:
    """Apply ``detect`` to each match of ``pattern`` and return spans relative to the full text."""

    def to_absolute(matches: Column, spans: Column) -> Column:
        def shift_spans(stretches: Column, offset: Column) -> Column:
            return F.transform(
                stretches,
                lambda span: record(start=span.start + offset, end=span.end + offset),
            )

        # The distance between match starts is the previous match's length plus the gap after it.
        strides = F.transform(
            F.slice(F.split(text, pattern), 1, F.size(matches)),
            lambda gap, i: F.length(gap)
            + F.coalesce(F.length(F.get(matches, i - 1)), F.lit(0)),
        )
        shifted = F.flatten(F.zip_with(spans, prefix_sums(strides), shift_spans))
        return _spans_or_empty(
            F.exists(spans, lambda stretches: F.size(stretches) > 0), shifted
        )

    return let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda matches: let(
            F.transform(matches, detect), lambda spans: to_absolute(matches, spans)
        ),
    )


def _merge_spans(stretches: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""

    def has_gap_after(i: Column) -> Column:
        has_gap = F.get(stretches, i)["end"] < F.get(stretches, i + 1)["start"]
        return F.coalesce(has_gap, F.lit(True))

    starts = F.filter(stretches["start"], lambda _, i: has_gap_after(i - 1))
    ends = F.filter(stretches["end"], lambda _, i: has_gap_after(i))
    return F.zip_with(starts, ends, lambda start, end: record(start=start, end=end))


def _spans_or_empty(condition: Column, stretches: Column) -> Column:
    return F.when(condition, stretches).otherwise(F.array().cast(_SPANS_TYPE))


def secret_findings(spark: SparkSession, corpus: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, and count and hash its rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    kinds = [rule.kind for rule in RULES]
    documents = read_table(spark, corpus, "documents")
    return documents.select(
        "doc_id", find_secret_spans(F.col("text")).alias("spans")
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
