"""Column expression helpers that use only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def record(**fields: Column) -> Column:
    """Build a struct column from the named fields."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def prefix_sums(numbers: Column) -> Column:
    """Compute an array's prefix sums with a stride-doubling scan: O(n log n) instead of O(n^2)."""

    def add_stride(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc, lambda total, i: total + F.coalesce(F.get(acc, i - stride), F.lit(0))
        )

    def scan(values: Column) -> Column:
        levels = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
        return F.aggregate(levels, values, add_stride)

    return let(numbers, scan)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each range of ``text`` covered by ``spans`` with ``replacement``.

    Spans have a ``start`` and an exclusive ``end`` in code points. They may be in any order, and
    overlapping or adjacent spans are merged.
    """

    def replace_in_encoded(encoded: Column) -> Column:
        def decode_gap(start: Column, end: Column) -> Column:
            # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text.
            with_bom = F.concat(
                F.lit("\ufeff".encode("utf-32-be")),
                _slice_code_points(encoded, start, end),
            )
            return F.when(start < end, F.decode(with_bom, "UTF-32"))

        # The n-th smallest end precedes the next start only at a gap that no span covers.
        ends = F.array_prepend(F.sort_array(spans["end"]), -1)
        starts = F.array_append(F.sort_array(spans["start"]), F.length(text) + 1)
        return F.array_join(F.zip_with(ends, starts, decode_gap), replacement)

    # UTF-32 has a fixed four bytes per code point, so slicing does not need to scan the text.
    return F.when(
        F.size(spans) > 0, let(F.encode(text, "UTF-32"), replace_in_encoded)
    ).otherwise(text)


def _slice_code_points(encoded: Column, start: Column, end: Column) -> Column:
    start = F.greatest(start, F.lit(0))
    return F.substring(encoded, 4 * start + 1, 4 * (end - start))
