"""Codes, categories and keys derived from the other columns of a row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_code(code: Column, placeholders: Sequence[str]) -> Column:
    """Return whether ``code`` is non-null and not in ``placeholders``."""
    return code.isNotNull() & ~code.isin(*placeholders)


def rank_by_order(value: Column, order: Sequence[str], default: int = 0) -> Column:
    """Return the 1-based position of ``value`` in ``order``, or ``default`` if null or absent."""
    position = F.array_position(F.lit(list(order)), value)
    return F.when(position > 0, position).otherwise(default).cast("int")


def argmax_label(values_by_label: Mapping[str, Column]) -> Column:
    """Return the label of the largest non-null value, choosing the first label on a tie.

    Return null if the maximum is 0 or all values are null.
    """
    max_value = F.greatest(*values_by_label.values())
    position = F.array_position(
        F.array(*values_by_label.values()), F.when(max_value != 0, max_value)
    )
    return F.get(F.lit(list(values_by_label)), position.cast("int") - 1)


def composite_key(
    parts: Sequence[Column], separator: str = "", null_value: str = "-"
) -> Column:
    """Concatenate ``parts`` as strings with ``separator``, replacing nulls with ``null_value``."""
    string_parts = [F.ifnull(part.cast("string"), F.lit(null_value)) for part in parts]
    return F.concat_ws(separator, *string_parts)
