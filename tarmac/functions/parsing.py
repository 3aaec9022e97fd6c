"""Lenient parsing of raw strings. Malformed values become null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"^ *+[+-]?+([0-9]++\.?+[0-9]*+|\.[0-9]++) *+\z"
_NONZERO_FRACTION_PATTERN = r"\.0*[1-9]"
_DATE_PATTERN = r"(?s)^ *(?!0000)[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)? *\z"


def blank_to_null(text: Column) -> Column:
    """Convert empty strings to null, as for empty CSV fields, leaving other values unchanged."""
    return F.when(text != "", text)


def to_number(text: Column) -> Column:
    """Parse a decimal as a 32-bit integer, truncating toward zero: ``-3.7`` is -3, ``1e3`` is null.

    Nearly all values look like ``930.0``. These cannot contain an exponent, ``NaN`` or other form
    that a cast would wrongly accept, so a fast path skips the regex, which costs three times as
    much. Other numbers get a 0 inserted after the decimal point so repeated nines cannot round up.
    """
    is_fast_path = text.endswith(".0") & (text >= "+")
    zero_padded_fraction = F.replace(text, F.lit("."), F.lit(".0"))
    decimal_text = F.when(is_fast_path, text).when(
        text.rlike(_NUMBER_PATTERN), zero_padded_fraction
    )
    return decimal_text.try_cast("double").try_cast("int")


def has_fraction(text: Column) -> Column:
    """Return whether ``text`` has a nonzero fractional part that `to_number` would truncate."""
    return text.rlike(_NONZERO_FRACTION_PATTERN)


def to_date(text: Column) -> Column:
    """Parse a ``yyyy``, ``yyyy-m`` or ``yyyy-m-d`` date, ignoring a time after a space or ``T``."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def float_piece(text: Column, index: int) -> Column:
    """Parse the comma-separated field at zero-based ``index`` as a 32-bit float."""
    return F.get(F.split(text, ","), index).try_cast("float")


def is_positive(number: Column) -> Column:
    """Return whether ``number`` is greater than 0, or false if it is null."""
    return F.coalesce(number > 0, F.lit(False))
