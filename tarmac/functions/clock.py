"""Time-of-day and local wall-clock arithmetic.

*Epoch minutes* count the minutes since 1970-01-01 00:00, ignoring time zones and daylight saving,
so schedule calculations use integer arithmetic and are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 1440


def clock_text(hhmm: Column) -> Column:
    """Format an hhmm integer as a zero-padded ``HH:mm`` string, e.g. 5 becomes ``00:05``.

    Invalid times keep their digits: -5 becomes ``-0:05`` and 12345 becomes ``12:345``.
    """
    # lpad is several times faster than format_string, which is only needed for invalid times.
    padded = F.lpad(hhmm.cast("string"), 4, "0")
    formatted = F.format_string("%04d", hhmm)
    digits = F.when(hhmm.between(0, 9999), padded).when(hhmm.isNotNull(), formatted)
    return F.concat(F.substring(digits, 1, 2), F.lit(":"), F.substr(digits, F.lit(3)))


def parse_minute_of_day(text: Column) -> Column:
    """Parse a `clock_text` string into minutes since midnight (0 to 1440), or null if invalid."""
    hhmm = F.replace(text, F.lit(":")).try_cast("int")
    hours = (hhmm / 100).cast("int")
    minutes = hhmm % 100
    return F.when(hhmm.between(0, 2400) & (minutes < 60), hours * 60 + minutes)


def minutes_until(start_minute: Column, end_minute: Column) -> Column:
    """Return minutes (0 to 1439) from one time of day to the next occurrence of another."""
    return F.pmod(end_minute - start_minute, F.lit(MINUTES_PER_DAY))


def signed_minute_diff(start_minute: Column, end_minute: Column) -> Column:
    """Return minutes (-720 to 719) from one time of day to the nearest occurrence of another."""
    half_day = MINUTES_PER_DAY // 2
    return minutes_until(start_minute - half_day, end_minute) - half_day


def to_epoch_minutes(day: Column, minute_offset: Column) -> Column:
    """Convert a date and a minute offset from midnight to epoch minutes."""
    return F.unix_date(day).cast("long") * MINUTES_PER_DAY + minute_offset


def nearest_epoch_minute(reference: Column, minute_of_day: Column) -> Column:
    """Return the epoch minute at ``minute_of_day`` nearest to ``reference`` (earlier on a tie)."""
    return reference + signed_minute_diff(reference, minute_of_day)


def minutes_to_timestamp_ntz(epoch_minutes: Column) -> Column:
    """Convert epoch minutes to a ``timestamp_ntz``."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01'") + epoch_minutes * F.expr(
        "INTERVAL 1 MINUTE"
    )
