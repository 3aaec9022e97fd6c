from datetime import date, datetime

from pyspark.sql import functions as F

from tarmac.functions.clock import (
    parse_minute_of_day,
    clock_text,
    to_epoch_minutes,
    nearest_epoch_minute,
    minutes_to_timestamp_ntz,
)
from tests.support.rows import evaluate

NUMBERS = [*range(-1100, 2600), 9999, 10000, 12345, 2**31 - 1, -(2**31)]


def test_clock_text_pads_to_four_characters(spark):
    padded = [f"{number:04}" for number in NUMBERS]
    expected = [f"{digits[:2]}:{digits[2:]}" for digits in padded]
    assert evaluate(spark, clock_text, [*NUMBERS, None], "int") == [*expected, None]


def test_parse_minute_of_day_accepts_only_valid_times(spark):
    minute_by_hhmm = {
        minute // 60 * 100 + minute % 60: minute for minute in range(1441)
    }
    minutes = evaluate(
        spark, lambda hhmm: parse_minute_of_day(clock_text(hhmm)), NUMBERS, "int"
    )
    assert minutes == [minute_by_hhmm.get(number) for number in NUMBERS]


def test_nearest_epoch_minute_prefers_earlier_on_tie(spark):
    reference_minutes = [-721, -720, 0, 719, 720, 721, 3000]
    midnights = evaluate(
        spark,
        lambda ref: nearest_epoch_minute(ref, F.lit(0)),
        reference_minutes,
        "long",
    )
    assert midnights == [-1440, -1440, 0, 0, 0, 1440, 2880]


def test_timestamp_ntz_ignores_daylight_saving(spark):
    day = F.lit(date(2016, 3, 13))
    timestamps = evaluate(
        spark,
        lambda minute: minutes_to_timestamp_ntz(to_epoch_minutes(day, minute)),
        [150, 1440],
        "int",
    )
    assert timestamps == [datetime(2016, 3, 13, 2, 30), datetime(2016, 3, 14)]
