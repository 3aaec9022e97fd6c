import math
import re
from datetime import date
from fractions import Fraction
from functools import partial
from itertools import product

import pytest

from tarmac.functions.parsing import (
    blank_to_null,
    float_piece,
    has_fraction,
    is_positive,
    to_date,
    to_number,
)
from tests.support.rows import evaluate


@pytest.fixture(params=["true", "false"], autouse=True)
def ansi_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


def assert_parses(spark, parse_fn, expected, input_type="string"):
    assert (
        dict(zip(expected, evaluate(spark, parse_fn, expected, input_type))) == expected
    )


def test_to_number_truncates_toward_zero(spark):
    expected = {
        "930.0": 930,
        "-3.7": -3,
        "0.9": 0,
        " +12 ": 12,
        "5.": 5,
        "-.5": 0,
        "007": 7,
    }
    assert_parses(spark, to_number, expected | {"0." + "9" * 30: 0})


def test_to_number_returns_null_on_int32_overflow(spark):
    in_range = {"2147483647.9": 2**31 - 1, "-2147483648.9": -(2**31)}
    out_of_range = dict.fromkeys(
        ["2147483648", "2147483648.0", "-2147483649.0", "9" * 400 + ".0"]
    )
    assert_parses(spark, to_number, in_range | out_of_range)


def test_to_number_returns_null_for_unsupported_formats(spark):
    inputs = [
        None,
        "",
        "n/a",
        "1e3",
        "NaN",
        "Infinity",
        "1d",
        "0x1.0",
        "1,000.0",
        "١٢.0",
        "1\n",
    ]
    assert_parses(spark, to_number, dict.fromkeys(inputs))


def test_to_number_matches_reference_on_short_strings(spark):
    def reference_to_number(text):
        is_number = re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *", text)
        return int(Fraction(text)) if is_number else None

    prefixes = [
        "".join(chars)
        for size in range(5)
        for chars in product("07.+-e \t", repeat=size)
    ]
    inputs = [*prefixes, *[f"{prefix}.0" for prefix in prefixes]]
    assert_parses(
        spark, to_number, {text: reference_to_number(text) for text in inputs}
    )


def test_to_date_accepts_short_forms_padding_and_trailing_time(spark):
    day = date(2016, 2, 9)
    variants = [
        "2016-02-09",
        "2016-2-9",
        " 2016-02-09 ",
        "2016-02-09T23:59",
        "2016-2-9 noon",
    ]
    partial_dates = {"2016-02": date(2016, 2, 1), "2016": date(2016, 1, 1)}
    assert_parses(spark, to_date, dict.fromkeys(variants, day) | partial_dates)


def test_to_date_returns_null_for_invalid_dates(spark):
    inputs = [
        None,
        "",
        "n/a",
        "2015-02-29",
        "2016-13",
        "2/9/2016",
        "20160209",
        "2016-02-09x",
    ]
    assert_parses(
        spark, to_date, dict.fromkeys([*inputs, "\t2016-02-09", "0000-01-01", "+2016"])
    )


def test_float_piece_extracts_coordinate(spark):
    valid = {"-73.5, 40.25": 40.25, "1,2e1,3": 20, "1, Infinity": math.inf}
    invalid = dict.fromkeys([None, "12.5", "1,", "x, y"])
    assert_parses(spark, partial(float_piece, index=1), valid | invalid)


def test_blank_to_null_converts_only_empty_strings(spark):
    assert_parses(spark, blank_to_null, {"": None, None: None, " ": " ", "\\N": "\\N"})


def test_has_fraction_and_is_positive(spark):
    assert_parses(
        spark, has_fraction, {"1.0": False, "1.": False, "10": False, "1.001": True}
    )
    assert_parses(
        spark, is_positive, {1: True, 0: False, -1: False, None: False}, "int"
    )
