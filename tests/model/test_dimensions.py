from datetime import date

import pytest

from tarmac.model.airlines import JUNK_AIRLINE_CODES, airline_dimension
from tarmac.model.airports import airport_dimension
from tarmac.model.dates import build_date_dimension
from tarmac.model.views import read_archive_airlines, read_archive_airports
from tests.support.compare import assert_matches_sql, collect_rows, collect_values
from tests.support.rows import airline, airport, make_facts_df, flight, make_raw_df


@pytest.mark.parametrize("archive", ["sample", "messy"], indirect=True)
def test_dimensions_match_reference_sql(spark, archive):
    assert_matches_sql(
        read_archive_airlines(spark, archive), archive, "tarmac.model", "dim_airlines"
    )
    assert_matches_sql(
        read_archive_airports(spark, archive), archive, "tarmac.model", "dim_airports"
    )


def test_drops_invalid_airline_codes_and_preserves_others_verbatim(spark):
    valid_codes = [" AA", "AA", "\\N", "aa"]
    raw_rows = [airline(code) for code in [None, "", *JUNK_AIRLINE_CODES, *valid_codes]]
    assert (
        collect_values(
            airline_dimension(make_raw_df(spark, raw_rows, "raw_airlines")), "iata_code"
        )
        == valid_codes
    )


@pytest.mark.parametrize(
    ("winner", "loser"),
    [
        ({"active": "Y", "airline_id": "9"}, {"active": "y", "airline_id": "1"}),
        ({"active": "N", "airline_id": "9"}, {"active": "", "airline_id": "1"}),
        ({"airline_id": "10"}, {"airline_id": "9"}),
        ({"airline_id": None}, {"airline_id": "1"}),
    ],
)
def test_airline_deduplication_precedence(spark, winner, loser):
    raw_rows = [airline(name="winner", **winner), airline(name="loser", **loser)]
    for rows in (raw_rows, raw_rows[::-1]):
        assert collect_values(
            airline_dimension(make_raw_df(spark, rows, "raw_airlines")), "name"
        ) == ["winner"]


@pytest.mark.parametrize(
    ("unknown_first", "kept"), [(True, "balloonport"), (False, "heliport")]
)
def test_unknown_airport_types_rank_first_or_last(spark, unknown_first, kept):
    raw_rows = [
        airport(type=airport_type)
        for airport_type in ("closed", "balloonport", "heliport")
    ]
    airports = airport_dimension(
        make_raw_df(spark, raw_rows, "raw_airports"), unknown_first
    )
    assert collect_values(airports, "type") == [kept]


def test_airport_tie_breaking_is_independent_of_input_order(spark):
    raw_rows = [
        airport(name="B"),
        airport(name="A", gps_code="2"),
        airport(name="A", gps_code="1"),
    ]
    for rows in (raw_rows, raw_rows[::-1]):
        airports = airport_dimension(make_raw_df(spark, rows, "raw_airports"))
        assert collect_rows(airports, "name", "gps_code") == [("A", "1")]


def test_date_dimension_has_one_row_per_date_including_null(spark):
    days = ["2016-06-30", "2016-6-30 noon", "2016-07-01", "n/a", None]
    assert collect_rows(
        build_date_dimension(make_facts_df(spark, [flight(day=day) for day in days]))
    ) == [
        (None, None, None, None, None, 2),
        (date(2016, 6, 30), 2016, 6, 30, 2, 1),
        (date(2016, 7, 1), 2016, 7, 1, 3, 2),
    ]
