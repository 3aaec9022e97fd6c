import random
from datetime import date
from itertools import permutations

import pytest

from tarmac.model.airlines import airline_dimension
from tarmac.model.airports import airport_dimension
from tarmac.network.itineraries import (
    TRAVELLER_PROFILES,
    TripRequest,
    find_cheapest_itineraries,
    itinerary_recommendations,
    recommend_itineraries,
)
from tarmac.operators import paths
from tarmac.operators.dedup import keep_first
from tests.support.compare import collect_rows
from tests.support.rows import (
    airline,
    airport,
    make_facts_df,
    flight,
    make_df,
    make_raw_df,
)

LEG_SCHEMA = (
    "origin_airport string, destination_airport string, dt date, departure long, arrival long, "
    "crs_elapsed_time int, p_late double, p_cancelled double, airline_iata_code string, "
    "flight_number int"
)


def test_cheapest_itineraries_match_exhaustive_search(spark):
    rng, rows = random.Random(6), []
    for flight_number, route in enumerate(
        rng.choices(list(permutations("ABCDEFG", 2)), k=70)
    ):
        departure = rng.randrange(4 * 1440)
        duration = rng.randrange(40, 300)
        times = (
            date(1970, 1, 1 + departure // 1440),
            departure,
            departure + duration,
            duration,
        )
        rows.append((*route, *times, rng.random() / 2, 0.01, "AA", flight_number))
    timetable_df = make_df(spark, rows, LEG_SCHEMA)
    legs, min_costs = timetable_df.collect(), {}

    def search_from_leg(traveller, request, leg, cost):
        cost += leg.crs_elapsed_time + leg.p_late * traveller.late_arrival
        cost += leg.p_cancelled * traveller.cancellation
        trip_key = (
            request.origin,
            leg.destination_airport,
            request.travel_date,
            traveller.name,
        )
        min_costs[trip_key] = min(cost, min_costs.get(trip_key, cost))
        for next_leg in legs:
            layover = next_leg.departure - leg.arrival
            elapsed = next_leg.dt - request.travel_date
            connects = (
                next_leg.origin_airport == leg.destination_airport and layover >= 45
            )
            if (
                connects
                and elapsed.days < 2
                and next_leg.destination_airport != request.origin
            ):
                search_from_leg(
                    traveller, request, next_leg, cost + layover + traveller.change
                )

    requests = [
        TripRequest(origin, date(1970, 1, day)) for origin in "AB" for day in (1, 2)
    ]
    for leg in legs:
        if (request := TripRequest(leg.origin_airport, leg.dt)) in requests:
            for traveller in TRAVELLER_PROFILES:
                search_from_leg(traveller, request, leg, 0)

    actual = find_cheapest_itineraries(
        timetable_df, requests, TRAVELLER_PROFILES, days=2
    ).collect()
    assert {row[:4]: row.cost for row in actual} == pytest.approx(min_costs)
    assert max(row.changes for row in actual) >= 2


def recommend(spark, flights, **kwargs):
    airlines_df = make_raw_df(
        spark, [airline("AA"), airline("BB"), airline("XX", active="N")], "raw_airlines"
    )
    codes = ("AAA", "BBB", "CCC", "DDD", "EEE")
    airports_df = make_raw_df(spark, [airport(code) for code in codes], "raw_airports")
    dimensions = airline_dimension(airlines_df), airport_dimension(airports_df)
    return recommend_itineraries(make_facts_df(spark, flights), *dimensions, **kwargs)


def test_chains_only_valid_connections_regardless_of_flight_frequency(spark):
    flights = [
        flight(1, origin="AAA", dest="BBB"),
        flight(2, origin="BBB", dest="CCC", crs_dep_time="1115", crs_arr_time="1215"),
        flight(3, origin="BBB", dest="DDD", crs_dep_time="1114", crs_arr_time="1214"),
        flight(4, "2016-12-01", origin="BBB", dest="EEE", crs_dep_time="1800"),
    ]
    actual = collect_rows(
        recommend(spark, flights, origin="AAA"), "flights", "travel_minutes"
    )
    assert actual == sorted(
        [("AA 1", 60), ("AA 1>AA 2", 165)] * len(TRAVELLER_PROFILES)
    )


def test_only_cautious_profile_avoids_frequently_delayed_nonstop(spark):
    connection_times = {"crs_dep_time": "1130", "crs_arr_time": "1230"}
    flights = [
        *[flight(origin="AAA", dest="CCC", dep_delay="90")] * 60,
        *[flight(origin="AAA", dest="CCC")] * 40,
        *[flight(origin="AAA", dest="CCC", op_carrier="XX")] * 100,
        *[flight(origin="AAA", dest="BBB")] * 100,
        *[flight(origin="BBB", dest="CCC", op_carrier="BB", **connection_times)] * 100,
        *[flight(origin="CCC", dest="unlisted", **connection_times)] * 100,
    ]
    result_df = recommend(spark, flights, travel_date=date(2016, 1, 1))
    filtered_df = result_df.filter(
        "origin_name = 'AAA Field' AND destination_airport <> 'BBB'"
    )
    assert collect_rows(filtered_df, "traveller", "path", "flights", "changes") == [
        ("balanced", "AAA>CCC", "AA 1", 0),
        ("cautious", "AAA>BBB>CCC", "AA 1>BB 1", 1),
        ("hurried", "AAA>CCC", "AA 1", 0),
    ]


def test_archive_recommendations_cover_three_origins(spark, sample_archive):
    actual = itinerary_recommendations(spark, sample_archive).collect()
    assert len({(row.origin_airport, row.travel_date) for row in actual}) == 3
    assert all(
        0 < row.smooth_chance < 1 and row.cost > row.travel_minutes for row in actual
    )


def test_avoids_cartesian_product_of_hub_arrivals_and_departures(spark, monkeypatch):
    day, candidate_counts = date(1970, 1, 1), []

    def spy_keep_first(df, *args):
        candidate_counts.append(df.count())
        return keep_first(df, *args)

    monkeypatch.setattr(paths, "keep_first", spy_keep_first)
    rows = [
        (
            *route,
            day,
            start + offset,
            start + offset + 60,
            60,
            0.0,
            0.0,
            "AA",
            start + offset,
        )
        for route, start in (("AH", 0), ("HB", 500))
        for offset in range(50)
    ]
    result_df = find_cheapest_itineraries(
        make_df(spark, rows, LEG_SCHEMA),
        [TripRequest("A", day)],
        TRAVELLER_PROFILES[:1],
        1,
    )
    assert {row.flights for row in result_df.collect()} == {"AA 0", "AA 49>AA 500"}
    assert max(candidate_counts) == len(rows)
