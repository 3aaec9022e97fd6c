"""Compare network queries with reference algorithms run on the collected routes."""

from collections import Counter

import numpy as np
import pytest

from tarmac.model.flights import ROUTE_COLUMNS, arrival_delay
from tarmac.model.views import read_archive_flights
from tarmac.network.itineraries import itinerary_recommendations
from tarmac.network.journeys import fewest_legs, leg_counts, most_reliable_paths
from tarmac.network.structure import airport_pagerank
from tarmac.network.time_zones import airport_clock_offsets, clock_offsets
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import make_facts_df, flight

on_both_archives = pytest.mark.parametrize(
    "archive", ["sample", "messy"], indirect=True
)


@pytest.fixture
def legs(spark, archive):
    """Return (origin, destination, arrival delay) per operated flight between distinct airports."""
    rows = (
        read_archive_flights(spark, archive)
        .select(*ROUTE_COLUMNS, arrival_delay(), "is_cancelled")
        .collect()
    )
    return [
        row[:3] for row in rows if len({None, *row[:2]}) == 3 and not row.is_cancelled
    ]


@on_both_archives
def test_pagerank_matches_linear_system_solution(spark, archive, legs):
    airports = sorted({code for leg in legs for code in leg[:2]})
    departures = Counter(leg[0] for leg in legs)
    n = len(airports)
    transitions = np.array(
        [[0.0 if departures[code] else 1 / n for code in airports]] * n
    )
    for (origin, dest), num_flights in Counter(leg[:2] for leg in legs).items():
        transitions[airports.index(dest), airports.index(origin)] = (
            num_flights / departures[origin]
        )
    scores = np.linalg.solve(np.eye(n) - 0.85 * transitions, np.full(n, 0.15 / n))
    expected = [
        (code, departures[code], score) for code, score in zip(airports, scores)
    ]
    assert_same_rows(airport_pagerank(spark, archive).collect(), expected)


@on_both_archives
def test_fewest_legs_matches_breadth_first_search(spark, archive, legs):
    adjacency = {}
    for origin, dest in sorted({leg[:2] for leg in legs}):
        adjacency.setdefault(origin, []).append(dest)

    expected = []
    for origin in adjacency:
        visited, queue = {origin}, [(origin, 0, None)]
        for current, num_legs, first_stop in queue:
            for dest in adjacency.get(current, []):
                if dest not in visited:
                    visited.add(dest)
                    queue.append((dest, num_legs + 1, first_stop or dest))
        expected += [(origin, *entry) for entry in queue[1:]]
    assert collect_rows(fewest_legs(spark, archive)) == sorted(expected)


def test_path_length_is_not_capped(spark):
    flights = [
        flight(origin=f"S{stop:02}", dest=f"S{stop + 1:02}") for stop in range(12)
    ]
    assert ("S00", "S12", 12, "S01") in collect_rows(
        leg_counts(make_facts_df(spark, flights))
    )


@on_both_archives
def test_most_reliable_paths_match_bellman_ford(spark, archive, legs):
    totals = Counter(leg[:2] for leg in legs)
    on_time_counts = Counter(
        leg[:2] for leg in legs if leg[2] is not None and leg[2] < 15
    )
    on_time_probs = {
        route: (on_time_counts[route] + 1) / (totals[route] + 2) for route in totals
    }
    source = Counter(sorted(leg[0] for leg in legs)).most_common(1)[0][0]

    best_probs, previous_probs = {source: 1.0}, None
    while best_probs != previous_probs:
        previous_probs = dict(best_probs)
        for (origin, dest), prob in on_time_probs.items():
            if best_probs.get(origin, 0) * prob > best_probs.get(dest, 0):
                best_probs[dest] = best_probs[origin] * prob

    actual = most_reliable_paths(spark, archive).collect()
    expected = [
        (code, source, prob) for code, prob in best_probs.items() if code != source
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    for code, _, reliability, previous in actual:
        assert reliability == pytest.approx(
            best_probs[previous] * on_time_probs[previous, code]
        )


def test_clock_offsets_use_majority_vote_in_both_route_directions(spark):
    def make_flights(origin, dest, departure, arrival, flights):
        row = flight(
            origin=origin, dest=dest, crs_dep_time=departure, crs_arr_time=arrival
        )
        return [row] * flights

    # Every flight has a scheduled duration of one hour.
    timetable = [
        *make_flights("HUB", "EAST", "2330", "230", flights=9),
        *make_flights("HUB", "EAST", "2330", "245", flights=2),
        *make_flights("WEST", "HUB", "800", "1030", flights=3),
        *make_flights("EAST", "FAR", "800", "1000", flights=5),
        *make_flights("HUB", "FAR", "800", "900", flights=1),
        *make_flights("LONE", "ISLE", "800", "900", flights=1),
        *make_flights("HUB", "JUNK", "975", "900", flights=1),
    ]
    offsets = collect_rows(
        clock_offsets(make_facts_df(spark, timetable), "HUB"),
        "airport",
        "offset_minutes",
    )
    assert dict(offsets) == {"HUB": 0, "EAST": 120, "WEST": -90, "FAR": 180}


@pytest.mark.parametrize(
    "query",
    [
        airport_pagerank,
        fewest_legs,
        most_reliable_paths,
        itinerary_recommendations,
        airport_clock_offsets,
    ],
)
def test_empty_archive_returns_no_rows(spark, empty_archive, query):
    assert query(spark, empty_archive).collect() == []
