"""Compare operators that avoid a cross join with brute-force implementations."""

import math
import random
import statistics
from collections import namedtuple
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from tarmac.functions.geo import EARTH_RADIUS_KM, position
from tarmac.operators.correlation import compute_pairwise_correlations
from tarmac.operators.nearest import find_nearest_within_radius
from tarmac.operators.pair_counts import count_pairs
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import make_df

Event = namedtuple("Event", "key kin is_probe position value")
EVENT_SCHEMA = "key int, kin string, is_probe boolean, position long, value long"


@pytest.mark.parametrize("width", [1, 8, 13, 136])
def test_pair_counts_within_range_match_brute_force(spark, width):
    choice = random.Random(width).choice
    positions = range(-20 * width, 20 * width)
    values = [None, *range(12)]
    events = [
        Event(
            choice([1, 2]),
            choice("abc"),
            choice([True, False]),
            choice(positions),
            choice(values),
        )
        for _ in range(500)
    ]
    events += events[:50]

    expected = []
    for key in (1, 2):
        pairs = [
            (probe.value, target.value)
            for probe, target in product([e for e in events if e.key == key], repeat=2)
            if probe.is_probe and not target.is_probe and probe.kin != target.kin
            if 0 <= target.position - probe.position < width
        ]
        non_null_pairs = [pair for pair in pairs if None not in pair]
        expected.append(
            (
                key,
                len(pairs),
                len(non_null_pairs),
                sum(a > b for a, b in non_null_pairs),
            )
        )
    assert (
        collect_rows(count_pairs(make_df(spark, events, EVENT_SCHEMA), ["key"], width))
        == expected
    )


def test_counts_billions_of_pairs_without_cross_join(spark):
    rows_per_side = 50_000
    is_probe = F.col("id") >= rows_per_side
    events_df = spark.range(2 * rows_per_side).select(
        F.lit(1), is_probe.cast("string"), is_probe, F.lit(0), F.col("id")
    )
    counts_df = count_pairs(events_df.toDF(*Event._fields), ["key"], 4)
    assert collect_rows(counts_df) == [
        (1, rows_per_side**2, rows_per_side**2, rows_per_side**2)
    ]


@pytest.mark.parametrize("series_per_block", [3, 100])
def test_pairwise_correlations_use_common_timestamps(spark, series_per_block):
    rng = random.Random(3)
    series = {
        name: {time: rng.random() for time in rng.sample(range(30), 18)}
        for name in "ABCDEFabcé"
    }
    series["flat"] = dict.fromkeys(range(30), 0.1)
    series["mostly flat"] = dict.fromkeys(range(30), 1 / 3) | {99: 0.9}
    series["short"] = {0: 0.5}

    expected = []
    for pair in combinations(sorted(series), 2):
        common_times = series[pair[0]].keys() & series[pair[1]].keys()
        samples = [[series[name][time] for time in common_times] for name in pair]
        if len(common_times) >= 10:
            has_variance = all(len(set(sample)) > 1 for sample in samples)
            coefficient = statistics.correlation(*samples) if has_variance else None
            expected.append((*pair, len(common_times), coefficient))

    points = [
        (name, *point) for name, values in series.items() for point in values.items()
    ]
    input_df = make_df(spark, points, "series string, time int, value double")
    assert_same_rows(
        compute_pairwise_correlations(input_df, 10, series_per_block).collect(),
        expected,
    )


def test_nearest_neighbours_match_brute_force_including_pole_and_antimeridian(spark):
    uniform = random.Random(4).uniform
    points = [(uniform(8, 14), uniform(48, 52)) for _ in range(40)]
    points += [
        ((uniform(177, 183) + 180) % 360 - 180, uniform(-2, 2)) for _ in range(40)
    ]
    points += [(uniform(-180, 180), uniform(88, 90)) for _ in range(40)]
    points += [(uniform(10, 10 + 0.9**n), uniform(50, 50 + 0.9**n)) for n in range(100)]
    points += [points[0]] * 12

    def to_unit_vector(point):
        lon, lat = map(math.radians, point)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    def distance_km(a, b):
        return (
            2
            * EARTH_RADIUS_KM
            * math.asin(math.dist(to_unit_vector(a), to_unit_vector(b)) / 2)
        )

    expected = []
    for key, point in enumerate(points):
        neighbours = sorted(
            (distance_km(point, points[k]), k)
            for k in range(0, len(points), 2)
            if k != key
        )
        expected += [
            (key, n, k, km) for n, (km, k) in enumerate(neighbours[:3], 1) if km <= 150
        ]

    rows = [(key, *point) for key, point in enumerate(points)]
    input_df = make_df(spark, rows, "key int, x double, y double")
    points_df = input_df.select("key", position(F.col("x"), F.col("y")).alias("place"))
    result_df = find_nearest_within_radius(
        points_df, points_df.filter("key % 2 = 0"), "key", 3, 150
    )
    assert_same_rows(result_df.collect(), expected)


def test_nearest_neighbour_search_avoids_cross_join_on_dense_grid(spark):
    grid_size = 150
    column = F.col("id") % grid_size
    row = F.floor(F.col("id") / grid_size)
    grid_df = spark.range(grid_size**2).withColumn(
        "place", position(column / 1000, row / 1000)
    )
    nearest_df = find_nearest_within_radius(grid_df, grid_df, "id", 1, 150)
    spacing_km = pytest.approx(math.radians(EARTH_RADIUS_KM / 1000), rel=1e-4)
    assert nearest_df.agg(F.count("*"), F.max("distance_km")).first() == (
        grid_size**2,
        spacing_km,
    )
