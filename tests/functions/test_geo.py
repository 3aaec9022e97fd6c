import math

import pytest
from pyspark.sql import functions as F

from tarmac.functions.geo import EARTH_RADIUS_KM, distance_km, position

DEGREE_KM = math.radians(EARTH_RADIUS_KM)


@pytest.mark.parametrize(
    ("start", "end", "expected"),
    [
        ((10, 50), (10, 50), 0),
        ((10, 50), (10, 51), DEGREE_KM),
        ((179.5, 0), (-179.5, 0), DEGREE_KM),
        ((0, 89), (180, 89), 2 * DEGREE_KM),
        ((0, 0), (180, 0), 180 * DEGREE_KM),
        ((181, 0), (0, 0), None),
        ((0, 0), (0, math.nan), None),
        ((0, 0), (None, 0), None),
    ],
)
def test_distance(spark, start, end, expected):
    positions = [
        position(*[F.lit(angle).cast("float") for angle in coords])
        for coords in (start, end)
    ]
    assert spark.range(1).select(distance_km(*positions)).first()[0] == pytest.approx(
        expected
    )
