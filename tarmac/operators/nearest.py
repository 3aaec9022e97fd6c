"""Geospatial nearest neighbour search using an equi-join on grid cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.geo import distance_km, grid_cell
from tarmac.operators.lookup import Lookup

_AXES = ("x", "y", "z")
_CELL_KEY = ("level", *_AXES)

# Cell width equals the search radius at level 0 and halves with each level.
_FINEST_LEVEL = 20


def find_nearest_within_radius(
    query_points: DataFrame, candidates: DataFrame, key: str, k: int, radius_km: float
) -> DataFrame:
    """Find each query point's ``k`` nearest candidates within ``radius_km``, excluding itself.

    Both inputs have ``key`` and a location column ``place``. Returns ``key``, the 1-based rank
    ``position``, ``neighbour`` and ``distance_km``; ties are broken by the smaller key.

    Each point is compared only with candidates in its own and adjacent grid cells, and the grid is
    finer where candidates are dense. The result is still exact: if a point's cell holds more than
    ``k`` candidates, its nearest neighbours are less than two cell widths away.
    """

    def assign_grid_cells(df: DataFrame, level: Column) -> DataFrame:
        cell = grid_cell(F.col("place"), radius_km / 2 ** F.col("level"))
        with_cell = df.withColumn("level", level).withColumn("cell", cell)
        return with_cell.select(key, "place", "level", "cell.*")

    # Only the first k + 1 keys at a location can qualify; one may be the query point itself.
    location_rank = F.row_number().over(Window.partitionBy("place").orderBy(key))
    eligible = candidates.withColumn("rank", location_rank).filter(
        F.col("rank") <= k + 1
    )
    all_levels = F.explode(F.sequence(F.lit(0), F.lit(_FINEST_LEVEL)))
    grid = Lookup(
        assign_grid_cells(eligible, all_levels).toDF("neighbour", "there", *_CELL_KEY),
        _CELL_KEY,
    )
    dense_cells = Lookup(
        grid.table.groupBy(*_CELL_KEY).count().filter(F.col("count") > k), _CELL_KEY
    )

    search_level = F.when(F.col("count").isNotNull(), F.col("level") - 1)
    point_levels = dense_cells.join(
        assign_grid_cells(query_points, all_levels)
    ).groupBy(key, "place")
    point_levels = point_levels.agg(
        F.greatest(F.max(search_level), F.lit(0)).alias("level")
    )
    search_cells = assign_grid_cells(point_levels, F.col("level"))
    for axis in _AXES:
        adjacent_indices = F.sequence(F.col(axis) - 1, F.col(axis) + 1)
        search_cells = search_cells.withColumn(axis, F.explode(adjacent_indices))

    distance_window = Window.partitionBy(key).orderBy("distance_km", "neighbour")
    return (
        grid.join(search_cells, "inner")
        .withColumn("distance_km", distance_km(F.col("place"), F.col("there")))
        .filter(
            (F.col(key) != F.col("neighbour")) & (F.col("distance_km") <= radius_km)
        )
        .withColumn("position", F.row_number().over(distance_window))
        .filter(F.col("position") <= k)
        .select(key, "position", "neighbour", "distance_km")
    )
