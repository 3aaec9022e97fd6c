"""Tiled computation of the correlation matrix for many time series with missing values."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.workspace import checkpoint


def compute_pairwise_correlations(
    points: DataFrame, min_overlap: int, series_per_block: int = 100
) -> DataFrame:
    """Compute the Pearson correlation of series pairs sharing at least ``min_overlap`` time points.

    ``points`` has one row per ``series`` (string) and ``time`` (integer), with a ``value``. Returns
    ``series_a`` < ``series_b``, their ``overlap`` and their ``correlation`` over the shared time
    points only. The correlation is null if either series is constant over those points.

    Series are hashed into blocks, and each task computes the matrix tile for one pair of blocks.
    Only the result has a row per pair; rows per pair and time point are never materialized.
    """

    def correlate_tile(
        tile_key: tuple[int, int], tile_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        pivoted = tile_pdf.pivot(
            index=["series", "block"], columns="time", values="value"
        ).sort_index()
        names, blocks = (
            pivoted.index.get_level_values(level).to_numpy() for level in (0, 1)
        )
        values = pivoted.to_numpy()
        is_observed = ~np.isnan(values)
        results = []
        for row, name in enumerate(names):
            other_rows = (
                row
                + 1
                + np.flatnonzero(blocks[row + 1 :] == sum(tile_key) - blocks[row])
            )
            overlap_mask = is_observed[row] & is_observed[other_rows]
            has_min_overlap = overlap_mask.sum(axis=1) >= max(min_overlap, 1)
            other_rows, overlap_mask = (
                other_rows[has_min_overlap],
                overlap_mask[has_min_overlap],
            )
            normalized_a = normalize_rows(
                np.broadcast_to(values[row], overlap_mask.shape), overlap_mask
            )
            normalized_b = normalize_rows(values[other_rows], overlap_mask)
            coefficients = np.clip(
                np.sum(normalized_a * normalized_b, axis=1, where=overlap_mask), -1, 1
            )
            overlaps = overlap_mask.sum(axis=1)
            results += [
                (name, *pair) for pair in zip(names[other_rows], overlaps, coefficients)
            ]
        return pd.DataFrame(
            results, columns=["series_a", "series_b", "overlap", "correlation"]
        )

    def normalize_rows(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Centre each row and scale it to unit norm where ``mask`` is true; NaN if constant."""
        reduce_kwargs = {"axis": 1, "where": mask, "keepdims": True}
        # Subtracting the minimum first makes a constant row exactly zero.
        shifted = values - np.min(values, initial=np.inf, **reduce_kwargs)
        centred = shifted - np.mean(shifted, **reduce_kwargs)
        norm = np.sqrt(np.sum(centred**2, **reduce_kwargs))
        return centred / np.where(norm > 0, norm, np.nan)

    points = checkpoint(points.select("series", "time", "value"))
    series_count = points.agg(F.count_distinct("series")).first()[0]
    block_count = max(1, math.ceil(series_count / series_per_block))
    tiled = (
        points.withColumn("block", F.pmod(F.hash("series"), F.lit(block_count)))
        .withColumn("facing", F.explode(F.sequence(F.lit(0), F.lit(block_count - 1))))
        .withColumns(
            {"low": F.least("block", "facing"), "high": F.greatest("block", "facing")}
        )
        # Tiles are small but CPU-heavy, so fix the partition count to prevent AQE coalescing.
        .repartition(block_count * (block_count + 1) // 2, "low", "high")
    )
    return tiled.groupBy("low", "high").applyInPandas(
        correlate_tile,
        "series_a string, series_b string, overlap long, correlation double",
    )
