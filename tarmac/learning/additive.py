"""Additive models with one effect per categorical feature level, such as ``origin=ABC``.

Effects are L2-regularised, so rare levels contribute little, and null or unseen levels contribute
nothing. Examples are partitioned by the highest-cardinality feature, such as the flight number.
Its effects are fitted locally in each task and stored as a table, so its cardinality is unbounded.
Only the effects of the remaining features are sent to every task.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.learning.blocks import ExampleBlock, LossTermsFn
from tarmac.operators.linear_system import solve
from tarmac.operators.projection import select_without_inlining
from tarmac.operators.tallies import sum_metrics
from tarmac.session import limit_partition_size
from tarmac.shipping import ship_library
from tarmac.storage.scratch import ScratchSpace, MaterializedTable
from tarmac.workspace import checkpoint, create_local_df

log = logging.getLogger(__name__)

# The intercept, encoded as a feature level present on every flight.
BASELINE = "baseline="

# Ridge penalties, on the scale of a single flight's loss.
_SHRINKAGE, _BASELINE_SHRINKAGE = 10.0, 0.1
# The fit has converged once no effect changes by more than this. The next step would be far smaller.
_TOLERANCE = 0.01
_MAX_STEPS = 500
_EXAMPLES_PER_BLOCK = 400_000
# Effects are tightly coupled, so splitting the linear system across tasks takes many more passes.
_PAIRS_PER_TASK = 8_000_000
# A feature with at most this many levels is not worth partitioning by.
_LOW_CARDINALITY_LIMIT = 1000


@dataclass(frozen=True)
class Loss:
    """A loss function and its optimiser settings.

    ``terms`` maps a score and a label to the loss and its first and second derivatives with respect
    to the score. ``start`` is a SQL aggregate over ``label`` and ``weight`` that initialises the
    intercept, or None for a model without one. ``max_step`` caps each update to a shared effect.
    """

    terms: LossTermsFn
    start: str | None = None
    max_step: float = float("inf")


def _logistic_loss_terms(
    score: np.ndarray, label: np.ndarray
) -> tuple[np.ndarray, ...]:
    exp_neg_abs = np.exp(-np.abs(score))
    prob = np.where(score > 0, 1, exp_neg_abs) / (1 + exp_neg_abs)
    loss = np.maximum(score, 0) + np.log1p(exp_neg_abs) - label * score
    return loss, prob - label, prob * (1 - prob)


LOGISTIC_LOSS = Loss(
    _logistic_loss_terms,
    "ln((sum(label * weight) + 1) / (sum((1 - label) * weight) + 1))",
    2.0,
)
SQUARED_LOSS = Loss(
    lambda score, label: ((score - label) ** 2 / 2, score - label, np.ones_like(score))
)


def huber_loss(delta: float) -> Loss:
    """Return the Huber loss: quadratic for errors up to ``delta`` and linear beyond it."""

    def compute_terms(score: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, ...]:
        error = score - label
        gradient = np.clip(error, -delta, delta)
        return (
            gradient * (error - gradient / 2),
            gradient,
            (gradient == error).astype(float),
        )

    return Loss(compute_terms, "sum(0)", 2 * delta)


def probability(log_odds: Column) -> Column:
    """Convert log-odds to a probability with the sigmoid function."""
    return 1 / (1 + F.exp(-log_odds))


def circumstance(feature: str, value: Column) -> Column:
    """Encode a feature level as the key ``feature=value``, or null if the value is null."""
    return F.concat(F.lit(f"{feature}="), value.cast("string"))


def fit_effects(
    rows: DataFrame,
    features: Mapping[str, Column],
    labels: Sequence[Column],
    loss: Loss,
    penalty: float = _SHRINKAGE,
    weight: Column | None = None,
) -> DataFrame:
    """Fit the ``effects`` on each label of every feature level (``circumstance``) in ``rows``.

    Minimises the total ``loss`` plus ``penalty / 2`` times the sum of squared effects. Each Newton
    step takes one pass over the examples, summing the Hessian for every pair of co-occurring shared
    levels. Rows with identical features and labels are aggregated into one example by summing
    their weights. Raises an error if the fit does not converge.
    """
    spark = rows.sparkSession
    schema = "circumstance string, effects array<double>"
    ship_library(spark)
    with ScratchSpace(spark) as scratch:
        value_cols = {f"value_{i}": value for i, value in enumerate(features.values())}
        label_cols = {
            f"label_{i}": label.cast("double") for i, label in enumerate(labels)
        }
        weight = (F.lit(1) if weight is None else weight).cast("double")
        grouped = select_without_inlining(
            rows, **value_cols, **label_cols, weight=weight
        ).groupBy(*value_cols, *label_cols)
        level_cols = [F.lit(BASELINE)] * bool(loss.start)
        level_cols += [
            circumstance(name, F.col(value))
            for name, value in zip(features, value_cols)
        ]
        level_cols = {f"feature_{i}": level for i, level in enumerate(level_cols)}
        examples = (
            sum_metrics(grouped, "weight").withColumns(level_cols).drop(*value_cols)
        )
        with limit_partition_size(spark):
            examples = scratch.store("examples", examples)
        if not examples.count:
            return create_local_df(
                spark, [(BASELINE, [0.0] * len(labels))] * bool(loss.start), schema
            )

        partition_feature, shared, local_levels_df = _levels(
            examples.rows, list(level_cols), scratch
        )
        blocks_df = scratch.store(
            "blocks", _blocks(examples, list(level_cols), partition_feature, shared)
        ).rows
        effects, ridge = np.zeros((len(labels), len(shared))), np.full(
            len(shared), float(penalty)
        )
        if loss.start:
            ridge[shared.index(BASELINE)] = _BASELINE_SHRINKAGE
            for i in range(len(labels)):
                labelled_df = examples.rows.withColumnRenamed(f"label_{i}", "label")
                effects[i, shared.index(BASELINE)] = labelled_df.selectExpr(
                    loss.start
                ).first()[0]
        if shared:
            effects = _optimize_shared_effects(
                blocks_df, effects, ridge, loss, penalty, scratch
            )
        local_effects_df = local_levels_df.join(
            _solve_local_effects(blocks_df, effects, loss, penalty), "id"
        ).drop("id")
        return checkpoint(
            local_effects_df.union(
                create_local_df(spark, zip(shared, effects.T.tolist()), schema)
            )
        )


class AdditiveModel:
    """A model fitted by `fit_effects` with an intercept, loaded from a Parquet ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        effects_df = spark.read.parquet(folder)
        baseline_agg = F.max(
            F.when(F.col("circumstance") == BASELINE, F.col("effects"))
        )
        feature = F.substring_index("circumstance", "=", 1)
        feature_stats = (
            effects_df.groupBy(feature).agg(F.count("*"), baseline_agg).collect()
        )
        self.baseline = next(
            baseline for _, _, baseline in feature_stats if baseline is not None
        )
        self._table = effects_df
        self._counts = {name: count for name, count, _ in feature_stats}

    def with_effects(self, rows: DataFrame, features: Iterable[str]) -> DataFrame:
        """Add an array column ``<feature>_effect`` for each feature's column of level keys.

        Each feature is joined separately, so only high-cardinality features cause a shuffle.
        """
        effects = F.coalesce("effects", F.lit([0.0] * len(self.baseline)))
        for name in features:
            levels = self._table.filter(F.col("circumstance").startswith(f"{name}="))
            levels = MaterializedTable(levels, self._counts.get(name, 0))
            lookup_df = levels.lookup(
                F.xxhash64("circumstance").alias("_id"), "effects"
            )
            joined_df = rows.withColumn("_id", F.xxhash64(name)).join(
                lookup_df, "_id", "left"
            )
            rows = joined_df.withColumn(f"{name}_effect", effects).drop(
                "_id", "effects"
            )
        return rows

    def scores(self, features: Iterable[str]) -> list[Column]:
        """Return one score per label: the intercept plus the effects added by `with_effects`."""
        return [
            sum((F.col(f"{name}_effect")[label] for name in features), F.lit(baseline))
            for label, baseline in enumerate(self.baseline)
        ]


def _levels(
    examples: DataFrame, features: list[str], scratch: ScratchSpace
) -> tuple[str, list[str], DataFrame]:
    """Return the highest-cardinality feature, the shared levels and the block-local levels.

    A level with too many examples for one block is shared, regardless of its feature.
    """
    exploded_df = examples.select(
        F.posexplode(F.array(*features)).alias("feature", "circumstance")
    )
    levels_df = scratch.store(
        "levels", exploded_df.dropna().groupBy("feature", "circumstance").count()
    ).rows
    cardinalities = dict(levels_df.groupBy("feature").count().collect())
    partition_feature_idx = max(
        range(len(features)), key=lambda i: cardinalities.get(i, 0)
    )
    limit = (
        _EXAMPLES_PER_BLOCK // 10
        if cardinalities.get(partition_feature_idx, 0) > _LOW_CARDINALITY_LIMIT
        else 0
    )
    is_local = (F.col("feature") == partition_feature_idx) & (F.col("count") <= limit)
    shared = levels_df.filter(~is_local).toArrow()["circumstance"].to_pylist()
    local_levels_df = levels_df.filter(is_local).select(
        F.xxhash64("circumstance").alias("id"), "circumstance"
    )
    return features[partition_feature_idx], sorted(shared), local_levels_df


def _blocks(
    examples: MaterializedTable, features: list[str], widest: str, shared: list[str]
) -> DataFrame:
    """Partition examples into serialized `ExampleBlock` rows, spreading those with no local level evenly."""
    spark = examples.rows.sparkSession
    labels = [name for name in examples.rows.columns if name.startswith("label_")]
    shared_df = spark.createDataFrame(pa.table({"text": pa.array(shared, pa.string())}))
    shared_ids = dict(shared_df.select("text", F.xxhash64("text")).collect())
    shared_ids = pa.array([shared_ids[level] for level in shared], pa.int64())

    def serialize_block(rows: pa.Table) -> pa.Table:
        def lookup_indices(name: str, level_ids: pa.Array) -> np.ndarray:
            return (
                pc.index_in(rows[name], level_ids).fill_null(len(level_ids)).to_numpy()
            )

        local_ids = rows["own"].drop_null().unique()
        block = ExampleBlock(
            np.array([lookup_indices(name, shared_ids) for name in features]).astype(
                np.min_scalar_type(len(shared_ids))
            ),
            lookup_indices("own", local_ids).astype(np.int64),
            local_ids.to_numpy(),
            np.array([rows[name].to_numpy() for name in labels]),
            rows["weight"].to_numpy(),
        )
        return pa.table({"content": [block.packed()]})

    def hash_level(name: str) -> Column:
        return F.when(F.col(name).isNotNull(), F.xxhash64(name))

    min_blocks = examples.count / _EXAMPLES_PER_BLOCK
    num_blocks = math.ceil(
        max(min_blocks, min(10 * min_blocks, spark.sparkContext.defaultParallelism))
    )
    local_id = F.when(F.col("text").isNull(), hash_level(widest))
    block_id = (
        F.pmod(F.coalesce(local_id, "anywhere"), F.lit(num_blocks))
        .cast("int")
        .alias("block")
    )
    hashed_cols = [hash_level(name).alias(name) for name in features]
    return (
        examples.rows.withColumn(
            "anywhere", F.xxhash64("_metadata.row_index", *features)
        )
        .join(F.broadcast(shared_df), F.col(widest) == F.col("text"), "left")
        .select(block_id, local_id.alias("own"), *hashed_cols, *labels, "weight")
        .repartitionById(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(serialize_block, "content binary")
    )


def _deserialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[ExampleBlock]:
    return (
        ExampleBlock.unpacked(content.as_py())
        for batch in batches
        for content in batch["content"]
    )


def _optimize_shared_effects(
    blocks_df: DataFrame,
    effects: np.ndarray,
    ridge: np.ndarray,
    loss: Loss,
    penalty: float,
    scratch: ScratchSpace,
) -> np.ndarray:
    """Fit the shared effects, one row per label, halving any Newton step that increases the loss."""
    best_loss = float("inf")
    step = np.zeros_like(effects)
    for _ in range(_MAX_STEPS):
        derivatives = _compute_derivatives(blocks_df, effects, loss, penalty)
        derivatives = scratch.store("derivatives", derivatives, loss=F.sum("loss"))
        total_loss = derivatives.measured["loss"] + np.sum(ridge * effects**2) / 2
        log.info("loss %.3f with %d pairs of effects", total_loss, derivatives.count)
        if total_loss > best_loss * (1 + 1e-12):
            effects, step = effects - step / 2, step / 2
            continue

        best_loss = total_loss
        ridge_diagonal = np.tile(ridge, len(effects))
        ridge_gradient = (ridge * effects).ravel()
        ridge_terms = pa.table(
            {
                "id": np.arange(effects.size),
                "ridge": ridge_diagonal,
                "pull": ridge_gradient,
            }
        )
        gradient_df = derivatives.rows.filter("id = other").select("id", "slope")
        equations_df = gradient_df.join(
            scratch.spark.createDataFrame(ridge_terms), "id"
        )
        equations_df = equations_df.withColumn(
            "target", -F.col("slope") - F.col("pull")
        )
        solution_df = solve(
            derivatives,
            equations_df,
            penalty * _TOLERANCE / 10,
            scratch,
            _PAIRS_PER_TASK,
        )
        newton_step = (
            solution_df.toArrow()
            .sort_by("id")["solution"]
            .to_numpy()
            .reshape(effects.shape)
        )
        max_update = np.abs(newton_step).max()
        step = newton_step / max(1.0, max_update / loss.max_step)
        effects = effects + step
        if max_update <= _TOLERANCE:
            return effects
    raise RuntimeError(f"the effects did not converge in {_MAX_STEPS} steps")


def _compute_derivatives(
    blocks_df: DataFrame, effects: np.ndarray, loss: Loss, penalty: float
) -> DataFrame:
    """Compute the Hessian entry (``value``) for each pair of shared effects ``id`` and ``other``.

    Diagonal rows also hold the gradient (``slope``). The ``loss`` column sums to the loss over all
    examples plus the penalty on the local effects.
    """
    num_shared = effects.shape[1]

    def compute_block_derivatives(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _deserialize_blocks(batches):
            for label_idx, shared in enumerate(effects):
                local_effects, (losses, gradients, hessians) = block.fit_own(
                    shared, label_idx, loss.terms, penalty
                )
                keys, hessian_sums = block.curvature(hessians, num_shared, penalty)
                shared_gradient = sum(
                    np.bincount(indices, gradients, num_shared + 1)
                    for indices in block.shared
                )
                block_loss = (
                    losses.sum() + penalty * (local_effects @ local_effects) / 2
                )
                yield pa.record_batch(
                    {
                        "id": label_idx * num_shared
                        + np.append(np.arange(num_shared), keys // num_shared),
                        "other": label_idx * num_shared
                        + np.append(np.arange(num_shared), keys % num_shared),
                        "value": np.append(np.zeros(num_shared), hessian_sums),
                        "slope": np.append(shared_gradient[:-1], np.zeros(len(keys))),
                        "loss": np.append(
                            block_loss, np.zeros(num_shared + len(keys) - 1)
                        ),
                    }
                )

    partial_sums_df = blocks_df.mapInArrow(
        compute_block_derivatives,
        "id long, other long, value double, slope double, loss double",
    )
    return sum_metrics(partial_sums_df.groupBy("id", "other"), "value", "slope", "loss")


def _solve_local_effects(
    blocks_df: DataFrame, effects: np.ndarray, loss: Loss, penalty: float
) -> DataFrame:
    """Return each local level's ``id`` and fitted ``effects``, holding the shared effects fixed."""

    def fit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _deserialize_blocks(batches):
            local_effects = [
                block.fit_own(row, i, loss.terms, penalty)[0]
                for i, row in enumerate(effects)
            ]
            effects_by_id = pa.array(
                np.transpose(local_effects).tolist(), pa.list_(pa.float64())
            )
            yield pa.record_batch({"id": block.own_ids, "effects": effects_by_id})

    return blocks_df.mapInArrow(fit_blocks, "id long, effects array<double>")
