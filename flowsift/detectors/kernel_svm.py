"""Support vector classifier with a Gaussian (RBF) kernel, trained on the full dataset.

Random Fourier features (Rahimi and Recht, 2007) approximate the kernel, reducing training to a linear problem.
This is solved with Newton's method on a hinge loss with progressively less smoothing (Chapelle, 2007). Fourier
features are recomputed on every pass because storing them would take 2 kB per row. That dominates the cost of a
pass, so each pass also precomputes derivatives that later iterations are likely to need. Platt scaling
(Platt, 1999), fitted on the training margins, converts margins to probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, exp

from flowsift.detectors.training import sample_and_repartition, to_mllib_examples
from flowsift.operators.matrices import (
    from_block,
    from_matrix,
    deterministic_matmul,
    register_pickle_by_value,
    serialize_batch,
    to_matrix,
)
from flowsift.schemas import SEED
from flowsift.sources.tables import stage
from flowsift.storage import read_json_document, write_json_document

_MIN_ROWS_PER_TASK = 20_000
_ROWS_PER_RUN = 1000
# Candidate step sizes for the Newton line search.
_STEPS = np.append(0, 2.0 ** np.arange(1, -30, -1))
_FULL_STEP = _STEPS.tolist().index(1)
_NARROWING = 5
# Keeps the intercept update finite when no row falls in the smoothed region of the hinge.
_LEAST_CURVATURE = 1e-9


def fourier_features(
    points: np.ndarray, gamma: float, n_waves: int, seed: int
) -> np.ndarray:
    """Return random Fourier features whose dot products approximate exp(-gamma * squared distance)."""
    frequencies, phases = _sample_fourier_params(points.shape[1], gamma, n_waves, seed)
    return np.sqrt(2 / n_waves) * np.cos(
        deterministic_matmul(points, frequencies) + phases
    )


def _sample_fourier_params(
    n_features: int, gamma: float, n_waves: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.RandomState(seed)
    return rng.normal(
        scale=np.sqrt(2 * gamma), size=(n_features, n_waves)
    ), rng.uniform(0, 2 * np.pi, n_waves)


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield serialize_batch(
            pa.record_batch(
                {
                    "y": batch["y"],
                    "features": batch["features"].cast(pa.list_(pa.float32())),
                }
            )
        )


def _iter_fourier_batches(
    batches: Iterator[pa.RecordBatch], frequencies: np.ndarray, phases: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield Fourier features with a trailing bias column, and -1/+1 labels, in chunks of up to 1,000 rows.

    Features are computed in single precision, whose error is far below that of the kernel approximation.
    The feature buffer is reused, so each chunk overwrites the previous one.
    """
    frequencies = frequencies.astype(np.float32)
    phases = phases.astype(np.float32)
    angles = np.empty((_ROWS_PER_RUN, len(phases)), np.float32)
    lifted = np.ones((_ROWS_PER_RUN, len(phases) + 1))
    for batch in batches:
        for block in batch["block"]:
            for chunk in from_block(block).to_batches(_ROWS_PER_RUN):
                projection = np.matmul(
                    to_matrix(chunk["features"]), frequencies, out=angles[: len(chunk)]
                )
                projection += phases
                np.cos(projection, out=projection)
                projection *= (2 / len(phases)) ** 0.5
                lifted[: len(chunk), :-1] = projection
                yield lifted[: len(chunk)], np.where(
                    chunk["y"].to_numpy() > 0, 1.0, -1.0
                )


def _smoothed_hinge_loss(
    slacks: np.ndarray, rounding: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hinge loss and its derivative, smoothed quadratically within ``rounding`` of the hinge point."""
    slopes = np.clip((slacks + rounding) / (2 * rounding), 0, 1)
    return slopes * (slacks + rounding * (1 - slopes)), slopes


def _derivatives(
    weights: np.ndarray, rounding: float, lifted: np.ndarray, signs: np.ndarray
) -> np.ndarray:
    """Return a chunk's contribution to the duality gap, gradient and Hessian, concatenated into one flat array."""
    slacks = 1 - signs * (lifted @ weights)
    _, slopes = _smoothed_hinge_loss(slacks, rounding)
    gap = (np.maximum(slacks, 0) - slopes * slacks).sum()
    near_hinge = lifted[np.abs(slacks) < rounding]
    return np.concatenate(
        [
            [gap],
            -(slopes * signs) @ lifted,
            (near_hinge.T @ near_hinge).ravel() / (2 * rounding),
        ]
    )


def _line_search_losses(
    weights: np.ndarray,
    direction: np.ndarray,
    rounding: float,
    lifted: np.ndarray,
    signs: np.ndarray,
) -> np.ndarray:
    """Return a chunk's total loss for each step size in ``_STEPS``."""
    slacks = (
        1 - signs * (lifted @ weights) - np.outer(_STEPS, signs * (lifted @ direction))
    )
    return _smoothed_hinge_loss(slacks, rounding)[0].sum(axis=1)


def _minimise(
    means_of: Callable[..., list[np.ndarray]],
    n_waves: int,
    penalty: float,
    tolerance: float,
) -> np.ndarray:
    """Return the weights minimising mean hinge loss + penalty / 2 * |weights|^2, with the unpenalised intercept last."""
    weights, penalties, rounding = (
        np.zeros(n_waves + 1),
        np.append(np.full(n_waves, penalty), 0),
        2.0,
    )
    curvature = np.diag(np.append(penalties[:-1], _LEAST_CURVATURE))
    # Derivatives at the current weights, keyed by smoothing width (``rounding``).
    cache: dict[float, np.ndarray] = {}
    while True:
        smoothing_widths = rounding, rounding / _NARROWING
        if rounding not in cache:
            cache = dict(
                zip(
                    smoothing_widths,
                    means_of(
                        *(
                            partial(_derivatives, weights, width)
                            for width in smoothing_widths
                        )
                    ),
                )
            )
        (gap,), gradient, hessian = np.split(cache[rounding], [1, n_waves + 2])
        gradient = gradient + penalties * weights
        direction = -np.linalg.solve(
            hessian.reshape(curvature.shape) + curvature, gradient
        )
        if -gradient @ direction > max(tolerance, gap / _NARROWING):
            candidates = weights + np.outer(_STEPS, direction)
            full_step_fns = (
                partial(_derivatives, candidates[_FULL_STEP], width)
                for width in smoothing_widths
            )
            losses, *next_derivatives = means_of(
                partial(_line_search_losses, weights, direction, rounding),
                *full_step_fns,
            )
            if best := (losses + np.square(candidates) @ penalties / 2).argmin():
                weights, cache = candidates[best], (
                    dict(zip(smoothing_widths, next_derivatives))
                    if best == _FULL_STEP
                    else {}
                )
                continue
        if not gap > tolerance:
            return weights
        rounding /= _NARROWING


@dataclass(frozen=True)
class KernelSvm:
    gamma: float
    seed: int
    weights: list[float]
    intercept: float
    calibration_slope: float
    calibration_offset: float

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        *,
        c: float = 10.0,
        gamma: float = 0.001,
        n_waves: int = 256,
        tolerance: float = 1e-6,
        seed: int = SEED,
    ) -> KernelSvm:
        """Fit on all rows until neither another step nor less smoothing can improve the objective by ``tolerance``."""
        if min(c, tolerance) <= 0:
            raise ValueError("C and the tolerance must be positive")
        partitioned_df, n_rows, n_features = sample_and_repartition(
            df, _MIN_ROWS_PER_TASK
        )
        blocks_df = stage(
            partitioned_df.select("y", "features").mapInArrow(
                _to_blocks, "block binary"
            )
        )
        # Each task sends a Hessian to the driver, so the partition count must not grow with the data.
        blocks_df = blocks_df.coalesce(df.sparkSession.sparkContext.defaultParallelism)
        fourier_params = _sample_fourier_params(n_features, gamma, n_waves, seed)

        def compute_means(
            *stat_fns: Callable[[np.ndarray, np.ndarray], np.ndarray]
        ) -> list[np.ndarray]:
            def sum_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                totals = [np.zeros(1) for _ in stat_fns]
                for chunk in _iter_fourier_batches(batches, *fourier_params):
                    totals = [
                        total + stat_fn(*chunk)
                        for total, stat_fn in zip(totals, stat_fns)
                    ]
                yield pa.record_batch(
                    {"totals": [[total.tobytes() for total in totals]]}
                )

            partition_totals = [
                row.totals
                for row in blocks_df.mapInArrow(
                    sum_partition, "totals array<binary>"
                ).collect()
            ]
            return [
                sum(map(np.frombuffer, partial_sums)) / n_rows
                for partial_sums in zip(*partition_totals)
            ]

        def compute_margins(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for lifted, signs in _iter_fourier_batches(batches, *fourier_params):
                yield pa.record_batch(
                    {
                        "y": (signs + 1) / 2,
                        "features": from_matrix(lifted @ weights[:, None]),
                    }
                )

        weights = _minimise(compute_means, n_waves, 1 / (c * n_rows), tolerance)
        examples_df = to_mllib_examples(
            stage(
                blocks_df.mapInArrow(
                    compute_margins, "y double, features array<double>"
                )
            ),
            1,
        )
        calibrator = LogisticRegression(regParam=1 / n_rows, standardization=False).fit(
            examples_df
        )
        slope = max(float(calibrator.coefficients[0]), 0.0)
        return cls(
            gamma,
            seed,
            weights[:-1].tolist(),
            float(weights[-1]),
            slope,
            calibrator.intercept,
        )

    def score(self, df: DataFrame) -> DataFrame:
        gamma = self.gamma
        seed = self.seed
        weights = np.array(self.weights)

        @arrow_udf("double")
        def compute_weighted_sum(vectors: pa.Array) -> pa.Array:
            return pa.array(
                (
                    fourier_features(to_matrix(vectors), gamma, len(weights), seed)
                    * weights
                ).sum(axis=1)
            )

        margin = col("margin")
        return df.withColumn(
            "margin", compute_weighted_sum("features") + self.intercept
        ).withColumns(
            {
                "p_attack": 1
                / (
                    1
                    + exp(-(self.calibration_slope * margin + self.calibration_offset))
                ),
                "prediction": (margin > 0).cast("int"),
            }
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        write_json_document(spark, f"{folder}/svm.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KernelSvm:
        return cls(**read_json_document(spark, f"{folder}/svm.json"))


register_pickle_by_value(__name__)
