"""Neural network detector over windows of consecutive flows.

A recurrent layer of leaky integrators processes each window in order, tracking a short-, medium- and long-term
state for every feature. An MLlib multilayer perceptron then predicts the last flow's class from those states.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count_if,
    element_at,
    get,
    greatest,
    lit,
    log,
    when,
)

from flowsift.detectors.training import (
    sample_and_repartition,
    to_mllib_examples,
    fit_model,
    with_probabilities,
)
from flowsift.operators.compact import pack_vectors, unpack_vectors
from flowsift.operators.matrices import from_matrix
from flowsift.operators.sequences import WINDOW_LENGTH, full_windows
from flowsift.schemas import SEED
from flowsift.sources.tables import stage
from flowsift.storage import (
    cached,
    materialize,
    read_json_document,
    write_json_document,
)

EPOCHS, PATIENCE = 12, 3
# Fraction of its state that each leaky integrator retains from one flow to the next.
RETENTIONS = (0.0, 0.6, 0.9)

_ITERATIONS_PER_EPOCH = 5
_MIN_ROWS_PER_TASK = 20_000
_LEAST_PROBABILITY = 1e-7

logger = logging.getLogger(__name__)


class Epoch(NamedTuple):
    epoch: int
    n_train_windows: int
    n_validation_windows: int
    train_loss: float
    validation_loss: float | None
    validation_accuracy: float | None

    @property
    def watched_loss(self) -> float:
        return self.train_loss if self.validation_loss is None else self.validation_loss


def best_epoch(history: list[Epoch]) -> int:
    """Return the first epoch with the lowest validation loss, or training loss if there is no validation data."""
    return min(history, key=lambda entry: entry.watched_loss).epoch


def _recurrent_state(steps: Column) -> Column:
    """Return the three integrators' concatenated states after a full window of packed vectors."""

    @arrow_udf("array<double>")
    def compute_state(windows: pa.Array) -> pa.Array:
        states = [unpack_vectors(pc.list_element(windows, 0))] * len(RETENTIONS)
        for step in range(len(windows[0])):
            flow = unpack_vectors(pc.list_element(windows, step))
            states = [
                decay * state + (1 - decay) * flow if decay else flow
                for decay, state in zip(RETENTIONS, states)
            ]
        return from_matrix(np.hstack(states))

    return compute_state(steps)


def _encode_windows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    length: int,
    outline: DataFrame | None = None,
) -> DataFrame:
    """Return the last row of each full window per key, with ``features`` replaced by the recurrent state."""
    windows = full_windows(
        df.withColumn("features", pack_vectors("features")),
        keys,
        order_by,
        length,
        outline,
    )
    state = _recurrent_state(col("steps.features"))
    encoded_df = windows.withColumns({"last": element_at("steps", -1), "state": state})
    return (
        encoded_df.select(*keys, "window_no", "last.*", "state")
        .drop("features")
        .withColumnRenamed("state", "features")
    )


@dataclass(frozen=True)
class SequenceNetwork:
    model: MultilayerPerceptronClassificationModel
    length: int
    history: list[Epoch]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        validation_df: DataFrame | None = None,
        *,
        length: int = WINDOW_LENGTH,
        epochs: int = EPOCHS,
        hidden: int = 32,
        n_classes: int = 2,
        seed: int = SEED,
    ) -> SequenceNetwork:
        """Train with early stopping after ``PATIENCE`` epochs without improvement, keeping the best epoch's weights.

        Each epoch runs a few full-batch L-BFGS iterations, warm-started from the previous epoch's weights.
        Pass validation rows as ``validation_df``, or flag them in ``df`` with a ``validates`` column to save a scan.
        """
        if epochs < 1:
            raise ValueError("Training needs at least one epoch")
        combined_df = (
            df if "validates" in df.columns else df.withColumn("validates", lit(False))
        )
        if validation_df is not None:
            combined_df = combined_df.unionByName(
                validation_df.withColumn("validates", lit(True))
            )
        keys_df = stage(combined_df.select("validates", "row_id"))
        windows = materialize(
            _encode_windows(combined_df, ["validates"], ["row_id"], length, keys_df)
        )
        train_df = windows.filter(~col("validates"))
        if train_df.isEmpty():
            raise ValueError(f"The training rows do not fill one window of {length}")

        partitioned_df, _, n_features = sample_and_repartition(
            train_df, _MIN_ROWS_PER_TASK
        )
        estimator = MultilayerPerceptronClassifier(
            layers=[n_features, hidden, n_classes],
            maxIter=_ITERATIONS_PER_EPOCH,
            seed=seed,
        )
        history: list[Epoch] = []
        with cached(
            to_mllib_examples(partitioned_df, n_features, n_classes)
        ) as examples_df:
            for epoch in range(1, epochs + 1):
                model = fit_model(estimator, examples_df)
                estimator.setInitialWeights(model.weights)
                history.append(cls._assess(model, windows, epoch))
                logger.info("%s", history[-1])
                if best_epoch(history) == epoch:
                    best_model = model
                elif epoch - best_epoch(history) >= PATIENCE:
                    break
        return cls(best_model, length, history)

    @staticmethod
    def _assess(
        model: MultilayerPerceptronClassificationModel, windows: DataFrame, epoch: int
    ) -> Epoch:
        loss = -log(greatest(get("probabilities", "y"), lit(_LEAST_PROBABILITY)))
        is_correct = (col("p_attack") >= 0.5) == (col("y") > 0)
        is_validation = col("validates")
        metrics_df = with_probabilities(windows, model).agg(
            count_if(~is_validation),
            count_if(is_validation),
            avg(when(~is_validation, loss)),
            avg(when(is_validation, loss)),
            avg(when(is_validation, is_correct.cast("double"))),
        )
        return Epoch(epoch, *metrics_df.first())

    def score(
        self,
        df: DataFrame,
        keys: Sequence[str] = (),
        order_by: Sequence[str] = ("row_id",),
    ) -> DataFrame:
        """Split each key's rows into full windows by ``order_by``, and score and return only the last row of each."""
        scored_df = with_probabilities(
            _encode_windows(df, keys, order_by, self.length), self.model
        )
        return scored_df.withColumn("prediction", (col("p_attack") >= 0.5).cast("int"))

    def save(self, spark: SparkSession, folder: str) -> None:
        self.model.write().session(spark).overwrite().save(f"{folder}/perceptron")
        history = [entry._asdict() for entry in self.history]
        write_json_document(
            spark,
            f"{folder}/sequence.json",
            {"length": self.length, "history": history},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SequenceNetwork:
        metadata = read_json_document(spark, f"{folder}/sequence.json")
        model = (
            MultilayerPerceptronClassificationModel.read()
            .session(spark)
            .load(f"{folder}/perceptron")
        )
        return cls(
            model, metadata["length"], [Epoch(**entry) for entry in metadata["history"]]
        )
