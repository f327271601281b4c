"""Anomaly detector that learns to reconstruct normal traffic from a low-dimensional latent representation.

The autoencoder is linear, so its optimum is the principal subspace (Baldi and Hornik, 1989). MLlib's PCA
computes this from a single covariance matrix, avoiding many passes of gradient descent.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit

from flowsift.detectors.training import sample_and_repartition, to_mllib_examples
from flowsift.functions.decisions import anomaly_score
from flowsift.operators.anomaly import compute_error_thresholds
from flowsift.operators.matrices import deterministic_matmul, to_matrix
from flowsift.storage import cached, read_json_document, write_json_document

_MIN_ROWS_PER_TASK = 20_000


@dataclass(frozen=True)
class Autoencoder:
    mean: list[float]
    basis: list[list[float]]
    threshold: float

    @classmethod
    def fit(cls, df: DataFrame, *, code_size: int = 8) -> Autoencoder:
        """Fit on normal rows only and set the threshold to the 95th percentile of their reconstruction error."""
        normal_df, _, n_features = sample_and_repartition(
            df.filter(col("y") == 0), _MIN_ROWS_PER_TASK
        )
        with cached(normal_df):
            examples_df = to_mllib_examples(normal_df, n_features)
            mean = examples_df.agg(Summarizer.mean(col("features"))).first()[0]
            basis = PCA(k=code_size, inputCol="features").fit(examples_df).pc
            model = cls(
                mean.toArray().tolist(), basis.toArray().tolist(), threshold=0.0
            )
            return replace(
                model,
                threshold=compute_error_thresholds(model.score(normal_df))
                .first()
                .threshold,
            )

    def score(self, df: DataFrame) -> DataFrame:
        mean = np.array(self.mean)
        basis = np.array(self.basis)

        @arrow_udf("double")
        def compute_reconstruction_error(vectors: pa.Array) -> pa.Array:
            centred = to_matrix(vectors) - mean
            reconstructed = deterministic_matmul(
                deterministic_matmul(centred, basis), basis.T
            )
            return pa.array(np.square(centred - reconstructed).mean(axis=1))

        error = col("recon_error")
        threshold = lit(self.threshold)
        return df.withColumn(
            "recon_error", compute_reconstruction_error("features")
        ).withColumns(
            {
                "threshold": threshold,
                "prediction": (error > threshold).cast("int"),
                "p_attack": anomaly_score(error, threshold),
            }
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        write_json_document(spark, f"{model_dir}/autoencoder.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Autoencoder:
        return cls(**read_json_document(spark, f"{model_dir}/autoencoder.json"))
