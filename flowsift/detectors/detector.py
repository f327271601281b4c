"""A trained model bundled with its preprocessor for saving, loading and scoring."""

from __future__ import annotations

import time
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, raise_error, size, when

from flowsift.detectors.autoencoder import Autoencoder
from flowsift.detectors.boosting import BoostedTrees
from flowsift.detectors.forest import Forest, StoredForest
from flowsift.detectors.isolation import IsolationForest
from flowsift.detectors.kernel_svm import KernelSvm
from flowsift.detectors.sequence import SequenceNetwork
from flowsift.operators.preprocessing import Preprocessor
from flowsift.schemas import NSL, Layout
from flowsift.storage import exists, read_json_document, write_json_document

Model = (
    Forest
    | StoredForest
    | BoostedTrees
    | KernelSvm
    | Autoencoder
    | SequenceNetwork
    | IsolationForest
)

# The five detectors that are tracked and compared side by side.
MODEL_CLASSES: dict[str, type[Model]] = {
    "random_forest": Forest,
    "boosted_trees": BoostedTrees,
    "svm": KernelSvm,
    "autoencoder": Autoencoder,
    "sequence": SequenceNetwork,
}
_ALL_MODEL_CLASSES = MODEL_CLASSES | {"isolation_forest": IsolationForest}


def get_model_class(kind: str, stored: bool = False) -> type[Model]:
    """Return the model class for ``kind``.

    With ``stored``, a random forest keeps its trees in shared storage. The other models are small and ignore it.
    """
    if kind not in _ALL_MODEL_CLASSES:
        raise ValueError(
            f"Unknown model {kind!r}; choose from {', '.join(_ALL_MODEL_CLASSES)}"
        )
    return (
        StoredForest
        if stored and _ALL_MODEL_CLASSES[kind] is Forest
        else _ALL_MODEL_CLASSES[kind]
    )


def get_default_hyperparameters(kind: str) -> dict[str, Any]:
    """Return the default training hyperparameters for a model type."""
    return dict(get_model_class(kind).fit.__kwdefaults__)


def format_hyperparameters(settings: dict[str, Any]) -> str:
    return ", ".join(f"{name}={value}" for name, value in settings.items())


def parse_hyperparameters(kind: str, text: str) -> dict[str, Any]:
    """Parse a string like 'trees=100, depth=10', casting each value to the type of its default."""
    defaults = get_default_hyperparameters(kind)
    settings = {}
    for item in text.replace(",", " ").split():
        name, _, value = item.partition("=")
        if name not in defaults:
            raise ValueError(
                f"Unknown setting {name!r} for {kind}; choose from {', '.join(defaults)}"
            )
        settings[name] = type(defaults[name])(value)
    return settings


def build_feature_vectors(
    kind: str, preprocessor: Preprocessor, df: DataFrame, *keep_cols: Column | str
) -> DataFrame:
    """Return ``keep_cols`` and ``features``, using the most compact vector format the model type supports."""
    transform = (
        preprocessor.transform_compact
        if _ALL_MODEL_CLASSES.get(kind) is Forest
        else preprocessor.transform
    )
    return transform(df, *keep_cols)


@dataclass(frozen=True)
class Detector:
    """A preprocessor and its model. Scoring adds ``p_attack``, ``prediction`` and any model-specific columns."""

    kind: str
    preprocessor: Preprocessor
    model: Model
    version: int = 1
    metadata: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def fit_vectors(
        cls,
        kind: str,
        preprocessor: Preprocessor,
        *feature_dfs: DataFrame,
        stored: bool = False,
        **settings: Any,
    ) -> Detector:
        """Train on preprocessed rows containing id columns, ``y`` and ``features``."""
        start = time.monotonic()
        model = get_model_class(kind, stored).fit(*feature_dfs, **settings)
        metadata = {
            "settings": get_default_hyperparameters(kind) | settings,
            "training_seconds": time.monotonic() - start,
        }
        return cls(kind, preprocessor, model, metadata=metadata)

    @classmethod
    def fit(
        cls,
        kind: str,
        df: DataFrame,
        ids: tuple[str, ...] = ("row_id",),
        layout: Layout = NSL,
        **settings: Any,
    ) -> Detector:
        """Fit a preprocessor and a model on valid flows with a target column ``y``."""
        preprocessor = Preprocessor.fit(df, layout)
        return cls.fit_vectors(
            kind,
            preprocessor,
            build_feature_vectors(kind, preprocessor, df, *ids, "y"),
            **settings,
        )

    @classmethod
    def fit_sequence(cls, df: DataFrame, **settings: Any) -> Detector:
        """Fit a preprocessor and the sequence model on ``subset`` 'train', with early stopping on 'validation'."""
        subset = col("subset")
        preprocessor = Preprocessor.fit(df.filter(subset == "train"))
        train_val_df = df.filter(subset.isin("train", "validation"))
        features_df = preprocessor.transform(
            train_val_df, "row_id", "y", (subset == "validation").alias("validates")
        )
        return cls.fit_vectors("sequence", preprocessor, features_df, **settings)

    def score(self, df: DataFrame, *keep_cols: Column | str) -> DataFrame:
        """Score valid flows, passing ``keep_cols`` through to the output."""
        return self.model.score(
            build_feature_vectors(self.kind, self.preprocessor, df, *keep_cols)
        ).drop("features")

    def score_vectors(self, df: DataFrame) -> DataFrame:
        """Score precomputed ``features``. A vector of the wrong length fails the job."""
        n_features = len(self.preprocessor.names)
        size_error = raise_error(
            f"The {self.kind} detector takes vectors of {n_features} features"
        )
        validated_features = when(
            size("features") == n_features, col("features")
        ).otherwise(size_error)
        return self.model.score(df.withColumn("features", validated_features)).drop(
            "features"
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the artifact. The manifest is written last and marks the artifact as complete."""
        self.preprocessor.save(spark, model_dir)
        self.model.save(spark, model_dir)
        self.describe(spark, model_dir)

    def describe(self, spark: SparkSession, model_dir: str) -> None:
        """Write the artifact's manifest: model type, version and metadata."""
        manifest = {
            "kind": self.kind,
            "version": self.version,
            "metadata": self.metadata,
        }
        write_json_document(spark, f"{model_dir}/detector.json", manifest)

    @staticmethod
    def is_saved(spark: SparkSession, model_dir: str) -> bool:
        return exists(spark, f"{model_dir}/detector.json")

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, *, stored: bool = False
    ) -> Detector:
        manifest = read_json_document(spark, f"{model_dir}/detector.json")
        model = get_model_class(manifest["kind"], stored).load(spark, model_dir)
        return cls(
            preprocessor=Preprocessor.load(spark, model_dir), model=model, **manifest
        )
