"""Gradient-boosted trees with logistic loss and regularised Newton steps (Chen and Guestrin, 2016).

Each tree is fitted to the residuals of all previous trees. MLlib's implementation would need one shuffle per
tree level, or 3,000 shuffles for 500 rounds at depth 6. Instead, Spark bins a bounded sample of the labelled rows
to one byte per feature, and a single task trains on that sample. Scoring is distributed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, percentile, posexplode

from flowsift.detectors.bins import ranges
from flowsift.detectors.training import MAX_TRAIN_ROWS, bounded_sample, fit_in_task
from flowsift.operators.matrices import from_matrix, register_pickle_by_value, to_matrix
from flowsift.schemas import SEED
from flowsift.storage import cached, read_json_document, write_json_document

N_BINS = 32
L2_PENALTY = 1.0
MIN_CHILD_HESSIAN = 1.0
MIN_GAIN = 1e-6

# Small enough that a chunk's nonzero entries stay in the CPU cache during accumulation.
_ROWS_PER_CHUNK = 4096


class _TreeEnsemble(NamedTuple):
    """Flat node arrays for all trees. A row goes to ``lefts`` + 1 if its bin for ``slots`` exceeds ``limits``.

    A leaf is its own left child and has a threshold that no bin exceeds.
    """

    roots: np.ndarray
    depths: np.ndarray
    slots: np.ndarray
    limits: np.ndarray
    lefts: np.ndarray
    values: np.ndarray

    def probabilities(self, bins: np.ndarray) -> np.ndarray:
        flat = bins.ravel()
        row_starts = np.arange(len(bins)) * bins.shape[1]
        margins = np.zeros(len(bins))
        for node, depth in zip(self.roots, self.depths):
            for _ in range(depth):
                node = self.lefts.take(node) + (
                    flat.take(row_starts + self.slots.take(node))
                    > self.limits.take(node)
                )
            margins += self.values.take(node)
        return 1 / (1 + np.exp(-margins))


def _fit_bin_edges(df: DataFrame, n_features: int) -> list[np.ndarray]:
    """Compute candidate split points per feature: zero, plus quantiles of the nonzero values."""
    nonzero_df = df.select(posexplode("features").alias("slot", "value")).filter(
        "value != 0"
    )
    quantiles = percentile("value", [step / (N_BINS - 1) for step in range(1, N_BINS)])
    slot_quantiles = dict(nonzero_df.groupBy("slot").agg(quantiles).collect())
    return [
        np.unique([0.0, *np.unique(slot_quantiles.get(slot, [0.0]))[:-1]])
        for slot in range(n_features)
    ]


def _bin_features(vectors: pa.Array, bin_edges: list[np.ndarray]) -> np.ndarray:
    """Map each value to its bin index, the number of its feature's edges that are below it."""
    columns = [
        np.searchsorted(edges, values).astype(np.int8)
        for edges, values in zip(bin_edges, to_matrix(vectors).T)
    ]
    return np.stack(columns, axis=1)


class _GradientHistogramBuilder:
    """Sums gradients (real part) and Hessians (imaginary part) in each of a feature's nonzero bins.

    Most of a flow's features fall in bin 0, so only nonzero entries are scanned.
    """

    def __init__(self, bins: np.ndarray, n_splits: list[int]) -> None:
        offsets = np.cumsum([0, *n_splits])
        self.slots = np.repeat(np.arange(len(n_splits)), n_splits)
        self.limits = np.arange(offsets[-1]) - offsets[self.slots]
        self._last_of_slot = offsets[self.slots + 1] - 1
        row, slot = np.nonzero(bins)
        self._cells = (offsets[slot] + bins[row, slot] - 1).astype(
            np.min_scalar_type(offsets[-1])
        )
        self._counts = np.count_nonzero(bins, axis=1)
        self._ends = np.cumsum(self._counts)

    def right_of_cuts(self, rows: np.ndarray, grad_hess: np.ndarray) -> np.ndarray:
        """Sum ``grad_hess`` over the rows to the right of each split. ``rows`` must be in ascending order."""
        histogram = np.zeros(len(self.slots), complex)
        full_scan = len(rows) == len(grad_hess)
        for start in range(0, len(rows), _ROWS_PER_CHUNK):
            chunk = slice(start, start + _ROWS_PER_CHUNK)
            chunk_rows = chunk if full_scan else rows[chunk]
            counts = self._counts[chunk_rows]
            ends = self._ends[chunk_rows]
            cells = (
                self._cells[ends[0] - counts[0] : ends[-1]]
                if full_scan
                else self._cells.take(ranges(ends, counts))
            )
            np.add.at(histogram, cells, grad_hess[chunk_rows].repeat(counts))
        prefix_sums = histogram.cumsum()
        return prefix_sums[self._last_of_slot] - prefix_sums + histogram


def _split_gains(parent: complex, right: np.ndarray) -> np.ndarray:
    def structure_score(sums: np.ndarray) -> np.ndarray:
        return np.square(sums.real) / (sums.imag + L2_PENALTY)

    left = parent - right
    is_valid = np.minimum(left.imag, right.imag) >= MIN_CHILD_HESSIAN
    return is_valid * (
        structure_score(left) + structure_score(right) - structure_score(parent)
    )


class _Booster(NamedTuple):
    n_cuts: list[int]
    rounds: int
    rate: float
    depth: int
    row_share: float
    feature_share: float
    seed: int

    def boost(self, sample: pa.Table) -> dict[str, list]:
        bins = to_matrix(sample["features"])
        y = sample["y"].to_numpy() > 0
        weights = sample["weight"].to_numpy()
        hist = _GradientHistogramBuilder(bins, self.n_cuts)
        columns = np.ascontiguousarray(bins.T)
        rng = np.random.RandomState(self.seed)
        margins = np.zeros(len(y))
        feature_gains = np.zeros(len(columns))
        nodes = []
        roots = []
        depths = []
        all_rows = np.arange(len(y))

        def grow(
            node: int, rows: np.ndarray, sums: np.ndarray | None, levels: int
        ) -> int:
            """Split the node recursively or make it a leaf, and return the subtree's depth.

            Out-of-bag rows have zero gradient and Hessian.
            """
            node_sum = grad_hess.take(rows).sum()
            split_gains = (
                _split_gains(node_sum, sums) * split_mask if levels else np.zeros(1)
            )
            best_split = split_gains.argmax()
            if split_gains[best_split] <= MIN_GAIN:
                leaf_value = -self.rate * node_sum.real / (node_sum.imag + L2_PENALTY)
                nodes[node] = 0, N_BINS, node, leaf_value
                margins[rows] += leaf_value
                return 0
            slot = int(hist.slots[best_split])
            threshold = int(hist.limits[best_split])
            left = len(nodes)
            feature_gains[slot] += split_gains[best_split]
            nodes[node] = slot, threshold, left, 0.0
            nodes.extend([None, None])
            goes_right = columns[slot].take(rows) > threshold
            children = (left, rows.compress(~goes_right)), (
                left + 1,
                rows.compress(goes_right),
            )
            small, large = sorted(children, key=lambda child: len(child[1]))
            small_sums = (
                hist.right_of_cuts(small[1].compress(in_bag.take(small[1])), grad_hess)
                if levels > 1
                else 0
            )
            return 1 + max(
                grow(*small, small_sums, levels - 1),
                grow(*large, sums - small_sums, levels - 1),
            )

        # Subsample each round by row hash so that the selection is independent of row order.
        hashes = sample["draw"].to_numpy().view(np.uint64)
        multipliers = rng.randint(0, 2**64, self.rounds, np.uint64) | np.uint64(1)
        col_masks = rng.rand(self.rounds, len(columns)).argsort(axis=1) < math.ceil(
            self.feature_share * len(columns)
        )
        for mult, split_mask in zip(multipliers, col_masks[:, hist.slots]):
            p, in_bag = 1 / (1 + np.exp(-margins)), (hashes * mult) >> np.uint64(
                40
            ) < int(self.row_share * 2**24)
            grad_hess = in_bag * weights * ((p - y) + 1j * p * (1 - p))
            roots.append(len(nodes))
            nodes.append(None)
            depths.append(
                grow(
                    roots[-1],
                    all_rows,
                    hist.right_of_cuts(all_rows, grad_hess),
                    self.depth,
                )
            )
        return dict(zip(_TreeEnsemble._fields, (roots, depths, *zip(*nodes)))) | {
            "gains": feature_gains.tolist()
        }


@dataclass(frozen=True)
class BoostedTrees:
    cuts: list[np.ndarray]
    trees: _TreeEnsemble
    gains: np.ndarray

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        *,
        rounds: int = 500,
        rate: float = 0.05,
        depth: int = 6,
        row_share: float = 0.8,
        feature_share: float = 0.8,
        max_train_rows: int = MAX_TRAIN_ROWS,
        seed: int = SEED,
    ) -> BoostedTrees:
        """Train on at most ``max_train_rows`` rows; see ``bounded_sample``.

        ``row_share`` and ``feature_share`` are the fractions of rows and features subsampled in each round.
        """
        if min(rounds, depth) < 1:
            raise ValueError("Boosting needs at least one round and one level")
        sample_df, _, n_features = bounded_sample(df, max_train_rows)
        with cached(sample_df):
            bin_edges = _fit_bin_edges(sample_df, n_features)

            @arrow_udf("array<tinyint>")
            def to_bins(vectors: pa.Array) -> pa.Array:
                return from_matrix(_bin_features(vectors, bin_edges))

            booster = _Booster(
                list(map(len, bin_edges)),
                rounds,
                rate,
                depth,
                row_share,
                feature_share,
                seed,
            )
            return cls._of(
                bin_edges,
                fit_in_task(
                    sample_df.withColumn("features", to_bins("features")), booster.boost
                ),
            )

    @classmethod
    def _of(cls, bin_edges: list, arrays: dict[str, list]) -> BoostedTrees:
        trees = _TreeEnsemble(
            *(np.array(arrays[name]) for name in _TreeEnsemble._fields)
        )
        return cls(
            [np.array(edges) for edges in bin_edges], trees, np.array(arrays["gains"])
        )

    @property
    def importances(self) -> list[float]:
        """Feature importances as fractions of the total split gain."""
        return (self.gains / (self.gains.sum() or 1.0)).tolist()

    def score(self, df: DataFrame) -> DataFrame:
        bin_edges, trees = self.cuts, self.trees

        @arrow_udf("double")
        def predict_proba(vectors: pa.Array) -> pa.Array:
            return pa.array(trees.probabilities(_bin_features(vectors, bin_edges)))

        scored_df = df.withColumn("p_attack", predict_proba("features"))
        return scored_df.withColumn("prediction", (col("p_attack") > 0.5).cast("int"))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        arrays = {
            name: array.tolist()
            for name, array in {**self.trees._asdict(), "gains": self.gains}.items()
        }
        write_json_document(
            spark,
            f"{model_dir}/boosted_trees.json",
            {"cuts": [e.tolist() for e in self.cuts], **arrays},
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> BoostedTrees:
        model_data = read_json_document(spark, f"{model_dir}/boosted_trees.json")
        return cls._of(model_data["cuts"], model_data)


register_pickle_by_value(__name__)
