"""Random forest (Breiman, 2001) with tree training distributed across the cluster.

Spark computes each feature's bin edges, bins the training sample to one byte per value and replicates it to every
task, which grows a subset of the trees. MLlib would keep all nodes as objects on the driver and resend them for
every level, and deep trees have millions of nodes. Here the driver holds each tree as a few compressed arrays,
or holds no trees at all in the case of a ``StoredForest``.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    explode,
    lit,
    pmod,
    sequence,
)

from flowsift.detectors.bins import (
    N_BINS,
    BinnedRows,
    BinEdges,
    HistogramBuilder,
    fit_bin_edges,
    ranges,
)
from flowsift.detectors.training import MAX_TRAIN_ROWS, bounded_sample
from flowsift.operators.matrices import (
    from_block,
    from_matrix,
    register_pickle_by_value,
    serialize_batch,
)
from flowsift.schemas import SEED
from flowsift.sources.tables import stage, write_table
from flowsift.storage import cached, read_json_document, write_json_document

FULL_DEPTH = 30

# Impurity decreases below this are treated as floating-point error.
_MIN_GAIN = 1e-14
_LEVELS_PER_SWEEP = 5
# Nodes are split in batches, capped at this many histogram entries.
_MAX_COUNTS = 1 << 18
# Below this many rows, sending a task its own copy of a stored forest is not worth the cost.
_ROWS_PER_COPY = 50_000


class _Tree(NamedTuple):
    """A decision tree stored as parallel arrays indexed by node ID.

    A row goes to the right child, ``lefts`` + 1, if its bin for the feature in ``slots`` exceeds ``limits``.
    A leaf is its own left child, has a threshold that no bin exceeds, and stores class probabilities in ``shares``.
    """

    slots: np.ndarray
    limits: np.ndarray
    lefts: np.ndarray
    shares: np.ndarray

    def compress(self) -> bytes:
        slots, lefts = (
            indices.astype(np.min_scalar_type(indices.max()))
            for indices in (self.slots, self.lefts)
        )
        np.savez_compressed(
            buffer := io.BytesIO(), **self._replace(slots=slots, lefts=lefts)._asdict()
        )
        return buffer.getvalue()

    @classmethod
    def expand(cls, compressed: bytes) -> _Tree:
        return cls(**np.load(io.BytesIO(compressed)))

    def class_shares(self, bins: BinnedRows) -> np.ndarray:
        offsets = self.slots.astype(np.intp) * bins.n_rows
        lefts = self.lefts.astype(np.intp)
        node_by_row = np.zeros(bins.n_rows, np.intp)
        rows = np.arange(bins.n_rows)
        while len(rows):
            node = node_by_row.take(rows)
            for _ in range(_LEVELS_PER_SWEEP):
                node = lefts.take(node) + (
                    bins.read(offsets.take(node) + rows) > self.limits.take(node)
                )
            node_by_row[rows] = node
            rows = rows.compress(self.limits.take(node) < N_BINS)
        return self.shares.take(node_by_row, axis=0)


class _LevelNodes(NamedTuple):
    """A batch of nodes at the same depth.

    ``numbers`` holds the node IDs and ``sums`` their per-class histograms. ``rows`` holds row indices grouped by
    node, and ``sizes`` the row count of each node.
    """

    level: int
    numbers: np.ndarray
    sums: np.ndarray
    rows: np.ndarray
    sizes: np.ndarray

    def only(self, mask: np.ndarray) -> _LevelNodes:
        rows = self.rows[mask.repeat(self.sizes)]
        return _LevelNodes(
            self.level, self.numbers[mask], self.sums[mask], rows, self.sizes[mask]
        )


def _smallest_indices(values: np.ndarray, n: int) -> np.ndarray:
    """Return the indices of each row's ``n`` smallest values, in ascending order of value."""
    rows = np.arange(len(values))[:, None]
    indices = values.argpartition(n - 1, axis=1)[:, :n]
    return indices[rows, values[rows, indices].argsort(axis=1)]


class _TreeGrower:
    """Grows trees on binned rows, deriving the larger child of each split by histogram subtraction."""

    def __init__(
        self, sample: pa.Table, cuts: BinEdges, n_classes: int, depth: int, seed: int
    ) -> None:
        binned = sample["bins"].combine_chunks()
        self.bins = cuts.by_slot(binned)
        self.histograms = HistogramBuilder(cuts, binned)
        self.y = sample["y"].to_numpy()
        if not 0 <= self.y.min() <= self.y.max() < n_classes:
            raise ValueError(f"The classes must be numbered from 0 to {n_classes - 1}")
        self.width = cuts.width
        self.depth = depth
        self.seed = seed
        self.class_weights = np.zeros(n_classes)
        self.class_weights[self.y] = sample["weight"].to_numpy()

    def _purity(self, counts: np.ndarray) -> np.ndarray:
        """Return total weight * (1 - Gini impurity), given one row of counts per class."""
        weights = [
            class_counts * weight
            for class_counts, weight in zip(counts, self.class_weights)
        ]
        return sum(map(np.square, weights)) / np.maximum(sum(weights), _MIN_GAIN)

    def _best_cuts(
        self, nodes: _LevelNodes, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's best gain over a random feature subset, and the splits of nodes with positive gain."""
        totals = nodes.sums[:, :, -1].T
        histograms = self.histograms
        splittable = np.flatnonzero(
            (np.count_nonzero(totals, axis=0) > 1) & (nodes.level < self.depth)
        )
        slots = _smallest_indices(
            rng.random((len(splittable), self.width)), math.ceil(math.sqrt(self.width))
        )
        n_cuts = histograms.n_cuts[slots]
        node = splittable.repeat(n_cuts.sum(axis=1))
        cut = ranges(histograms.ends[slots].ravel(), n_cuts.ravel())
        child_counts = histograms.beyond(nodes.sums, node, cut)
        purity = self._purity(child_counts) + self._purity(
            totals.take(node, axis=1) - child_counts
        )
        candidate_gains = purity - self._purity(totals)[node]
        gains = np.zeros(len(nodes.numbers))
        has_gain = candidate_gains > _MIN_GAIN * purity
        np.maximum.at(gains, node, candidate_gains * has_gain)
        best = np.flatnonzero(has_gain & (candidate_gains == gains[node]))
        return gains, cut[best[np.unique(node[best], return_index=True)[1]]]

    def _count(
        self, bootstrap_counts: np.ndarray, rows: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        n_nodes = len(sizes)
        n_classes = len(self.class_weights)
        groups = (np.arange(n_nodes) * n_classes).repeat(sizes) + self.y.take(rows)
        sums = self.histograms.count(
            rows, bootstrap_counts.take(rows), groups, n_nodes * n_classes
        )
        return sums.reshape(n_nodes, n_classes, -1)

    def _children(
        self,
        nodes: _LevelNodes,
        cuts: np.ndarray,
        lefts: np.ndarray,
        bootstrap_counts: np.ndarray,
    ) -> _LevelNodes:
        """Split the nodes and return all the smaller children, followed by all the larger ones."""
        rows, sizes = nodes.rows, nodes.sizes
        positions = (self.histograms.slots[cuts] * self.bins.n_rows).repeat(sizes)
        positions += rows
        goes_right = self.bins.read(positions) > self.histograms.limits[cuts].repeat(
            sizes
        )
        n_right = np.add.reduceat(goes_right, sizes.cumsum() - sizes, dtype=np.int32)
        right_is_larger = n_right > sizes - n_right
        n_smaller = np.minimum(n_right, sizes - n_right)
        in_larger = goes_right == right_is_larger.repeat(sizes)
        smaller_rows = rows.compress(~in_larger)
        smaller_sums = self._count(bootstrap_counts, smaller_rows, n_smaller)
        return _LevelNodes(
            nodes.level + 1,
            np.concatenate([lefts + ~right_is_larger, lefts + right_is_larger]),
            np.concatenate([smaller_sums, nodes.sums - smaller_sums]),
            np.concatenate([smaller_rows, rows.compress(in_larger)]),
            np.concatenate([n_smaller, sizes - n_smaller]),
        )

    def grow(self, tree_no: int) -> tuple[_Tree, np.ndarray]:
        """Grow one tree on a bootstrap sample and return it with its normalised impurity decrease per feature."""
        rng = np.random.default_rng([self.seed % 2**64, tree_no])
        n_rows = len(self.y)
        bootstrap_counts = np.bincount(
            rng.integers(n_rows, size=n_rows), minlength=n_rows
        ).astype(np.int32)
        rows = np.flatnonzero(bootstrap_counts)
        sizes = np.array([len(rows)])
        pending = [
            _LevelNodes(
                0,
                np.zeros_like(sizes),
                self._count(bootstrap_counts, rows, sizes),
                rows,
                sizes,
            )
        ]
        completed = []
        n_nodes = 1
        feature_gains = np.zeros(self.width)
        while pending:
            nodes = pending.pop()
            if nodes.sums.size > _MAX_COUNTS and len(nodes.numbers) > 1:
                is_even = np.arange(len(nodes.numbers)) % 2 == 0
                pending += [nodes.only(is_even), nodes.only(~is_even)]
                continue
            gains, cuts = self._best_cuts(nodes, rng)
            is_split = gains > 0
            lefts = nodes.numbers.astype(np.int32)
            slots = np.zeros_like(lefts)
            thresholds = np.full(len(lefts), N_BINS, np.int8)
            slots[is_split], thresholds[is_split] = (
                self.histograms.slots[cuts],
                self.histograms.limits[cuts],
            )
            lefts[is_split] = n_nodes + 2 * np.arange(len(cuts))
            n_nodes += 2 * len(cuts)
            np.add.at(feature_gains, slots, gains)
            weights = nodes.sums[:, :, -1] * self.class_weights
            probabilities = (
                weights / weights.sum(axis=1, keepdims=True) * ~is_split[:, None]
            )
            completed.append((nodes.numbers, slots, thresholds, lefts, probabilities))
            if len(cuts):
                pending.append(
                    self._children(
                        nodes.only(is_split), cuts, lefts[is_split], bootstrap_counts
                    )
                )
        node_ids, *columns = map(np.concatenate, zip(*completed))
        order = node_ids.argsort()
        return _Tree(*(column[order] for column in columns)), feature_gains / (
            feature_gains.sum() or 1.0
        )


@contextmanager
def _plan_forest_training(
    rows: DataFrame,
    trees: int,
    depth: int,
    max_train_rows: int,
    n_classes: int,
    seed: int,
    *,
    keep_trees: bool,
) -> Iterator[tuple[BinEdges, DataFrame]]:
    """Yield the bin edges and a lazy DataFrame that trains the forest, with one row per tree.

    Each row holds the compressed ``tree`` (empty unless ``keep_trees``), the indices of the features it splits on
    (``slots``) and their ``gains``.
    """
    if trees < 1 or depth < 0:
        raise ValueError(
            "A forest needs at least one tree, and a depth that is not negative"
        )
    sample_df, n_rows, n_features = bounded_sample(rows, max_train_rows)
    n_tree_groups = min(trees, rows.sparkSession.sparkContext.defaultParallelism)

    def bin_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield serialize_batch(
                batch.select(["draw", "y", "weight"]).append_column(
                    "bins", cuts.bin(batch["features"])
                )
            )

    def grow_tree_group(blocks: pa.Table) -> pa.Table:
        binned = pa.concat_tables(map(from_block, blocks["block"])).sort_by("draw")
        grower = _TreeGrower(binned, cuts, n_classes, depth, seed)
        records = []
        for tree_no in range(blocks["grove"][0].as_py(), trees, n_tree_groups):
            tree, gains = grower.grow(tree_no)
            used_features = np.flatnonzero(gains)
            records.append(
                (
                    tree_no,
                    tree.compress() if keep_trees else b"",
                    used_features,
                    gains[used_features],
                )
            )
        return pa.table(
            dict(zip(("tree_no", "tree", "slots", "gains"), map(list, zip(*records))))
        )

    with cached(sample_df):
        cuts = fit_bin_edges(sample_df, n_rows, n_features)
        group_ids = explode(sequence(lit(0), lit(n_tree_groups - 1)))
        blocks_df = sample_df.mapInArrow(bin_rows, "block binary").withColumn(
            "grove", group_ids
        )
        schema = "tree_no bigint, tree binary, slots array<bigint>, gains array<double>"
        yield cuts, blocks_df.repartitionById(n_tree_groups, "grove").groupBy(
            "grove"
        ).applyInArrow(grow_tree_group, schema)


def _aggregate_importances(records: list[Row], n_features: int) -> list[float]:
    importances = np.zeros(n_features)
    for row in records:
        importances[row.slots] += row.gains
    return (importances / (importances.sum() or 1.0)).tolist()


def compute_forest_importances(
    rows: DataFrame, *, trees: int, depth: int
) -> list[float]:
    """Return the same ``importances`` as a two-class ``Forest.fit``, without collecting the trees."""
    with _plan_forest_training(
        rows, trees, depth, MAX_TRAIN_ROWS, n_classes=2, seed=SEED, keep_trees=False
    ) as (cuts, trees_df):
        return _aggregate_importances(sorted(trees_df.collect()), cuts.width)


def _mean_class_probabilities(
    trees: list[_Tree], cuts: BinEdges, vectors: pa.Array
) -> pa.Array:
    bins = cuts.by_slot(cuts.bin(vectors))
    return from_matrix(sum(tree.class_shares(bins) for tree in trees) / len(trees))


def _with_prediction(scored_df: DataFrame) -> DataFrame:
    p_attack = 1 - col("probabilities")[0]
    return scored_df.withColumns(
        {"p_attack": p_attack, "prediction": (p_attack > 0.5).cast("int")}
    )


def _write_metadata(
    spark: SparkSession, folder: str, cuts: BinEdges, importances: list[float]
) -> None:
    points = [edges.tolist() for edges in cuts.points]
    write_json_document(
        spark, f"{folder}/forest.json", {"cuts": points, "importances": importances}
    )


def _read_metadata(spark: SparkSession, folder: str) -> tuple[BinEdges, list[float]]:
    metadata = read_json_document(spark, f"{folder}/forest.json")
    return (
        BinEdges([np.array(edges) for edges in metadata["cuts"]]),
        metadata["importances"],
    )


@dataclass(frozen=True)
class Forest:
    """A random forest classifier. ``importances`` holds each feature's normalised mean decrease in impurity."""

    cuts: BinEdges
    trees: list[bytes]
    importances: list[float]
    _sent: dict[str, Broadcast] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def __reduce__(self) -> tuple:
        return type(self), (self.cuts, self.trees, self.importances)

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        *,
        trees: int = 200,
        depth: int = FULL_DEPTH,
        max_train_rows: int = MAX_TRAIN_ROWS,
        n_classes: int = 2,
        seed: int = SEED,
    ) -> Forest:
        """Fit trees on bootstrap samples using Gini impurity, with a minimum leaf size of one row.

        Training uses at most ``max_train_rows`` rows; see ``bounded_sample``. This limits both the input of each
        training task and the size of the model sent to each scoring task. A tree depends only on the sampled rows,
        the seed and its index, so the forest is reproducible on any cluster.
        """
        with _plan_forest_training(
            rows, trees, depth, max_train_rows, n_classes, seed, keep_trees=True
        ) as (cuts, trees_df):
            records = sorted(trees_df.collect())
        return cls(
            cuts,
            [bytes(row.tree) for row in records],
            _aggregate_importances(records, cuts.width),
        )

    def _broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast the trees once per application. A closure would keep one copy per query plan on the driver."""
        sc = spark.sparkContext
        if sc.applicationId not in self._sent:
            self._sent[sc.applicationId] = sc.broadcast(self.trees)
        return self._sent[sc.applicationId]

    def score(self, rows: DataFrame) -> DataFrame:
        """Add class ``probabilities`` averaged over the trees, ``p_attack`` (any nonzero class) and ``prediction``."""
        cuts = self.cuts
        broadcast_trees = self._broadcast(rows.sparkSession)

        @arrow_udf("array<double>")
        def predict_probabilities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            trees = [_Tree.expand(tree) for tree in broadcast_trees.value]
            for vectors in batches:
                yield _mean_class_probabilities(trees, cuts, vectors)

        return _with_prediction(
            rows.withColumn("probabilities", predict_probabilities("features"))
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model. Tasks write the trees from the scoring broadcast to avoid another copy on the driver."""
        broadcast_trees = self._broadcast(spark)

        @arrow_udf("binary")
        def get_tree(indices: pa.Array) -> pa.Array:
            return pa.array(
                [broadcast_trees.value[tree_no] for tree_no in indices.to_pylist()],
                pa.binary(),
            )

        write_table(
            spark.range(len(self.trees))
            .toDF("tree_no")
            .withColumn("tree", get_tree("tree_no")),
            f"{folder}/trees",
        )
        _write_metadata(spark, folder, self.cuts, self.importances)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Forest:
        cuts, importances = _read_metadata(spark, folder)
        # Fetch one partition at a time: collect() would hold the whole forest in the JVM, both encoded and as rows.
        trees = [
            bytes(row.tree)
            for row in sorted(spark.read.parquet(f"{folder}/trees").toLocalIterator())
        ]
        return cls(cuts, trees, importances)


@dataclass(frozen=True)
class StoredForest:
    """A ``Forest`` whose trees are stored in a table, so driver memory usage does not depend on their size.

    Trees, scores and saved files match those of ``Forest``. Scoring shuffles both rows and trees, so this suits
    models that are only used for scoring once or twice. Streaming requires a ``Forest``.
    """

    cuts: BinEdges
    trees: DataFrame
    importances: list[float]

    @classmethod
    def fit(cls, rows: DataFrame, **settings: Any) -> StoredForest:
        """Fit like ``Forest.fit``, with each task writing its trees to shared storage."""
        with _plan_forest_training(
            rows, **Forest.fit.__kwdefaults__ | settings, keep_trees=True
        ) as (cuts, trees_df):
            staged_df = stage(trees_df)
        importances = _aggregate_importances(
            sorted(staged_df.drop("tree").collect()), cuts.width
        )
        return cls(cuts, staged_df.select("tree_no", "tree"), importances)

    def score(self, rows: DataFrame) -> DataFrame:
        """Score like ``Forest.score``, with the trees replicated to every partition and sorted ahead of its rows."""
        cuts = self.cuts
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        n_partitions = min(rows.count() // _ROWS_PER_COPY + 1, parallelism)

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            trees = []
            for batch in batches:
                compressed_trees = batch["_tree"].drop_null().to_pylist()
                trees += map(_Tree.expand, compressed_trees)
                inputs = batch.slice(len(compressed_trees)).drop_columns(["_tree"])
                if inputs.num_rows:
                    yield inputs.append_column(
                        "probabilities",
                        _mean_class_probabilities(trees, cuts, inputs["features"]),
                    )

        partition_ids = explode(sequence(lit(0), lit(n_partitions - 1)))
        replicated_trees_df = self.trees.select("tree_no", "tree", partition_ids).toDF(
            "_tree_no", "_tree", "_part"
        )
        keyed_df = rows.withColumn("_part", pmod(F.hash(*rows.columns), n_partitions))
        combined_df = keyed_df.unionByName(
            replicated_trees_df, allowMissingColumns=True
        ).repartitionById(n_partitions, "_part")
        sorted_df = combined_df.sortWithinPartitions(asc_nulls_last("_tree_no")).drop(
            "_tree_no", "_part"
        )
        schema = (
            sorted_df.drop("_tree")
            .withColumn("probabilities", lit(None).cast("array<double>"))
            .schema
        )
        return _with_prediction(sorted_df.mapInArrow(score_partition, schema))

    def save(self, spark: SparkSession, folder: str) -> None:
        write_table(self.trees, f"{folder}/trees")
        _write_metadata(spark, folder, self.cuts, self.importances)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> StoredForest:
        cuts, importances = _read_metadata(spark, folder)
        return cls(cuts, spark.read.parquet(f"{folder}/trees"), importances)


register_pickle_by_value(__name__)
