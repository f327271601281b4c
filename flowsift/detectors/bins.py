"""Candidate split points for forest training, and binning of dense and sparse feature vectors."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, posexplode

from flowsift.functions.vectors import is_sparse
from flowsift.operators.matrices import from_matrix, register_pickle_by_value, to_matrix

N_BINS = 32

# Small enough that a chunk's non-default entries stay in the CPU cache during processing.
_ROWS_PER_CHUNK = 2048


class BinnedRows(NamedTuple):
    """Column-major view of binned rows. ``read`` returns the bins at flat indices ``slot * n_rows + row``."""

    n_rows: int
    read: Callable[[np.ndarray], np.ndarray]


def _candidate_split_points(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return midpoints between the sorted values: all of them at low cardinality, otherwise at quantiles.

    Counts are capped so that a single frequent value cannot use up many bins.
    """
    lower_idx = np.arange(len(values) - 1)
    if len(values) > N_BINS:
        cum_counts = np.minimum(counts, counts.sum() / N_BINS).cumsum()
        targets = cum_counts[-1] * np.arange(1, N_BINS) / N_BINS
        lower_idx = np.unique(
            np.searchsorted((cum_counts[:-2] + cum_counts[1:-1]) / 2, targets)
        )
    return (values[lower_idx] + values[lower_idx + 1]) / 2


class BinEdges(NamedTuple):
    points: list[np.ndarray]

    @property
    def width(self) -> int:
        return len(self.points)

    def zero_bins(self) -> np.ndarray:
        return np.array([edges.searchsorted(0.0) for edges in self.points], np.int8)

    def bin(self, vectors: pa.Array) -> pa.Array:
        """Map each value to its bin index, the number of its feature's edges that are below it.

        Returns one list per row: bins for dense vectors, or (slot, bin) structs for sparse vectors.
        """
        if not pa.types.is_struct(vectors.type):
            columns = zip(self.points, to_matrix(vectors).T, strict=True)
            return from_matrix(
                np.stack(
                    [edges.searchsorted(col).astype(np.int8) for edges, col in columns],
                    axis=1,
                )
            )
        entries = vectors.field("entries")
        slots, values = (
            entries.flatten().field(name).to_numpy() for name in ("slot", "value")
        )
        bins = np.empty(len(slots), np.int8)
        order = slots.argsort()
        unique_slots, starts = np.unique(slots[order], return_index=True)
        for slot, indices in zip(unique_slots, np.split(order, starts[1:])):
            bins[indices] = self.points[slot].searchsorted(values[indices])
        offsets = entries.offsets.to_numpy()
        binned = pa.StructArray.from_arrays([slots, bins], ["slot", "bin"])
        return pa.ListArray.from_arrays(offsets - offsets[0], binned)

    def by_slot(self, binned: pa.Array) -> BinnedRows:
        """Return a random-access view of the output of ``bin`` without densifying sparse rows."""
        entries, n_rows = binned.flatten(), len(binned)
        if not pa.types.is_struct(entries.type):
            return BinnedRows(n_rows, to_matrix(binned).T.ravel().take)
        rows = np.repeat(np.arange(n_rows), binned.value_lengths().to_numpy())
        stored_positions = (
            entries.field("slot").to_numpy().astype(np.intp) * n_rows + rows
        )
        order = stored_positions.argsort()
        stored_positions = np.append(stored_positions[order], self.width * n_rows)
        bins = np.append(entries.field("bin").to_numpy()[order], np.int8(0))
        zero_bins = self.zero_bins()

        def read_bins(positions: np.ndarray) -> np.ndarray:
            idx = stored_positions.searchsorted(positions)
            return np.where(
                stored_positions[idx] == positions,
                bins[idx],
                zero_bins[positions // n_rows],
            )

        return BinnedRows(n_rows, read_bins)


def _default_bins(cuts: BinEdges, binned: pa.Array) -> np.ndarray:
    """Choose a default bin per feature. Any choice gives the same splits, but a frequent bin saves work."""
    if pa.types.is_struct(binned.type.value_type):
        return cuts.zero_bins()
    return np.array(
        [np.bincount(bins).argmax() for bins in to_matrix(binned[:_ROWS_PER_CHUNK]).T],
        np.int8,
    )


def _non_default_entries(
    binned: pa.Array, default_bins: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, slot and bin of every value outside its feature's default bin, in row-major order."""
    if not pa.types.is_struct(binned.type.value_type):
        row, slot = np.nonzero(to_matrix(binned) != default_bins)
        return row, slot, to_matrix(binned)[row, slot]
    slot, bins = (binned.flatten().field(name).to_numpy() for name in ("slot", "bin"))
    row = np.repeat(np.arange(len(binned)), binned.value_lengths().to_numpy())
    mask = bins != default_bins[slot]
    return row[mask], slot[mask], bins[mask]


class HistogramBuilder:
    """Builds row-count histograms laid out as a padding cell, one cell per split of each feature, then the total.

    Most of a flow's values fall in their feature's default bin, so only non-default entries are scanned. Each split's
    cell counts the adjacent bin on its non-default side, the side that does not contain the default bin.
    """

    def __init__(self, cuts: BinEdges, binned: pa.Array) -> None:
        self.n_cuts = np.array([len(edges) for edges in cuts.points])
        default_bins = _default_bins(cuts, binned)
        self.ends = self.n_cuts.cumsum()
        self.slots, starts = (
            np.repeat(np.arange(cuts.width), self.n_cuts),
            self.ends - self.n_cuts,
        )
        split_idx = np.arange(len(self.slots))
        self.limits = (split_idx - starts[self.slots]).astype(np.int8)
        is_below_default = self.limits < default_bins[self.slots]
        self._to_lows = np.where(is_below_default, starts[self.slots] - split_idx, 0)
        self._to_highs = np.where(
            is_below_default, 1, self.ends[self.slots] - split_idx
        )

        cells, row_sizes = [], []
        for start in range(0, len(binned), _ROWS_PER_CHUNK):
            chunk = binned.slice(start, _ROWS_PER_CHUNK)
            row, slot, bins = _non_default_entries(chunk, default_bins)
            cells.append(
                (starts[slot] + bins + (bins < default_bins[slot])).astype(
                    np.min_scalar_type(len(split_idx))
                )
            )
            row_sizes.append(np.bincount(row, minlength=len(chunk)))
        self._cells = np.concatenate(cells)
        self._row_sizes = np.concatenate(row_sizes)
        self._row_ends = self._row_sizes.cumsum()

    def count(
        self, rows: np.ndarray, weights: np.ndarray, groups: np.ndarray, n_groups: int
    ) -> np.ndarray:
        """Return one histogram per group of rows, using ``weights`` as each row's multiplicity."""
        n_cells = len(self.slots) + 2
        histograms = np.zeros((n_groups, n_cells), weights.dtype)
        for start in range(0, len(rows), _ROWS_PER_CHUNK):
            chunk = slice(start, start + _ROWS_PER_CHUNK)
            sizes = self._row_sizes.take(rows[chunk])
            cells = (groups[chunk] * n_cells).repeat(sizes)
            cells += self._cells.take(ranges(self._row_ends.take(rows[chunk]), sizes))
            np.add.at(histograms.ravel(), cells, weights[chunk].repeat(sizes))
        histograms[:, -1] = np.bincount(groups, weights, n_groups)
        return histograms

    def beyond(
        self, histograms: np.ndarray, nodes: np.ndarray, cuts: np.ndarray
    ) -> np.ndarray:
        """Return the counts on the non-default side of each split, with one row per class.

        ``histograms`` is indexed by node and class. ``cuts`` must list all of a feature's splits contiguously and in
        ascending order.
        """
        _, n_classes, n_cells = histograms.shape
        cells = np.append(0, nodes * (n_classes * n_cells) + cuts + 1)
        positions = np.arange(len(cuts))
        prefix_sums = histograms.take(
            cells + n_cells * np.arange(n_classes)[:, None]
        ).cumsum(axis=1, dtype=np.int64)
        starts = positions + self._to_lows.take(cuts)
        ends = positions + self._to_highs.take(cuts)
        return prefix_sums.take(ends, axis=1) - prefix_sums.take(starts, axis=1)


def ranges(ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[end - size, end)`` for each pair in ``ends`` and ``sizes``."""
    indices = (ends - sizes.cumsum()).repeat(sizes)
    indices += np.arange(len(indices))
    return indices


def fit_bin_edges(df: DataFrame, n_rows: int, n_features: int) -> BinEdges:
    """Compute edges that divide each feature in the ``features`` column into at most ``N_BINS`` bins."""

    def compute_edges(group: pa.Table) -> pa.Table:
        values = group["value"].to_numpy()
        counts = group["count"].to_numpy()
        if n_zeros := n_rows - counts.sum():
            values = np.append(values, 0.0)
            counts = np.append(counts, n_zeros)
        order = values.argsort()
        return pa.table(
            {
                "slot": group["slot"][:1],
                "points": [_candidate_split_points(values[order], counts[order])],
            }
        )

    entries = (
        inline("features.entries")
        if is_sparse(df)
        else posexplode("features").alias("slot", "value")
    )
    counts_df = df.select(entries).filter("value != 0").groupBy("slot", "value").count()
    slot_edges = dict(
        counts_df.groupBy("slot")
        .applyInArrow(compute_edges, "slot int, points array<double>")
        .collect()
    )
    return BinEdges([np.array(slot_edges.get(slot, [])) for slot in range(n_features)])


register_pickle_by_value(__name__)
